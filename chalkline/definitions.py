"""Reference SQL definitions of the jobs, used as documentation and for testing on DuckDB.

Each query is named after its job and stored in the adjacent ``sql`` directory. The queries favour
clarity over speed, so they serve as an independent check. A ``{name}`` placeholder expands to
another query, and ``{name part=other}`` also replaces ``part`` with ``other`` at any depth in it.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def render_definition(name: str, **overrides: str) -> str:
    """Render the SQL for ``name`` over the input table views, expanding all placeholders."""

    def expand_placeholder(match: re.Match) -> str:
        subquery, *pairs = match[1].split()
        if subquery in overrides:
            return f"(\n{render_definition(overrides[subquery])})"
        return f"(\n{render_definition(subquery, **overrides, **dict(pair.split('=') for pair in pairs))})"

    return re.sub(
        r"\{([a-z_=\s]+)\}",
        expand_placeholder,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )

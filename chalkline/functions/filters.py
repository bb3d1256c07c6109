"""Filter predicates for optional job arguments."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def optional_match(value: object | None, *columns: str) -> Column:
    """Check whether any of ``columns`` equals ``value``. ``None`` matches every row."""
    matches = F.lit(value is None)
    if value is not None:
        for column in columns:
            matches |= F.col(column) == value
    return matches

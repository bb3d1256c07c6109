"""Synthetic input rows for tests. All players, teams and bookmakers are fictional."""

from collections.abc import Iterable
from datetime import date, datetime, time, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chalkline.functions.dates import as_date
from chalkline.functions.pitch import XBA
from chalkline.sources.schemas import schema_of

NAN = float("nan")


def noon(day: date | str) -> datetime:
    return datetime.combine(as_date(day), time(12), timezone.utc)


def make_pitch(
    game: int, day: date | str, at_bat: int = 1, number: int = 1, **overrides
) -> dict:
    """Build a pitch row with all non-nullable columns set; ``xba`` is an alias for the xBA column."""
    score_cols = ["home_score", "away_score", "bat_score", "fld_score"]
    return {
        "game_pk": game,
        "at_bat_number": at_bat,
        "pitch_number": number,
        "game_date": as_date(day),
        "game_year": as_date(day).year,
        "game_type": "R",
        "home_team": "OWL",
        "away_team": "ELK",
        "inning": 1,
        "inning_topbot": "Top",
        "batter": 1,
        "pitcher": 100,
        "published_at": noon(day),
        XBA: overrides.pop("xba", None),
        **dict.fromkeys(
            [*score_cols, "post_home_score", "post_away_score", "post_bat_score"], 0
        ),
        **overrides,
    }


def incompressible_text(seed: int, length: int) -> str:
    """Generate random text that resists compression, so its size shows up in shuffle metrics."""
    return Random(seed).randbytes(length // 2).hex()


def make_player(key_mlbam: int | None, name: str = "Ana Ruiz", **overrides) -> dict:
    first, last = name.split(" ", 1)
    return {"key_mlbam": key_mlbam, "name_first": first, "name_last": last, **overrides}


def append_input_files(data_dir: Path | str, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema_of(name)))
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)

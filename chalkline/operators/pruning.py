"""Convert the dates a job needs into predicates that are pushed down to the file scan.

Only dates are collected to the driver, so the result stays small regardless of data volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.dates import in_date_range

SEASON = "game_year"


def prune_to_dates(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose ``game_date`` appears in ``dates_df``."""
    days = sorted(
        row[0] for row in dates_df.select("game_date").dropna().distinct().collect()
    )
    if not days:
        return df.filter(F.lit(False))
    if SEASON in df.columns:
        df = df.filter(F.col(SEASON).isin({day.year for day in days}))
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return df.filter(f"game_date IN ({literals})")


def prune_to_date_span(pitches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep pitches from the minimum ``first_day`` through the maximum ``last_day`` of ``ranges``."""
    first_day, last_day = ranges.agg(F.min("first_day"), F.max("last_day")).first()
    return pitches.filter(
        in_date_range(first_day, last_day, SEASON) if first_day else F.lit(False)
    )

"""Season leaderboard queries and joins from leaderboard rows to the pitch feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import Day, as_date
from chalkline.functions.filters import optional_match
from chalkline.functions.names import split_name
from chalkline.functions.pitch import PITCH_KEY, XBA
from chalkline.operators.ordering import with_row_number
from chalkline.operators.skew import find_hot_keys, salted_join
from chalkline.plans.players import match_names
from chalkline.plans.register import scan_register
from chalkline.session import materialize_sized
from chalkline.sources.readers import read_pitches, read_table
from chalkline.sources.warehouse import Warehouse

QUALIFYING_PA = 250

# The team value that leaderboards use for a player who played for multiple teams.
MULTI_TEAM_PLACEHOLDER = "- - -"


def qualified_batters(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int | None = None,
    min_pa: int = QUALIFYING_PA,
) -> DataFrame:
    """Read the batting leaderboard rows with at least ``min_pa`` plate appearances."""
    stats = read_table(spark, data_dir, "season_batting")
    return stats.filter((F.col("pa") >= min_pa) & optional_match(season, "season"))


def season_pitching(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int | None = None,
    last_season: int | None = None,
) -> DataFrame:
    """Read the pitching leaderboard, optionally filtered to an inclusive range of seasons."""
    stats = read_table(spark, data_dir, "season_pitching")
    if first_season is not None:
        stats = stats.filter(F.col("season") >= first_season)
    return (
        stats if last_season is None else stats.filter(F.col("season") <= last_season)
    )


def season_pitching_staffs(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int | None = None,
    last_season: int | None = None,
    team: str | None = None,
) -> DataFrame:
    """Rank pitchers by batters faced within each team and season, with their strikeout rates.

    Multi-team stat lines are excluded.
    """
    stats = season_pitching(
        spark, data_dir, first_season=first_season, last_season=last_season
    )
    stats = stats.filter(
        (F.col("team") != MULTI_TEAM_PLACEHOLDER) & optional_match(team, "team")
    )
    k_rate = F.try_divide("so", "tbf").alias("k_rate")
    staffs = stats.select(
        "season", "idfg", "team", "name", "g", "gs", "ip", "tbf", "so", k_rate
    )
    return with_row_number(
        staffs, ["team", "season"], [F.desc_nulls_last("tbf"), "idfg"], "staff_rank"
    )


def team_batter_pitches(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    team: str | None = None,
    day: Day | None = None,
    min_pa: int = QUALIFYING_PA,
) -> DataFrame:
    """Return the pitches that each team's qualified batters saw in the season they qualified.

    Batters are matched to the register by name, so all players sharing a name are included.
    Leaderboard rows with no match are written to ``unmatched_batters``.
    """
    season = None if day is None else as_date(day).year
    pitches = read_pitches(spark, data_dir, day, day)
    stats = qualified_batters(spark, data_dir, season=season, min_pa=min_pa)
    stats = stats.filter(F.isnotnull("team") & optional_match(team, "team"))
    parsed_names = stats.select("season", "idfg", "team", "name").withColumns(
        split_name("name")
    )
    matched = materialize_sized(
        match_names(parsed_names, scan_register(spark, data_dir), "batter")
    )
    unmatched_table = Warehouse(spark, warehouse).keyed_table(
        "unmatched_batters", ["idfg", "season"]
    )
    unmatched_table.replace(matched.filter(F.isnull("batter")).drop("batter"))

    batters = matched.select(
        "batter", F.col("season").alias("game_year"), "team"
    ).distinct()
    detail_cols = [
        "game_date",
        "batter",
        "pitcher",
        "pitch_type",
        "description",
        "events",
        XBA,
    ]
    keys = ["batter", "game_year"]
    hot_keys = find_hot_keys(pitches, keys)
    projected = hot_keys.thin(pitches.select(*PITCH_KEY, "game_year", *detail_cols))
    batter_pitches = salted_join(
        projected, batters.drop("team"), keys, "left_semi", hot_keys
    ).distinct()
    joined = salted_join(batter_pitches, batters, keys, hot=hot_keys)
    return joined.select("team", *PITCH_KEY, *detail_cols)

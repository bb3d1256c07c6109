"""Player form: the median xBA of batted balls hit or allowed over a lookback window.

A player's history spans teams and game types and excludes the current day, so form is available
before the first pitch. The median is taken over all batted balls, not over daily medians.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import Day, in_date_range, lookback_bounds
from chalkline.functions.filters import optional_match
from chalkline.functions.pitch import (
    PITCH_KEY,
    SIDES,
    XBA,
    pitch_id,
    pitching_side,
    pitch_order_key,
    team_for_side,
)
from chalkline.operators.membership import is_broadcastable
from chalkline.operators.pruning import prune_to_dates
from chalkline.operators.skew import find_hot_keys, salted_join, salted_join_with_dedup
from chalkline.operators.trailing import LOOKBACK, trailing_distinct, trailing_summary
from chalkline.plans.feed import MEDIAN_XBA, unpivot_roles, with_xba
from chalkline.plans.games import GAME_HEADER_COLUMNS, find_batters, find_starters
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches

LOOKBACK_DAYS = 28
PLAYER_KEY = ["player", "role"]


def plate_appearance_aggregates() -> dict[str, Column]:
    """Return the plate appearance count spec; a number repeated in a doubleheader counts once."""
    return {"window_pa": F.col("at_bat_number")}


def build_player_history(pitches: DataFrame, *columns: str) -> DataFrame:
    """Unpivot pitches into batter and pitcher rows with the form inputs and extra ``columns``."""
    return unpivot_roles(with_xba(pitches), [*PITCH_KEY, "game_date", "xba", *columns])


def filter_to_lookback(
    pitches: DataFrame, dates: DataFrame, lookback_days: int
) -> DataFrame:
    """Prune the scan to each ``game_date`` in ``dates`` and its lookback window."""
    window_date = F.explode(
        F.sequence(F.date_sub("game_date", lookback_days), "game_date")
    )
    scan_dates = (
        dates.select("game_date").distinct().select(window_date.alias("game_date"))
    )
    return prune_to_dates(pitches, scan_dates)


def filter_player_history(players: DataFrame, history: DataFrame) -> DataFrame:
    """Filter the output of :func:`build_player_history` to the given ``players``."""
    player_keys = materialize(players.select(*PLAYER_KEY).distinct())
    strategy = "broadcast" if is_broadcastable(player_keys) else "merge"
    return salted_join_with_dedup(
        history, player_keys.hint(strategy), PLAYER_KEY, "left_semi"
    )


def game_filter(team: str | None, day: Day | None, season: str | None = None) -> Column:
    """Build a predicate that matches games by team and day. Both filters are optional."""
    return optional_match(team, "home_team", "away_team") & in_date_range(
        day, day, season
    )


def attach_form(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    lookback_days: int,
    counts: Mapping[str, Column] | None = None,
    *,
    all_played: bool = False,
) -> DataFrame:
    """Join ``counts``, ``xba_count`` and ``xba`` to each row on ``keys`` and ``game_date``.

    Set ``all_played`` only if ``history`` has a row for every key and date in ``df``. This skips
    adding placeholder rows for days without activity.
    """
    hot_keys = find_hot_keys(history, keys, gathering=True)
    if not all_played:
        history = history.unionByName(
            df.select(*keys, "game_date"), allowMissingColumns=True
        )
    form = trailing_summary(
        history, keys, MEDIAN_XBA, [lookback_days], counts, hot=hot_keys
    )
    # Use a sort-merge join: both sides grow with the feed, even if their compressed size is small.
    form = form.drop(LOOKBACK).hint("merge")
    return salted_join(
        df, form, [*keys, "game_date"], hot=hot_keys if all_played else None
    )


def join_lookback_pitches(
    pitches: DataFrame, player_days: DataFrame, role: str, lookback_days: int
) -> DataFrame:
    """Join each distinct player-day to its lookback pitches, renaming ``game_date`` to ``as_of``.

    The few player-days are exploded over the lookback window rather than the many pitches. This
    gives an equi-join on player and date and avoids a range join against a player's full history.
    """
    player_days = materialize(player_days.distinct())
    targets = player_days.withColumnRenamed("game_date", "as_of")
    lookback_dates = F.sequence(
        *lookback_bounds("as_of", lookback_days), F.expr("INTERVAL 1 DAY")
    )
    exploded = targets.withColumn("game_date", F.explode(lookback_dates))
    detail_cols = ["pitch_type", "release_speed", "events", XBA]
    keys = [role, "game_date"]
    recent = filter_to_lookback(pitches, player_days, lookback_days).select(
        *PITCH_KEY, *keys, *detail_cols
    )
    player_pitches = salted_join_with_dedup(
        recent, player_days.select(role).distinct(), [role], "left_semi"
    ).distinct()
    joined = salted_join(
        player_pitches, exploded, keys, hot=find_hot_keys(recent, keys)
    )
    days_before = F.datediff("as_of", "game_date").alias("days_before")
    return joined.select(*targets.columns, *PITCH_KEY, days_before, *detail_cols)


def pitcher_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    team: str | None = None,
    game_day: Day | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the pitches each starter threw in the lookback window before each start date.

    ``team`` and ``game_day`` filter games; both starters of each matching game are included.
    """
    games = read_pitches(spark, data_dir, game_day, game_day).filter(
        game_filter(team, game_day)
    )
    starts = find_starters(games).select("pitcher", "game_date")
    history = join_lookback_pitches(
        read_pitches(spark, data_dir), starts, "pitcher", lookback_days
    )
    return history.withColumnRenamed("as_of", "start_date")


def batter_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    team: str | None = None,
    game_day: Day | None = None,
    side: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the pitches each batter saw in the lookback window before each day they played.

    ``team`` and ``game_day`` filter games, and ``side`` selects home or away batters. Without
    filters, a pitch appears for every later game day whose lookback window contains it.
    """
    games = read_pitches(spark, data_dir, game_day, game_day).filter(
        game_filter(team, game_day)
    )
    batters = find_batters(games).filter(optional_match(side, "side"))
    batter_days = batters.select("batter", "game_date", "side")
    return join_lookback_pitches(
        read_pitches(spark, data_dir), batter_days, "batter", lookback_days
    )


def pitcher_form(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute recent workload and median xBA allowed for both starters of each game."""
    pitches = with_xba(read_pitches(spark, data_dir))
    counts = {"history_pitches": pitch_id()}
    starters = find_starters(pitches)
    form = attach_form(
        starters, pitches, ["pitcher"], lookback_days, counts, all_played=True
    )
    first_day, last_day = lookback_bounds("game_date", lookback_days)
    bounds = [first_day.alias("first_day"), last_day.alias("last_day")]
    return form.select(*starters.columns, *bounds, *counts, "xba_count", "xba")


def batter_form(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each batter's form for every calendar day with recent history, including off days.

    This allows batter form to be looked up for any game date without scanning the feed.
    """
    pitches = with_xba(read_pitches(spark, data_dir))
    form = trailing_summary(
        pitches,
        ["batter"],
        MEDIAN_XBA,
        [lookback_days],
        plate_appearance_aggregates(),
        every_day=True,
    )
    return form.filter(F.col("window_pa") > 0).select(
        "batter", F.col("game_date").alias("as_of"), "window_pa", "xba_count", "xba"
    )


def form_lookback_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    lookbacks: Sequence[int] = (7, 14, 28, 56, 365),
) -> DataFrame:
    """Compute batter and pitcher form for several lookback windows to compare predictive power.

    All window lengths share one pass over the feed and one sort of the player-days.
    """
    history = build_player_history(read_pitches(spark, data_dir))
    form = trailing_summary(history, PLAYER_KEY, MEDIAN_XBA, lookbacks)
    return form.select("role", "player", "game_date", LOOKBACK, "xba_count", "xba")


def _get_sides_with_starters(pitches: DataFrame) -> DataFrame:
    """Return one row per game and side with its team and ``starter`` (null if unknown)."""
    first_inning_order = F.when(F.col("inning") == 1, pitch_order_key())
    starters = [
        F.min_by("pitcher", F.when(pitching_side() == s, first_inning_order)).alias(s)
        for s in SIDES
    ]
    return (
        pitches.groupBy(*GAME_HEADER_COLUMNS)
        .agg(*starters)
        .unpivot(GAME_HEADER_COLUMNS, SIDES, "side", "starter")
        .select(
            "game_pk",
            "side",
            team_for_side(F.col("side")).alias("team"),
            "game_date",
            "starter",
        )
    )


def bullpen_form(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute recent bullpen workload and median xBA allowed for both sides of each game.

    A reliever is any pitcher other than the starter, so a side with an unknown starter has none.
    """
    pitches = with_xba(read_pitches(spark, data_dir))
    sides = materialize(_get_sides_with_starters(pitches))
    team_day_keys = ["team", "game_date"]
    side_pitches = pitches.select(
        *PITCH_KEY, "pitcher", "xba", pitching_side().alias("side")
    )
    relief_pitches = materialize(
        salted_join_with_dedup(side_pitches, sides, ["game_pk", "side"])
        .filter(F.col("pitcher") != F.col("starter"))
        .drop("side", "starter")
    )
    relievers = trailing_distinct(
        relief_pitches, ["team"], "pitcher", lookback_days, sides, "relievers"
    )
    counts = {"relief_pitches": pitch_id()}
    form = attach_form(sides, relief_pitches, ["team"], lookback_days, counts)
    joined = salted_join(
        form, relievers, team_day_keys, hot=find_hot_keys(sides, team_day_keys)
    )
    return joined.select("game_pk", "side", *team_day_keys, *counts, "relievers", "xba")

"""Daily and per-game batter metrics: plate appearances and median xBA.

In these tables a day without a batted ball has an xBA of 0, whereas form treats it as missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import Day, in_date_range, is_on_or_after
from chalkline.functions.filters import optional_match
from chalkline.functions.numbers import has_moved
from chalkline.functions.pitch import PITCH_KEY, batting_side, team_for_side
from chalkline.operators.pruning import prune_to_dates
from chalkline.operators.summaries import summarize
from chalkline.plans.feed import MEDIAN_XBA, with_xba
from chalkline.plans.pitch_store import apply_revisions, get_latest_revisions
from chalkline.plans.register import store_register
from chalkline.plans.rosters import link_stints, scan_batting_stints
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches, read_table
from chalkline.sources.tables import KeyedTable
from chalkline.sources.warehouse import Warehouse

BATTER_DAY = ["batter", "game_date"]


def _batting_lines(pitches: DataFrame, keys: Sequence[str]) -> DataFrame:
    stats = summarize(
        with_xba(pitches), keys, MEDIAN_XBA, {"pa": F.col("at_bat_number")}
    )
    return stats.fillna(0.0, ["xba"])


def summarize_batter_days(pitches: DataFrame) -> DataFrame:
    """Aggregate ``at_bats`` and ``xba`` by date and batter.

    ``at_bats`` counts the day's distinct plate appearance numbers: walks are included, and a number
    that occurs in both games of a doubleheader counts once.
    """
    stats = _batting_lines(pitches, BATTER_DAY)
    return stats.select("game_date", "batter", F.col("pa").alias("at_bats"), "xba")


def build_batter_table(
    pitches: DataFrame, stints: DataFrame, register: DataFrame
) -> DataFrame:
    """Join each batter-day to the batter's stints that season, linked through ``register``."""
    batter_days = summarize_batter_days(pitches).withColumn(
        "season", F.year("game_date")
    )
    return batter_days.join(link_stints(stints, register), ["batter", "season"]).select(
        "game_date", "batter", "stint", "teamid", "at_bats", "xba"
    )


def stored_batter_table(store: Warehouse) -> KeyedTable:
    return store.keyed_table("batter_table", [*BATTER_DAY, "stint"], "game_date")


def batter_day_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return daily plate appearances and median xBA for every batter, registered or not."""
    return summarize_batter_days(read_pitches(spark, data_dir, first_day, last_day))


def batter_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Store each batter's daily plate appearances and median xBA with their teams for that season.

    A traded batter's day appears under every stint, and batters who cannot be linked to a team are
    dropped; see ``player_link_audit`` and ``batter_game_table``. A run overwrites the given date
    range or, by default, the dates present in the pitches. All other dates are preserved. Linking
    uses the stored register, including any later releases applied to it.
    """
    store = Warehouse(spark, warehouse)
    pitches = read_pitches(spark, data_dir, first_day, last_day)
    stints = scan_batting_stints(spark, data_dir)
    register = store_register(store, data_dir).read()
    table = stored_batter_table(store)
    in_range = in_date_range(first_day, last_day)
    overwrite_scope = in_range if first_day or last_day else pitches.select("game_date")
    table.replace_part(build_batter_table(pitches, stints, register), overwrite_scope)
    return table.read().filter(in_range)


def batter_game_table(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Store each batter's plate appearances, median xBA and team per game.

    The team is derived from the half-inning, so trades do not duplicate rows and batters missing
    from the register are kept. If ``season`` is given, only that season is rebuilt.
    """
    pitches = read_pitches(spark, data_dir).filter(optional_match(season, "game_year"))
    with_team = pitches.withColumns(
        {"side": batting_side(), "team": team_for_side(batting_side())}
    )
    key = ["game_pk", "side", "batter"]
    batter_games = _batting_lines(with_team, [*key, "game_date", "team"])
    table = Warehouse(spark, warehouse).keyed_table("batter_games", key, "game_date")
    if season is None:
        return table.replace(batter_games)
    in_season = in_date_range(f"{season}-01-01", f"{season}-12-31")
    table.replace_part(batter_games, in_season)
    return table.read().filter(in_season)


def revised_batter_days(
    pitches: DataFrame, revisions: DataFrame, revised: DataFrame
) -> DataFrame:
    """Return the batter-day keys of every version, original or corrected, of ``revised`` pitches."""
    columns = [*PITCH_KEY, *BATTER_DAY]
    versions = pitches.select(*columns).union(revisions.select(*columns))
    return versions.join(revised, PITCH_KEY, "left_semi").select(*BATTER_DAY)


def refresh_batter_days(
    table: KeyedTable,
    stale_keys: DataFrame,
    pitches: DataFrame,
    latest_revisions: DataFrame,
) -> None:
    """Recompute stale batter-days from the corrected pitches, deleting any with no pitches left."""
    stale_keys = materialize(stale_keys.distinct())
    corrected = apply_revisions(prune_to_dates(pitches, stale_keys), latest_revisions)
    stats = summarize_batter_days(
        materialize(corrected.join(stale_keys, BATTER_DAY, "left_semi"))
    )
    table.replace_part(stats, stale_keys)


def compare_batter_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the old and new values of every batter-day, with the change type in ``change``."""
    old = before.withColumnsRenamed({"at_bats": "old_at_bats", "xba": "old_xba"})
    changed = (F.col("old_at_bats") != F.col("at_bats")) | has_moved(
        F.col("old_xba"), F.col("xba")
    )
    change_type = (
        F.when(F.isnull("old_at_bats"), "inserted")
        .when(F.isnull("at_bats"), "deleted")
        .when(changed, "updated")
        .otherwise("same")
    )
    return old.join(after, ["game_date", "batter"], "full").withColumn(
        "change", change_type
    )


def batter_days_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    published_since: Day | None = None,
) -> DataFrame:
    """Apply pitch revisions to the stored batter-days and return a before/after comparison.

    A missing table is first built from the uncorrected pitches, which are also the default baseline
    for the comparison. Daily incremental runs pass ``published_since`` to process only pitches and
    revisions published on or after that date, and compare against the table's previous state.
    """
    pitches = read_pitches(spark, data_dir)
    revisions = read_table(spark, data_dir, "pitch_revisions")
    latest_revisions = materialize(get_latest_revisions(revisions))
    table = Warehouse(spark, warehouse).keyed_table(
        "batter_days", BATTER_DAY, "game_date"
    )
    if published_since is not None:
        new_revisions = latest_revisions.filter(
            is_on_or_after("revised_at", published_since)
        )
        new_keys = pitches.filter(
            is_on_or_after("published_at", published_since)
        ).select(*BATTER_DAY)
        before = table.read()
        stale_keys = revised_batter_days(pitches, revisions, new_revisions).union(
            new_keys
        )
    else:
        before = summarize_batter_days(pitches)
        stale_keys = revised_batter_days(pitches, revisions, latest_revisions)
        if table.exists():
            before = materialize(before)
            stale_keys = stale_keys.union(
                before.subtract(table.read()).select(*BATTER_DAY)
            )
        else:
            before = table.replace(before)
    refresh_batter_days(table, stale_keys, pitches, latest_revisions)
    return compare_batter_days(before, table.read())

"""Reports requested by player name and date range, processed in a single batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import Day, parse_date
from chalkline.functions.pitch import PITCH_KEY
from chalkline.operators.pruning import prune_to_date_span
from chalkline.operators.ranges import (
    RANGE_COLUMNS,
    prune_to_range_months,
    join_day_ranges,
)
from chalkline.operators.skew import find_hot_keys, salted_join
from chalkline.plans.feed import SCAN_COLUMNS, distinct_pitches
from chalkline.plans.matchups import (
    MATCHUP_KEY,
    summarize_strikeouts,
    count_events,
    with_event_rates,
)
from chalkline.plans.players import match_names
from chalkline.plans.register import scan_register
from chalkline.session import local_table, materialize, materialize_sized
from chalkline.sources.readers import read_pitches, read_table
from chalkline.sources.schemas import schema_of
from chalkline.sources.warehouse import Warehouse


def resolve_requests(
    store: Warehouse, requests: DataFrame, register: DataFrame, role: str
) -> DataFrame:
    """Resolve requests for ``role`` to ``request_id``, player ID and date range, one row per match.

    Invalid requests are written to ``rejected_<role>_requests`` with the rejection reason.
    """
    date_columns = {
        "first_day": parse_date("start_dt"),
        "last_day": parse_date("end_dt"),
    }
    role_requests = requests.filter(F.col("player_role") == role).withColumns(
        date_columns
    )
    rejection_reason = (
        F.when(F.isnull(role), "unknown_name")
        .when(F.isnull("first_day") | F.isnull("last_day"), "invalid_date")
        .when(F.col("first_day") > F.col("last_day"), "reversed_range")
    )
    validated = materialize_sized(
        match_names(role_requests, register, role).withColumn(
            "problem", rejection_reason
        )
    )
    rejected = (
        validated.dropna(subset=["problem"])
        .select(*requests.columns, "problem")
        .distinct()
    )
    store.keyed_table(f"rejected_{role}_requests", ["request_id"]).replace(rejected)
    return validated.filter(F.isnull("problem")).select(
        "request_id", role, *RANGE_COLUMNS
    )


def _filter_requested_pitches(
    pitches: DataFrame, requests: DataFrame, role: str, columns: list[str]
) -> DataFrame:
    """Filter pitches to the requested players and months in one scan of the overall date range."""
    pruned = prune_to_date_span(pitches, requests).select(*PITCH_KEY, *columns)
    return materialize(prune_to_range_months(pruned, requests, [role]))


def report_matchups(requests: DataFrame, pitches: DataFrame) -> DataFrame:
    """Build the matchup report for resolved requests.

    Pitches are pre-aggregated by day before the range join, and a range shared by several requests
    is computed only once.
    """
    pitches = _filter_requested_pitches(
        pitches, requests, "pitcher", ["game_date", *MATCHUP_KEY, "events"]
    )
    hot_keys = find_hot_keys(pitches, ["pitcher"])
    range_key = ["pitcher", *RANGE_COLUMNS]
    daily_counts = count_events(pitches, "game_date")
    event_counts = (
        join_day_ranges(
            daily_counts, requests.select(*range_key).distinct(), ["pitcher"], hot_keys
        )
        .groupBy(*MATCHUP_KEY, *RANGE_COLUMNS, "events")
        .agg(F.sum("event_count").alias("event_count"))
    )
    rates = materialize(with_event_rates(event_counts, *RANGE_COLUMNS))
    totals = salted_join(
        requests, summarize_strikeouts(rates, *RANGE_COLUMNS), range_key
    )
    return salted_join(
        rates.dropna(subset=["events"]), totals, range_key, hot=hot_keys
    ).select(
        "request_id",
        *MATCHUP_KEY,
        "events",
        "event_count",
        "total_abs",
        "pct",
        "strikeouts",
        "k_rate",
        "k_rate_legacy",
    )


def pitcher_matchup_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    name_last: str | None = None,
    name_first: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Report a pitcher's outcome rates against each batter and strikeout rate over a date range.

    Pass a name and date range for one report, or omit them to process all of ``player_requests``.
    """
    request_args = [name_last, name_first, first_day, last_day]
    if all(request_args):
        requests = local_table(
            spark, [(0, "pitcher", *request_args)], schema_of("player_requests")
        )
    elif any(request_args):
        raise ValueError(
            "One report needs name_last, name_first, first_day and last_day."
        )
    else:
        requests = read_table(spark, data_dir, "player_requests")
    pitches = read_pitches(spark, data_dir)
    register = scan_register(spark, data_dir)
    resolved = resolve_requests(
        Warehouse(spark, warehouse), requests, register, "pitcher"
    )
    return report_matchups(resolved, pitches)


def _fetch_player_pitches(
    store: Warehouse,
    data_dir: str,
    role: str,
    player_id: int | None,
    date_range: list[Day | None],
) -> DataFrame:
    spark = store.spark
    pitches = read_pitches(spark, data_dir, *date_range)
    if player_id is not None:
        matched = distinct_pitches(
            pitches.filter(F.col(role) == player_id), *SCAN_COLUMNS
        )
        return matched.select(F.lit(0).cast("long").alias("request_id"), "*")
    if any(date_range):
        raise ValueError("first_day and last_day go with a player_id.")
    requests = read_table(spark, data_dir, "player_requests")
    resolved = resolve_requests(store, requests, scan_register(spark, data_dir), role)
    pitches = _filter_requested_pitches(pitches, resolved, role, SCAN_COLUMNS)
    matched = join_day_ranges(
        pitches.distinct(), resolved, [role], find_hot_keys(pitches, [role])
    )
    return matched.select("request_id", *PITCH_KEY, *SCAN_COLUMNS)


def scan_pitcher(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    player_id: int | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the pitches that a pitcher threw in a date range.

    Pass an MLBAM ID with optional dates, or omit both to process all of ``player_requests``.
    """
    store = Warehouse(spark, warehouse)
    return _fetch_player_pitches(
        store, data_dir, "pitcher", player_id, [first_day, last_day]
    )


def scan_batter(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    player_id: int | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the pitches that a batter saw in a date range.

    Pass an MLBAM ID with optional dates, or omit both to process all of ``player_requests``.
    """
    store = Warehouse(spark, warehouse)
    return _fetch_player_pitches(
        store, data_dir, "batter", player_id, [first_day, last_day]
    )

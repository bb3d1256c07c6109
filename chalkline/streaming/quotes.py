"""Streaming jobs that maintain tables from live bookmaker quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import utc_hour
from chalkline.operators.ordering import latest_per_key, running_aggregate
from chalkline.plans.quotes import MARKET_KEY, QUOTE_ORDER, get_priced_quotes
from chalkline.sources.readers import read_stream
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.runner import append_and_read_groups, maintain

GAME_HOUR_KEY = ["game_pk", "window_start"]


def stream_latest_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the latest quote per game and bookmaker. A suspended market has a null line.

    Quotes are ordered by event time, not arrival time. The streaming state is one quote per market.
    """
    table = Warehouse(spark, warehouse).keyed_table(
        "live_odds_board", MARKET_KEY, "game_pk"
    )
    quotes = read_stream(spark, data_dir, "odds_quotes", files_per_batch).select(
        *MARKET_KEY, "quote_id", "quoted_at", "total_line", "over_price", "under_price"
    )
    return maintain(
        table,
        latest_per_key(quotes, MARKET_KEY, QUOTE_ORDER),
        table.merge,
        poll_seconds,
    )


def find_line_moves(quotes: DataFrame) -> DataFrame:
    """Return quotes that changed the bookmaker's line. Expects deduplicated priced quotes."""
    with_quote_struct = quotes.withColumn(
        "previous", F.struct(*QUOTE_ORDER, "total_line")
    )
    with_previous = running_aggregate(
        with_quote_struct, MARKET_KEY, QUOTE_ORDER, ["previous"], F.max, inclusive=False
    )
    line = F.col("total_line")
    previous_line = F.col("previous.total_line")
    return with_previous.filter(line != previous_line).select(
        "quote_id",
        *MARKET_KEY,
        "quoted_at",
        previous_line.alias("previous_line"),
        line,
        (line - previous_line).alias("move"),
        "in_play",
    )


def stream_line_moves(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Record every change in a bookmaker's line, ignoring suspensions.

    A late-arriving quote is placed in event-time order, so it can insert, update or delete a move.
    """
    store = Warehouse(spark, warehouse)
    table = store.keyed_table("live_line_moves", ["quote_id"], "game_pk")
    log_table = store.append_table("live_line_moves_log", ["quote_id"], "game_pk")

    def apply_batch(batch: DataFrame) -> None:
        history = append_and_read_groups(log_table, batch, MARKET_KEY)
        table.replace_part(find_line_moves(history), history.select(*MARKET_KEY))

    quotes = get_priced_quotes(
        read_stream(spark, data_dir, "odds_quotes", files_per_batch)
    )
    quotes = quotes.select(*MARKET_KEY, *QUOTE_ORDER, "total_line", "in_play")
    return maintain(table, quotes, apply_batch, poll_seconds)


def summarize_hours(quotes: DataFrame) -> DataFrame:
    """Aggregate deduplicated priced quotes into counts and line statistics per game and hour."""
    quote_struct = F.struct(*QUOTE_ORDER, "total_line")
    return quotes.groupBy(*GAME_HOUR_KEY).agg(
        F.count("*").alias("quotes"),
        F.count_distinct("bookmaker").alias("bookmakers"),
        F.min(quote_struct)["total_line"].alias("first_line"),
        F.min("total_line").alias("low_line"),
        F.max("total_line").alias("high_line"),
        F.max(quote_struct)["total_line"].alias("last_line"),
    )


def stream_odds_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain quote activity and the first, low, high and last line per game and UTC hour.

    Windows are never finalized: a late quote updates its window whenever it arrives.
    """
    store = Warehouse(spark, warehouse)
    table = store.keyed_table("live_odds_hours", GAME_HOUR_KEY, "game_pk")
    log_table = store.append_table("live_odds_hours_log", ["quote_id"], "game_pk")

    def apply_batch(batch: DataFrame) -> None:
        table.merge(
            summarize_hours(append_and_read_groups(log_table, batch, GAME_HOUR_KEY))
        )

    quotes = get_priced_quotes(
        read_stream(spark, data_dir, "odds_quotes", files_per_batch)
    )
    window_start = utc_hour("quoted_at").alias("window_start")
    quotes = quotes.select(*MARKET_KEY, *QUOTE_ORDER, "total_line", window_start)
    return maintain(table, quotes, apply_batch, poll_seconds)

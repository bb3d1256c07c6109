"""Historical analysis of bookmakers' live quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.betting import total_label
from chalkline.functions.pitch import pitch_order_key, post_pitch_total_runs
from chalkline.operators.ordering import running_aggregate
from chalkline.operators.skew import find_hot_keys, salted_join
from chalkline.plans.games import get_final_scores
from chalkline.sources.readers import read_pitches, read_table

MARKET_KEY = ["game_pk", "bookmaker"]
QUOTE_ORDER = ["quoted_at", "quote_id"]


def get_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a non-null line, flagged ``in_play`` if the game had started."""
    priced = quotes.dropna(subset=["total_line"])
    return priced.withColumn("in_play", F.col("quoted_at") >= F.col("starts_at"))


def get_bookmaker_lines(quotes: DataFrame) -> DataFrame:
    """Return the pregame opening line, closing line and closing prices per game and bookmaker."""
    quote = F.struct(*QUOTE_ORDER, "total_line", "over_price", "under_price")
    opening, closing = F.min(quote), F.max(quote)
    return (
        get_priced_quotes(quotes)
        .filter(~F.col("in_play"))
        .groupBy(*MARKET_KEY)
        .agg(
            opening["total_line"].alias("open"),
            closing["total_line"].alias("close"),
            closing["over_price"].alias("over_price"),
            closing["under_price"].alias("under_price"),
        )
    )


def compute_consensus_lines(quotes: DataFrame) -> DataFrame:
    """Compute each game's median pregame opening and closing lines across bookmakers."""
    bookmaker_lines = get_bookmaker_lines(quotes)
    # Median state stays small: Spark keeps a counter per distinct value; lines move in half runs.
    return bookmaker_lines.groupBy("game_pk").agg(
        F.count("*").alias("bookmakers"),
        F.median("open").alias("open_line"),
        F.median("close").alias("close_line"),
        F.min("close").alias("lowest_close"),
        F.max("close").alias("highest_close"),
    )


def closing_line_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into consensus opening and closing lines per game.

    Bookmakers are weighted equally, regardless of how many quotes they send.
    """
    return compute_consensus_lines(read_table(spark, data_dir, "odds_quotes"))


def live_quote_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each in-play quote with the score published as of the quote time and the bet outcome.

    This allows live bets to be backtested without look-ahead bias. A late-arriving pitch never
    reverts the score to an earlier state.
    """
    return enrich_in_play_quotes(
        read_table(spark, data_dir, "odds_quotes"), read_pitches(spark, data_dir)
    )


def enrich_in_play_quotes(
    quotes: DataFrame, pitches: DataFrame, **fields: Column
) -> DataFrame:
    """As-of join priced in-play quotes to the score and extra ``fields`` of the last known pitch.

    Pitches and quotes are unioned into one timeline per game, and the last pitch in game order is
    forward-filled. This avoids joining every quote to every pitch.
    """
    quotes = get_priced_quotes(quotes).filter("in_play")
    extra_columns = [column.alias(name) for name, column in fields.items()]
    state = F.struct(
        pitch_order_key(),
        "inning",
        post_pitch_total_runs().alias("runs"),
        *extra_columns,
    )
    pitch_rows = pitches.select(
        "game_pk", F.col("published_at").alias("at"), state.alias("known")
    )
    quote_rows = quotes.select(
        "game_pk", F.col("quoted_at").alias("at"), "quote_id", "total_line"
    )
    timeline = pitch_rows.unionByName(quote_rows.distinct(), allowMissingColumns=True)

    hot_keys = find_hot_keys(timeline, ["game_pk"])
    # Pitches have a null quote_id, so they sort before quotes with the same timestamp.
    order = ["at", F.asc_nulls_first("quote_id"), "known"]
    filled = running_aggregate(
        hot_keys.thin(timeline), ["game_pk"], order, ["known"], F.max, hot=hot_keys
    )
    enriched = filled.dropna(subset=["quote_id"])
    return salted_join(
        enriched, get_final_scores(pitches), ["game_pk"], "left", hot_keys
    ).select(
        "quote_id",
        "game_pk",
        F.col("at").alias("quoted_at"),
        "total_line",
        F.col("known.inning").alias("known_inning"),
        F.col("known.runs").alias("known_runs"),
        F.col("total_runs").alias("final_runs"),
        total_label("total_runs", "total_line").alias("label"),
        *[f"known.{name}" for name in fields],
    )

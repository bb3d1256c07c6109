"""Measure bookmaker reactions to runs by joining the live pitch and odds quote streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import MICROS_PER_SECOND, time_bucket
from chalkline.functions.pitch import PITCH_KEY
from chalkline.operators.skew import salted_join
from chalkline.session import materialize
from chalkline.sources.readers import read_stream
from chalkline.sources.warehouse import Warehouse
from chalkline.streaming.runner import maintain

REACTION_SECONDS = 600


def join_reaction_quotes(scores: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each scoring pitch to the same game's quotes from the next ten minutes.

    A matching quote falls in the pitch's ten-minute bucket or the next, so only those are joined.
    """
    pitch_bucket = time_bucket("published_at", REACTION_SECONDS)
    joined = salted_join(
        quotes.withColumn("slot", time_bucket("quoted_at", REACTION_SECONDS)),
        scores.withColumn("slot", F.explode(F.array(pitch_bucket, pitch_bucket + 1))),
        ["game_pk", "slot"],
    )
    delay_micros = F.unix_micros("quoted_at") - F.unix_micros("published_at")
    seconds_after = F.floor(delay_micros / MICROS_PER_SECOND).alias("seconds_after")
    in_window = joined.filter(
        delay_micros.between(0, REACTION_SECONDS * MICROS_PER_SECOND)
    )
    return in_window.select(
        *PITCH_KEY, "quote_id", "runs", "bookmaker", "total_line", seconds_after
    )


def stream_score_reactions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join every scoring pitch to the quotes made in the ten minutes after its publication.

    Either side may arrive arbitrarily late. Both are persisted to log tables, and each side's new
    rows are joined against the other side's log.
    """
    store = Warehouse(spark, warehouse)
    table = store.append_table(
        "live_score_reactions", [*PITCH_KEY, "quote_id"], "game_pk"
    )
    score_log = store.append_table("live_score_reactions_scores", PITCH_KEY, "game_pk")
    quote_log = store.append_table(
        "live_score_reactions_quotes", ["quote_id"], "game_pk"
    )

    runs = (F.col("post_bat_score") - F.col("bat_score")).alias("runs")
    pitches = read_stream(spark, data_dir, "pitches", files_per_batch)
    scores = pitches.select(*PITCH_KEY, "published_at", runs).filter(F.col("runs") > 0)
    quotes = read_stream(spark, data_dir, "odds_quotes", files_per_batch).select(
        "quote_id", "game_pk", "quoted_at", "bookmaker", "total_line"
    )

    def process_batch(batch: DataFrame) -> None:
        deduplicated = materialize(batch.distinct())
        new_scores = deduplicated.filter(F.isnull("quote_id")).select(*scores.columns)
        new_quotes = deduplicated.filter(F.isnotnull("quote_id")).select(
            *quotes.columns
        )
        score_log.append_new(new_scores)
        reactions = join_reaction_quotes(score_log.near(new_quotes), new_quotes)
        if quote_log.exists():
            reactions = materialize(
                reactions.union(
                    join_reaction_quotes(new_scores, quote_log.near(new_scores))
                )
            )
        table.append_new(reactions)
        quote_log.append_new(new_quotes)

    combined_stream = scores.unionByName(quotes, allowMissingColumns=True)
    return maintain(table, combined_stream, process_batch, poll_seconds)

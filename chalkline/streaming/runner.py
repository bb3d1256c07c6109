"""Run a streaming query that writes to a warehouse table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from chalkline.session import local_table, materialize
from chalkline.sources.tables import AppendTable, Table


def maintain(
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update ``table`` by calling ``process_batch`` on each micro-batch, then return its contents.

    By default this processes the available files and returns. With ``poll_seconds`` it polls for
    new files until the query is stopped. Progress is checkpointed next to the table, so the next
    run resumes where this one ended.
    """
    trigger = {"processingTime": f"{poll_seconds} seconds"} if poll_seconds else None
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .outputMode("update")
        .option("checkpointLocation", f"{table.path}_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        process_batch(local_table(stream.sparkSession, [], stream.schema))
    return table.read()


def append_and_read_groups(
    log_table: AppendTable, batch: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Append a batch to ``log_table`` and return all distinct rows of the affected groups."""
    if not log_table.exists():
        # The log will hold only this first batch (usually the whole backlog), so skip filtering.
        log_table.append_new(batch)
        return log_table.read()
    materialized_batch = materialize(batch)
    log_table.append_new(materialized_batch)
    return materialize(log_table.matching(materialized_batch.select(*group_keys)))

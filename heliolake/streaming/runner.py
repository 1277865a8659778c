"""Helpers for running streaming queries that keep their state in lake tables.

Captures can arrive days late and must not be dropped, so no watermark can be used to evict state
and Spark's state store would grow without bound. Instead, these jobs merge each micro-batch into
date-partitioned tables, touching only the partitions affected by the batch.
Every update is idempotent, so Spark can safely replay an incomplete micro-batch after a restart.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heliolake.sources.lake import Lake

BatchHandler = Callable[[DataFrame, Lake], None]


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    lake: Lake,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``handler`` to each micro-batch, resuming from the checkpoint for ``name``.

    With a trigger interval such as ``"5 minutes"``, the query runs until stopped. Otherwise it ends
    after processing all available input. Spark cannot prune columns based on what ``handler``
    reads, so select the required columns on ``stream_df`` to avoid scanning the rest.
    """
    root = lake.root
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, _: handler(df, Lake(df.sparkSession, root))
        )
        .option("checkpointLocation", f"{root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def run(
    stream_df: DataFrame,
    handler: BatchHandler,
    lake: Lake,
    name: str,
    every: str | None = None,
) -> None:
    """Start a streaming query with :func:`start` and block until it terminates."""
    query = start(stream_df, handler, lake, name, every)
    try:
        query.awaitTermination()
    finally:
        query.stop()

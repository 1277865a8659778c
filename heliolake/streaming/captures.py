"""Streaming jobs that ingest captures and sessionise them to detect polling gaps."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from heliolake import schemas
from heliolake.functions import utc
from heliolake.ingest.vintages import read_captures, store_captures
from heliolake.operators.latest import newest_per_key
from heliolake.schemas import CAPTURE_KEY, REGION_KEY
from heliolake.sources.bronze import VINTAGES
from heliolake.sources.lake import Lake, Table
from heliolake.sources.scratch import staged
from heliolake.sources.tables import stream_table
from heliolake.streaming import runner

# A gap between captures longer than this ends a session.
SESSION_GAP = 4 * utc.HOUR

CAPTURE_TIMES = Table(
    "silver",
    "capture_times",
    schemas.REGION | {"captured_at_utc": "timestamp"},
    partition_by=["date"],
    order_by=CAPTURE_KEY,
    dated_by="captured_at_utc",
)
_SESSION_SCHEMA = schemas.REGION | schemas.timestamp_columns(
    "session_start", "session_end"
)
_SESSION_KEY = [*REGION_KEY, "session_start"]
_SESSION_TABLE_OPTIONS = {
    "columns": _SESSION_SCHEMA | {"captures": "bigint"},
    "partition_by": ["date"],
    "order_by": _SESSION_KEY,
    "dated_by": "session_end",
}
# SESSION_DAYS holds end-of-day snapshots of each session; SESSIONS holds its current state.
SESSION_DAYS = Table("silver", "capture_session_days", **_SESSION_TABLE_OPTIONS)
SESSIONS = Table("gold", "capture_sessions", **_SESSION_TABLE_OPTIONS, can_empty=True)


def update_sessions(captures: DataFrame, lake: Lake) -> None:
    """Merge a batch of captures into the sessions table.

    Sessions are recomputed from the snapshot of the day before the batch's earliest date. A
    late-arriving capture can therefore merge two sessions, and no older partition is read or written.
    """
    with staged(captures.select(*CAPTURE_KEY).distinct()) as capture_times_df:
        lake.append_new(CAPTURE_TIMES, capture_times_df, CAPTURE_KEY, stored=True)
        start_date = capture_times_df.agg(F.min(utc.date("captured_at_utc"))).first()[0]
    if start_date is None:
        return
    snapshot_date = start_date - timedelta(days=1)
    snapshot_df = (
        lake.read_since(SESSION_DAYS, snapshot_date)
        .filter(col("date") == snapshot_date)
        .drop("date")
    )
    with staged(
        extend_sessions(snapshot_df, lake.read_since(CAPTURE_TIMES, start_date))
    ) as daily_df:
        lake.replace(SESSION_DAYS, daily_df.filter(col("date") > snapshot_date))
        lake.replace(
            SESSIONS,
            newest_per_key(daily_df, _SESSION_KEY, "session_end"),
            over=daily_df,
        )


def extend_sessions(snapshot_df: DataFrame, capture_times_df: DataFrame) -> DataFrame:
    """Extend sessions with later, distinct captures, returning one row per session and ``date``.

    A session cannot split within an hour, so captures are pre-aggregated to at most one row per
    region and hour before the window functions run.
    """
    aggregations = [
        F.max("session_end").alias("session_end"),
        F.sum("captures").alias("captures"),
    ]
    hourly_df = (
        capture_times_df.selectExpr(
            *REGION_KEY, "captured_at_utc AS session_end", "1 AS captures"
        )
        .groupBy(*REGION_KEY, utc.interval_index("session_end", utc.HOUR).alias("hour"))
        .agg(F.min("session_end").alias("session_start"), *aggregations)
    )
    region_window = Window.partitionBy(*REGION_KEY).orderBy("session_end")
    gap_s = utc.seconds_between(lag("session_end").over(region_window), "session_start")
    new_session_start = when(gap_s <= SESSION_GAP, None).otherwise(col("session_start"))
    cumulative_window = Window.partitionBy(*_SESSION_KEY).orderBy("date")
    return (
        snapshot_df.unionByName(hourly_df.drop("hour"))
        .withColumn("opening", new_session_start)
        .withColumn("session_start", F.max("opening").over(region_window))
        .groupBy(*_SESSION_KEY, utc.date("session_end").alias("date"))
        .agg(*aggregations)
        .withColumn("captures", F.sum("captures").over(cumulative_window))
    )


def vintage_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
    dataset: str = VINTAGES.name,
) -> DataFrame:
    """Stream captures into the vintage table, with no data loss or duplicates across restarts."""
    lake = Lake(spark, root)
    table = VINTAGES.named(dataset)
    responses_df = stream_table(spark, data_dir, "capture_replies")
    runner.run(responses_df, partial(store_captures, table=table), lake, dataset, every)
    return read_captures(lake, table)


def capture_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each region's continuous polling sessions, since gaps between them mean lost data."""
    lake = Lake(spark, root)
    captures = stream_table(spark, data_dir, "vintages").select(*CAPTURE_KEY)
    runner.run(captures, update_sessions, lake, SESSIONS.name, every)
    return lake.read(SESSIONS).select(*SESSIONS.columns)

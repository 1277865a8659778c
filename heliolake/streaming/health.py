"""Streaming job that counts API calls by service, hour and outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from heliolake.functions import utc
from heliolake.plans.endpoints import GENERATION_SERVICE
from heliolake.sources.lake import Lake, Table
from heliolake.sources.tables import stream_table
from heliolake.streaming import runner

# The first five conditions are mutually exclusive and together cover all calls.
_STATUS_CONDITIONS = {
    "succeeded": "status = 200",
    "throttled": "status = 429",
    "server_errors": "status >= 500",
    "no_answer": "status IS NULL",
    "other_errors": "status < 500 AND status NOT IN (200, 429)",
    "retries": "attempt > 1",
}
_CALL_SCHEMA = {
    "reply_id": "bigint",
    "fetched_at": "timestamp",
    "attempt": "int",
    "status": "int",
}

CALLS = Table(
    "silver",
    "calls",
    {"service": "string"} | _CALL_SCHEMA,
    partition_by=["date"],
    dated_by="fetched_at",
)
FETCH_HEALTH = Table(
    "gold",
    "fetch_health",
    {"service": "string", "hour_start": "timestamp"}
    | dict.fromkeys(["calls", *_STATUS_CONDITIONS], "bigint"),
    partition_by=["date"],
    order_by=["service", "hour_start"],
    dated_by="hour_start",
)


def union_call_logs(
    weather_responses_df: DataFrame, generation_responses_df: DataFrame
) -> DataFrame:
    """Union the weather and generation call logs, excluding response bodies."""
    weather_df = weather_responses_df.select(
        col("source").alias("service"), *_CALL_SCHEMA
    )
    generation_df = generation_responses_df.select(
        lit(GENERATION_SERVICE).alias("service"), *_CALL_SCHEMA
    )
    return weather_df.unionByName(generation_df)


def update_health(calls: DataFrame, lake: Lake) -> None:
    """Append new calls, then recompute the hourly counts for the affected dates."""
    lake.append_new(CALLS, calls.distinct(), ["service", "reply_id"])
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _STATUS_CONDITIONS.items()
    ]
    hourly_df = (
        lake.read_touched(CALLS, calls)
        .groupBy("service", utc.floor_to("fetched_at", utc.HOUR).alias("hour_start"))
        .agg(count("*").alias("calls"), *counts)
    )
    lake.replace(FETCH_HEALTH, hourly_df)


def fetch_health_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly throttling and failure metrics for each service."""
    lake = Lake(spark, root)
    calls = union_call_logs(
        stream_table(spark, data_dir, "weather_replies"),
        stream_table(spark, data_dir, "generation_replies"),
    )
    runner.run(calls, update_health, lake, FETCH_HEALTH.name, every)
    return lake.read(FETCH_HEALTH).select(*FETCH_HEALTH.columns)

"""Identify the data that still needs to be fetched."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from heliolake import settled
from heliolake.functions import utc
from heliolake.operators.joins import sort_merge_join
from heliolake.operators.runs import find_runs
from heliolake.payloads.generation import inspect_generation
from heliolake.payloads.replies import repartition_for_parsing
from heliolake.plans.chunks import split_into_chunks
from heliolake.plans.requests import is_cache_enabled
from heliolake.schemas import HTTP_OK, OK, SERIES_KEY
from heliolake.settled import DAY_AHEAD, GROUND_TRUTH
from heliolake.sources.tables import read_tables

# Earliest date available in the weather API's previous runs archive.
PREVIOUS_RUNS_SINCE = date(2024, 1, 1)
_HOURS_PER_DAY = 24


def chunks_to_fetch(specs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the chunks that a resumed backfill must request, each with a ``reason``.

    A chunk is complete once any of its responses has status 200 and a valid body, unless its
    spec disables caching.
    """
    chunk_key = ["spec_id", "chunk_no"]
    is_http_ok = col("status").eqNullSafe(HTTP_OK)
    progress = (
        inspect_generation(repartition_for_parsing(responses))
        .select("reply_id", *chunk_key, "status", "verdict")
        .distinct()
        .groupBy(*chunk_key)
        .agg(
            count("*").alias("replies"),
            bool_or(is_http_ok).alias("answered"),
            bool_or(is_http_ok & (col("verdict") == OK)).alias("landed"),
        )
    )
    reason = (
        when(~is_cache_enabled(), "uncached")
        .when(isnull("landed"), "never_sent")
        .when(~col("answered"), "failed")
        .when(~col("landed"), "bad_body")
    )
    return (
        split_into_chunks(specs)
        .join(progress, chunk_key, "left")
        .select(
            *chunk_key,
            "chunk_start",
            "chunk_end",
            coalesce("replies", lit(0)).alias("replies"),
            reason.alias("reason"),
        )
        .filter(isnotnull("reason"))
    )


def weather_to_fetch(periods: DataFrame, weather_hours: DataFrame) -> DataFrame:
    """Return the date ranges in which a supply point has generation but incomplete radiation data.

    Each day with generation needs reanalysis and, where the archive covers it, a day-ahead forecast.
    """
    day = utc.floor_to("time", utc.DAY).alias("day")
    series = array(GROUND_TRUTH.as_struct(), DAY_AHEAD.as_struct())
    required_days = (
        settled.filter_supply_points(periods)
        .select("region_id", day)
        .distinct()
        .select("*", inline(series))
        .filter(GROUND_TRUTH.matches() | (utc.date("day") >= lit(PREVIOUS_RUNS_SINCE)))
    )
    daily_counts = (
        settled.weather(
            weather_hours.filter(GROUND_TRUTH.matches() | DAY_AHEAD.matches()),
            "shortwave_radiation",
        )
        .groupBy(*SERIES_KEY, day)
        .agg(count("shortwave_radiation").alias("hours"))
    )
    incomplete_days = (
        sort_merge_join(required_days, daily_counts, [*SERIES_KEY, "day"], "left")
        .withColumn("missing_hours", _HOURS_PER_DAY - coalesce("hours", lit(0)))
        .filter(col("missing_hours") > 0)
    )
    runs = find_runs(
        incomplete_days,
        SERIES_KEY,
        max_step=utc.DAY,
        totals=["missing_hours"],
        time="day",
    )
    return runs.select(
        *SERIES_KEY,
        utc.date("first_time").alias("start_date"),
        utc.date("last_time").alias("end_date"),
        "missing_hours",
    )


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks that an interrupted backfill still has to fetch, and why."""
    return chunks_to_fetch(
        *read_tables(spark, data_dir, "generation_specs", "generation_replies")
    )


def weather_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weather loads needed to fill gaps on days with generation data."""
    return weather_to_fetch(
        *read_tables(spark, data_dir, "generation_periods", "weather_hours")
    )

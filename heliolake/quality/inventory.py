"""Coverage and duplicate key audits of stored weather and generation rows, before deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofmonth,
    expr,
    last_day,
    trunc,
)

from heliolake.functions import utc
from heliolake.schemas import MEASURES, WEATHER_VARIABLES
from heliolake.sources.tables import read_tables

_SERIES_COLUMNS = ["dataset", "kind", "lead_days", "region_id"]
_ROWS_PER_DAY = "IF(dataset = 'weather', 24, 48)"


def union_stored_rows(weather_hours: DataFrame, periods: DataFrame) -> DataFrame:
    """Union the weather and generation rows, with the source or entity type as ``kind``.

    ``version`` is a hash of all value columns. It is only compared across loads of the same
    series and timestamp, so 64 bits are sufficient.
    """
    common_columns = ("region_id", "time", "fetched_at")
    weather = weather_hours.selectExpr(
        "'weather' AS dataset",
        "source AS kind",
        "lead_days",
        *common_columns,
        _version_hash_expr(WEATHER_VARIABLES),
    )
    generation = periods.selectExpr(
        "'generation' AS dataset",
        "entity_type AS kind",
        "0 AS lead_days",
        *common_columns,
        _version_hash_expr(MEASURES),
    )
    return weather.unionByName(generation)


def monthly_coverage(df: DataFrame) -> DataFrame:
    """Compute the row count, distinct timestamp count and coverage ratio per series and month."""
    expected_periods = dayofmonth(last_day("month")) * expr(_ROWS_PER_DAY)
    daily_stats = df.groupBy(*_SERIES_COLUMNS, utc.date("time").alias("date")).agg(
        count("*").alias("row_count"),
        utc.count_distinct_slots("time").alias("periods"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return (
        daily_stats.groupBy(*_SERIES_COLUMNS, trunc("date", "month").alias("month"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("periods").alias("periods"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn("coverage", col("periods") / expected_periods)
        .withColumn("month", utc.month_label(col("month")))
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return duplicate timestamps per series, with counts of ``loads`` and distinct ``versions``.

    One version indicates harmless duplicates; more than one indicates conflicting values.
    """
    key = [*_SERIES_COLUMNS, "time"]
    # Each load has one version per key, so per-version load counts sum without double counting.
    return (
        df.groupBy(*key, "version")
        .agg(
            count("*").alias("row_count"),
            count_distinct("fetched_at").alias("loads"),
            F.max("fetched_at").alias("fetched_at"),
        )
        .groupBy(*key)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("loads").alias("loads"),
            count("*").alias("versions"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .filter(col("row_count") > 1)
    )


def month_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and coverage of every weather and generation series by month."""
    return monthly_coverage(_read_stored_rows(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, distinguishing identical values from conflicting ones."""
    return find_duplicate_keys(_read_stored_rows(spark, data_dir))


def _read_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_stored_rows(
        *read_tables(spark, data_dir, "weather_hours", "generation_periods")
    )


def _version_hash_expr(columns: Sequence[str]) -> str:
    # xxhash64 skips nulls, so include a null indicator for each column.
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)}) AS version"

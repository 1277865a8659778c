"""Split date ranges into chunks within the generation API's limit, and merge overlapping ranges."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
)

from heliolake.plans.checks import check_generation_specs, filter_valid_specs
from heliolake.schemas import REGION_KEY
from heliolake.sources.tables import read_table

# Maximum days per request, safely under the API's limit of 366.
CHUNK_DAYS = 365


def split_into_chunks(specs: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Split each spec's inclusive date range into consecutive chunks from its start date.

    Adds a 1-based ``chunk_no`` and the inclusive ``chunk_start`` and ``chunk_end``. A reversed
    range produces no chunks.
    """
    chunk_numbers = sequence(lit(1), _chunk_count(chunk_days).cast("int"))
    return (
        filter_valid_specs(check_generation_specs(specs))
        .withColumn("chunk_no", explode(chunk_numbers))
        .withColumn(
            "chunk_start", date_add("start_date", (col("chunk_no") - 1) * chunk_days)
        )
        .withColumn(
            "chunk_end", least(date_add("chunk_start", chunk_days - 1), "end_date")
        )
    )


def merge_ranges(specs: DataFrame) -> DataFrame:
    """Merge each region's overlapping or adjacent ranges, and count API calls before and after.

    Specs are pre-aggregated by start date, so a region's window partition holds at most one row
    per calendar day, regardless of the number of specs.
    """
    region_window = Window.partitionBy(*REGION_KEY).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        region_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_valid_specs(check_generation_specs(specs))
        .groupBy(*REGION_KEY, "start_date")
        .agg(
            count("*").alias("specs"),
            F.sum(_chunk_count()).alias("calls_before"),
            F.max("end_date").alias("end_date"),
        )
        .withColumn(
            "opens", when(datediff("start_date", prev_max_end) <= 1, 0).otherwise(1)
        )
        .withColumn("range_no", F.sum("opens").over(region_window))
        .groupBy(*REGION_KEY, "range_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("specs").alias("specs"),
            F.sum("calls_before").alias("calls_before"),
        )
        .withColumn("calls_after", _chunk_count())
        .drop("range_no")
    )


def range_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks of every generation spec."""
    chunks = split_into_chunks(read_table(spark, data_dir, "generation_specs"))
    return chunks.select("spec_id", "chunk_no", *REGION_KEY, "chunk_start", "chunk_end")


def backfill_range_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backfill ranges of each region, so that no day is requested twice."""
    return merge_ranges(read_table(spark, data_dir, "generation_specs"))


def _chunk_count(chunk_days: int = CHUNK_DAYS) -> Column:
    return floor(datediff("end_date", "start_date") / chunk_days) + 1

"""Rebuild the bronze layer from an archive of raw responses, without calling any service.

The archive has one directory of JSON Lines files per dataset. Each line is one response, with
its body stored as raw text.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from heliolake.functions import utc
from heliolake.ingest.vintages import store_captures
from heliolake.payloads.audits import validate_dataset
from heliolake.payloads.generation import decode_periods
from heliolake.payloads.replies import (
    union_datasets,
    decoded_once,
    quarantine,
    successful_replies,
)
from heliolake.payloads.weather import decode_hours
from heliolake.schemas import INPUT_TABLES, LINEAGE_COLUMNS, REPLY_TABLES, to_ddl
from heliolake.session import run_concurrently
from heliolake.sources.bronze import GENERATION, VINTAGES, WEATHER
from heliolake.sources.lake import Lake, Table
from heliolake.sources.scratch import new_scratch_folder
from heliolake.sources.tables import read_table

# Spark's default JSON timestamp format truncates to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def archive_answers(replies: DataFrame, raw_folder: str, dataset: str) -> None:
    """Append a dataset's successful responses to the archive."""
    writer = successful_replies(replies).write.mode("append")
    writer.json(f"{raw_folder}/{dataset}", timestampFormat=_TIMESTAMP_FORMAT)


def read_archive(spark: SparkSession, raw_folder: str, dataset: str) -> DataFrame:
    """Read a dataset's archived responses, failing on corrupt records to avoid silent data loss."""
    schema = to_ddl(INPUT_TABLES[REPLY_TABLES[dataset]])
    return spark.read.json(f"{raw_folder}/{dataset}", schema=schema, mode="FAILFAST")


def rebuild_bronze(raw_folder: str, lake: Lake) -> None:
    """Decode the archive into the three bronze tables. The rebuild is idempotent."""

    def overwrite_months(table: Table, decode: Callable[..., DataFrame]) -> None:
        responses = successful_replies(read_archive(lake.spark, raw_folder, table.name))
        with decoded_once(
            validate_dataset(responses, table.name), decode, LINEAGE_COLUMNS
        ) as (rows, rejected):
            quarantine(rejected, table.name, lake, stored=True)
            lake.replace(table, rows)

    run_concurrently(
        lake.spark,
        lambda: overwrite_months(WEATHER, decode_hours),
        lambda: overwrite_months(GENERATION, decode_periods),
        lambda: store_captures(read_archive(lake.spark, raw_folder, "vintage"), lake),
    )


def summarise_bronze(lake: Lake) -> DataFrame:
    """Return the row count, distinct response count and time range per bronze table and month."""
    tables = (WEATHER, GENERATION, VINTAGES)
    datasets = {
        table.name: lake.read_columns(table, "reply_id", "time") for table in tables
    }
    return (
        union_datasets(datasets, "reply_id", "time")
        .groupBy("dataset", utc.month_start("time").alias("month"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("reply_id").alias("replies"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .withColumn("month", utc.month_label(col("month")))
    )


def lake_rebuild(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    raw_folder: str | None = None,
) -> DataFrame:
    """Rebuild the bronze layer from an archive, created from the recorded responses by default."""
    lake = Lake(spark, root)
    if raw_folder is None:
        raw_folder = new_scratch_folder(spark, "archive").uri
        export_tasks = [
            partial(
                archive_answers, read_table(spark, data_dir, table), raw_folder, dataset
            )
            for dataset, table in REPLY_TABLES.items()
        ]
        run_concurrently(spark, *export_tasks)
    rebuild_bronze(raw_folder, lake)
    return summarise_bronze(lake)

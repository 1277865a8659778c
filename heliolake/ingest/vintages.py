"""Capture point-in-time snapshots of published generation data.

The service revises its values for hours and keeps only the latest version, so a lost or
overwritten capture cannot be refetched. The vintage table is therefore append-only.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from heliolake import schemas
from heliolake.functions import utc
from heliolake.operators.sizing import sized_for
from heliolake.payloads.generation import decode_periods, inspect_generation
from heliolake.payloads.replies import (
    with_fetched_at,
    flag_failed_calls,
    decoded_once,
    deduplicate_replies,
    quarantine,
)
from heliolake.session import run_concurrently
from heliolake.sources.bronze import VINTAGES
from heliolake.sources.lake import Lake, Table
from heliolake.sources.tables import read_seed, read_table


def store_captures(replies: DataFrame, lake: Lake, table: Table = VINTAGES) -> None:
    """Append valid captures that are not yet stored, and quarantine rejected responses.

    Each capture comes from its own response and is never served from the raw store. Existing rows
    are matched on ``reply_id`` and ``position``, so this also completes a partially written capture.
    """
    validated = flag_failed_calls(
        inspect_generation(with_fetched_at(deduplicate_replies(replies)))
    )
    lineage_cols = ["reply_id", "captured_at_utc"]
    with decoded_once(validated, decode_periods, lineage_cols) as (periods, rejected):
        run_concurrently(
            lake.spark,
            lambda: lake.append_new(
                table, periods, ["reply_id", "position"], stored=True
            ),
            lambda: quarantine(rejected, "vintage", lake, stored=True),
        )


def read_captures(lake: Lake, table: Table = VINTAGES) -> DataFrame:
    """Read the vintage table, including each row's source ``reply_id``."""
    return lake.read(table).select("reply_id", *schemas.VINTAGES)


def vintage_capture(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    dataset: str = VINTAGES.name,
) -> DataFrame:
    """Load the recorded captures into the append-only vintage table."""
    lake = Lake(spark, root)
    table = VINTAGES.named(dataset)
    store_captures(read_table(spark, data_dir, "capture_replies"), lake, table)
    return read_captures(lake, table)


def vintage_append(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    second_load_from: datetime = datetime(2025, 4, 1, 12, tzinfo=UTC),
    dataset: str = VINTAGES.name,
) -> DataFrame:
    """Append decoded captures in two batches, keeping duplicates; summarise by region and day."""
    lake = Lake(spark, root)
    table = VINTAGES.named(dataset)
    vintages = read_seed(data_dir, "vintages", lake, table)
    in_first_batch = col("captured_at_utc") < utc.timestamp_literal(second_load_from)
    with sized_for(vintages):
        lake.append(table, vintages.filter(in_first_batch))
        lake.append(table, vintages.filter(~in_first_batch))
    return (
        lake.read(table)
        .groupBy(*schemas.REGION_KEY, "capture_date")
        .agg(
            count_distinct("captured_at_utc").alias("captures"),
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum("generation_mw").alias("generation_sum"),
        )
    )

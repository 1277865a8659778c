"""Compaction of the small files that polling writes to the vintage table. Rows are unchanged."""

import math
from datetime import UTC, date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    pmod,
    substring_index,
    xxhash64,
)

from heliolake.functions import utc
from heliolake.functions.literals import typed_literal
from heliolake.operators.sizing import sized_for, estimate_task_count
from heliolake.schemas import CAPTURE_KEY
from heliolake.sources.bronze import VINTAGES
from heliolake.sources.files import Location
from heliolake.sources.lake import Lake, WriteLayout, Table
from heliolake.sources.scratch import materialize
from heliolake.sources.tables import read_seed

TARGET_MEGABYTES = 128.0


def count_files(lake: Lake, table: Table = VINTAGES) -> DataFrame:
    """Count ``files`` and ``bytes`` per ``capture_date``, with a ``digest`` of the file names."""
    files_df = (
        lake.read(table)
        .limit(0)
        .selectExpr("capture_date", "'' AS path", "0L AS length")
    )
    if Location(lake.spark, f"{lake.path(table)}/capture_date=*").matches_anything():
        files_df = lake.spark.read.format("binaryFile").load(lake.path(table))
    return files_df.groupBy(col("capture_date").cast("date")).agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.hex(bit_xor(xxhash64(substring_index("path", "/", -1)))).alias("digest"),
    )


def compact_daily_partitions(
    lake: Lake, cut_off_date: date, target_bytes: int, table: Table = VINTAGES
) -> None:
    """Rewrite each daily partition before the cut-off into files of about ``target_bytes``.

    Rewrites are journaled, so an interruption cannot lose or duplicate rows. A partition is
    skipped if it has few enough files, or if its files are unchanged since its last compaction.

    A file can hold tens of millions of rows, so it is built from ranges sorted by smaller tasks.
    """

    def get_marker(partition: Row) -> Location:
        partition_dir = f"{lake.path(table)}/capture_date={partition.capture_date}"
        return Location(
            lake.spark, f"{partition_dir}/_COMPACTED-{partition.digest}-{target_bytes}"
        )

    lake.recover(table)
    target_file_counts = {
        str(partition.capture_date): num_files
        for partition in count_files(lake, table)
        .filter(col("capture_date") < cut_off_date)
        .collect()
        if (num_files := math.ceil(partition.bytes / target_bytes)) < partition.files
        and not get_marker(partition).exists()
    }
    if not target_file_counts:
        return
    date_key = col("capture_date").cast("string")
    task_ranges = dict(
        zip(
            target_file_counts,
            zip(
                accumulate(target_file_counts.values(), initial=0),
                target_file_counts.values(),
            ),
        )
    )
    offset_and_count = typed_literal(task_ranges, "map<string,array<int>>")[date_key]
    task_id = offset_and_count[0] + pmod(F.hash(*CAPTURE_KEY), offset_and_count[1])
    existing_df = lake.read_dates(table, target_file_counts)
    sort_cols = [*table.partition_by, *table.order_by]
    with sized_for(existing_df):
        lake.rewrite(
            table.laid_out(WriteLayout.STREAMED),
            existing_df.repartitionByRange(
                *sort_cols, "captured_at_utc"
            ).sortWithinPartitions(*sort_cols),
            lambda df: df.repartitionById(sum(target_file_counts.values()), task_id),
        )
    for partition in (
        count_files(lake, table).filter(date_key.isin(*target_file_counts)).collect()
    ):
        get_marker(partition).touch()


def compact_vintages(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime,
    target_megabytes: float = TARGET_MEGABYTES,
    dataset: str = VINTAGES.name,
) -> DataFrame:
    """Compact the vintage table's partitions before a cut-off in the lake at ``data_dir``."""
    lake = Lake(spark, data_dir)
    table = VINTAGES.named(dataset)
    compact_daily_partitions(
        lake, cut_off.date(), round(target_megabytes * 2**20), table
    )
    return count_files(lake, table).drop("digest")


def vintage_compaction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cut_off: datetime = datetime(2025, 4, 5, tzinfo=UTC),
    target_megabytes: float = TARGET_MEGABYTES,
) -> DataFrame:
    """Write hourly capture files to simulate polling, compact older days, and report statistics."""
    lake = Lake(spark, root)
    vintages_df = read_seed(data_dir, "vintages", lake, VINTAGES)
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_task_count(vintages_df),
    )
    buckets_per_hour = math.ceil(num_tasks / 24)
    task_id = utc.slot_of_day("captured_at_utc", utc.HOUR) + 24 * pmod(
        F.hash(*CAPTURE_KEY), buckets_per_hour
    )
    hourly_df = vintages_df.repartitionById(24 * buckets_per_hour, task_id)
    lake.append(VINTAGES.laid_out(WriteLayout.UNSHUFFLED), hourly_df)
    before_df = materialize(
        count_files(lake).selectExpr("capture_date", "files AS files_before")
    )
    after_df = compact_vintages(spark, lake.root, cut_off, target_megabytes)
    row_stats_df = (
        lake.read(VINTAGES)
        .groupBy("capture_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct(*CAPTURE_KEY).alias("captures"),
            F.sum("generation_mw").alias("generation_sum"),
        )
    )
    is_compacted = (col("capture_date") < cut_off.date()).alias("compacted")
    return (
        before_df.select("capture_date", is_compacted, "files_before")
        .join(
            after_df.selectExpr("capture_date", "files AS files_after"), "capture_date"
        )
        .join(row_stats_df, "capture_date")
    )

"""Point-in-time snapshots and revision history, derived only from captures."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    least,
    row_number,
    sequence,
    when,
    xxhash64,
)

from heliolake import schemas, settled
from heliolake.functions import utc
from heliolake.operators.joins import sort_merge_join
from heliolake.operators.latest import order_key_ids_first, newest_per_key
from heliolake.operators.numbering import numbered
from heliolake.operators.runs import find_runs
from heliolake.operators.sizing import sized_for
from heliolake.plans.requests import CAPTURE_SPAN
from heliolake.schemas import CAPTURE_KEY, PERIOD_KEY, REGION_KEY
from heliolake.sources.lake import Lake, WriteLayout, Table
from heliolake.sources.tables import read_table

ORDERED_CAPTURES = Table(
    "silver",
    "ordered_captures",
    {
        **schemas.REGION,
        "position": "bigint",
        **schemas.timestamp_columns("time", "captured_at_utc"),
        "generation_mw": "double",
    },
    partition_by=["entity_type"],
    order_by=["region_id", "position"],
    layout=WriteLayout.SORTED,
)
REVISION_HISTORY = Table(
    "silver",
    "revision_history",
    {
        **schemas.PERIOD,
        "version": "int",
        "generation_mw": "double",
        **schemas.timestamp_columns("known_from", "known_to"),
        "captures": "bigint",
    },
    partition_by=["date"],
    order_by=[*PERIOD_KEY, "version"],
    dated_by="time",
)

# Time bucket size for distributing a period's 24 hours of captures across tasks.
_CAPTURE_BLOCK = 10 * utc.MINUTE
# Expected delay between the end of a period and the publication of its value.
PUBLICATION_DELAY = 15 * utc.MINUTE
# Time bucket size for the range join of periods to captures. Few publication delays exceed it.
_JOIN_BLOCK = 2 * utc.HOUR
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def get_snapshot_as_of(vintages: DataFrame, cut_off: datetime) -> DataFrame:
    """Return each period's latest capture at or before ``cut_off``, even if its value is null."""
    eligible_captures = vintages.filter(
        col("captured_at_utc") <= utc.timestamp_literal(cut_off)
    )
    return newest_per_key(eligible_captures, PERIOD_KEY, "captured_at_utc")


def store_in_time_order(vintages: DataFrame, lake: Lake) -> DataFrame:
    """Write all captured rows, including duplicates, with a per-region row number as ``position``.

    Each region's rows are sorted and contiguous. A large region spans multiple files.
    """
    captures = vintages.select(*PERIOD_KEY, "captured_at_utc", "generation_mw")
    region_key = order_key_ids_first(captures, REGION_KEY)
    sort_columns = ["time", "captured_at_utc"]
    with sized_for(captures), numbered(
        captures, region_key, sort_columns, "position"
    ) as ordered:
        return lake.publish(ORDERED_CAPTURES, ordered)


def read_in_time_order(lake: Lake, entity_type: str, region_id: int) -> DataFrame:
    """Read one region's history in order. File statistics let the scan skip other regions."""
    region_filter = (col("entity_type") == entity_type) & (
        col("region_id") == region_id
    )
    return lake.read(ORDERED_CAPTURES).filter(region_filter).orderBy("position")


def compact_versions(vintages: DataFrame) -> DataFrame:
    """Return one row per version of a period's value, with its validity interval (SCD Type 2).

    Consecutive equal values are first collapsed within short time buckets. This avoids skew from
    frequently polled periods, as only the collapsed runs are shuffled to a single task.
    """
    runs = find_runs(
        settled.deduplicate_captures(vintages, "generation_mw"),
        order_key_ids_first(vintages, PERIOD_KEY),
        same=["generation_mw"],
        time="captured_at_utc",
        block=_CAPTURE_BLOCK,
    )
    period_window = Window.partitionBy(*order_key_ids_first(runs, PERIOD_KEY)).orderBy(
        "first_time"
    )
    return runs.select(
        *PERIOD_KEY,
        row_number().over(period_window).alias("version"),
        "generation_mw",
        col("first_time").alias("known_from"),
        lead("first_time").over(period_window).alias("known_to"),
        col("length").alias("captures"),
    )


def find_late_figures(vintages: DataFrame) -> DataFrame:
    """Find periods published late, and count the captures that missed each while it was overdue.

    A period joins only to captures in the time buckets during which it was overdue. The one-day
    lookback limits the join fan-out to about fifty periods per capture.
    """
    first_seen = col("first_seen_at")
    due = col("due")
    captured_at = col("captured_at_utc")
    overdue = (
        settled.get_published_captures(vintages)
        .groupBy(*PERIOD_KEY)
        .agg(
            F.min(captured_at).alias("first_seen_at"),
            F.min("period_end_utc").alias("ended"),
        )
        .withColumn("due", utc.shift("ended", PUBLICATION_DELAY))
        .withColumn("until", least(first_seen, utc.shift("ended", CAPTURE_SPAN)))
        .filter(due < first_seen)
    )
    buckets = sequence(
        *[utc.interval_index(bound, _JOIN_BLOCK) for bound in ("due", "until")]
    )
    captures = vintages.select(*CAPTURE_KEY).distinct()
    return (
        sort_merge_join(
            overdue.withColumn("block", explode(buckets)),
            captures.withColumn("block", utc.interval_index(captured_at, _JOIN_BLOCK)),
            [*REGION_KEY, "block"],
        )
        .filter(captured_at.between(due, col("until")) & (captured_at < first_seen))
        .groupBy(*PERIOD_KEY, "first_seen_at")
        .agg(
            count("*").alias("missed_captures"),
            F.max(captured_at).alias("last_missed_at"),
        )
    )


def count_versions(vintages: DataFrame) -> DataFrame:
    """Count rows per day, and estimate daily and cumulative distinct published versions.

    Only daily HyperLogLog sketches are shuffled; the cumulative count comes from their union.
    """
    version_hash = when(
        isnotnull("updated_gmt"), xxhash64("region_id", "time", "updated_gmt")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("entity_type").orderBy("capture_date")
    )
    return (
        vintages.groupBy(
            "entity_type", utc.date("captured_at_utc").alias("capture_date")
        )
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(version_hash, _SKETCH_BITS).alias("sketch"),
        )
        .select(
            "entity_type",
            "capture_date",
            "row_count",
            hll_sketch_estimate("sketch").alias("versions"),
            hll_sketch_estimate(cumulative_sketch).alias("versions_to_date"),
        )
    )


def vintage_as_of(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = datetime(2025, 4, 1, 12, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the generation data available at ``cut_off``."""
    return get_snapshot_as_of(read_table(spark, data_dir, "vintages"), cut_off)


def time_order(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each region's capture history in time order, handling skew across regions."""
    return store_in_time_order(
        read_table(spark, data_dir, "vintages"), Lake(spark, root)
    )


def revision_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact overlapping captures into the silver revision history table."""
    vintages = read_table(spark, data_dir, "vintages")
    with sized_for(vintages):
        return Lake(spark, root).publish(REVISION_HISTORY, compact_versions(vintages))


def late_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods whose value was still missing from captures after it was due."""
    return find_late_figures(read_table(spark, data_dir, "vintages"))


def published_versions_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct versions in the captures, to see how much polling is redundant."""
    return count_versions(read_table(spark, data_dir, "vintages"))

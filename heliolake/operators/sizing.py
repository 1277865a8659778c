"""Partition sizing based on row counts.

Spark sizes tasks by compressed bytes. A time series row takes about five bytes on disk and
over a hundred in a sort or aggregation, so a default-sized task can need gigabytes of memory.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
    xxhash64,
)

from heliolake.session import scoped_settings, shuffle_partition_settings
from heliolake.sources.scratch import staged

ROWS_PER_TASK = 750_000
# Wide tables are sized by cell count. A sort uses eight bytes per cell, even for nulls.
CELLS_PER_TASK = 6_000_000
# With several small shuffle partitions per task, Spark coalesces them instead of splitting them.
_PARTITIONS_PER_TASK = 4
# Data still counts as clustered if file boundaries split its groups into up to 20% more fragments.
_MAX_PIECES_PER_GROUP = 1.2


def estimate_task_count(rows: DataFrame) -> int:
    """Return the number of tasks needed. Runs a count, so ``rows`` should be materialized or cheap."""
    return math.ceil(rows.count() / ROWS_PER_TASK)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, bounding the rows per task regardless of how many a file contains."""
    num_tasks = estimate_task_count(rows)
    return (
        rows.repartition(num_tasks, *rows.columns)
        if _exceeds_default_parallelism(rows, num_tasks)
        else rows
    ).distinct()


@contextmanager
def sized_for(rows: DataFrame) -> Iterator[None]:
    """Scale scan and shuffle parallelism to the row count for the duration of the ``with`` block."""
    spark = rows.sparkSession
    num_tasks = estimate_task_count(rows)
    settings = {
        **shuffle_partition_settings(spark, num_tasks),
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(num_tasks),
        # Only this setting controls how a large lake table partition is split across write tasks.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    }
    with scoped_settings(
        spark, settings if _exceeds_default_parallelism(rows, num_tasks) else {}
    ):
        yield


def size_shuffle_by_cells(
    rows: DataFrame, extra_tasks: int = 0
) -> AbstractContextManager[None]:
    """Like :func:`sized_for`, but by cell count for wide rows, plus ``extra_tasks`` for other inputs."""
    spark = rows.sparkSession
    num_tasks = math.ceil(rows.count() / _rows_per_task(rows)) + extra_tasks
    settings = {
        **shuffle_partition_settings(spark, _PARTITIONS_PER_TASK * num_tasks),
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(num_tasks),
    }
    return scoped_settings(
        spark, settings if _exceeds_default_parallelism(rows, num_tasks) else {}
    )


def limit_rows_per_file(rows: DataFrame) -> AbstractContextManager[None]:
    """Cap files written inside the ``with`` block at the per-task row limit for this column count."""
    settings = {"spark.sql.files.maxRecordsPerFile": str(_rows_per_task(rows))}
    return scoped_settings(rows.sparkSession, settings)


@contextmanager
def shared_out(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield materialized rows under :func:`size_shuffle_by_cells`, splitting oversized partitions.

    A scan cannot split a row group, so data in large row groups is first staged as smaller files.
    """
    with size_shuffle_by_cells(rows):
        partition_counts = rows.groupBy(spark_partition_id()).count()
        if partition_counts.filter(col("count") > ROWS_PER_TASK).isEmpty():
            yield rows
        else:
            with limit_rows_per_file(rows), staged(rows) as staged_df:
                yield staged_df


def arrive_grouped(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether the rows are already clustered well enough by ``key`` to skip a shuffle.

    This holds if few groups span partitions, every core has a partition, and none is oversized.
    Group counts are estimated with a HyperLogLog sketch per partition, as an exact count of
    scattered groups would itself be a large shuffle. Scans ``rows``, so it should be materialized.
    """
    partition_stats = rows.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), hll_sketch_agg(xxhash64(*key)).alias("groups")
    )
    num_partitions, max_rows, num_fragments, num_groups = partition_stats.agg(
        count("*"),
        F.max("size"),
        F.sum(hll_sketch_estimate("groups")),
        hll_sketch_estimate(hll_union_agg("groups")),
    ).first()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        num_partitions >= num_cores
        and max_rows <= ROWS_PER_TASK
        and num_fragments <= _MAX_PIECES_PER_GROUP * num_groups
    )


def _rows_per_task(rows: DataFrame) -> int:
    return math.ceil(CELLS_PER_TASK / len(rows.columns))


def _exceeds_default_parallelism(rows: DataFrame, num_tasks: int) -> bool:
    """Return whether ``num_tasks`` exceeds Spark's default of one task per core."""
    return num_tasks > rows.sparkSession.sparkContext.defaultParallelism

"""Group consecutive rows into runs (gaps and islands), partitioned by time block.

A row continues the current run if it comes at most ``max_step`` seconds after the key's
previous row and matches it in the ``same`` columns. Timestamps must be unique per key.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lag, lead, lit, when

from heliolake.functions import utc
from heliolake.operators.latest import order_key_ids_first
from heliolake.operators.windows import DEFAULT_BLOCK_SECONDS


def find_runs(
    rows: DataFrame,
    key: Sequence[str],
    *,
    max_step: int | None = None,
    same: Sequence[str] = (),
    totals: Sequence[str] = (),
    time: str = "time",
    block: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Return one row per run, with ``first_time``, ``last_time``, ``length`` and summed ``totals``."""
    run_options = {"max_step": max_step, "same": same, "totals": totals}
    return merge_partial_runs(
        find_partial_runs(rows, key, time=time, block=block, **run_options),
        key,
        **run_options,
    )


def find_partial_runs(
    rows: DataFrame,
    key: Sequence[str],
    *,
    max_step: int | None = None,
    same: Sequence[str] = (),
    totals: Sequence[str] = (),
    time: str = "time",
    block: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Find the runs within each ``block``. Runs flagged ``at_edge`` may cross a block boundary."""
    block_window = Window.partitionBy(*order_key_ids_first(rows, key), "block").orderBy(
        time
    )
    previous_time = lag(time).over(block_window)
    is_continuation = isnotnull(previous_time) & _continues_run(
        previous_time, time, block_window, max_step, same
    )
    bucketed = rows.withColumn("block", utc.interval_index(time, block)).withColumn(
        "at_edge", isnull(previous_time) | isnull(lead(time).over(block_window))
    )
    return (
        _assign_run_ids(bucketed, is_continuation, block_window)
        .groupBy(*key, "block", "_run", *same)
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            count("*").alias("length"),
            F.max("at_edge").alias("at_edge"),
            *[F.sum(name).alias(name) for name in totals],
        )
        .drop("_run")
    )


def merge_partial_runs(
    partial_runs: DataFrame,
    key: Sequence[str],
    *,
    max_step: int | None = None,
    same: Sequence[str] = (),
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge the output of :func:`find_partial_runs` across block boundaries.

    Boundary runs, at most two per block, share one window partition per key. Interior runs are
    already complete and pass through, still partitioned by block.
    """
    boundary_window = Window.partitionBy(*key, "_lane").orderBy("first_time")
    previous_end = lag("last_time").over(boundary_window)
    is_new_block = lag("block").over(boundary_window) != col("block")
    is_continuation = is_new_block & _continues_run(
        previous_end, "first_time", boundary_window, max_step, same
    )
    with_partition_key = partial_runs.withColumn(
        "_lane", when(~col("at_edge"), col("block"))
    )
    return (
        _assign_run_ids(with_partition_key, is_continuation, boundary_window)
        .groupBy(*key, "_lane", "_run", *same)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *[F.sum(name).alias(name) for name in ("length", *totals)],
        )
        .drop("_lane", "_run")
    )


def _continues_run(
    previous_time: Column,
    time: str,
    window: WindowSpec,
    max_step: int | None,
    same: Sequence[str],
) -> Column:
    conditions = [col(name).eqNullSafe(lag(name).over(window)) for name in same]
    if max_step is not None:
        conditions.append(utc.seconds_between(previous_time, time) <= max_step)
    return reduce(and_, conditions, lit(True))


def _assign_run_ids(
    rows: DataFrame, is_continuation: Column, window: WindowSpec
) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_start_flag = rows.withColumn("_opens", when(is_continuation, 0).otherwise(1))
    return with_start_flag.withColumn("_run", F.sum("_opens").over(cumulative_window))

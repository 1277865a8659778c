"""Time series window operators that avoid processing a key's whole history in one task.

``Window.partitionBy(region)`` sorts an entire region in one partition. These operators partition
by key and time block instead, and exchange only the data needed across block boundaries.
Their results do not depend on the block size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from heliolake.functions import utc
from heliolake.operators.latest import order_key_ids_first

DEFAULT_BLOCK_SECONDS = 32 * utc.DAY
# At this ratio of block length to window frame length, about 6% of the rows are replicated.
_BLOCK_TO_FRAME_RATIO = 16


def span(df: DataFrame, time: str) -> tuple[Column, Column]:
    """Return the minimum and maximum ``time`` as literals, which allow predicate pushdown."""
    bounds = df.agg(F.min(unix_micros(time)), F.max(unix_micros(time))).first()
    min_time, max_time = (
        timestamp_micros(lit(bound).cast("bigint")) for bound in bounds
    )
    return min_time, max_time


def with_bounded_window(
    df: DataFrame,
    key: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
    time: str = "time",
    block: int | None = None,
) -> DataFrame:
    """Add window columns that look at most ``back`` seconds back and ``ahead`` seconds ahead.

    ``build_columns`` receives a window ordered by microseconds, to be framed with :func:`between`.
    Rows near a block boundary are replicated to the adjacent block; the copies are dropped afterwards.
    """
    block_seconds = block or max(
        DEFAULT_BLOCK_SECONDS, _BLOCK_TO_FRAME_RATIO * (back + ahead)
    )
    target_blocks = sequence(
        utc.interval_index(utc.shift(time, -ahead), block_seconds),
        utc.interval_index(utc.shift(time, back), block_seconds),
    )
    replicated = df.select(
        "*", unix_micros(time).alias("_at"), explode(target_blocks).alias("_block")
    )
    window = Window.partitionBy(*order_key_ids_first(df, key), "_block").orderBy("_at")
    return (
        replicated.withColumns(dict(build_columns(window)))
        .filter(col("_block") == utc.interval_index(time, block_seconds))
        .drop("_at", "_block")
    )


def between(window: WindowSpec, start: int, end: int) -> WindowSpec:
    """Frame a :func:`with_bounded_window` window from ``start`` to ``end`` seconds after each row."""
    return window.rangeBetween(start * 1_000_000, end * 1_000_000)


def value_at_offset(window: WindowSpec, column: str, offset: int) -> Column:
    """Return the value exactly ``offset`` seconds after each row, or null if no such row exists."""
    return first(column).over(between(window, offset, offset))


def carry_forward(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    *,
    into: str,
    time: str = "time",
    block: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add the last non-null ``column`` value from the key's earlier rows, with unbounded lookback.

    Each block is seeded with an extra row holding the last value from the preceding blocks,
    computed from one aggregate row per block. Timestamps must be non-null and unique
    per key.
    """
    key = order_key_ids_first(df, key)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*key).orderBy("_block").rowsBetween(*preceding_frame)
    )
    block_window = (
        Window.partitionBy(*key, "_block").orderBy(time).rowsBetween(*preceding_frame)
    )

    bucketed = df.withColumn("_block", utc.interval_index(time, block))
    seed_rows = (
        bucketed.groupBy(*key, "_block")
        .agg(max_by(column, when(isnotnull(column), col(time))).alias(column))
        .withColumn(column, last(column, ignorenulls=True).over(preceding_blocks))
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(into, last(column, ignorenulls=True).over(block_window))
        .filter(isnotnull(time))
        .drop("_block")
    )


def with_neighbours(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    *,
    time: str = "time",
    block: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add structs ``previous`` and ``next`` with ``columns`` of the key's adjacent rows.

    Timestamps must be unique per key. Only the first and last row of each block need values from
    another block, so only those rows are shuffled into a single window partition per key.
    """
    key = order_key_ids_first(df, key)
    values = struct(*columns)
    block_window = Window.partitionBy(*key, "_block").orderBy(time)
    boundary_window = Window.partitionBy(*key, "_lane").orderBy(time)
    return (
        df.withColumn("_block", utc.interval_index(time, block))
        .withColumns(
            {
                "previous": lag(values).over(block_window),
                "next": lead(values).over(block_window),
            }
        )
        .withColumn(
            "_lane", when(isnotnull("previous") & isnotnull("next"), col("_block"))
        )
        .withColumns(
            {
                "previous": coalesce("previous", lag(values).over(boundary_window)),
                "next": coalesce("next", lead(values).over(boundary_window)),
            }
        )
        .drop("_block", "_lane")
    )

"""As-of join implemented as a union and an ordered window, avoiding an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnotnull, isnull, last, max_by, struct, when

from heliolake.functions import utc
from heliolake.operators.windows import DEFAULT_BLOCK_SECONDS, with_bounded_window


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    within: int | None,
    block: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The right columns are null if there is no match, or if it is more than ``within`` seconds old.
    Right timestamps must be unique per key, and the two sides may share only the key columns.

    Each key is partitioned into time blocks of ``block`` seconds to spread it across tasks.
    """
    right_columns = [name for name in right.columns if name not in key]
    left_events = left.select("*", col(left_time).alias("_time"))
    right_events = right.select(
        *key, col(right_time).alias("_time"), struct(*right_columns).alias("_fact")
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True)

    if within is None:
        bucketed = _bucket_with_carry_forward(
            events, key, right_time, block or DEFAULT_BLOCK_SECONDS
        )
        block_window = Window.partitionBy(*key, "_block").orderBy("_time")
        matched = bucketed.withColumns(_latest_match(block_window))
    else:
        candidates = with_bounded_window(
            events, key, _latest_match, back=within, time="_time", block=block
        )
        within_tolerance = (
            utc.seconds_between(col("_match")[right_time], "_time") <= within
        )
        matched = candidates.withColumn("_match", when(within_tolerance, col("_match")))
    return matched.filter(isnull("_fact")).select(*left.columns, "_match.*")


def _bucket_with_carry_forward(
    events: DataFrame, key: Sequence[str], right_time: str, block: int
) -> DataFrame:
    """Assign time blocks and seed each with the latest earlier right row, via per-block aggregates."""
    bucketed = events.withColumn("_block", utc.interval_index("_time", block))
    preceding_blocks = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*key, "_block")
        .agg(max_by("_fact", col("_fact")[right_time]).alias("_fact"))
        .withColumn("_fact", last("_fact", ignorenulls=True).over(preceding_blocks))
        .filter(isnotnull("_fact"))
        .withColumn("_time", col("_fact")[right_time])
    )
    return bucketed.unionByName(seed_rows, allowMissingColumns=True)


def _latest_match(window: WindowSpec) -> dict[str, Column]:
    cumulative_window = window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return {"_match": last("_fact", ignorenulls=True).over(cumulative_window)}

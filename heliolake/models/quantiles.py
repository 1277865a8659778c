"""Per-group quantiles with shrinkage, so that estimates stay stable for small groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx

# Pseudo-count: the pooled quantiles carry the same weight as this many samples from a group.
_POOLED_WEIGHT = 10
# The relative rank error of percentile_approx is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def compute_shrunk_quantiles(
    df: DataFrame,
    value_col: Column,
    group_col: Column,
    num_groups: int,
    probabilities: Sequence[float],
    default: float,
) -> list[list[float]]:
    """Compute quantiles for each group in ``range(num_groups)``, shrunk towards the pooled ones.

    Empty groups get the pooled quantiles. If the input is empty, every quantile is ``default``.
    """
    rollup_rows = (
        df.select(group_col.alias("group"), value_col.alias("value"))
        .rollup("group")
        .agg(
            percentile_approx("value", list(probabilities), _ACCURACY), F.count("value")
        )
        .collect()
    )
    group_stats = {
        group_id: (quantiles, count)
        for group_id, quantiles, count in rollup_rows
        if count
    }
    pooled, _ = group_stats.get(None, ([default] * len(probabilities), 0))
    shrunk = []
    for group_id in range(num_groups):
        group_quantiles, count = group_stats.get(group_id, (pooled, 0))
        weight = count / (count + _POOLED_WEIGHT)
        shrunk.append(
            [
                pooled_q + weight * (group_q - pooled_q)
                for group_q, pooled_q in zip(group_quantiles, pooled)
            ]
        )
    return shrunk

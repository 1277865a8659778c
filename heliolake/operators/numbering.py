"""Distributed row numbering within groups of any size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from heliolake.operators.joins import lookup_join
from heliolake.sources.scratch import staged


@contextmanager
def numbered(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], into: str
) -> Iterator[DataFrame]:
    """Number each key's rows from 1 in ascending ``order``, nulls last. Keys must not be null.

    The input is range-partitioned and sorted, so a large group spans many partitions. A row's
    number is its position in its group within the partition plus the group's row count in earlier
    partitions. Ties are broken by input order, which spreads even identical rows; the input order
    must therefore be deterministic across task retries, as it is for a file scan.

    Range boundaries are sampled and the partitions are read twice, so they are staged in shared
    storage. The result is unordered and valid only inside the ``with`` block.
    """
    sort_columns = [*key, *[asc_nulls_last(name) for name in order], "_origin"]
    partitioned = (
        rows.withColumn("_origin", monotonically_increasing_id())
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(
            *rows.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_place"),
        )
    )
    with staged(partitioned) as staged_df:
        cumulative_count = F.sum("_size").over(
            Window.partitionBy(*key).orderBy("_slice")
        )
        offsets = (
            staged_df.groupBy(*key, "_slice")
            .agg(count("*").alias("_size"), F.max("_place").alias("_last"))
            .select(*key, "_slice", (cumulative_count - col("_last")).alias("_offset"))
        )
        row_number = (col("_place") + col("_offset")).alias(into)
        yield lookup_join(staged_df, offsets, [*key, "_slice"]).select(
            *rows.columns, row_number
        )

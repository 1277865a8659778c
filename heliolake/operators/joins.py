"""Joins whose strategy does not depend on Spark's table size estimates.

Those estimates come from compressed file sizes, and time series compress so well that Spark will
broadcast millions of rows that it estimates at a few megabytes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    expr,
    least,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from heliolake.operators.latest import order_key_ids_first
from heliolake.sources.scratch import materialize, staged

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20
# A key is salted once it holds more than 1 / _SALT_RESOLUTION of all rows.
_SALT_RESOLUTION = 10_000


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables with a sort-merge join, which can spill to disk."""
    joined = left.join(right.hint("merge"), order_key_ids_first(left, on), how)
    return joined.selectExpr(*on, *joined.columns[len(on) :])


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow lookup table with few rows per key.

    Measuring ``table`` triggers an action, so it should be materialized or cheap to compute. A
    small table is broadcast; otherwise the join is salted. The strategy affects only row order.
    """
    row_count, size_bytes = table.agg(
        count("*"), F.sum(_estimate_row_bytes(table))
    ).first()
    if row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(table), list(on), how)
    return salted_join(df, table, on, how)


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys of ``df`` to spread them over tasks.

    Keys are counted first. A hot key gets salts in proportion to its row count, and only hot keys
    are replicated in ``table``. Fewer than ``_SALT_RESOLUTION`` keys can be hot, which bounds the
    broadcast size.
    """
    join_key = struct(*on)
    partition_id = spark_partition_id()
    key_counts = (
        df.select(*on, partition_id.alias("_task"))
        .groupBy(*on)
        .agg(
            count("*").alias("_rows"),
            (F.max("_task") - F.min("_task") + 1).alias("_tasks"),
        )
    )
    with staged(key_counts) as staged_counts:
        total_rows = staged_counts.agg(F.sum("_rows")).first()[0] or 1
        # Salts derive from the input partition ID, so any beyond the key's partition range are unused.
        num_salts = least(
            ceil(col("_rows") / total_rows * _SALT_RESOLUTION), "_tasks"
        ).alias("_salts")
        hot_keys = materialize(
            staged_counts.select(join_key.alias("_hot"), num_salts).filter("_salts > 1")
        )

    def with_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side.join(
            broadcast(hot_keys), join_key == col("_hot"), "left"
        )
        return (
            with_salt_counts.fillna({"_salts": 1})
            .withColumn("_salt", expr(salt_expr))
            .drop("_hot", "_salts")
        )

    salted = with_salt(df.withColumn("_salt", partition_id), "_salt % _salts")
    replicated = with_salt(table, "explode(sequence(0L, _salts - 1))")
    return sort_merge_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate row size as eight bytes per column plus the string length of variable-width values."""
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampType)
    variable_columns = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    concatenated = concat_ws(
        "", *[table[name].cast("string") for name in variable_columns]
    )
    return octet_length(concatenated) + 8 * len(table.columns)

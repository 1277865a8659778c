"""Latest-row and top-N selection per key, reducing rows both before and after the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

# An aggregate shuffles the ordering value once per column. Above this limit, sorting is cheaper.
_MAX_AGGREGATED_COLUMNS = 8


def order_key_ids_first(rows: DataFrame, key: Sequence[str]) -> list[str]:
    """Reorder the key columns so that bigint IDs precede labels such as the source.

    Spark sorts by a fast prefix comparison on the first column and is slower on ties.
    """
    dtypes = dict(rows.dtypes)
    return sorted(key, key=lambda name: dtypes[name] != "bigint")


def newest_per_key(rows: DataFrame, key: Sequence[str], by: str) -> DataFrame:
    """Return the entire row with the highest ``by`` for each key, preserving null values.

    Rows that tie on the key and ``by`` must be exact duplicates.
    """
    value_columns = [name for name in rows.columns if name not in key and name != by]
    if len(value_columns) > _MAX_AGGREGATED_COLUMNS:
        return first_per_key(rows, key, [desc(by)])
    agg_exprs = [
        expr(f"max_by(`{name}`, `{by}`) AS `{name}`") for name in value_columns
    ]
    latest = rows.groupBy(*order_key_ids_first(rows, key)).agg(
        *agg_exprs, F.max(by).alias(by)
    )
    return latest.select(*rows.columns)


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_column``.

    For ``n`` up to 1,000 Spark applies the limit in every input partition, so a hot key shuffles
    no more rows than any other.
    """
    window = Window.partitionBy(*order_key_ids_first(rows, key)).orderBy(*order)
    return rows.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= n
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(rows, key, order, 1, "_rank").drop("_rank")

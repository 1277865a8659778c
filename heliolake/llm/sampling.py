"""Deterministic sampling from seeded row hashes, so task retries produce the same results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    to_json,
    xxhash64,
)

from heliolake.llm.frames import pack_rows
from heliolake.operators.joins import lookup_join
from heliolake.sources.scratch import materialize

_COPIES_PER_RUN = 1024


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def sample_by_key(df: DataFrame, key: str, target_rows: int, seed: int) -> DataFrame:
    """Sample approximately ``target_rows`` rows, or all rows if there are fewer.

    Rows with the same key are kept or dropped together.
    """
    return df.filter(uniform(lit(seed), key) * df.count() < target_rows)


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Deduplicate a downsampled DataFrame and cap it at ``max_rows`` and ``max_bytes`` of text.

    The result is a single partition in a deterministic pseudorandom order. Rows whose ``text``
    exceeds a tenth of ``max_bytes`` are skipped.
    """
    text_bytes = coalesce(octet_length("text"), lit(0))
    sort_keys = [xxhash64(*df.columns), *df.columns]
    limited_df = (
        df.filter(text_bytes * 10.0 <= max_bytes)
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    running_bytes = F.sum(text_bytes).over(
        Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    bounded_df = limited_df.withColumn("so_far", running_bytes).filter(
        col("so_far") <= max_bytes
    )
    return bounded_df.drop("so_far")


def with_random_keys(
    df: DataFrame, key: Sequence[str], seed: int, max_repeats: int
) -> DataFrame:
    """Pack each row alongside a random 64-bit ``draw`` shared by at most ``max_repeats`` rows.

    ``draw`` is a hash of the key. Hot keys with more than ``max_repeats`` rows, including null, are
    salted with the row content, and duplicate rows with a copy index. To avoid skew, duplicates are
    counted before any shuffle and then re-expanded across many tasks.
    """
    keyed_df = pack_rows(df, draw=xxhash64(lit(seed), *key))
    key_counts = keyed_df.groupBy("draw").count()
    hot_keys = materialize(key_counts.filter(col("count") > max_repeats).select("draw"))
    if hot_keys.isEmpty():
        return keyed_df
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = (
        lookup_join(keyed_df, hot_keys, ["draw"], "semi")
        .groupBy("row", "draw")
        .count()
        .withColumn("draw", xxhash64("draw", to_json("row"), col("row").cast("string")))
        .withColumn("run", expr(f"explode(sequence(0, count - 1, {_COPIES_PER_RUN}))"))
        .repartition(n_partitions, "draw", "run")
        .withColumn("last", least(col("run") + _COPIES_PER_RUN, "count") - 1)
        .withColumn("copy", explode(sequence("run", "last")))
        .select("row", xxhash64("draw", "copy").alias("draw"))
    )
    return materialize(salted_df).unionByName(
        lookup_join(keyed_df, hot_keys, ["draw"], "anti")
    )

"""Helpers for reading corpus tables and adding columns to DataFrames with arbitrary schemas.

Throughout the package, a result column replaces an input column of the same name, and every other
input column passes through unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from heliolake.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def with_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = "_" * (max(map(len, df.columns)) + 1)
    with_struct = df.withColumn(temp_name, struct_column)
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with operator columns."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(packed: DataFrame, *result_columns: str | Column) -> DataFrame:
    """Undo :func:`pack_rows` and add the given result columns."""
    if not result_columns:
        return packed.select("row.*")
    field_names = packed.schema["row"].dataType.names
    temp_name = "_" * (max(map(len, field_names)) + 1)
    unpacked = packed.select("row.*", struct(*result_columns).alias(temp_name))
    return with_fields(unpacked, col(temp_name)).drop(temp_name)

"""Readers for a job's input tables.

A data directory stores each table as ``<name>.parquet``, either a file or a directory. A lake
root can also be used as a data directory: input tables resolve to the equivalent bronze tables,
and a bronze table that has not been written yet is read as empty.
"""

from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, format_string, input_file_name, when
from pyspark.sql.types import StructField, StructType

from heliolake import schemas
from heliolake.operators.guards import RejectedInput, fail_on_any, require_schema
from heliolake.schemas import INPUT_TABLES, Schema, to_ddl
from heliolake.sources import bronze
from heliolake.sources.files import Location
from heliolake.sources.lake import Lake, Table

_LAKE_TABLES_BY_INPUT = {
    "weather_hours": [bronze.WEATHER],
    "generation_periods": [bronze.GENERATION],
    "vintages": [bronze.VINTAGES],
    "grid_regions": [bronze.REGIONS],
    "generation_specs": [bronze.GENERATION_SPECS],
    "capture_replies": [bronze.CAPTURE_REPLIES],
    "generation_replies": [bronze.raw_table("generation", schemas.GENERATION_CONTEXT)],
    "weather_replies": [
        bronze.raw_table("weather", schemas.WEATHER_CONTEXT),
        bronze.WEATHER_REPLIES,
    ],
}
# A sentinel value for each data type that never occurs in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'no such column'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.7976931348623157E308D",
    "timestamp": "TIMESTAMP'9999-12-30 00:00:00Z'",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    if tables := _resolve_lake_tables(spark, data_dir, name):
        return _union_to_input_schema(
            name, [Lake(spark, data_dir).read(table) for table in tables]
        )
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_seed(data_dir: str, name: str, lake: Lake, target: Table) -> DataFrame:
    """Read the seed rows for ``target``, returning no rows if the source is ``target`` itself."""
    seed_df = read_table(lake.spark, data_dir, name)
    source_path, _ = _resolve_path_and_partitions(lake.spark, data_dir, name)
    is_target = Location(lake.spark, source_path).is_same_as(
        Location(lake.spark, lake.path(target))
    )
    return seed_df.limit(0) if is_target else seed_df


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, raising if any of its files lacks a declared column or has the wrong type.

    Both checks run on the executors and use Parquet footer statistics to skip valid files.
    """
    path, partition_columns = _resolve_path_and_partitions(spark, data_dir, name)
    file_schema = _drop_columns(INPUT_TABLES[name], partition_columns)
    try:
        merged_df = spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        raise RejectedInput(
            f"the files of {name} disagree on the type of a column"
        ) from exc

    # Schema merging hides columns missing from only some files. Detect them with sentinel defaults.
    sentinels = {
        column: _MISSING_COLUMN_SENTINELS[dtype]
        for column, dtype in file_schema.items()
    }
    schema_with_defaults = StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": sentinels[field.name]},
            )
            for field in require_schema(merged_df, file_schema).schema
        ]
    )
    predicates = {
        column: f"`{column}` = {value}" for column, value in sentinels.items()
    }
    missing_columns = concat_ws(
        ", ", *[when(F.expr(expr), column) for column, expr in predicates.items()]
    )
    message = format_string("%s lacks %s", input_file_name(), missing_columns)
    with_defaults_df = spark.read.schema(schema_with_defaults).parquet(path)
    fail_on_any(with_defaults_df, F.expr(" OR ".join(predicates.values())), message)
    return read_table(spark, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a table's existing and new files, splitting any backlog into micro-batches."""

    def read_stream(schema: Schema, path: str, **options: bool) -> DataFrame:
        # With the default maxFileAge, Spark skips files more than a week older than the newest one.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(to_ddl(schema)).parquet(path, **options)

    def stream_lake_table(table: Table) -> DataFrame:
        if INPUT_TABLES[name].keys() & table.partition_by:
            return read_stream(table.schema, Lake(spark, data_dir).path(table))
        # Unlike a directory path, a glob can be streamed before the table's first write.
        glob_path = Lake(spark, data_dir).path(table.named("{" + table.name + "}"))
        file_schema = _drop_columns(table.columns, table.partition_by)
        return read_stream(file_schema, glob_path, recursiveFileLookup=True)

    if tables := _resolve_lake_tables(spark, data_dir, name):
        return _union_to_input_schema(
            name, [stream_lake_table(table) for table in tables]
        )
    if not Location(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(f"{data_dir} has no table {name} yet")
    # A file stream requires a directory or a glob. This glob also matches a single file.
    return read_stream(INPUT_TABLES[name], table_path(data_dir, "{" + name + "}"))


def _resolve_lake_tables(spark: SparkSession, data_dir: str, name: str) -> list[Table]:
    if (
        name not in _LAKE_TABLES_BY_INPUT
        or Location(spark, table_path(data_dir, name)).exists()
    ):
        return []
    return (
        _LAKE_TABLES_BY_INPUT[name]
        if Location(spark, f"{data_dir}/bronze").exists()
        else []
    )


def _resolve_path_and_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, list[str]]:
    for table in _resolve_lake_tables(spark, data_dir, name):
        return Lake(spark, data_dir).path(table), list(table.partition_by)
    return table_path(data_dir, name), []


def _union_to_input_schema(name: str, dfs: list[DataFrame]) -> DataFrame:
    schema = INPUT_TABLES[name]
    normalised_dfs = [
        bronze.explode_attempts(df) if "attempt" in schema else df for df in dfs
    ]
    return reduce(DataFrame.union, [df.select(*schema) for df in normalised_dfs])


def _drop_columns(schema: Schema, columns: Sequence[str]) -> Schema:
    return {name: dtype for name, dtype in schema.items() if name not in columns}

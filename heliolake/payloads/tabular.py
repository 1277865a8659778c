"""Parse tabular payloads: a header and positional ``data`` rows, with column order varying by body."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    posexplode,
    when,
)

from heliolake.functions.json_cells import is_string, parse_number
from heliolake.payloads.replies import (
    if_valid,
    successful_replies,
    with_members,
    with_verdict,
)
from heliolake.sources.tables import read_table


def header_member() -> Column:
    """Return the header of a parsed body. The API names it ``meta`` or, occasionally, ``Meta``."""
    members = col("members")
    return when(map_contains_key(members, "meta"), members["meta"]).otherwise(
        members["Meta"]
    )


def parse_table(replies: DataFrame) -> DataFrame:
    """Add each body's ``header`` and ``rows``, parsing every cell as a string."""
    return with_members(replies).withColumns(
        {
            "header": header_member().try_cast("array<string>"),
            "rows": from_json("body", "data array<array<string>>")["data"],
        }
    )


def parse_valid_table(replies: DataFrame) -> DataFrame:
    """Like :func:`parse_table`, but with a single lenient parse for bodies known to be tables."""
    schema_template = (
        "struct<meta: array<string>, {}: array<string>, data: array<array<string>>>"
    )
    # The JSON parser is case-sensitive but Spark's column names are not, so the cast renames Meta.
    table = from_json("body", schema_template.format("Meta")).cast(
        schema_template.format("other_meta")
    )
    columns = {
        "header": coalesce("table.meta", "table.other_meta"),
        "rows": col("table.data"),
    }
    return replies.withColumn("table", table).withColumns(columns)


def table_shape_error() -> Column:
    """Return the structural error, if any, in :func:`parse_table` output; callers may chain ``when``."""
    num_columns = array_size("header")
    has_length_mismatch = exists(
        "rows", lambda row: ~array_size(row).eqNullSafe(num_columns)
    )
    is_unparseable = isnull("rows")
    lacks_data_array = isnull(col("members")["data"].try_cast("array<variant>"))
    return (
        when(isnull("header"), "no_header")
        .when(is_unparseable & lacks_data_array, "no_data")
        .when(is_unparseable | has_length_mismatch, "ragged")
    )


def inspect_table(replies: DataFrame) -> DataFrame:
    """Parse tabular bodies and validate their structure, but not their cell values."""
    return with_verdict(parse_table(replies), table_shape_error())


def column_index(name: Column | str) -> Column:
    """Return the zero-based header index of ``name``, or -1 if absent (``F.get`` then gives null)."""
    return (array_position("header", name) - 1).cast("int")


def entity_field_name(suffix: str) -> Column:
    """Build a field name prefixed with the reply's entity type, such as ``gsp_id``."""
    return concat("entity_type", lit(f"_{suffix}"))


def decode_cells(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each valid table into one row per cell, with its value as a number or as text."""
    passthrough_columns = ["reply_id", *keep]
    # As strings, true and "true" are identical. The variant copy of a cell preserves its JSON type.
    typed_rows = col("members")["data"].try_cast("array<array<variant>>").alias("typed")
    rows = if_valid(arrays_zip(col("rows").alias("texts"), typed_rows))
    cells = arrays_zip(
        col("header").alias("field"),
        col("row.texts").alias("text"),
        col("row.typed").alias("cell"),
    )
    is_text = isnull("number_value") & isnotnull("text") & is_string(col("cell"))
    return (
        validated.select(
            *passthrough_columns, "header", posexplode(rows).alias("index", "row")
        )
        .select(*passthrough_columns, "index", inline(cells))
        .withColumn("number_value", parse_number(col("text")))
        .select(
            "reply_id",
            (col("index") + 1).alias("position"),
            "field",
            *keep,
            "number_value",
            when(is_text, col("text")).alias("text_value"),
        )
    )


def tabular_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode generation replies with differing headers into long format, one row per cell."""
    replies = successful_replies(read_table(spark, data_dir, "generation_replies"))
    return decode_cells(inspect_table(replies), keep=["spec_id", "chunk_no"])

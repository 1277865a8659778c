"""Bronze tables: decoded API responses, otherwise unmodified.

In addition to their declared columns, the tables record lineage (the source spec and response) and
store undeclared fields in a map. These extra columns are null for rows from other sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    get,
    isnotnull,
    lit,
    map_keys,
    sequence,
    when,
    xxhash64,
)

from heliolake import schemas
from heliolake.operators.joins import sort_merge_join
from heliolake.operators.latest import first_per_key
from heliolake.sources.lake import Lake, WriteLayout, Table
from heliolake.sources.scratch import materialize

_LINEAGE_SCHEMA = {"spec_id": "bigint", "reply_id": "bigint", "position": "int"}
_OTHER_FIELDS = {"other_fields": "map<string,string>"}
# Each API call is stored as its final attempt; this column holds the retry history.
_EARLIER_ATTEMPTS = {"earlier": "array<struct<status:int,fetched_at:timestamp>>"}
RAW_RESPONSE = {
    "reply_id": "bigint",
    "fetched_at": "timestamp",
    **schemas.RESPONSE,
    "error": "string",
    "verdict": "string",
}
_RAW_METADATA = {
    "request_key": "string",
    "answer_key": "string",
    "wave": "int",
    "turn": "int",
    "attempts": "int",
    "outcome": "string",
    "run": "string",
}

WEATHER = Table(
    "bronze",
    "weather",
    schemas.WEATHER_HOURS | {"other_variables": "map<string,double>"} | _LINEAGE_SCHEMA,
    partition_by=[*schemas.SERIES_KEY, "month"],
    order_by=["time"],
    dated_by="time",
)
# The live forecast partition of WEATHER. Writes to it do not conflict with writes to the others.
LIVE_WEATHER = Table(
    "bronze",
    f"{WEATHER.name}/source={schemas.LIVE_FORECAST}",
    {
        name: data_type
        for name, data_type in WEATHER.columns.items()
        if name != "source"
    },
    partition_by=WEATHER.partition_by[1:],
    order_by=["time"],
    dated_by="time",
)
GENERATION = Table(
    "bronze",
    "generation",
    schemas.GENERATION_PERIODS | _OTHER_FIELDS | _LINEAGE_SCHEMA,
    partition_by=[*schemas.REGION_KEY, "month"],
    order_by=["time"],
    dated_by="time",
)
VINTAGES = Table(
    "bronze",
    "vintage",
    schemas.VINTAGES | _OTHER_FIELDS | {"reply_id": "bigint", "position": "int"},
    partition_by=["capture_date"],
    order_by=["region_id"],
    dated_by="captured_at_utc",
)
REGIONS = Table(
    "bronze",
    "regions",
    schemas.GRID_REGIONS | {"change": "string"},
    partition_by=["entity_type"],
    order_by=["region_id"],
)
CAPTURE_REPLIES = Table(
    "bronze",
    "capture_replies",
    schemas.CAPTURE_REPLIES | _EARLIER_ATTEMPTS,
    partition_by=["date"],
    dated_by="captured_at_utc",
    layout=WriteLayout.UNSHUFFLED,
)
WEATHER_REPLIES = Table(
    "bronze",
    "weather_replies",
    schemas.WEATHER_REPLIES | _EARLIER_ATTEMPTS,
    partition_by=["date"],
    dated_by="fetched_at",
    layout=WriteLayout.UNSHUFFLED,
)
GENERATION_SPECS = Table(
    "bronze", "generation_specs", schemas.GENERATION_SPECS, ["entity_type"]
)


def raw_table(request_type: str, context: schemas.Schema) -> Table:
    """Define the raw API call table for a request type, including its ``context`` columns."""
    columns = (
        context | schemas.REQUEST | RAW_RESPONSE | _EARLIER_ATTEMPTS | _RAW_METADATA
    )
    return Table(
        "bronze",
        f"raw_{request_type}",
        columns,
        ["outcome", "run"],
        layout=WriteLayout.UNSHUFFLED,
    )


def explode_attempts(calls: DataFrame) -> DataFrame:
    """Explode stored API calls into one response per attempt. Only the final attempt has a body."""
    index = col("index")
    retry_count = coalesce(array_size("earlier"), lit(0))

    def override_if_earlier(name: str, earlier_value: Column) -> Column:
        return when(index < retry_count, earlier_value).otherwise(col(name))

    earlier_attempt = get("earlier", index)
    overrides = {
        "reply_id": xxhash64("reply_id", index),
        "attempt": index + 1,
        "fetched_at": earlier_attempt["fetched_at"],
        "status": earlier_attempt["status"],
        "body": lit(None),
    }
    return (
        calls.withColumnRenamed("attempts", "attempt")
        .filter(col("attempt") > 0)
        .withColumn("index", explode(sequence(lit(0), retry_count)))
        .withColumns(
            {
                name: override_if_earlier(name, value)
                for name, value in overrides.items()
            }
        )
    )


def read_wide(
    lake: Lake, table: Table, gather: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """Read a decoded table and flatten its map of extra fields into columns, null where missing.

    Also returns a mapping from field name to column name. Underscores are appended to any name
    that would collide with another column under Spark's case-insensitive resolution.

    Discovering the fields requires a scan. With ``gather``, the table is first materialized in the
    shared directory for both that scan and the result, so its many small files are opened only once.
    """
    [map_col] = [name for name in table.columns if name.startswith("other_")]
    df = materialize(lake.read(table)) if gather else lake.read(table)
    fields = df.select(explode(map_keys(map_col))).distinct().collect()
    field_to_column = {}
    used_names = {name.lower() for name in df.columns}
    for (field,) in sorted(fields):
        name = field
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        field_to_column[field] = name
    flattened_cols = [
        col(map_col)[field].alias(name) for field, name in field_to_column.items()
    ]
    return df.select("*", *flattened_cols).drop(map_col), field_to_column


def upsert(lake: Lake, table: Table, updates_df: DataFrame, key: Sequence[str]) -> None:
    """Upsert rows into the affected month partitions, keeping one whole row per key.

    The row with the latest ``fetched_at`` is kept. Ties prefer the incoming row, then the later
    response, then the later position in the response body, which makes the merge idempotent.
    """

    def merge_and_deduplicate(
        existing_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        combined_df = existing_df.unionByName(
            incoming_df.withColumn("new", lit(True)), allowMissingColumns=True
        )
        order_cols = ("fetched_at", "new", "reply_id", "position")
        return first_per_key(
            combined_df, key, [desc_nulls_last(name) for name in order_cols]
        )

    lake.merge(table, updates_df, merge_and_deduplicate)


def summarise_months(
    lake: Lake, table: Table, measure_col: str, total_col: str, responses: DataFrame
) -> DataFrame:
    """Return each month's row count, time range and total; ``replaced`` if loaded from ``responses``."""
    lineage_hash = when(isnotnull("reply_id"), xxhash64("reply_id", "fetched_at"))
    monthly_df = (
        lake.read_columns(
            table, *table.partition_by, "time", measure_col, "reply_id", "fetched_at"
        )
        .groupBy(*table.partition_by)
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum(measure_col).alias(total_col),
            # A month partition is overwritten in full, so any of its rows identifies the load.
            F.max(lineage_hash).alias("origin"),
        )
    )
    loaded_df = responses.select(
        lineage_hash.alias("origin"), lit(True).alias("replaced")
    ).distinct()
    return (
        sort_merge_join(monthly_df, loaded_df, ["origin"], "left")
        .drop("origin")
        .fillna({"replaced": False})
    )

"""Data quality and schema drift reports for raw API replies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_if, posexplode, when

from heliolake.functions.json_cells import is_string
from heliolake.payloads.generation import inspect_generation
from heliolake.payloads.replies import (
    with_fetched_at,
    union_datasets,
    quarantine,
    require_valid_replies,
    repartition_for_parsing,
    with_members,
)
from heliolake.payloads.tabular import header_member
from heliolake.payloads.weather import inspect_weather, with_hourly
from heliolake.schemas import HTTP_OK, OK, REPLY_TABLES
from heliolake.session import run_concurrently
from heliolake.sources.lake import Lake
from heliolake.sources.scratch import materialize
from heliolake.sources.tables import read_table

_REPORT_COLUMNS = ("reply_id", "verdict", "top_keys", "row_count")


def validate_dataset(replies: DataFrame, dataset: str) -> DataFrame:
    """Parse and validate the replies of the ``weather``, ``generation`` or ``vintage`` dataset."""
    if dataset == "weather":
        return inspect_weather(replies)
    return inspect_generation(
        with_fetched_at(replies) if dataset == "vintage" else replies
    )


def quarantine_invalid_replies(
    validated: dict[str, DataFrame], lake: Lake, strict: bool = False
) -> DataFrame:
    """Quarantine each dataset's invalid replies and return one validation result per reply.

    If ``strict``, raise after quarantining them. Each body is parsed only once, and only
    rejected bodies are shuffled.
    """
    rejected_body = when(col("verdict") != OK, col("body")).alias("body")
    combined = union_datasets(
        validated, *_REPORT_COLUMNS, "fetched_at", "status", rejected_body
    )
    results = materialize(combined.dropDuplicates(["reply_id", "dataset"]))
    quarantine_writes = [
        partial(
            quarantine, results.filter(col("dataset") == name), name, lake, stored=True
        )
        for name in validated
    ]
    run_concurrently(lake.spark, *quarantine_writes)
    if strict:
        require_valid_replies(results)
    return results.select("dataset", *_REPORT_COLUMNS)


def summarise_field_usage(
    weather_replies: DataFrame,
    generation_replies: DataFrame,
    capture_replies: DataFrame,
) -> DataFrame:
    """Count successful replies per dataset and field, with first-seen and last-seen times."""
    field_names = F.filter(header_member().try_cast("array<variant>"), is_string).cast(
        "array<string>"
    )
    parsed_by_dataset = {
        "weather": with_hourly(weather_replies),
        "generation": with_members(generation_replies).withColumn("names", field_names),
        "vintage": with_members(with_fetched_at(capture_replies)).withColumn(
            "names", field_names
        ),
    }
    # Deduplicate after parsing to shuffle only the field names, not the bodies.
    usage = (
        union_datasets(parsed_by_dataset, "reply_id", "status", "fetched_at", "names")
        .filter(col("status") == HTTP_OK)
        .distinct()
        .select("*", posexplode(array_distinct("names")).alias("index", "field"))
        .groupBy("dataset", "field")
        .agg(
            count("*").alias("replies"),
            count_if(col("index") == 0).alias("listed_first"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    usage = materialize(usage)
    # Every reply with fields has exactly one at index 0, so this sum counts those replies.
    totals = usage.groupBy("dataset").agg(F.sum("listed_first").alias("total"))
    share = (col("replies") / col("total")).alias("share")
    return usage.join(totals, "dataset").select(
        "dataset", "field", "replies", share, "first_seen", "last_seen"
    )


def weather_payload_checks(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate the structure of weather replies and quarantine the invalid ones."""
    return quarantine_invalid_replies(
        _read_validated_replies(spark, data_dir, "weather"), Lake(spark, root), strict
    ).drop("dataset")


def generation_payload_checks(
    spark: SparkSession, data_dir: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate generation and capture replies and quarantine the invalid ones."""
    return quarantine_invalid_replies(
        _read_validated_replies(spark, data_dir, "generation", "vintage"),
        Lake(spark, root),
        strict,
    )


def payload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful replies per dataset and verdict, with the lowest reply ID as an example."""
    return (
        union_datasets(
            _read_validated_replies(spark, data_dir, *REPLY_TABLES),
            "reply_id",
            "verdict",
            "row_count",
        )
        .distinct()
        .groupBy("dataset", "verdict")
        .agg(
            count("*").alias("replies"),
            F.sum("row_count").alias("row_count"),
            F.min("reply_id").alias("first_reply_id"),
        )
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields the APIs return and since when, as each payload defines its own schema."""
    return summarise_field_usage(
        read_table(spark, data_dir, "weather_replies"),
        read_table(spark, data_dir, "generation_replies"),
        read_table(spark, data_dir, "capture_replies"),
    )


def _read_validated_replies(
    spark: SparkSession, data_dir: str, *datasets: str
) -> dict[str, DataFrame]:
    is_successful = col("status") == HTTP_OK
    raw_replies = {
        name: repartition_for_parsing(read_table(spark, data_dir, REPLY_TABLES[name]))
        for name in datasets
    }
    return {
        name: validate_dataset(replies.filter(is_successful), name)
        for name, replies in raw_replies.items()
    }

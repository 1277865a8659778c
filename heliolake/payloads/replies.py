"""Shared deduplication, validation and quarantine helpers for raw API replies.

Each payload type has an ``inspect_*`` function, which parses the body and adds ``verdict`` and
``top_keys`` columns, and decoders that turn the replies whose verdict is ``ok`` into rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from heliolake.functions.json_cells import (
    is_oversized_object,
    object_members,
    parse_with_sentinel,
)
from heliolake.operators.guards import fail_on_any
from heliolake.schemas import RESPONSE, HTTP_OK, OK
from heliolake.sources.lake import Lake, Table, conform
from heliolake.sources.scratch import staged

DATASETS = ("weather", "generation", "vintage", "regions")
_QUARANTINE_SCHEMA = {
    "reply_id": "bigint",
    "fetched_at": "timestamp",
    "verdict": "string",
    "top_keys": "array<string>",
    **RESPONSE,
}


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``reply_id``."""
    return replies.dropDuplicates(["reply_id"])


def successful_replies(replies: DataFrame) -> DataFrame:
    """Return deduplicated HTTP 200 replies. Failed calls are never decoded, regardless of body."""
    return deduplicate_replies(replies.filter(col("status") == HTTP_OK))


def repartition_for_parsing(replies: DataFrame) -> DataFrame:
    """Repartition replies only if there are too few input files to parse on every core.

    Duplicates are kept: this is for reports that deduplicate after parsing to avoid shuffling bodies.
    """
    num_cores = replies.sparkSession.sparkContext.defaultParallelism
    return (
        replies
        if len(replies.inputFiles()) >= num_cores
        else replies.repartition("reply_id")
    )


def with_fetched_at(captures: DataFrame) -> DataFrame:
    """Add ``fetched_at`` to capture replies to match the other reply tables."""
    return captures.withColumn("fetched_at", col("captured_at_utc"))


def with_members(replies: DataFrame) -> DataFrame:
    """Add the top-level ``members`` of each body and their sorted names, ``top_keys``."""
    return (
        replies.withColumn("members", parse_with_sentinel("body"))
        .withColumn("members", object_members(col("members")))
        .withColumn("top_keys", sort_array(map_keys("members")))
    )


def with_verdict(parsed: DataFrame, validation_error: Column) -> DataFrame:
    """Add ``verdict``: a parse error for non-object bodies, else ``validation_error``, else ``ok``.

    Objects over Spark's parsing limit of about 128 MiB are ``too_large``; request fewer days.
    """
    parse_error = when(is_oversized_object("body"), "too_large").otherwise(
        "not_json_object"
    )
    verdict = coalesce(when(isnull("members"), parse_error), validation_error, lit(OK))
    # Use explode to block predicate pushdown. With a plain column, Spark would push filters below
    # the parsing step and re-parse every body for each rule.
    return parsed.withColumn("verdict", explode(array(verdict)))


def if_valid(value: Column) -> Column:
    """Return ``value`` for replies that passed validation, otherwise null."""
    return when(col("verdict") == OK, value)


def flag_failed_calls(inspected: DataFrame) -> DataFrame:
    """Override the verdict with ``no_answer`` or ``status_<code>`` for failed calls."""
    status = col("status")
    verdict = (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, concat(lit("status_"), status))
        .otherwise(col("verdict"))
    )
    return inspected.withColumn("verdict", verdict)


def union_datasets(
    datasets: Mapping[str, DataFrame], *columns: Column | str
) -> DataFrame:
    """Union the given columns of several datasets, tagging each row with its ``dataset`` name."""
    tagged_dfs = [
        df.select(lit(name).alias("dataset"), *columns) for name, df in datasets.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


@contextmanager
def decoded_once(
    inspected: DataFrame, decode: Callable[..., DataFrame], keep: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the decoded rows and the rejected replies, both staged in one pass over the bodies."""
    quarantine_record = when(col("verdict") != OK, struct(*_QUARANTINE_SCHEMA))
    annotated = inspected.withColumn("evidence", quarantine_record)
    with staged(
        decode(annotated, [*keep, "evidence"], explode=posexplode_outer)
    ) as staged_df:
        decoded = staged_df.dropna(subset="position").drop("evidence")
        yield decoded, staged_df.select("evidence.*").dropna(subset="verdict")


def quarantine(
    inspected: DataFrame, dataset: str, lake: Lake, stored: bool = False
) -> None:
    """Append new rejected replies, with body and verdict, to the dataset's quarantine for review."""
    rejected = conform(inspected, _QUARANTINE_SCHEMA).filter(col("verdict") != OK)
    lake.append_new(_quarantine_table(dataset), rejected, ["reply_id"], stored)


def read_quarantine(lake: Lake) -> DataFrame:
    """Read all quarantined replies, tagged with their ``dataset``."""
    return union_datasets(
        {name: lake.read(_quarantine_table(name)) for name in DATASETS},
        *_QUARANTINE_SCHEMA,
    )


def require_valid_replies(inspected: DataFrame) -> None:
    """Raise if any reply is invalid, reporting its verdict and the top-level keys of its body."""
    keys = concat_ws(", ", "top_keys")
    message = format_string(
        "reply %d is %s; its keys are [%s]", "reply_id", "verdict", keys
    )
    fail_on_any(inspected, col("verdict") != OK, message)


def _quarantine_table(dataset: str) -> Table:
    """Return the dataset's quarantine table. Tables are separate because each has its own writer."""
    return Table(
        "bronze",
        f"quarantine/{dataset}",
        _QUARANTINE_SCHEMA,
        ["date"],
        ["reply_id"],
        "fetched_at",
    )

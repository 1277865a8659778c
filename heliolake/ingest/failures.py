"""Recording and reporting of request specs that failed during a load."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, isnotnull, lit

from heliolake.functions import utc
from heliolake.operators.guards import fail_on_any
from heliolake.payloads.replies import flag_failed_calls
from heliolake.schemas import OK
from heliolake.sources.lake import Lake, Table

log = logging.getLogger(__name__)

_FAILURE_SCHEMA = {
    "spec_id": "bigint",
    "chunk_no": "int",
    "reason": "string",
    "reported_at": "timestamp",
}


def failed_specs_table(dataset: str) -> Table:
    """Return a dataset's failure table. Each has its own, so loads can run concurrently."""
    order_by = ["spec_id", "chunk_no"]
    return Table(
        "bronze",
        f"failed_specs/{dataset}",
        _FAILURE_SCHEMA,
        ["month"],
        order_by,
        "reported_at",
    )


def report_failures(
    validated_specs_df: DataFrame, responses_df: DataFrame, dataset: str, lake: Lake
) -> DataFrame:
    """Record and return this load's invalid specs, failed requests and invalid responses.

    The ``reason`` is the validation rule a spec violated, ``no_answer`` or ``status_<code>``, or
    the response body's validation result. Logs a warning with the number of failed specs.
    """
    now = lit(datetime.now(UTC))
    invalid_specs_df = validated_specs_df.filter(isnotnull("reason")).select(
        "spec_id", "reason"
    )
    id_cols = [name for name in ("spec_id", "chunk_no") if name in responses_df.columns]
    failed_responses_df = (
        flag_failed_calls(responses_df)
        .filter(col("verdict") != OK)
        .select(*id_cols, col("verdict").alias("reason"))
    )
    failures_df = invalid_specs_df.unionByName(
        failed_responses_df, allowMissingColumns=True
    )
    table = failed_specs_table(dataset)
    lake.append(table, failures_df.withColumn("reported_at", now))
    is_current_load = (col("month") == utc.month(now)) & (col("reported_at") == now)
    recorded_df = lake.read(table).filter(is_current_load)
    if failed_count := recorded_df.select("spec_id").distinct().count():
        log.warning(
            "%d %s specs failed; see %s", failed_count, dataset, lake.path(table)
        )
    return recorded_df.select(*id_cols, "reason")


def require_no_failures(failures_df: DataFrame, dataset: str) -> None:
    """Raise an error with the spec id and reason if any spec failed."""
    message = format_string(f"{dataset} spec %d failed: %s", "spec_id", "reason")
    fail_on_any(failures_df, lit(True), message)

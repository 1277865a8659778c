"""Process requests queued by other runs."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heliolake import schemas
from heliolake.schemas import HTTP_OK
from heliolake.sources.files import new_run_id
from heliolake.sources.lake import Lake, WriteLayout, Table
from heliolake.sources.landing import RawStore, fetch_and_store
from heliolake.sources.services import WebService
from heliolake.sources.tables import read_table
from heliolake.sources.transport import Caller, replay_statuses, skip_wait

log = logging.getLogger(__name__)

RAW_QUEUE = RawStore(
    "queue", {"request_id": "bigint", "statuses": "array<int>"}, ["request_id"]
)
REPLAYED_QUEUE = replace(RAW_QUEUE, name="replayed_queue")
RESPONSES = Table(
    "bronze",
    "responses",
    {
        "run": "string",
        "request_id": "bigint",
        **schemas.REQUEST,
        "attempts": "int",
        "waited_s": "double",
        "succeeded": "boolean",
        **schemas.RESPONSE,
        "error": "string",
        "fetched_at": "timestamp",
    },
    partition_by=["run"],
    layout=WriteLayout.UNSHUFFLED,
)

# Replays the status codes recorded with each request, without waiting between retries.
REPLAY_SERVICE = WebService(
    Caller(replay_statuses, sleep=skip_wait), connections=None, instalment_size=None
)


def fetch_all(requests: DataFrame, service: WebService, lake: Lake) -> DataFrame:
    """Deduplicate and send the requests, bypassing the cache, then store and return the results.

    A request that exhausts its retries is stored with its last status or error and counted in a
    logged warning. It does not abort the other requests.
    """
    run_id = new_run_id()
    id_cols = ["request_id"]
    audit_cols = {"run": lit(run_id), "succeeded": col("status").eqNullSafe(HTTP_OK)}
    for batch in service.send_all(requests.dropDuplicates(id_cols), id_cols):
        lake.append(RESPONSES, batch.withColumns(audit_cols))
    responses = lake.read(RESPONSES).filter(col("run") == run_id)
    if failed_count := responses.filter(~col("succeeded")).count():
        partition_path = f"{lake.path(RESPONSES)}/run={run_id}"
        log.warning(
            "%d requests used up their attempts; see %s", failed_count, partition_path
        )
    return responses


def ingest_queue(requests: DataFrame, service: WebService, lake: Lake) -> DataFrame:
    """Process the queue in order, sending only requests that are not cached in the raw store.

    Replayed responses have no body, so they use a separate store and are never served to live runs.
    """
    store = REPLAYED_QUEUE if service.caller.transport is replay_statuses else RAW_QUEUE
    return fetch_and_store(
        requests.dropDuplicates(["request_id"]), service, store, lake
    )


def fetch_responses(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    service: WebService = REPLAY_SERVICE,
) -> DataFrame:
    """Send the queued requests with bounded retries, and record the result of each."""
    queue = read_table(spark, data_dir, "request_queue").drop("requested_at")
    return fetch_all(queue, service, Lake(spark, root)).select(
        "request_id", "attempts", "succeeded", "status", col("waited_s").cast("int")
    )


def incremental_landing(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    service: WebService = REPLAY_SERVICE,
) -> DataFrame:
    """Send only the queued requests that are not already cached, and store the raw responses."""
    responses = ingest_queue(
        read_table(spark, data_dir, "request_queue"), service, Lake(spark, root)
    )
    return responses.select(
        "request_id", "request_key", "outcome", "calls", "served_by"
    )

"""Fetch responses for a DataFrame of requests from a web service or a recorded response log."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from heliolake.operators.latest import first_per_key
from heliolake.schemas import HTTP_OK
from heliolake.sources import transport
from heliolake.sources.files import write_parquet
from heliolake.sources.scratch import new_scratch_folder, staged
from heliolake.sources.transport import Caller

# Pickle the transport module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(transport)


class Service(Protocol):
    """Interface for fetching responses to requests."""

    def request_key(self) -> Column:
        """Return a stable cache key that is equal exactly when requests can share a response."""

    def instalments(self, requests: DataFrame) -> Iterable[DataFrame]:
        """Split requests into batches. Persist each batch's responses before sending the next."""

    def answer(self, requests: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Return the requests that were sent, each with the response to its last attempt.

        Adds ``reply_id``, ``attempts``, ``status``, ``body`` and ``fetched_at``. Requests that
        share an ``answer_key`` are tried in ``id_cols`` order until one succeeds.
        """


def request_digest(*scope_cols: str) -> Column:
    """Return a SHA-256 hash of the namespace, URL, sorted parameters and ``scope_cols``."""
    key_fields = struct(
        "namespace", "url", sort_array("params").alias("params"), *scope_cols
    )
    return sha2(to_json(key_fields), 256)


def unique_response_key(id_cols: Sequence[str]) -> Column:
    """Build a unique ``answer_key`` for a request whose response must not be shared."""
    return concat_ws("/", *id_cols)


@dataclass(frozen=True)
class WebService:
    """Calls a web service from the executors.

    ``connections`` caps concurrent calls across the cluster to limit the load on the service;
    ``None`` uses every core. ``instalment_size`` is the approximate batch size, which bounds the
    responses lost if a load is interrupted; ``None`` sends all requests in a single batch.
    """

    caller: Caller = Caller()
    connections: int | None = 4
    instalment_size: int | None = 2000

    def request_key(self) -> Column:
        """Hash only the request, since a live response does not depend on the requester."""
        return request_digest()

    def instalments(self, requests: DataFrame) -> Iterable[DataFrame]:
        """Hash-partition requests into batches by ``answer_key``.

        Each batch is staged in its own directory, so sending it does not scan the others.
        """
        if self.instalment_size is None:
            yield requests
            return
        spark = requests.sparkSession
        folder = new_scratch_folder(spark, "instalments")
        try:
            with staged(requests) as staged_df:
                num_batches = max(
                    math.ceil(staged_df.count() / self.instalment_size), 1
                )
                batched_df = staged_df.withColumn(
                    "instalment", pmod(xxhash64("answer_key"), num_batches)
                )
                partitioned_df = batched_df.repartition("instalment")
                write_parquet(partitioned_df, folder.uri, partition_by=["instalment"])
            for batch_dir in folder.children():
                if batch_dir.name.startswith("instalment="):
                    yield spark.read.schema(requests.schema).parquet(batch_dir.uri)
        finally:
            folder.remove()

    def answer(self, requests: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Send the requests. Every action on the result resends them, so materialize it first."""
        num_tasks = (
            self.connections or requests.sparkSession.sparkContext.defaultParallelism
        )
        schema = StructType(
            [*requests.schema, *from_arrow_schema(transport.RESULT_SCHEMA)]
        )
        sorted_df = requests.repartition(num_tasks, "answer_key").sortWithinPartitions(
            "answer_key", *id_cols
        )
        responses = sorted_df.mapInArrow(self.caller.send_batches, schema)
        return responses.withColumn("reply_id", xxhash64("url", *id_cols, "fetched_at"))

    def send_all(
        self, requests: DataFrame, id_cols: Sequence[str]
    ) -> Iterable[DataFrame]:
        """Send every request without deduplication. Persist each batch before taking the next."""
        keyed_df = requests.withColumn("answer_key", unique_response_key(id_cols))
        return (
            self.answer(batch_df, id_cols) for batch_df in self.instalments(keyed_df)
        )


@dataclass(frozen=True)
class RecordedService:
    """Replays a response log with one row per attempt, using ``on`` as the join keys.

    Each request gets its first successful response within the attempt limit, falling back to its
    last allowed attempt, or to a null response if none was logged. For ``trusted`` columns, the
    logged value takes precedence over the request's own.
    """

    replies: DataFrame
    on: Sequence[str]
    trusted: Sequence[str] = ()
    max_attempts: int = Caller.max_attempts

    def request_key(self) -> Column:
        """Hash the request with its join keys, since responses are logged per requester."""
        return request_digest(*self.on)

    def instalments(self, requests: DataFrame) -> Iterable[DataFrame]:
        """Return a single batch, since replaying makes no network calls."""
        return [requests]

    def answer(self, requests: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Join each request to its final recorded response."""
        success_id = when(col("status") == HTTP_OK, col("reply_id"))
        final_responses = first_per_key(
            self.replies.filter(col("attempt") <= self.max_attempts),
            self.on,
            [success_id.asc_nulls_last(), desc("attempt"), desc("reply_id")],
        )
        logged_fields = struct("attempt", *self.trusted).alias("logged")
        final_responses = final_responses.select(
            *self.on, "reply_id", "status", "body", "fetched_at", logged_fields
        )
        return (
            requests.join(final_responses, list(self.on), "left")
            .withColumn("attempts", coalesce("logged.attempt", lit(0)))
            .withColumns(
                {name: coalesce(f"logged.{name}", name) for name in self.trusted}
            )
            .drop("logged")
        )

"""Raw landing store that records every API call and acts as a response cache.

Responses are persisted before parsing, so downstream steps and retries never repeat a call.
They are classified by ``outcome``:

- ``stored``: a valid response to a cacheable request. Only these are cached, and they never expire.
- ``bypassed``: a valid response to a non-cacheable request.
- ``rejected``: status 200 with an invalid body.
- ``failed``: no status 200 within the allowed attempts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from heliolake import schemas
from heliolake.operators.joins import sort_merge_join, lookup_join
from heliolake.operators.latest import top_n_per_key
from heliolake.schemas import HTTP_OK, OK, Schema
from heliolake.sources.bronze import RAW_RESPONSE, raw_table
from heliolake.sources.files import new_run_id
from heliolake.sources.lake import Lake, Table
from heliolake.sources.scratch import materialize
from heliolake.sources.services import Service, unique_response_key

# Maximum number of duplicate requests per key queued in the first wave as fallbacks for each other.
_FIRST_WAVE_SIZE = 64
# Spark only pushes a per-key limit below the shuffle for limits up to this value.
_MAX_WAVE_SIZE = 1000


@dataclass(frozen=True)
class RawStore:
    """Definition of the raw response store for one request type.

    Requests carry the ``context`` columns, of which ``ids`` identify and order them. ``inspect``
    validates each response body and adds a ``verdict``; without it, any status 200 is accepted.
    """

    name: str
    context: Schema
    ids: Sequence[str]
    inspect: Callable[[DataFrame], DataFrame] | None = None

    @property
    def table(self) -> Table:
        """The table that holds the call log."""
        return raw_table(self.name, self.context)


def fetch_and_store(
    requests: DataFrame, service: Service, store: RawStore, lake: Lake
) -> DataFrame:
    """Fetch a response for every request, making the same calls as sequential processing would.

    Returns each request with its response, its ``outcome`` (``hit`` if served from the cache), the
    number of ``calls`` made for it, and ``served_by``, the first ID column of the request whose
    successful call supplied the response.
    """
    run_id = new_run_id()
    cache_key = when(col("cacheable"), col("request_key"))
    keyed_df = (
        requests.select(*store.context, *schemas.REQUEST)
        .withColumn("request_key", service.request_key())
        .withColumn("answer_key", cache_key.otherwise(unique_response_key(store.ids)))
    )
    _send_in_waves(keyed_df, service, store, lake, run_id)

    calls_df = lake.read(store.table).withColumn(
        "served_by", when(col("status") == HTTP_OK, col(store.ids[0]))
    )
    request_cols = [*store.context, "request_key"]
    sent_df = calls_df.filter(col("run") == run_id).selectExpr(
        *request_cols, "outcome", "attempts AS calls", "served_by", *RAW_RESPONSE
    )
    unsent_df = sort_merge_join(keyed_df, sent_df, store.ids, "left_anti").select(
        *request_cols
    )
    if unsent_df.isEmpty():
        return sent_df
    return sent_df.unionByName(
        _serve_from_cache(
            unsent_df, calls_df.filter(_is_reusable_response(run_id) & col("cacheable"))
        )
    )


def _serve_from_cache(unsent_df: DataFrame, cached_responses: DataFrame) -> DataFrame:
    """Join requests to cached responses, semi-joining first to avoid shuffling unused bodies."""
    requests = materialize(unsent_df)
    join_keys = ["request_key"]
    matched_df = lookup_join(
        cached_responses, requests.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    hits_df = sort_merge_join(
        requests, matched_df.select(*join_keys, "served_by", *RAW_RESPONSE), join_keys
    )
    return hits_df.selectExpr("*", "'hit' AS outcome", "0 AS calls")


def _send_in_waves(
    requests: DataFrame, service: Service, store: RawStore, lake: Lake, run_id: str
) -> None:
    """Send requests and persist the results until each is sent or has a reusable response.

    A duplicate request is sent only if all earlier ones with its key failed. Each wave therefore
    queues only the first N requests per key, which keeps heavily duplicated requests cheap.
    Another wave runs only if all N requests for some key failed.
    """
    wave_size = _FIRST_WAVE_SIZE
    is_current_run = col("run") == run_id
    for wave_index in count():
        calls_df = lake.read(store.table)
        misses_df = requests.join(
            calls_df.filter(_is_reusable_response(run_id)), "answer_key", "left_anti"
        )
        pending_df = misses_df.join(
            calls_df.filter(is_current_run), list(store.ids), "left_anti"
        )
        wave_df = top_n_per_key(
            pending_df, ["answer_key"], store.ids, wave_size, "turn"
        )
        for batch_df in service.instalments(
            wave_df.withColumn("wave", lit(wave_index))
        ):
            lake.append(
                store.table,
                _with_run_metadata(service.answer(batch_df, store.ids), store, run_id),
            )

        is_exhausted = (
            f"outcome = 'failed' AND wave = {wave_index} AND turn = {wave_size}"
        )
        if lake.read(store.table).filter(is_current_run).filter(is_exhausted).isEmpty():
            return
        wave_size = min(8 * wave_size, _MAX_WAVE_SIZE)


def _is_reusable_response(run_id: str) -> Column:
    """Match ``stored`` responses from any run and ``rejected`` responses from this run only."""
    rejected_in_run = (col("outcome") == "rejected") & (col("run") == run_id)
    return (col("outcome") == "stored") | rejected_in_run


def _with_run_metadata(responses: DataFrame, store: RawStore, run_id: str) -> DataFrame:
    validated_df = (
        store.inspect(responses)
        if store.inspect
        else responses.withColumn("verdict", lit(OK))
    )
    outcome = (
        when(~col("status").eqNullSafe(HTTP_OK), "failed")
        .when(col("verdict") != OK, "rejected")
        .when(col("cacheable"), "stored")
        .otherwise("bypassed")
    )
    return validated_df.withColumns({"outcome": outcome, "run": lit(run_id)})

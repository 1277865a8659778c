"""Scheduled polling of the services for current generation and live forecasts.

A poll only sends requests and stores the raw responses, so a parsing bug cannot lose a capture.
Downstream streaming jobs parse the responses, using the lake as their data directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, struct, when

from heliolake import schemas, settled
from heliolake.operators.guards import RejectedInput
from heliolake.operators.joins import sort_merge_join
from heliolake.plans.endpoints import GENERATION_SERVICE, Endpoints, read_endpoints
from heliolake.plans.requests import CAPTURE_SPAN, plan_captures, plan_weather
from heliolake.schemas import HTTP_OK, LIVE_FORECAST, REGION_KEY, SUPPLY_POINT
from heliolake.session import run_concurrently
from heliolake.sources.bronze import CAPTURE_REPLIES, WEATHER_REPLIES
from heliolake.sources.lake import Lake, Table, conform
from heliolake.sources.services import WebService
from heliolake.sources.tables import read_table
from heliolake.sources.transport import Caller, replay_recording, skip_wait
from heliolake.streaming import runner

# Replays recorded responses with current timestamps and no backoff between attempts.
REPLAY_SERVICE = WebService(
    Caller(replay_recording, sleep=skip_wait), connections=None, instalment_size=None
)


def poll(
    regions_df: DataFrame,
    endpoints: Endpoints,
    service: WebService,
    lake: Lake,
    recorded_df: DataFrame | None = None,
) -> None:
    """Fetch and store each region's last 24 hours of generation and each supply point's forecast.

    A capture's request window and timestamp come from one clock reading taken just before the call,
    so neither a slow poll nor a rerun after a failure can backdate revised figures. Responses are
    written in chunks, and an interrupted poll keeps the chunks it has completed.

    ``recorded_df`` holds the recorded responses of a single poll, for use with a replay service.
    """

    def fetch_and_store(
        requests_df: DataFrame, service_name: str, table: Table, renames: dict[str, str]
    ) -> None:
        if recorded_df is not None:
            requests_df = _join_recorded_responses(
                requests_df, recorded_df.filter(col("service") == service_name), service
            )
        for responses_df in service.send_all(requests_df, REGION_KEY):
            lake.append(table, responses_df.withColumnsRenamed(renames))

    capture_plan_df = plan_captures(regions_df, endpoints, service.caller.clock())
    capture_requests_df = capture_plan_df.withColumn("trailing_s", lit(CAPTURE_SPAN))
    supply_points_df = settled.filter_supply_points(regions_df).dropna(
        subset=list(schemas.COORDINATES)
    )
    specs_df = supply_points_df.withColumns(
        {"spec_id": col("region_id"), "source": lit(LIVE_FORECAST)}
    )
    forecast_requests_df = plan_weather(
        conform(specs_df, schemas.WEATHER_SPECS), endpoints
    )
    forecast_requests_df = forecast_requests_df.withColumn(
        "entity_type", lit(SUPPLY_POINT)
    )
    capture_renames = {"fetched_at": "captured_at_utc"}
    forecast_renames = {"attempts": "attempt"}
    run_concurrently(
        lake.spark,
        lambda: fetch_and_store(
            capture_requests_df, GENERATION_SERVICE, CAPTURE_REPLIES, capture_renames
        ),
        lambda: fetch_and_store(
            forecast_requests_df, LIVE_FORECAST, WEATHER_REPLIES, forecast_renames
        ),
    )


def summarise_polls(lake: Lake) -> DataFrame:
    """Return poll, call and success counts and the last success time per service and region."""
    call_exprs = ("status", "1 + coalesce(array_size(earlier), 0) AS calls")
    captures = lake.read(CAPTURE_REPLIES).selectExpr(
        f"'{GENERATION_SERVICE}' AS service",
        *REGION_KEY,
        "captured_at_utc AS fetched_at",
        *call_exprs,
    )
    forecasts = lake.read(WEATHER_REPLIES).selectExpr(
        "source AS service",
        f"'{SUPPLY_POINT}' AS entity_type",
        "region_id",
        "fetched_at",
        *call_exprs,
    )
    is_success = col("status") == HTTP_OK
    return (
        captures.unionByName(forecasts)
        .groupBy("service", *REGION_KEY)
        .agg(
            count("*").alias("polls"),
            F.sum("calls").alias("calls"),
            count_if(is_success).alias("answers"),
            F.max(when(is_success, col("fetched_at"))).alias("last_answered_at"),
        )
    )


def live_service_poll(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
    service: WebService = REPLAY_SERVICE,
) -> DataFrame:
    """Poll the services for all regions, once or at an interval, and store the responses.

    By default, the polls recorded in ``poll_replies`` are replayed in order, with no network calls.
    """
    lake = Lake(spark, root)
    endpoints = read_endpoints(spark, data_dir)

    def on_tick(_tick_df: DataFrame, batch_lake: Lake, poll_no: int | None) -> None:
        recorded_df = None
        if poll_no is not None:
            recorded_df = read_table(batch_lake.spark, data_dir, "poll_replies")
            recorded_df = recorded_df.filter(col("poll_no") == poll_no)
        regions_df = read_table(batch_lake.spark, data_dir, "grid_regions")
        poll(regions_df, endpoints, service, batch_lake, recorded_df)

    poll_numbers = [None]
    if service.caller.transport is replay_recording:
        if every:
            raise RejectedInput(
                "a recording ends, so polling at an interval needs a live service"
            )
        recorded_polls_df = read_table(spark, data_dir, "poll_replies")
        poll_numbers = sorted(recorded_polls_df.agg(collect_set("poll_no")).first()[0])
    ticks_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    for poll_no in poll_numbers:
        runner.run(ticks_df, partial(on_tick, poll_no=poll_no), lake, "poll", every)
    return summarise_polls(lake)


def _join_recorded_responses(
    requests_df: DataFrame, recorded_df: DataFrame, service: WebService
) -> DataFrame:
    attempts_df = recorded_df.filter(col("attempt") <= service.caller.max_attempts)
    recording = collect_set(struct("attempt", "status", "body")).alias("recording")
    return sort_merge_join(
        requests_df, attempts_df.groupBy(*REGION_KEY).agg(recording), REGION_KEY, "left"
    )

"""Streaming jobs that maintain the live weather forecast and join it to captures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from heliolake import schemas, settled
from heliolake.functions import utc
from heliolake.operators.asof import as_of_join
from heliolake.operators.latest import first_per_key
from heliolake.operators.sizing import deduplicate_rows, sized_for
from heliolake.operators.windows import span
from heliolake.payloads.replies import decoded_once, quarantine, successful_replies
from heliolake.payloads.weather import decode_hours, inspect_weather
from heliolake.schemas import LIVE_FORECAST
from heliolake.session import run_concurrently
from heliolake.settled import REGION_HOUR_KEY
from heliolake.sources.bronze import LIVE_WEATHER
from heliolake.sources.lake import Lake, Table
from heliolake.sources.tables import read_table, stream_table
from heliolake.streaming import runner

_CAPTURE_KEY = ["region_id", "time", "captured_at_utc"]
_GENERATION_COLUMNS = ("generation_mw", "capacity_mwp")
_FORECAST_VARIABLES = ("shortwave_radiation", "temperature_2m", "cloud_cover")
# Each hour has a day's worth of captures, which are spread across tasks in time buckets of this size.
_CAPTURE_BUCKET_SIZE = 10 * utc.MINUTE

CURRENT_FORECAST = Table(
    "gold",
    "current_forecast",
    {
        "region_id": "bigint",
        "time": "timestamp",
        "reply_id": "bigint",
        "fetched_at": "timestamp",
        **schemas.VARIABLES,
        "position": "int",
    },
    partition_by=["date"],
    order_by=["region_id", "time"],
    dated_by="time",
)
CAPTURES_WITH_FORECAST = Table(
    "silver",
    "captures_with_forecast",
    {
        "region_id": "bigint",
        **schemas.timestamp_columns("time", "captured_at_utc"),
        **schemas.double_columns(*_GENERATION_COLUMNS),
        "forecast_fetched_at": "timestamp",
        **schemas.double_columns(*_FORECAST_VARIABLES),
    },
    partition_by=["capture_date"],
    order_by=_CAPTURE_KEY,
    dated_by="captured_at_utc",
)


def update_forecast(replies: DataFrame, lake: Lake) -> None:
    """Append valid live forecasts to bronze, upsert the latest per hour and quarantine invalid ones."""
    live_df = successful_replies(replies.filter(col("source") == LIVE_FORECAST))
    latest_first = [desc(name) for name in ("fetched_at", "reply_id", "position")]
    keep_latest = partial(first_per_key, key=["region_id", "time"], order=latest_first)
    with decoded_once(
        inspect_weather(live_df), decode_hours, schemas.LINEAGE_COLUMNS
    ) as (hourly_df, rejected_df):
        run_concurrently(
            lake.spark,
            lambda: lake.append_new(
                LIVE_WEATHER, hourly_df, ["reply_id", "position"], stored=True
            ),
            lambda: lake.fold(CURRENT_FORECAST, hourly_df, keep_latest),
            lambda: quarantine(rejected_df, "weather", lake, stored=True),
        )


def join_forecast_as_of(captures: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Join each captured row to the latest live forecast for its hour as of the capture time."""
    forecasts = (
        weather_df.filter(col("source") == LIVE_FORECAST)
        .selectExpr(
            "region_id",
            "time AS hour",
            "fetched_at AS forecast_fetched_at",
            *_FORECAST_VARIABLES
        )
        .distinct()
    )
    with_hour_df = captures.withColumn("hour", utc.floor_to("time", utc.HOUR))
    time_columns = ("captured_at_utc", "forecast_fetched_at")
    joined_df = as_of_join(
        with_hour_df,
        forecasts,
        REGION_HOUR_KEY,
        *time_columns,
        within=None,
        block=_CAPTURE_BUCKET_SIZE
    )
    return joined_df.drop("hour")


def append_with_forecast(
    captures: DataFrame, weather_df: DataFrame, lake: Lake
) -> None:
    """Join supply point captures to their forecasts and append the rows not already stored."""
    supply_point_df = settled.filter_supply_points(captures).select(
        *_CAPTURE_KEY, *_GENERATION_COLUMNS
    )
    # Filter on the batch's time range so the scan can skip the rest of the weather history.
    min_time, max_time = span(supply_point_df, "time")
    batch_weather_df = weather_df.filter(
        col("time").between(utc.floor_to(min_time, utc.HOUR), max_time)
    )
    with sized_for(supply_point_df):
        joined_df = join_forecast_as_of(
            deduplicate_rows(supply_point_df), batch_weather_df
        )
        lake.append_new(CAPTURES_WITH_FORECAST, joined_df, _CAPTURE_KEY)


def live_forecast_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a serving table of the current live weather forecast from streamed raw responses."""
    lake = Lake(spark, root)
    responses_df = stream_table(spark, data_dir, "weather_replies")
    runner.run(responses_df, update_forecast, lake, CURRENT_FORECAST.name, every)
    return (
        lake.read(CURRENT_FORECAST).select(*CURRENT_FORECAST.columns).drop("position")
    )


def live_silver_stream(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join streaming captures to the latest live forecast available at capture time."""

    def process_batch(captures: DataFrame, batch_lake: Lake) -> None:
        # Re-read the table for each micro-batch to pick up newly stored forecasts.
        weather_df = read_table(batch_lake.spark, data_dir, "weather_hours")
        append_with_forecast(captures, weather_df, batch_lake)

    lake = Lake(spark, root)
    captures = stream_table(spark, data_dir, "vintages")
    projected_df = captures.select("entity_type", *_CAPTURE_KEY, *_GENERATION_COLUMNS)
    runner.run(projected_df, process_batch, lake, CAPTURES_WITH_FORECAST.name, every)
    return lake.read(CAPTURES_WITH_FORECAST).select(*CAPTURES_WITH_FORECAST.columns)

"""Ingest hourly weather data into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heliolake import schemas
from heliolake.ingest.failures import report_failures, require_no_failures
from heliolake.operators.sizing import shared_out, size_shuffle_by_cells
from heliolake.payloads.replies import flag_failed_calls
from heliolake.payloads.weather import (
    decode_hours,
    inspect_weather,
    parse_weather,
    read_inspected,
)
from heliolake.plans.checks import check_weather_specs
from heliolake.plans.endpoints import Endpoints, read_endpoints
from heliolake.plans.requests import plan_weather
from heliolake.schemas import HOUR_KEY, OK, REANALYSIS
from heliolake.session import run_concurrently
from heliolake.sources.bronze import WEATHER, summarise_months, upsert
from heliolake.sources.lake import Lake
from heliolake.sources.landing import RawStore, fetch_and_store
from heliolake.sources.services import RecordedService, Service
from heliolake.sources.tables import read_seed, read_table

RAW_WEATHER = RawStore("weather", schemas.WEATHER_CONTEXT, ["spec_id"], inspect_weather)


def load_weather(
    specs: DataFrame,
    endpoints: Endpoints,
    service: Service,
    lake: Lake,
    merge: bool = False,
) -> DataFrame:
    """Fetch, decode and write the weather data for ``specs``, and return the failed specs.

    By default, every affected month is overwritten. With ``merge``, rows are upserted, which
    preserves the other hours in those months.
    """
    responses = fetch_and_store(
        plan_weather(specs, endpoints), service, RAW_WEATHER, lake
    )
    valid_responses = flag_failed_calls(responses).filter(col("verdict") == OK)
    # Repartition for parallelism: the scan packs the few files with valid bodies into fewer tasks.
    hours = decode_hours(parse_weather(valid_responses.repartition(*RAW_WEATHER.ids)))
    failures, _ = run_concurrently(
        lake.spark,
        lambda: report_failures(check_weather_specs(specs), responses, "weather", lake),
        lambda: (
            upsert(lake, WEATHER, hours, HOUR_KEY)
            if merge
            else lake.replace(WEATHER, hours)
        ),
    )
    return failures


def recorded_weather_service(spark: SparkSession, data_dir: str) -> Service:
    """Return a service that replays the weather responses recorded in ``data_dir``."""
    return RecordedService(
        read_table(spark, data_dir, "weather_replies"), RAW_WEATHER.ids
    )


def exclude_reanalysis(hours: DataFrame) -> DataFrame:
    """Filter out reanalysis data, which is only available after the hour it describes.

    The remaining rows were issued in advance, but not necessarily a day ahead: historical
    forecasts have a lead time of only a few hours. On the bronze table, this filter enables
    partition pruning.
    """
    return hours.filter(col("source") != REANALYSIS)


def weather_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    service: Service | None = None,
    merge: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Load the bronze table for the weather specs, using recorded responses by default."""
    lake = Lake(spark, root)
    specs = read_table(spark, data_dir, "weather_specs")
    service = service or recorded_weather_service(spark, data_dir)
    failures = load_weather(
        specs, read_endpoints(spark, data_dir), service, lake, merge
    )
    if strict:
        require_no_failures(failures, "weather")
    return lake.read_columns(
        WEATHER, "spec_id", *HOUR_KEY, *schemas.VARIABLES, *schemas.COORDINATES
    )


def weather_bronze(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Seed the weather table, overwrite the months in the responses, and summarise by month."""
    lake = Lake(spark, root)
    history = read_seed(data_dir, "weather_hours", lake, WEATHER)
    with size_shuffle_by_cells(history):
        lake.replace(WEATHER.laid_out_for(history), history)
    lake.replace(WEATHER, decode_hours(read_inspected(spark, data_dir)))
    responses = read_table(spark, data_dir, "weather_replies")
    return summarise_months(
        lake, WEATHER, "shortwave_radiation", "radiation_sum", responses
    )


def weather_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Seed the weather table and upsert the responses, preserving other rows in their months."""
    lake = Lake(spark, root)
    with shared_out(read_seed(data_dir, "weather_hours", lake, WEATHER)) as history:
        upsert(lake, WEATHER, history, HOUR_KEY)
    upsert(lake, WEATHER, decode_hours(read_inspected(spark, data_dir)), HOUR_KEY)
    return lake.read_columns(WEATHER, *schemas.WEATHER_HOURS)


def operational_filter(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Seed the weather table and return only forecast rows, excluding reanalysis."""
    lake = Lake(spark, root)
    lake.replace(WEATHER, read_seed(data_dir, "weather_hours", lake, WEATHER))
    return exclude_reanalysis(lake.read(WEATHER)).select(*schemas.WEATHER_HOURS)

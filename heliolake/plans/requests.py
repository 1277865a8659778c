"""Build API requests from specs and schedules.

Each request keeps its input columns and adds ``namespace``, ``url``, ``params`` and
``cacheable``. Each query parameter also has its own column for inspection and filtering.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    map_from_arrays,
    sequence,
    size,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from heliolake import schemas
from heliolake.functions import utc
from heliolake.plans.checks import check_weather_specs, filter_valid_specs
from heliolake.plans.chunks import split_into_chunks
from heliolake.plans.endpoints import GENERATION_SERVICE, Endpoints, read_endpoints
from heliolake.schemas import LEAD_SUFFIX, LIVE_FORECAST, PREVIOUS_RUNS, REGION_KEY
from heliolake.sources.tables import read_table

DEFAULT_FORECAST_DAYS = 3
# Lookback window of each capture.
CAPTURE_SPAN = utc.DAY

_WEATHER_PARAMS = (
    "latitude",
    "longitude",
    "hourly",
    "timezone",
    "start_date",
    "end_date",
    "forecast_days",
)
_GENERATION_CALL = ("url", "start_param", "end_param", "extra_fields", "cacheable")


def plan_weather(specs: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Build one request per valid weather spec. Live forecasts always bypass the cache."""
    source = col("source")
    is_live = source == LIVE_FORECAST
    variables = coalesce("variables", _array_literal(schemas.WEATHER_VARIABLES))
    lead_variables = transform(
        variables, lambda name: concat(name, lit(LEAD_SUFFIX), "lead_days")
    )
    forecast_days = coalesce("forecast_days", lit(DEFAULT_FORECAST_DAYS))
    requests = filter_valid_specs(check_weather_specs(specs)).withColumns(
        {
            "namespace": _map_lookup(
                source, {name: ep.namespace for name, ep in endpoints.items()}
            ),
            "url": _map_lookup(
                source, {name: ep.url for name, ep in endpoints.items()}
            ),
            "hourly": array_join(
                when(source == PREVIOUS_RUNS, lead_variables).otherwise(variables), ","
            ),
            "timezone": lit("UTC"),
            "start_date": when(~is_live, col("start_date").cast("string")),
            "end_date": when(~is_live, col("end_date").cast("string")),
            "forecast_days": when(is_live, forecast_days),
            "cacheable": ~is_live & is_cache_enabled(),
        }
    )
    return requests.withColumn(
        "params", _build_params({name: name for name in _WEATHER_PARAMS})
    )


def plan_generation(specs: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Build one request per chunk of every valid generation spec, covering whole days."""
    fields = coalesce("extra_fields", _array_literal(schemas.EXTRA_FIELDS))
    chunks = split_into_chunks(specs).withColumns(
        {
            "start_param": concat(col("chunk_start").cast("string"), lit("T00:00:00Z")),
            "end_param": concat(col("chunk_end").cast("string"), lit("T23:59:59Z")),
            "extra_fields": when(size(fields) > 0, array_join(fields, ",")),
            "cacheable": is_cache_enabled(),
        }
    )
    return _with_region_endpoint(chunks, endpoints)


def plan_captures(
    regions: DataFrame,
    endpoints: Endpoints,
    first: datetime,
    last: datetime | None = None,
    every: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Build one uncached request for the trailing day, per region and scheduled ``capture_at``."""
    if every <= timedelta(0) or (last and last < first):
        raise ValueError("a schedule must run forwards")
    schedule = sequence(
        unix_micros(utc.timestamp_literal(first)),
        unix_micros(utc.timestamp_literal(last or first)),
        lit(every // timedelta(microseconds=1)),
    )
    captures = (
        regions.select(*REGION_KEY, explode(schedule).alias("capture_at"))
        .withColumn("capture_at", timestamp_micros("capture_at"))
        .withColumns(
            {
                "start_param": utc.format_iso(utc.shift("capture_at", -CAPTURE_SPAN)),
                "end_param": utc.format_iso("capture_at"),
                "extra_fields": lit(",".join(schemas.EXTRA_FIELDS)),
                "cacheable": lit(False),
            }
        )
    )
    return _with_region_endpoint(captures, endpoints)


def plan_region_lists(
    spark: SparkSession, endpoints: Endpoints, use_cache: bool = True
) -> DataFrame:
    """Build one region list request per ``entity_type``."""
    namespace, url = endpoints[GENERATION_SERVICE]
    entity_types = spark.range(1).select(
        explode(_array_literal(schemas.ENTITY_TYPES)).alias("entity_type")
    )
    return entity_types.withColumns(
        {
            "namespace": lit(namespace),
            "url": concat(lit(f"{url}/"), "entity_type", lit("_list")),
            "params": array().cast(schemas.REQUEST["params"]),
            "cacheable": lit(use_cache),
        }
    )


def is_cache_enabled() -> Column:
    """Return whether a spec allows cached responses, defaulting to true."""
    return coalesce("use_cache", lit(True))


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request URL and parameters for every valid weather spec."""
    specs = read_table(spark, data_dir, "weather_specs")
    requests = plan_weather(specs, read_endpoints(spark, data_dir))
    return requests.select("spec_id", "namespace", "url", *_WEATHER_PARAMS, "cacheable")


def generation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request URL and parameters for every chunk of a generation spec."""
    specs = read_table(spark, data_dir, "generation_specs")
    requests = plan_generation(specs, read_endpoints(spark, data_dir))
    return requests.select(
        "spec_id", "chunk_no", "chunk_start", "chunk_end", *_GENERATION_CALL
    )


def vintage_requests(
    spark: SparkSession,
    data_dir: str,
    first: datetime = datetime(2025, 3, 30, 0, 0, tzinfo=UTC),
    last: datetime = datetime(2025, 3, 30, 23, 30, tzinfo=UTC),
    every_minutes: int = 30,
) -> DataFrame:
    """Build the scheduled capture requests for all regions."""
    regions = read_table(spark, data_dir, "grid_regions")
    every = timedelta(minutes=every_minutes)
    requests = plan_captures(
        regions, read_endpoints(spark, data_dir), first, last, every
    )
    return requests.select(*REGION_KEY, "capture_at", *_GENERATION_CALL)


def _with_region_endpoint(requests: DataFrame, endpoints: Endpoints) -> DataFrame:
    namespace, url = endpoints[GENERATION_SERVICE]
    param_columns = {
        "start": "start_param",
        "end": "end_param",
        "extra_fields": "extra_fields",
    }
    return requests.withColumns(
        {
            "namespace": lit(namespace),
            "url": concat_ws("/", lit(url), *REGION_KEY),
            "params": _build_params(param_columns),
        }
    )


def _build_params(param_columns: dict[str, str]) -> Column:
    """Build name/value string pairs from a parameter-to-column mapping, omitting null values."""
    pairs = ", ".join(
        f"struct('{name}' AS name, CAST({column} AS string) AS value)"
        for name, column in param_columns.items()
    )
    return expr(f"filter(array({pairs}), param -> param.value IS NOT NULL)")


def _array_literal(values: tuple[str, ...]) -> Column:
    return lit(list(values))


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]

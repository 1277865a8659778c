"""Domain constants and schemas for all input tables.

A schema maps column names to Spark SQL types, so schemas can be merged with ``|``.
All timestamps are in UTC, and ``time`` is always the start of a period.
"""

Schema = dict[str, str]

# Weather datasets. Reanalysis is reconstructed after the fact and serves as ground truth.
REANALYSIS = "era5"
HISTORICAL_FORECAST = "historical_forecast"
PREVIOUS_RUNS = "previous_runs"
LIVE_FORECAST = "live_forecast"
WEATHER_SOURCES = (REANALYSIS, HISTORICAL_FORECAST, PREVIOUS_RUNS, LIVE_FORECAST)

# Grid hierarchy. Supply points belong to licence areas, and ids are not unique across levels.
LICENCE_AREA = "pes"
SUPPLY_POINT = "gsp"
ENTITY_TYPES = (LICENCE_AREA, SUPPLY_POINT)

# Hourly variables requested by default, using the weather API's names.
WEATHER_VARIABLES = (
    "shortwave_radiation",
    "direct_radiation",
    "diffuse_radiation",
    "direct_normal_irradiance",
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "wind_speed_10m",
    "surface_pressure",
    "precipitation",
    "is_day",
)

# Variable names in previous runs end with this suffix followed by the lead time in days.
LEAD_SUFFIX = "_previous_day"

# Generation API fields. All except generation_mw must be requested explicitly.
OPTIONAL_MEASURES = (
    "capacity_mwp",
    "installedcapacity_mwp",
    "lcl_mw",
    "ucl_mw",
    "site_count",
)
MEASURES = ("generation_mw", *OPTIONAL_MEASURES)
EXTRA_FIELDS = (*OPTIONAL_MEASURES, "updated_gmt")

HTTP_OK = 200
# Validation result for a response body that can be decoded.
OK = "ok"

REGION_KEY = ["entity_type", "region_id"]
PERIOD_KEY = [*REGION_KEY, "time"]
CAPTURE_KEY = [*REGION_KEY, "captured_at_utc"]
SERIES_KEY = ["source", "lead_days", "region_id"]
HOUR_KEY = [*SERIES_KEY, "time"]
# Columns that trace a decoded row back to its source response.
LINEAGE_COLUMNS = ("spec_id", "reply_id", "fetched_at")


def double_columns(*names: str) -> Schema:
    """Build a schema of double columns."""
    return dict.fromkeys(names, "double")


def timestamp_columns(*names: str) -> Schema:
    """Build a schema of timestamp columns."""
    return dict.fromkeys(names, "timestamp")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


REGION = {"entity_type": "string", "region_id": "bigint"}
PERIOD = REGION | timestamp_columns("time")
SERIES = {"source": "string", "lead_days": "int", "region_id": "bigint"}
HOUR = SERIES | timestamp_columns("time")
COORDINATES = double_columns("latitude", "longitude")
VARIABLES = double_columns(*WEATHER_VARIABLES)
FIGURES = (
    timestamp_columns("period_end_utc")
    | double_columns(*MEASURES)
    | timestamp_columns("updated_gmt")
)
DATE_RANGE = {"start_date": "date", "end_date": "date"}
RESPONSE = {"status": "int", "body": "string"}
REQUEST = {
    "namespace": "string",
    "url": "string",
    "params": "array<struct<name:string,value:string>>",
    "cacheable": "boolean",
}

ENDPOINTS = {"service": "string", "namespace": "string", "url": "string"}
GRID_REGIONS = {
    **REGION,
    "region_name": "string",
    "parent_id": "bigint",
    "site_id": "string",
    **COORDINATES,
}
WEATHER_SPECS = {
    "spec_id": "bigint",
    **SERIES,
    **COORDINATES,
    **DATE_RANGE,
    "variables": "array<string>",
    "forecast_days": "int",
    "use_cache": "boolean",
}
GENERATION_SPECS = {
    "spec_id": "bigint",
    **REGION,
    **DATE_RANGE,
    "extra_fields": "array<string>",
    "use_cache": "boolean",
}
REQUEST_QUEUE = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    **REQUEST,
    "statuses": "array<int>",
}
# Columns that identify the spec an API call was made for.
WEATHER_CONTEXT = {"spec_id": "bigint", **SERIES}
GENERATION_CONTEXT = {"spec_id": "bigint", "chunk_no": "int", **REGION}
WEATHER_REPLIES = {
    "reply_id": "bigint",
    **WEATHER_CONTEXT,
    "attempt": "int",
    "fetched_at": "timestamp",
    **RESPONSE,
}
GENERATION_REPLIES = {
    "reply_id": "bigint",
    **GENERATION_CONTEXT,
    "attempt": "int",
    "fetched_at": "timestamp",
    **RESPONSE,
}
CAPTURE_REPLIES = {
    "reply_id": "bigint",
    **REGION,
    "captured_at_utc": "timestamp",
    **RESPONSE,
}
REGION_REPLIES = {
    "reply_id": "bigint",
    "entity_type": "string",
    "fetched_at": "timestamp",
    "body": "string",
}
POLL_REPLIES = {
    **REGION,
    "service": "string",
    "poll_no": "int",
    "attempt": "int",
    **RESPONSE,
}
WEATHER_HOURS = HOUR | VARIABLES | COORDINATES | timestamp_columns("fetched_at")
GENERATION_PERIODS = PERIOD | FIGURES | timestamp_columns("fetched_at")
VINTAGES = PERIOD | FIGURES | timestamp_columns("captured_at_utc")

INPUT_TABLES = {
    "endpoints": ENDPOINTS,
    "grid_regions": GRID_REGIONS,
    "weather_specs": WEATHER_SPECS,
    "generation_specs": GENERATION_SPECS,
    "request_queue": REQUEST_QUEUE,
    "weather_replies": WEATHER_REPLIES,
    "generation_replies": GENERATION_REPLIES,
    "capture_replies": CAPTURE_REPLIES,
    "region_replies": REGION_REPLIES,
    "poll_replies": POLL_REPLIES,
    "weather_hours": WEATHER_HOURS,
    "generation_periods": GENERATION_PERIODS,
    "vintages": VINTAGES,
}
# Maps each bronze dataset to the response table it is decoded from.
REPLY_TABLES = {
    "weather": "weather_replies",
    "generation": "generation_replies",
    "vintage": "capture_replies",
}

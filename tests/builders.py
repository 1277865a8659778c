"""Row builders for the input tables. All generated rows are synthetic test data."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from heliolake.plans.endpoints import SERVICES, Endpoint
from heliolake.schemas import INPUT_TABLES

HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ENDPOINTS = {
    name: Endpoint(
        "generation" if name == "generation" else "weather", f"https://{name}.example"
    )
    for name in SERVICES
}
ENDPOINT_ROWS = [
    {"service": name, **endpoint._asdict()} for name, endpoint in ENDPOINTS.items()
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
    "array<struct<name:string,value:string>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.string()})
    ),
}


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NOON = parse_utc("2025-06-01 12:00")
LOADED_AT = parse_utc("2025-07-01")


def as_arrow(table_name, rows):
    """Convert rows to an Arrow table using the input table's declared schema."""
    schema = {
        column: _ARROW_TYPES[dtype]
        for column, dtype in INPUT_TABLES[table_name].items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(schema))


def add_data_file(data_dir, table_name, rows):
    """Append rows to a table in ``data_dir`` as a new Parquet file and return its path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(as_arrow(table_name, rows), file_path)
    return file_path


def make_period(time, generation_mw=1.0, **more):
    """Build a ``generation_periods`` row."""
    return {
        "entity_type": "gsp",
        "region_id": 1,
        "time": time,
        "period_end_utc": time + HALF_HOUR,
        "generation_mw": generation_mw,
        "capacity_mwp": 10.0,
        "fetched_at": LOADED_AT,
        **more,
    }


def vintage(time, captured_at, generation_mw=1.0, **more):
    """Build a ``vintages`` row."""
    return make_period(time, generation_mw, captured_at_utc=captured_at, **more)


def hour(time, radiation=100.0, **more):
    """Build a ``weather_hours`` row."""
    series_key = {"source": "era5", "lead_days": 0, "region_id": 1}
    return {
        **series_key,
        "time": time,
        "shortwave_radiation": radiation,
        "fetched_at": LOADED_AT,
        **more,
    }


def make_weather_spec(spec_id, source="era5", **more):
    """Build a ``weather_specs`` row."""
    location = {"region_id": 1, "latitude": 52.5, "longitude": -1.25}
    date_range = {"start_date": date(2025, 5, 31), "end_date": date(2025, 6, 1)}
    return {"spec_id": spec_id, "source": source, **location, **date_range, **more}


def make_generation_spec(spec_id, start, end, **more):
    """Build a ``generation_specs`` row."""
    date_range = {
        "start_date": date.fromisoformat(start),
        "end_date": date.fromisoformat(end),
    }
    return {
        "spec_id": spec_id,
        "entity_type": "gsp",
        "region_id": 1,
        **date_range,
        **more,
    }


def request(request_id, statuses, params=(), **more):
    """Build a ``request_queue`` row."""
    return {
        "request_id": request_id,
        "requested_at": NOON,
        "namespace": "weather",
        "url": "https://service.example",
        "params": [{"name": name, "value": value} for name, value in params],
        "cacheable": True,
        "statuses": statuses,
        **more,
    }


def make_reply(reply_id, body, **more):
    """Build a row for any reply table. Dict bodies are serialized to JSON; others are unchanged."""
    return {
        "reply_id": reply_id,
        "spec_id": reply_id,
        "chunk_no": 1,
        "source": "era5",
        "entity_type": "gsp",
        "region_id": 1,
        "attempt": 1,
        "fetched_at": LOADED_AT,
        "captured_at_utc": LOADED_AT,
        "status": 200,
        "body": (
            json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
        ),
        **more,
    }


def make_weather_body(times=("2025-06-01T12:00",), **variables):
    """Build a weather API response body."""
    return {
        "latitude": 52.5,
        "longitude": -1.0,
        "hourly": {"time": list(times), **variables},
    }


def make_generation_body(*rows, header=("gsp_id", "datetime_gmt", "generation_mw")):
    """Build a generation API response body."""
    return {"meta": list(header), "data": list(rows)}

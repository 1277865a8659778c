"""Streams produce the same tables regardless of batch boundaries, duplicates and restarts."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from heliolake.jobs import JOBS
from heliolake.payloads.replies import read_quarantine
from heliolake.sources import lake as lake_module
from heliolake.sources.services import WebService
from heliolake.sources.tables import stream_table
from heliolake.sources.transport import Caller, Response, skip_wait, wall_clock
from heliolake.sql_text import load_sql
from heliolake.streaming import runner
from heliolake.streaming.captures import SESSIONS, update_sessions, vintage_stream
from heliolake.streaming.figures import (
    LATEST_PUBLISHED,
    read_open_alerts,
    update_alerts,
    update_latest,
)
from heliolake.streaming.polling import live_service_poll
from heliolake.streaming.weather import live_forecast_stream, update_forecast
from tests.builders import (
    DAY,
    ENDPOINTS,
    HOUR,
    NOON,
    add_data_file,
    parse_utc,
    make_reply,
    vintage,
    make_weather_body,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

STREAMED_TABLES = {
    "vintage_stream": ["capture_replies"],
    "latest_published_stream": ["vintages"],
    "revision_alert_stream": ["vintages"],
    "live_national_stream": ["vintages"],
    "capture_sessions_stream": ["vintages"],
    "live_silver_stream": ["vintages"],
    "live_forecast_stream": ["weather_replies"],
    "fetch_health_stream": ["weather_replies", "generation_replies"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_sql_after_late_data_duplicates_and_crash(
    spark, awkward_dir, tmp_path, lake, monkeypatch, name
):
    def read_rows(table):
        return pq.read_table(Path(awkward_dir, f"{table}.parquet")).to_pylist()

    def add_input_batch(batch_index):
        for table in STREAMED_TABLES[name]:
            rows = read_rows(table)
            random.Random(5).shuffle(rows)
            # Backdate the second file to a month before the first to simulate late arrival.
            mtime = (NOON - batch_index * 30 * DAY).timestamp()
            os.utime(
                add_data_file(tmp_path, table, rows[batch_index::2] + rows[:20]),
                (mtime, mtime),
            )

    def write_and_crash(*args, write=lake_module.write_parquet):
        write(*args)
        raise InterruptedError

    if name == "live_silver_stream":
        add_data_file(tmp_path, "weather_hours", read_rows("weather_hours"))
    add_input_batch(0)
    JOBS[name](spark, tmp_path, lake.root)
    add_input_batch(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lake_module, "write_parquet", write_and_crash)
        JOBS[name](spark, tmp_path, lake.root)
    assert_same_rows(
        JOBS[name](spark, tmp_path, lake.root), run_sql(load_sql(name), awkward_dir)
    )


def test_scheduled_stream_processes_input_in_micro_batches(spark, tmp_path, lake):
    for hours in (2, 1):
        add_data_file(tmp_path, "vintages", [vintage(NOON, NOON + hours * HOUR, hours)])
    add_data_file(tmp_path, "vintages", [])
    captures_df = stream_table(spark, tmp_path, "vintages", files_per_batch=1)
    query = runner.start(captures_df, update_latest, lake, "latest", every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and query.lastProgress["batchId"] >= 2
    finally:
        query.stop()
    latest_df = lake.read(LATEST_PUBLISHED)
    assert collect_sorted_rows(latest_df, "generation_mw", "first_captured_at") == [
        (2.0, NOON + HOUR)
    ]


def test_stream_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="capture_replies"):
        vintage_stream(spark, tmp_path)


def test_late_capture_retracts_the_only_alert_of_the_day(table, lake):
    def process_batch(*captures):
        rows = [vintage(NOON, NOON + hours * HOUR, value) for hours, value in captures]
        update_alerts(table("vintages", rows), lake, threshold_mw=1.0)
        return collect_sorted_rows(
            read_open_alerts(lake), "first_mw", "latest_mw", "change_mw"
        )

    assert process_batch((2, 0.4), (3, 1.4), (4, None)) == [(0.4, 1.4, 1.0)]
    assert process_batch((1, 0.5)) == []


def test_late_capture_merges_sessions_across_midnight(table, lake):
    def process_batch(*hours):
        update_sessions(
            table("vintages", [vintage(NOON, NOON + h * HOUR) for h in hours]), lake
        )
        return collect_sorted_rows(lake.read(SESSIONS), "session_start", "captures")

    assert process_batch(8, 16, 16) == [(NOON + 8 * HOUR, 1), (NOON + 16 * HOUR, 1)]
    assert process_batch(12, 16) == [(NOON + 8 * HOUR, 3)]


def test_invalid_live_forecasts_are_quarantined(table, lake):
    replies = [
        make_reply(1, {}, source="live_forecast"),
        make_reply(2, {}, source="era5"),
    ]
    update_forecast(table("weather_replies", replies), lake)
    assert collect_sorted_rows(read_quarantine(lake), "reply_id", "verdict") == [
        (1, "no_hourly")
    ]


def test_polls_record_wall_clock_time_and_feed_streams(spark, tmp_path, lake):
    forecast_json = json.dumps(make_weather_body(cloud_cover=[40]))

    # Return stub responses; requests for the licence area always fail.
    def fake_transport(request):
        if "hourly" in request.params:
            return Response(200, forecast_json)
        body = {
            "meta": ["gsp_id", "datetime_gmt"],
            "data": [[7, "2025-06-01T12:30:00Z"]],
        }
        return Response(
            200 if request.url.endswith("/gsp/7") else 503, json.dumps(body)
        )

    endpoints = [
        {"service": name, **endpoint._asdict()} for name, endpoint in ENDPOINTS.items()
    ]
    location = {"region_id": 7, "latitude": 52.0, "longitude": 0.0}
    add_data_file(tmp_path, "endpoints", endpoints)
    add_data_file(
        tmp_path,
        "grid_regions",
        [{"entity_type": entity_type, **location} for entity_type in ("gsp", "pes")],
    )
    service = WebService(Caller(fake_transport, sleep=skip_wait), connections=2)
    timestamps = [wall_clock()]
    for _ in range(2):
        polls_df = live_service_poll(spark, tmp_path, lake.root, service=service)
        timestamps.append(wall_clock())

    assert collect_sorted_rows(
        polls_df, "service", "entity_type", "polls", "answers"
    ) == [
        ("generation", "gsp", 2, 2),
        ("generation", "pes", 2, 0),
        ("live_forecast", "gsp", 2, 2),
    ]
    [(first,), (second,)] = collect_sorted_rows(
        vintage_stream(spark, lake.root, lake.root), "captured_at_utc"
    )
    assert timestamps[0] < first < timestamps[1] < second < timestamps[2]
    forecast_df = live_forecast_stream(spark, lake.root, lake.root)
    assert collect_sorted_rows(forecast_df, "region_id", "time", "cloud_cover") == [
        (7, parse_utc("2025-06-01 12:00"), 40)
    ]

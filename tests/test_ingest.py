"""Tests for ingestion from request specs to the bronze layer, using mock responses."""

import json

from heliolake.ingest.failures import failed_specs_table
from heliolake.ingest.generation import RAW_GENERATION, load_generation
from heliolake.ingest.rebuild import archive_answers, rebuild_bronze
from heliolake.ingest.regions import RAW_REGIONS, decode_regions, fetch_region_lists
from heliolake.ingest.vintages import store_captures
from heliolake.ingest.weather import RAW_WEATHER, load_weather, exclude_reanalysis
from heliolake.payloads.replies import read_quarantine
from heliolake.schemas import REPLY_TABLES
from heliolake.sources.bronze import GENERATION, VINTAGES, WEATHER
from heliolake.sources.services import RecordedService, WebService
from heliolake.sources.transport import Caller, Response, skip_wait
from tests.builders import (
    ENDPOINTS,
    NOON,
    parse_utc,
    make_generation_body,
    make_generation_spec,
    hour,
    make_period,
    make_reply,
    make_weather_body,
    make_weather_spec,
)
from tests.support import list_data_files, get_physical_plan, collect_sorted_rows

SINGLE_PERIOD_BODY = make_generation_body([1, "2025-06-01T12:30:00Z", 5])


def make_web_service(transport):
    return WebService(Caller(transport, sleep=skip_wait), connections=2)


def get_last_run_request_ids(lake, raw_store):
    """Return the IDs of the requests sent in the latest run."""
    calls = collect_sorted_rows(lake.read(raw_store.table), "run", *raw_store.ids)
    return [call[1:] for call in calls if call[0] == calls[-1][0]]


def test_weather_rerun_fetches_only_failed_live_and_uncached_specs(table, lake):
    valid_body = json.dumps(make_weather_body(cloud_cover=[40]))

    def transport(call):
        responses = {"1.0": Response(503, valid_body), "2.0": Response(200, "{}")}
        return responses.get(call.params["latitude"], Response(200, valid_body))

    specs = [
        make_weather_spec(1),
        make_weather_spec(2, region_id=2),
        make_weather_spec(3, "previous_runs", lead_days=3),
        make_weather_spec(4, "live_forecast"),
        make_weather_spec(5, "historical_forecast", use_cache=False),
        make_weather_spec(6, latitude=1.0),
        make_weather_spec(7, latitude=2.0),
        make_weather_spec(8, "previous_runs"),
    ]
    for expected_ids in ([1, 3, 4, 5, 6, 7], [4, 5, 6, 7]):
        failures_df = load_weather(
            table("weather_specs", specs), ENDPOINTS, make_web_service(transport), lake
        )
        assert collect_sorted_rows(failures_df) == [
            (6, "status_503"),
            (7, "no_hourly"),
            (8, "lead_missing"),
        ]
        assert get_last_run_request_ids(lake, RAW_WEATHER) == [
            (spec_id,) for spec_id in expected_ids
        ]
        assert collect_sorted_rows(
            lake.read(WEATHER), "spec_id", "source", "lead_days", "region_id"
        ) == [
            (1, "era5", 0, 1),
            (2, "era5", 0, 2),
            (3, "previous_runs", 3, 1),
            (4, "live_forecast", 0, 1),
            (5, "historical_forecast", 0, 1),
        ]
    assert lake.read(failed_specs_table("weather")).count() == 6


def test_backfill_writes_spec_only_after_all_chunks_are_fetched(table, lake):
    specs_df = table(
        "generation_specs",
        [
            make_generation_spec(1, "2024-06-01", "2025-06-01"),
            make_generation_spec(2, "2025-06-02", "2025-06-01"),
        ],
    )

    def backfill(*responses):
        service = RecordedService(
            table("generation_replies", responses), RAW_GENERATION.ids
        )
        return collect_sorted_rows(load_generation(specs_df, ENDPOINTS, service, lake))

    first_chunk = make_reply(1, make_generation_body([1, "2024-06-01T12:30:00Z", 4]))
    chunk_past_retry_limit = make_reply(
        2, SINGLE_PERIOD_BODY, spec_id=1, chunk_no=2, attempt=6
    )
    assert backfill(first_chunk, chunk_past_retry_limit) == [
        (1, 2, "no_answer"),
        (2, None, "range_reversed"),
    ]
    assert not list_data_files(lake.path(GENERATION))

    assert backfill(make_reply(3, SINGLE_PERIOD_BODY, spec_id=1, chunk_no=2)) == [
        (2, None, "range_reversed")
    ]
    assert get_last_run_request_ids(lake, RAW_GENERATION) == [(1, 2)]
    assert collect_sorted_rows(lake.read(GENERATION), "month", "generation_mw") == [
        ("2024-06", 4),
        ("2025-06", 5),
    ]


def test_merge_backfill_from_month_start_preserves_previous_month(table, lake):
    lake.replace(
        GENERATION, table("generation_periods", [make_period(parse_utc("2025-05-10"))])
    )

    def transport(call):
        rows = [[1, call.params["start"], 0]]
        return Response(
            200,
            json.dumps({"meta": ["gsp_id", "datetime_gmt", "lcl_mw"], "data": rows}),
        )

    specs_df = table(
        "generation_specs", [make_generation_spec(1, "2025-06-01", "2025-06-30")]
    )
    load_generation(specs_df, ENDPOINTS, make_web_service(transport), lake, merge=True)
    stored_rows = collect_sorted_rows(lake.read(GENERATION), "time")
    assert stored_rows == [(parse_utc("2025-05-10"),), (parse_utc("2025-05-31 23:30"),)]


def test_region_lists_are_fetched_once(lake):
    def transport(call):
        payloads_by_url = {
            "https://generation.example/pes_list": (
                ["pes_id", "pes_name"],
                [10, "East"],
            ),
            "https://generation.example/gsp_list": (["pes_id", "gsp_id"], [10, 7]),
        }
        header, row = payloads_by_url[call.url]
        return Response(200, json.dumps({"meta": header, "data": [row]}))

    for _ in range(2):
        regions_df = decode_regions(
            fetch_region_lists(ENDPOINTS, make_web_service(transport), lake)
        )
        assert collect_sorted_rows(
            regions_df, "entity_type", "region_id", "region_name", "parent_id"
        ) == [
            ("gsp", 7, None, 10),
            ("pes", 10, "East", None),
        ]
    assert lake.read(RAW_REGIONS.table).count() == 2


def test_store_captures_appends_new_captures_and_quarantines_failures(table, lake):
    captured_at = parse_utc("2025-06-01 13:00:00.000001")
    first_batch = [
        make_reply(1, SINGLE_PERIOD_BODY, captured_at_utc=captured_at),
        make_reply(2, SINGLE_PERIOD_BODY, status=429),
    ]
    store_captures(table("capture_replies", first_batch), lake)
    files_before = list_data_files(lake.root)
    store_captures(
        table("capture_replies", [*first_batch, make_reply(3, make_generation_body())]),
        lake,
    )
    assert list_data_files(lake.root) == files_before

    second_batch = [
        make_reply(
            4,
            make_generation_body([2, "2025-06-01T12:30:00Z", 9]),
            captured_at_utc=captured_at,
        ),
        make_reply(5, make_generation_body([1, "2025-06-01T12:30:00Z", 6])),
        make_reply(6, None, status=None),
        make_reply(7, {"data": []}),
    ]
    store_captures(table("capture_replies", second_batch), lake)
    assert files_before.items() < list_data_files(lake.root).items()
    stored_df = lake.read(VINTAGES)
    assert collect_sorted_rows(
        stored_df, "region_id", "time", "captured_at_utc", "generation_mw"
    ) == [
        (1, NOON, captured_at, 5),
        (1, NOON, parse_utc("2025-07-01"), 6),
        (2, NOON, captured_at, 9),
    ]
    assert collect_sorted_rows(read_quarantine(lake), "reply_id", "verdict") == [
        (2, "status_429"),
        (6, "no_answer"),
        (7, "no_header"),
    ]


def test_rebuild_from_archive_is_idempotent(table, lake, tmp_path):
    timestamp = parse_utc("2025-10-26 00:30:00.123456")
    for dataset, table_name in REPLY_TABLES.items():
        body = (
            make_weather_body(cloud_cover=[40])
            if dataset == "weather"
            else SINGLE_PERIOD_BODY
        )
        valid_response = make_reply(
            1, body, fetched_at=timestamp, captured_at_utc=timestamp
        )
        responses = [
            valid_response,
            valid_response,
            make_reply(2, "cut\noff"),
            make_reply(3, body, status=500),
        ]
        archive_answers(table(table_name, responses), tmp_path / "raw", dataset)
    for _ in range(2):
        rebuild_bronze(tmp_path / "raw", lake)
    assert collect_sorted_rows(lake.read(WEATHER), "cloud_cover", "fetched_at") == [
        (40, timestamp)
    ]
    assert collect_sorted_rows(
        lake.read(GENERATION), "generation_mw", "fetched_at"
    ) == [(5, timestamp)]
    assert collect_sorted_rows(
        lake.read(VINTAGES), "generation_mw", "captured_at_utc"
    ) == [(5, timestamp)]
    quarantined_rows = collect_sorted_rows(read_quarantine(lake), "verdict", "body")
    assert quarantined_rows == [("not_json_object", "cut\noff")] * 3


def test_exclude_reanalysis_prunes_partitions(table, lake):
    hours = [hour(NOON), hour(NOON, source="historical_forecast")]
    lake.replace(WEATHER, table("weather_hours", hours))
    operational_df = exclude_reanalysis(lake.read(WEATHER))
    assert collect_sorted_rows(operational_df, "source") == [("historical_forecast",)]
    filters = [
        line
        for line in get_physical_plan(operational_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert "era5" in filters[0]

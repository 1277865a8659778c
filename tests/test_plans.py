"""Tests for spec validation, date range chunking and request planning."""

from datetime import date, timedelta
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliolake.operators.guards import RejectedInput
from heliolake.plans.checks import check_generation_specs, check_weather_specs
from heliolake.plans.chunks import merge_ranges, split_into_chunks
from heliolake.plans.endpoints import read_endpoints
from heliolake.plans.requests import plan_captures, plan_generation, plan_weather
from tests.builders import (
    DAY,
    ENDPOINTS,
    add_data_file,
    parse_utc,
    make_generation_spec,
    make_weather_spec,
)
from tests.support import collect_sorted_rows


def collect_request_details(requests_df):
    """Return the URL, parameters and cacheable flag of each request, in input order."""
    rows = requests_df.select("url", "params", "cacheable").collect()
    return [(url, dict(params), cacheable) for url, params, cacheable in rows]


def test_weather_spec_validation_reports_first_failed_rule(table):
    reversed_range = {"start_date": date(2025, 6, 2)}
    cases = [
        ("previous_runs", reversed_range, "lead_missing"),
        ("previous_runs", {"lead_days": 0}, "lead_out_of_range"),
        ("previous_runs", {"lead_days": 8, "end_date": None}, "lead_out_of_range"),
        ("previous_runs", {"lead_days": 7}, None),
        ("era5", {"lead_days": 0}, "lead_not_allowed"),
        ("era5", {"end_date": None}, "dates_missing"),
        ("era5", {"start_date": date(2025, 6, 1)}, None),
        ("historical_forecast", reversed_range, "range_reversed"),
        ("live_forecast", reversed_range, None),
        ("live_forecast", {"lead_days": 1}, "lead_not_allowed"),
    ]
    specs = [
        make_weather_spec(spec_id, case[0], **case[1])
        for spec_id, case in enumerate(cases)
    ]
    checked_df = check_weather_specs(table("weather_specs", specs))
    assert collect_sorted_rows(checked_df, "spec_id", "reason") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_strict_mode_error_includes_spec_id_and_rule(table):
    check_weather_specs(table("weather_specs", [make_weather_spec(1)]), strict=True)
    reversed_range_df = table(
        "generation_specs", [make_generation_spec(4, "2025-05-02", "2025-05-01")]
    )
    with pytest.raises(RejectedInput, match="generation spec 4 .* range_reversed"):
        check_generation_specs(reversed_range_df, strict=True)


def test_weather_requests_use_source_specific_url_and_params(table):
    overrides = {"variables": ["rain", "is_day"]}
    specs = [
        make_weather_spec(1, "era5", **overrides),
        make_weather_spec(2, "historical_forecast", use_cache=False, **overrides),
        make_weather_spec(3, "previous_runs", lead_days=2, **overrides),
        make_weather_spec(4, "live_forecast", use_cache=True, **overrides),
        make_weather_spec(5, "previous_runs"),
    ]
    base_params = {
        "latitude": "52.5",
        "longitude": "-1.25",
        "timezone": "UTC",
        "hourly": "rain,is_day",
    }
    dated_params = base_params | {"start_date": "2025-05-31", "end_date": "2025-06-01"}
    lead_params = dated_params | {"hourly": "rain_previous_day2,is_day_previous_day2"}
    assert collect_request_details(
        plan_weather(table("weather_specs", specs), ENDPOINTS)
    ) == [
        ("https://era5.example", dated_params, True),
        ("https://historical_forecast.example", dated_params, False),
        ("https://previous_runs.example", lead_params, True),
        ("https://live_forecast.example", base_params | {"forecast_days": "3"}, False),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.dates(date(2010, 1, 1), date(2030, 1, 1)), st.integers(0, 6000))
    )
)
def test_chunks_cover_date_range_without_gaps_or_overlaps(table, ranges):
    ranges += [(date(2024, 2, 29), 0), (date(2024, 1, 1), 364), (date(2024, 1, 1), 365)]
    specs = [
        make_generation_spec(spec_id, str(start), str(start + days * DAY))
        for spec_id, (start, days) in enumerate(ranges)
    ]
    chunks_df = split_into_chunks(table("generation_specs", specs))
    rows = collect_sorted_rows(
        chunks_df, "spec_id", "chunk_no", "chunk_start", "chunk_end"
    )
    for (start, days), (_, group) in zip(
        ranges, groupby(rows, lambda row: row[0]), strict=True
    ):
        _, chunk_numbers, chunk_starts, chunk_ends = zip(*group)
        assert chunk_numbers == tuple(range(1, days // 365 + 2))
        assert [*chunk_starts, start + (days + 1) * DAY] == [
            start,
            *[last + DAY for last in chunk_ends],
        ]
        assert all(
            0 <= (last - first).days < 365
            for first, last in zip(chunk_starts, chunk_ends)
        )


def test_generation_requests_cover_whole_days_and_omit_empty_field_list(table):
    spec = make_generation_spec(
        1, "2024-01-01", "2024-12-31", entity_type="pes", extra_fields=[]
    )
    url = "https://generation.example/pes/1"
    assert collect_request_details(
        plan_generation(table("generation_specs", [spec]), ENDPOINTS)
    ) == [
        (url, {"start": "2024-01-01T00:00:00Z", "end": "2024-12-30T23:59:59Z"}, True),
        (url, {"start": "2024-12-31T00:00:00Z", "end": "2024-12-31T23:59:59Z"}, True),
    ]


def test_capture_lookback_is_exactly_24_hours_across_dst_change(table):
    regions_df = table("grid_regions", [{"entity_type": "gsp", "region_id": 3}])
    [(_, params, cacheable)] = collect_request_details(
        plan_captures(regions_df, ENDPOINTS, parse_utc("2025-03-30 09:30:07"))
    )
    assert (params["start"], params["end"]) == (
        "2025-03-29T09:30:07Z",
        "2025-03-30T09:30:07Z",
    )
    assert not cacheable
    with pytest.raises(ValueError, match="forwards"):
        plan_captures(
            regions_df, ENDPOINTS, parse_utc("2025-03-30"), every=timedelta(0)
        )


def test_merges_contained_and_adjacent_ranges(table):
    ranges = [
        ("01-01", "03-01"),
        ("01-05", "01-06"),
        ("03-02", "03-02"),
        ("03-04", "03-05"),
    ]
    specs = [
        make_generation_spec(n, f"2025-{a}", f"2025-{b}")
        for n, (a, b) in enumerate(ranges)
    ]
    merged_df = merge_ranges(table("generation_specs", specs))
    assert collect_sorted_rows(
        merged_df, "start_date", "end_date", "calls_before", "calls_after"
    ) == [
        (date(2025, 1, 1), date(2025, 3, 2), 3, 1),
        (date(2025, 3, 4), date(2025, 3, 5), 1, 1),
    ]


def test_rejects_duplicate_endpoints_for_service(spark, tmp_path):
    add_data_file(
        tmp_path, "endpoints", [{"service": "era5", "namespace": "a", "url": "b"}] * 2
    )
    with pytest.raises(RejectedInput, match="more than one"):
        read_endpoints(spark, tmp_path)

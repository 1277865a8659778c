"""End-to-end job tests on small inputs with hand-computed results: ties, nulls and boundaries."""

from datetime import date, timedelta

import pytest
from pytest import approx

from heliolake.jobs import JOBS
from heliolake.schemas import INPUT_TABLES
from tests.builders import (
    DAY,
    ENDPOINT_ROWS,
    HALF_HOUR,
    HOUR,
    LOADED_AT,
    NOON,
    add_data_file,
    parse_utc,
    make_generation_body,
    make_generation_spec,
    hour,
    make_period,
    make_reply,
    vintage,
    make_weather_body,
)
from tests.support import collect_sorted_rows

TICK = timedelta(microseconds=1)
PERIOD_END = NOON + HALF_HOUR
GENERATION_ROW = [1, "2025-06-01T12:30:00Z", 5]
STALE_OVERRIDES = {"fetched_at": LOADED_AT - DAY}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables, leaving other inputs empty, and collect the named columns."""

    def run_job(job_name, columns, **tables):
        for name in INPUT_TABLES:
            add_data_file(tmp_path, name, tables.get(name, []))
        return collect_sorted_rows(
            JOBS[job_name](spark, str(tmp_path)), *columns.split()
        )

    return run_job


def nth_period_start(n):
    return NOON + n * HALF_HOUR


def make_forecast(time, radiation, lead=1, **overrides):
    return hour(time, radiation, source="previous_runs", lead_days=lead, **overrides)


def live(time, radiation, fetched_at):
    return hour(time, radiation, source="live_forecast", fetched_at=fetched_at)


def make_supply_point(region_id, parent_id, **overrides):
    return {
        "entity_type": "gsp",
        "region_id": region_id,
        "parent_id": parent_id,
        **overrides,
    }


def test_tabular_decode(run):
    body = make_generation_body(["1e1", " x", None], [True, "1d", -2], header="abc")
    replies = [
        make_reply(1, body),
        make_reply(1, body),
        make_reply(2, body, status=500),
    ]
    replies.append(make_reply(3, make_generation_body([1], header="ab")))
    columns = "position field number_value text_value"
    assert run("tabular_decode", columns, generation_replies=replies) == [
        (1, "a", 10, None),
        (1, "b", None, " x"),
        (1, "c", None, None),
        (2, "a", None, None),
        (2, "b", None, "1d"),
        (2, "c", -2, None),
    ]


def test_payload_checks(run):
    weather = [
        make_reply(4, make_weather_body()),
        make_reply(4, make_weather_body()),
        make_reply(2, "<"),
        make_reply(3, None),
    ]
    generation = [
        make_reply(1, make_generation_body(GENERATION_ROW, GENERATION_ROW)),
        make_reply(2, "<", status=503),
    ]
    captures = [make_reply(9, make_generation_body(GENERATION_ROW), entity_type="pes")]
    tables = dict(
        weather_replies=weather, generation_replies=generation, capture_replies=captures
    )
    assert run(
        "payload_checks", "dataset verdict replies row_count first_reply_id", **tables
    ) == [
        ("generation", "ok", 1, 2, 1),
        ("vintage", "bad_id", 1, None, 9),
        ("weather", "not_json_object", 2, None, 2),
        ("weather", "ok", 1, 1, 4),
    ]


def test_header_drift(run):
    replies = [make_reply(1, {"meta": ["a", "B", 3]})] * 2 + [
        make_reply(2, {"Meta": ["a"]}, **STALE_OVERRIDES)
    ]
    replies += [make_reply(3, {"meta": []}), make_reply(4, {"meta": ["c"]}, status=500)]
    assert run(
        "header_drift", "field replies share first_seen", generation_replies=replies
    ) == [
        ("B", 1, 0.5, LOADED_AT),
        ("a", 2, 1.0, LOADED_AT - DAY),
    ]


def test_month_buckets(run):
    periods = [make_period(LOADED_AT - HALF_HOUR, None)] * 2 + [make_period(LOADED_AT)]
    tables = {
        "generation_periods": periods,
        "weather_hours": [hour(parse_utc("2024-02-29"))],
    }
    assert run("month_buckets", "month kind row_count periods coverage", **tables) == [
        ("2024-02", "era5", 1, 1, approx(1 / (29 * 24))),
        ("2025-06", "gsp", 2, 1, approx(1 / (30 * 48))),
        ("2025-07", "gsp", 1, 1, approx(1 / (31 * 48))),
    ]


def test_backfill_resume(run):
    specs = [make_generation_spec(1, "2021-01-01", "2024-01-01")]
    specs.append(make_generation_spec(2, "2021-01-01", "2021-12-31", use_cache=False))
    replies = [
        make_reply(1, make_generation_body(), attempt=9),
        make_reply(2, make_generation_body()),
    ]
    replies += [make_reply(3, "{}", spec_id=1, chunk_no=2)] * 2
    replies += [
        make_reply(4, make_generation_body(), spec_id=1, chunk_no=3, status=None)
    ]
    tables = {"generation_specs": specs, "generation_replies": replies}
    assert run("backfill_resume", "spec_id chunk_start replies reason", **tables) == [
        (1, date(2022, 1, 1), 1, "bad_body"),
        (1, date(2023, 1, 1), 1, "failed"),
        (1, date(2024, 1, 1), 0, "never_sent"),
        (2, date(2021, 1, 1), 1, "uncached"),
    ]


def test_weather_refetch_plan(run):
    start_time = parse_utc("2023-12-31")
    hours = [
        hour(start_time + n * HOUR, None if n == 30 else 0.0) for n in range(24, 72)
    ]
    periods = [make_period(start_time + days * DAY, None) for days in range(4)]
    tables = {"generation_periods": periods, "weather_hours": hours}
    assert run(
        "weather_refetch_plan", "source start_date end_date missing_hours", **tables
    ) == [
        ("era5", date(2023, 12, 31), date(2024, 1, 1), 25),
        ("era5", date(2024, 1, 3), date(2024, 1, 3), 24),
        ("previous_runs", date(2024, 1, 1), date(2024, 1, 3), 72),
    ]


def test_region_refresh(run):
    existing_regions = [
        make_supply_point(region_id, None, region_name="A", site_id="s")
        for region_id in (1, 2, 3)
    ]
    header = ("gsp_id", "gsp_name", "pes_id")
    latest_rows = [
        [1, "old", 9],
        [1, "A", None],
        [2, "A ", None],
        [4, None, "7.0"],
        [None, "B", 1],
    ]
    replies = [make_reply(1, make_generation_body(*latest_rows, header=header))]
    replies.append(
        make_reply(
            2, make_generation_body([2, "A", None], header=header), **STALE_OVERRIDES
        )
    )
    columns = "region_id region_name parent_id site_id change"
    assert run(
        "region_refresh", columns, grid_regions=existing_regions, region_replies=replies
    ) == [
        (1, "A", None, "s", "same"),
        (2, "A ", None, "s", "changed"),
        (3, "A", None, "s", "unlisted"),
        (4, None, 7, None, "added"),
    ]


def test_parent_reconciliation(run):
    periods = [make_period(time, 5.0, entity_type="pes") for time in (NOON, PERIOD_END)]
    periods += [
        make_period(NOON, 2.0),
        make_period(NOON, 9.0, **STALE_OVERRIDES),
        make_period(NOON, 7.0, region_id=3),
    ]
    periods.append(make_period(PERIOD_END, None))
    tables = {
        "generation_periods": periods,
        "grid_regions": [make_supply_point(1, 1), make_supply_point(2, 1)],
    }
    columns = "time children reporting children_mw difference_mw"
    actual = run("parent_reconciliation", columns, **tables)
    assert actual == [(NOON, 2, 1, 2.0, 3.0), (PERIOD_END, 2, 0, None, None)]


def test_daylight_outages(run):
    generation_mw = [0.0, -1.0, 0.0, None, 0.0, 0.0, 0.0, 0.1]
    periods = [
        make_period(nth_period_start(n), value) for n, value in enumerate(generation_mw)
    ]
    hours = [
        hour(nth_period_start(2 * n), radiation)
        for n, radiation in enumerate([100.0, 400.0, 99.9, 500.0])
    ]
    columns = "outage_start outage_end periods mean_radiation"
    actual = run(
        "daylight_outages", columns, generation_periods=periods, weather_hours=hours
    )
    assert actual == [(NOON, nth_period_start(3), 3, 200.0)]


def test_weather_validation(run):
    values = [0.0, 1500.0, 1500.5, -0.5, None]
    hours = [
        hour(nth_period_start(2 * n), radiation, is_day=n / 2)
        for n, radiation in enumerate(values)
    ]
    columns = "variable hours null_count out_of_range min_value max_value"
    actual = run(
        "weather_validation",
        columns,
        weather_hours=[*hours, hour(NOON, -9.0, **STALE_OVERRIDES)],
    )
    assert len(actual) == 15 and ("cloud_cover", 5, 5, 0, None, None) in actual
    assert {
        ("shortwave_radiation", 5, 1, 2, -0.5, 1500.5),
        ("is_day", 5, 0, 3, 0, 2),
    } < set(actual)


def test_vintage_vs_settled(run):
    captures = [
        vintage(NOON, nth_period_start(n), mw)
        for n, mw in [(1, None), (2, 3.0), (2, 3.0), (3, 6.0)]
    ]
    tables = {
        "generation_periods": [make_period(NOON, 5.0), make_period(nth_period_start(9))]
    }
    columns = "time captures first_captured_at first_revision_mw last_revision_mw"
    captures.append(vintage(PERIOD_END, nth_period_start(3)))
    actual = run("vintage_vs_settled", columns, vintages=captures, **tables)
    assert actual == [
        (NOON, 2, nth_period_start(2), 2.0, -1.0),
        (PERIOD_END, 1, nth_period_start(3), None, None),
    ]


def test_revision_by_age(run):
    samples = [
        (0 * HOUR, 4.0),
        (0 * HOUR, 4.0),
        (HOUR - TICK, 12.0),
        (HOUR, 5.0),
        (DAY, None),
    ]
    captures = [vintage(NOON, PERIOD_END + age, mw) for age, mw in samples]
    tables = {"vintages": captures, "generation_periods": [make_period(NOON, 5.0)]}
    columns = "age_hours samples bias_mw mae_mw rmse_mw settled_share"
    assert run("revision_by_age", columns, **tables) == [
        (0, 2, 3, 4, 5, 0),
        (1, 1, 0, 0, 0, 1),
    ]


def test_confidence_limit_coverage(run):
    samples = [
        (HOUR, 5, 5),
        (2 * HOUR, 6, 4),
        (3 * HOUR, 6, 8),
        (3 * HOUR + TICK, 1, 4),
    ]
    captures = [
        vintage(NOON, PERIOD_END + age, lcl_mw=low, ucl_mw=high)
        for age, low, high in samples
    ]
    tables = {"vintages": captures, "generation_periods": [make_period(NOON, 5.0)]}
    actual = run(
        "confidence_limit_coverage",
        "stage below above coverage mean_width_mw",
        **tables
    )
    assert actual == [("early", 1, 0, 0.5, 1.0), ("later", 0, 1, 0.0, 3.0)]


def test_revision_history(run):
    samples = [(1, None), (2, None), (3, 2.0), (3, 2.0), (4, 2.0), (5, 3.0), (6, 2.0)]
    captures = [vintage(NOON, nth_period_start(n), mw) for n, mw in samples]
    columns = "version generation_mw known_from known_to captures"
    assert run("revision_history", columns, vintages=captures) == [
        (1, None, nth_period_start(1), nth_period_start(3), 2),
        (2, 2.0, nth_period_start(3), nth_period_start(5), 2),
        (3, 3.0, nth_period_start(5), nth_period_start(6), 1),
        (4, 2.0, nth_period_start(6), None, 1),
    ]


def test_late_publications(run):
    ages = [HALF_HOUR / 2 - TICK, HALF_HOUR / 2, DAY, DAY + TICK]
    captures = [vintage(NOON, PERIOD_END + age, None) for age in ages] + [
        vintage(NOON, LOADED_AT)
    ]
    columns = "first_seen_at missed_captures last_missed_at"
    assert run("late_publications", columns, vintages=captures * 2) == [
        (LOADED_AT, 2, PERIOD_END + DAY)
    ]


def test_target_leakage(run):
    captures = [
        vintage(NOON, nth_period_start(1), 1.0),
        vintage(NOON, nth_period_start(2), 3.0),
    ]
    captures += [
        vintage(PERIOD_END, nth_period_start(2), None),
        vintage(PERIOD_END, nth_period_start(3), 6.0),
    ]
    tables = {
        "vintages": captures,
        "generation_periods": [make_period(NOON, 5.0), make_period(PERIOD_END, 6.0)],
    }
    columns = "samples live_mae_mw settled_mae_mw leakage_mw"
    assert run("target_leakage", columns, **tables) == [(2, 4.0, 1.0, 3.0)]


def test_persistence_baseline(run):
    periods = [
        make_period(NOON, 1.0),
        make_period(NOON + DAY, 50.0),
        make_period(NOON + 2 * DAY, 2.0),
    ]
    periods += [
        make_period(NOON + 4 * DAY, 9.0, capacity_mwp=0.0),
        make_period(NOON + 6 * DAY, None),
    ]
    columns = "periods mae_mw rmse_mw normalised_mae"
    assert run("persistence_baseline", columns, generation_periods=periods) == [
        (2, 4, 5, 0.1)
    ]


def test_lookahead_bias(run):
    train_time = parse_utc("2025-03-31 23:00")
    test_time = parse_utc("2025-04-01")
    periods = [make_period(train_time + HALF_HOUR, 2.0), make_period(test_time, 4.0)]
    hours = [
        hour(train_time),
        hour(test_time, 200.0),
        make_forecast(train_time, 200.0),
        make_forecast(test_time, 300.0),
    ]
    tables = {"generation_periods": periods, "weather_hours": hours}
    assert run("lookahead_bias", "setup train_rows test_rows slope mae", **tables) == [
        ("deployed", 1, 1, approx(0.002), approx(0.2)),
        ("hindsight", 1, 1, approx(0.002), approx(0)),
        ("honest", 1, 1, approx(0.001), approx(0.1)),
    ]


def test_rolling_backtest(run):
    mw_by_days_ago = {16: 9.0, 15: 2.0, 2: 4.0, 1: 9.0, 0: 5.0}
    periods = [
        make_period(NOON - days_ago * DAY, mw)
        for days_ago, mw in mw_by_days_ago.items()
    ]
    hours = [make_forecast(NOON - days_ago * DAY, 100.0) for days_ago in mw_by_days_ago]
    columns = "date train_rows test_rows slope mae_mw"
    actual = run(
        "rolling_backtest", columns, generation_periods=periods, weather_hours=hours
    )
    assert (
        actual[-1] == (NOON.date(), 2, 1, approx(0.003), approx(2)) and len(actual) == 3
    )


def test_day_ahead_features(run):
    mw_by_days_ago = {9: 90.0, 8: 2.0, 3: None, 2: 4.0, 1: 90.0, 0: None}
    periods = [
        make_period(PERIOD_END - days_ago * DAY, mw)
        for days_ago, mw in mw_by_days_ago.items()
    ]
    hours = [
        make_forecast(NOON, 300.0),
        make_forecast(NOON, 1.0, lead=2),
        hour(NOON - DAY),
    ]
    columns = (
        "time shortwave_radiation slot day_of_year lag_2d_mw lag_7d_mw recent_mean_mw"
    )
    actual = run(
        "day_ahead_features", columns, generation_periods=periods, weather_hours=hours
    )
    assert actual[-1] == (PERIOD_END, 300.0, 25, 152, 4.0, None, 3.0)
    assert actual[-2] == (PERIOD_END - DAY, None, 25, 151, None, 2.0, 46.0)


def test_forecast_error_by_lead(run):
    hours = [hour(NOON), hour(nth_period_start(2)), hour(nth_period_start(4), None)]
    hours += [
        make_forecast(NOON, 99.0, cloud_cover=1.0),
        make_forecast(nth_period_start(2), 107.0),
        make_forecast(nth_period_start(4), 1),
    ]
    actual = run(
        "forecast_error_by_lead", "variable pairs bias mae rmse", weather_hours=hours
    )
    assert actual == [("shortwave_radiation", 2, 3, 4, 5)]


def test_best_available_weather(run):
    deadline = parse_utc("2025-05-31 09:00")
    hours = [
        live(NOON, 1.0, deadline),
        live(NOON, 2.0, deadline + TICK),
        make_forecast(NOON, 3.0),
    ]
    hours += [
        live(NOON, 4.0, deadline - DAY),
        make_forecast(nth_period_start(2), None),
        hour(nth_period_start(4)),
    ]
    hours += [
        make_forecast(nth_period_start(2), 5.0, lead=2, **STALE_OVERRIDES),
        make_forecast(nth_period_start(2), 6.0, lead=3),
    ]
    actual = run(
        "best_available_weather", "time shortwave_radiation", weather_hours=hours
    )
    assert actual == [(NOON, 1.0), (nth_period_start(2), 5.0)]


def test_live_forecast_changes(run):
    hours = [live(nth_period_start(n), 100.0, NOON - DAY) for n in (-2, 0, 2)]
    hours += [
        live(nth_period_start(n), radiation, NOON)
        for n, radiation in [(-2, 900.0), (0, 110.0), (2, 70.0)]
    ] * 2
    hours.append(live(nth_period_start(2), None, PERIOD_END))
    columns = "previous_fetched_at hours mean_change mean_abs_change max_abs_change"
    actual = run("live_forecast_changes", columns, weather_hours=hours)
    assert actual == [(NOON - DAY, 2, -10, 20, 30), (NOON, 0, None, None, None)]


def test_forecast_bias_correction(run):
    forecasts = {22: 900.0, 21: 110.0, 8: 130.0, 7: 900.0, 0: 15.0}
    hours = [
        make_forecast(NOON - days_ago * DAY, radiation)
        for days_ago, radiation in forecasts.items()
    ]
    hours += [hour(NOON - days_ago * DAY) for days_ago in forecasts]
    actual = run(
        "forecast_bias_correction",
        "time history_days bias corrected",
        weather_hours=hours,
    )
    assert (actual[0], actual[-1]) == ((NOON - 22 * DAY, 0, 0, 900), (NOON, 2, 20, 0))


def test_live_national_stream(run):
    captures = [
        vintage(NOON, nth_period_start(n), mw)
        for n, mw in [(1, 9.0), (2, 3.0), (3, None)]
    ]
    captures += [vintage(NOON, nth_period_start(4), 4.0, region_id=2)] * 2
    columns = "regions generation_mw oldest_captured_at newest_captured_at"
    assert run("live_national_stream", columns, vintages=captures) == [
        (2, 7.0, nth_period_start(2), nth_period_start(4))
    ]


def test_fetch_health_stream(run):
    statuses = [200, 429, 499, 500, None]
    replies = [
        make_reply(n, None, status=status, attempt=n)
        for n, status in enumerate(statuses, 1)
    ]
    earlier_reply = make_reply(1, "junk", fetched_at=LOADED_AT - TICK)
    tables = {"weather_replies": replies * 2, "generation_replies": [earlier_reply]}
    assert run("fetch_health_stream", "", **tables) == [
        ("era5", LOADED_AT, 5, 1, 1, 1, 1, 1, 4),
        ("generation", LOADED_AT - HOUR, 1, 1, 0, 0, 0, 0, 0),
    ]


def test_live_silver_stream(run):
    hours = [
        live(NOON, 100.0, nth_period_start(4)),
        live(NOON, None, nth_period_start(30)),
    ] * 2
    captures = [
        vintage(PERIOD_END, captured_at)
        for captured_at in (
            nth_period_start(4) - TICK,
            nth_period_start(4),
            nth_period_start(29),
            nth_period_start(40),
        )
    ]
    captures += [
        captures[0],
        vintage(PERIOD_END, nth_period_start(9), entity_type="pes"),
    ]
    columns = "captured_at_utc forecast_fetched_at shortwave_radiation"
    assert run(
        "live_silver_stream", columns, vintages=captures, weather_hours=hours
    ) == [
        (nth_period_start(4) - TICK, None, None),
        (nth_period_start(4), nth_period_start(4), 100.0),
        (nth_period_start(29), nth_period_start(4), 100.0),
        (nth_period_start(40), nth_period_start(30), None),
    ]


def test_load_outcomes(run):
    date_ranges = [("2024-01-01", "2025-06-01")] * 2 + [
        ("2025-06-01", "2025-06-01")
    ] * 2
    specs = [
        make_generation_spec(n, *date_range)
        for n, date_range in enumerate([*date_ranges, date_ranges[0][::-1]], 1)
    ]
    bodies = [
        make_generation_body(GENERATION_ROW),
        "{}",
        make_generation_body(),
        make_generation_body(GENERATION_ROW, GENERATION_ROW),
    ]
    replies = [make_reply(n, body) for n, body in enumerate(bodies, 1)]
    tables = dict(
        generation_specs=specs, generation_replies=replies, endpoints=ENDPOINT_ROWS
    )
    assert [row[1:] for row in run("load_outcomes", "", **tables)] == [
        (1, "unanswered", 2, 1, 2, 0),
        (2, "unsound", 2, 2, 1, 0),
        (3, "empty", 1, 0, None, 0),
        (4, "loaded", 1, 0, None, 2),
        (5, "invalid", 0, 0, None, 0),
    ]


def test_requested_columns(run):
    edge_case_fields = {
        "Rain": [1],
        "rain_previous_day1": ["2"],
        "source": [3],
        "a.`b": [4],
    }
    weather = [
        make_reply(1, make_weather_body(**edge_case_fields)),
        make_reply(2, make_weather_body(is_day=[None]), spec_id=1),
    ]
    header = ("gsp_id", "datetime_gmt", "lcl_mw", "note")
    generation = [
        make_reply(
            1,
            make_generation_body(
                [*GENERATION_ROW[:2], "1d", ""], [*GENERATION_ROW, "0.5"], header=header
            ),
        )
    ]
    tables = {"weather_replies": weather, "generation_replies": generation}
    assert run("requested_columns", "field row_count filled total", **tables) == [
        ("Rain", 2, 1, 1),
        ("a.`b", 2, 1, 4),
        ("is_day", 2, 0, None),
        ("lcl_mw", 2, 1, 5),
        ("note", 2, 2, 0.5),
        ("rain", 2, 0, None),
        ("source", 2, 1, 3),
    ]

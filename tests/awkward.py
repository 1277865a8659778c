"""Edge-case input tables with nulls, duplicates, ties, gaps and boundary values.

All rows, including the deliberately malformed response bodies, are synthetic test data.
"""

import json
import random
from datetime import date, timedelta
from itertools import product

import pyarrow.parquet as pq

from heliolake.schemas import INPUT_TABLES, WEATHER_SOURCES, WEATHER_VARIABLES
from tests import builders
from tests.builders import (
    DAY,
    HALF_HOUR,
    HOUR,
    LOADED_AT,
    parse_utc,
    make_generation_body,
    make_reply,
    make_weather_body,
)
from tests.support import sample_folder

# Well above the IDs in the sample tables, to avoid collisions.
FIRST_ID = 900_001
SUPPLY_POINT_IDS = range(FIRST_ID, FIRST_ID + 4)
REGIONS = [*product(["gsp"], SUPPLY_POINT_IDS), ("pes", FIRST_ID)]

# One range spans a year end; the other a month end, a DST transition and a time block boundary.
_TIME_RANGES = ((parse_utc("2023-12-30"), 4), (parse_utc("2025-03-09"), 26))
_PERIOD_END = "2025-03-30T01:30:00Z"
_TIMES = ("2025-03-30T01:00", "2025-03-31T23:00", "2025-03-30T01:00")

NON_OBJECT_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    "null",
    '"{}"',
    '{"a":',
    "{} x",
    "{'a':1}",
]
WEATHER_BODIES = [
    *[("not_json_object", body) for body in NON_OBJECT_BODIES],
    ("not_json_object", json.dumps(make_weather_body()) + "}"),
    ("no_hourly", {}),
    ("no_hourly", {"hourly": {}, "é": 1, "Z": 2, "😀": 3, "￮": 4}),
    ("no_hourly", {"hourly": [1]}),
    ("no_hourly", {"hourly": None, "Hourly": {"time": []}}),
    ("no_time", {"hourly": {"Time": [], "time_previous_day1": []}}),
    ("ragged", make_weather_body(cloud_cover=[1, 2])),
    ("ragged", make_weather_body(cloud_cover=None)),
    ("ragged", make_weather_body(cloud_cover="[1]")),
    ("ragged", {"hourly": {"time": "2025-06-01T12:00"}}),
    ("name_clash", make_weather_body(rain=[1], rain_previous_day2=[2])),
    ("name_clash", make_weather_body(["soon"], time_previous_day1=[1])),
    *[
        ("bad_time", make_weather_body([time]))
        for time in (
            None,
            5,
            "2025-02-30T00:00",
            "2025-06-01T25:00",
            "2025-06-01",
            _PERIOD_END,
        )
    ],
    ("ok", make_weather_body([], cloud_cover=[])),
    ("ok", {"hourly": {"time": list(_TIMES)}, "latitude": "52.5", "longitude": None}),
    (
        "ok",
        make_weather_body(_TIMES, cloud_cover=["12", True, 3], is_day=[[1], {}, None]),
    ),
    (
        "ok",
        make_weather_body(
            _TIMES, shortwave_radiation_previous_day12=[1e-3, -0.5, 12345678.9]
        ),
    ),
    (
        "ok",
        make_weather_body(
            a_previous_day=[1],
            a_previous_day1_max=[2],
            b_previous_day1_previous_day2=[3],
            Cloud_Cover=[4],
        ),
    ),
]
GENERATION_BODIES = [
    *[("not_json_object", body) for body in NON_OBJECT_BODIES],
    ("no_header", {"data": []}),
    ("no_header", {"meta": None, "Meta": ["gsp_id"], "data": []}),
    ("no_header", {"meta": "gsp_id", "data": []}),
    ("no_data", {"meta": [], "Data": []}),
    ("no_data", {"meta": [], "data": {"0": []}}),
    ("no_data", {"meta": [], "data": ""}),
    *[
        ("ragged", make_generation_body([FIRST_ID, _PERIOD_END, 1], row))
        for row in ([1], None, 7, "", {})
    ],
    *[
        ("bad_id", make_generation_body([invalid_id, None, 1]))
        for invalid_id in (None, 4.5, "four", True, "", [4])
    ],
    (
        "bad_id",
        make_generation_body([4, _PERIOD_END], header=["pes_id", "datetime_gmt"]),
    ),
    *[
        ("bad_time", make_generation_body([FIRST_ID, invalid_time, 1]))
        for invalid_time in (
            None,
            0,
            "2025-02-30T00:00:00Z",
            "2025-06-01T12:00:00",
            _PERIOD_END + "\n",
        )
    ],
    ("ok", make_generation_body(header=[])),
    (
        "ok",
        {
            "Meta": ["datetime_gmt", "gsp_id"],
            "data": [["2025-04-01T00:00:00Z", FIRST_ID + 1]],
        },
    ),
    (
        "ok",
        make_generation_body(
            [float(FIRST_ID), _PERIOD_END, 1], [str(FIRST_ID), _PERIOD_END, 2.5]
        ),
    ),
    (
        "ok",
        make_generation_body(
            *[
                [FIRST_ID, _PERIOD_END, cell, cell, cell]
                for cell in (
                    "abc",
                    "",
                    "NaN",
                    "1d",
                    " 4",
                    "-1.5e2",
                    "+3",
                    True,
                    "true",
                    [1],
                    "É",
                )
            ],
            [FIRST_ID, _PERIOD_END, 1e-7, _PERIOD_END, None],
            header=["gsp_id", "datetime_gmt", "generation_mw", "updated_gmt", "Note "],
        ),
    ),
]


def write_edge_case_tables(data_dir, seed=7):
    """Write the smallest sample tables and the edge-case rows to a data directory."""
    rng = random.Random(seed)
    edge_case_rows = {
        "grid_regions": _generate_regions(),
        "weather_specs": _random_weather_specs(rng),
        "generation_specs": _random_generation_specs(rng),
        "request_queue": _add_duplicates(_random_requests(rng), rng),
        "weather_replies": _add_duplicates(_random_replies(WEATHER_BODIES, rng), rng),
        "generation_replies": _add_duplicates(
            _random_replies(GENERATION_BODIES, rng), rng
        ),
        "capture_replies": _add_duplicates(
            _random_replies(GENERATION_BODIES, rng), rng
        ),
        "region_replies": _add_duplicates(_generate_region_lists(), rng),
        "weather_hours": _add_duplicates(_random_weather_hours(rng), rng),
        "generation_periods": _add_duplicates(_random_periods(rng), rng),
        "vintages": _add_duplicates(_random_vintages(rng), rng),
    }
    for name in INPUT_TABLES:
        sample = pq.read_table(f"{sample_folder('sf0.001')}/{name}.parquet").to_pylist()
        builders.add_data_file(data_dir, name, sample)
        builders.add_data_file(data_dir, name, edge_case_rows.get(name, []))


def _add_duplicates(rows, rng):
    rows = list(rows)
    rows += rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_regions():
    site_ids = ["a/b=c: d ", "007", "007", "", "50%25"]
    parent_ids = [FIRST_ID, FIRST_ID, None, FIRST_ID + 9, None]
    latitudes = [51.5, -33.9, 91.0, None, 90.0]
    for (entity_type, region_id), site_id, parent_id, latitude in zip(
        REGIONS, site_ids, parent_ids, latitudes
    ):
        location = {
            "site_id": site_id,
            "parent_id": parent_id,
            "latitude": latitude,
            "longitude": 151.2,
        }
        yield {
            "entity_type": entity_type,
            "region_id": region_id,
            "region_name": None,
            **location,
        }


def _generate_region_lists():
    header = ["pes_id", "gsp_name", "gsp_id"]
    bodies = [
        make_generation_body(
            [FIRST_ID, None, FIRST_ID], [1.5, "Old", FIRST_ID + 1], header=header
        ),
        make_generation_body(
            [7, "É ", FIRST_ID + 1], ["7", "é", FIRST_ID + 1.0], header=header
        ),
        make_generation_body(
            [1, "None", None], [None, "New", FIRST_ID + 50], header=header
        ),
        make_generation_body([1, "Wide", FIRST_ID + 2, 0], header=header),
        *NON_OBJECT_BODIES,
    ]
    return [
        make_reply(reply_id, body) for reply_id, body in enumerate(bodies, FIRST_ID)
    ]


def _random_weather_specs(rng):
    dates = [date(2025, 3, 30), date(2025, 3, 30), date(2025, 3, 31), None]
    for spec_id in range(FIRST_ID, FIRST_ID + 150):
        source = rng.choice(WEATHER_SOURCES)
        default_lead_days = 1 if source == "previous_runs" else None
        yield builders.make_weather_spec(
            spec_id,
            source,
            region_id=FIRST_ID,
            lead_days=rng.choice([default_lead_days] * 6 + [None, 0, 7, 8, -1]),
            start_date=rng.choice(dates),
            end_date=rng.choice(dates),
            variables=rng.choice([None, [], ["rain", "rain", " A"]]),
            forecast_days=rng.choice([None, 0, 16]),
            use_cache=rng.choice([None, True, False]),
        )


def _random_generation_specs(rng):
    for spec_id in range(FIRST_ID, FIRST_ID + 150):
        start = date(2020, 2, 28) + rng.choice([0, 1, 2, 4, 365, 1500, 1502]) * DAY
        end = start + rng.choice([-1, 0, 0, 0, 0, 1, 364, 365, 730]) * DAY
        yield builders.make_generation_spec(
            spec_id,
            str(start),
            str(end),
            region_id=FIRST_ID + spec_id % 30,
            extra_fields=rng.choice([None, [], [""], ["b", "a"]]),
            use_cache=rng.choice([None, True, False]),
        )


def _random_requests(rng):
    params = [
        [],
        [("a", "1"), ("b", "2")],
        [("b", "2"), ("a", "1")],
        [("a", "1&b=2")],
        [("A", "")],
    ]
    for request_id in range(FIRST_ID, FIRST_ID + 120):
        yield builders.request(
            request_id,
            rng.choices([200, 204, 404, 429, 500, 503, None], k=rng.randrange(8)),
            rng.choice(params),
            namespace=rng.choice(["weather", "Weather"]),
            cacheable=rng.random() < 0.8,
        )


def _random_replies(cases, rng):
    valid_cases = [case for case in cases if case[0] == "ok"]
    for reply_id, (_, body) in enumerate(
        [*cases, *rng.choices(valid_cases, k=150)], FIRST_ID
    ):
        yield make_reply(
            reply_id,
            body,
            spec_id=FIRST_ID + rng.randrange(100),
            chunk_no=rng.choice([1, 1, 1, 2]),
            region_id=FIRST_ID,
            source=rng.choice(["era5", "live_forecast"]),
            lead_days=rng.choice([None, 0, 9]),
            attempt=rng.choice([1, 2, 5, 6]),
            status=(
                200
                if reply_id < FIRST_ID + len(cases)
                else rng.choice([200, 200, 302, None])
            ),
            fetched_at=LOADED_AT + rng.choice([-1, 0, 1]) * HOUR,
            captured_at_utc=LOADED_AT + timedelta(microseconds=rng.randrange(3)),
        )


def _random_times_with_gaps(rng, step):
    """Yield timestamps at the given interval, with random gaps of varying length."""
    for start, days in _TIME_RANGES:
        time = start
        while time < start + days * DAY:
            yield time
            time += step * rng.choices([1, 2, 4, 5, 6, 70], [400, 8, 2, 2, 2, 1])[0]


def _random_load_times(rng):
    return [
        LOADED_AT - days_ago * DAY
        for days_ago in range(rng.choices([1, 2, 3], [20, 2, 1])[0])
    ]


def _random_measurements(rng):
    return {
        "generation_mw": rng.choice([None, -0.5, 0.0, 0.0, 1.0, 2.0, 2.25, 30.0]),
        "capacity_mwp": rng.choice([None, 0.0, -1.0, 8.0, 10.0, 10.0, 10.0]),
        "lcl_mw": rng.choice([None, 0.0, 1.0, 2.0]),
        "ucl_mw": rng.choice([None, 1.0, 2.0]),
        "updated_gmt": rng.choice([None, LOADED_AT, LOADED_AT - HOUR]),
    }


def _random_periods(rng):
    for entity_type, region_id in REGIONS:
        installed_capacity = 12.0
        for time in _random_times_with_gaps(rng, HALF_HOUR):
            if rng.random() < 0.02:
                installed_capacity = rng.choice([None, 12.0, 13.5])
            for fetched_at in _random_load_times(rng):
                row = builders.make_period(
                    time,
                    entity_type=entity_type,
                    region_id=region_id,
                    fetched_at=fetched_at,
                )
                yield row | _random_measurements(rng) | {
                    "installedcapacity_mwp": installed_capacity
                }
    yield builders.make_period(LOADED_AT, None, region_id=FIRST_ID + 20)
    for step in range(12):
        yield builders.make_period(
            LOADED_AT + step * HALF_HOUR, 0.1, region_id=FIRST_ID + 21
        )


def _random_weather_hours(rng):
    values = [None, -2.0, 0.0, 1.0, 60.0, 100.0, 100.0, 412.5, 1500.0, 1501.0]
    feeds = [
        ("era5", 0),
        ("previous_runs", 1),
        ("previous_runs", 7),
        ("live_forecast", 0),
    ]
    for region_id, (source, lead_days) in product(SUPPLY_POINT_IDS[:3], feeds):
        for time in _random_times_with_gaps(rng, HOUR):
            run_times = [
                time.replace(hour=9) + offset * HOUR for offset in (-30, -24, -18, 3)
            ]
            for fetched_at in (
                rng.sample(run_times, 2)
                if source == "live_forecast"
                else _random_load_times(rng)
            ):
                row = builders.hour(
                    time, source=source, lead_days=lead_days, fetched_at=fetched_at
                )
                readings = {name: rng.choice(values) for name in WEATHER_VARIABLES[:-1]}
                yield row | readings | {"region_id": region_id}
    for step in range(6):
        yield builders.hour(
            LOADED_AT + step * HOUR, 50.0 * step, region_id=FIRST_ID + 21
        )


def _random_vintages(rng):
    one_microsecond = timedelta(microseconds=1)
    for entity_type, region_id in REGIONS:
        polled_at = parse_utc("2025-03-28")
        for _ in range(40):
            polled_at += rng.choice(
                [HALF_HOUR / 2, HALF_HOUR, 3 * HOUR, 4 * HOUR, 4 * HOUR, DAY]
            )
            captured_at = polled_at + rng.choice([0, 0, 0, 1, -1]) * one_microsecond
            current_period_start = captured_at.replace(
                minute=captured_at.minute // 30 * 30, second=0, microsecond=0
            )
            for lag in range(rng.choice([1, 1, 2, 9]), 50):
                time = current_period_start - lag * HALF_HOUR
                row = builders.vintage(
                    time, captured_at, entity_type=entity_type, region_id=region_id
                )
                yield row | _random_measurements(rng)

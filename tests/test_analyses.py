"""Tests for the analyses, using examples small enough to verify by hand."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heliolake import settled
from heliolake.forecasting.features import build_features
from heliolake.operators.guards import RejectedInput
from heliolake.quality.consistency import correlate_shifts
from heliolake.quality.inventory import find_duplicate_keys, union_stored_rows
from heliolake.quality.validation import (
    VALID_GENERATION,
    generation_validation,
    validate_generation,
)
from heliolake.revisions.history import (
    ORDERED_CAPTURES,
    read_in_time_order,
    store_in_time_order,
)
from heliolake.revisions.leakage import with_figure_known_at_start
from tests.builders import (
    DAY,
    HALF_HOUR,
    HOUR,
    LOADED_AT,
    NOON,
    add_data_file,
    as_arrow,
    parse_utc,
    hour,
    make_period,
    vintage,
)
from tests.support import get_physical_plan, collect_sorted_rows

ABSENT = "absent"


def make_consecutive_periods(*values):
    """Build consecutive half-hour periods starting at noon, leaving a gap for each ABSENT value."""
    steps = enumerate(values)
    return [
        make_period(NOON + step * HALF_HOUR, value)
        for step, value in steps
        if value != ABSENT
    ]


def test_period_end_timestamps_are_detected_as_minus_30_minute_shift(table):
    radiation = [0.0, 300.0, 100.0, 700.0, 200.0, 0.0]
    hours = [hour(NOON + step * HOUR, value) for step, value in enumerate(radiation)]
    shifted_periods = make_consecutive_periods(
        ABSENT, *[value / 100 for value in radiation for _ in range(2)]
    )
    shifts_df = correlate_shifts(
        table("generation_periods", shifted_periods), table("weather_hours", hours)
    )
    assert collect_sorted_rows(
        shifts_df.filter("is_best"), "shift_minutes", "pairs"
    ) == [(-30, 12)]


def test_nowcast_excludes_future_and_stale_captures(table):
    just_after_noon = parse_utc("2025-06-01 12:00:00.000001")
    captures = [
        vintage(NOON - HOUR, NOON, 3.0),
        vintage(NOON - HOUR, just_after_noon, 4.0),
    ]
    periods = [
        make_period(NOON + offset)
        for offset in (-HALF_HOUR, 0 * DAY, DAY, DAY + HALF_HOUR)
    ]
    as_of_df = with_figure_known_at_start(
        table("generation_periods", periods), table("vintages", captures)
    )
    assert [
        value for _, value in collect_sorted_rows(as_of_df, "time", "known_mw")
    ] == [None, 3.0, 4.0, None]


def test_same_value_in_different_column_counts_as_new_version(table):
    loads = [
        make_period(NOON, lcl_mw=2.0),
        make_period(NOON, ucl_mw=2.0, fetched_at=LOADED_AT + DAY),
    ]
    loads += [loads[0], loads[0] | {"fetched_at": LOADED_AT - DAY, "updated_gmt": NOON}]
    stored_df = union_stored_rows(
        table("weather_hours", []), table("generation_periods", loads)
    )
    assert collect_sorted_rows(
        find_duplicate_keys(stored_df), "row_count", "loads", "versions"
    ) == [(4, 3, 2)]


def test_build_features_rejects_reanalysis(table):
    with pytest.raises(RejectedInput, match="era5"):
        build_features(
            table("generation_periods", []),
            table("weather_hours", []),
            settled.GROUND_TRUTH,
        )


def test_validation_rejects_invalid_rows_until_corrected(table, lake):
    periods = make_consecutive_periods(1.0, -1.0)
    assert collect_sorted_rows(
        validate_generation(table("generation_periods", periods), lake), "rule"
    ) == [("negative",)]
    assert collect_sorted_rows(lake.read(VALID_GENERATION), "generation_mw") == [(1.0,)]
    periods.append(make_period(NOON + HALF_HOUR, 2.0, fetched_at=LOADED_AT + DAY))
    assert validate_generation(table("generation_periods", periods), lake).isEmpty()
    assert collect_sorted_rows(lake.read(VALID_GENERATION), "generation_mw") == [
        (1.0,),
        (2.0,),
    ]


def test_validation_rejects_column_type_mismatch(spark, tmp_path):
    arrow_table = as_arrow(
        "generation_periods", make_consecutive_periods(1.0)
    ).drop_columns("lcl_mw")
    invalid_table = arrow_table.append_column("lcl_mw", pa.array(["1"]))
    pq.write_table(invalid_table, tmp_path / "generation_periods.parquet")
    with pytest.raises(RejectedInput, match="lcl_mw should be double but is string"):
        generation_validation(spark, tmp_path)


def test_ordered_captures_are_sorted_across_files(table, lake):
    times = [NOON - step * HALF_HOUR for step in range(4000)]
    store_in_time_order(
        table("vintages", [vintage(time, LOADED_AT) for time in times]), lake
    )
    files = sorted(Path(lake.path(ORDERED_CAPTURES)).rglob("*.parquet"))
    stored_times = [
        time
        for file in files
        for time in pq.ParquetFile(file).read()["time"].to_pylist()
    ]
    assert len(files) > 1 and stored_times == sorted(times)
    assert read_in_time_order(lake, "gsp", 1).toArrow()["time"].to_pylist() == sorted(
        times
    )


def test_output_weather_join_shuffles_each_side_once(table):
    output_df = settled.get_supply_point_output(
        table("generation_periods", make_consecutive_periods(1.0, 2.0))
    )
    radiation_df = settled.get_radiation(
        table("weather_hours", [hour(NOON)] * 2), settled.GROUND_TRUTH
    )
    joined_df = output_df.join(radiation_df.hint("merge"), settled.REGION_HOUR_KEY)
    assert get_physical_plan(joined_df).count("hashpartitioning") == 2

"""Tests that weather history is shuffled on write only when the input file layout warrants it."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heliolake.ingest.weather import weather_bronze
from heliolake.sources.bronze import WEATHER
from heliolake.sources.lake import WriteLayout
from heliolake.sources.tables import read_table
from tests.builders import DAY, NOON, add_data_file, hour, make_reply, make_weather_body
from tests.support import assert_same_rows


@pytest.fixture
def regions(spark):
    """Return one region ID per core."""
    return range(spark.sparkContext.defaultParallelism)


def series(region_id):
    """Build three years of weather rows for a region at 10-day intervals, newest first."""
    return [hour(NOON - n * 10 * DAY, n, region_id=region_id) for n in range(110)]


def get_weather_layout(spark, data_dir, rows_by_file):
    for rows in rows_by_file:
        add_data_file(data_dir, "weather_hours", rows)
    return WEATHER.laid_out_for(read_table(spark, data_dir, "weather_hours")).layout


def test_grouped_history_with_edge_cases_gives_same_result_without_shuffle(
    spark, tmp_path, lake, regions, written_plans, monkeypatch
):
    edge_cases = [{"source": ""}, {"source": None}, {"region_id": None}, {"time": None}]
    for region_id in regions:
        rows = series(region_id) + [
            hour(NOON, None) | overrides for overrides in edge_cases
        ]
        add_data_file(tmp_path, "weather_hours", rows * 2)
    add_data_file(
        tmp_path,
        "weather_replies",
        [make_reply(1, make_weather_body(), region_id=0)] * 2,
    )
    first_result = weather_bronze(spark, tmp_path, lake.root).toArrow()
    assert ["Exchange" in plan for plan in written_plans] == [False, True]
    for file in Path(lake.root).rglob("month=20*/*.parquet"):
        times = pq.ParquetFile(file).read()["time"].to_pylist()
        assert times == sorted(times)
    assert_same_rows(weather_bronze(spark, tmp_path, lake.root), first_result)
    monkeypatch.setattr("heliolake.sources.lake.arrive_grouped", lambda df, key: False)
    assert_same_rows(weather_bronze(spark, tmp_path), first_result)


def test_shuffles_when_partitions_span_input_files(spark, tmp_path, regions):
    if len(regions) == 1:
        pytest.skip("a single task reads every file")
    assert (
        get_weather_layout(spark, tmp_path, [series(1)] * len(regions))
        is WriteLayout.CLUSTERED
    )


def test_shuffles_when_files_exceed_rows_per_task(
    spark, tmp_path, regions, monkeypatch
):
    assert (
        get_weather_layout(spark, tmp_path, map(series, regions))
        is WriteLayout.UNSHUFFLED
    )
    monkeypatch.setattr("heliolake.operators.sizing.ROWS_PER_TASK", len(series(1)) - 1)
    assert get_weather_layout(spark, tmp_path, []) is WriteLayout.CLUSTERED


def test_shuffles_when_too_few_files_to_use_all_cores(spark, tmp_path, regions):
    assert get_weather_layout(spark, tmp_path, [[]]) is WriteLayout.CLUSTERED
    assert (
        get_weather_layout(spark, tmp_path, map(series, regions[1:]))
        is WriteLayout.CLUSTERED
    )

"""Tests that executor-side listing and reading of heavily partitioned tables matches Spark's native scan."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, struct, to_json

from heliolake.jobs import JOBS
from heliolake.sources import small_files
from heliolake.sources.bronze import WEATHER
from heliolake.sources.files import Location
from heliolake.sources.lake import Lake
from heliolake.sql_text import load_sql
from tests.builders import DAY, NOON, hour
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(autouse=True)
def any_folders_are_many(monkeypatch):
    monkeypatch.setattr("heliolake.sources.lake._MAX_SCANNED_FOLDERS", 0)


def test_executor_read_matches_native_scan_for_spark_and_pyarrow_files(
    table, lake, monkeypatch
):
    monkeypatch.setattr(small_files, "_ROWS_PER_BATCH", 3)
    sources = ["era5", "a/b=c: 50%2F+ é", "_x", "", None]
    rows = [
        hour(NOON - n * 9 * DAY, n, source=source)
        for source in sources
        for n in range(5)
    ]
    other_variables = expr(
        "if(shortwave_radiation > 1, map('snow', 1D, 'Snow', null), null)"
    )
    weather_df = table("weather_hours", [*rows * 2, hour(None, region_id=None)])
    for _ in range(2):
        lake.append(WEATHER, weather_df.withColumn("other_variables", other_variables))
    partition_dir = Path(
        lake.path(WEATHER), "source=era5/lead_days=0/region_id=1/month=2025-06"
    )
    time_only_table = pa.table({"time": [NOON]})
    pq.write_table(
        time_only_table,
        partition_dir / "older.parquet",
        use_deprecated_int96_timestamps=True,
    )
    pq.write_table(time_only_table, partition_dir / ".attempt-1")

    actual_df = lake.read_columns(WEATHER, *WEATHER.schema)
    expected_df = lake.read(WEATHER)
    assert not actual_df.inputFiles() and actual_df.dtypes == list(
        WEATHER.schema.items()
    )
    row_json = to_json(struct(*WEATHER.schema))
    assert collect_sorted_rows(actual_df.select(row_json)) == collect_sorted_rows(
        expected_df.select(row_json)
    )
    for column in ("month", "spec_id"):
        assert collect_sorted_rows(
            lake.read_columns(WEATHER, column)
        ) == collect_sorted_rows(expected_df.select(column))


def test_executor_read_detects_corrupt_page(table, lake):
    lake.replace(WEATHER, table("weather_hours", [hour(NOON, 1.5)]))
    [file] = Path(lake.root).rglob("*.parquet")
    # Simulate corruption by changing the stored 1.5 to 1.75.
    file.write_bytes(file.read_bytes().replace(b"\0\0\0\xf8\x3f", b"\0\0\0\xfc\x3f"))
    with pytest.raises(Exception, match="checksum"):
        lake.read_columns(WEATHER, "shortwave_radiation").collect()


def test_unmounted_table_falls_back_to_native_scan(table, lake, monkeypatch):
    monkeypatch.setattr(Location, "mounted_path", None)
    lake.replace(WEATHER, table("weather_hours", [hour(NOON)]))
    times_df = lake.read_columns(WEATHER, "time")
    assert times_df.inputFiles() and collect_sorted_rows(times_df) == [(NOON,)]


@pytest.mark.parametrize(
    "name",
    [
        "weather_merge",
        "generation_merge",
        "lake_rebuild",
        "load_outcomes",
        "generation_bronze",
        "weather_ingest",
    ],
)
def test_job_does_not_list_small_files_on_driver(spark, awkward_dir, monkeypatch, name):
    def guarded_scan(lake, table, patterns, original_scan=Lake._scan):
        assert not table.by_place
        return original_scan(lake, table, patterns)

    monkeypatch.setattr(Lake, "_scan", guarded_scan)
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(load_sql(name), awkward_dir)
    )

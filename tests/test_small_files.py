"""Tests for writing and reading the many small files of region-partitioned tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, struct, to_json
from heliolake.ingest.fields import requested_columns
from heliolake.ingest.weather import operational_filter
from heliolake.schemas import HOUR_KEY
from heliolake.sources.bronze import WEATHER, upsert
from heliolake.sources.files import Location, write_parquet
from heliolake.sources.lake import Lake
from tests.builders import (
    DAY,
    NOON,
    add_data_file,
    make_generation_body,
    hour,
    make_period,
    make_reply,
    make_weather_body,
)
from tests.support import list_data_files, collect_sorted_rows

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
REGION_COLUMNS = ["region_id"]


@pytest.fixture
def short_batches(spark):
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "3")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def list_data_dirs(root):
    return sorted(Path(file).parent for file in list_data_files(root))


def get_spark_written_months(root):
    """Return the month partition of each file written by Spark's native Parquet writer."""
    files = Path(root).glob("**/region_id=*/month=*/*.parquet")
    return [
        file.parent.name
        for file in files
        if "parquet-mr" in pq.read_metadata(file).created_by
    ]


def test_initial_write_to_mounted_path_matches_hadoop_writer(
    spark, table, lake, tmp_path, monkeypatch, short_batches
):
    sources = ["era5", "a/b=c: 50%", "", None]
    rows = [
        hour(NOON - n * 9 * DAY, n, source=source)
        for source in sources
        for n in range(5)
    ]
    other_variables = expr(
        "if(shortwave_radiation > 1, map('snow', 1D, 'Snow', null), null)"
    )
    weather_df = table("weather_hours", rows * 2).withColumn(
        "other_variables", other_variables
    )
    lake.replace(WEATHER, weather_df)
    assert not get_spark_written_months(lake.root)
    monkeypatch.setattr(Location, "mounted_path", None)
    remote_lake = Lake(spark, tmp_path / "remote")
    remote_lake.replace(WEATHER, weather_df)

    actual_df, expected_df = (
        spark.read.parquet(target.path(WEATHER)) for target in (lake, remote_lake)
    )
    assert (
        list_data_dirs(lake.root) == list_data_dirs(remote_lake.root)
        and actual_df.schema == expected_df.schema
    )
    row_json = to_json(struct("*"))
    assert collect_sorted_rows(actual_df.select(row_json)) == collect_sorted_rows(
        expected_df.select(row_json)
    )


def test_task_retry_does_not_write_duplicates(spark, tmp_path, short_batches):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    df = spark.range(0, 50, 1, 2).selectExpr("id", "id div 4 AS region_id")
    path = str(tmp_path / "table")
    write_parquet(
        df.mapInArrow(fail_on_first_attempt, df.schema),
        path,
        "append",
        REGION_COLUMNS,
        REGION_COLUMNS,
    )
    assert collect_sorted_rows(spark.read.parquet(path)) == collect_sorted_rows(df)


def test_failed_initial_write_leaves_no_partial_output(spark, tmp_path, short_batches):
    failing_expr = "if(id < 49, id, raise_error('stopped')) AS id"
    df = spark.range(0, 50, 1, 2).selectExpr(failing_expr, "id div 4 AS region_id")
    with pytest.raises(Exception, match="stopped"):
        write_parquet(
            df, str(tmp_path / "table"), "append", REGION_COLUMNS, REGION_COLUMNS
        )
    assert not list(tmp_path.glob("table/region_id=*"))


def test_single_task_overwrites_all_month_partitions_of_series(spark, table, lake):
    weather_df = table("weather_hours", [hour(NOON - n * 31 * DAY) for n in range(12)])
    lake.replace(WEATHER, weather_df)
    lake.replace(WEATHER, weather_df.crossJoin(spark.range(2000).toDF("reply_id")))
    file_names = [Path(file).name for file in list_data_files(lake.root)]
    assert len(file_names) == 12 and len(set(file_names)) == 1


def test_detects_corrupt_parquet_page_without_checksum_file(table, lake):
    lake.replace(WEATHER, table("weather_hours", [hour(NOON, 1.5)]))
    [file] = Path(lake.root).rglob("*.parquet")
    # Simulate corruption by changing the stored value from 1.5 to 1.75.
    file.write_bytes(file.read_bytes().replace(b"\0\0\0\xf8\x3f", b"\0\0\0\xfc\x3f"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        lake.read(WEATHER).collect()


def test_reading_many_months_skips_per_series_partition_lookups(
    table, lake, monkeypatch
):
    lake.replace(
        WEATHER, table("weather_hours", [hour(NOON + n * 31 * DAY) for n in range(6)])
    )
    months = [f"2025-{n:02}" for n in range(7, 12)]
    monkeypatch.delattr(Location, "matches_anything")
    assert collect_sorted_rows(lake.read_dates(WEATHER, months), "month") == [
        (month,) for month in months
    ]


def test_operational_weather_is_written_without_subprocess_per_file(
    spark, tmp_path, lake
):
    add_data_file(
        tmp_path, "weather_hours", [hour(NOON), hour(NOON, source="live_forecast")] * 2
    )
    operational_df = operational_filter(spark, tmp_path, lake.root)
    assert not get_spark_written_months(lake.root)
    assert (
        collect_sorted_rows(operational_df, "source", "time")
        == [("live_forecast", NOON)] * 2
    )


def test_field_profiling_does_not_reread_bronze_files(spark, tmp_path):
    weather_body = make_weather_body(shortwave_radiation=[50])
    add_data_file(
        tmp_path,
        "weather_replies",
        [make_reply(1, weather_body, source="era5", spec_id=1)],
    )
    generation_body = make_generation_body([1, "2025-06-01T13:00:00Z", 4])
    add_data_file(
        tmp_path, "generation_replies", [make_reply(1, generation_body, spec_id=1)]
    )
    fields_df = requested_columns(spark, tmp_path)
    assert not [file for file in fields_df.inputFiles() if "/bronze/" in file]
    assert collect_sorted_rows(fields_df, "field", "total") == [
        ("generation_mw", 4),
        ("shortwave_radiation", 50),
    ]


def test_upsert_uses_hadoop_writer_only_for_existing_partitions(table, lake):
    times = [NOON + days * DAY for days in (-1, 0, 1, 31)]
    upsert(lake, WEATHER, table("weather_hours", map(hour, times[:2])), HOUR_KEY)
    new_rows = [*map(hour, times[2:]), hour(NOON, region_id=2)]
    upsert(lake, WEATHER, table("weather_hours", new_rows), HOUR_KEY)
    assert get_spark_written_months(lake.root) == ["month=2025-06"]
    assert collect_sorted_rows(lake.read(WEATHER), "region_id", "time") == [
        *zip([1] * 4, times),
        (2, NOON),
    ]
    assert not list(Path(lake.path(WEATHER)).glob("_draft*"))

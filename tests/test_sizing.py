"""Tests that large capture and weather tables use more tasks, not larger ones, with equal results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from heliolake import settled
from heliolake.ingest.weather import weather_merge
from heliolake.jobs import JOBS
from heliolake.schemas import WEATHER_HOURS
from heliolake.sources.files import write_parquet
from heliolake.sources.tables import read_table
from tests.builders import (
    DAY,
    HOUR,
    NOON,
    add_data_file,
    hour,
    make_period,
    make_reply,
    vintage,
    make_weather_body,
)
from tests.support import assert_same_rows, list_data_files, collect_sorted_rows

MIN_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionNum"


@pytest.fixture
def captures(spark, tmp_path):
    """Write each capture twice and return the total row count, which exceeds the core count."""
    offsets = range(1, spark.sparkContext.defaultParallelism // 2 + 2)
    add_data_file(
        tmp_path,
        "vintages",
        [vintage(NOON, NOON + n * HOUR, n // 2) for n in offsets] * 2,
    )
    add_data_file(tmp_path, "generation_periods", [make_period(NOON, 2.0)])
    add_data_file(
        tmp_path, "weather_hours", [hour(NOON, source="live_forecast", fetched_at=NOON)]
    )
    return 2 * len(offsets)


def test_deduplication_scales_partitions_with_row_count(
    spark, tmp_path, captures, monkeypatch
):
    monkeypatch.setattr("heliolake.operators.sizing.ROWS_PER_TASK", 1)
    deduplicated_df = settled.deduplicate_captures(
        read_table(spark, tmp_path, "vintages")
    )
    assert (deduplicated_df.rdd.getNumPartitions(), deduplicated_df.count()) == (
        captures,
        captures // 2,
    )


@pytest.mark.parametrize(
    "name",
    [
        "revision_history",
        "revision_by_age",
        "revision_quantiles",
        "live_silver_stream",
        "vintage_append",
        "time_order",
    ],
)
def test_job_scales_partitions_with_row_count(
    spark, tmp_path, captures, monkeypatch, name
):
    expected = JOBS[name](spark, tmp_path).toArrow()
    min_partition_values = set()

    def spy_write_parquet(df, *args):
        min_partition_values.add(df.sparkSession.conf.get(MIN_PARTITIONS_KEY, None))
        write_parquet(df, *args)

    for module in ("lake", "scratch"):
        monkeypatch.setattr(
            f"heliolake.sources.{module}.write_parquet", spy_write_parquet
        )
    monkeypatch.setattr("heliolake.operators.sizing.ROWS_PER_TASK", 1)
    assert_same_rows(JOBS[name](spark, tmp_path), expected)
    assert min_partition_values == {str(captures)}


@pytest.fixture
def lake_writes(spark, monkeypatch):
    """Record the maximum rows per input file and the minimum partition count of each lake write.

    Also set the task size to ten hourly weather rows.
    """
    writes = []

    def spy_write_parquet(df, *args):
        rows_per_file_df = (
            spark.read.parquet(*df.inputFiles()).groupBy(input_file_name()).count()
        )
        max_file_rows = rows_per_file_df.agg(F.max("count")).first()[0]
        writes.append((max_file_rows, int(spark.conf.get(MIN_PARTITIONS_KEY, "1"))))
        write_parquet(df, *args)

    monkeypatch.setattr("heliolake.sources.lake.write_parquet", spy_write_parquet)
    monkeypatch.setattr("heliolake.operators.sizing.ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        "heliolake.operators.sizing.CELLS_PER_TASK", 10 * len(WEATHER_HOURS)
    )
    return writes


def test_merge_splits_large_file_and_large_response_across_tasks(
    spark, tmp_path, lake, lake_writes
):
    num_tasks = spark.sparkContext.defaultParallelism + 1
    times = [NOON + n * HOUR for n in range(10 * num_tasks + 1)]
    add_data_file(tmp_path, "weather_hours", map(hour, times[:-1]))
    body = make_weather_body([f"{time:%Y-%m-%dT%H:%M}" for time in times[1:]])
    add_data_file(tmp_path, "weather_replies", [make_reply(1, body)])
    merged_rows = collect_sorted_rows(
        weather_merge(spark, tmp_path, lake.root), "time", "shortwave_radiation"
    )
    assert merged_rows == [(NOON, 100), *[(time, None) for time in times[1:]]]
    assert [
        max_file_rows <= 10 and min_partitions >= num_tasks
        for max_file_rows, min_partitions in lake_writes
    ] == [True, True]
    writer_ids = {
        Path(file).name.partition(".")[0] for file in list_data_files(lake.root)
    }
    assert len(writer_ids) == 1


def test_small_load_scales_tasks_with_affected_month_partitions(
    spark, tmp_path, lake_writes, monkeypatch
):
    monkeypatch.setattr("heliolake.sources.small_files.FOLDERS_PER_TASK", 1)
    regions = range(spark.sparkContext.defaultParallelism)
    add_data_file(
        tmp_path, "weather_hours", [hour(NOON + DAY, region_id=n) for n in regions]
    )
    add_data_file(
        tmp_path,
        "weather_replies",
        [make_reply(n, make_weather_body(), region_id=n) for n in regions],
    )
    assert weather_merge(spark, tmp_path).count() == 2 * len(regions)
    [_, (_, min_partitions)] = lake_writes
    assert min_partitions > len(regions)


def test_merge_deduplicates_across_partitions_including_null_keys(
    spark, tmp_path, lake_writes
):
    keys = [{}, {"source": None}, {"region_id": None}, {"time": None}]
    versions = [
        hour(NOON, 1.0, fetched_at=None),
        hour(NOON, 3.0),
        hour(NOON, 2.0, fetched_at=NOON),
    ]
    add_data_file(
        tmp_path, "weather_hours", [row | key for row in versions for key in keys * 10]
    )
    add_data_file(
        tmp_path,
        "weather_replies",
        [make_reply(1, make_weather_body()), make_reply(2, None)] * 2,
    )
    merged_df = weather_merge(spark, tmp_path)
    assert collect_sorted_rows(
        merged_df, "source", "region_id", "time", "shortwave_radiation"
    ) == [
        (None, 1, NOON, 3),
        ("era5", None, NOON, 3),
        ("era5", 1, None, 3),
        ("era5", 1, NOON, None),
    ]

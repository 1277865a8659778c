"""Tests for how each write mode affects the lake's files, including interrupted writes."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from heliolake.schemas import PERIOD_KEY
from heliolake.sources import lake as lake_module
from heliolake.sources.bronze import GENERATION, VINTAGES, WEATHER, upsert
from heliolake.sources.lake import Table
from heliolake.sources.scratch import get_checkpoint_dir, staged
from heliolake.sources.tables import read_checked_table, read_table
from tests.builders import (
    DAY,
    HALF_HOUR,
    HOUR,
    LOADED_AT,
    NOON,
    parse_utc,
    hour,
    make_period,
    vintage,
)
from tests.support import list_data_files, collect_sorted_rows

LAST_OF_MAY = parse_utc("2025-05-31 23:30")
APRIL = parse_utc("2025-04-10")


@pytest.fixture
def periods(table):
    return lambda *rows: table("generation_periods", rows)


@pytest.fixture
def stocked(lake, periods):
    """Return a lake seeded with one period in April and two in May."""
    seed_rows = [
        make_period(APRIL),
        make_period(LAST_OF_MAY - DAY),
        make_period(LAST_OF_MAY),
    ]
    lake.replace(GENERATION, periods(*seed_rows))
    return lake


@pytest.fixture
def june_load(periods):
    """Return a load starting on 1 June, which includes the last May period (ending at midnight)."""
    times = (LAST_OF_MAY, LAST_OF_MAY + HALF_HOUR)
    return periods(
        *[make_period(time, 2.0, fetched_at=LOADED_AT + DAY) for time in times]
    )


EXPECTED_MERGED_ROWS = [
    (APRIL, 1),
    (LAST_OF_MAY - DAY, 1),
    (LAST_OF_MAY, 2),
    (LAST_OF_MAY + HALF_HOUR, 2),
]


def read_stored_generation(lake):
    return collect_sorted_rows(lake.read(GENERATION), "time", "generation_mw")


def list_april_files(lake):
    return {
        item
        for item in list_data_files(lake.path(GENERATION)).items()
        if "2025-04" in item[0]
    }


def test_weather_is_partitioned_by_utc_month_and_sorted(table, lake):
    times = [parse_utc("2024-05-30") + step * HOUR for step in range(73)]
    weather_df = table("weather_hours", [hour(time) for time in reversed(times)])
    lake.replace(WEATHER, weather_df)
    summary_df = lake.replace(WEATHER, weather_df)
    assert collect_sorted_rows(summary_df, "month", "row_count") == [
        ("2024-05", 48),
        ("2024-06", 25),
    ]
    region_dir = Path(lake.root, "bronze/weather/source=era5/lead_days=0/region_id=1")
    for month, expected in (("2024-05", times[:48]), ("2024-06", times[48:])):
        [path] = region_dir.glob(f"month={month}/*.parquet")
        assert pq.ParquetFile(path).read()["time"].to_pylist() == expected


def test_replace_overwrites_only_affected_partitions(stocked, june_load):
    files_before = list_april_files(stocked)
    stocked.replace(GENERATION, june_load)
    assert read_stored_generation(stocked) == [
        EXPECTED_MERGED_ROWS[0],
        *EXPECTED_MERGED_ROWS[2:],
    ]
    assert list_april_files(stocked) == files_before


def test_upsert_preserves_unmatched_rows_and_is_idempotent(stocked, june_load):
    files_before = list_april_files(stocked)
    for _ in range(2):
        upsert(stocked, GENERATION, june_load, PERIOD_KEY)
        assert read_stored_generation(stocked) == EXPECTED_MERGED_ROWS
    assert list_april_files(stocked) == files_before
    assert not list_data_files(Path(stocked.root, "journal"))


def test_upsert_reads_only_affected_partitions(stocked, june_load):
    stocked.replace(
        GENERATION, june_load.withColumn("region_id", june_load.region_id + 1)
    )
    [input_file] = stocked.read_touched(GENERATION, june_load).inputFiles()
    assert "region_id=1/month=2025-05" in input_file


def test_empty_input_changes_nothing(stocked, periods):
    files_before = list_data_files(stocked.root)
    stocked.replace(GENERATION, periods())
    stocked.append(GENERATION, periods())
    upsert(stocked, GENERATION, periods(), PERIOD_KEY)
    assert list_data_files(stocked.root) == files_before


def test_upsert_recovers_from_interrupted_partition_overwrite(
    stocked, june_load, monkeypatch
):
    def delete_may_partition_and_fail(df, path, *_):
        shutil.rmtree(Path(path, "entity_type=gsp/region_id=1/month=2025-05"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake_module, "write_parquet", delete_may_partition_and_fail)
        upsert(stocked, GENERATION, june_load, PERIOD_KEY)
    assert read_stored_generation(stocked) == [(APRIL, 1)]

    upsert(stocked, GENERATION, june_load, PERIOD_KEY)
    assert read_stored_generation(stocked) == EXPECTED_MERGED_ROWS

    # The recovered journal entry must not undo later writes.
    stocked.replace(GENERATION, june_load)
    upsert(stocked, GENERATION, june_load, PERIOD_KEY)
    assert read_stored_generation(stocked) == [
        EXPECTED_MERGED_ROWS[0],
        *EXPECTED_MERGED_ROWS[2:],
    ]


def test_append_preserves_duplicates_and_existing_files(table, lake):
    captures_df = table(
        "vintages", [vintage(NOON, LOADED_AT), vintage(NOON, LOADED_AT, region_id=2)]
    )
    lake.append(VINTAGES, captures_df)
    files_before = list_data_files(lake.root)
    lake.append(VINTAGES, captures_df)
    assert files_before.items() < list_data_files(lake.root).items()
    assert collect_sorted_rows(lake.read(VINTAGES), "region_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_append_does_not_commit_orphan_files_from_killed_append(table, lake):
    lake.append(VINTAGES, table("vintages", [vintage(NOON, LOADED_AT)]))
    [committed_file] = Path(lake.path(VINTAGES)).rglob("*.parquet")
    orphan_dir = Path(
        lake.path(VINTAGES),
        "_temporary/0/task_1_0001_m_000000",
        committed_file.parent.name,
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(committed_file, orphan_dir / "part-killed.parquet")
    lake.append(VINTAGES, table("vintages", [vintage(NOON, LOADED_AT, region_id=2)]))
    assert collect_sorted_rows(lake.read(VINTAGES), "region_id") == [(1,), (2,)]


def test_table_rejects_unknown_layer():
    with pytest.raises(ValueError, match="layer"):
        Table("platinum", "weather", {}, ["month"])


def test_lake_root_can_be_read_as_data_dir(spark, stocked):
    for reader in (read_table, read_checked_table):
        df = reader(spark, stocked.root, "generation_periods")
        assert (
            collect_sorted_rows(df, "entity_type", "region_id", "generation_mw")
            == [("gsp", 1, 1.0)] * 3
        )


def test_staged_table_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with staged(spark.range(3).coalesce(1)) as staged_df:
        [file] = staged_df.inputFiles()
        assert get_checkpoint_dir(spark).removeprefix("file:") in file
    assert not Path(file.removeprefix("file:")).exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_filter_prunes_partitions_above_file_discovery_limit(table, lake, monkeypatch):
    monkeypatch.setattr(lake_module, "_MAX_DISCOVERED_FILES", 1)
    lake.replace(
        WEATHER,
        table("weather_hours", [hour(NOON), hour(NOON, source="live_forecast")]),
    )
    [pruned_file] = Path(lake.path(WEATHER), "source=era5").rglob("*.parquet")
    # Corrupt the file so that any scan that opens it fails.
    pruned_file.write_text("not a Parquet file")
    filtered_df = lake.read(WEATHER).filter("source != 'era5'")
    assert collect_sorted_rows(filtered_df, *WEATHER.partition_by) == [
        ("live_forecast", 0, 1, "2025-06")
    ]


def test_upsert_preserves_unmatched_rows_above_file_discovery_limit(
    stocked, june_load, monkeypatch
):
    monkeypatch.setattr(lake_module, "_MAX_DISCOVERED_FILES", 0)
    upsert(stocked, GENERATION, june_load, PERIOD_KEY)
    assert read_stored_generation(stocked) == EXPECTED_MERGED_ROWS

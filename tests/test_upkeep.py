"""Tests for lake maintenance, including recovery from interrupted compaction."""

import shutil
from pathlib import Path

import pytest
from heliolake.ingest.compaction import (
    compact_daily_partitions,
    count_files,
    vintage_compaction,
)
from heliolake.sources import lake as lake_module
from heliolake.sources.bronze import GENERATION, VINTAGES, WEATHER
from tests.builders import (
    DAY,
    HALF_HOUR,
    HOUR,
    LOADED_AT,
    NOON,
    add_data_file,
    hour,
    make_period,
    vintage,
)
from tests.support import list_data_files, collect_sorted_rows

APRIL, MAY = NOON - 50 * DAY, NOON - 20 * DAY


def test_compaction_merges_hourly_files_for_days_before_cut_off(spark, tmp_path):
    capture_times = [
        LOADED_AT - 2 * HOUR,
        LOADED_AT - HOUR,
        LOADED_AT - HALF_HOUR,
        LOADED_AT,
        LOADED_AT + HOUR,
    ]
    add_data_file(
        tmp_path,
        "vintages",
        [vintage(NOON, captured_at) for captured_at in capture_times] * 2,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            vintage_compaction(spark, tmp_path, cut_off=LOADED_AT)
        )
    ] == [
        (True, 2, 1, 6, 3, 6.0),
        (False, 2, 2, 4, 2, 4.0),
    ]


def test_compaction_recovers_from_interruption_and_is_idempotent(
    table, lake, monkeypatch
):
    def delete_partition_and_crash(df, path, *_):
        shutil.rmtree(Path(path, f"capture_date={LOADED_AT.date()}"))
        raise InterruptedError

    def append_small_files():
        rows = [
            vintage(NOON, LOADED_AT, None, region_id=region_id)
            for region_id in range(40)
        ]
        for _ in range(3):
            lake.append(VINTAGES, table("vintages", rows))

    cut_off = (LOADED_AT + DAY).date()
    append_small_files()
    expected_rows = collect_sorted_rows(lake.read(VINTAGES))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake_module, "write_parquet", delete_partition_and_crash)
        compact_daily_partitions(lake, cut_off, 2**27)
    compact_daily_partitions(lake, cut_off, 2**27)
    assert (
        collect_sorted_rows(lake.read(VINTAGES)) == expected_rows
        and len(list_data_files(lake.path(VINTAGES))) == 1
    )

    append_small_files()
    target_file_bytes = count_files(lake).first().bytes // 2 + 1
    compact_daily_partitions(lake, cut_off, target_file_bytes)
    files = list_data_files(lake.path(VINTAGES))
    compact_daily_partitions(lake, cut_off, target_file_bytes)
    assert len(files) == 2 and list_data_files(lake.path(VINTAGES)) == files


def test_compacted_file_write_plan_has_no_sort(table, lake, written_plans):
    for _ in range(2):
        lake.append(VINTAGES, table("vintages", [vintage(NOON, LOADED_AT)]))
    compact_daily_partitions(lake, (LOADED_AT + DAY).date(), 2**27)
    *_, journal_plan, compaction_plan = written_plans
    assert "rangepartitioning" in journal_plan and "Sort" not in compaction_plan
    assert (
        len(list_data_files(lake.path(VINTAGES))) == 1
        and lake.read(VINTAGES).count() == 2
    )

"""Tests for issues that small tables hide: data skew, non-broadcast joins and history scans."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from heliolake.ingest.queue import REPLAY_SERVICE, ingest_queue
from heliolake.ingest.vintages import store_captures
from heliolake.models.quantiles import compute_shrunk_quantiles
from heliolake.revisions.accuracy import join_captures_to_settled
from heliolake.revisions.history import (
    ORDERED_CAPTURES,
    compact_versions,
    store_in_time_order,
)
from heliolake.sources import lake as lake_module
from heliolake.sources.services import WebService
from heliolake.streaming.captures import SESSIONS, update_sessions
from heliolake.streaming.weather import join_forecast_as_of
from tests.builders import (
    DAY,
    HALF_HOUR,
    HOUR,
    NOON,
    hour,
    make_period,
    make_reply,
    request,
    vintage,
)
from tests.support import list_data_files, get_physical_plan, collect_sorted_rows

NUM_CAPTURES = 20_000


@pytest.fixture
def nothing_broadcast(monkeypatch):
    monkeypatch.setattr("heliolake.operators.joins.MAX_BROADCAST_ROWS", -1)


@pytest.fixture
def hot_period(spark):
    """Build a skewed dataset: one period captured every four seconds and revised every few hours."""
    start = int(NOON.timestamp())
    return spark.range(0, NUM_CAPTURES, 1, 8).selectExpr(
        "IF(id < 0, 'pes', 'gsp') AS entity_type",
        "least(id + 1, 1) AS region_id",
        f"timestamp_seconds({start} + least(id, 0)) AS time",
        f"timestamp_seconds({start} + 1800) AS period_end_utc",
        f"timestamp_seconds({start} + 1800 + 4 * id) AS captured_at_utc",
        "double(id DIV 5000) AS generation_mw",
    )


@pytest.fixture
def opened_files(monkeypatch):
    """Record the input files listed for every lake table read."""
    files = set()
    original_open = lake_module.Lake._open

    def spy_open(*args):
        df = original_open(*args)
        files.update(df.inputFiles())
        return df

    monkeypatch.setattr(lake_module.Lake, "_open", spy_open)
    return files


def max_rows_per_task(df):
    partition_ids = df.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_settled_join_spreads_skewed_key_across_tasks(
    table, hot_period, nothing_broadcast
):
    joined_df = join_captures_to_settled(
        hot_period, table("generation_periods", [make_period(NOON, 7.0)])
    )
    assert (
        "SortMergeJoin" in get_physical_plan(joined_df)
        and max_rows_per_task(joined_df) < NUM_CAPTURES / 2
    )
    assert collect_sorted_rows(joined_df.groupBy("settled_mw").count()) == [
        (7.0, NUM_CAPTURES)
    ]


def test_forecast_as_of_join_spreads_skewed_key_across_tasks(table, hot_period):
    forecasts = [
        hour(NOON, n, source="live_forecast", fetched_at=NOON + n * HALF_HOUR)
        for n in (0, 3)
    ]
    joined_df = join_forecast_as_of(hot_period, table("weather_hours", forecasts))
    assert max_rows_per_task(joined_df) < NUM_CAPTURES / 3
    assert collect_sorted_rows(joined_df.groupBy("shortwave_radiation").count()) == [
        (0, 900),
        (3, NUM_CAPTURES - 900),
    ]


def test_skewed_key_is_compacted_per_block_before_merging_versions(hot_period):
    versions_df = compact_versions(hot_period)
    assert collect_sorted_rows(versions_df, "version", "captures") == [
        (n, 5000) for n in (1, 2, 3, 4)
    ]
    first_window = next(
        line
        for line in get_physical_plan(versions_df).splitlines()
        if "windowspec" in line
    )
    assert "block" in first_window


@pytest.mark.parametrize("limit", [500_000, -1])
def test_regions_are_written_in_order_with_or_without_broadcast_join(
    hot_period, lake, monkeypatch, limit
):
    monkeypatch.setattr("heliolake.operators.joins.MAX_BROADCAST_ROWS", limit)
    region = greatest(pmod(xxhash64("captured_at_utc"), 9), lit(6))
    store_in_time_order(hot_period.withColumn("region_id", region), lake)
    files = sorted(Path(lake.path(ORDERED_CAPTURES)).rglob("*.parquet"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    sort_keys = [(row["region_id"], row["position"]) for row in rows]
    assert (
        len(files) > 1
        and len(sort_keys) == NUM_CAPTURES
        and sort_keys == sorted(sort_keys)
    )


def test_each_fetch_round_applies_window_group_limit_before_shuffle(
    table, lake, written_plans
):
    queue = [
        request(request_id, [500 if request_id < 1700 else 200])
        for request_id in range(1800)
    ]
    landed_df = ingest_queue(table("request_queue", queue), REPLAY_SERVICE, lake)
    outcomes = collect_sorted_rows(landed_df.groupBy("outcome").count())
    assert outcomes == [("failed", 1700), ("hit", 99), ("stored", 1)]
    fetch_plans = [plan for plan in written_plans if "MapInArrow" in plan]
    assert len(fetch_plans) == 4 and all(
        "WindowGroupLimit" in plan for plan in fetch_plans
    )


def test_each_request_batch_reads_only_its_own_files(spark):
    requests_df = spark.range(100).selectExpr("string(id DIV 2) AS answer_key")
    service = WebService(instalment_size=20)
    batches = [
        (df.inputFiles(), set(collect_sorted_rows(df)))
        for df in service.instalments(requests_df)
    ]
    files = [file for batch_files, _ in batches for file in batch_files]
    assert len(batches) == len(files) == len(set(files)) == 5
    assert sum(len(keys) for _, keys in batches) == 50


def test_session_update_skips_partitions_before_previous_day(table, lake, opened_files):
    def process_batch(hour_offsets):
        update_sessions(
            table("vintages", [vintage(NOON, NOON + h * HOUR) for h in hour_offsets]),
            lake,
        )

    def list_historical_files():
        return {
            item
            for item in list_data_files(lake.root).items()
            if "date=2025-05" in item[0]
        }

    process_batch([-600, *range(-240, 60, 3)])
    files_before = list_historical_files()
    opened_files.clear()
    process_batch([60])
    assert list_historical_files() == files_before and not any(
        "date=2025-05" in file for file in opened_files
    )
    sessions = collect_sorted_rows(lake.read(SESSIONS), "session_start", "captures")
    assert sessions == [(NOON - 25 * DAY, 1), (NOON - 10 * DAY, 101)]


def test_quarantine_deduplication_reads_only_same_day_partition(
    table, lake, opened_files
):
    for reply_id, day_offset in enumerate([-9, 0, 0]):
        malformed_reply = make_reply(
            reply_id, "cut off", captured_at_utc=NOON + day_offset * DAY
        )
        store_captures(table("capture_replies", [malformed_reply]), lake)
    [file] = opened_files
    assert "quarantine/vintage/date=2025-06-01" in file


def test_small_group_quantiles_shrink_towards_pooled_quantiles(spark):
    df = spark.range(1040).selectExpr(
        "CASE WHEN id < 10 THEN 1 WHEN id < 40 THEN 2 ELSE 0 END g"
    )
    value = when(col("g") > 0, 9.0).otherwise(1.0)
    group = col("g")
    assert compute_shrunk_quantiles(df, value, group, 4, [0.5], 0.0) == [
        [1],
        [5],
        [7],
        [1],
    ]
    assert compute_shrunk_quantiles(
        df.filter("g = 1").limit(2), value, group, 1, [0.5], 0.0
    ) == [[9]]
    assert compute_shrunk_quantiles(df.limit(0), value, group, 1, [0.5], 0.0) == [[0]]

"""Tests for rerunning jobs on an already populated lake. All API responses are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heliolake.ingest.generation import generation_bronze
from heliolake.ingest.queue import incremental_landing, ingest_queue
from heliolake.ingest.regions import region_refresh
from heliolake.ingest.vintages import vintage_capture
from heliolake.jobs import JOBS
from heliolake.operators.guards import RejectedInput
from heliolake.quality.validation import VALID_GENERATION, validate_generation
from heliolake.sources.bronze import GENERATION, VINTAGES, read_wide
from heliolake.sources.services import WebService
from heliolake.sources.transport import Caller, Response
from heliolake.streaming.figures import revision_alert_stream
from tests.builders import (
    DAY,
    HOUR,
    NOON,
    add_data_file,
    as_arrow,
    make_generation_body,
    hour,
    make_period,
    make_reply,
    request,
    vintage,
    make_weather_body,
)
from tests.support import list_data_files, collect_sorted_rows

JUNE_ROW = [1, "2025-06-01T12:30:00Z", 5]


def test_alerts_reflect_changed_threshold_without_new_captures(spark, tmp_path, lake):
    add_data_file(
        tmp_path, "vintages", [vintage(NOON, NOON + mw * HOUR, mw) for mw in (1, 3)]
    )
    for threshold, expected in [(1.0, [(2.0,)]), (5.0, []), (2.0, [(2.0,)])]:
        alerts_df = revision_alert_stream(
            spark, tmp_path, lake.root, threshold_mw=threshold
        )
        assert collect_sorted_rows(alerts_df, "change_mw") == expected


def test_revalidation_clears_month_with_no_valid_rows(table, lake):
    earlier = NOON - 40 * DAY
    validate_generation(
        table("generation_periods", [make_period(NOON), make_period(earlier)]), lake
    )
    validate_generation(table("generation_periods", [make_period(NOON, -5.0)]), lake)
    assert collect_sorted_rows(lake.read(VALID_GENERATION), "time") == [(earlier,)]


@pytest.mark.parametrize(
    "job, name, row, column",
    [
        ("generation_validation", "generation_periods", make_period(NOON), "lcl_mw"),
        (
            "generation_validation",
            "generation_periods",
            make_period(NOON),
            "updated_gmt",
        ),
        ("weather_validation", "weather_hours", hour(NOON), "cloud_cover"),
        ("weather_validation", "weather_hours", hour(NOON), "source"),
    ],
)
def test_schema_mismatch_in_one_file_fails_table_validation(
    spark, tmp_path, job, name, row, column
):
    _, second_file, _ = (add_data_file(tmp_path, name, [row]) for _ in range(3))
    table_without_column = as_arrow(name, [row]).drop_columns(column)
    pq.write_table(table_without_column, second_file)
    with pytest.raises(RejectedInput, match=f"001.parquet lacks {column}$"):
        JOBS[job](spark, tmp_path)
    pq.write_table(
        table_without_column.append_column(column, pa.array([True])), second_file
    )
    with pytest.raises(RejectedInput, match="disagree on the type"):
        JOBS[job](spark, tmp_path)


def test_seeding_jobs_do_not_modify_lake_used_as_input(spark, tmp_path, lake):
    add_data_file(
        tmp_path, "weather_replies", [make_reply(1, make_weather_body(rain=[2]))]
    )
    for table_name in ("generation_replies", "capture_replies"):
        add_data_file(
            tmp_path, table_name, [make_reply(1, make_generation_body(JUNE_ROW))]
        )
    JOBS["requested_columns"](spark, tmp_path, lake.root)
    vintage_capture(spark, tmp_path, lake.root)
    files_before = list_data_files(lake.root)
    seeding_jobs = "operational_filter weather_bronze weather_merge generation_bronze generation_merge"
    for job in [*seeding_jobs.split(), "vintage_append"]:
        JOBS[job](spark, f"file://{lake.root}/../lake", lake.root).count()
        assert list_data_files(lake.root) == files_before


def test_only_months_in_current_load_are_marked_replaced(spark, tmp_path, lake):
    for reply_id, period_end in enumerate([JUNE_ROW[1], "2025-07-02T12:30:00Z"]):
        input_dir = tmp_path / str(reply_id)
        add_data_file(input_dir, "generation_periods", [])
        add_data_file(
            input_dir,
            "generation_replies",
            [make_reply(reply_id, make_generation_body([1, period_end, 5]))],
        )
        months_df = generation_bronze(spark, input_dir, lake.root)
    assert collect_sorted_rows(months_df, "month", "replaced") == [
        ("2025-06", False),
        ("2025-07", True),
    ]


def test_named_dataset_has_its_own_table_and_schema(spark, tmp_path, lake):
    body = make_generation_body(
        JUNE_ROW, header=("gsp_id", "datetime_gmt", "bias_error")
    )
    add_data_file(tmp_path, "generation_periods", [])
    for table_name in ("generation_replies", "capture_replies"):
        add_data_file(tmp_path, table_name, [make_reply(1, body)])
    generation_bronze(spark, tmp_path, lake.root, dataset="trial")
    vintage_capture(spark, tmp_path, lake.root, dataset="trial_vintage")
    assert not lake.has(GENERATION) and not lake.has(VINTAGES)
    for named_table in (GENERATION.named("trial"), VINTAGES.named("trial_vintage")):
        assert collect_sorted_rows(
            read_wide(lake, named_table)[0], "time", "bias_error"
        ) == [(NOON, "5")]


def test_added_region_is_marked_unlisted_when_missing_from_next_refresh(
    spark, tmp_path, lake
):
    for region_id in (2, 3):
        input_dir = tmp_path / str(region_id)
        add_data_file(
            input_dir, "grid_regions", [{"entity_type": "gsp", "region_id": 1}]
        )
        add_data_file(
            input_dir,
            "region_replies",
            [make_reply(1, make_generation_body([region_id], header=["gsp_id"]))],
        )
        regions_df = region_refresh(spark, input_dir, lake.root)
    changes = collect_sorted_rows(regions_df, "region_id", "change")
    assert changes == [(1, "unlisted"), (2, "unlisted"), (3, "added")]


def test_live_run_does_not_reuse_cached_replay_responses(spark, table, tmp_path, lake):
    queue = [request(1, [200])]
    add_data_file(tmp_path, "request_queue", queue)
    assert collect_sorted_rows(
        incremental_landing(spark, tmp_path, lake.root), "outcome"
    ) == [("stored",)]
    service = WebService(Caller(lambda call: Response(200, "{}")))
    landed_df = ingest_queue(table("request_queue", queue), service, lake)
    assert collect_sorted_rows(landed_df, "outcome", "body") == [("stored", "{}")]

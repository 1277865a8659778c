"""Tests that compare sketch-based estimates with exact results."""

import math

import pytest
from heliolake.revisions.accuracy import revision_quantiles
from heliolake.revisions.history import count_versions, published_versions_estimate
from heliolake.sql_text import load_sql
from tests.builders import LOADED_AT, NOON, vintage
from tests.support import collect_sorted_rows, run_sql, sample_folder


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_folder("sf0.01")


def run_exact_query(query, data_dir):
    return collect_sorted_rows(
        run_sql(f"WITH {load_sql('latest_loads')} {query}", data_dir)
    )


def assert_quantiles(result_df, exact_groups, quantiles, rank_tolerance):
    for row, (*key, values) in zip(
        collect_sorted_rows(result_df), exact_groups, strict=True
    ):
        row_count = len(values)
        assert row[: len(key) + 1] == (*key, row_count)
        for estimate, quantile in zip(row[len(key) + 1 :], quantiles, strict=True):
            min_rank = max(math.floor((quantile - rank_tolerance) * row_count), 1)
            max_rank = min(
                math.ceil((quantile + rank_tolerance) * row_count) + 1, row_count
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_revision_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_groups = run_exact_query(
        """SELECT entity_type, floor(epoch(captured_at_utc - period_end_utc) / 3600),
            list_sort(list(abs(generation_mw - settled_mw) / settled_mw))
        FROM (SELECT DISTINCT * FROM vintages) JOIN settled USING (entity_type, region_id, time)
        WHERE generation_mw IS NOT NULL AND settled_mw > 0 GROUP BY ALL""",
        data_dir,
    )
    assert_quantiles(
        revision_quantiles(spark, data_dir), exact_groups, (0.5, 0.9, 0.99), 0.005
    )


def test_version_counts_are_within_five_percent(spark, data_dir):
    daily_versions = run_exact_query(
        """SELECT entity_type, captured_at_utc::DATE, count(*),
            list(DISTINCT region_id || '/' || time || '/' || updated_gmt)
        FROM vintages GROUP BY ALL""",
        data_dir,
    )
    seen = {"gsp": set(), "pes": set()}
    estimates = collect_sorted_rows(published_versions_estimate(spark, data_dir))
    for row, (entity_type, day, row_count, versions) in zip(
        estimates, daily_versions, strict=True
    ):
        distinct_versions = set(versions) - {None}
        seen[entity_type] |= distinct_versions
        assert row[:3] == (entity_type, day, row_count)
        assert row[3:] == pytest.approx(
            (len(distinct_versions), len(seen[entity_type])), rel=0.05, abs=2
        )


def test_day_without_revision_timestamps_has_zero_versions(table):
    counts_df = count_versions(table("vintages", [vintage(NOON, LOADED_AT)]))
    assert collect_sorted_rows(
        counts_df, "row_count", "versions", "versions_to_date"
    ) == [(1, 0, 0)]

"""Test each job that has reference SQL against it, on combined sample and edge-case rows."""

from pathlib import Path

import pytest

import heliolake
from heliolake.jobs import JOBS
from heliolake.sql_text import load_sql
from tests.support import assert_same_rows, get_physical_plan, run_sql

SQL_FILE_NAMES = {path.stem for path in Path(heliolake.__file__).parent.rglob("*.sql")}


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_FILE_NAMES])
def test_job_matches_reference_sql(spark, awkward_dir, written_plans, name):
    result_df = JOBS[name](spark, awkward_dir)
    expected = run_sql(load_sql(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    for unscalable_op in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "EvalPython",
    ):
        assert not any(
            unscalable_op in plan
            for plan in [*written_plans, get_physical_plan(result_df)]
        )

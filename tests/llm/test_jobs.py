"""Tests that run every corpus job on all-null and empty tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from heliolake import cli
from heliolake.llm.jobs import CORPUS_JOBS
from tests.support import get_physical_plan, sample_folder

# Null texts are excluded from the mixture, and null IDs are grouped into one conversation.
NULL_INPUT_ROW_COUNTS = {"source_mixture": 0, "formatted_chats": 1}


@pytest.mark.parametrize("name", CORPUS_JOBS)
def test_job_handles_all_null_and_empty_tables(spark, tmp_path, written_plans, name):
    for num_rows, expected_count in [(3, NULL_INPUT_ROW_COUNTS.get(name, 3)), (0, 0)]:
        (data_dir := tmp_path / str(num_rows)).mkdir()
        for table_name in (
            "documents",
            "labels",
            "benchmark",
            "pages",
            "conversations",
        ):
            schema = pq.read_schema(
                Path(sample_folder("sf0.001"), f"{table_name}.parquet")
            )
            pq.write_table(
                pa.Table.from_pylist([{}] * num_rows, schema),
                data_dir / f"{table_name}.parquet",
            )
        result_df = CORPUS_JOBS[name](spark, str(data_dir))
        assert len(result_df.collect()) == expected_count
        plans = "".join([*written_plans, get_physical_plan(result_df)])
        assert not any(
            operator in plans
            for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
        )


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "chats")
    cli.main(
        ["formatted_chats", sample_folder("sf0.001"), "--output", output_path],
        CORPUS_JOBS,
    )
    assert spark.read.parquet(output_path).first().text.startswith("<|im_start|>")

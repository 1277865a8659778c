"""Test helpers for comparing results and running a job's reference SQL on DuckDB."""

import math
import os
import threading
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Serialize stdout redirection, since stdout is shared by all threads.
_PRINT_LOCK = threading.Lock()


def sample_folder(name: str) -> str:
    """Return the path to a sample dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect columns (default: all) as sorted tuples, nulls first, with tz-aware timestamps."""
    table = _as_arrow(result)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    tables = [_as_arrow(actual), _as_arrow(expected)]
    assert tables[0].column_names == tables[1].column_names
    sorted_fields = sorted(
        tables[0].schema, key=lambda field: pa.types.is_floating(field.type)
    )
    names = [field.name for field in sorted_fields]
    actual_rows, expected_rows = (
        collect_sorted_rows(table, *names) for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{names}\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def list_data_files(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet part file under ``folder`` to its mtime in ns."""
    files = Path(folder).rglob("part-*.parquet")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with _PRINT_LOCK, redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=2e-9)
    return one == other

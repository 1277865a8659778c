"""Shared fixtures. All tests use one Spark session, in a DST time zone to expose UTC bugs."""

import pytest

from heliolake.session import build_session
from heliolake.sources.files import LOCAL_CHECKSUMS, write_parquet
from heliolake.sources.lake import Lake
from tests.awkward import write_edge_case_tables
from tests.builders import as_arrow
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.driver.memory": "4g",
            LOCAL_CHECKSUMS: "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to a lake or the scratch directory."""
    plans = []

    def record_plan_and_write(df, *args):
        plans.append(get_physical_plan(df))
        write_parquet(df, *args)

    for module in ("lake", "scratch"):
        monkeypatch.setattr(
            f"heliolake.sources.{module}.write_parquet", record_plan_and_write
        )
    return plans


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds input table DataFrames from dicts. Missing columns are null."""
    return lambda name, rows: spark.createDataFrame(as_arrow(name, rows))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a data directory containing the smallest sample tables plus edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)

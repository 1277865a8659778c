"""Intermediate tables in the shared checkpoint directory, where they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from heliolake.sources.files import Location, RunFolder, write_bucketed, write_parquet


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(_local_temp_dir().name).as_uri()


def new_scratch_folder(spark: SparkSession, purpose: str) -> RunFolder:
    """Return a unique scratch folder under the checkpoint directory."""
    return RunFolder(Location(spark, get_checkpoint_dir(spark)), f"heliolake-{purpose}")


def checkpoint_to_folder(rows: DataFrame, folder: RunFolder) -> DataFrame:
    """Write rows to a new folder and read them back to truncate their lineage."""
    write_parquet(rows, folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows in a scratch folder that is deleted when the application exits."""
    folder = new_scratch_folder(rows.sparkSession, "table")
    materialized_df = checkpoint_to_folder(rows, folder)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows in a scratch folder that is deleted when the context exits."""
    folder = new_scratch_folder(rows.sparkSession, "stage")
    try:
        yield checkpoint_to_folder(rows, folder)
    finally:
        folder.remove()


@contextmanager
def staged_by(rows: DataFrame, key: str, tasks: int) -> Iterator[DataFrame]:
    """Like :func:`staged`, but write ``tasks`` buckets so grouping by ``key`` needs no shuffle.

    A task may write one file per key, so the input should have few keys per task or come from
    ``repartition(tasks, key)``. The table stays registered in the catalog until the context exits.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(rows.sparkSession, "stage")
    table_name = folder.name.replace("-", "_")
    try:
        write_bucketed(rows, folder.full_uri, table_name, key, tasks)
        yield spark.table(table_name)
    finally:
        folder.remove()
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temp directory shared by this process's local sessions and deleted at exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="heliolake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir

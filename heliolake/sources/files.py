"""Parquet writers and file operations that Spark lacks, for any Hadoop file system."""

import os
import secrets
from collections.abc import Sequence
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from heliolake.session import RUNTIME_JOINS, scoped_settings
from heliolake.sources import small_files

# On file: paths Hadoop writes a checksum sidecar per file, unless the session sets this to false.
# Small files rely on Parquet page checksums instead, unless the session sets it to true.
LOCAL_CHECKSUMS = "spark.heliolake.localChecksums"
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Raw bodies can be megabytes and Spark reads thousands of rows per batch; row groups cap a batch.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
# Values already set on the session take precedence over these.
_WRITE_SETTINGS = {
    **RUNTIME_JOINS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Opening files dominates the cost of a small load, so avoid coalescing it into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # The default INT96 encoding is deprecated, slower, and prevents predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# With too few concurrent writers, a task falls back to sorting its rows by bucket before writing.
_BUCKET_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def new_run_id() -> str:
    """Generate a unique job run id that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{secrets.token_hex(6)}"


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    small_file_order: Sequence[Column | str] = (),
) -> None:
    """Write rows as Parquet. Overwrite mode replaces only the partitions present in ``rows``.

    When writing many small partitions, pass ``small_file_order`` as the sort order within each
    task, starting with the partition columns.
    """
    spark = rows.sparkSession
    use_checksums = (
        spark.conf.get(LOCAL_CHECKSUMS, "false" if small_file_order else "true")
        != "false"
    )
    mounted_path = (
        Location(spark, path).mounted_path
        if small_file_order and not use_checksums
        else None
    )
    if not mounted_path or not small_files.has_supported_types(rows, partition_by):
        _write_through_hadoop(rows, path, mode, partition_by, use_checksums)
        return
    # Stage new partitions so readers do not see them until every task has succeeded.
    staging_dir = RunFolder(Location(spark, path), "_draft")
    try:
        remaining_df = small_files.write_new_partitions(
            rows, mounted_path, staging_dir.mounted_path, partition_by
        )
        sorted_df = remaining_df.sortWithinPartitions(*small_file_order)
        with scoped_settings(spark, small_files.ARROW_BATCH_SETTINGS):
            _write_through_hadoop(sorted_df, path, mode, partition_by, use_checksums)
        if staging_dir.exists():
            small_files.commit_staged_partitions(staging_dir.mounted_path, mounted_path)
    finally:
        staging_dir.remove()


def write_bucketed(
    rows: DataFrame, path: str, name: str, key: str, num_buckets: int
) -> None:
    """Save rows as table ``name``, bucketed by ``key``. Spark tracks bucketing only for tables."""
    spark = rows.sparkSession
    writer = rows.write.bucketBy(num_buckets, key)
    if spark.conf.get(LOCAL_CHECKSUMS, "true") == "false":
        writer = writer.options(**_NO_CHECKSUM_FILES)
    max_buckets_setting = {"spark.sql.sources.bucketing.maxBuckets": str(num_buckets)}
    with scoped_settings(
        spark, _WRITE_SETTINGS | _BUCKET_WRITER_SETTINGS | max_buckets_setting
    ):
        writer.saveAsTable(name, "parquet", path=path)


def _write_through_hadoop(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str],
    use_checksums: bool,
) -> None:
    writer = (
        rows.write.option("partitionOverwriteMode", "dynamic")
        # With the default attempt id 0, this job would also commit files left by a killed job.
        .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
    )
    if not use_checksums:
        writer = writer.options(**_NO_CHECKSUM_FILES)
    if "body" in rows.columns:
        writer = writer.options(**_SMALL_ROW_GROUPS)
    with scoped_settings(rows.sparkSession, _WRITE_SETTINGS):
        writer.parquet(path, mode, list(partition_by) or None)


def file_count(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each file name from the JVM."""
    return len(rows._jdf.inputFiles())


class Location:
    """A file or directory, identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def full_uri(self) -> str:
        """The fully qualified URI. A catalog resolves relative paths against its warehouse."""
        return self._system.makeQualified(self._path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path for a ``file:`` URI, otherwise None."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        return bool(self._system.globStatus(self._path))

    def is_same_as(self, other: "Location") -> bool:
        """Return whether both locations exist and resolve to the same canonical path."""
        return (
            self.exists() and other.exists() and self._resolved() == other._resolved()
        )

    def children(self) -> list["Location"]:
        """List direct children sorted by name, or an empty list if the directory is missing."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def touch(self) -> None:
        """Create an empty file."""
        self._system.create(self._path).close()

    def write_text(self, text: str) -> None:
        """Create a small text file; raise if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _resolved(self) -> str:
        uri = self._system.resolvePath(self._path).toUri()
        return (
            os.path.realpath(uri.getPath())
            if uri.getScheme() == "file"
            else uri.toString()
        )


class RunFolder(Location):
    """A uniquely named directory owned by this run. Only these directories are ever deleted."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent._spark, f"{parent.uri}/{prefix}-{new_run_id()}")

    def remove(self, child: str | None = None) -> None:
        """Recursively delete the directory, or only ``child`` if given."""
        self._system.delete((self / child if child else self)._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._path)

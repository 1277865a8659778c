"""Data lake of partitioned Parquet tables under ``<root>/<layer>/<name>``.

Writes never truncate a table, and empty input writes no data. Plain Parquet has no locking,
so each table supports only one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date
from enum import Enum, auto
from itertools import compress

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    substring_index,
    url_decode,
    when,
)

from heliolake.functions import utc
from heliolake.operators.joins import sort_merge_join
from heliolake.operators.sizing import (
    arrive_grouped,
    limit_rows_per_file,
    size_shuffle_by_cells,
)
from heliolake.operators.windows import span
from heliolake.schemas import Schema, to_ddl
from heliolake.session import scoped_settings, shuffle_partition_settings
from heliolake.sources import small_files
from heliolake.sources.files import (
    LOCAL_CHECKSUMS,
    Location,
    RunFolder,
    file_count,
    write_parquet,
)
from heliolake.sources.scratch import new_scratch_folder, staged, checkpoint_to_folder
from heliolake.sources.small_files import NULL_PARTITION_VALUE, partition_path

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
_LOOKUP_THREADS = 16
# Above this many dates, globbing under every location costs more than listing the whole table once.
_MAX_DATES_LOOKED_UP = 3
# Without concurrent output writers, Spark first sorts each task's rows by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Partitioning by one of these columns makes the directory count grow with the number of locations.
_LOCATION_COLUMNS = {"region_id", "site_id"}
# Spark's partition discovery time is quadratic in the number of partitions.
_MAX_DISCOVERED_FILES = 5_000
# Up to this many directories, a native Spark scan is cheaper than reading them in Python workers.
_MAX_SCANNED_FOLDERS = 300
# Spark splits a large shuffle partition across tasks, each of which then writes a file to every
# directory it covers. Shuffle series into many small partitions so Spark coalesces them instead.
_SERIES_PARTS = 2_000
_SMALL_FILE_READ_OPTIONS = {
    # Not every file has a Hadoop checksum sidecar, but all have Parquet page checksums.
    "parquet.page.verify-checksum.enabled": "true",
    # For files of a few kilobytes, dispatching to other threads costs more than the read itself.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def conform(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with nulls."""
    quoted_cols = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *[
            f"CAST({quoted_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        ]
    )


class WriteLayout(Enum):
    """Strategy for distributing rows across write tasks."""

    CLUSTERED = auto()
    """One sorted file per partition; Spark splits a partition that is too large for one task."""
    SORTED = auto()
    """Evenly sized files whose rows are globally sorted when read in file name order."""
    UNSHUFFLED = auto()
    """Each task writes its own rows without a shuffle, so a finished task is never recomputed."""
    STREAMED = auto()
    """Each task streams rows to a small number of partitions without buffering them."""


@dataclass(frozen=True)
class Table:
    """Definition of a table's location, schema and partitioning.

    With ``dated_by``, the last partition column is derived from that timestamp column: its UTC
    month if the partition column is called ``month``, otherwise its UTC day.

    Spark only overwrites partitions that receive rows. If ``can_empty`` is set, an emptied
    partition therefore holds a tombstone row of nulls, which the lake filters out on read.
    """

    layer: str
    name: str
    columns: Schema
    partition_by: Sequence[str]
    order_by: Sequence[str] = ()
    dated_by: str | None = None
    layout: WriteLayout = WriteLayout.CLUSTERED
    can_empty: bool = False

    def __post_init__(self) -> None:
        if self.layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, not {self.layer!r}")
        if not self.partition_by:
            raise ValueError(
                "a table needs a partition column, as only partitions are replaced"
            )
        if self.can_empty and not self.dated_by:
            raise ValueError(
                "an emptied partition is known by its null time, so name dated_by"
            )

    @property
    def schema(self) -> Schema:
        """The full schema, including the derived partition column."""
        if self.dated_by is None:
            return self.columns
        date_col = self.partition_by[-1]
        return self.columns | {date_col: "string" if date_col == "month" else "date"}

    @property
    def by_place(self) -> bool:
        """Whether the table is partitioned by location, which produces many small partitions."""
        return not _LOCATION_COLUMNS.isdisjoint(self.partition_by)

    def named(self, name: str) -> "Table":
        """Return a copy of this definition with a different name."""
        return replace(self, name=name)

    def laid_out(self, layout: WriteLayout) -> "Table":
        """Return a copy of this definition with a different write layout."""
        return replace(self, layout=layout)

    def laid_out_for(self, stored: DataFrame) -> "Table":
        """Return an unshuffled copy if ``stored`` is already grouped by partition, else self."""
        is_grouped = arrive_grouped(self.with_partition(stored), self.partition_by)
        return self.laid_out(WriteLayout.UNSHUFFLED) if is_grouped else self

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Add the derived partition column."""
        if self.dated_by is None:
            return rows
        date_col = self.partition_by[-1]
        partition_fn = utc.month if date_col == "month" else utc.date
        return rows.withColumn(date_col, partition_fn(self.dated_by))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table schema, including the derived partition column."""
        return conform(self.with_partition(rows), self.schema)

    def partitions(self, rows: DataFrame) -> DataFrame:
        """Return the distinct partition values in ``rows``."""
        return self.with_partition(rows).select(*self.partition_by).distinct()

    def partition_sizes(self, rows: DataFrame) -> DataFrame:
        """Return the ``row_count`` of each partition in ``rows``, evaluated lazily."""
        partitions = self.with_partition(rows).groupBy(*self.partition_by)
        return partitions.agg(count("*").alias("row_count"))


class Lake:
    """Reads and writes tables under one root, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_folder(spark, "lake").uri
        )

    def path(self, table: Table) -> str:
        """Return the table's base path."""
        return f"{self.root}/{table.layer}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return Location(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. The result is empty if it does not exist."""
        return (
            self._open(table, self.path(table))
            if self.has(table)
            else self._no_rows(table)
        )

    def read_columns(self, table: Table, *columns: str) -> DataFrame:
        """Read selected columns from the whole table with low per-file overhead.

        Filters on the result might not prune any files. Use :meth:`read` for filtered reads.
        """
        empty_df = self._no_rows(table).select(*columns)
        if mounted_path := self._mounted_small_files(table):
            partition_cols = table.partition_by
            folders = small_files.list_partition_dirs(
                mounted_path, partition_cols, _MAX_SCANNED_FOLDERS
            )
            if len(folders) > _MAX_SCANNED_FOLDERS:
                return small_files.read_partition_dirs(
                    self.spark, mounted_path, folders, empty_df.schema, partition_cols
                )
        return self.read(table).select(*columns)

    def read_touched(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the table partitions that appear in ``rows``.

        No other directory is listed. The partition values are collected to the driver, which any
        scan of those partitions requires anyway.
        """
        affected_partitions = table.partitions(rows).collect()
        return self._open_folders(
            table, [_partition_glob(partition) for partition in affected_partitions]
        )

    def read_dates(self, table: Table, dates: Iterable[date | str]) -> DataFrame:
        """Read the given day or month partitions across all series."""
        *series_cols, date_col = table.partition_by
        dates = list(dates)
        if table.by_place and len(dates) > _MAX_DATES_LOOKED_UP:
            return self.read(table).filter(col(date_col).isin(dates))
        return self._open_folders(
            table, [f"{'*/' * len(series_cols)}{date_col}={value}" for value in dates]
        )

    def read_since(self, table: Table, first: date) -> DataFrame:
        """Read rows dated on or after ``first``. The table must be partitioned by day only."""
        [date_col] = table.partition_by
        dir_names = [
            folder.name for folder in Location(self.spark, self.path(table)).children()
        ]
        return self._open_folders(
            table, [name for name in dir_names if name >= f"{date_col}={first}"]
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows without modifying existing files. Return their counts per partition."""
        self.recover(table)
        self._write(table, rows, "append")
        return table.partition_sizes(rows)

    def append_new(
        self, table: Table, rows: DataFrame, key: Sequence[str], stored: bool = False
    ) -> None:
        """Append only rows whose key is not already in the table, making the load idempotent.

        Rows with the same key must have the same ``dated_by`` value. This limits the anti-join to
        the batch's time range, and file statistics let Spark skip the rest. The input is read
        several times, so it is staged unless ``stored`` indicates it is already materialized.
        """
        self.recover(table)
        if not self.has(table):
            self._write(table, rows, "append")
            return
        with nullcontext(rows) if stored else staged(rows) as incoming_df:
            existing_df = self.read_touched(table, incoming_df)
            if table.dated_by:
                existing_df = existing_df.filter(
                    existing_df[table.dated_by].between(
                        *span(incoming_df, table.dated_by)
                    )
                )
            self._write(
                table,
                sort_merge_join(
                    incoming_df, existing_df.select(*key), key, "left_anti"
                ),
                "append",
            )

    def replace(
        self, table: Table, rows: DataFrame, over: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite only the partitions that appear in ``rows`` and return their row counts.

        Partitions that appear in ``over`` but not in ``rows`` are emptied.
        """
        if over is not None and not table.can_empty:
            raise ValueError(f"the partitions of {table.name} cannot be emptied")
        self.recover(table)
        exists = self.has(table)
        output_df = table.conform(rows)
        if exists and over is not None:
            emptied_partitions = table.partitions(over).subtract(table.partitions(rows))
            output_df = output_df.union(conform(emptied_partitions, table.schema))
        self._write_conformed(table, output_df, "overwrite" if exists else "append")
        return table.partition_sizes(rows)

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write a derived table with :meth:`replace`, then read the table back."""
        self.replace(table, rows)
        return self.read(table).select(*table.columns)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions that appear in ``rows`` with ``merge_fn(existing_df, rows)``.

        Tasks sort all their input, so the task count scales with the rows and affected partitions.
        For a new table the input is evaluated only once, so the caller must partition it suitably.
        """
        self.recover(table)
        if not self.has(table):
            self._write(table, merge_fn(self.read(table), rows), "append")
            return
        with limit_rows_per_file(rows), staged(rows) as incoming_df:
            affected_partitions = table.partitions(incoming_df).collect()
            with size_shuffle_by_cells(
                incoming_df, len(affected_partitions) // small_files.FOLDERS_PER_TASK
            ):
                self.rewrite(
                    table,
                    merge_fn(
                        self._read_for_merge(table, affected_partitions), incoming_df
                    ),
                )

    def rewrite(
        self,
        table: Table,
        rows: DataFrame,
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite partitions with rows read from them, applying ``repartition_fn`` if given.

        Spark's overwrite is not atomic: it deletes a partition, then moves the new one in. To
        survive a crash in between, rows first go to a write-ahead journal for :meth:`recover`.
        """
        journal_entry = RunFolder(self._journal(table), "merge")
        journal_df = checkpoint_to_folder(table.conform(rows), journal_entry)
        (journal_entry / "_READY").touch()
        self._write(
            table,
            repartition_fn(journal_df) if repartition_fn else journal_df,
            "overwrite",
        )
        # Remove the marker first so a partially deleted entry is never replayed.
        journal_entry.remove("_READY")
        journal_entry.remove()

    def fold(
        self, table: Table, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert rows via :meth:`merge`, using ``reduce_fn`` to produce one row per key.

        If ``reduce_fn`` is insensitive to order and duplicates, so is the resulting table.
        """
        self.merge(
            table,
            reduce_fn(conform(rows, table.columns)),
            lambda stored, incoming_df: reduce_fn(
                stored.select(*table.columns).unionByName(incoming_df)
            ),
        )

    def recover(self, table: Table) -> None:
        """Replay interrupted rewrites from the journal. Runs before every write."""
        for entry in self._journal(table).children():
            if (entry / "_READY").exists() and not (entry / "_RECOVERED").exists():
                log.warning("completing the stopped rewrite in %s", entry.uri)
                journal_df = self.spark.read.schema(to_ddl(table.schema)).parquet(
                    entry.uri
                )
                self._write(table, journal_df, "overwrite")
                (entry / "_RECOVERED").touch()

    def _no_rows(self, table: Table) -> DataFrame:
        return conform(self.spark.range(1).limit(0), table.schema)

    def _mounted_small_files(self, table: Table) -> str | None:
        """Return the mounted path of a small-file table that Arrow can read, otherwise None."""
        # Only the Hadoop reader verifies Hadoop checksum files.
        checksums_enabled = self.spark.conf.get(LOCAL_CHECKSUMS, "false") != "false"
        if (
            checksums_enabled
            or not table.by_place
            or table.can_empty
            or not self.has(table)
        ):
            return None
        types_supported = small_files.has_supported_types(
            self._no_rows(table), table.partition_by
        )
        return (
            Location(self.spark, self.path(table)).mounted_path
            if types_supported
            else None
        )

    def _read_for_merge(self, table: Table, partitions: Sequence[Row]) -> DataFrame:
        """Like :meth:`read_touched`, but list files on the executors for many partitions."""
        if len(partitions) > _MAX_SCANNED_FOLDERS and (
            mounted_path := self._mounted_small_files(table)
        ):
            folders = [partition_path(partition.asDict()) for partition in partitions]
            schema = self._no_rows(table).schema
            return small_files.read_partition_dirs(
                self.spark, mounted_path, folders, schema, table.partition_by
            )
        return self._open_folders(
            table, [_partition_glob(partition) for partition in partitions]
        )

    def _open_folders(self, table: Table, partition_globs: Sequence[str]) -> DataFrame:
        # Hadoop resolves glob alternatives containing a slash individually, without a listing.
        paths = [f"{table.name}/{pattern}" for pattern in partition_globs]
        path_groups = [
            ",".join(paths[start::_LOOKUP_THREADS]) for start in range(_LOOKUP_THREADS)
        ]
        patterns = [
            f"{self.root}/{table.layer}/{{{group}}}" for group in path_groups if group
        ]
        with ThreadPoolExecutor(_LOOKUP_THREADS) as pool:
            has_matches = pool.map(
                lambda uri: Location(self.spark, uri).matches_anything(), patterns
            )
        matched_patterns = list(compress(patterns, has_matches))
        return (
            self._open(table, *matched_patterns)
            if matched_patterns
            else self._no_rows(table)
        )

    def _open(self, table: Table, *patterns: str) -> DataFrame:
        # By default Spark launches one listing task per directory, which is mostly overhead.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with scoped_settings(self.spark, listing_settings):
            rows = self._scan(table, patterns)
        return rows.dropna(subset=table.dated_by) if table.can_empty else rows

    def _scan(self, table: Table, patterns: Sequence[str]) -> DataFrame:
        """Scan files, parsing partition values from paths if there are too many for discovery.

        The result is the same either way, and filters on partition columns still prune files.
        """
        reader = self.spark.read
        if table.by_place:
            reader = reader.options(**_SMALL_FILE_READ_OPTIONS)
            partition_cols = table.partition_by
            data_schema = {
                name: dtype
                for name, dtype in table.schema.items()
                if name not in partition_cols
            }
            file_reader = self.spark.read.schema(to_ddl(data_schema)).options(
                **_SMALL_FILE_READ_OPTIONS
            )
            rows = file_reader.parquet(*patterns, recursiveFileLookup=True)
            if file_count(rows) > _MAX_DISCOVERED_FILES:
                return rows.select(
                    "*",
                    *[
                        _partition_value_from_path(table, name)
                        for name in partition_cols
                    ],
                )
        reader = reader.schema(to_ddl(table.schema)).option(
            "basePath", self.path(table)
        )
        return reader.parquet(*patterns)

    def _journal(self, table: Table) -> Location:
        return Location(self.spark, f"{self.root}/journal/{table.layer}/{table.name}")

    def _write(self, table: Table, rows: DataFrame, mode: str) -> None:
        self._write_conformed(table, table.conform(rows), mode)

    def _write_conformed(self, table: Table, rows: DataFrame, mode: str) -> None:
        sort_cols = [
            *table.partition_by,
            *[asc_nulls_last(name) for name in table.order_by],
        ]
        is_streamed = table.layout is WriteLayout.STREAMED
        settings = _CONCURRENT_WRITER_SETTINGS if is_streamed else {}
        if table.by_place:
            # Empty strings and nulls map to one directory, which a task cannot write to twice.
            rows = rows.replace("", None, list(table.partition_by))
        if table.layout is WriteLayout.CLUSTERED and table.by_place and table.dated_by:
            # Rebalance by series so its directory is created and committed once, not per month.
            rows = rows.hint("rebalance", *table.partition_by[:-1])
            settings = shuffle_partition_settings(self.spark, _SERIES_PARTS)
        elif table.layout is WriteLayout.CLUSTERED:
            rows = rows.hint("rebalance", *table.partition_by)
        elif table.layout is WriteLayout.SORTED:
            rows = rows.repartitionByRange(*sort_cols)
        output_df = rows if is_streamed else rows.sortWithinPartitions(*sort_cols)
        small_file_sort_cols = sort_cols if table.by_place and not is_streamed else ()
        with scoped_settings(self.spark, settings):
            write_parquet(
                output_df,
                self.path(table),
                mode,
                table.partition_by,
                small_file_sort_cols,
            )
        log.info("wrote %s (%s)", self.path(table), mode)


def _partition_value_from_path(table: Table, column: str) -> Column:
    """Parse a partition column's value from each row's source file path."""
    depth = len(table.partition_by) - table.partition_by.index(column) + 1
    dir_name = substring_index(
        substring_index("_metadata.file_path", "/", -depth), "/", 1
    )
    raw_value = substring_index(dir_name, "=", -1)
    if table.schema[column] in ("int", "bigint", "date"):
        return raw_value.try_cast(table.schema[column]).alias(column)
    # The value is escaped twice, as a directory name and then as a URI. Plus signs are literal.
    unescaped = url_decode(url_decode(F.replace(raw_value, lit("+"), lit("%252B"))))
    value = when(raw_value.contains("%"), unescaped).when(
        raw_value != NULL_PARTITION_VALUE, raw_value
    )
    return value.cast(table.schema[column]).alias(column)


def _partition_glob(partition: Row) -> str:
    """Return the Hive-style partition path, escaped for use in a ``{a,b}`` glob."""
    return re.sub("[,}]", r"\\\g<0>", partition_path(partition.asDict()))

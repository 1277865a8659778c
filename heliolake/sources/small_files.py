"""Arrow-based I/O for tables with many small Parquet partitions on a mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every file and directory it
creates, which takes far longer than writing a month of one series. Here Spark still shuffles and
sorts the rows, but tasks write them with Arrow. Reads also use Arrow, because initializing Spark's
reader for such a small file takes several times as long as decoding it.
"""

import os
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""")
# Types that are serialized exactly as Spark would, in partition paths and in data files.
_PARTITION_COLUMN_TYPES = {"string", "int", "bigint", "date"}
_DATA_COLUMN_TYPES = _PARTITION_COLUMN_TYPES | {
    "double",
    "timestamp",
    "map<string,double>",
    "map<string,string>",
}
# Limit batches by row count only. With a byte limit, Spark measures the batch after every row.
ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
FOLDERS_PER_TASK = 400
_ROWS_PER_BATCH = 20_000


def partition_path(partition: Mapping[str, object]) -> str:
    """Return the Hive-style relative path that Spark uses for a partition."""
    segments = []
    for column, value in partition.items():
        value_str = NULL_PARTITION_VALUE if value in (None, "") else str(value)
        segments.append(
            f"{column}="
            + _PARTITION_ESCAPE_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", value_str)
        )
    return "/".join(segments)


def has_supported_types(rows: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether :func:`write_new_partitions` supports all column types in ``rows``."""
    return all(
        dtype
        in (_PARTITION_COLUMN_TYPES if name in partition_by else _DATA_COLUMN_TYPES)
        for name, dtype in rows.dtypes
    )


def write_new_partitions(
    rows: DataFrame, table: str, staging_dir: str, partition_by: Sequence[str]
) -> DataFrame:
    """Write new partitions to ``staging_dir`` and return rows whose partition exists in ``table``.

    The write is a side effect of evaluating the result. Each task's rows must be sorted by
    partition, so that a retried task writes the same files under the same names and is idempotent.
    """

    def stage_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        partition_groups = groupby(
            _split_by_partition(batches, partition_by), itemgetter(0)
        )
        for file_index, (partition_dir, group) in enumerate(partition_groups):
            partition_batches, output_dir = (
                map(itemgetter(1), group),
                f"{staging_dir}/{partition_dir}",
            )
            if os.path.exists(f"{table}/{partition_dir}"):
                yield from partition_batches
                continue
            os.makedirs(output_dir, exist_ok=True)
            temp_path = f"{output_dir}/.attempt-{task_context.taskAttemptId()}"
            _write_file(
                (batch.drop_columns(list(partition_by)) for batch in partition_batches),
                temp_path,
            )
            os.replace(
                temp_path,
                f"{output_dir}/part-{task_context.partitionId():05d}-{file_index:06d}.parquet",
            )

    return rows.mapInArrow(stage_partitions, rows.schema)


def commit_staged_partitions(staging_dir: str, table: str) -> None:
    """Move staged directories into the table, recursively merging any that already exist."""
    for name in os.listdir(staging_dir):
        source = f"{staging_dir}/{name}"
        target = f"{table}/{name}"
        if os.path.exists(target):
            commit_staged_partitions(source, target)
        else:
            os.rename(source, target)


def list_partition_dirs(
    table: str, partition_by: Sequence[str], threshold: int
) -> list[str]:
    """List series directories if there are more than ``threshold``, otherwise leaf partitions."""
    folders = [""]
    for column in partition_by:
        if column == partition_by[-1] and len(folders) > threshold:
            break
        folders = [
            os.path.join(folder, name)
            for folder in folders
            for name in os.listdir(f"{table}/{folder}")
            if name.startswith(f"{column}=")
        ]
    return folders


def read_partition_dirs(
    spark: SparkSession,
    table: str,
    folders: Sequence[str],
    schema: StructType,
    partition_by: Sequence[str],
) -> DataFrame:
    """Read the given partition directories, skipping missing ones. Missing columns are null.

    Files are listed on the executors, so the result reflects the table at evaluation time.
    """
    output_schema = to_arrow_schema(schema)
    data_schema = pa.schema(
        [field for field in output_schema if field.name not in partition_by]
    )

    def read_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_folders = (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        )
        buffer, row_count = [], 0
        for file in (
            file for folder in task_folders for file in _list_data_files(table, folder)
        ):
            for file_batch in _read_file(f"{table}/{file}", data_schema):
                buffer.append((_parse_partition_values(file), file_batch))
                row_count += len(file_batch)
                if row_count >= _ROWS_PER_BATCH:
                    yield _concat_with_partition_columns(buffer, output_schema)
                    buffer, row_count = [], 0
        if buffer:
            yield _concat_with_partition_columns(buffer, output_schema)

    num_tasks = max(
        2 * spark.sparkContext.defaultParallelism, len(folders) // FOLDERS_PER_TASK
    )
    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    return folders_df.repartition(num_tasks).mapInArrow(read_partitions, schema)


def _list_data_files(table: str, folder: str) -> Iterator[str]:
    """Yield data file paths relative to the table root, skipping hidden files as Spark does."""
    try:
        entries = sorted(os.scandir(f"{table}/{folder}"), key=lambda entry: entry.name)
    except FileNotFoundError:
        # A missing partition is fine, but an inaccessible table must not be treated as empty.
        if os.path.isdir(table):
            return
        raise
    for entry in entries:
        if not entry.name.startswith(("_", ".")) and not entry.name.endswith(
            "._COPYING_"
        ):
            path = os.path.join(folder, entry.name)
            yield from _list_data_files(table, path) if entry.is_dir() else [path]


def _parse_partition_values(file_path: str) -> dict[str, str | None]:
    """Parse partition values from a relative file path; the inverse of :func:`partition_path`."""
    pairs = (segment.split("=", 1) for segment in file_path.split("/")[:-1])
    return {
        column: None if value == NULL_PARTITION_VALUE else unquote(value)
        for column, value in pairs
    }


def _read_file(path: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    with pa.OSFile(path) as source:
        reader = pq.ParquetFile(
            source, coerce_int96_timestamp_unit="us", page_checksum_verification=True
        )
        for batch in reader.iter_batches(
            _ROWS_PER_BATCH, columns=schema.names, use_threads=False
        ):
            yield batch if batch.schema == schema else _conform_to_schema(batch, schema)


def _conform_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns_by_name = dict(zip(batch.schema.names, batch.columns))
    null_array = pa.nulls(len(batch))
    columns = [
        columns_by_name.get(field.name, null_array).cast(field.type) for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def _concat_with_partition_columns(
    buffer: Sequence[tuple[Mapping[str, str | None], pa.RecordBatch]], schema: pa.Schema
) -> pa.RecordBatch:
    """Concatenate batches from multiple files and add their partition values as columns."""
    partitions, batches = zip(*buffer)
    combined = pa.concat_batches(batches)
    batch_indices = np.repeat(
        np.arange(len(batches)), [len(batch) for batch in batches]
    )

    def build_column(field: pa.Field) -> pa.Array:
        if field.name in combined.schema.names:
            return combined[field.name]
        raw_values = pa.array(
            [partition[field.name] for partition in partitions], pa.string()
        )
        return raw_values.cast(field.type).take(batch_indices)

    return pa.record_batch([build_column(field) for field in schema], schema=schema)


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], partition_by: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries and yield each slice with its partition path."""
    for batch in batches:
        codes = [
            batch[name].dictionary_encode("encode").indices for name in partition_by
        ]
        changes = [np.diff(code.to_numpy(), prepend=-1) for code in codes]
        starts = np.flatnonzero(np.any(changes, axis=0))
        values = {
            name: batch[name].take(starts).cast(pa.string()) for name in partition_by
        }
        ends = [*starts[1:], len(batch)]
        for partition, start, end in zip(pa.table(values).to_pylist(), starts, ends):
            yield partition_path(partition), batch.slice(start, end - start)


def _write_file(batches: Iterator[pa.RecordBatch], path: str) -> None:
    first_batch = next(batches)
    with (
        pa.output_stream(path, compression=None, buffer_size=2**16) as sink,
        pq.ParquetWriter(
            sink, first_batch.schema, store_schema=False, write_page_checksum=True
        ) as writer,
    ):
        writer.write_batch(first_batch)
        for batch in batches:
            writer.write_batch(batch)

"""Batched shuffles and joins for many small keys, where per-row overhead far exceeds the key size.

Each task reads its rows in blocks of a few megabytes, hash-partitions each block's distinct keys
into buckets, and emits one row (a pack) per bucket. Even a hot key appears only once per block.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from heliolake.llm.words import sizes_to_offsets
from heliolake.sources.scratch import staged_by

_BLOCK_BYTES = 4 * 2**20
_KEYS_PER_BUCKET = 500_000
BUCKETS_PER_TASK = 4


def choose_bucket_count(spark: SparkSession, n_keys: int) -> int:
    """Return a bucket count that keeps buckets small and evenly distributed across tasks."""
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(BUCKETS_PER_TASK * n_tasks, n_keys // _KEYS_PER_BUCKET)


def choose_task_count(spark: SparkSession, n_keys: int) -> int:
    """Return the task count for a join of staged packs.

    Spark cannot coalesce these partitions, so small inputs get fewer tasks up front.
    """
    max_tasks = max(spark.sparkContext.defaultParallelism, n_keys // _KEYS_PER_BUCKET)
    return min(choose_bucket_count(spark, n_keys) // BUCKETS_PER_TASK, max_tasks)


def stage_by_bucket(
    table: DataFrame, n_tasks: int
) -> AbstractContextManager[DataFrame]:
    """Stage packs by ``bucket`` so that repeated :func:`join_packs` calls share one shuffle."""
    return staged_by(table.repartition(n_tasks, "bucket"), "bucket", n_tasks)


def map_blocks(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block and tag its output rows with the block's unique ``block`` id."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            _iter_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            result = func(block)
            yield from result.append_column(
                "block", [np.full(len(result), block_id)]
            ).to_batches()
        # The worker is reused and would otherwise hold these buffers through all later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, f"{schema}, block long")


def with_block_metadata(packs: pa.Table, metadata: pa.Table) -> pa.Table:
    """Append a row with ``metadata`` serialized in its ``note`` column, for use after the join."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, metadata.schema) as writer:
        writer.write_table(metadata)
    metadata_row = pa.table({"note": [sink.getvalue().to_pybytes()]})
    return pa.concat_tables([packs, metadata_row], promote_options="default")


def join_packs(
    probe_df: DataFrame,
    table: DataFrame,
    lookup: Callable[[pa.ChunkedArray, pa.Table], pa.Array],
    finalize: Callable[[pa.Table, pa.ChunkedArray], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each pack of ``grams`` in its ``bucket`` of ``table``, then finalize each block.

    ``finalize`` receives the block's metadata and its lookup results in bucket order. ``probe_df``
    must be materialized, because recomputing it may produce different blocks. If it is staged by
    ``block`` and ``table`` by ``bucket``, only the packs and their results are shuffled.
    """

    def lookup_bucket(packs: pa.Table, bucket_rows: pa.Table) -> pa.Table:
        results = lookup(packs["grams"], bucket_rows) if len(packs) else packs["grams"]
        return packs.select(["block", "bucket"]).append_column("data", results)

    def finalize_block(metadata_row: pa.Table, results: pa.Table) -> pa.Table:
        metadata = pa.ipc.open_stream(metadata_row["data"][0].as_py()).read_all()
        return finalize(metadata, results.sort_by("bucket")["data"])

    packs = (
        probe_df.filter("bucket IS NOT NULL")
        .select("block", "bucket", "grams")
        .groupBy("bucket")
    )
    cogrouped = packs.cogroup(table.drop("block").groupBy("bucket"))
    results_df = cogrouped.applyInArrow(
        lookup_bucket, "block long, bucket long, data binary"
    )
    metadata_df = probe_df.filter("bucket IS NULL").selectExpr(
        "block AS noted", "note AS data"
    )
    return (
        metadata_df.groupBy("noted")
        .cogroup(results_df.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to buckets, monotonically in the upper 32 bits and ignoring the rest."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def argsort_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return stable sort indices by bucket, followed by the result of :func:`nonempty_buckets`."""
    return pc.sort_indices(pa.array(buckets)).to_numpy().view(
        np.int64
    ), *nonempty_buckets(buckets)


def nonempty_buckets(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the non-empty buckets and their offsets into the sorted keys."""
    sizes = np.bincount(buckets)
    bucket_ids = np.flatnonzero(sizes)
    return bucket_ids, sizes_to_offsets(sizes[bucket_ids])


def serialize_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each contiguous run of numbers, or rows of numbers, to one binary value."""
    offsets = pa.py_buffer(bounds * values[:1].nbytes)
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def deserialize_runs(runs: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    """Deserialize all runs into one concatenated array."""
    if not len(runs):
        return np.zeros(0, dtype)
    run_list = pa.ListArray.from_arrays([0, len(runs)], runs.combine_chunks())
    return np.frombuffer(pc.binary_join(run_list, b"")[0].as_buffer(), dtype)


def run_bounds(runs: pa.Array | pa.ChunkedArray, item_bytes: int) -> np.ndarray:
    """Return the run offsets, measured in items of ``item_bytes`` bytes."""
    return sizes_to_offsets(pc.binary_length(runs).to_numpy()) // item_bytes


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = len(batch) * _BLOCK_BYTES // (batch.nbytes + 1) + 1
        for start in range(0, len(batch), rows_per_slice):
            buffered.append(batch.slice(start, rows_per_slice))
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= _BLOCK_BYTES:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)

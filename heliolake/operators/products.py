"""Gram matrices of DataFrame columns: sufficient statistics for least-squares fits on them."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode


def compute_gram_matrices(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[int, np.ndarray]:
    """Compute X^T X over non-null ``columns`` for each of a few integer groups, in one pass.

    Each task computes partial matrices and Spark sums them, so the driver collects only
    ``len(columns) ** 2`` values per group, regardless of the row count.
    """

    def compute_partial_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = {}
        for batch in batches:
            group_ids, *values = (column.to_numpy() for column in batch.columns)
            matrix = np.column_stack(values)
            for group_id in np.unique(group_ids).tolist():
                group_rows = matrix[group_ids == group_id]
                partial_sums[group_id] = (
                    partial_sums.get(group_id, 0) + group_rows.T @ group_rows
                )
        for group_id, total in partial_sums.items():
            yield pa.record_batch({"group": [group_id], "cells": [total.ravel()]})

    cell_totals = (
        df.select(group.cast("bigint").alias("group"), *columns)
        .mapInArrow(compute_partial_matrices, "group bigint, cells array<double>")
        .select("group", posexplode("cells").alias("cell", "total"))
        .groupBy("group", "cell")
        .sum("total")
    )
    num_columns = len(columns)
    matrices = {}
    for group_id, flat_index, total in cell_totals.collect():
        matrices.setdefault(group_id, np.zeros((num_columns, num_columns))).flat[
            flat_index
        ] = total
    return matrices

"""Test exact shard sizes, contiguous slots and the distribution of the communication matrix."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, spark_partition_id

from heliolake.llm.sharding import (
    sample_communication_matrix,
    document_shards,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, sample_rows
from tests.support import get_physical_plan, collect_sorted_rows, sample_folder


def expected_shard_positions(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_manifest_assigns_unique_position_to_each_document(spark):
    manifest_df = document_shards(spark, sample_folder("sf0.01"))
    texts = sorted(
        (row["doc_id"], row["text"].encode()) for row in sample_rows("documents")
    )
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert collect_sorted_rows(
        manifest_df, "shard", "slot"
    ) == expected_shard_positions(len(texts), 24)
    assert not any(
        keyword in get_physical_plan(manifest_df)
        for keyword in ("Python", "Arrow", "RDD", "Cartesian")
    )


def test_sizes_and_checksums_are_computed_after_shuffle(spark, monkeypatch):
    def corrupting_shuffle(df):
        # Simulate data corruption during the shuffle.
        corrupted_text = concat("text", lit("!"))
        return df.withColumns({"text": corrupted_text, "shard": lit(0), "slot": lit(0)})

    monkeypatch.setattr(
        "heliolake.llm.sharding.shuffle_into_shards", corrupting_shuffle
    )
    manifest_df = document_shards(spark, sample_folder("sf0.01"))
    corrupted_texts = [row["text"].encode() + b"!" for row in sample_rows("documents")]
    expected = sorted((len(text) + 8, zlib.crc32(text)) for text in corrupted_texts)
    assert collect_sorted_rows(manifest_df, "size", "text_crc32") == expected


def test_matrix_has_exact_marginals_and_hypergeometric_cells(spark):
    sizes_df = spark.range(2000).selectExpr("id AS block", "12L AS count")
    matrix = np.array(
        [
            row
            for _, row in collect_sorted_rows(
                sample_communication_matrix(sizes_df, 2000, 3, seed=0)
            )
        ]
    )
    assert (
        matrix.sum(axis=1).tolist() == [12] * 2000
        and matrix.sum(axis=0).tolist() == [8000] * 3
    )
    for column in matrix.T:
        observed = Counter(column.tolist())
        for k in range(13):
            pmf = math.comb(8000, k) * math.comb(16000, 12 - k) / math.comb(24000, 12)
            assert abs(observed[k] - 2000 * pmf) < 4 * math.sqrt(2000 * pmf) + 1


def test_matrix_is_exact_for_counts_beyond_32_bits(spark):
    sizes_df = spark.createDataFrame(
        [(0, 9 * 10**9), (1, 1), (2, 10**9)], "block long, count long"
    )
    matrix = np.array(
        [
            row
            for _, row in collect_sorted_rows(
                sample_communication_matrix(sizes_df, 3, 2, seed=0)
            )
        ]
    )
    assert matrix.sum(axis=1).tolist() == [9 * 10**9, 1, 10**9]
    assert matrix.sum(axis=0).tolist() == [5 * 10**9 + 1, 5 * 10**9]
    assert 0 < abs(matrix[2, 0] - 5 * 10**8) < 5 * 15_000


def test_order_is_random_and_depends_only_on_seed(spark):
    df = spark.range(6000).toDF("doc_id")
    baseline = collect_sorted_rows(shuffle_into_shards(df, 4))
    assert baseline == collect_sorted_rows(shuffle_into_shards(df.repartition(3), 4))
    reseeded = collect_sorted_rows(shuffle_into_shards(df, 4, seed=1))
    correlations = np.corrcoef(np.hstack([baseline, np.array(reseeded)[:, 1:]]).T)
    assert np.abs(correlations - np.eye(5)).max() < 0.05


def test_duplicate_rows_are_distributed_across_shards_and_partitions(spark):
    df = spark.range(9000).selectExpr(
        "IF(id > 3080, id, IF(id > 3000, 0, NULL)) AS doc_id"
    )
    sharded_df = shuffle_into_shards(df, 2)
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        9000, 2
    )
    first_shard_counts = Counter(
        collect_sorted_rows(sharded_df.filter("shard = 0"), "doc_id")
    )
    assert 1400 < first_shard_counts[None,] < 1600 and 20 < first_shard_counts[0,] < 60
    assert max(
        collect_sorted_rows(sharded_df.groupBy(spark_partition_id()).count(), "count")
    ) < (3000,)


def test_write_preserves_edge_case_rows_and_colliding_columns(spark, tmp_path):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS, [None, None, 1, 1, *range(2, len(EDGE_CASE_TEXTS) - 2)]
    )
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in ("row", "block", "a.b", "slot")}
    )
    write_shards(shuffle_into_shards(docs_df), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    preserved_columns = ("doc_id", "text", "row", "block", "a.b")
    assert collect_sorted_rows(stored_df, *preserved_columns) == collect_sorted_rows(
        docs_df, *preserved_columns
    )
    assert collect_sorted_rows(stored_df, "shard", "slot") == expected_shard_positions(
        len(EDGE_CASE_TEXTS), 24
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shuffle_into_shards(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        shuffle_into_shards(make_documents_df(spark, []), shards=0)

"""Tests for Wu-Manber search against brute force, and for contamination rule boundary cases."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from heliolake.llm.decontamination import (
    OverlapRule,
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
)
from heliolake.llm.frames import read_corpus
from heliolake.llm.wu_manber import WuManber
from heliolake.sql_text import load_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    sample_folder,
)


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(st.integers(1, 8), st.integers(0, 600), st.integers(0, 99))
def test_search_matches_brute_force(pattern_length, text_length, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 2, (12, pattern_length)), axis=0)
    text = rng.choice([0, 1, -1], text_length, p=[0.48, 0.48, 0.04])
    pattern_ids = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    windows = [
        tuple(text[start : start + pattern_length]) for start in range(text_length)
    ]
    expected = [
        (start, pattern_ids[window])
        for start, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(text))) == expected


def test_shift_table_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 1000, (500, 13)))
    assert len(matcher.stops(rng.integers(0, 1000, 100_000))) < 2000


def test_benchmark_overlap_matches_sql_on_sample_data(spark):
    data_dir = sample_folder("sf0.01")
    overlap_df = benchmark_overlap(spark, data_dir)
    assert_same_rows(overlap_df, run_sql(load_sql("benchmark_overlap"), data_dir))
    assert overlap_df.filter(
        "contaminated"
    ).count() > 0 and "Exchange" not in get_physical_plan(overlap_df)


@pytest.mark.parametrize("block_bytes", [2**20, 70])
def test_ngram_matches_short_items_and_threshold_across_block_sizes(spark, block_bytes):
    items = [
        (10, make_numbered_words(0, 15)),
        (9, make_numbered_words(10, 23)),
        (9, "É b"),
    ]
    items += [(None, "solo"), (3, "?"), (4, None)]
    texts = [
        make_numbered_words(0, 12),
        make_numbered_words(12, 15) + " É",
        "B "
        + make_numbered_words(0, 23).upper().replace(" ", "_-")
        + " z É, b é b solo",
        make_numbered_words(0, 13) + " " + make_numbered_words(0, 247, "x"),
        make_numbered_words(0, 13) + " " + make_numbered_words(0, 248, "x"),
        None,
    ]
    docs_df = make_documents_df(spark, [*texts, texts[3]])
    overlap_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), OverlapRule(block_bytes=block_bytes)
    )
    results = overlap_df.orderBy("doc_id").drop("doc_id", "text").collect()
    assert [tuple(row) for row in results] == [
        (12, 0, [], [], False),
        (4, 0, [], [], False),
        (30, 26, [(1, 24), (25, 27), (29, 30)], ["10", "9"], True),
        (260, 13, [(0, 13)], ["10"], True),
        (261, 13, [(0, 13)], ["10"], False),
        (0, 0, [], [], False),
        (260, 13, [(0, 13)], ["10"], True),
    ]


def test_large_benchmark_finds_same_matches_in_two_document_scans(spark):
    data_dir = sample_folder("sf0.01")
    rows_read = spark.sparkContext.accumulator(0)
    edge_case_df = make_documents_df(spark, EDGE_CASE_TEXTS[:-2])
    docs_df = (
        read_corpus(spark, data_dir, "documents")
        .select("doc_id", "text")
        .union(edge_case_df)
    )
    benchmark_df = (
        read_corpus(spark, data_dir, "benchmark")
        .select("item_id", "text")
        .union(edge_case_df)
    )

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = docs_df.mapInArrow(count_rows_read, docs_df.schema)
    results = find_contamination(
        instrumented_df, benchmark_df, OverlapRule(block_bytes=1000)
    ).collect()
    assert sorted(map(repr, results)) == sorted(
        map(repr, find_contamination(docs_df, benchmark_df).collect())
    )
    assert any(row.contaminated for row in results) and rows_read.value == 2 * len(
        results
    )


def test_handles_edge_case_texts_and_empty_tables(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)
    ).withColumn("n_hit", lit("mine"))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark, []))
    ) == collect_sorted_rows(docs_df)
    benchmark_df = make_benchmark_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    rows_without_words = [(None,), ("",), (EDGE_CASE_TEXTS[2],), (EDGE_CASE_TEXTS[7],)]
    assert (
        collect_sorted_rows(drop_contaminated(docs_df, benchmark_df), "text")
        == rows_without_words
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).count() == 0

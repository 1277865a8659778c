"""Test each corpus pipeline stage on sample documents and synthetic edge-case rows."""

from collections import Counter

from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from heliolake.llm.frames import read_corpus
from heliolake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, sample_rows
from tests.support import collect_sorted_rows, sample_folder


def ids(docs_df):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id"))


def test_each_stage_removes_its_injected_documents(spark):
    folder = sample_folder("sf0.01")
    clean_doc = max(run(spark, folder).collect(), key=lambda row: row.n_chars)
    benchmark_text = max((row["text"] for row in sample_rows("benchmark")), key=len)
    injected = {
        10_001: " | ".join(clean_doc.text.split()[:200]),
        10_002: clean_doc.text.replace("\n", " "),
        10_003: f"{clean_doc.text[:600]} {benchmark_text}",
    }
    docs_df = read_corpus(spark, folder, "documents")
    rows = [
        (doc_id, text, "en", "src1", len(text)) for doc_id, text in injected.items()
    ]
    docs_df = docs_df.union(spark.createDataFrame(rows, docs_df.schema))
    ids_by_stage = []
    for _, stage in STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage.append(ids(docs_df))
    assert [sorted(injected.keys() & remaining) for remaining in ids_by_stage[:3]] == [
        [10_002, 10_003],
        [10_003],
        [],
    ]
    assert (
        ids_by_stage[0] > ids_by_stage[1] > ids_by_stage[2]
        and clean_doc.doc_id in ids_by_stage[2]
    )
    assert ids_by_stage[3].keys() < ids_by_stage[2].keys() and set(
        ids_by_stage[3].values()
    ) == {1, 2}
    assert (
        ids_by_stage[4] == ids_by_stage[3]
        and docs_df.select("shard", "slot").distinct().count() == docs_df.count()
    )


def test_stages_handle_edge_case_rows_column_collisions_and_empty_input(spark):
    folder = sample_folder("sf0.001")
    schema = read_corpus(spark, folder, "documents").schema
    rows = [
        (doc_id, text, None, None, None)
        for text in EDGE_CASE_TEXTS
        for doc_id in (None, 1, 1)
    ]
    colliding_columns = [
        "row",
        "kept",
        "fingerprint",
        "contaminated",
        "epoch",
        "path",
        "draw",
    ]
    docs_df = spark.createDataFrame(rows, schema).withColumns(
        dict.fromkeys(colliding_columns, lit("mine"))
    )
    docs_df = materialize(docs_df)
    for _, stage in STAGES:
        assert set(
            collect_sorted_rows(stage(spark, docs_df, folder), *docs_df.columns)
        ) <= set(collect_sorted_rows(docs_df))
        assert stage(spark, docs_df.limit(0), folder).count() == 0

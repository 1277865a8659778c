"""Test quality statistics against a Python reference and the classifier on held-out documents."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from heliolake.llm.frames import read_corpus
from heliolake.llm.ngram_classifier import fit_classifier
from heliolake.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    quality_verdicts,
    train_quality_model,
)
from heliolake.llm.words import WORD_PATTERN, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows, sample_folder

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


@pytest.fixture(scope="module")
def untrained(spark):
    labels_df = spark.createDataFrame(
        [(0, None), (None, 1), (7, 0)], "doc_id long, quality int"
    )
    return train_quality_model(make_documents_df(spark, ["unlabelled"]), labels_df)


def test_sample_statistics_match_reference(spark):
    actual = collect_sorted_rows(
        quality_verdicts(spark, sample_folder("sf0.01")), "doc_id", *STATISTIC_COLUMNS
    )
    rows = sample_rows("documents")
    assert actual == sorted(
        (row["doc_id"], *reference_statistics(row["text"])) for row in rows
    )


def test_statistics_for_edge_case_texts_and_threshold_boundaries(spark, untrained):
    def make_unique_words(count):
        return " ".join(map(str, range(count)))

    texts = [*EDGE_CASE_TEXTS, make_unique_words(49), make_unique_words(50)]
    texts += ["a " * 30 + make_unique_words(30), "a " * 31 + make_unique_words(30)]
    scored_df = evaluate_quality(make_documents_df(spark, texts), untrained)
    expected = [
        (doc_id, *reference_statistics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(scored_df, "doc_id", *STATISTIC_COLUMNS) == expected
    boundary_rows = collect_sorted_rows(scored_df, "doc_id", "kept")[-4:]
    assert [kept for _, kept in boundary_rows] == [False, True, True, False]
    assert collect_sorted_rows(scored_df.select("probability").distinct()) == [(0.5,)]


def test_held_out_predictions_match_labels(spark):
    docs_df, labels_df = (
        read_corpus(spark, sample_folder("sf0.1"), n) for n in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_rows=1200
    )
    scored_df = evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    confusion_matrix = Counter(
        collect_sorted_rows(scored_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert (
        confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
        and confusion_matrix[0, False] > 50
    )


def test_probabilities_are_calibrated_under_label_noise():
    rng = np.random.default_rng(0)
    uppercase_mask = np.arange(2400) % 2 == 1
    texts = [random_text(seed, 60).encode() for seed in range(2400)]
    texts = [
        text.upper() if is_upper else text
        for text, is_upper in zip(texts, uppercase_mask)
    ]
    targets = (rng.random(2400) < np.where(uppercase_mask, 0.3, 0.85)).astype(float)
    model = fit_classifier(texts[:2000], targets[:2000])
    probabilities = model.probabilities(texts[2000:], Words(texts[2000:]))
    assert probabilities[0::2].mean() == pytest.approx(0.85, abs=0.05)
    assert probabilities[1::2].mean() == pytest.approx(0.3, abs=0.05)


def test_probabilities_are_independent_of_batching_and_chunk_size(monkeypatch):
    texts = [
        b"",
        *(random_text(seed, 300).encode() for seed in range(20)),
        "é😀".encode(),
    ]
    model = fit_classifier(texts, np.arange(len(texts)) % 2)
    unbatched = [model.probabilities([text], Words([text]))[0] for text in texts]
    monkeypatch.setattr("heliolake.llm.ngram_classifier._STRETCH", 777)
    assert model.probabilities(texts, Words(texts)) == pytest.approx(
        unbatched, rel=1e-9
    )


def test_filtering_scores_once_and_preserves_row_values(spark, untrained):
    docs_df = make_documents_df(
        spark, [random_text(0), random_text(0), None], [None, None, 1]
    )
    docs_df = docs_df.withColumn("kept", lit(7))
    filtered_df = drop_low_quality(docs_df, untrained)
    assert collect_sorted_rows(filtered_df) == [(None, random_text(0), 7)] * 2
    scored_df = evaluate_quality(docs_df, untrained).filter("kept")
    assert scored_df.columns.count("kept") == 1 and scored_df.count() == 2
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count(") ArrowEvalPython") == 1
    )
    assert evaluate_quality(docs_df.limit(0), untrained).count() == 0

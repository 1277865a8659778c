"""Test the suffix tree language model against a dict-based reference and on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from heliolake.llm import ngrams
from heliolake.llm.lm_scoring import (
    TreeSettings,
    language_model_scores,
    score_texts,
    train_language_model,
)
from heliolake.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_words,
    sample_rows,
)
from tests.support import collect_sorted_rows, sample_folder


def tokenize(text):
    return [*lowercase_words(text), b""]


class ReferenceContextTree:
    def __init__(self, texts, settings):
        self.settings = settings
        self.following = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        self.total = self.following[()].total()
        divergent = [
            context for context in self.following if context and self.diverges(context)
        ]
        self.states = {
            context[start:] for context in divergent for start in range(len(context))
        }

    def steps(self, text):
        stream = [b"", *tokenize(text)]
        for i in range(1, len(stream)):
            yield tuple(stream[max(i - self.settings.max_depth, 0) : i]), stream[i]

    def own(self, context):
        counts = self.following[context]
        threshold = self.settings.spare_count + self.settings.min_share * self.total
        frequent = {token: n for token, n in counts.items() if n > threshold}
        return {
            t: (n - self.settings.discount) / counts.total()
            for t, n in frequent.items()
        }

    def probability(self, context, token):
        if not context:
            counts = self.following[()]
            return (counts[token] + 0.1) / (self.total + 0.1 * (len(counts) + 1))
        probs = self.own(context)
        return probs.get(token, 0) + (1 - sum(probs.values())) * self.probability(
            context[1:], token
        )

    def diverges(self, context):
        if not self.own(context):
            return False
        vocabulary = [*self.following[()], b"unseen"]
        pairs = [
            [self.probability(c, t) for c in (context, context[1:])] for t in vocabulary
        ]
        assert sum(p for p, _ in pairs) == pytest.approx(1)
        gain = self.following[context].total() * sum(
            p * math.log(p / q) for p, q in pairs
        )
        return gain > len(self.own(context)) * math.log(self.total + 1) / 2

    def score(self, text):
        total = 0
        for state, token in self.steps(text):
            while state and state not in self.states:
                state = state[1:]
            total += math.log10(self.probability(state, token))
        return total


def test_scores_match_variable_depth_reference_tree(spark):
    rng = random.Random(0)

    def make_text():
        phrases = ["a b c d", "e b c f", "g", "h", "G b", f"rare{rng.randrange(150)}"]
        return " ".join(rng.choices(phrases, k=rng.randrange(8)))

    train_texts = [make_text() for _ in range(300)]
    test_texts = [make_text() for _ in range(40)] + ["new c d", None]
    settings = TreeSettings(min_share=0.003)
    reference = ReferenceContextTree(train_texts, settings)
    assert (b"a", b"b", b"c") in reference.states and (
        b"h",
        b"h",
    ) not in reference.states
    model = train_language_model(
        make_documents_df(spark, train_texts).repartition(3), settings
    )
    actual = collect_sorted_rows(
        score_texts(make_documents_df(spark, test_texts), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        [reference.score(text) for text in test_texts]
    )
    assert all(level.grams.count() < 1 / settings.min_share for level in model.tree)


def test_learns_contexts_for_rare_phrase_in_large_corpus(spark):
    train_texts = ["a " * 1000] * 1100 + ["x y z"] * 3
    reference = ReferenceContextTree(train_texts, TreeSettings())
    assert (b"x",) in reference.states
    model = train_language_model(make_documents_df(spark, train_texts))
    [actual] = score_texts(make_documents_df(spark, ["x y z"]), model).collect()
    assert actual.score == pytest.approx(reference.score("x y z"))
    assert actual.score > actual.base_score + 10


def test_broadcast_and_joined_weights_give_same_scores(spark, monkeypatch):
    rng = random.Random(1)
    phrases = ["a b c d", "e b c f", "g", "é h", "G b"]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(8))) for _ in range(340)] + [
        "new c d"
    ]
    reference = ReferenceContextTree(texts[:300], TreeSettings())
    # A single-cell prefilter passes nearly every n-gram, simulating a very large corpus.
    monkeypatch.setattr("heliolake.llm.ngrams._MAX_SIEVE_CELLS", 1)
    model = train_language_model(make_documents_df(spark, texts[:300]).repartition(3))
    expected = pytest.approx([reference.score(text) for text in texts], rel=1e-9)
    for hot_share in (0, 0.02, 1):
        monkeypatch.setattr("heliolake.llm.lm_scoring._HOT_SHARE", hot_share)
        actual = collect_sorted_rows(
            score_texts(make_documents_df(spark, texts), model), "doc_id", "score"
        )
        assert [score for _, score in actual] == expected


def test_sample_base_scores_are_exact_and_tree_improves_held_out_scores(spark):
    tokens_by_id = {
        row["doc_id"]: tokenize(row["text"]) for row in sample_rows("documents")
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in tokens_by_id
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id
        if not held_out[doc_id]
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    scores = language_model_scores(spark, sample_folder("sf0.01")).collect()
    for row in scores:
        token_counts = [counts[token] for token in tokens_by_id.pop(row.doc_id)]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
    improved = [row.score > row.base_score for row in scores if row.held_out]
    assert not tokens_by_id and sum(improved) > 0.85 * len(improved)


def test_edge_case_rows_have_finite_scores(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)
    ).withColumn("row", lit(0))
    scores_df = score_texts(docs_df, train_language_model(docs_df))
    token_counts = sorted(len(tokenize(text)) for text in EDGE_CASE_TEXTS * 2)
    assert collect_sorted_rows(scores_df, "n_tokens", "n_known") == list(
        zip(token_counts, token_counts)
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores_df, "score")
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(
        score_texts(make_documents_df(spark, ["a b"]), model)
    ) == [(0, 3, 0, 0.0, 0.0, 1.0)]
    assert score_texts(make_documents_df(spark, []), model).count() == 0


def test_rare_ngrams_are_staged_on_disk_one_batch_at_a_time(spark, monkeypatch):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["a b c d", "e b c f", "g"], k=5)) for _ in range(200)
    ] + [None]
    reference = ReferenceContextTree(texts, TreeSettings())
    model = train_language_model(make_documents_df(spark, texts))
    folders, staged_counts = [], []

    def count_staged_rows():
        files = [file for folder in folders for file in folder.glob("*.parquet")]
        return sum(pq.read_metadata(file).num_rows for file in files)

    def write_and_count(df, path, write=scratch.write_parquet):
        write(df, path)
        if "rare_grams" in df.columns:
            folders.append(Path(path.removeprefix("file:")))
            staged_counts.append(count_staged_rows())

    monkeypatch.setattr(scratch, "write_parquet", write_and_count)
    monkeypatch.setattr("heliolake.llm.lm_scoring._HOT_SHARE", 1)
    monkeypatch.setattr("heliolake.llm.lm_scoring._INSTALMENT_BYTES", 1000)
    actual = collect_sorted_rows(
        score_texts(make_documents_df(spark, texts), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )
    assert (
        sum(staged_counts) == len(texts) > 2 * max(staged_counts)
        and not count_staged_rows()
    )


def test_compressed_partial_counts_are_smaller_than_raw_ngrams():
    grams = [
        f"word{first} word{second}".encode()
        for first in range(60)
        for second in range(60)
    ]
    occurrences = pa.table({"bucket": [7] * 2 * len(grams), "gram": grams * 2})
    partial_counts = ngrams._count_by_bucket(occurrences)
    assert partial_counts.nbytes < sum(map(len, grams)) / 2
    assert ngrams._decompress_values(partial_counts["grams"]) == [b"\n".join(grams)]
    assert ngrams._decompress_values(partial_counts["counts"]) == [
        (2).to_bytes(4, "little") * len(grams)
    ]


def test_rare_ngrams_use_fixed_number_of_joins_without_explode(
    spark, monkeypatch, written_plans
):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["a b c d", "e b c f", "g"], k=5)) for _ in range(100)
    ]
    settings = TreeSettings(max_depth=1)
    test_texts = [*texts, "new " * 50, "", None]
    reference = ReferenceContextTree(texts, settings)
    model = train_language_model(make_documents_df(spark, texts), settings)
    monkeypatch.setattr("heliolake.llm.lm_scoring._HOT_SHARE", 1)
    monkeypatch.setattr("heliolake.llm.lm_scoring._INSTALMENT_BYTES", 1)
    actual = collect_sorted_rows(
        score_texts(make_documents_df(spark, test_texts), model), "doc_id", "score"
    )
    assert [score for _, score in actual] == pytest.approx(
        list(map(reference.score, test_texts)), rel=1e-9
    )
    join_plans = [
        plan for plan in written_plans if "n_tokens" in plan and "weight" in plan
    ]
    assert len(join_plans) == 3 and not any("explode" in plan for plan in join_plans)


def test_lookup_shuffles_only_keys_and_results(spark, monkeypatch, written_plans):
    texts = ["a b c", "a b d", "", None] * 5
    settings = TreeSettings(max_depth=1)
    reference = ReferenceContextTree(texts, settings)
    docs_df = make_documents_df(spark, texts, [None, 1] * 10)
    model = train_language_model(docs_df, settings)
    monkeypatch.setattr("heliolake.llm.lm_scoring._HOT_SHARE", 1)
    written_plans.clear()
    scores = [
        score for (score,) in collect_sorted_rows(score_texts(docs_df, model), "score")
    ]
    assert scores == pytest.approx(sorted(map(reference.score, texts)), rel=1e-9)
    join_plans = [plan for plan in written_plans if "FlatMapCoGroupsInArrow" in plan]
    shuffle_inputs = [
        re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan) for plan in join_plans
    ]
    assert [len(inputs) for inputs in shuffle_inputs] == [2, 2]
    assert not re.search("entries|weights|note", str(shuffle_inputs))
    assert not any("Union" in plan for plan in join_plans)
    assert not spark.catalog.listTables(pattern="heliolake*")


def test_bucketed_table_is_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), scratch.staged_by(
        spark.range(9), "id", 2
    ) as staged_df:
        files = [Path(file.removeprefix("file:")) for file in staged_df.inputFiles()]
        assert staged_df.count() == 9 and all(file.exists() for file in files)
        raise InterruptedError
    assert files and not any(file.parent.exists() for file in files)
    assert not spark.catalog.listTables(pattern="heliolake*")


@pytest.mark.parametrize("length", [1, 2, 3, 4, 30])
def test_ngrams_exclude_unknown_tokens_and_respect_text_boundaries(length):
    texts = [[9, 1, 2, 3, 9], [9, 9], [9, 1, 0, 2, 2**32 - 1, 9]]
    stream = ngrams.TokenStream(
        np.concatenate(texts).astype(ngrams.TOKEN_ID_DTYPE), np.array([0, 5, 7, 13])
    )
    windows = [
        t[i : i + length]
        for t in texts
        for i in range(length == 1, len(t) - length + 1)
    ]
    hashes = stream.hashes(length)
    starts = stream.starts(length, np.ones(len(hashes), bool))
    grams = stream.grams(starts, length, length + 1)
    assert grams.tolist() == [[*window, 0] for window in windows if all(window)]
    assert ngrams.hash_grams(grams).tolist() == hashes[starts].tolist()


def test_ngrams_with_colliding_hashes_are_counted_separately(monkeypatch):
    monkeypatch.setattr(
        ngrams, "hash_grams", lambda grams: np.zeros(len(grams), np.uint64)
    )
    grams = np.array(
        [[1, 2], [2, 1], [1, 2], [1, 3], [2, 1], [1, 2]], ngrams.TOKEN_ID_DTYPE
    )
    distinct = ngrams.DistinctNgrams(grams)
    assert distinct.grams[distinct.numbers()].tolist() == grams.tolist()
    assert distinct.counts()[distinct.numbers()].tolist() == [3, 2, 3, 1, 2, 3]

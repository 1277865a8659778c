"""Quality filtering using exact text statistics and a calibrated classifier over hashed n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from heliolake.llm.batches import as_bytes, map_texts
from heliolake.llm.frames import read_corpus, with_fields
from heliolake.llm.ngram_classifier import NgramClassifier, fit_classifier
from heliolake.llm.sampling import bounded_sample, sample_by_key
from heliolake.llm.words import WHITE_SPACE, Words
from heliolake.operators.joins import lookup_join

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, probability double, tier string"""


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. They are fixed, so a text's result never depends on other rows."""

    min_words: int = 50
    max_repeat_percent: int = 50
    keep_probability: float = 0.5
    high_probability: float = 0.9


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 16 * 2**20,
    seed: int = 0,
) -> NgramClassifier:
    """Train the classifier on a labelled sample capped by ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and the label column: 1 for good, 0 for bad. Null ids and labels are
    ignored, and multiple labels for a document are averaged. With no labels, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("target")
    ).dropna()
    sampled_labels = sample_by_key(valid_labels, "doc_id", max_rows, seed)
    targets = sampled_labels.groupBy("doc_id").agg(avg("target").alias("target"))
    labelled_df = lookup_join(
        docs.select("doc_id", as_bytes("text").alias("text")), targets, ["doc_id"]
    )
    sample = bounded_sample(labelled_df.select("text", "target"), max_rows, max_bytes)
    model_rows = sample.mapInArrow(
        _fit_partition, "weights binary, slope double, intercept double"
    ).collect()
    if not model_rows:
        return fit_classifier([], np.zeros(0))
    [(weights, slope, intercept)] = model_rows
    return NgramClassifier(np.frombuffer(weights, np.float32), slope, intercept)


def evaluate_quality(
    docs: DataFrame,
    model: NgramClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add statistics and quality filter results for each ``text``, without a shuffle.

    - ``n_words``: words split on ASCII whitespace. ``word_chars`` counts their code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any trigram that occurs more than once.
    - ``base_failed``: the text has too few words, or too many of them are repeated.
    - ``probability``: predicted probability of good quality. ``tier`` is low, medium or high.
    - ``kept``: neither ``base_failed`` nor in the low tier.

    Null is treated as empty text, which fails. Rows, even duplicates, are evaluated independently.
    """
    return with_fields(docs, _build_verdict_column(model, thresholds))


def drop_low_quality(
    docs: DataFrame,
    model: NgramClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    return docs.filter(_build_verdict_column(model, thresholds)["kept"])


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> NgramClassifier:
    """Train the classifier on the documents and labels in ``data_dir``."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(docs, labels)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then evaluate the quality of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_quality(docs, train_corpus_quality_model(spark, data_dir)).drop(
        "text"
    )


def _fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the classifier on the executor, so only its parameters are collected to the driver."""
    if rows := [row for batch in batches for row in batch.to_pylist()]:
        targets = np.array([row["target"] for row in rows])
        model = fit_classifier([row["text"] or b"" for row in rows], targets)
        yield pa.RecordBatch.from_pylist(
            [vars(model) | {"weights": model.weights.tobytes()}]
        )


def _build_verdict_column(
    model: NgramClassifier, thresholds: QualityThresholds
) -> Column:
    def evaluate_batch(texts: list[bytes]) -> dict[str, Sequence]:
        words = Words(texts)
        n_repeat_words = words.totals(_repeated_trigram_mask(words))
        too_repetitive = (
            100 * n_repeat_words > thresholds.max_repeat_percent * words.counts
        )
        failed = (words.counts < thresholds.min_words) | too_repetitive
        probability = model.probabilities(texts, words)
        tier = np.digitize(
            probability, [thresholds.keep_probability, thresholds.high_probability]
        )
        return {
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": n_repeat_words,
            "base_failed": failed,
            "kept": ~failed & (probability >= thresholds.keep_probability),
            "probability": probability,
            "tier": np.array(["low", "medium", "high"], object)[tier],
        }

    return map_texts(evaluate_batch, _VERDICT_SCHEMA, "text")


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in any trigram that repeats within its text.

    The result is exact, because dictionary-encoded word ids cannot collide.
    """
    word_ids = _dense_ids(words.as_arrow())
    vocab_size = word_ids.max(initial=0) + 1
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    unigram_keys = words.owners[starts] * vocab_size + word_ids[starts]
    bigram_ids = _dense_ids(pa.array(unigram_keys * vocab_size + word_ids[starts + 1]))
    may_repeat = np.bincount(bigram_ids)[bigram_ids] > 1
    starts = starts[may_repeat]
    bigram_ids = bigram_ids[may_repeat]
    trigram_ids = _dense_ids(pa.array(bigram_ids * vocab_size + word_ids[starts + 2]))
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(words), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _dense_ids(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)

"""Finding and redacting personal data.

Patterns with checks settle emails, IP addresses, card numbers and international phone numbers. A
skip-chain random field then adds what only context shows: names, addresses, secrets, and account
or contact details in other forms. A value that is given away once is found wherever it recurs.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    make_valid_utf8,
    sha2,
    transform,
)

from heliolake.llm.batches import map_texts
from heliolake.llm.frames import read_corpus, with_fields
from heliolake.llm.pii_examples import generate_synthetic_examples
from heliolake.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from heliolake.llm.pii_tagger import Tagger, fit_tagger
from heliolake.llm.sampling import bounded_sample, sample_by_key

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def train_tagger(
    annotated: DataFrame,
    max_rows: int = 5000,
    max_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> Tagger:
    """Fit the field on a sample, within both bounds, of rows with a ``text`` and its ``spans``.

    Null texts are skipped, and null or incomplete spans ignored.
    """
    rows = annotated.select(make_valid_utf8("text").alias("text"), "spans").dropna(
        subset="text"
    )
    sample = bounded_sample(
        sample_by_key(rows, "text", max_rows, seed), max_rows, max_bytes
    ).toArrow()
    examples = []
    for row in sample.to_pylist():
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"] or ()
            if span
        ]
        examples.append((row["text"], [span for span in spans if None not in span]))
    return fit_tagger(examples)


def bootstrap_tagger(
    docs: DataFrame,
    max_rows: int = 500,
    max_bytes: int = 2 * 2**20,
    examples: int = 3000,
    seed: int = 0,
) -> Tagger:
    """Fit the field without annotations, on invented mentions in a bounded sample of the texts."""
    drawn = sample_by_key(docs, "doc_id", max_rows, seed).select(
        make_valid_utf8("text").alias("text")
    )
    texts = (
        bounded_sample(drawn.dropna(), max_rows, max_bytes)
        .toArrow()["text"]
        .to_pylist()
    )
    return fit_tagger(generate_synthetic_examples(texts, examples, seed))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the ``pattern_spans`` and ``tagged_spans`` of each whole ``text``, without a shuffle.

    A span is a ``kind`` with a ``start`` and an exclusive ``end`` in code points. Tagged spans
    never overlap pattern spans. Null and empty texts have none. Each row is searched alone.
    """

    def find(texts: list[bytes]) -> dict[str, Sequence]:
        _, settled, tagged = _detect_spans(texts, tagger)
        return {"pattern_spans": settled, "tagged_spans": tagged}

    fields = f"pattern_spans {SPANS_SCHEMA}, tagged_spans {SPANS_SCHEMA}"
    return with_fields(docs, map_texts(find, fields, "text"))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span in ``text`` by a tag like ``[EMAIL_1]``, the same for the same value.

    Overlapping spans give one tag, and a null text becomes empty.
    """

    def redact(texts: list[bytes]) -> dict[str, Sequence]:
        found = zip(*_detect_spans(texts, tagger))
        return {
            "text": [
                _redact_spans(text, [*settled, *tagged])
                for text, settled, tagged in found
            ]
        }

    return with_fields(docs, map_texts(redact, "text string", "text"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data of every document, with counts and a digest of the pattern spans."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")

    def listed(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *[span[f] for f in fields])
        )
        return array_join(entries, ",")

    counts = [
        expr(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PATTERN_KINDS
    ]
    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *counts,
        sha2(listed(col("pattern_spans")), 256).alias("base_sha256"),
        listed(concat("pattern_spans", "tagged_spans")).alias("spans"),
    )


def _detect_spans(
    encoded: list[bytes], tagger: Tagger
) -> tuple[list[str], list[list[Span]], list[list[Span]]]:
    texts = [text.decode(errors="replace") for text in encoded]
    settled = [pattern_spans(text) for text in texts]
    return texts, settled, tagger.tag(texts, settled)


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts = []
    position = 0
    tags = {}
    counts = Counter()
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            value = text[start:end]
            if value not in tags:
                counts[kind] += 1
                tags[value] = f"[{kind.upper()}_{counts[kind]}]"
            parts += [text[position:start], tags[value]]
        position = max(position, end)
    return "".join([*parts, text[position:]])

"""Personal data. Every name, address, number and key here is made up for the tests."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from heliolake.llm.frames import read_corpus
from heliolake.llm.pii import (
    SPANS_SCHEMA,
    bootstrap_tagger,
    find_personal_data,
    personal_data_spans,
    redact_personal_data,
    train_tagger,
)
from heliolake.llm.pii_examples import generate_synthetic_examples
from heliolake.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from heliolake.llm.skip_chain import Beliefs, Graph, Weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    sample_rows,
)
from tests.support import collect_sorted_rows, sample_folder

TEXT_FRAGMENTS = [*"a_@.+- (é1", "b.c", "@b.c", ".0255", "256", "1.2.3", "4242" * 2]


def reference_spans(text):
    def digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn(match):
        return sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(match)[::-1])
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(digits(m)) <= 19 and luhn(m) % 10 == 0,
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, check) in rules.items()
        for match in re.finditer(pattern, text)
        if check(match[0])
    ]


def extract_tagged_text(tagger, text):
    [spans] = tagger.tag([text], [pattern_spans(text)])
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(read_corpus(spark, sample_folder("sf0.01"), "documents"))


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_patterns_agree_with_plain_regular_expressions(pieces):
    assert pattern_spans("".join(pieces)) == reference_spans("".join(pieces))


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "a@", "+1 (", "0."])
def test_patterns_take_linear_time(piece):
    assert ("email", 0, 5) in pattern_spans("a@b.c " + piece * 300_000 + "@")


def test_beliefs_on_a_loop_are_close_to_the_exact_marginals():
    rng = np.random.default_rng(0)
    own, (chain, joint, skip) = (
        rng.normal(size=size).astype("f") for size in [(5, 3), (3, 3, 3)]
    )
    own[0, 0] -= 2
    graph = Graph(
        np.arange(5)[None], *[np.array(at, int) for at in ([], [3], [0, 4], [0, 0])]
    )
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        edges = (
            chain[labels[:3], labels[1:4]].sum()
            + joint[*labels[3:]]
            + skip[*labels[::4]]
        )
        exact[labels, range(5)] += np.exp(own[range(5), labels].sum() + edges)
    found = Beliefs(graph, Weights(own, chain, joint, skip)).marginals()
    np.testing.assert_allclose(found, exact / exact.sum(axis=0), atol=0.02)


def test_one_telling_mention_labels_distant_ones_through_skip_edges(tagger):
    plain = f"and then Okafor was {random_text(0, 300)} " * 12
    telling = plain + "with Mrs. Okafor in the end"
    assert extract_tagged_text(tagger, plain) == []
    assert extract_tagged_text(tagger, telling) == [("person", "Okafor")] * 13
    unlinked = replace(tagger.weights, skip=np.zeros_like(tagger.weights.skip))
    assert len(extract_tagged_text(replace(tagger, weights=unlinked), telling)) <= 1
    assert tagger.tag([telling, plain], [[], []])[1] == []


def test_context_tells_personal_numbers_from_others(tagger):
    text = "call (555) 201-3344 about account 48213377 and order 55120034 of 2019, to 48213377 at"
    assert extract_tagged_text(
        tagger, f"{random_text(1, 9)} {text} 42 Birch Street {random_text(2, 9)}"
    ) == [
        ("account", "48213377"),
        ("account", "48213377"),
        ("address", "42 Birch Street"),
        ("contact", "(555) 201-3344"),
    ]


def test_held_out_mentions_are_found(tagger):
    unseen = [row["text"] for row in sample_rows("documents", "sf0.001")]
    examples = generate_synthetic_examples(unseen, 300, seed=9)
    settled = [pattern_spans(text) for text, _ in examples]
    spans = tagger.tag([text for text, _ in examples], settled)
    found = {
        (row, *span[1:]) for row in range(300) for span in [*settled[row], *spans[row]]
    }
    wanted = {(row, *span[1:]) for row, (_, own) in enumerate(examples) for span in own}
    assert len(found & wanted) > 0.85 * max(len(found), len(wanted))


def test_the_sample_keeps_its_pattern_spans_and_its_clean_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    found = personal_data_spans(spark, sample_folder("sf0.01"))
    false_alarms = 0
    for doc_id, *counts, digest, spans in collect_sorted_rows(found):
        base = reference_spans(text := texts.pop(doc_id))
        listed = ",".join(":".join(map(str, span)) for span in base)
        assert counts == [
            sum(span[0] == kind for span in base) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(
            listed.encode()
        ).hexdigest() and spans.startswith(listed)
        for secret in re.finditer("[0-9a-f]{40}", text):
            assert f"secret:{secret.start()}:{secret.end()}" in spans
        false_alarms += bool(spans) and not re.search("[0-9@]", text)
    assert not texts and false_alarms <= 3


def test_redaction_gives_equal_values_equal_tags(spark, tagger):
    text = "é😀 to Dr. Ruiz at a@b.org or c@d.org or a@b.org and 4242 4242 4242 4242 for Ruiz's sake"
    redacted = (
        "é😀 to Dr. [PERSON_1] at [EMAIL_1] or [EMAIL_2] or [EMAIL_1] and [CARD_1] for "
    )
    found = redact_personal_data(make_documents_df(spark, [text, None]), tagger)
    assert collect_sorted_rows(found) == [(0, redacted + "[PERSON_1]'s sake"), (1, "")]


def test_annotations_teach_a_kind_of_their_own(spark):
    def example(seed):
        word = random_text(seed, 2).replace(" ", "")
        return f"badge {word} {random_text(-seed, 20)}", [
            ("badge", 6, 6 + len(word)),
            (None, 0, 1),
            None,
        ]

    rows = [*map(example, range(1, 300)), (None, None), ("no spans", None)]
    learned = train_tagger(
        spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
    )
    assert extract_tagged_text(learned, f"badge zebra {random_text(0, 20)}") == [
        ("badge", "zebra")
    ]


def test_odd_texts_and_empty_tables(spark, tagger):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " a@b.c", ". .. ' 's"]
    docs = make_documents_df(spark, texts, [None] * len(texts)).withColumn(
        "tagged_spans", lit(1)
    )
    found = find_personal_data(docs, tagger).select(inline("pattern_spans"))
    assert collect_sorted_rows(found) == [("email", len(texts[-2]) - 5, len(texts[-2]))]
    nothing = docs.limit(0)
    assert (
        find_personal_data(nothing, bootstrap_tagger(nothing, examples=50)).count() == 0
    )
    untaught = train_tagger(
        spark.createDataFrame([], f"text string, spans {SPANS_SCHEMA}")
    )
    assert (
        extract_tagged_text(untaught, "Dr. Ruiz and Ruiz")
        == extract_tagged_text(tagger, "")
        == []
    )

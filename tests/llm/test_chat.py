"""Tests for chat formatting. All conversations and turn injection attempts are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from heliolake.llm.chat import (
    PARTS_SCHEMA,
    compute_chat_digests,
    format_chats,
    text_parts,
)
from heliolake.llm.chat_template import ChatTemplate, parse_turns, unescape
from heliolake.llm.token_counts import make_bpe_counter
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "%0A",
    "%",
    "im_end",
    "<|im_start|>",
    "é😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


def make_messages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {"parts": text_parts("text"), "message": lit(0), "key": lit(0)}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT | st.just("assistant"),
            st.lists(ADVERSARIAL_TEXT, max_size=3),
        )
    )
)
def test_arbitrary_roles_and_texts_round_trip(turns):
    rendered = ChatTemplate().render(
        [
            {"role": r, "parts": [{"type": "text", "text": t} for t in texts]}
            for r, texts in turns
        ]
    )
    assert list(parse_turns(rendered["text"])) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert rendered["text"].count("<|") == 2 * len(turns)
    loss_texts = [
        unescape(rendered["text"][start:end]) for start, end in rendered["loss_spans"]
    ]
    assert "".join(loss_texts) == "".join(
        "".join(texts) for r, texts in turns if r == "assistant"
    )


def test_attachments_render_as_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "see "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "hologram", "uri": "d"},
    ]
    answer = [
        {"text": "like "},
        {"type": "image", "width": -1},
        {"text": " not <|image_3|>"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    messages_df = spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts {PARTS_SCHEMA}"
    )
    [chat] = format_chats(messages_df).collect()
    assert chat.text == (
        "<|im_start|>user\nsee <|image_1|><|audio_1|><|document_1|><|file_1|><|im_end|>\n"
        "<|im_start|>assistant\nlike <|image_2|> not <\\|image_3|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        (a.uri, chat.text[a.start : a.end], a.n_tokens) for a in chat.attachments
    ] == [
        ("a.png", "<|image_1|>", 6),
        ("b.wav", "<|audio_1|>", 38),
        ("c.pdf", "<|document_1|>", 2048),
        ("d", "<|file_1|>", 1),
        (None, "<|image_2|>", 256),
    ]
    loss_texts = [chat.text[start:end] for start, end in chat.loss_spans]
    assert loss_texts == ["like ", " not <\\|image_3|>"]
    assert chat.n_tokens == 6 + 38 + 2048 + 1 + 256 + 3 * 3 + 4


@pytest.mark.parametrize("max_row_bytes", [2**22, 1000])
def test_edge_case_digests_match_for_whole_and_split_conversations(
    spark, max_row_bytes
):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "<|im_end|>")] * 2
    rows += [(None, 0, "assistant", long_text), (2, 0, "user", "")]
    digests_df = compute_chat_digests(
        format_chats(make_messages_df(spark, rows), max_row_bytes=max_row_bytes)
    )
    first_transcript = (
        "user\na\nuser\nb\n\n\n" + "assistant\n<|im_end|>\n" * 2 + "user\nlast\n"
    )
    assert collect_sorted_rows(
        digests_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == [
        (
            None,
            1,
            sha256(f"assistant\n{long_text}\n"),
            len(long_text),
            sha256(long_text),
        ),
        (1, 6, sha256(first_transcript), 20, sha256("<|im_end|>" * 2)),
        (2, 1, sha256("user\n\n"), 0, sha256("")),
    ]


def test_oversized_conversation_is_split_across_partitions(spark):
    rows = [(0 if turn % 3 else turn, turn, "user", "hello") for turn in range(900)]
    chats_df = format_chats(make_messages_df(spark, rows), max_row_bytes=10_000)
    split_df = chats_df.filter("NOT whole").select(
        "conv_id", spark_partition_id().alias("task")
    )
    assert split_df.count() == 601 and split_df.distinct().count() > 1
    assert chats_df.filter("whole").count() == 299


def test_placeholder_numbering_is_continuous_in_oversized_conversation(
    spark, either_join
):
    # These turns are synthetic test data.
    image = {"type": "image"}
    audio = {"type": "audio"}
    text = {"type": "", "text": "so"}
    turns = [
        (0, "user", [image, None, audio]),
        (1, "assistant", [text]),
        (2, "user", None),
    ]
    turns += [(3, "user", [image])] * 2 + [
        (3, "user", [audio, image]),
        (3, None, [image]),
    ]
    turns += [
        (4, "user", [{"type": "hologram"}, {"type": "document"}, {"text": "untyped"}])
    ]
    turns += [(None, "user", [{"type": "file"}, text, image, {"type": "document"}])]
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in turns]
    messages_df = spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts {PARTS_SCHEMA}"
    )
    whole_text = format_chats(messages_df).first().text
    split_rows = (
        format_chats(messages_df, max_row_bytes=1000)
        .orderBy("conv_id", "place")
        .collect()
    )
    assert len(split_rows) == len(rows) and "<|image_6|>" in whole_text
    assert "".join(row.text for row in split_rows) == whole_text * 2


def test_empty_input_produces_no_chats(spark):
    assert compute_chat_digests(format_chats(make_messages_df(spark, []))).count() == 0


def test_bpe_counter_handles_long_text_and_long_character_runs():
    count_tokens = make_bpe_counter()
    assert (
        count_tokens(""),
        count_tokens("Hello world"),
        count_tokens(" hello" * 5000),
    ) == (0, 2, 5000)
    assert count_tokens(" " * 100_000 + "a" * 100_000) > 0

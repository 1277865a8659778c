"""Apply a chat template to multimodal conversations for training, and audit the output."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from heliolake.llm.chat_template import (
    ATTACHMENT_KINDS,
    ChatTemplate,
    parse_turns,
    unescape,
)
from heliolake.llm.frames import read_corpus
from heliolake.llm.token_counts import make_bpe_counter
from heliolake.operators.joins import sort_merge_join, lookup_join
from heliolake.sources.scratch import materialize

# Schema of the ``parts`` column. All fields except ``type`` and ``text`` are optional.
PARTS_SCHEMA = """array<struct<type: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int>>"""

_RENDERED_SCHEMA = """text string, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<type: string, uri: string, start: long, end: long, n_tokens: long>>,
    n_tokens long"""
_DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long, n_attachments long"""
# Estimated size of a message or part, excluding its text.
_OVERHEAD_BYTES = 256


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a plain-text message."""
    content = make_valid_utf8(text).alias("text")
    return array(struct(lit("text").alias("type"), content))


def format_chats(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_row_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``parts`` as one row per conversation.

    Each row has the formatted ``text``, the ``loss_spans`` marking the text to train on, the
    ``attachments`` in placeholder order, and ``n_tokens`` with every placeholder expanded.
    Offsets are in code points and end-exclusive.

    A conversation larger than ``max_row_bytes`` is never aggregated. It is returned as one row per
    turn with ``whole`` set to false; concatenate the texts in ``place`` order to get the full text.

    Every message is a turn, including duplicates. Null turn numbers sort last, and ties are broken
    by role, then content. A null role, text or part is treated as empty, rows with a null
    ``conv_id`` form one conversation, and a part of unknown type is treated as a one-token
    ``file``. Other columns are ignored.
    """
    schema = StructType.fromDDL(_RENDERED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def render(conversations: pa.Array) -> pa.Array:
        chats = (turns.as_py() for turns in conversations)
        return pa.array(
            [template.render(chat, chat[0].get("earlier")) for chat in chats],
            arrow_type,
        )

    turns = messages.withColumn("role", make_valid_utf8("role")).selectExpr(
        "conv_id", "struct(turn IS NULL AS unnumbered, turn, role, parts) AS message"
    )
    size_sql = f"""aggregate(message.parts, 0L,
        (bytes, part) -> bytes + {_OVERHEAD_BYTES} + coalesce(octet_length(part.text), 0))"""
    total_bytes = F.sum(coalesce(expr(size_sql), lit(0)) + _OVERHEAD_BYTES)
    # Wrap the id in a struct to get a null-safe join key.
    keyed = turns.withColumn("key", struct("conv_id"))
    sizes = keyed.groupBy("key").agg(total_bytes.alias("bytes"))
    oversized = materialize(sizes.where(col("bytes") > max_row_bytes))

    def render_rows(
        df: DataFrame, sorted_messages: Column, is_whole: bool, sort_key: Column
    ) -> DataFrame:
        rendered = df.select(
            "conv_id",
            sort_key.alias("place"),
            render(sorted_messages).alias("rendered"),
        )
        return rendered.select(
            "conv_id", "rendered.*", lit(is_whole).alias("whole"), "place"
        )

    regular_turns = lookup_join(keyed, oversized, ["key"], "anti")
    grouped = regular_turns.groupBy("conv_id").agg(
        collect_list("message").alias("messages")
    )
    split_turns = _with_attachment_offsets(
        lookup_join(keyed, oversized, ["key"], "semi")
    )
    null_sort_key = lit(None).cast(split_turns.schema["message"].dataType)
    return render_rows(grouped, sort_array("messages"), True, null_sort_key).union(
        render_rows(split_turns, array("message"), False, col("message"))
    )


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Parse formatted chats and compute digests for verifying them against the input messages.

    Returns, per conversation, ``n_turns``, ``turns_sha256`` (over every role and text, each
    followed by a newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss
    spans), ``formatted_chars``, ``n_tokens`` and ``n_attachments``. Hashing is sequential, so the
    turns of an oversized conversation stream through a single task without all being held in memory.
    """
    schema = StructType([chats.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        groups = groupby(rows, itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id, **_compute_digest(group)} for conv_id, group in groups
        )
        while chunk := list(islice(digests, 1000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    split_turns = (
        chats.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
    )
    whole_digests, split_digests = (
        df.drop("place").mapInArrow(digest_partition, schema)
        for df in (chats.where("whole"), split_turns)
    )
    return whole_digests.union(split_digests)


def formatted_chats(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Format every plain-text conversation, with its loss spans and token count."""
    turns = read_corpus(spark, data_dir, "conversations").withColumn(
        "parts", text_parts("text")
    )
    return format_chats(turns, ChatTemplate(count_tokens=make_bpe_counter(ranks_file)))


def _with_attachment_offsets(turns: DataFrame) -> DataFrame:
    """Add ``earlier``, the preceding attachment counts by kind, to each message with attachments.

    The per-conversation running sum uses only counts, not message contents. Messages share a
    window partition only when they tie on turn and role, and the new field then acts as a
    tiebreaker even for identical messages.
    """
    kinds_sql = """transform(
        filter(message.parts, part -> part.type NOT IN ('', 'text')),
        part -> if(part.type IN ('image', 'audio', 'document'), part.type, 'file'))"""
    turns = turns.withColumn("kinds", expr(kinds_sql))
    has_attachments = coalesce(size("kinds") > 0, lit(False))
    counts = {
        kind: expr(f"size(filter(kinds, k -> k = '{kind}'))")
        for kind in ATTACHMENT_KINDS
    }
    sort_key = struct("message.unnumbered", "message.turn", "message.role")
    attachment_turns = turns.where(has_attachments).withColumns(
        {"step": sort_key, **counts}
    )

    def count_preceding(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sums = [
            (F.sum(kind).over(window) - col(kind)).alias(kind)
            for kind in ATTACHMENT_KINDS
        ]
        return struct(*sums)

    start_offsets = (
        attachment_turns.groupBy("key", "step")
        .agg(*[F.sum(kind).alias(kind) for kind in ATTACHMENT_KINDS])
        .select("key", "step", count_preceding(["key"], "step").alias("start"))
    )
    offset_cols = [
        expr(f"start.{kind} + tied.{kind}").alias(kind) for kind in ATTACHMENT_KINDS
    ]
    with_offsets = (
        sort_merge_join(attachment_turns, start_offsets, ["key", "step"])
        .withColumn("tied", count_preceding(["key", "step"], "message"))
        .select("conv_id", "message", struct(*offset_cols).alias("earlier"))
    )
    text_turns = turns.where(~has_attachments).select("conv_id", "message")
    return with_offsets.unionByName(text_turns, allowMissingColumns=True).select(
        "conv_id", col("message").withField("earlier", col("earlier")).alias("message")
    )


def _compute_digest(rows: Iterable[dict[str, Any]]) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter(loss_chars=0)
    for row in rows:
        for role, text in parse_turns(row["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in row["loss_spans"]:
            loss_text = unescape(row["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(row["text"])
        counts["n_tokens"] += row["n_tokens"]
        counts["n_attachments"] += len(row["attachments"])
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

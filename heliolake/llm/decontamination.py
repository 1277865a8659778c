"""Detect n-gram overlap between documents and benchmarks to keep test data out of training data.

Benchmark items are split into sliding word windows and compiled into Wu-Manber tables, which are
broadcast to the tasks that scan the documents. For a large benchmark, only the shift tables are
broadcast, and they are built on the executors. The windows stay in a DataFrame and are joined to
the candidate matches from the scan. Both strategies search the documents once.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    lit,
    sha2,
    size,
    struct,
    try_element_at,
    when,
)

from heliolake.llm.batches import as_bytes, map_texts, chunk_texts
from heliolake.llm.frames import pack_rows, read_corpus, unpack_rows
from heliolake.llm.ngrams import ngram_strings
from heliolake.llm.words import Words, sizes_to_offsets, expand_segments
from heliolake.llm.wu_manber import ShiftTable, WuManber
from heliolake.operators.joins import salted_join, lookup_join
from heliolake.sources.scratch import materialize, staged

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Maximum number of windows the shift tables are sized for. Does not affect results.
_SHIFT_TABLE_CAPACITY = 1_000_000
_WINDOWS_PER_BATCH = 2**16


@dataclass(frozen=True)
class OverlapRule:
    """Contamination thresholds and the size limit for broadcasting the entire benchmark."""

    window_words: int = 13
    min_hit_percent: int = 5
    block_bytes: int = 4 * 2**20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and the benchmark texts.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it falls within a match of any window. Adds ``n_words``, ``n_hit``,
    ``hit_spans`` (word index ranges, end exclusive), ``item_ids`` (distinct sorted strings) and
    ``contaminated`` (true if there are hits and they cover at least ``min_hit_percent`` of words).

    Null text is treated as empty in both inputs. Items with the same id count as one. Items with a
    null id produce hits but are omitted from ``item_ids``. An empty benchmark produces no hits.
    """
    result_columns = ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]
    return unpack_rows(_find_overlaps(docs, benchmark, rule), *result_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    return unpack_rows(_find_overlaps(docs, benchmark, rule).filter("NOT contaminated"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a hash of the matched item ids."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), as_bytes("text").alias("text")
    )
    items = items.filter(F.length("text") > 0)
    if (items.agg(F.sum(F.length("text"))).first()[0] or 0) <= rule.block_bytes:
        index = _ItemIndex(
            [(key, bytes(text)) for key, text in items.collect()], rule.window_words
        )
        schema = f"n_words long, hit_spans {_SPANS_SCHEMA}, item_ids array<string>"
        overlaps = pack_rows(
            docs, found=map_texts(index.search, schema, "text")
        ).select("row", "found.*")
    else:
        overlaps = _find_overlaps_by_join(docs, items, rule.window_words)
    n_hit = expr("aggregate(hit_spans, 0L, (n, span) -> n + span.end - span.start)")
    is_contaminated = expr(
        f"n_hit > 0 AND 100 * n_hit >= {rule.min_hit_percent} * n_words"
    )
    return overlaps.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def _find_overlaps_by_join(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item_ids, words in _tokenize_batches(batches):
            for length, starts in _window_starts(words, window_words):
                yield from _build_window_batches(item_ids, words, starts, length)

    item_windows = items.mapInArrow(
        extract_windows, "key string, start long, length long, window binary"
    )
    windows = materialize(
        item_windows.groupBy("length", "window").agg(collect_set("key").alias("items"))
    )
    shift_tables = _build_shift_tables(items, windows, window_words)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_hashes, words in _tokenize_batches(batches):
            symbols = words.hashes()
            for table in shift_tables:
                starts = table.stops(symbols)
                in_same_doc = (
                    words.owners[starts] == words.owners[starts + table.length - 1]
                )
                yield from _build_window_batches(
                    text_hashes, words, starts[in_same_doc], table.length
                )

    text_hash = sha2(as_bytes("text"), 256)
    texts = docs.select(text_hash.alias("key"), as_bytes("text").alias("text"))
    spans = collect_set(struct("start", expr("start + length").alias("end")))
    item_ids = array_distinct(flatten(collect_set("items")))
    with staged(texts.mapInArrow(find_candidates, item_windows.schema)) as candidates:
        hits = materialize(
            salted_join(candidates, windows.drop("length"), ["window"])
            .groupBy("key")
            .agg(
                array_sort(spans).alias("spans"), array_sort(item_ids).alias("item_ids")
            )
            .withColumn("spans", _merge_spans(col("spans")))
        )
    word_counts = map_texts(
        lambda chunk: {"n": Words(chunk, _SEPARATORS).counts}, "n long", "row.text"
    )
    return lookup_join(pack_rows(docs, key=text_hash), hits, ["key"], "left").select(
        "row",
        word_counts["n"].alias("n_words"),
        coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("hit_spans"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def _build_shift_tables(
    items: DataFrame, windows: DataFrame, window_words: int
) -> list[ShiftTable]:
    """Build one shift table per window length by merging partial tables from each partition."""
    counts = dict(windows.groupBy("length").count().collect())
    total = max(sum(counts.values()), _SHIFT_TABLE_CAPACITY)
    capacities = {
        length: count * _SHIFT_TABLE_CAPACITY // total
        for length, count in counts.items()
    }

    def create_empty_tables() -> dict[int, ShiftTable]:
        return {
            length: ShiftTable(length, capacity)
            for length, capacity in capacities.items()
        }

    def compute_shifts(rows: Iterable[Row]) -> list[tuple[int, np.ndarray]]:
        tables = create_empty_tables()
        for row in rows:
            words = Words([bytes(text).lower() for text in row.texts], _SEPARATORS)
            symbols = words.hashes()
            for length, starts in _window_starts(words, window_words):
                tables[length].add(symbols, starts)
        return [(length, table.shifts) for length, table in tables.items()]

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch({"texts": [texts]})
                for texts in chunk_texts(batch["text"])
            )

    partial_shifts = items.mapInArrow(
        chunk_batches, "texts array<binary>"
    ).rdd.mapPartitions(compute_shifts)
    merged_tables = create_empty_tables()
    for length, shifts in partial_shifts.reduceByKey(
        np.minimum, window_words
    ).collect():
        merged_tables[length].shifts = shifts
    return list(merged_tables.values())


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Words]]:
    """Tokenize texts in chunks, yielding each chunk's keys (the first column) and words."""
    for batch in batches:
        keys = batch.column(0)
        for texts in chunk_texts(batch["text"]):
            yield keys[: len(texts)], Words(
                [text.lower() for text in texts], _SEPARATORS
            )
            keys = keys[len(texts) :]


def _window_starts(words: Words, window_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct window length with the starting word indices of its windows."""
    lengths = np.minimum(words.counts, window_words)
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_indices, offsets = expand_segments(
            np.where(lengths == length, words.counts - length + 1, 0)
        )
        yield length, words.bounds[item_indices] + offsets


def _build_window_batches(
    keys: pa.Array, words: Words, starts: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the windows at ``starts``, with each one's text key and word offset."""
    tokens = words.as_arrow()
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_starts = starts[offset : offset + _WINDOWS_PER_BATCH]
        text_indices = words.owners[batch_starts]
        yield pa.record_batch(
            {
                "key": keys.take(text_indices),
                "start": batch_starts - words.bounds[text_indices],
                "length": np.full(len(batch_starts), length),
                "window": ngram_strings(tokens, batch_starts, length),
            }
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended_span = last.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        can_merge = span["start"] <= last["end"]
        return when(can_merge, merged).otherwise(array_append(acc, span))

    return aggregate(spans, array().cast(_SPANS_SCHEMA), merge_span)


class _WindowIndex:
    """Inverted index from distinct windows of one length to the items that contain them."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray) -> None:
        window_bytes = windows.view(f"V{windows.itemsize * windows.shape[1]}").ravel()
        _, first_indices, window_ids = np.unique(
            window_bytes, return_index=True, return_inverse=True
        )
        self.matcher = WuManber(windows[first_indices])
        self._items = item_indices[np.argsort(window_ids)].astype(np.int32)
        self._bounds = sizes_to_offsets(np.bincount(window_ids))

    def items_with(self, window_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain any of the given windows."""
        window_ids = np.unique(window_ids)
        segments, offsets = expand_segments(
            self._bounds[window_ids + 1] - self._bounds[window_ids]
        )
        return np.unique(self._items[self._bounds[window_ids][segments] + offsets])


class _ItemIndex:
    """In-memory search index over benchmark items.

    Each window length has its own tables so that short items do not reduce every shift distance.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], window_words: int
    ) -> None:
        self._item_ids = [item_id for item_id, _ in items]
        words = Words([text.lower() for _, text in items], _SEPARATORS)
        encoded = words.as_arrow().dictionary_encode()
        self._vocabulary = {
            word: i for i, word in enumerate(encoded.dictionary.to_pylist())
        }
        symbols = encoded.indices.to_numpy()
        self._windows = []
        for length, starts in _window_starts(words, window_words):
            windows = sliding_window_view(symbols, length)[starts]
            self._windows.append(
                _WindowIndex(np.ascontiguousarray(windows), words.owners[starts])
            )

    def search(self, texts: list[bytes]) -> dict[str, Sequence]:
        """Return the word count, hit spans and matched item ids for each text."""
        words = Words([text.lower() for text in texts], _SEPARATORS)
        # Insert an out-of-vocabulary sentinel after each text so matches cannot span two texts.
        symbols = np.insert(words.ids(self._vocabulary), words.bounds[1:], -1)
        text_offsets = sizes_to_offsets(words.counts + 1)
        hit_mask = np.zeros(len(symbols), bool)
        item_ids_by_text = defaultdict(set)
        for window_index in self._windows:
            starts, window_ids = window_index.matcher.search(symbols)
            hit_mask[starts[:, None] + np.arange(window_index.matcher.length)] = True
            text_indices = np.searchsorted(text_offsets, starts, "right") - 1
            for text_index in np.unique(text_indices):
                matched_items = window_index.items_with(
                    window_ids[text_indices == text_index]
                )
                item_ids_by_text[text_index].update(
                    self._item_ids[item] for item in matched_items
                )

        span_bounds = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2)
        list_offsets = np.searchsorted(span_bounds[:, 0], text_offsets)
        span_bounds -= np.repeat(text_offsets[:-1], np.diff(list_offsets))[:, None]
        spans = pa.StructArray.from_arrays(list(span_bounds.T), ["start", "end"])
        return {
            "n_words": words.counts,
            "hit_spans": pa.ListArray.from_arrays(list_offsets, spans),
            "item_ids": [
                sorted(item_ids_by_text[i] - {None}) for i in range(len(texts))
            ],
        }

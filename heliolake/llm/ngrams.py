"""Token id encoding and exact distributed n-gram counting.

Every frequent word has a unique id, and an n-gram is stored as the concatenated bytes of its token
ids. Hashes are used only for partitioning and filtering. Words are always compared by their bytes,
and n-grams by their token ids.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heliolake.llm.batches import chunk_texts
from heliolake.llm.packs import (
    serialize_runs,
    hash_to_bucket,
    argsort_by_bucket,
    choose_bucket_count,
    nonempty_buckets,
    deserialize_runs,
    join_packs,
    map_blocks,
    run_bounds,
    with_block_metadata,
)
from heliolake.llm.words import Words, sizes_to_offsets, hash_slices, mix64

# End-of-text token, also used as a text's initial context. No word is empty, so it cannot collide.
END_TOKEN = b""
# Infrequent and unseen words share id 0, which never appears in an n-gram.
TOKEN_ID_DTYPE = np.dtype("<u4")
_VOCAB_ENTRY_DTYPE = np.dtype([("id", TOKEN_ID_DTYPE), ("count", "<i8")])
_MAX_SIEVE_CELLS = 2**22
_CHUNK_TOKENS = 2**16
_SIZE_PREFIX_BYTES = 4


class TokenStream:
    """Concatenated token ``ids`` with per-text ``bounds``. Each text is wrapped in end tokens."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        self.ids, self.bounds = ids, bounds

    def hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of every window of ``length`` tokens, including invalid n-grams."""
        return hash_grams(self._windows(self.ids, length))

    def starts(self, length: int, mask: np.ndarray) -> np.ndarray:
        """Return the positions in ``mask`` that start a valid n-gram. N-grams never span texts."""
        can_extend = self.ids != 0
        can_extend[self.bounds[:-1]] = False
        mask = mask & (self.ids[: len(mask)] != 0 if length > 1 else can_extend)
        for shifted_mask in self._windows(can_extend, length).T[1:]:
            mask &= shifted_mask
        return np.flatnonzero(mask)

    def grams(self, starts: np.ndarray, length: int, width: int) -> np.ndarray:
        """Return a row of token ids for the n-gram at each start, zero-padded to ``width``."""
        grams = np.zeros((len(starts), width), TOKEN_ID_DTYPE)
        for offset in range(length):
            grams[:, offset] = self.ids[offset:].take(starts)
        return grams

    @staticmethod
    def _windows(values: np.ndarray, length: int) -> np.ndarray:
        if len(values) < length:
            return np.zeros((0, length), values.dtype)
        return np.lib.stride_tricks.sliding_window_view(values, length)


class DistinctNgrams:
    """Deduplicates rows of token ids into ``grams``, sorted by hash bucket."""

    def __init__(self, grams: np.ndarray) -> None:
        # Sorting is several times faster than argsort, so pack the row index into the low bits.
        index_mask = np.uint64(2 ** len(grams).bit_length() - 1)
        hashes = hash_grams(grams) & ~index_mask
        keys = np.sort(hashes | np.arange(len(grams), dtype=np.uint64))
        self._order = (keys & index_mask).view(np.int64)
        self._find_runs(grams, hashes)
        if (self._hashes[1:] == self._hashes[:-1]).any():
            self._order = np.lexsort([*grams.T, hashes])
            self._find_runs(grams, hashes)

    def buckets(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the non-empty buckets and their bounds within ``grams``."""
        return nonempty_buckets(hash_to_bucket(self._hashes, n_buckets))

    def numbers(self) -> np.ndarray:
        """Return each input row's index into the distinct n-grams."""
        inverse = np.empty(len(self._order), np.int32)
        inverse[self._order] = np.cumsum(self._is_first, dtype=np.int32) - 1
        return inverse

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct n-gram."""
        return np.diff(self._firsts, append=len(self._order))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per input row, grouped by n-gram."""
        return np.add.reduceat(values.take(self._order), self._firsts)

    def _find_runs(self, grams: np.ndarray, hashes: np.ndarray) -> None:
        sorted_grams = grams.take(self._order, 0)
        self._is_first = np.ones(len(grams), bool)
        self._is_first[1:] = rows_differ(sorted_grams[1:], sorted_grams[:-1])
        self._firsts = np.flatnonzero(self._is_first)
        self._hashes = hashes.take(self._order.take(self._firsts))
        self.grams = sorted_grams.take(self._firsts, 0)


class NgramBloomFilter:
    """A Bloom filter over a materialized table's ``gram`` values, each up to ``max_order`` tokens.

    It has no false negatives. Its size is capped, so the false positive rate grows with the table.
    """

    def __init__(self, table: DataFrame, max_order: int) -> None:
        n_grams = table.count()
        n_cells = min(n_grams // 4 + 1, _MAX_SIEVE_CELLS)
        cells_per_partition = (
            n_cells // choose_bucket_count(table.sparkSession, n_grams) + 1
        )

        def partition_hashes(block: pa.Table) -> pa.Table:
            hashes = hash_grams(ngram_ids(block["gram"], max_order))
            order, partition_ids, bounds = argsort_by_bucket(
                hash_to_bucket(hashes, n_cells) // cells_per_partition
            )
            return pa.table(
                {"part": partition_ids, "hashes": serialize_runs(hashes[order], bounds)}
            )

        def set_bits(partition: pa.Table) -> pa.Table:
            hashes = deserialize_runs(partition["hashes"], "u8")
            offset = partition["part"][0].as_py() * cells_per_partition
            cells = np.zeros(min(cells_per_partition, n_cells - offset), np.uint64)
            np.bitwise_or.at(
                cells, hash_to_bucket(hashes, n_cells) - offset, _bloom_masks(hashes)
            )
            return pa.table({"first": [offset], "cells": [cells.tobytes()]})

        grouped = map_blocks(
            table.select("gram"), partition_hashes, "part long, hashes binary"
        ).groupBy("part")
        self._cells = np.zeros(n_cells, np.uint64)
        for offset, cells in grouped.applyInArrow(
            set_bits, "first long, cells binary"
        ).collect():
            self._cells[offset : offset + cells_per_partition] = np.frombuffer(
                cells, np.uint64
            )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each hash, whether its n-gram may be in the table."""
        masks = _bloom_masks(hashes)
        return (
            self._cells.take(hash_to_bucket(hashes, len(self._cells))) & masks == masks
        )


def ngram_strings(tokens: pa.Array, starts: np.ndarray, length: int) -> pa.Array:
    """Return the n-gram at each start as space-separated words."""
    words = [tokens.take(starts + offset) for offset in range(length)]
    return pc.binary_join_element_wise(*words, pa.scalar(b" ", tokens.type)).cast(
        pa.binary()
    )


def ngram_ids(grams: pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize each n-gram into a row of token ids, zero-padded to ``width``."""
    ids = np.zeros((len(grams), width), TOKEN_ID_DTYPE)
    ids[
        np.arange(width) < np.diff(run_bounds(grams, TOKEN_ID_DTYPE.itemsize))[:, None]
    ] = deserialize_runs(grams, TOKEN_ID_DTYPE)
    return ids


def hash_grams(grams: np.ndarray) -> np.ndarray:
    """Hash each row of ids to 64 bits, ignoring trailing zeros. The high bits are best mixed."""
    multipliers = mix64(np.arange(1, grams.shape[1] + 1, dtype=np.uint64)) | 1
    hashes = grams[:, 0] * multipliers[0]
    for ids, multiplier in zip(grams.T[1:], multipliers[1:]):
        hashes += ids * multiplier
    return hashes


def rows_differ(grams: np.ndarray, other_grams: np.ndarray) -> np.ndarray:
    """Return whether each row of ``grams`` differs from the same row of ``other_grams``."""
    return np.logical_or.reduce(
        [ids != other_ids for ids, other_ids in zip(grams.T, other_grams.T)]
    )


def split_words(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Lowercase and tokenize the binary ``text`` column, and pack per-block word counts by bucket.

    A block's metadata holds its other columns and each token's index into the packed words.
    """

    def tokenize_block(block: pa.Table) -> pa.Table:
        word_arrays = [pa.array([END_TOKEN], pa.large_binary())]
        sizes = []
        for chunk in chunk_texts(block["text"].combine_chunks()):
            words = Words([text.lower() for text in chunk])
            word_arrays.append(words.as_arrow())
            sizes.append(words.counts)
        encoded = pa.concat_arrays(word_arrays).cast(pa.binary()).dictionary_encode()
        words = encoded.dictionary
        sizes = np.concatenate(sizes)
        codes = np.insert(
            encoded.indices.to_numpy()[1:], sizes_to_offsets(sizes)[1:], 0
        )
        bucket_by_word = _word_buckets(words, n_buckets)
        occurrences = {
            "bucket": bucket_by_word[codes],
            "gram": pa.DictionaryArray.from_arrays(codes, words),
        }
        packed_indices = np.empty(len(words), np.int32)
        packed_indices[argsort_by_bucket(bucket_by_word)[0]] = np.arange(len(words))
        token_indices = packed_indices[
            np.insert(codes, sizes_to_offsets(sizes + 1)[:-1], 0)
        ]
        tokens = serialize_runs(token_indices, sizes_to_offsets(sizes + 2))
        metadata = block.drop_columns("text").append_column("tokens", tokens)
        return with_block_metadata(
            pa.table(_count_by_bucket(pa.table(occurrences))), metadata
        )

    return map_blocks(
        rows, tokenize_block, "bucket long, grams binary, counts binary, note binary"
    )


def count_words(tokenized: DataFrame, n_buckets: int, threshold: int) -> DataFrame:
    """Build the vocabulary: each ``token``, its ``count``, and its id serialized as ``gram``.

    Only tokens with a count above ``threshold`` get a nonzero id. Fails if the ids overflow uint32
    (about four billion).
    """

    def merge_counts(bucket: pa.Table) -> pa.Table:
        encoded = (
            _split_lines(_decompress_values(bucket["grams"]))
            .flatten()
            .dictionary_encode()
        )
        partial_counts = np.frombuffer(
            b"".join(_decompress_values(bucket["counts"])), "<u4"
        ).astype(np.int64)
        counts = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(counts, encoded.indices.to_numpy(), partial_counts)
        ids = np.cumsum(counts > threshold) * n_buckets + bucket["bucket"][0].as_py()
        checked_ids = pa.array(ids * (counts > threshold)).cast(pa.uint32()).to_numpy()
        grams = serialize_runs(checked_ids, np.arange(len(ids) + 1))
        return pa.table({"token": encoded.dictionary, "count": counts, "gram": grams})

    partial_df = tokenized.filter("bucket IS NOT NULL").select(
        "bucket", "grams", "counts"
    )
    return partial_df.groupBy("bucket").applyInArrow(
        merge_counts, "token binary, count long, gram binary"
    )


def pack_vocabulary(vocabulary: DataFrame, n_buckets: int) -> DataFrame:
    """Pack the output of :func:`count_words` by bucket for :func:`map_encoded_texts`."""

    def pack_block(block: pa.Table) -> pa.Table:
        words = block["token"].combine_chunks()
        entries = np.empty(len(block), _VOCAB_ENTRY_DTYPE)
        entries["id"], entries["count"] = (
            deserialize_runs(block["gram"], TOKEN_ID_DTYPE),
            block["count"].to_numpy(),
        )
        order, bucket_ids, bounds = argsort_by_bucket(_word_buckets(words, n_buckets))
        grams = _compress_lines(words.take(order), bounds)
        values = serialize_runs(entries[order], bounds)
        return pa.table({"bucket": bucket_ids, "grams": grams, "entries": values})

    return map_blocks(
        vocabulary, pack_block, "bucket long, grams binary, entries binary"
    )


def map_encoded_texts(
    tokenized: DataFrame,
    vocabulary: DataFrame,
    func: Callable[[pa.Table, TokenStream, np.ndarray], pa.Table],
    fields: str,
) -> DataFrame:
    """Join the staged output of :func:`split_words` to a packed vocabulary and apply ``func``.

    Both sides must use the same number of buckets. For each chunk of texts, ``func`` receives the
    other columns, the token stream and each token's vocabulary count.
    """

    def lookup_entries(requests: pa.ChunkedArray, lookup_table: pa.Table) -> pa.Array:
        requested_words = _split_lines(_decompress_values(requests))
        vocab_words = _split_lines(_decompress_values(lookup_table["grams"])).flatten()
        entries = np.concatenate(
            [
                deserialize_runs(lookup_table["entries"], _VOCAB_ENTRY_DTYPE),
                np.zeros(1, _VOCAB_ENTRY_DTYPE),
            ]
        )
        indices = (
            pc.index_in(requested_words.flatten(), vocab_words)
            .fill_null(len(vocab_words))
            .to_numpy()
        )
        return serialize_runs(
            entries.take(indices), requested_words.offsets.to_numpy().astype(np.int64)
        )

    def encode_and_apply(metadata: pa.Table, responses: pa.ChunkedArray) -> pa.Table:
        entries = deserialize_runs(responses, _VOCAB_ENTRY_DTYPE)
        results = []
        ids = entries["id"].copy()
        counts = entries["count"].copy()
        for chunk in _chunk_by_tokens(metadata):
            indices = deserialize_runs(chunk["tokens"], "i4")
            bounds = run_bounds(chunk["tokens"], 4)
            tokens = TokenStream(ids.take(indices), bounds)
            results.append(
                func(chunk.drop_columns("tokens"), tokens, counts.take(indices))
            )
        return pa.concat_tables(results)

    return join_packs(tokenized, vocabulary, lookup_entries, encode_and_apply, fields)


def encode_texts(tokenized: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode each text as token ids in a ``tokens`` column, for :func:`count_ngrams`."""

    def serialize_ids(_: pa.Table, tokens: TokenStream, counts: np.ndarray) -> pa.Table:
        return pa.table({"tokens": serialize_runs(tokens.ids, tokens.bounds)})

    return map_encoded_texts(tokenized, vocabulary, serialize_ids, "tokens binary")


def count_ngrams(
    encoded_texts: DataFrame,
    length: int,
    lower_order_filter: NgramBloomFilter,
    threshold: float,
    n_tokens: int,
) -> DataFrame:
    """Return every ``gram`` of ``length`` tokens whose ``count`` exceeds ``threshold``.

    Its (n-1)-gram prefix and suffix must also exceed the threshold, so only candidates where both
    pass ``lower_order_filter`` are counted. Each block's partial counts are shuffled as one row per
    bucket, and the number of buckets scales with ``n_tokens``.
    """
    n_buckets = choose_bucket_count(encoded_texts.sparkSession, n_tokens)

    def extract_candidates(chunk: pa.Table) -> np.ndarray:
        tokens = TokenStream(
            deserialize_runs(chunk["tokens"], TOKEN_ID_DTYPE),
            run_bounds(chunk["tokens"], TOKEN_ID_DTYPE.itemsize),
        )
        maybe_frequent = lower_order_filter.passes(tokens.hashes(length - 1))
        return tokens.grams(
            tokens.starts(length, maybe_frequent[:-1] & maybe_frequent[1:]),
            length,
            length,
        )

    def count_block(block: pa.Table) -> pa.Table:
        distinct = DistinctNgrams(
            np.concatenate(
                [extract_candidates(chunk) for chunk in _chunk_by_tokens(block)]
            )
        )
        bucket_ids, bounds = distinct.buckets(n_buckets)
        grams = serialize_runs(distinct.grams, bounds)
        counts = serialize_runs(distinct.counts().astype("<u4"), bounds)
        return pa.table({"bucket": bucket_ids, "grams": grams, "counts": counts})

    def merge_counts(bucket: pa.Table) -> pa.Table:
        distinct = DistinctNgrams(
            deserialize_runs(bucket["grams"], TOKEN_ID_DTYPE).reshape(-1, length)
        )
        counts = distinct.totals(
            deserialize_runs(bucket["counts"], "<u4").astype(np.int64)
        )
        frequent = np.flatnonzero(counts > threshold)
        grams = serialize_runs(
            distinct.grams.take(frequent, 0), np.arange(len(frequent) + 1)
        )
        return pa.table({"gram": grams, "count": counts[frequent]})

    partial_df = map_blocks(
        encoded_texts, count_block, "bucket long, grams binary, counts binary"
    )
    return partial_df.groupBy("bucket").applyInArrow(
        merge_counts, "gram binary, count long"
    )


def _chunk_by_tokens(texts: pa.Table) -> list[pa.Table]:
    """Split a table into chunks of whole rows whose ``tokens`` roughly fit in the CPU cache."""
    chunk_ids = (
        run_bounds(texts["tokens"], TOKEN_ID_DTYPE.itemsize)[:-1] // _CHUNK_TOKENS
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return [texts[start:stop] for start, stop in pairwise(bounds)]


def _word_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    word_bytes = deserialize_runs(pa.chunked_array([words]), "u1")
    bounds = run_bounds(words, 1)
    return hash_to_bucket(
        hash_slices(word_bytes.tobytes() + bytes(8), bounds[:-1], bounds[1:]), n_buckets
    )


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (hashes >> 20 & 63) | np.uint64(1) << (hashes >> 26 & 63)


def _count_by_bucket(found: pa.Table) -> pa.RecordBatch:
    """Return one row per bucket with its distinct words, newline-delimited, and their counts.

    Both are compressed here, as Spark's default codec barely shrinks short, non-repeating strings.
    """
    encoded = found["gram"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bucket_by_word = np.zeros(len(encoded.dictionary), np.int64)
    bucket_by_word[codes] = found["bucket"].to_numpy()
    order, bucket_ids, bounds = argsort_by_bucket(bucket_by_word)
    grams = _compress_lines(encoded.dictionary.take(order), bounds)
    counts = np.bincount(codes)[order].astype("<u4")
    serialized_counts = (counts[start:end].tobytes() for start, end in pairwise(bounds))
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "grams": grams,
            "counts": _compress_values(serialized_counts),
        }
    )


def _split_lines(values: Sequence[bytes]) -> pa.ListArray:
    return pc.split_pattern(pa.array(values, pa.binary()), b"\n")


def _compress_lines(lines: pa.Array, bounds: np.ndarray) -> pa.Array:
    return _compress_values(
        pc.binary_join(pa.ListArray.from_arrays(bounds, lines), b"\n").to_pylist()
    )


def _compress_values(values: Iterable[bytes]) -> pa.Array:
    """Compress each value with zstd and prefix it with its uncompressed size."""
    codec = pa.Codec("zstd", 1)
    payloads = [
        len(raw).to_bytes(_SIZE_PREFIX_BYTES) + codec.compress(raw, asbytes=True)
        for raw in values
    ]
    return pa.array(payloads, pa.binary())


def _decompress_values(payloads: pa.ChunkedArray) -> list[bytes]:
    codec = pa.Codec("zstd")
    return [
        codec.decompress(
            payload[_SIZE_PREFIX_BYTES:],
            int.from_bytes(payload[:_SIZE_PREFIX_BYTES]),
            asbytes=True,
        )
        for payload in payloads.to_pylist()
    ]

"""Vectorized word tokenization of text batches, using NumPy offsets into a shared buffer."""

from collections.abc import Mapping, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Wide enough that an eight-byte read from anywhere in a text never reaches the next text.
_PADDING = b"\n" * 8
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts split into words on ``separators``, which must include the line feed.

    Word ``i`` is ``buffer[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t``
    starts at ``offsets[t]`` in the buffer and contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE) -> None:
        self.buffer = _PADDING.join([b"", *texts, b""])
        self._separators = separators
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.buffer.translate(word_byte_table), bool)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.offsets = sizes_to_offsets(
            [len(text) + len(_PADDING) for text in texts]
        ) + len(_PADDING)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def as_arrow(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        offsets = pa.py_buffer(sizes_to_offsets(self.ends - self.starts))
        data = pa.py_buffer(self.buffer.translate(None, self._separators))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def ids(self, vocabulary: Mapping[bytes, int]) -> np.ndarray:
        """Return each word's vocabulary ID, or -1 if it is out of vocabulary."""
        encoded = self.as_arrow().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.fromiter(
            map(vocabulary.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        return word_ids[encoded.indices.to_numpy()]

    def hashes(self, translated_buffer: bytes | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, read from the buffer or a byte-wise translation of it."""
        return hash_slices(translated_buffer or self.buffer, self.starts, self.ends)

    def shifted(self, values: np.ndarray, by: int, fill: int = 0) -> np.ndarray:
        """Return the value ``by`` positions after each word, or ``fill`` if that is outside its text."""
        result = np.roll(values, -by)
        text_idx, position = expand_segments(np.minimum(self.counts, abs(by)))
        result[
            (
                self.bounds[text_idx] + position
                if by < 0
                else self.bounds[text_idx + 1] - 1 - position
            )
        ] = fill
        return result

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return sum_segments(values, self.bounds)


def hash_slices(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each slice. The buffer must extend eight bytes past the last slice."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_slices = np.flatnonzero(lengths > 8)
    segment_idx, chunk_idx = expand_segments((lengths[long_slices] - 1) // 8)
    slice_idx = long_slices[segment_idx]
    byte_offsets = 8 * (chunk_idx + 1)
    mask = _LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - byte_offsets, 8)]
    chunk_hashes = mix64(uint64_view[starts[slice_idx] + byte_offsets] & mask)
    np.add.at(hashes, slice_idx, mix64(chunk_hashes + byte_offsets.astype(np.uint64)))
    return hashes


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment sizes into each element's segment index and position within that segment."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - sizes_to_offsets(sizes)[segment_idx],
    )


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum consecutive, possibly empty segments. The last must end at the end of ``values``."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

"""Tokenization, features and skip edges for the conditional random field (CRF) PII tagger."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd

from heliolake.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from heliolake.llm.skip_chain import Beliefs, Graph, Weights, fit_weights
from heliolake.llm.words import WHITE_SPACE, Words, mix64

# Honorifics in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Mx Miss Dr Prof Sir Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()

_TITLE_HASHES = Words([title.lower().encode() for title in TITLES]).hashes()
_SEPARATORS = WHITE_SPACE + b'!"#$%&()*,:;<=>?[\\]^`{|}~'
_SHAPES = bytes.maketrans(
    (ascii_uppercase + ascii_lowercase + digits).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"9" * 10 + b"a" * 128,
)
_CLASS_BITS = bytes(1 << b"Aa9@.-/".find(byte) % 8 for byte in _SHAPES[:128]) + bytes(
    128
)
_CODE_CLASSES = _CLASS_BITS[ord("9")] | _CLASS_BITS[ord("@")]
_LENGTH_BINS = (2, 3, 4, 5, 6, 9, 12, 16, 20, 32)
# Each feature template is a token attribute and an offset relative to the current token.
_FEATURE_TEMPLATES = (
    *[
        (attribute, 0)
        for attribute in ("sort", "word", "shape", "outline", "length", "gap")
    ],
    *[(attribute, -1) for attribute in ("cue", "outline", "gap")],
    *[(attribute, 1) for attribute in ("word", "outline")],
    *[(attribute, -2) for attribute in ("cue", "outline")],
    ("cue", -3),
)
_NON_ALPHANUMERIC = re.compile(rb"[^a-z0-9]+")
_MAILBOX_NAME = re.compile(rb"[a-z]+(?=[^@]*@)")
_TEXTS_PER_STEP = 32


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Label 0 is non-PII, and label ``i`` is ``kinds[i - 1]``."""

    kinds: tuple[str, ...]
    known_values: Mapping[str, pd.Index]
    weights: Weights
    # Minimum marginal probability required to tag a token as PII.
    min_probability: float = 0.7

    def tag(
        self, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Predict each text's PII spans outside its ``pattern_spans``, sorted by kind and start."""
        tokens = _Tokens(texts, pattern_spans)
        marginals = Beliefs(tokens.graph(self.known_values), self.weights).marginals()
        tagged = np.flatnonzero(
            (1 - marginals[0] >= self.min_probability) & ~tokens.is_settled
        )
        labels = np.zeros(marginals.shape[1], np.int64)
        labels[tagged] = marginals[:, tagged].argmax(axis=0)
        return [sorted(spans) for spans in tokens.spans(labels, self.kinds)]


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> Tagger:
    """Train a tagger on fully annotated examples, which must already be shuffled."""
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    token_batches = []
    for start in range(0, max(len(examples), 1), _TEXTS_PER_STEP):
        batch = examples[start : start + _TEXTS_PER_STEP]
        tokens = _Tokens(
            [text for text, _ in batch], [pattern_spans(text) for text, _ in batch]
        )
        token_batches.append(
            (tokens, tokens.labels([spans for _, spans in batch], kinds))
        )
    known_values = {}
    for attribute, _ in _FEATURE_TEMPLATES:
        # Values seen in only one batch are treated as unknown, to train out-of-vocabulary weights.
        seen = np.concatenate(
            [pd.unique(tokens.attributes[attribute]) for tokens, _ in token_batches]
        )
        values, counts = np.unique_counts(seen)
        known_values[attribute] = pd.Index(values[counts > 1])
    batches = [(tokens.graph(known_values), labels) for tokens, labels in token_batches]
    n_features = sum(
        len(known_values[attribute]) + 2 for attribute, _ in _FEATURE_TEMPLATES
    )
    return Tagger(kinds, known_values, fit_weights(batches, n_features, len(kinds) + 1))


class _SurfaceForms:
    """Orthographic features of each word and the separator that follows it."""

    def __init__(self, words: Words) -> None:
        data = np.frombuffer(words.buffer, np.uint8)
        lengths = words.ends - words.starts
        has_second_byte = np.append(words.starts[1:], len(data)) - words.ends > 1
        self._next = data[words.ends]
        second_byte = data[words.ends + 1] * has_second_byte
        self.gap = self._next + 256 * second_byte.astype(np.int32)
        self.ends_line = (self._next == ord("\n")) | (second_byte == ord("\n"))

        self.word = words.hashes(words.buffer.lower())
        self.classes, self.is_capital = _character_classes(words)
        self.is_title = np.zeros(len(words), bool)
        self.is_title[self.is_capital] = np.isin(
            self.word[self.is_capital], _TITLE_HASHES
        )
        self.has_digit_or_at = self.classes & _CODE_CLASSES > 0
        self.is_code = self.has_digit_or_at & (lengths > 4)
        equals_next = self.word == words.shifted(self.word, 1)
        self.stands_alone = equals_next | (self.is_code & (lengths > 6))
        self.stutters = equals_next & words.shifted(equals_next, -1)
        has_lowercase = self.classes & _CLASS_BITS[ord("a")] > 0
        self.is_name_part = (
            self.is_capital & has_lowercase & ~self.stutters & ~self.is_title
        )

    def is_followed_by(self, chars: bytes) -> np.ndarray:
        """Return a mask of the words immediately followed by any of ``chars``."""
        return np.logical_or.reduce([self._next == char for char in chars])


class _Tokens:
    """Tokens for a batch of texts: words with surrounding punctuation stripped."""

    def __init__(
        self, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> None:
        self._words = words = _trim_words(
            Words([text.encode() for text in texts], _SEPARATORS)
        )
        self._continuations = np.flatnonzero(
            np.frombuffer(words.buffer, np.uint8) >> 6 == 2
        )
        self.is_settled = self.labels(pattern_spans, PATTERN_KINDS) > 0
        form = _SurfaceForms(words)
        self._ends_value = (
            form.ends_line | form.is_followed_by(b".,;") | form.stands_alone
        )
        name_continues = form.is_name_part & words.shifted(form.is_name_part, 1)
        self._joints = np.flatnonzero(name_continues & (form.gap == ord(" ")))

        self._mentions = np.flatnonzero(form.is_code | form.is_name_part)
        mention_hashes = form.word[self._mentions]
        mention_hashes[form.is_code[self._mentions]] = self._code_hashes(
            np.flatnonzero(form.is_code)
        )
        group_keys = mix64(mention_hashes) + words.owners[self._mentions].astype(
            np.uint64
        )
        self._groups = pd.factorize(group_keys)[0]
        self.attributes = self._attributes(form)

    def graph(self, known_values: Mapping[str, pd.Index]) -> Graph:
        """Build the CRF graph from token feature ids and groups of matching mentions."""
        words = self._words
        # Id 0 is padding beyond the text boundary, and id 1 is an out-of-vocabulary value.
        ids = {
            name: known_values[name].get_indexer(v) + 2
            for name, v in self.attributes.items()
        }
        features = np.empty((len(_FEATURE_TEMPLATES), len(words)), np.int32)
        base_id = 0
        for row, (attribute, offset) in zip(features, _FEATURE_TEMPLATES):
            row[:] = base_id + words.shifted(ids[attribute], offset)
            base_id += len(known_values[attribute]) + 2
        text_boundaries = np.flatnonzero(np.diff(words.owners))
        return Graph(
            features, text_boundaries, self._joints, self._mentions, self._groups
        )

    def labels(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Return each token's label from the span it overlaps, or 0 if there is none."""
        words = self._words
        labels = np.zeros(len(words), np.int64)
        for text_id in np.flatnonzero([bool(text_spans) for text_spans in spans]):
            token_slice = slice(words.bounds[text_id], words.bounds[text_id + 1])
            starts, ends = (
                self._code_points(pos[token_slice], text_id)
                for pos in (words.starts, words.ends)
            )
            for kind, start, end in spans[text_id]:
                overlapping = slice(
                    ends.searchsorted(start, "right"), starts.searchsorted(end)
                )
                labels[token_slice][overlapping] = kinds.index(kind) + 1
        return labels

    def spans(self, labels: np.ndarray, kinds: Sequence[str]) -> list[list[Span]]:
        """Merge adjacent tokens with the same label into spans, splitting at value boundaries."""
        words = self._words
        span_continues = (labels == words.shifted(labels, 1)) & ~self._ends_value
        last_tokens = np.flatnonzero((labels > 0) & ~span_continues)
        first_tokens = np.flatnonzero((labels > 0) & ~words.shifted(span_continues, -1))
        text_ids = words.owners[first_tokens]
        # Include the "(" when a multi-token span starts with a bracketed token, e.g. an area code.
        data = np.frombuffer(words.buffer, np.uint8)
        byte_starts = words.starts[first_tokens]
        is_bracketed = (data[byte_starts - 1] == ord("(")) & (
            data[words.ends[first_tokens]] == ord(")")
        )
        starts = self._code_points(
            byte_starts - (is_bracketed & (first_tokens < last_tokens)), text_ids
        ).tolist()
        ends = self._code_points(words.ends[last_tokens], text_ids).tolist()
        spans_by_text = [[] for _ in words.counts]
        for text_id, label, start, end in zip(
            text_ids, labels[first_tokens], starts, ends
        ):
            spans_by_text[text_id].append((kinds[label - 1], start, end))
        return spans_by_text

    def _attributes(self, form: _SurfaceForms) -> dict[str, np.ndarray]:
        words = self._words
        # A word is a proper noun only if it appears capitalized mid-sentence somewhere in its text.
        ends_sentence = form.ends_line | (form.is_followed_by(b".!?") & ~form.is_title)
        is_mid_sentence_capital = form.is_capital & ~words.shifted(
            ends_sentence, -1, fill=True
        )
        mid_sentence_counts = np.bincount(
            self._groups, is_mid_sentence_capital[self._mentions]
        )
        is_proper = np.zeros(len(words), bool)
        is_proper[self._mentions] = mid_sentence_counts[self._groups] > 0
        bitmask = form.classes.astype(np.int32)
        for flag in (
            form.is_capital,
            is_proper,
            form.is_title,
            form.stutters,
            self.is_settled,
        ):
            bitmask = 2 * bitmask + flag
        length_bin = np.digitize(words.ends - words.starts, _LENGTH_BINS)
        return {
            # Coarse enough to always be in the vocabulary, so unusual tokens back off to non-PII.
            "sort": 2 * form.is_code + form.is_name_part,
            "word": form.word,
            "cue": mix64(form.word + form.gap.astype(np.uint64)),
            "shape": words.hashes(words.buffer.translate(_SHAPES)) * form.is_code,
            "outline": bitmask,
            "length": 16 * bitmask + form.has_digit_or_at * length_bin,
            "gap": form.gap,
        }

    def _code_points(
        self, positions: np.ndarray, text_ids: np.ndarray | int
    ) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within their texts."""
        text_starts = self._words.offsets[text_ids]
        count_continuations = self._continuations.searchsorted
        return (
            positions
            - text_starts
            - (count_continuations(positions) - count_continuations(text_starts))
        )

    def _code_hashes(self, token_indices: np.ndarray) -> np.ndarray:
        """Hash identifier-like tokens, ignoring case and punctuation.

        An email is hashed by its leading word, so it matches other mentions of that word.
        """
        normalized = []
        for start, end in zip(
            self._words.starts[token_indices], self._words.ends[token_indices]
        ):
            token = self._words.buffer[start:end].lower()
            name_match = _MAILBOX_NAME.match(token) if b"@" in token else None
            normalized.append(
                name_match[0]
                if name_match
                else _NON_ALPHANUMERIC.sub(b"", token) or token
            )
        return Words(normalized).hashes()


def _trim_words(words: Words) -> Words:
    """Strip trailing periods, surrounding apostrophes and possessive ``'s`` from words in place."""
    data = np.frombuffer(words.buffer, np.uint8)
    for _ in range(2):
        last_byte = data[words.ends - 1]
        words.ends -= ((last_byte == ord(".")) | (last_byte == ord("'"))) & (
            words.ends - words.starts > 1
        )
    words.starts += (data[words.starts] == ord("'")) & (words.ends - words.starts > 1)
    is_possessive = (data[words.ends - 2] == ord("'")) & (
        data[words.ends - 1] == ord("s")
    )
    words.ends -= 2 * (is_possessive & (words.ends - words.starts > 2))
    return words


def _character_classes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's character class bitmask and whether the word is capitalized."""
    data = np.frombuffer(words.buffer, np.uint8)
    bits = np.frombuffer(words.buffer.translate(_CLASS_BITS), np.uint8)
    classes = np.bitwise_or.reduceat(
        bits, np.column_stack([words.starts, words.ends]).ravel()
    )[::2]
    # In UTF-8, the Latin-1 uppercase letters range from C3 80 to C3 9E.
    is_accented_capital = (data[words.starts] == 0xC3) & (
        data[words.starts + 1] <= 0x9E
    )
    classes[is_accented_capital] |= _CLASS_BITS[ord("A")]
    return classes, (bits[words.starts] == _CLASS_BITS[ord("A")]) | is_accented_capital

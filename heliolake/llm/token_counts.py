"""Token counting with a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Callable
from pathlib import Path

import tiktoken

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Merging is quadratic in the length of an unbroken run, so the text is chunked. Splitting before a
# word's leading space does not change the tokens.
_STRETCH = re.compile(r".{1,4096}(?= \S|\Z)|.{1,4096}", re.DOTALL)


def make_bpe_counter(ranks_file: str | None = None) -> Callable[[str], int]:
    """Return a token-counting function whose closure ships the vocabulary to the executors.

    ``ranks_file`` is in tiktoken format and defaults to ``byte_bpe_50k.tiktoken`` in
    ``TOKENIZER_DIR``. Runs of over 4,096 characters without a word boundary are counted in chunks
    of that length.
    """
    path = Path(
        ranks_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        path.stem, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(chunk)) for chunk in _STRETCH.findall(text)
    )

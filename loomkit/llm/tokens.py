"""Public tokenizer files, loaded once per Python worker."""

from __future__ import annotations

import base64
from pathlib import Path

import tiktoken

#: How byte-level BPE cuts a text into pieces before merging: contractions,
#: letters, digits, other characters, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_loaded: dict[str, tiktoken.Encoding] = {}


def rank_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file (a base64 token and its id on each line), without special tokens."""
    if path not in _loaded:
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        _loaded[path] = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _loaded[path]

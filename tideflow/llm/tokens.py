"""Byte-level BPE token ids, with a cache of the words a task has seen.

Pre-tokens of this tokenizer family never cross a space that follows a non-space
character, so a text splits there into words (with their leading space) that encode
alone. Natural text repeats its words, so most of them come from the cache. Texts with
special tokens or very long white space go to the vocabulary's full tokenizer, which is slower.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Words kept by one task; each takes about 250 bytes.
CACHE_WORDS = 400_000
# The fast encoder's pattern fails on hundreds of thousands of white-space characters in a row.
LONG_SPACE = 10_000
# How the byte_bpe_50k vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    """The rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _NotAlone(KeyError):
    """A word that ends in white space, after which the next word does not encode alone."""


class TokenCoder(dict):
    """Encodes texts by the rank file at ``path`` and the tokenizer beside it; as a dict, maps words to packed ids."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._full = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
        special = [re.escape(token.content) for token in self._full.get_added_tokens_decoder().values()]
        self._unusual = re.compile("|".join([*special, rf"\s{{{LONG_SPACE}}}"]))

    def whole(self, text: str) -> bytes:
        if self._unusual.search(text):
            ids = self._full.encode(text, add_special_tokens=False).ids
        else:
            ids = self._encode(text)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _NotAlone
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self[word] = self.whole(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers; a special token in the text has its own id."""
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            return self.whole(text)
        try:
            return b"".join([self.whole(first), *map(self.__getitem__, words)])
        except _NotAlone:
            return self.whole(text)

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4


@lru_cache(1)
def coder(path: str) -> TokenCoder:
    """One coder per worker process."""
    return TokenCoder(path)

"""Token ids for operators that need many of them and don't care how they are found."""

from __future__ import annotations

import re
from functools import cache

import tiktoken

from shoplens.llm.bpe import SPLIT, Codec

#: Longer white space overflows the stack of tiktoken's pattern search.
_LONG_GAP = re.compile(r"\s{10000}")


class Encoder:
    """Encode with the vocabulary file of a ``Codec``, giving the same ids in a fraction of the time."""

    def __init__(self, path: str, special: bool = True):
        self.codec = Codec.of(path, special)
        made = self.codec.made
        if any(a >= b for a, b in zip(made, made[1:])):
            raise ValueError(f"the tokens of {path} are not numbered in the order of their merges")
        added = {t: int.from_bytes(i, "little") for t, i in self.codec.added.items()}
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT.pattern, mergeable_ranks=self.codec.ids, special_tokens=added)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if _LONG_GAP.search(text):
            return self.codec.encode(text)
        return self.fast.encode_to_numpy(text, allowed_special="all").astype("<i4").tobytes()


@cache
def encoder(path: str, special: bool = True) -> Encoder:
    """The encoder of a file, made once in each worker."""
    return Encoder(path, special)

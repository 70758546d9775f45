"""Token ids of whole texts from a byte-level BPE definition (``tokenizer.json``)."""

from __future__ import annotations

import json
import os
from itertools import count

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class TextTokenizer:
    """Encodes texts as little-endian unsigned 32-bit ids, the same ids as ``tokenizers`` gives.

    ``tiktoken`` merges the same byte pairs several times faster; texts that
    spell out a special token go to ``tokenizers`` itself.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        byte_of = {chr(b): b for b in plain}
        byte_of |= dict(zip(map(chr, count(256)), (b for b in range(256) if b not in set(plain)), strict=False))
        self.special = [t["content"] for t in model["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in self.special}
        self.plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(definition)

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.plain.encode_to_numpy(text).astype("<u4", copy=False).tobytes()


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, behind a first one that takes the rest."""
    first = length % capacity or capacity
    return [(0, min(first, length)), *((s, capacity) for s in range(first, length, capacity))]

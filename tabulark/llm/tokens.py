"""Token ids of whole texts for byte-level BPE vocabularies."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies split text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Splitting needs stack space for every character of a run of white space.
LONGEST_SPACE = 10_000
_SPACE = re.compile(r"\s+")


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the other
    bytes, in order, as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Encodes texts with the vocabulary of a tokenizer file's JSON content.

    Texts that spell out a special token or hold very long runs of white space
    go through the tokenizer itself; for all others the same merges run several
    times faster from byte ranks.
    """

    def __init__(self, tokenizer_json: str):
        self._whole = Tokenizer.from_str(tokenizer_json)
        described = json.loads(tokenizer_json)
        self._special = [t["content"] for t in described.get("added_tokens", [])]
        byte = _byte_of_symbol()
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in described["model"]["vocab"].items() if token not in self._special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN,
                                           mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit integers."""
        if any(s in text for s in self._special) or (len(text) > LONGEST_SPACE and any(
                m.end() - m.start() > LONGEST_SPACE for m in _SPACE.finditer(text))):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self._encoding.encode_ordinary(text), np.uint32)

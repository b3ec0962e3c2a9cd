"""Words of a text as numbers, for operators that work on arrays in tasks."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
STEM = 4


def word_codes(text: str | None) -> np.ndarray:
    """64-bit codes of all lower-case words of ``text`` in order; none for a null text."""
    found = WORD.findall((text or "").lower())
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


class StemmedCodes(dict):
    """Word codes whose upper half is the same for words that begin with the
    same letters. They depend on the word alone, so all tasks agree; the
    dictionary only saves hashing frequent words again."""

    def __init__(self, keep: int = 500_000):
        super().__init__()
        self.keep = keep

    def __missing__(self, word: str) -> int:
        if len(self) >= self.keep:
            self.clear()
        code = self[word] = xxhash.xxh32_intdigest(word[:STEM]) << 32 | xxhash.xxh32_intdigest(word)
        return code

    def of(self, text: str | None) -> np.ndarray:
        """Codes of all words of ``text`` in order; none for a null text."""
        found = WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))

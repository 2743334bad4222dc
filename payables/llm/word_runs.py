"""Hashes of words and of runs of words, and places of words in a text."""

from __future__ import annotations

import numpy as np
import xxhash

#: An odd multiplier for hashes of word sequences.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a place that number the word; those above are a checksum of the text, which keeps texts with one id apart.
WORD_BITS = 32


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, run_words: int) -> np.ndarray:
    """A hash of each ``run_words`` consecutive word hashes, in order."""
    count = max(0, len(words) - run_words + 1)
    total = np.zeros(count, np.uint64)
    for i in range(run_words):
        total = total * MIX + words[i : i + count]
    total ^= total >> np.uint64(29)
    total *= MIX
    return total ^ (total >> np.uint64(32))


def first_place(text: str) -> int:
    """The place of the text's first word."""
    return (xxhash.xxh32_intdigest(text.encode()) >> 2) << WORD_BITS

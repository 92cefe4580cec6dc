"""Vectorised word tokenisation and hashing that avoids allocating a Python string per word."""

import functools
import sys
import unicodedata

import numpy as np
import pyarrow as pa

WHITE_SPACE = " \t\n\x0b\x0c\r"

# SplitMix64 finaliser multipliers and the 64-bit golden ratio constant.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Unicode assigns no letters or digits beyond its first four planes.
_MAX_LETTER_CODE_POINT = 0x3FFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return an order-sensitive hash of each (left, right) pair."""
    return mix64(
        left.astype(np.uint64, copy=False) * _GOLDEN_RATIO_64
        + np.asarray(right).astype(np.uint64, copy=False)
    )


@functools.cache
def non_space_alphabet() -> np.ndarray:
    """Return a code point lookup table that splits words on ASCII whitespace and lowercases A-Z."""
    codes = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[[ord(character) for character in WHITE_SPACE]] = 0
    return codes


@functools.cache
def letter_alphabet() -> np.ndarray:
    """Return a code point lookup table that treats runs of Unicode letters, marks and digits as lowercased words."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    codes[: _MAX_LETTER_CODE_POINT + 1] = [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(_MAX_LETTER_CODE_POINT + 1))
    ]
    return codes


class Words:
    """A tokenised batch of texts, stored as parallel arrays in word order.

    ``alphabet`` maps each code point to the value used for hashing, or to 0 for a delimiter. ``starts`` and ``ends``
    are offsets into ``characters``, which holds the code points of all texts with a newline before and after each.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray):
        strings = texts.to_pylist()
        self.text_count = len(strings)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in strings)])
        self.characters = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        codes = alphabet.take(self.characters)
        is_word_char = codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(self.text_count), self.counts)
        # A word's hash is the sum of its (position, character) hashes, so cumulative sums give the hash of any prefix.
        word_starts = np.repeat(
            np.append(0, self.starts),
            np.diff(self.starts, prepend=0, append=len(codes)),
        )
        self._sums = combine_hashes(
            (np.arange(len(codes)) - word_starts).view(np.uint64), codes
        ).cumsum()

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return self._sums[ends - 1] - self._sums[self.starts - 1]

    @functools.cached_property
    def follows(self) -> np.ndarray:
        """Boolean mask of the words preceded by another word in the same text."""
        return np.diff(self.owners, prepend=-1) == 0

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.owners, values, self.text_count).astype(np.float64)

"""Heuristic labelling functions that vote on whether a text is prose. They overlap by design and may be noisy."""

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from eventclass.llm.common.words import (
    Words,
    combine_hashes,
    letter_alphabet,
    non_space_alphabet,
)
from eventclass.llm.filtering.label_model import ABSTAIN, BAD, GOOD

SYMBOL, LETTER, CAPITAL, DIGIT, FULL_STOP, PUNCTUATION = range(6)


@functools.cache
def _build_character_classes() -> np.ndarray:
    char_classes = np.where(letter_alphabet() > 0, LETTER, SYMBOL).astype(np.uint8)
    char_classes[
        [code for code in np.flatnonzero(char_classes).tolist() if chr(code).isupper()]
    ] = CAPITAL
    for char_class, characters in (
        (DIGIT, "0123456789"),
        (FULL_STOP, ".!?…。"),
        (PUNCTUATION, ",;:'\"()-–—‘’“”„«»¿¡"),
    ):
        char_classes[[ord(character) for character in characters]] = char_class
    return char_classes


class Tokens(Words):
    """Whitespace-delimited tokens, with the class of each token's first and last character."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts, non_space_alphabet())
        self.ids = self.hashes()
        self.lengths = self.ends - self.starts
        positions = self.starts, self.starts + 1, self.ends - 1
        self.first, second, self.last = (
            _build_character_classes()[self.characters[indices]]
            for indices in positions
        )
        self.repeats = self.follows & (self.ids == np.roll(self.ids, 1))
        self.shouts = (self.first == CAPITAL) & (second == CAPITAL)
        self.has_symbol = (self.first == SYMBOL) | (self.last == SYMBOL)
        self.is_plain = ~(
            self.repeats | self.shouts | self.has_symbol | (self.first == DIGIT)
        )

    def is_new(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask marking the first occurrence of each distinct hash within each text."""
        is_first = np.zeros(len(self), bool)
        is_first[
            np.unique(combine_hashes(hashes, self.owners), return_index=True)[1]
        ] = True
        return is_first

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, filling with zero at the start of each text."""
        return np.roll(values, 1) * self.follows


@dataclass(frozen=True)
class Heuristic:
    """A labelling function based on the fraction of a text's tokens that pass ``test``.

    Votes good or bad when the fraction reaches the corresponding threshold, and abstains in between.
    """

    name: str
    test: Callable[[Tokens], np.ndarray]
    bad: float
    good: float

    def vote(self, tokens: Tokens) -> np.ndarray:
        """Return one vote per text. Texts without tokens are labelled bad."""
        fractions = tokens.totals(self.test(tokens)) / np.maximum(tokens.counts, 1)
        scores = np.where(
            tokens.counts > 0, (fractions - self.bad) / (self.good - self.bad), 0
        )
        return np.select([scores <= 0, scores >= 1], [BAD, GOOD], ABSTAIN)


def _is_new_bigram(tokens: Tokens) -> np.ndarray:
    return tokens.is_new(combine_hashes(tokens.previous(tokens.ids), tokens.ids))


HEURISTICS = (
    Heuristic("plain words", lambda tokens: tokens.is_plain, bad=0.65, good=0.85),
    Heuristic(
        "running text",
        lambda tokens: tokens.is_plain & tokens.previous(tokens.is_plain),
        bad=0.5,
        good=0.75,
    ),
    Heuristic(
        "function words",
        lambda tokens: tokens.is_plain & (tokens.lengths <= 4),
        bad=0.1,
        good=0.25,
    ),
    Heuristic("symbols", lambda tokens: tokens.has_symbol, bad=0.2, good=0.02),
    Heuristic("shouting", lambda tokens: tokens.shouts, bad=0.4, good=0.05),
    Heuristic("stutter", lambda tokens: tokens.repeats, bad=0.25, good=0.05),
    Heuristic("fresh phrases", _is_new_bigram, bad=0.5, good=0.85),
    Heuristic(
        "sentences",
        lambda tokens: tokens.is_plain & (tokens.last == FULL_STOP),
        bad=0.015,
        good=0.05,
    ),
)

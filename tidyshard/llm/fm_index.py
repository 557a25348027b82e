"""An FM-index over numbered words: finds all places of phrases in a text.

The text's suffixes are sorted; the word before each suffix, in that order, is
kept in a wavelet tree that counts words in any prefix.  A phrase is searched
from its last word to its first, each step narrowing a range of suffixes by two
such counts.  Text positions are kept for some suffixes only; others are reached
from those by stepping back through the text.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order.

    Suffixes are ranked by their first three words, then by twice as many in each
    round; only those that still tie are sorted again.  The last word must occur
    once, and ties end where a word occurs once."""
    n, size = len(text), int(text.max()) + 1
    padded = np.append(text.astype(np.int64), [0, 0])
    key = (padded[:-2] * size + padded[1:-1]) * size + padded[2:]
    order = np.argsort(key)
    rank, slots, seen = np.empty(n, np.int64), np.arange(n), 3
    places, key = order, key[order]
    while len(slots):
        new = np.append(True, key[1:] != key[:-1])
        rank[places] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~(new & np.append(new[1:], True))]
        places = order[slots]
        if len(slots):
            key = rank[places] * n + rank[places + seen]
            again = np.argsort(key)
            places, key = places[again], key[again]
            order[slots] = places
            seen *= 2
    return order


class Bits:
    """A bit vector that counts set bits before any place."""

    def __init__(self, bits: np.ndarray):
        self.words = np.frombuffer(np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").tobytes(), np.uint64)
        self.before = np.cumsum(np.append(0, np.bitwise_count(self.words)), dtype=np.int64)

    def count(self, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & low)

    def at(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletTree:
    """Counts of any code in any prefix of a sequence, one bit of the codes a level."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(bits)):
            ones = (codes >> shift & 1).astype(bool)
            zeros = codes[~ones]
            self.levels.append((shift, Bits(ones), len(zeros)))
            codes = np.concatenate([zeros, codes[ones]])
        self.starts = self._down(np.arange(1 << bits), np.zeros(1 << bits, np.int64))

    def _down(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, level, zeros in self.levels:
            ones = level.count(at)
            at = np.where(codes >> shift & 1, zeros + ones, at - ones)
        return at

    def count(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._down(codes, at) - self.starts[codes]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes at some places and how often each occurs before its place."""
        codes = np.zeros(len(at), np.int64)
        for shift, level, zeros in self.levels:
            bit, ones = level.at(at), level.count(at)
            codes |= bit.astype(np.int64) << shift
            at = np.where(bit, zeros + ones, at - ones)
        return codes, at - self.starts[codes]


class FMIndex:
    """Index of a text for phrases over the words ``searched`` (ascending)."""

    def __init__(self, text: np.ndarray, searched: np.ndarray):
        order = suffix_order(text)
        code_of = np.zeros(int(text.max()) + 1, np.int64)  # 0: a word that no phrase has
        code_of[searched] = np.arange(1, len(searched) + 1)
        before = code_of[text[order - 1]]
        self.tree = WaveletTree(before, int(len(searched)).bit_length())
        counts = np.bincount(text)
        self.first = np.append(0, (np.cumsum(counts) - counts)[searched])
        sampled = (before == 0) | (order % SAMPLE_EVERY == 0)  # one cannot step back over code 0
        self.sampled, self.positions, self.n = Bits(sampled), order[sampled], len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase, whose codes fill a row from its left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for step in range(1, phrases.shape[1] + 1):
            going = np.flatnonzero((lengths >= step) & (low < high))
            codes = phrases[going, lengths[going] - step]
            low[going] = self.first[codes] + self.tree.count(codes, low[going])
            high[going] = self.first[codes] + self.tree.count(codes, high[going])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, given by their places in sorted order."""
        found, steps, open_ = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self.sampled.at(rows)
            found[open_[known]] = self.positions[self.sampled.count(rows[known])] + steps
            open_, rows = open_[~known], rows[~known]
            codes, before = self.tree.read(rows)
            rows, steps = self.first[codes] + before, steps + 1
        return found

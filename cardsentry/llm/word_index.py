"""A compressed index of word sequences: the Burrows-Wheeler transform in a wavelet matrix.

Suffixes are sorted by their first ``depth`` words, which is all that patterns of
up to that length need. Backward search adds a word in front of a pattern; to
slide a window of ``depth`` words to the left, the interval of the pattern
without its last word is looked up first. That gives, for each window of a
streamed text, how often its words occur in the indexed texts.
"""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A bit array that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little").view(np.uint64)
        self.words = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1].astype(np.int32)

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = self.words[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Symbols by bit, from the highest; ``rank`` counts a symbol before a place."""

    def __init__(self, symbols: np.ndarray, count: int):
        self.levels, self.zeros = [], []
        self.bits = max(1, int(count - 1).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append(BitRanks(ones))
            self.zeros.append(int(len(symbols) - ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.start = self._walk(np.arange(count), np.zeros(count, np.int64))

    def _walk(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for depth, (level, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            ones = level.ones(place)
            place = np.where((symbol >> (self.bits - 1 - depth)) & 1 == 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._walk(symbol, place) - self.start[symbol]


class WordIndex:
    """Index of texts given as word numbers from 1; ``weights`` says how many times each text counts."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, weights: np.ndarray, depth: int):
        self.depth = depth
        lengths = np.diff(bounds)
        text = np.zeros(len(words) + len(lengths), np.int64)  # a 0 ends each text
        text[np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)] = words
        rank, width = text, 1

        def pair(rank: np.ndarray, step: int) -> np.ndarray:
            later = np.zeros_like(rank)
            later[: len(rank) - step] = rank[step:]
            return rank * (rank.max() + 1) + later

        while width * 2 <= depth:
            rank, width = np.unique(pair(rank, width), return_inverse=True)[1], width * 2
        full = pair(rank, depth - width) if depth > width else rank
        order = np.argsort(full, kind="stable")
        shorter = (pair(rank, depth - 1 - width) if depth - 1 > width else rank)[order]
        edges = np.flatnonzero(np.concatenate([[True], shorter[1:] != shorter[:-1], [True]]))
        group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        self.shorter_start, self.shorter_end = edges[:-1][group], edges[1:][group]
        count = int(text.max()) + 1
        self.first = np.searchsorted(text[order], np.arange(count + 1))
        self.matrix = WaveletMatrix(text[order - 1], count)
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        self.weight = np.concatenate([[0], np.cumsum(weights[owner][order])])

    def _before(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more word in front."""
        both = self.matrix.rank(np.concatenate([word, word]), np.concatenate([low, high]))
        return self.first[word] + both[: len(word)], self.first[word] + both[len(word) :]

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How often the window of ``depth`` words from each place occurs; 0 where a text has no such window.

        All texts are read at once, each from its end.
        """
        found = np.zeros(len(words), np.int64)
        lengths = np.diff(bounds)
        lanes = np.argsort(-lengths, kind="stable")
        lanes = lanes[lengths[lanes] >= self.depth]
        place = bounds[lanes + 1] - 1
        low, high = self.first[words[place]], self.first[words[place] + 1]
        for step in range(2, int(lengths.max(initial=0)) + 1):
            if step > self.depth:
                lanes = lanes[: np.searchsorted(-lengths[lanes], -step, "right")]
                low, high = low[: len(lanes)], high[: len(lanes)]
                some = np.minimum(low, len(self.shorter_start) - 1)
                empty = low >= high
                low, high = self.shorter_start[some], np.where(empty, self.shorter_start[some], self.shorter_end[some])
            place = bounds[lanes + 1] - step
            low, high = self._before(words[place], low, high)
            if step >= self.depth:
                found[place] = self.weight[high] - self.weight[low]
        return found

"""A compressed full-text index of short word sequences, searched backwards."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts of any symbol in any prefix of a sequence, from one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.levels = []
        for bit in range(max(1, int(most).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.frombuffer(np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).tobytes(), "<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]))
            self.levels.append((bit, words, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """How often each ``symbol`` occurs before each of its ``ends``."""
        places = np.stack((np.zeros_like(ends[0]), *ends))
        for bit, words, before, zeros in self.levels:
            at = places >> 6
            ones = before[at] + np.bitwise_count(words[at] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)))
            places = np.where(symbol >> bit & 1, zeros + ones, places - ones)
        return list(places[1:] - places[0])


class FMIndex:
    """Index of word sequences of at most ``63`` words, each with a weight."""

    def __init__(self, sequences: list[np.ndarray], weights: np.ndarray, window: int):
        self.window, count = window, len(sequences)
        self.lengths = np.array([len(s) for s in sequences], np.int64)
        words = np.unique(np.concatenate(sequences), return_inverse=True)[1] + count
        self.at = np.cumsum(self.lengths + 1) - self.lengths - 1
        # every sequence ends with a symbol of its own, so that no match crosses an end
        text = np.insert(words, np.cumsum(self.lengths), np.arange(count))
        n, rank, step = len(text), text, 1
        ranks = {}
        while step < 64:
            rank = np.unique(rank * np.int64(2 * n + 1) + np.roll(rank, -step), return_inverse=True)[1]
            step *= 2
            ranks[step] = rank
        order = np.argsort(rank, kind="stable")
        half = 1 << ((window - 1).bit_length() - 1)
        prefix = ranks[half]
        same = np.stack((prefix[order], prefix[(order + window - 1 - half) % n]))
        new = np.concatenate(([True], (same[:, 1:] != same[:, :-1]).any(0)))
        group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        self.low, self.high = starts[group], np.concatenate((starts[1:], [n]))[group]
        self.text, last = text, text[order - 1]
        self.tree = WaveletTree(last, int(text.max()))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.weight = np.concatenate(([0], np.cumsum(np.repeat(weights, self.lengths + 1)[order])))

    def window_counts(self) -> np.ndarray:
        """Weighted number of occurrences of each window of each sequence, a row a sequence.

        All sequences are read backwards in step.  The range of suffixes that begin with
        the words read grows by one word to the left; at full length its last word is
        dropped again by widening the range to the suffixes that share all but that word.
        """
        longest = int(self.lengths.max())
        out = np.zeros((len(self.lengths), max(1, longest - self.window + 1)), np.int64)
        low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), len(self.text))
        for back in range(1, longest + 1):
            on = np.flatnonzero(self.lengths >= back)
            place = self.lengths[on] - back
            symbol = self.text[self.at[on] + place]
            a, b = self.tree.rank(symbol, low[on], high[on])
            a, b = a + self.before[symbol], b + self.before[symbol]
            if back >= self.window:
                out[on, place] = self.weight[b] - self.weight[a]
                a, b = self.low[a], self.high[a]
            low[on], high[on] = a, b
        return out

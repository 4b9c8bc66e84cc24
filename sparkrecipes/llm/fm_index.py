"""A full-text index of a sequence of numbers: counts and finds phrases.

The sequence's suffixes are sorted and the number before each suffix kept
(the Burrows-Wheeler transform) in a wavelet matrix, which tells how often a
number occurs before a place. Phrases are searched from their last number to
their first; found suffixes lead back, number by number, to one whose
position was kept.
"""

from __future__ import annotations

import numpy as np

END, BARRIER, FIRST = 0, 1, 2


def _suffix_order(seq: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the length that their ranks cover."""
    n, step = len(seq), 1
    rank = seq.astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - step, 0)] = rank[step:] + 1
        pair = rank * (max(n, int(rank.max())) + 2) + following
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class FmIndex:
    """Index of `seq`, whose numbers are `BARRIER` or `FIRST` and above."""

    def __init__(self, seq: np.ndarray, keep_every: int = 16):
        seq = np.concatenate([seq, [END]]).astype(np.int64)
        order = _suffix_order(seq)
        self.before = seq[order - 1]
        self.n = len(seq)
        top = int(seq.max())
        self.less = np.concatenate([[0], np.cumsum(np.bincount(seq, minlength=top + 1))])
        self.kept = order % keep_every == 0
        self.kept_count = np.concatenate([[0], np.cumsum(self.kept)])
        self.kept_at = order[self.kept]
        # The wavelet matrix: one row of bits per binary digit, highest
        # first; after each digit, numbers with a 0 move before those with a 1.
        self.digits = []
        level = self.before
        for digit in reversed(range(max(top.bit_length(), 1))):
            ones = (level >> digit) & 1
            count = np.concatenate([[0], np.cumsum(ones)])
            self.digits.append((digit, count, self.n - int(count[-1])))
            level = np.concatenate([level[ones == 0], level[ones == 1]])

    def rank(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each number occurs among the first `place` ones."""
        start = np.zeros(len(place), np.int64)
        for digit, count, zeros in self.digits:
            one = ((number >> digit) & 1).astype(bool)
            place = np.where(one, zeros + count[place], place - count[place])
            start = np.where(one, zeros + count[start], start - count[start])
        return place - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of `phrases`."""
        last = phrases[:, -1]
        known = last < len(self.less) - 1
        last = np.where(known, last, 0)
        low, high = self.less[last], np.where(known, self.less[last + 1], self.less[last])
        for column in reversed(range(phrases.shape[1] - 1)):
            number = phrases[:, column]
            known = (number < len(self.less) - 1) & (low < high)
            number = np.where(known, number, 0)
            low, high = (self.less[number] + self.rank(number, x) for x in (low, high))
            high = np.where(known, high, low)
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """The positions in the sequence at which suffixes start."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        moving = np.flatnonzero(~self.kept[at])
        while len(moving):
            number = self.before[at[moving]]
            at[moving] = self.less[number] + self.rank(number, at[moving])
            steps[moving] += 1
            moving = moving[~self.kept[at[moving]]]
        return self.kept_at[self.kept_count[at]] + steps

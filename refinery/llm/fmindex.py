"""An FM-index over a sequence of numbers: finds where phrases occur by searching them backwards."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order. Ranks of twice the length come from each round,
    until all differ; a suffix that ends first sorts first."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    span = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:len(text) - span] = rank[span:] + 1
        both = rank * (len(text) + 1) + following
        order = np.argsort(both, kind="stable")
        new = np.cumsum(np.concatenate([[0], both[order[1:]] != both[order[:-1]]]))
        rank[order] = new
        if not len(text) or new[-1] == len(text) - 1:
            return order
        span *= 2


class Wavelet:
    """Counts how often a number occurs before a place, by one bit vector for each bit."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.ones = []
        for bit in reversed(range(self.bits)):
            on = (values >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(on)]))
            values = np.concatenate([values[~on], values[on]])

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, ones in zip(reversed(range(self.bits)), self.ones):
            zeros = len(ones) - 1 - ones[-1]
            on = (value >> bit & 1).astype(bool)
            start = np.where(on, zeros + ones[start], start - ones[start])
            place = np.where(on, zeros + ones[place], place - ones[place])
        return place - start


class FmIndex:
    """``text`` holds numbers from 1 on. Of its suffix positions, every ``step``-th is kept; the
    others are found by walking back to one of these."""

    def __init__(self, text: np.ndarray, step: int = 16):
        text = np.append(text, 0)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.wavelet = Wavelet(self.last)
        self.less = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.kept = order % step == 0
        self.before = np.cumsum(self.kept) - self.kept
        self.places = order[self.kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; row k has ``lengths[k]`` numbers. All
        phrases move together, one number a step from their ends."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for back in range(1, phrases.shape[1] + 1):
            going = np.flatnonzero((lengths >= back) & (low < high))
            if not len(going):
                break
            one = phrases[going, lengths[going] - back]
            known = one < len(self.less) - 1
            high[going[~known]] = low[going[~known]]
            going, one = going[known], one[known]
            low[going] = self.less[one] + self.wavelet.rank(one, low[going])
            high[going] = self.less[one] + self.wavelet.rank(one, high[going])
        return low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Where in the text the given suffixes start."""
        found, walked, todo = np.zeros(len(suffix), np.int64), 0, np.arange(len(suffix))
        while len(todo):
            here = self.kept[suffix]
            found[todo[here]] = self.places[self.before[suffix[here]]] + walked
            todo, suffix = todo[~here], suffix[~here]
            one = self.last[suffix]
            suffix = self.less[one] + self.wavelet.rank(one, suffix)
            walked += 1
        return found

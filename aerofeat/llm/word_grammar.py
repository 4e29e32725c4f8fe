"""Runs of repeated words, found on a grammar that compresses the word sequence.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new one, again and
again, until no pair occurs twice.  A run that lies inside a new symbol's text is the same
wherever that symbol stands.  So each symbol is searched once, for the runs that cross the
joint of its two halves, and what is found is carried to every place that derives from it.

All steps work on whole arrays, and one round replaces every pair that no more frequent
pair overlaps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Repetitions and words that a run has at least.
LEAST_EXPONENT, LEAST_WORDS = 4, 6
#: Periods of symbols that are tried at a time, which bounds the working arrays.
_CANDIDATES = 1 << 20
#: (modulus, base) of the two hashes that compare stretches of words.
_HASHES = ((2147483647, 911382323), (2147483629, 972663749))


@dataclass
class Grammar:
    """Symbols made of two others, numbered behind the words; ``roots`` derive the stretches to search.

    ``left`` and ``right`` are the two parts, ``at`` is one place where the symbol's text
    stands, ``size`` the number of its words.  ``root_at`` tells where each root stands.
    """

    left: np.ndarray
    right: np.ndarray
    at: np.ndarray
    size: np.ndarray
    roots: np.ndarray
    root_at: np.ndarray


def _every_second(places: np.ndarray) -> np.ndarray:
    """Of places in a row the first, third and so on; ``places`` ascend."""
    index = np.arange(len(places))
    row = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) != 1, index, 0))
    return places[(index - row) % 2 == 0]


def compress(words: np.ndarray) -> Grammar:
    """Re-Pair over word numbers from 0 on.

    A pair of words that occurs once lies in no run, so the sequence is cut there.  What is
    left of each stretch in the end is joined two by two, so that it has one root.
    """
    count = int(words.max(initial=-1)) + 1
    live = np.arange(len(words) - 1) if len(words) else np.empty(0, np.int64)  # joints between neighbours that may merge
    _, which, often = np.unique(words[:-1] * count + words[1:], return_inverse=True, return_counts=True)
    joined = often[which] > 1
    # Only stretches that are long enough for a run stay.
    edge = np.flatnonzero(np.diff(np.r_[False, joined, False].astype(np.int8)))
    first, last = edge[::2], edge[1::2]
    long = last - first + 1 >= LEAST_WORDS
    first, last = first[long], last[long]
    sizes = last - first + 1
    at = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    symbols = words[at]
    size = np.ones(len(symbols), np.int64)
    parts: list[tuple[np.ndarray, ...]] = []

    def merge(joints: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Put the symbols ``new`` in place of both neighbours; returns how many symbols go up to each place."""
        nonlocal symbols, at, size, stretch, count
        numbers, sample = np.unique(new, return_index=True)
        own = joints[sample]
        parts.append((symbols[own], symbols[own + 1], at[own], size[own] + size[own + 1]))
        size[joints] += size[joints + 1]
        symbols[joints] = new
        gone = np.zeros(len(symbols), np.int64)
        gone[joints + 1] = 1
        stay = gone == 0
        symbols, at, size, stretch = symbols[stay], at[stay], size[stay], stretch[stay]
        count += len(numbers)
        return np.cumsum(gone)

    live = np.flatnonzero(stretch[1:] == stretch[:-1])
    while len(live):
        pair = symbols[live] * count + symbols[live + 1]
        _, which, often = np.unique(pair, return_inverse=True, return_counts=True)
        rank = (often[which] << 32) + (which * 0x9E3779B1 & 0xFFFFFFFF)  # among equals any order will do
        twice = often[which] > 1
        live, which, rank = live[twice], which[twice], rank[twice]
        touch = np.diff(live) == 1
        beaten = np.zeros(len(live), bool)
        beaten[1:] |= touch & (rank[:-1] > rank[1:])
        beaten[:-1] |= touch & (rank[1:] > rank[:-1])
        chosen = _every_second(live[~beaten])
        taken = np.isin(live, chosen, assume_unique=True)
        if taken.any():
            gone = merge(chosen, count + np.unique(which[taken], return_inverse=True)[1])
            live = live[~taken]
            live = live - gone[live]
    while len(symbols) and (stretch[1:] == stretch[:-1]).any():
        chosen = _every_second(np.flatnonzero(stretch[1:] == stretch[:-1]))
        merge(chosen, count + np.arange(len(chosen)))
    empty = np.empty(0, np.int64)
    left, right, where, length = (np.concatenate([empty, *column]) for column in zip(*parts)) if parts else (empty,) * 4
    return Grammar(left, right, where, length, symbols, at)


class _Stretches:
    """Compares stretches of a sequence through prefix hashes."""

    def __init__(self, words: np.ndarray):
        self._tables = []
        for modulus, base in _HASHES:
            power = np.ones(1, np.int64)
            while len(power) <= len(words):
                power = np.r_[power, power * (int(power[-1]) * base % modulus) % modulus]
            power = power[:len(words) + 1]
            terms = (words + 1) % modulus * power[:-1] % modulus
            self._tables.append((modulus, power, np.r_[0, np.cumsum(terms)] % modulus))

    def equal(self, x: np.ndarray, y: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from ``x`` and from ``y``, which is later, are alike."""
        same = np.ones(len(x), bool)
        for modulus, power, prefix in self._tables:
            same &= ((prefix[x + length] - prefix[x]) % modulus * power[y - x] % modulus
                     == (prefix[y + length] - prefix[y]) % modulus)
        return same

    def common(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``x`` and ``y`` on (or before them) are alike, up to ``most``."""
        done = np.zeros(len(x), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            step = 1 << bit
            can = np.flatnonzero(done + step <= most)
            shift = -done[can] - step if back else done[can]
            can = can[self.equal(x[can] + shift, y[can] + shift, np.full(len(can), step))]
            done[can] += step
        return done


def _crossing(words: np.ndarray, grammar: Grammar, left_size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs inside each symbol's text that cross its joint: symbol, start in it, length, period."""
    wide = np.flatnonzero(grammar.size >= LEAST_WORDS)
    periods = grammar.size[wide] // LEAST_EXPONENT
    compare = _Stretches(words)
    found = []
    group = np.cumsum(periods) // _CANDIDATES
    for own in np.split(wide, np.flatnonzero(np.diff(group)) + 1) if len(wide) else ():
        for lo in range(0, int(grammar.size[own].max()) // LEAST_EXPONENT, _CANDIDATES):  # a very long text in parts
            most = np.clip(grammar.size[own] // LEAST_EXPONENT - lo, 0, _CANDIDATES)
            symbol = np.repeat(own, most)
            q = np.arange(len(symbol)) - np.repeat(np.cumsum(most) - most, most) + 1 + lo
            start, end = grammar.at[symbol], grammar.at[symbol] + grammar.size[symbol]
            joint = start + left_size[symbol]
            # A run of four periods has two of them on one side of the joint.
            for x, enough in ((joint - q, joint - start >= 2 * q), (joint, end - joint >= 2 * q)):
                can = np.flatnonzero(enough)
                can = can[(words[x[can]] == words[x[can] + q[can]]) & (words[x[can] - 1] == words[x[can] - 1 + q[can]])]
                a, b, p = x[can], x[can] + q[can], q[can]
                before = compare.common(a, b, a - start[can], back=True)
                length = before + p + compare.common(a, b, end[can] - b)
                good = length >= np.maximum(LEAST_WORDS, LEAST_EXPONENT * p)
                found.append((symbol[can][good], (a - before - start[can])[good], length[good], p[good]))
    if not found:
        return (np.empty(0, np.int64),) * 4
    symbol, start, length, period = map(np.concatenate, zip(*found))
    # Of several periods of one stretch the smallest counts.
    order = np.lexsort((period, length, start, symbol))
    symbol, start, length, period = symbol[order], start[order], length[order], period[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(symbol) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0)
    return symbol[new], start[new], length[new], period[new]


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in a sequence of word numbers, by start, then period.

    A run is a longest stretch of at least ``LEAST_WORDS`` words and ``LEAST_EXPONENT``
    repetitions of its smallest period.
    """
    words = np.asarray(words, np.int64)
    grammar, terminals = compress(words), int(words.max(initial=-1)) + 1
    left_size = np.r_[np.ones(terminals, np.int64), grammar.size][grammar.left]
    symbol, offset, length, period = _crossing(words, grammar, left_size)
    # Only symbols with runs in them, or in what they derive, are followed down.
    holds = np.zeros(terminals + len(grammar.size), bool)
    holds[terminals + symbol] = True
    for _ in range(len(grammar.size)):
        inner = holds[terminals:] | holds[grammar.left] | holds[grammar.right]
        if (inner == holds[terminals:]).all():
            break
        holds[terminals:] = inner
    first = np.searchsorted(symbol, np.arange(len(grammar.size) + 1))
    nodes, places, found = grammar.roots, grammar.root_at, []
    while True:
        inside = holds[nodes]
        nodes, places = nodes[inside] - terminals, places[inside]
        if not len(nodes):
            break
        counts = first[nodes + 1] - first[nodes]
        own = np.arange(counts.sum()) + np.repeat(first[nodes] - (np.cumsum(counts) - counts), counts)
        found.append((np.repeat(places, counts) + offset[own], length[own], period[own]))
        nodes, places = (np.r_[grammar.left[nodes], grammar.right[nodes]],
                         np.r_[places, places + left_size[nodes]])
    if not found:
        return (np.empty(0, np.int64),) * 3
    start, length, period = map(np.concatenate, zip(*found))
    # A run is whole where one symbol derives all of it; the pieces that smaller symbols saw lie inside.
    order = np.lexsort((-length, start, period))
    start, end, period = start[order], (start + length)[order], period[order]
    room = int(end.max()) + 1
    reach = np.maximum.accumulate(period * room + end)
    whole = np.r_[True, (period * room + end)[1:] > reach[:-1]]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]

"""Word shingles of whole texts as sorted 64-bit hashes, and their signatures.

Words are runs of characters other than space and the control characters 9 to 13;
A-Z count as a-z.  A text's set holds its distinct runs of ``size`` words.  With fewer
words, the whole sequence is its one shingle; without words the set is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_random = np.random.default_rng(20240517)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time, which bounds the working arrays.
_SLICE = 1_000_000


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in a byte array."""
    space = _SPACE[raw]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(np.r_[starts, len(raw)]))
    power = np.cumprod(np.full(int(place.max()) + 1, _STEP), dtype=np.uint64)
    values = _BYTE[raw[starts[0]:]] * power[place]
    values[space[starts[0]:]] = 0
    return starts, scrambled(np.add.reduceat(values, starts - starts[0]))


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    n = len(words) - size + 1
    out = np.full(max(n, 0), np.uint64(size))
    for i in range(size if n > 0 else 0):
        out = scrambled(out * _STEP + words[i:i + n])
    return out


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a null text has none."""
    held: list[bytes] = []
    total = 0
    for i, text in enumerate(texts):
        held.append((text or "").encode("utf-8", "surrogatepass").lower())
        total += len(held[-1])
        if total >= _SLICE or i == len(texts) - 1:
            bounds = np.cumsum([0, *(len(t) + 1 for t in held)])
            starts, words = word_hashes(np.frombuffer(b"\n".join(held) + b"\n", np.uint8))
            runs = _joined(words, size)
            edges = np.searchsorted(starts, bounds).tolist()
            for lo, hi in zip(edges, edges[1:]):
                if hi - lo >= size:
                    yield np.unique(runs[lo:hi - size + 1])
                else:
                    yield _joined(words[lo:hi], hi - lo) if hi > lo else np.empty(0, np.uint64)
            held, total = [], 0


class BandedSignature:
    """One-permutation MinHash with optimal densification, folded into bands.

    One hash of each shingle both picks its bin and ranks it there; each bin keeps its
    least hash.  An empty bin takes over the value of another bin: of the first filled
    one in an order drawn for that bin, the same for every document.  Equal bins are
    then as likely as the sets' similarity, also for short texts.  ``rows`` bins in a row
    make a band, and documents that agree in a band share a bucket.
    """

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        draw = np.random.default_rng(987654321)
        self._donors = np.argsort(draw.random((self.bins, self.bins)), axis=1)

    def keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """The bucket of each non-empty set in each band, as 64-bit numbers."""
        lengths = np.fromiter(map(len, sets), np.int64, len(sets))
        hashes = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), lengths)
        # Bins grow with the hash, so in a sorted set the first hash of a bin is its least.
        cell = owner * self.bins + (((hashes >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)).astype(np.int64)
        first = np.r_[True, cell[1:] != cell[:-1]]
        least = np.zeros(len(sets) * self.bins, np.uint64)
        filled = np.zeros(len(least), bool)
        least[cell[first]], filled[cell[first]] = hashes[first], True
        own = least.copy()
        missing, turn = np.flatnonzero(~filled), 0
        while missing.size:
            row, column = np.divmod(missing, self.bins)
            donor = row * self.bins + self._donors[column, turn]
            found = filled[donor]
            own[missing[found]] = least[donor[found]]
            missing, turn = missing[~found], turn + 1
        folded = np.broadcast_to(np.arange(self.bands, dtype=np.uint64), (len(sets), self.bands))
        for part in np.moveaxis(own.reshape(len(sets), self.bands, self.rows), 2, 0):
            folded = scrambled(folded * _STEP + part)
        return folded

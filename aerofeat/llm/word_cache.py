"""Encoding whole texts by encoding each distinct word once.

Byte-level BPE never merges across a single space that stands between two
visible characters: the space always opens the next piece.  A text may therefore
be cut there, each distinct cutting encoded once, and the ids put back in order.
The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space with a visible character on both sides.
_CUT = re.compile(r" (?=\S)(?<=\S )")
#: The end of a line without a visible character on both sides.
_WIDE_BREAK = re.compile(r"\n(?!\S)|(?<!\S)\n")
#: Signs that never merge with a letter before them.
_SIGNS = ".,;:!?*$%&#|<>"
#: Bytes of distinct cuttings kept between slices, and characters encoded at a time.
_MAX_BYTES = 120_000_000
_SLICE_CHARS = 2_000_000

EncodeMany = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def slices(texts: Iterable[pa.StringScalar]) -> Iterator[list[str]]:
    """The texts of an Arrow column in order, in lists of bounded total length; null reads as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= _SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length - 1`` of each stretch, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``pool[start:start + length]``, one after another."""
    return pool[places(starts, lengths)]


#: The cache that later tasks in this process go on with, and what it encodes with.
_kept: dict[object, WordCache] = {}


def kept_cache(encode_many: EncodeMany) -> WordCache:
    """The process's cache for ``encode_many``.  There is one at most: another one is let go."""
    if encode_many not in _kept:
        release_cache()
        _kept[encode_many] = WordCache(encode_many)
    return _kept[encode_many]


def release_cache() -> None:
    """Free the words that earlier tasks left in this process, for a task that needs the memory."""
    _kept.clear()


class WordCache:
    """Encodes texts through ``encode_many``, which gets each distinct cutting once.

    ``encode_many`` takes strings and returns all their ids in one array and the
    number of ids of each string.
    """

    def __init__(self, encode_many: EncodeMany):
        self._encode_many = encode_many
        self._known = Numbering()
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int64)
        self._starts = np.empty(0, np.int64)
        self._loose = np.empty(0, bool)
        self._uses = np.empty(0, np.int64)

    def _make_room(self) -> None:
        """Forget words that were used once, and of the others so many that half are gone at least."""
        often = np.argsort(-self._uses, kind="stable")[:len(self._uses) // 2]
        kept = np.sort(often[self._uses[often] > 1])
        words = list(self._known)
        self._known = Numbering()
        self._known.numbers([words[i] for i in kept.tolist()])
        self._known.take_new()
        self._ids = gather(self._ids, self._starts[kept], self._lengths[kept])
        self._lengths, self._loose = self._lengths[kept], self._loose[kept]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._uses = self._uses[kept] // 2  # what was common long ago counts less

    def _count_uses(self, used: np.ndarray) -> None:
        self._uses = np.bincount(used, minlength=len(self._lengths)) + np.pad(self._uses, (0, len(self._lengths) - len(self._uses)))

    def _learn_new(self) -> None:
        """Encode the new cuttings.  One with several parts is put together from theirs."""
        new, first = self._known.take_new(), len(self._lengths)
        if not new:
            return
        parts = {i: own for i, key in enumerate(new) if not key.isalpha() and len(own := _parts(key)) > 1}
        whole, counts = np.array(list(parts), np.int64), np.array(list(map(len, parts.values())), np.int64)
        of_parts = self._known.numbers([part for own in parts.values() for part in own])
        alone = np.delete(np.arange(len(new)), whole)
        new += self._known.take_new()
        alone = np.r_[alone, np.arange(len(alone) + len(whole), len(new))]
        ids, lengths = self._encode_many([new[i] for i in alone.tolist()])
        self._loose = np.concatenate([self._loose, np.array([not key.isalpha() and _is_loose(key) for key in new], bool)])
        self._lengths, self._starts = (np.concatenate([known, np.zeros(len(new), np.int64)]) for known in (self._lengths, self._starts))
        self._lengths[first + alone] = lengths
        self._starts[first + alone] = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
        if len(whole):
            starts, lengths = self._starts[of_parts], self._lengths[of_parts]
            together = np.add.reduceat(lengths, np.cumsum(counts) - counts)
            self._lengths[first + whole] = together
            self._starts[first + whole] = len(self._ids) + np.cumsum(together) - together
            self._ids = np.concatenate([self._ids, gather(self._ids, starts, lengths)])
        self._count_uses(of_parts)

    def _plain_cuttings(self, texts: list[str]) -> list[np.ndarray]:
        """Numbers of the stretches between the spaces of each text, looked up once for all texts."""
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
        coded = cut.flatten().dictionary_encode()
        # Joined and split again, as Arrow makes single Python strings slowly.
        words = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")[0].as_py().split(" ")
        starts, at = cut.offsets.to_numpy()[:-1], coded.indices.to_numpy()
        first = self._known.numbers([_FIRST + words[i] for i in at[starts].tolist()])
        numbers = self._known.numbers(words)[at]
        numbers[starts] = first
        return np.split(numbers, starts[1:])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        if self._known.size + self._ids.nbytes > _MAX_BYTES:
            self._make_room()
        # The space that a cut removes belongs to the next cutting.  Cuttings are known
        # without it; the first of a text, which has none, gets a mark.
        rows = self._plain_cuttings(texts)
        self._learn_new()
        # Plain splitting also cuts next to other white space; those texts are cut again.
        for i, at in enumerate(rows):
            if self._loose[at].any():
                cuttings = _CUT.split(texts[i])
                rows[i] = self._known.numbers([_FIRST + cuttings[0], *cuttings[1:]])
        self._learn_new()
        used = np.concatenate(rows)
        self._count_uses(used)
        lengths = self._lengths[used]
        ids, ends = gather(self._ids, self._starts[used], lengths), np.cumsum(lengths)
        yield from np.split(ids, ends[np.cumsum(list(map(len, rows)))[:-1] - 1])


class Numbering(defaultdict):
    """Numbers words in the order of their first appearance.

    ``size`` estimates the bytes that the words and what is kept of them take, as of the last ``take_new``.
    """

    def __init__(self, bytes_of_a_word: int = 200) -> None:
        super().__init__(count().__next__)
        self._each = bytes_of_a_word
        self._taken = self.size = 0

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word."""
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def take_new(self) -> list[str]:
        """The words that were new since the last call."""
        new = list(islice(reversed(self), len(self) - self._taken))[::-1]
        self._taken = len(self)
        self.size += self._each * len(new) + sum(map(len, new))
        return new


#: Marks the first cutting of a text.  A later cutting never starts with a space.
_FIRST = " "


def _is_loose(word: str) -> bool:
    """Whether a key of the cache is empty or has white space where a cut was made."""
    return word[-1:].isspace() or not word or (word[0] != _FIRST and word[0].isspace())


def _parts(word: str) -> list[str]:
    """The keys of the parts of a key that no token spans: lines, and signs behind a letter."""
    if "\n" not in word:
        stem = word.rstrip(_SIGNS)
        return [stem, _FIRST + word[len(stem):]] if len(stem) < len(word) and stem[-1:].isalpha() else [word]
    if _WIDE_BREAK.search(word):
        return [word]
    parts = []
    for i, line in enumerate(word.split("\n")):
        mark = _FIRST if i else ""
        if i:
            parts.append(_FIRST + "\n")
        stem = line.rstrip(_SIGNS)
        if len(stem) < len(line) and stem[-1:].isalpha():
            parts += [mark + stem, _FIRST + line[len(stem):]]
        else:
            parts.append(mark + line)
    return parts


def as_written(word: str) -> str:
    """The stretch of text that a key of the cache stands for."""
    return word[1:] if word.startswith(_FIRST) else " " + word

"""Byte-level BPE encoding and decoding by merge ranks.

A piece of text starts as single bytes.  Again and again the neighbouring pair
with the lowest rank is merged, the leftmost one first among equals.  A segment
tree over the byte positions keeps that pair at its root: each leaf holds the rank
of the pair that starts there, and a merge changes three leaves (the merged pair,
the removed part, the live neighbour before it), each a logarithmic update.

Many short pieces go through their trees side by side as rows of one numpy array;
long pieces have a tree of their own.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from aerofeat.llm.word_cache import as_written, kept_cache, slices

#: The split pattern published with the rank files: contractions, words, numbers,
#: other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_NONE = np.iinfo(np.int64).max
#: Bytes up to which a piece shares an array with others, and cells of such an array.
_SHORT = 256
_CELLS = 1 << 17


class ByteBpe:
    """Encoder and decoder for one rank file; a token's id is its rank."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self._base = max(self.tokens) + 2
        self._pairs = {
            self.ranks[token[:i]] * self._base + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items() for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks}
        self._pair_keys = np.array(sorted(self._pairs), np.int64)
        self._pair_ranks = np.array([self._pairs[k] for k in self._pair_keys.tolist()], np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids.tolist()])

    def encode_cuttings(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the cuttings of a ``WordCache``, and how many each has."""
        split = [self._pattern.findall(as_written(key)) for key in keys]
        distinct = list({piece for pieces in split for piece in pieces})
        coded = dict(zip(distinct, self.encode_pieces([p.encode("utf-8", "surrogatepass") for p in distinct])))
        ids = [[i for piece in pieces for i in coded[piece]] for pieces in split]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for own in ids for i in own), np.int64, int(lengths.sum())), lengths

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece, which no merge leaves."""
        out: list[list[int] | None] = [[self.ranks[p]] if p in self.ranks else None for p in pieces]
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if out[i] is not None:
                continue
            if len(piece) > _SHORT:
                out[i] = self._merge_long(piece)
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length() if piece else 1, []).append(i)
        for width, members in by_width.items():
            step = max(1, _CELLS // width)
            for lo in range(0, len(members), step):
                own = members[lo:lo + step]
                for i, ids in zip(own, self._merge_rows([pieces[i] for i in own], width)):
                    out[i] = ids
        return out

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of joined neighbours; ``_NONE`` where they form no token."""
        key = left * self._base + right
        at = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == key, self._pair_ranks[at], _NONE)

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """Merge pieces of at most ``width`` bytes (a power of two), a row each.

        Position ``width`` stands for "no neighbour"; its token pairs with nothing.
        """
        n, nobody = len(pieces), self._base - 1
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        token = np.full((n, width + 1), nobody, np.int64)
        place = np.arange(width)
        inside = place < lengths[:, None]
        token[:, :width] = np.where(inside, self._byte_ids[raw], nobody)
        after = np.broadcast_to(np.minimum(np.arange(1, width + 2), width), (n, width + 1)).copy()
        after[:, :width][place >= lengths[:, None] - 1] = width
        before = np.broadcast_to(np.r_[width, place], (n, width + 1)).copy()
        live = np.zeros((n, width + 1), bool)
        live[:, :width] = inside

        def leaf(rank, position):  # the lowest rank wins, then the leftmost position
            return np.where(rank == _NONE, _NONE, rank * width + position)

        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = leaf(self._pair_rank(token[:, :width], token[:, 1:]), place)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])

        row = np.arange(n)
        while (row := row[tree[row, 1] != _NONE]).size:
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            follower, leader = after[row, gone], before[row, at]
            token[row, at] = rank
            live[row, gone] = False
            after[row, at] = follower
            before[row, follower] = at
            lone = leader == width
            for position, value in (
                    (at, leaf(self._pair_rank(rank, token[row, follower]), at)),
                    (gone, _NONE),
                    (np.where(lone, gone, leader),
                     np.where(lone, _NONE, leaf(self._pair_rank(token[row, leader], rank), leader)))):
                node = position + width
                tree[row, node] = value
                while node[0] > 1:
                    node = node // 2
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        flat, counts = token[live].tolist(), live.sum(1)
        ends = np.cumsum(counts).tolist()
        return [flat[lo:hi] for lo, hi in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece."""
        n, pairs, base = len(piece), self._pairs, self._base
        width = 1 << (n - 1).bit_length()
        none = (_NONE, n)
        token = [self.ranks[bytes([b])] for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def leaf(i: int) -> tuple[int, int]:
            rank = pairs.get(token[i] * base + token[after[i]]) if after[i] < n else None
            return none if rank is None else (rank, i)

        tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(i: int, value: tuple[int, int]) -> None:
            node = i + width
            tree[node] = value
            while node > 1:
                node //= 2
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != none:
            rank, i = tree[1]
            gone = after[i]
            token[i], token[gone], after[i] = rank, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            update(gone, none)
            update(i, leaf(i))
            if before[i] >= 0:
                update(before[i], leaf(before[i]))
        return [t for t in token if t >= 0]


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteBpe:
    """The encoder of a rank file, built once in each Python process."""
    return ByteBpe(path)


def encode_documents(documents: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    Returns ``id_col``, ``token_ids`` (array<int>) and ``decoded`` (binary, the
    UTF-8 bytes of the text).  A null text reads as empty and has no ids.  Repeated
    rows stay, other columns are ignored.  ``ranks_path`` must be readable on every
    machine.
    """
    def encoded(batches):
        bpe = encoder(ranks_path)
        words = kept_cache(bpe.encode_cuttings)
        for batch in batches:
            keys, done = batch.column(0), 0
            for texts in slices(batch.column(1)):
                ids = list(words.encode(texts))
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(done, len(texts)), pa.ListArray.from_arrays(offsets, flat),
                     pa.array([bpe.decode(i) for i in ids], pa.binary())],
                    [id_col, "token_ids", "decoded"])
                done += len(texts)

    source = documents.select(id_col, text_col)
    key_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(encoded, f"`{id_col}` {key_type}, token_ids array<int>, decoded binary")


def encoding_digests(documents: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of its decoded bytes.

    ``ids_sha256`` is taken over the decimal ids joined by one space.  The digests
    are made next to the encoder, so ids and texts never travel.
    """
    def digested(batches):
        bpe = encoder(ranks_path)
        words = kept_cache(bpe.encode_cuttings)
        names = {i: str(i) for i in bpe.tokens}
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for texts in slices(batch.column(1)):
                for ids in words.encode(texts):
                    counts.append(len(ids))
                    of_ids.append(hashlib.sha256(" ".join([names[i] for i in ids.tolist()]).encode()).hexdigest())
                    of_text.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_text, pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    source = documents.select(id_col, text_col)
    key_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(
        digested, f"`{id_col}` {key_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")

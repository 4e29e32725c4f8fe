"""Packing of documents into training sequences, each filled with documents like its first one.

1. Every text is encoded.  A long document gives whole sequences of its own; what is left,
   like any shorter document, is a rest that needs company.
2. Rests are put in order by their rarest kind of token and dealt out in shards, so that
   texts with words in common tend to meet.
3. Each shard has an inverted index of its rests with BM25 weights; how common a token is
   comes from all rests of the corpus.  The next unused rest is a seed.  The index returns
   the unused ones most like it, and these fill its sequence greedily.  When none fits any
   more, the best one is cut, and its remainder waits for another sequence.

The last sequence of a shard that stays short moves on to the next shard.  At the end of a
task it is cut into lengths that need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeat.llm.storage import saved
from aerofeat.llm.token_files import tokenizer_encoder
from aerofeat.llm.word_cache import kept_cache, places, slices

WINDOW = 1024
#: Rests that one index holds, which bounds the memory and time of a search.
SHARD = 1024
#: The usual constants of BM25: how soon repetition saturates, and how much length counts.
K1, B = 1.2, 0.75
#: A token that one text in so many has is common.
_DENSE = 8
_PIECES = ["start", "doc_tokens", "token_ids"]


def _encoded(documents: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """Whole sequences and rests of every document, with the largest token of each.

    Vocabularies number their tokens from common to rare ones.
    """
    def encoded(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode_many, vocabulary = tokenizer_encoder(tokenizer_path)
        width, cache = token_type(vocabulary, end_id), kept_cache(encode_many)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1)):
                ended = [part for ids in cache.encode(texts) for part in (ids, end)]
                total = np.array(list(map(len, ended[::2]))) + 1
                ids = np.concatenate(ended).astype(width)
                own = -(-total // window)  # pieces of each text
                owner = np.repeat(np.arange(len(texts)), own)
                start = window * places(np.zeros(len(texts), np.int64), own)
                opens = (np.cumsum(total) - total)[owner] + start
                ends = (np.append(opens, len(ids)) * ids.itemsize).astype(np.int32)
                pieces = pa.Array.from_buffers(pa.binary(), len(opens), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(done + owner)), pa.array(start), pa.array(total[owner]), pieces,
                     pa.array(np.maximum.reduceat(ids, opens).astype(np.int64))], [id_col, *_PIECES, "rarest"])
                done += len(texts)

    source = documents.select(id_col, text_col)
    key = f"`{id_col}` {source.schema[0].dataType.simpleString()}"
    return source.mapInArrow(encoded, f"{key}, start long, doc_tokens long, token_ids binary, rarest long")


def token_type(vocabulary: int, end_id: int) -> str:
    """How token ids are stored: little-endian, in 16 bits if all fit, else in 32."""
    return "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"


def _owners(rests: DataFrame, width: str, size: int) -> np.ndarray:
    """For each token the number of rests that have it."""
    def counted(batches):
        owners = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                owners[np.frombuffer(ids.as_buffer(), width)] += 1  # adds 1 also where a token comes again
        seen = np.flatnonzero(owners)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(owners[seen])], ["token", "owners"])

    parts = rests.select("token_ids").mapInArrow(counted, "token long, owners long")
    found = parts.groupBy("token").agg(F.sum("owners").alias("owners")).toPandas()  # a row for each token of the vocabulary at most
    owners = np.zeros(size, np.int64)
    owners[found.token.to_numpy(np.int64)] = found.owners
    return owners


class ShardIndex:
    """An inverted index over token sequences: the BM25 score of all for one of them."""

    def __init__(self, texts: list[np.ndarray], rarity: np.ndarray, usual_length: float):
        lengths = np.array([len(t) for t in texts])
        self.n, tokens = len(texts), np.concatenate(texts)
        order = np.argsort(tokens, kind="stable")
        token, owner = tokens[order], np.repeat(np.arange(self.n), lengths)[order]
        first = np.flatnonzero(np.r_[True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])])
        often, token, owner = np.diff(np.r_[first, len(token)]), token[first], owner[first]
        weight = rarity[token] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[owner] / usual_length))
        opens = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        sizes = np.diff(np.r_[opens, len(token)])
        posting = np.repeat(np.arange(len(opens)), sizes)
        # A token that only one text has, or that says nothing, finds no neighbour.
        useful = (sizes[posting] > 1) & (weight > 0)
        # Tokens that many texts have are kept as whole columns, which add up faster than lists.
        often = sizes >= max(2, self.n // _DENSE)
        column = np.cumsum(often) - 1
        full = useful & often[posting]
        self._columns = np.zeros((int(often.sum()), self.n))
        self._columns[column[posting[full]], owner[full]] = weight[full]
        self._owner, self._weight = owner, weight
        self._opens, self._sizes = opens, sizes
        self._common = self._by_text(owner, column[posting], full)
        self._rare = self._by_text(owner, posting, useful & ~full)

    def _by_text(self, owner: np.ndarray, term: np.ndarray, chosen: np.ndarray) -> list[np.ndarray]:
        """The chosen terms of each text."""
        at = np.flatnonzero(chosen)
        at = at[np.argsort(owner[at], kind="stable")]
        return np.split(term[at], np.searchsorted(owner[at], np.arange(1, self.n)))

    def scores(self, text: int) -> np.ndarray:
        """How well each text answers the tokens of text number ``text``."""
        rare = self._rare[text]
        at = places(self._opens[rare], self._sizes[rare])
        return np.bincount(self._owner[at], self._weight[at], self.n) + self._columns[self._common[text]].sum(0)


def fill_windows(index: ShardIndex, lengths: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as pieces (text, start, length); all but the last have ``window`` tokens."""
    left, begin = lengths.copy(), np.zeros(len(lengths), np.int64)

    def take(text: int, most: int) -> tuple[int, int, int]:
        piece = (text, int(begin[text]), min(int(left[text]), most))
        begin[text] += piece[2]
        left[text] -= piece[2]
        return piece

    for seed in range(len(lengths)):
        while left[seed]:
            pieces = [take(seed, window)]
            room = window - pieces[0][2]
            unused = np.flatnonzero(left)
            ranked = unused[np.argsort(-index.scores(seed)[unused], kind="stable")] if room else unused
            while room and len(ranked):
                fits = np.flatnonzero(left[ranked] <= room)
                best = fits[0] if len(fits) else 0
                pieces.append(take(int(ranked[best]), room))
                room -= pieces[-1][2]
                ranked = np.delete(ranked, best)
            yield pieces


def _unpadded(total: int) -> list[int]:
    """Powers of two that add up to ``total``, the largest first."""
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                   text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """All documents, each followed by ``end_id``, in sequences of ``window`` tokens.

    Returns a row for each piece of a document: ``id_col``, ``start`` (tokens of the document
    before it), ``doc_tokens`` (of the whole document), ``token_ids`` (binary, see
    ``token_type``), ``sequence_id`` and ``offset`` (its place in the sequence).  ``window``
    is a power of two.  A shorter sequence has a power of two as its length.  A null text
    reads as empty and has only its end.  Repeated rows and null ids stay.
    """
    spark = documents.sparkSession
    vocabulary = tokenizer_encoder(tokenizer_path)[1]
    width, size = token_type(vocabulary, end_id), max(vocabulary, end_id + 1)
    pieces = saved(_encoded(documents, id_col, text_col, tokenizer_path, end_id, window), "pieces")
    whole = F.octet_length("token_ids") == window * np.dtype(width).itemsize
    rests = pieces.where(~whole)
    owners = _owners(rests, width, size)
    total = rests.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("token_ids")).alias("bytes")).first()
    rarity = np.log(1 + (total.n - owners + 0.5) / (owners + 0.5))
    usual = (total.bytes or 0) / np.dtype(width).itemsize / max(total.n, 1)
    shared = spark.sparkContext.broadcast(rarity)

    def packed(batches):
        part, made = TaskContext.get().partitionId() << 33, 0
        held: list[tuple] = []  # (id, start, doc_tokens, ids)

        def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal made
            flat, numbers, offsets = [], [], []
            for sequence in sequences:
                at = 0
                for piece in sequence:
                    flat.append(piece)
                    numbers.append(2 * (part + made) + 1)
                    offsets.append(at)
                    at += len(piece[3])
                made += 1
            ids, start, tokens, own = zip(*flat)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, key_type), pa.array(start, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([x.tobytes() for x in own], pa.binary()), pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())],
                [id_col, *_PIECES, "sequence_id", "offset"])

        def cut(piece: tuple, start: int, length: int) -> tuple:
            return piece[0], piece[1] + start, piece[2], piece[3][start:start + length]

        def packed_shard() -> Iterator[pa.RecordBatch]:
            nonlocal held
            index = ShardIndex([piece[3] for piece in held], shared.value, usual)
            sequences = [[cut(held[text], start, length) for text, start, length in sequence]
                         for sequence in fill_windows(index, np.array([len(piece[3]) for piece in held]), window)]
            short = sum(len(piece[3]) for piece in sequences[-1]) < window
            held = sequences.pop() if short else []
            if sequences:
                yield rows(sequences)

        key_type = None
        for batch in batches:
            key_type = batch.schema[0].type
            for piece in zip(*(column.to_pylist() for column in batch.columns[:4])):
                held.append((*piece[:3], np.frombuffer(piece[3], width)))
                if len(held) >= SHARD:
                    yield from packed_shard()
        if held:
            yield from packed_shard()
        if held:
            sequences, at = [], 0
            for length in _unpadded(sum(len(piece[3]) for piece in held)):
                sequences.append([])
                while length:
                    piece = cut(held[0], at, length)
                    sequences[-1].append(piece)
                    length, at = length - len(piece[3]), at + len(piece[3])
                    if at == len(held[0][3]):
                        held, at = held[1:], 0
            yield rows(sequences)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields[:4])
    together = (rests.repartitionByRange("rarest", id_col, "start").sortWithinPartitions("rarest", id_col, "start")
                .select(id_col, *_PIECES).mapInArrow(packed, f"{columns}, sequence_id long, offset long"))
    alone = pieces.where(whole).select(
        id_col, *_PIECES, (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return alone.union(saved(together, "packed"))  # written, as ranges may be cut elsewhere in another run


def piece_digests(packed: DataFrame, width: str, id_col: str = "doc_id") -> DataFrame:
    """Each piece with its ``length`` and the CRC-32 of its ids as unsigned 32-bit integers."""
    def digested(batches):
        for batch in batches:
            ids = [np.frombuffer(own.as_buffer(), width) for own in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(map(len, ids), pa.int64()),
                 pa.array([zlib.crc32(own.astype("<u4").tobytes()) for own in ids], pa.int64()), *batch.columns[3:]],
                [id_col, "start", "length", "ids_crc32", *batch.schema.names[3:]])

    key = f"`{id_col}` {packed.schema[id_col].dataType.simpleString()}"
    return packed.select(id_col, "start", "token_ids", "doc_tokens", "sequence_id", "offset").mapInArrow(
        digested, f"{key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")

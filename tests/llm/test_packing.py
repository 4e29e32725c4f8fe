"""Packed sequences: every token in one place, little padding, and neighbours that fit."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerofeat.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, texts):
    rows = [(i, text, "x", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, offset string, start int").repartition(3)


def test_every_token_lies_in_one_piece(spark):
    from tokenizers import Tokenizer

    tokenizer, draw = Tokenizer.from_file(PATH), random.Random(1)
    texts = [None, "", " ", "word", "é 日本語\n\n x", "long " * 5000, "a" * 3000]
    texts += [" ".join(f"w{draw.randrange(500)}" for _ in range(draw.randrange(900))) for _ in range(60)]
    texts += texts[:20]
    pieces = packing.pack_documents(table(spark, texts), PATH, 0, window=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u2").tolist()
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, len(ids)))
    for i, text in enumerate(texts):
        joined = []
        for start, ids, total in sorted(documents[i]):
            assert start == len(joined)
            joined += ids
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] and total == len(joined)
    lengths = Counter()
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        lengths[at] += 1
    assert all(length <= 256 and length & (length - 1) == 0 for length in lengths)
    assert sum(lengths.values()) - lengths[256] <= 3 * 8  # a task leaves one short sequence, in up to 8 parts


def test_texts_around_a_full_window_and_longer_than_a_slice(spark):
    from tokenizers import Tokenizer

    first, later = Tokenizer.from_file(PATH).encode("on on", add_special_tokens=False).ids
    words = [254, 255, 256, 257, 511, 900_000, 1, 255]
    pieces = packing.pack_documents(table(spark, [" ".join(["on"] * n) for n in words]).coalesce(1), PATH, 0, window=256)
    found = defaultdict(list)
    for p in pieces.orderBy("start").collect():
        assert p.start == len(found[p.doc_id]) and p.doc_tokens == words[p.doc_id] + 1
        found[p.doc_id] += np.frombuffer(p.token_ids, "<u2").tolist()
    assert all(found[i] == [first, *[later] * (n - 1), 0] for i, n in enumerate(words))


def test_scores_are_those_of_the_formula():
    draw = random.Random(2)
    texts = [np.array([draw.randrange(30) for _ in range(draw.randrange(1, 40))], np.uint16) for _ in range(50)]
    owners = Counter(t for text in texts for t in set(text.tolist()))
    rarity = np.array([math.log(1 + (50 - owners[t] + 0.5) / (owners[t] + 0.5)) for t in range(30)])
    usual = np.mean([len(t) for t in texts])
    index = packing.ShardIndex(texts, rarity, usual)
    for seed in (0, 7, 49):
        scores = index.scores(seed)
        for other in set(range(50)) - {seed}:
            often = Counter(texts[other].tolist())
            expected = sum(rarity[t] * often[t] * (packing.K1 + 1) / (
                often[t] + packing.K1 * (1 - packing.B + packing.B * len(texts[other]) / usual)) for t in set(texts[seed].tolist()))
            assert scores[other] == pytest.approx(expected)


def test_a_sequence_takes_the_texts_most_like_its_seed():
    draw = random.Random(3)
    texts = [np.array([1000 * (i % 4) + draw.randrange(60) for _ in range(64)], np.uint16) for i in range(64)]
    index = packing.ShardIndex(texts, np.ones(4000), 64)
    for pieces in packing.fill_windows(index, np.full(64, 64), 256):
        assert len({text % 4 for text, _, _ in pieces}) == 1 and len(pieces) == 4


def test_empty_table_and_null_ids(spark):
    docs = table(spark, ["a b"])
    assert packing.pack_documents(docs.limit(0), PATH, 0).count() == 0
    odd = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    digests = packing.piece_digests(packing.pack_documents(odd, PATH, 0), "<u2")
    assert Counter(r.doc_id for r in digests.collect()) == Counter([None, 3, 3])

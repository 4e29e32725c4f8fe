"""Token ids against the public tokenizer libraries, and exact round trips."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from aerofeat.llm import byte_bpe, token_files, word_cache
from aerofeat.llm.storage import new_folder

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = ["", None, "  ", " a  b ", "it's 123,456!!! ***", "word " * 3000, "a" * 3000, "ab" * 400 + " c",
         "日本語 テキスト é", "x  y\x1c z\x85 w \t q\n\n\nr", "same text", "same text", "<|endoftext|> in a text"]


@pytest.fixture()
def documents(spark):
    rows = [(i, text, "other", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, decoded string, n_tokens int").repartition(3)


def test_merge_ranks_give_the_ids_of_the_public_library(documents):
    import tiktoken

    bpe = byte_bpe.ByteBpe(RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rows = {r.doc_id: r for r in byte_bpe.encode_documents(documents, RANKS).collect()}
    digests = {r.doc_id: r for r in byte_bpe.encoding_digests(documents, RANKS).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert rows[i].token_ids == ids
        assert bytes(rows[i].decoded) == (text or "").encode()
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_long_and_short_pieces_merge_alike():
    bpe = byte_bpe.ByteBpe(RANKS)
    draw = np.random.default_rng(1)
    for length in (2, 3, 17, 64, 200):
        piece = bytes(draw.choice(list(b"abcdet \n"), length).tolist())
        assert bpe._merge_rows([piece], 256)[0] == bpe._merge_long(piece)


def test_token_files_hold_every_document_in_order(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    folder = token_files.write_token_files(documents, new_folder(spark, "test"), path, end_id=2)
    rows = sorted(token_files.read_token_digests(spark, folder).collect())
    start = 0
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for row, text in zip(rows, TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_tables_and_null_ids(spark, documents):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    none = documents.limit(0)
    assert byte_bpe.encoding_digests(none, RANKS).count() == 0
    folder = token_files.write_token_files(none, new_folder(spark, "test"), path, end_id=2)
    assert token_files.read_token_digests(spark, folder).count() == 0
    odd = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    folder = token_files.write_token_files(odd, new_folder(spark, "test"), path, end_id=2)
    assert [r.doc_id for r in token_files.read_token_digests(spark, folder).orderBy("start").collect()] == [None, 3, 3]


def test_words_that_come_often_survive_when_room_is_made(monkeypatch):
    encoded = []

    def encode_many(keys):
        encoded.extend(keys)
        return np.array([len(key) for key in keys]), np.ones(len(keys), np.int64)

    monkeypatch.setattr(word_cache, "_MAX_BYTES", 5_000)
    cache = word_cache.WordCache(encode_many)
    for i in range(50):
        text = f"a often {i}rare{i} often other{i} often"
        assert list(cache.encode([text]))[0].tolist() == [2, *map(len, text.split()[1:])]
    assert len(cache._known) < 60
    assert encoded.count("often") == 1


def test_signs_and_line_ends_do_not_make_new_words():
    encoded = []

    def encode_many(keys):
        encoded.extend(keys)
        return np.array([len(word_cache.as_written(key)) for key in keys]), np.ones(len(keys), np.int64)

    cache = word_cache.WordCache(encode_many)
    ids = list(cache.encode(["so one two", "so one$$$ two***\none one!\none"]))
    assert [i.tolist() for i in ids] == [[2, 4, 4], [2, 4, 3, 4, 3, 1, 3, 4, 1, 1, 3]]
    assert len(encoded) == len(set(encoded))
    assert not any(key.strip()[:1].isalpha() and not key.strip().isalpha() for key in encoded)

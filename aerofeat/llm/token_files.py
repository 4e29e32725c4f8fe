"""Token ids as flat binary files with 64-bit document offsets.

A folder holds, for each range ``p`` of ascending document ids,

* ``tokens-p.bin``: the ids of its documents, one after another, as little-endian
  unsigned integers (16 bits if the vocabulary fits, else 32),
* ``ends-p.bin``: for each document the number of ids up to its end, unsigned 64-bit,
* ``docs-p.bin``: its document ids, signed 64-bit (the smallest such number is null),

and ``index.json`` with the integer width and, for each range, its number of
documents and tokens and its base: the tokens of all ranges before it.  A
document's place in the whole corpus is the base plus its own offset, so ranges
are written at the same time without knowing of each other.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeat.llm.storage import mounted_path
from aerofeat.llm.word_cache import EncodeMany, as_written, kept_cache, slices

NULL_ID = np.iinfo(np.int64).min
#: How byte-level vocabularies write a space, and words encoded in one string.
_SPACE_SIGN, _TOGETHER = "\u0120", 128


@lru_cache(maxsize=2)
def tokenizer_encoder(path: str) -> tuple[EncodeMany, int]:
    """What a ``WordCache`` encodes with, and the vocabulary size; loaded once in each process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab().items():
        opens[number] = token.startswith(_SPACE_SIGN)

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_many(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Plain words are encoded many at a time: only the first token of each opens with a space.
        alone = np.array([not k.isalpha() and (" " in k or not k or k[0].isspace() or k[-1].isspace()) for k in keys], bool)
        plain = [key for key, own in zip(keys, alone.tolist()) if not own]
        joined = np.concatenate([np.empty(0, np.uint32), *ids_of(
            [" " + " ".join(plain[lo:lo + _TOGETHER]) for lo in range(0, len(plain), _TOGETHER)])])
        others = ids_of([as_written(keys[i]) for i in np.flatnonzero(alone)])
        lengths = np.empty(len(keys), np.int64)
        lengths[~alone] = np.diff(np.r_[np.flatnonzero(opens[joined]), len(joined)])
        lengths[alone] = list(map(len, others))
        ids, owner = np.empty(int(lengths.sum()), np.uint32), np.repeat(alone, lengths)
        ids[~owner], ids[owner] = joined, np.concatenate([np.empty(0, np.uint32), *others])
        return ids, lengths

    return encode_many, tokenizer.get_vocab_size()


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> str:
    """Encode every whole text and write the files into the new folder ``folder``.

    ``end_id`` follows each document, also an empty or null one.  Rows with equal
    ids stay and lie next to each other; null ids come first.  An empty table gives
    an index without ranges.  The folder must be mounted on every machine under the
    same path.  A file appears under its name only when complete, so a task that runs
    twice after a loss leaves one good copy.  Returns ``folder``.
    """
    root = mounted_path(folder)
    os.makedirs(root)

    def written(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode_many, vocabulary = tokenizer_encoder(tokenizer_path)
        cache = kept_cache(encode_many)
        width = "<u2" if max(vocabulary, end_id + 1) <= 1 << 16 else "<u4"
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        names = [os.path.join(root, f"{kind}-{part:06d}.bin") for kind in ("tokens", "ends", "docs")]
        n_docs = n_tokens = 0
        files = [open(f"{name}.{attempt}", "wb") for name in names]
        try:
            for batch in batches:
                files[2].write(batch.column(0).fill_null(int(NULL_ID)).to_numpy(zero_copy_only=False)
                               .astype("<i8").tobytes())
                n_docs += batch.num_rows
                for texts in slices(batch.column(1)):
                    for ids in cache.encode(texts):
                        files[0].write(np.append(ids, end_id).astype(width).tobytes())
                        n_tokens += len(ids) + 1
                        files[1].write(n_tokens.to_bytes(8, "little"))
        finally:
            for file in files:
                file.close()
        if n_docs:
            for name in names:
                os.replace(f"{name}.{attempt}", name)
            yield pa.RecordBatch.from_pydict({"part": [part], "docs": [n_docs], "tokens": [n_tokens], "width": [width]})
        else:
            for name in names:
                os.remove(f"{name}.{attempt}")

    ranges = (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .repartitionByRange("id").sortWithinPartitions("id")
              .mapInArrow(written, "part long, docs long, tokens long, width string"))
    parts, base = [], 0
    for row in sorted(ranges.collect()):  # one row for each range
        parts.append({"part": row.part, "docs": row.docs, "tokens": row.tokens, "base": base})
        base += row.tokens
        width = row.width
    with open(os.path.join(root, "index.json"), "w") as out:
        json.dump({"width": width if parts else "<u4", "parts": parts}, out)
    return folder


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files: where its ids start, how many, and their CRC-32.

    Columns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id) and ``ids_crc32`` (over the ids as little-endian unsigned 32-bit
    integers).  The files are memory-mapped, a range in each row of work.
    """
    root = mounted_path(folder)
    with open(os.path.join(root, "index.json")) as index:
        layout = json.load(index)
    width, parts = layout["width"], layout["parts"]

    def documents_of(batches):
        for batch in batches:
            for part, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens, ends, ids = (np.memmap(os.path.join(root, f"{kind}-{part:06d}.bin"), dtype, "r")
                                     for kind, dtype in (("tokens", width), ("ends", "<u8"), ("docs", "<i8")))
                for lo in range(0, len(ids), 4096):
                    stop = ends[lo:lo + 4096].astype(np.int64)
                    start = np.append(ends[lo - 1] if lo else 0, stop[:-1]).astype(np.int64)
                    sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(start, stop)]
                    own = np.array(ids[lo:lo + 4096])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, pa.int64(), mask=own == NULL_ID), pa.array(base + start), pa.array(stop - start),
                         pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    work = spark.createDataFrame([(p["part"], p["base"]) for p in parts], "part long, base long")
    return work.repartition(max(1, len(parts))).mapInArrow(
        documents_of, "doc_id long, start long, n_tokens long, ids_crc32 long")

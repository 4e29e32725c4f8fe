"""Periodic runs of words in whole documents, and the texts without the repetitions.

Generated and scraped texts often end in a loop: the same words again and again.  Each
document's runs are found on a grammar of its words (see ``word_grammar``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeat.llm.shingles import scrambled, word_hashes
from aerofeat.llm.word_grammar import find_runs

RUNS = "array<struct<start:long,length:long,period:long>>"
#: Bytes of text searched together, which bounds the working arrays.
_SLICE = 1_000_000


def _searched(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, str]]:
    """Number of words, runs (start, length, period) and collapsed text of each text."""
    starts, hashes = word_hashes(np.frombuffer(b"\n".join(texts) + b"\n", np.uint8))
    edges = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(edges))
    # A word has another number in each text, so texts can be searched side by side.
    words = np.unique(hashes + scrambled(owner), return_inverse=True)[1]
    start, length, period = find_runs(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    bounds = np.searchsorted(start, edges)
    for i, text in enumerate(texts):
        lo, hi = edges[i], edges[i + 1]
        own = slice(bounds[i], bounds[i + 1])
        parts = text.split()
        if own.start < own.stop:
            parts = [parts[k] for k in np.flatnonzero(kept[lo:hi]).tolist()]
        yield int(hi - lo), np.stack([start[own] - lo, length[own], period[own]]), b" ".join(parts).decode()


def find_periodic_runs(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every row.

    Words are runs of characters other than space and the control characters 9 to 13, and
    count from 0.  ``runs`` holds the start, length and smallest period of every longest
    stretch with at least four repetitions and six words, by start, then period.
    ``collapsed`` has the words joined by one space, without those that a run repeats after
    its first period.  A null or empty text has no words, no runs and an empty ``collapsed``.
    Other columns stay; earlier ones with these three names are replaced.
    """
    source = documents.drop("n_words", "runs", "collapsed")

    def searched(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            done = held = 0
            part: list[bytes] = []
            for i in range(batch.num_rows):
                part.append((texts[i].as_py() or "").encode())
                held += len(part[-1])
                if held < _SLICE and i < batch.num_rows - 1:
                    continue
                counts, runs, collapsed = zip(*_searched(part))
                ends = np.cumsum([0, *(own.shape[1] for own in runs)]).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(column) for column in np.hstack(runs)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(done, len(part)).columns, pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(ends, fields), pa.array(collapsed, pa.string())],
                    [*batch.schema.names, "n_words", "runs", "collapsed"])
                done, held, part = done + len(part), 0, []

    added = T.StructType.fromDDL(f"n_words long, runs {RUNS}, collapsed string")
    return source.mapInArrow(searched, T.StructType([*source.schema.fields, *added.fields]))


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then that with the smaller period.  Without
    runs, the columns of the longest one are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))

    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

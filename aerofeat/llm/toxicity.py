"""Toxicity of whole documents by a recurrent network over overlapping windows.

The network scores windows of words; a document is as toxic as its worst window.  Labels
are known for documents only, so training alternates: it takes the window of a toxic
document that looks worst so far as its toxic one, and of clean documents the windows
that look worst and some others, all as clean.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeat.llm.recurrent import Adam, AttentiveGru, word_features
from aerofeat.llm.word_cache import Numbering, release_cache, slices

#: Words of a window, and words from the start of one to the start of the next.  A passage of
#: up to 25 words lies whole in some window.
WINDOW, STRIDE = 32, 8
#: Training needs examples rather than every passage, so its windows are further apart.
TRAINING_STRIDE = 24
#: Labelled documents of each class that training uses at most, in the order of a hash.
SAMPLE = 500
THRESHOLD = 0.7
#: Bytes of known words that a scorer keeps between slices of texts.
_MAX_BYTES = 180_000_000
_ROOM = 500_000
_BATCH = 2_048
_STEPS = 50
_LEAST_DOCUMENTS = 4


def window_starts(n_words: int, stride: int = STRIDE) -> range:
    """Starts of the windows that cover ``n_words`` words; none without words."""
    return range(0, max(n_words - WINDOW + stride, 1) if n_words else 0, stride)


class WindowScorer:
    """Scores every window of a text; remembers what known words add to the network."""

    def __init__(self, network: AttentiveGru):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self._rows = Numbering(bytes_of_a_word=150 + 24 * self.network.hidden)
        self._gates = np.empty((_ROOM, 6 * self.network.hidden), np.float32)  # takes memory as it fills

    def windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Score of each window, and the document it belongs to."""
        if self._rows.size > _MAX_BYTES:
            self._forget()
        rows = [self._rows.numbers(text.split()) for text in texts]
        if new := self._rows.take_new():
            known, total = len(self._rows) - len(new), len(self._rows)
            if total > len(self._gates):
                self._gates = np.concatenate([self._gates[:known], np.empty((total, self._gates.shape[1]), np.float32)])
            self._gates[known:total] = self.network.projected(word_features(new))
        lengths = np.array([len(own) for own in rows])
        place = np.concatenate([*rows, np.zeros(WINDOW, np.int64)])
        firsts = np.cumsum(lengths) - lengths
        starts = [(firsts[i] + s, i, firsts[i] + n) for i, n in enumerate(lengths.tolist()) for s in window_starts(n)]
        if not starts:
            return np.empty(0), np.empty(0, np.int64)
        start, owner, end = np.array(starts, np.int64).T
        scores = []
        for lo in range(0, len(start), _BATCH):
            steps = start[lo:lo + _BATCH] + np.arange(WINDOW)[:, None]
            scores.append(self.network.score(self._gates[place[steps]], (steps < end[lo:lo + _BATCH]).astype(np.float32)))
        return np.concatenate(scores), owner

    def documents(self, texts: list[str]) -> np.ndarray:
        """The worst window's score of each text; 0 for a text without words."""
        out = np.zeros(len(texts))
        scores, owner = self.windows(texts)
        np.maximum.at(out, owner, scores)
        return out


def train(texts: list[str], toxic: list[int], epochs: int = 4, seed: int = 3) -> AttentiveGru:
    """A network fitted to labelled whole texts.  Without both classes it stays neutral."""
    network, draw = AttentiveGru(), np.random.default_rng(seed)
    split, labels = [text.split() for text in texts], np.array(toxic, np.float32)
    if not (labels == 1).any() or not (labels == 0).any():
        return network
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words))}
    word_rows, char_rows, counts = word_features(list(vocabulary))
    char_at = np.cumsum(counts) - counts
    windows, owner = [], []
    for i, words in enumerate(split):
        ids = [vocabulary[w] for w in words]
        for s in window_starts(len(ids), TRAINING_STRIDE):
            windows.append(ids[s:s + WINDOW])
            owner.append(i)
    owner = np.array(owner)
    mask = np.zeros((len(windows), WINDOW), np.float32)
    place = np.zeros((len(windows), WINDOW), np.int64)
    for i, ids in enumerate(windows):
        place[i, :len(ids)], mask[i, :len(ids)] = ids, 1
    taught = {}  # words and runs of a few documents say nothing, and stay at 0
    for table, rows, counts_of in (("word", word_rows, np.ones_like(counts)), ("char", char_rows, counts)):
        surprise, common = _surprise(split, labels, vocabulary, rows, counts_of, len(network.w[table]))
        network.w[table][:, 0] += surprise
        network.w[table] *= common[:, None]
        taught[table] = common[:, None]
    evidence = network.inputs((word_rows, char_rows, counts))[:, 0]
    clean = place[(labels[owner] == 0)[:, None] & (mask > 0)]
    if not len(clean):
        return network
    adam = Adam(network.w)
    for epoch in range(epochs):
        if epoch:
            gates = network.projected((word_rows, char_rows, counts))
            looks = np.concatenate([network.score(gates[place[lo:lo + _BATCH].T], mask[lo:lo + _BATCH].T)
                                    for lo in range(0, len(windows), _BATCH)])
        else:
            looks = np.where(mask > 0, evidence[place], -np.inf).max(1)
        order = np.lexsort((-looks, owner))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(owner, owner[order])
        bad = np.flatnonzero((labels[owner] == 1) & (rank == 0))
        good = np.flatnonzero((labels[owner] == 0) & ((rank < 2) | (draw.random(len(owner)) < 0.1)))
        chosen = np.concatenate([good, np.tile(bad, max(1, len(good) // (3 * len(bad))))])
        draw.shuffle(chosen)
        size = min(128, max(16, len(chosen) // _STEPS))  # few windows need as many steps as many
        for lo in range(0, len(chosen), size):
            own = chosen[lo:lo + size]
            # Other clean words around the worst one: the surroundings must not be learnt by heart.
            ids, worst = place[own], np.where(mask[own] > 0, evidence[place[own]], -np.inf).argmax(1)
            swapped = (labels[owner[own]] == 1)[:, None] & (draw.random(ids.shape) < 0.8)
            swapped[np.arange(len(own)), worst] = False
            ids = np.where(swapped, draw.choice(clean, ids.shape), ids)
            words, at = np.unique(ids, return_inverse=True)
            runs = np.repeat(char_at[words], counts[words]) + _within(counts[words])
            features = (word_rows[words], char_rows[runs], counts[words])
            kept = (draw.random(len(words)) < 0.6).astype(np.float32)  # character runs alone must do as well
            gradients = network.gradients(features, at.reshape(-1, WINDOW).T, mask[own].T, labels[owner[own]], kept)
            adam.step(gradients | {table: gradients[table] * common for table, common in taught.items()})
    return network


def _surprise(split, labels, vocabulary, rows, counts, size) -> tuple[np.ndarray, np.ndarray]:
    """How much oftener each hashed row occurs in toxic documents than expected, as a logarithm.

    It starts the embeddings, and shows the first windows to learn from.  The second array
    has 1 for rows that occur in enough documents, else 0.
    """
    starts, toxic, seen = np.cumsum(counts) - counts, np.zeros(size), np.zeros(size)
    for words, label in zip(split, labels):
        own = np.array([vocabulary[w] for w in set(words)], np.int64)
        found = np.unique(rows[np.repeat(starts[own], counts[own]) + _within(counts[own])])
        seen[found] += 1
        toxic[found] += label
    return np.log((toxic + 2) / (seen * labels.mean() + 2)), (seen >= _LEAST_DOCUMENTS).astype(np.float32)


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... inside each run of the given lengths."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def is_held_out(id_col: str = "doc_id"):
    """Rows that take no part in training: the CRC-32 of the id leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentiveGru:
    """Train on at most ``sample`` labelled documents of each class.

    Both tables have ``doc_id``; ``labels`` has ``toxic``, 0 or 1, and a null teaches
    nothing.  The sample is the same in every run.  Its ids are few, so they go to the
    documents, which are not shuffled.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~is_held_out()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    few = None
    for value in (0, 1):
        own = known.where(F.col("toxic") == value).orderBy(order, "doc_id").limit(sample)
        few = own if few is None else few.union(own)
    rows = (documents.select("doc_id", "text").join(F.broadcast(few), "doc_id").orderBy(order, "doc_id")
            .toPandas())
    return train(rows.text.fillna("").tolist(), rows.toxic.astype(int).tolist())


def score_toxicity(documents: DataFrame, network: AttentiveGru, text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: ``score`` from 0 to 1, and ``toxic`` where it reaches ``threshold``.

    All columns stay, and earlier columns named ``score`` or ``toxic`` are replaced.  Only
    the text counts.  A null text, like one without words, scores 0.
    """
    source = documents.drop("score", "toxic")
    shared = documents.sparkSession.sparkContext.broadcast((network.w, network.hidden))

    def scored(batches):
        release_cache()
        weights, hidden = shared.value
        own = AttentiveGru(hidden=hidden)
        own.w = weights
        scorer = WindowScorer(own)
        for batch in batches:
            texts = slices(batch.column(batch.schema.get_field_index(text_col)))
            scores = np.concatenate([np.empty(0), *(scorer.documents(part) for part in texts)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(scores >= threshold)],
                [*batch.schema.names, "score", "toxic"])

    schema = T.StructType([*source.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("toxic", T.BooleanType())])
    return source.mapInArrow(scored, schema)

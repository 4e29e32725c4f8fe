"""Nearest vectors by a hierarchical k-means tree with best-bin-first search.

The tree is fitted on a bounded sample; its leaves then take all vectors.  A search walks
the tree through a priority queue: it opens the nearest branch first, whatever its depth,
and visits leaves in that order.  How many leaves to visit is widened on the sample until
the wanted recall is reached; a query whose leaves hold too few vectors goes on.  Queries meet the vectors of their leaves in blocks, so a leaf
that holds very many equal vectors is shared out over tasks.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerofeat.llm.storage import saved

#: Vectors that the tree and the number of visits are fitted on, at most.
SAMPLE = 10_000
BRANCHES, LEAF_ROWS = 8, 80
RECALL = 0.97
#: Vectors and queries that meet in one block.
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 2_048
#: Entries of vectors that are compared at a time, so that memory does not grow with a block's queries.
BLOCK_ENTRIES = 1 << 19
#: More than the error of a cosine from a matrix product.
ROUNDING = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Tree:
    """Inner nodes have ``centres`` and ``children``; a leaf has its ``number``."""

    centres: np.ndarray | None = None
    children: list[Tree] = field(default_factory=list)
    number: int = -1


def fit_tree(rows: np.ndarray, draw: np.random.Generator, leaves: list[Tree]) -> Tree:
    """Split unit vectors by k-means until few are left; equal vectors stay together."""
    if len(rows) > LEAF_ROWS and (rows != rows[0]).any():
        centres = rows[draw.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(8):
            own = np.argmax(rows @ centres.T, 1)
            sums = np.stack([rows[own == i].sum(0) for i in range(BRANCHES)])
            full = np.linalg.norm(sums, axis=1) > 1e-9
            centres = unit(sums[full]) if full.all() else np.vstack([unit(sums[full]), centres[~full]])
        own = np.argmax(rows @ centres.T, 1)
        used = np.unique(own)
        if len(used) > 1:
            return Tree(centres[used], [fit_tree(rows[own == i], draw, leaves) for i in used])
    leaves.append(Tree(number=len(leaves)))
    return leaves[-1]


def leaves_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf that each unit vector falls into."""
    if not tree.children:
        return np.full(len(rows), tree.number)
    own, out = np.argmax(rows @ tree.centres.T, 1), np.empty(len(rows), np.int64)
    for i, child in enumerate(tree.children):
        out[own == i] = leaves_of(child, rows[own == i])
    return out


def best_leaves(tree: Tree, query: np.ndarray, visits: int, held: dict[int, int] | None = None,
                least: int = 0) -> list[int]:
    """The first ``visits`` leaves in best-bin-first order.

    More follow until the leaves hold ``least`` vectors; ``held`` has the number in each.
    """
    queue, order, found, near = [(0.0, 0, tree)], 1, [], 0
    while queue and (len(found) < visits or near < least):
        _, _, node = heapq.heappop(queue)
        if not node.children:
            found.append(node.number)
            near += held.get(node.number, 0) if held else 0
            continue
        for distance, child in zip((-(node.centres @ query)).tolist(), node.children):
            heapq.heappush(queue, (distance, order, child))
            order += 1
    return found


def calibrated_visits(tree: Tree, n_leaves: int, rows: np.ndarray, k: int, recall: float) -> int:
    """Widen the number of leaves until sample queries find ``recall`` of their neighbours."""
    leaf, queries = leaves_of(tree, rows), np.arange(0, len(rows), max(1, len(rows) // 300))
    near = rows[queries] @ rows.T
    near[np.arange(len(queries)), queries] = -np.inf
    best = leaf[np.argsort(-near, 1)[:, :k]]
    order = [{number: at for at, number in enumerate(best_leaves(tree, rows[q], n_leaves))} for q in queries]
    needed = np.array([[own[number] for number in row] for own, row in zip(order, best)])
    visits = 1
    while visits < n_leaves and (needed < visits).mean() < recall:
        visits = min(n_leaves, visits + max(1, visits // 4))
    return visits


def _usable(vector: Column) -> Column:
    """No null, no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    width = len(column[0])
    return column.combine_chunks().cast(pa.list_(pa.float64(), width)).flatten().to_numpy().reshape(-1, width)


def _block_search(k: int):
    """The ``k`` nearest of a block of vectors for each query of the block.

    Matrix products find the vectors that may be among them; only these are scored one by one.
    """
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(rows):
            ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"])
            asking, wanted = queries["id"].to_numpy(), _matrix(queries["vector"])
            lengths, reach = np.sqrt((vectors * vectors).sum(1)), np.sqrt((wanted * wanted).sum(1))
            nth, step = min(k, len(ids)) - 1, max(1, BLOCK_ENTRIES // vectors.size)
            for part in (slice(i, i + step) for i in range(0, len(asking), step)):
                other = asking[part, None] != ids
                rough = np.where(other, wanted[part] @ vectors.T / (reach[part, None] * lengths), -np.inf)
                cut = -np.partition(-rough, nth, 1)[:, nth, None]
                query, near = np.nonzero((rough >= cut - ROUNDING) & other)
                query += part.start
                # Row by row in one order, so that equal vectors have equal scores.
                score = (vectors[near] * wanted[query]).sum(1) / (lengths[near] * reach[query])
                order = np.lexsort((ids[near], -score, query))
                query, near, score = query[order], near[order], score[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append((asking[query[first]], ids[near[first]], score[first]))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["query_id", "vec_id", "score"])
    return search


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors, by cosine, of each row for which ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by the
    smaller id.  Vectors that are null or zero, or hold a null or non-finite component, take no
    part; all others need one length.  Rows without an id take no part either.
    """
    usable = vectors.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                         queries.alias("asks"))
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()
    leaves: list[Tree] = []
    known = unit(np.stack(sample.vector)) if len(sample) else np.ones((1, 1))
    tree = fit_tree(known, np.random.default_rng(11), leaves)
    visits = calibrated_visits(tree, len(leaves), known, min(k, max(1, len(known) - 1)), recall)

    def placed(batches):
        for batch in batches:
            batch["leaf"] = leaves_of(tree, unit(np.stack(batch.vector))) if len(batch) else []
            yield batch[["id", "vector", "leaf"]]

    def asked(batches):
        for batch in batches:
            if len(batch):
                batch["leaves"] = [best_leaves(tree, v, visits, held, k + 1) for v in unit(np.stack(batch.vector))]
                yield batch[["id", "vector", "leaves"]]

    schema = f"id long, vector {rows.schema['vector'].dataType.simpleString()}"
    stored = saved(rows.mapInPandas(placed, f"{schema}, leaf long"), "leaves")
    # A row for each leaf.  A query may be one of the vectors in its leaves, so it needs one more than ``k``.
    held = {r.leaf: r["count"] for r in stored.groupBy("leaf").count().collect()}
    # Kept with one row for each query, which becomes one for each visit only where these are needed.
    asking = (saved(rows.where("asks").mapInPandas(asked, f"{schema}, leaves array<long>"), "visits")
              .select("id", "vector", F.explode("leaves").alias("leaf")))

    def blocks(frame: DataFrame, size: int, name: str) -> DataFrame:
        return frame.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    # At most a row for each leaf of the tree, whose sample is bounded.
    shares = F.broadcast(blocks(stored, BLOCK_ROWS, "row_blocks").join(blocks(asking, BLOCK_QUERIES, "query_blocks"), "leaf"))

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its kind, and with every block of the other kind."""
        return (frame.join(shares, "leaf").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    keys = ["leaf", "row_blocks", "query_blocks"]
    found = (dealt(asking, "query_blocks", "row_blocks").groupBy(*keys)
             .cogroup(dealt(stored, "row_blocks", "query_blocks").groupBy(*keys))
             .applyInArrow(_block_search(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Whitening of embeddings by a distributed Golub-Kahan-Lanczos bidiagonalisation.

Vectors become whole numbers first, so that equal ones can be told exactly and their sums
are exact.  The fit looks at each distinct vector once.  Its centred rows X never leave
their tasks: a step sends one direction v to them, they form u from X v, and the sums of X'u
come back, from which the next v follows.  Each new u and v is made orthogonal to all earlier
ones.  The left vectors u are as long as the table; they are kept as what X has to be
multiplied with to get them.

The singular values of the small bidiagonal matrix, and its right vectors, give the
deviations and the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeat.llm.storage import saved

#: Steps end when the wanted directions are this exact, as a share of the largest singular value.
TOLERANCE = 1e-14
#: Below this share of the whole a singular value counts as zero.
_NOTHING = 1e-11
_LARGEST = float(1 << 62)


@dataclass
class Whitening:
    """What a fit knows: ``sums`` over ``n`` distinct vectors, and a column for each component."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float | None = None

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums]) if self.n else np.zeros(0)


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """``vectors`` with ``x``: each entry times ``scale``, rounded down.

    Rows go whose vector is null or empty, has a null, NaN, infinite or (times ``scale``) over
    62 bits long entry, or has another length than most vectors (of equally frequent lengths
    the smallest counts).
    """
    def fits(entry: Column) -> Column:
        return F.coalesce(F.abs(entry.cast("double") * scale) < _LARGEST, F.lit(False))  # NaN counts as largest

    usable = vectors.where(F.coalesce(F.size(vector_col) > 0, F.lit(False)) & F.forall(vector_col, fits))
    usual = usable.groupBy(F.size(vector_col).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return (usable.where(F.size(vector_col) == (usual.width if usual else 0))
            .withColumn("x", F.transform(vector_col, lambda entry: F.floor(entry.cast("double") * scale).cast("long"))))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _blocks(distinct: DataFrame) -> DataFrame:
    """The vectors ``x`` as whole matrices in binary, with their number of rows."""
    def packed(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "matrix": [_matrix(batch.column(0)).tobytes()]})

    return distinct.select("x").mapInArrow(packed, "rows long, matrix binary")


class CentredRows:
    """The fitted rows, from which only sums come back: one short row for each core."""

    def __init__(self, distinct: DataFrame):
        spark = distinct.sparkSession
        self._blocks = saved(_blocks(distinct), "vector-blocks").coalesce(max(1, spark.sparkContext.defaultParallelism))
        parts = self._sum(_exact_sums)
        self.n = sum(int(p[0]) for p in parts)
        self.sums = [sum(high) * (1 << 32) + sum(low) for high, low in zip(*(
            zip(*(p[1 + half::2].astype(int).tolist() for p in parts)) for half in (0, 1)))] if parts else []
        self.mean = np.array([s / self.n for s in self.sums])

    def _sum(self, of_block) -> list[np.ndarray]:
        """``of_block`` (an array for each matrix) summed up in every task."""
        def summed(batches):
            total = None
            for batch in batches:
                for rows, matrix in zip(batch.column(0).to_pylist(), batch.column(1)):
                    part = of_block(np.frombuffer(matrix.as_buffer(), np.int64).reshape(rows, -1))
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()], "whole": [total.dtype == np.int64]})

        return [np.frombuffer(r.sums, np.int64 if r.whole else np.float64)
                for r in self._blocks.mapInArrow(summed, "sums binary, whole boolean").collect()]

    def products(self, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For Y = X ``directions``: X'y of its last column y, and the products Y'y."""
        mean = self.mean

        def of_block(matrix: np.ndarray) -> np.ndarray:
            rows = matrix - mean
            images = rows @ directions
            return np.r_[rows.T @ images[:, -1], images.T @ images[:, -1]]

        total = np.sum(self._sum(of_block), axis=0)
        return total[:len(mean)], total[len(mean):]

    def covariance(self, directions: np.ndarray) -> np.ndarray:
        """Covariance of the rows seen along ``directions``; with none, the sum of all variances."""
        mean, width = self.mean, directions.shape[1]

        def of_block(matrix: np.ndarray) -> np.ndarray:
            rows = matrix - mean
            images = rows @ directions
            return (images.T @ images).ravel() if width else np.array([(rows * rows).sum()])

        total = np.sum(self._sum(of_block), axis=0) / self.n
        return total.reshape(width, width) if width else total[0]


def _exact_sums(matrix: np.ndarray) -> np.ndarray:
    """Number of rows, then for each column the sums of its upper and lower 32 bits."""
    return np.r_[len(matrix), np.stack([(matrix >> 32).sum(0), (matrix & 0xFFFFFFFF).sum(0)], 1).ravel()]


def _outside(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the orthonormal columns of ``basis``; twice, for exactness."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(rows: CentredRows, wanted: int, total_variance: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` leading components (columns) and their variances; fewer if the rows have fewer.

    Steps go on until these components are exact and what no step has seen yet has less
    variance than the last of them, so that none is missed, not even one of several equal ones.
    """
    width, scale = len(rows.sums), np.sqrt(total_variance * rows.n)
    draw = np.random.default_rng(7)
    right = np.zeros((width, 0))  # the vectors v
    left = np.zeros((width, 0))  # X times these columns gives the vectors u
    back = np.zeros((width, 0))  # X'u
    small = np.zeros((0, 0))
    beta, known = 0.0, None
    while right.shape[1] < width:
        if not beta:  # a first start, or a new one where all earlier directions are closed off
            guess = _outside(draw.normal(size=width), right)
            following = _outside(rows.products(guess[:, None])[0], right)  # X'X brings it into the space of the rows
            if np.linalg.norm(following) <= _NOTHING * scale ** 2:
                break
        v = following / np.linalg.norm(following)
        direction = v - left @ (back.T @ v)  # X v without its parts along earlier u
        image, inner = rows.products(np.c_[left, direction])
        rest = inner[:-1]
        alpha = np.sqrt(max(inner[-1] - rest @ rest, 0.0))
        if alpha <= _NOTHING * scale:
            break
        k = right.shape[1]
        left, back = np.c_[left, (direction - left @ rest) / alpha], np.c_[back, (image - back @ rest) / alpha]
        right = np.c_[right, v]
        grown = np.zeros((k + 1, k + 1))
        grown[:k, :k], grown[k, k] = small, alpha
        if k:
            grown[k - 1, k] = beta
        small = grown
        following = _outside(back[:, -1], right)
        beta = np.linalg.norm(following)
        beta = beta if beta > _NOTHING * scale else 0.0
        ends, values, turned = np.linalg.svd(small)
        known = right @ turned.T, values ** 2 / rows.n
        unseen = total_variance - known[1].sum()
        if k + 1 >= wanted and (beta * np.abs(ends[-1, :wanted]) <= TOLERANCE * values[0]).all() and unseen < known[1][wanted - 1]:
            break
    if known is None:
        return np.zeros((width, 0)), np.zeros(0)
    return known[0][:, :wanted], known[1][:wanted]


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on the distinct vectors ``x`` of a table; without any variance there are no components."""
    rows = CentredRows(vectors.select("x").distinct())
    if not rows.n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    total = float(rows.covariance(np.zeros((len(rows.sums), 0))))
    found, variances = bidiagonalise(rows, components, total) if total else (np.zeros((len(rows.sums), 0)), np.zeros(0))
    error = float(np.abs(rows.covariance(found / np.sqrt(variances)) - np.eye(len(variances))).max()) if len(variances) else None
    return Whitening(rows.n, rows.sums, found, variances, total, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened`` and ``deviation`` to every row that has a whole vector ``x``.

    ``whitened`` holds the centred vector along each component, in units of its deviation.
    ``deviation`` is the sum over all dimensions of (n x - sum)^2, exact, and null where that
    exceeds 63 bits.  Earlier columns with these names are replaced.
    """
    source = vectors.drop("whitened", "deviation")
    turned = model.components / np.sqrt(model.variances)
    n, mean = model.n, model.mean
    sums = np.array([s % (1 << 64) for s in model.sums], np.uint64).view(np.int64)

    def whitened(batches):
        for batch in batches:
            x = _matrix(batch.column(batch.schema.get_field_index("x"))) if batch.num_rows else np.zeros((0, len(mean)), np.int64)
            centred = x - mean
            # Sums that fit into 64 bits come out right even if a step on the way does not.
            exact = ((x * np.int64(n) - sums) ** 2).sum(1)
            ends = np.arange(len(x) + 1, dtype=np.int32) * turned.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, (centred @ turned).ravel()),
                 pa.array(exact, pa.int64(), mask=(centred ** 2).sum(1) * float(n) ** 2 >= 2.0 ** 63)],
                [*batch.schema.names, "whitened", "deviation"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    return source.mapInArrow(whitened, f"{kept}, whitened array<double>, deviation long")


def component_rows(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256,
                   components: int = 4) -> DataFrame:
    """A row for each usable vector and component, with the figures of the fit beside them."""
    # Written once: the fit and the result read the same whole vectors.
    whole = saved(whole_vectors(vectors.select(id_col, vector_col), vector_col, scale).select(id_col, "x"), "whole-vectors")
    model = fit_whitening(whole, components)
    share = F.array(*[F.lit(float(e / model.total_variance)) for e in model.variances]).cast("array<double>")
    rows = whiten(whole, model).select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        id_col, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("place")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"))

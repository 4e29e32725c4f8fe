"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixed corpus.  Share and size give the mean
number of times that its documents should be repeated.  Every document draws its own
number of copies from the Poisson distribution with that mean, by inverting the
distribution at uniform numbers hashed from its id and a seed.  No document needs to
know of another, the draw is the same in every run, and the expected mix is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeat.llm.storage import saved

#: Largest mean of a single draw, and the most that such a draw can give.
PART, TERMS = 16, 64


def uniform(seed: int, *columns: str | Column) -> Column:
    """A number in [0, 1) hashed from the columns; equal rows get equal numbers."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 53)) / F.lit(float(1 << 53))


def poisson_inverse(u: Column, mean: Column) -> Column:
    """The smallest k whose cumulative Poisson probability exceeds ``u``, for a mean up to PART.

    More than TERMS has a probability below the precision of ``u``.
    """
    start = F.struct(F.lit(0).alias("k"), F.exp(-mean).alias("term"), F.exp(-mean).alias("total"))

    def step(state: Column, k: Column) -> Column:
        term = state.term * mean / k
        return F.when(state.total > u, state).otherwise(
            F.struct(k.alias("k"), term.alias("term"), (state.total + term).alias("total")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda state: state.k)


def poisson_copies(seed: int, key: str | Column, mean: Column) -> Column:
    """A Poisson number with any mean, drawn by a hash of ``key``.

    The mean is split into equal parts of at most PART.  Each part has a draw of its own,
    and the sum of the draws has the Poisson distribution with the whole mean.
    """
    parts = F.greatest(F.ceil(mean / PART), F.lit(1)).cast("int")
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda copies, part: copies + poisson_inverse(
        uniform(seed, key, part), mean / parts))


def repetition_rates(documents: DataFrame, weights: dict[str, float], default_weight: float,
                     source_col: str = "source", epochs: float = 1.0) -> DataFrame:
    """Mean number of copies for the documents of each source.

    A source without a weight, and a null source, has ``default_weight``.  Weights are
    relative; the mixed corpus has ``epochs`` times the documents of the given one.
    Returns ``source``, ``documents`` and ``rate``, a row for each source.
    """
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("documents"))
    weighed = sizes.withColumn("weight", F.coalesce(known[F.col("source")], F.lit(float(default_weight))))
    totals = weighed.agg(F.sum("weight").alias("weights"), F.sum("documents").alias("all_documents"))
    weighed = weighed.withColumn("share", F.col("weight") / totals.select("weights").scalar())
    size = totals.select("all_documents").scalar() * F.lit(float(epochs))
    return weighed.select("source", "documents", (F.col("share") * size / F.col("documents")).alias("rate"))


def mixed(documents: DataFrame, weights: dict[str, float], default_weight: float = 1.0, epochs: float = 1.0,
          seed: int = 17, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mixed corpus in random order: a row for each copy of each document.

    All columns stay; ``copy`` counts the copies of a document from 1.  A document may
    have none: that is how a source is thinned out.  Rows with equal ids draw equally.
    The order is that of a hash of document and copy over the whole corpus.
    """
    rates = saved(repetition_rates(documents, weights, default_weight, source_col, epochs), "mix-rates")
    rates = rates.select(F.col("source").alias("__source"), F.col("rate").alias("__rate"))
    keyed = documents.join(rates, F.col(source_col).eqNullSafe(F.col("__source")), "left")
    return (keyed.withColumn("__copies", poisson_copies(seed, id_col, F.col("__rate"))).where("__copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .withColumn("__order", F.xxhash64(F.lit(seed + 1), id_col, "copy"))
            .repartition(F.col("__order")).sortWithinPartitions("__order")
            .drop("__source", "__rate", "__copies", "__order"))

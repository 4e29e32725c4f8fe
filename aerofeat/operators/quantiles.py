"""Exact order statistics per group without gathering a group into one task.

The value at a given zero-based rank is found by counting:

1. per group: the count, any extra aggregates, and approximate quantiles just below and
   above each wanted rank, as a first guess of where it lies;
2. the values are counted by bucket: one bucket below the guess, many even ones inside it,
   one above.  The bucket that holds the rank is the new range, and step 2 is repeated on
   its values until they are all equal.

A wrong guess only costs another round, as the rank is then found in an outer bucket.
Counting combines map-side, so a group with a third of all rows spreads over all tasks, and
groups of every size take the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofeat.sources.tables import written

#: Buckets inside a range, and those below and above it.
_BUCKETS = 1024
_BELOW, _ABOVE = 0, _BUCKETS + 1


@dataclass(frozen=True)
class RankTarget:
    """A zero-based rank as a function of the group size ``n``, near fraction ``q``."""
    name: str
    rank: Callable[[Column], Column]
    q: float


def median_targets() -> list[RankTarget]:
    """Lower and upper middle ranks; their mean is the median."""
    return [RankTarget("_mid_lo", lambda n: F.floor((n - 1) / 2).cast("long"), 0.5),
            RankTarget("_mid_hi", lambda n: F.ceil((n - 1) / 2).cast("long"), 0.5)]


def _clip(x: float) -> float:
    return max(0.0, min(1.0, x))


def _bucket(value: Column, low: Column, high: Column) -> Column:
    """Where ``value`` lies between the ends of a range; the ends never share a bucket."""
    share = F.nanvl((value - low) / F.nullif(high - low, F.lit(0.0)), F.lit(0.5))  # infinite ranges have no shares
    inner = F.greatest(F.lit(2), F.least(F.lit(_BUCKETS - 1), F.floor(share * _BUCKETS).cast("int")))
    return (F.when(value < low, _BELOW).when(value > high, _ABOVE)
            .when(value == low, 1).when(value == high, _BUCKETS).otherwise(inner))


def _narrowed(values: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Each range cut down to the values of the one bucket that holds its rank."""
    inside = values.join(ranges, keys).where("_v >= _lowest and _v <= _highest")
    counted = (inside.groupBy(*keys, "_target", "_rank", _bucket(F.col("_v"), F.col("_low"), F.col("_high")).alias("_bucket"))
               .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_low"), F.max("_v").alias("_high")))
    upto = F.sum("_c").over(Window.partitionBy(*keys, "_target").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    hit = counted.withColumn("_before", upto - F.col("_c")).where("_before <= _rank and _rank < _before + _c")
    return hit.select(*keys, "_target", (F.col("_rank") - F.col("_before")).alias("_rank"),
                      F.col("_low").alias("_lowest"), F.col("_high").alias("_highest"), "_low", "_high")


def order_statistics(df: DataFrame, keys: Sequence[str], value: str,
                     targets: Sequence[RankTarget], accuracy: int = 10_000,
                     extra: Sequence[Column] = ()) -> DataFrame:
    """One row per group: ``_n``, the ``extra`` aggregates and one column per target.

    Null values are ignored; ranks are over the non-null values.  ``extra``
    aggregates are computed over the non-null values in the first pass, with
    the value column available as ``_v``.  Rows with a null key are left out.
    """
    keys = list(keys)
    margin = 4.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).dropna(subset=keys).select(*keys, F.col(value).cast("double").alias("_v"))
    fractions = sorted({_clip(t.q + s * margin) for t in targets for s in (-1, 1)})
    stats = written(vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", fractions, accuracy).alias("_approx"), *extra), "group-stats")

    def wanted(target: RankTarget) -> Column:
        low, high = (F.col("_approx")[fractions.index(_clip(target.q + s * margin))] for s in (-1, 1))
        return F.struct(F.lit(target.name).alias("_target"), target.rank(F.col("_n")).alias("_rank"), F.col("_min").alias("_lowest"),
                        F.col("_max").alias("_highest"), low.alias("_low"), high.alias("_high"))

    open_ranges = stats.select(*keys, F.inline(F.array(*map(wanted, targets))))
    pinned = None
    while True:
        ranges = written(_narrowed(vals, open_ranges, keys), "rank-ranges")
        done = ranges.where("_low = _high").select(*keys, "_target", F.col("_low").alias("_value"))
        pinned = done if pinned is None else pinned.unionByName(done)
        open_ranges = ranges.where("_low < _high")
        if open_ranges.isEmpty():
            break
    found = pinned.groupBy(*keys).agg(*[F.max(F.when(F.col("_target") == t.name, F.col("_value"))).alias(t.name) for t in targets])
    return stats.drop("_min", "_max", "_approx").join(found, keys)

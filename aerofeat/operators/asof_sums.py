"""Point-in-time totals: for each row, sums over everything that was known by its time.

An as-of join takes the last earlier row of a key; this one adds up all of them.  Time is
cut into buckets.  A moment's total is that of all earlier buckets, from one small row for
each key and bucket, plus a running sum inside its own bucket.  Events are added up to the
totals before they are shuffled; one by one go only those of a bucket in which something is
asked.  A busy key is spread over its buckets, and repeated moments are answered once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofeat.operators.asof import time_bucket


def asof_sums(spine: DataFrame, events: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column],
              spine_ts: str, event_ts: str, bucket_days: int = 30) -> DataFrame:
    """``spine`` with one more column for each of ``amounts``: its sum over the known events.

    An event counts for a spine row if all ``keys`` are equal and it happened at or before
    the row's time.  ``amounts`` names integer columns over ``events``.  Every spine row
    stays, repeats included; a null key or time knows no events, and sums over none are 0.
    """
    keys, names = list(keys), list(amounts)
    group = [f"_k{i}" for i in range(len(keys))]

    def timed(frame: DataFrame, ts: str) -> DataFrame:
        usable = F.col(ts).isNotNull()
        for key in keys:
            usable = usable & F.col(key).isNotNull()
        return frame.where(usable).withColumns(
            {own: F.col(key) for own, key in zip(group, keys)} | {"_t": F.col(ts), "_b": time_bucket(ts, bucket_days)})

    def added(columns: Sequence[str]) -> list[Column]:
        return [F.sum(c).alias(c) for c in columns]

    moments = timed(spine.select(*dict.fromkeys([*keys, spine_ts])), spine_ts).select(*group, "_b", "_t").distinct()
    happened = timed(events, event_ts).select(*group, "_b", "_t", *[own.alias(name) for name, own in amounts.items()])
    asked = moments.select(*group, "_b").distinct()
    nothing = [F.lit(None).cast("long").alias(name) for name in names]

    # All earlier buckets: a marker for each asked bucket comes before that bucket's own total.
    totals = happened.groupBy(*group, "_b").agg(*added(names))
    by_bucket = Window.partitionBy(*group).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (totals.withColumn("_kind", F.lit(1))
               .unionByName(asked.select("*", *nothing, F.lit(0).alias("_kind")))
               .select(*group, "_b", "_kind", *[F.sum(name).over(by_bucket).alias(f"_before_{name}") for name in names])
               .where("_kind = 0").drop("_kind"))

    # The moment's own bucket: events of its very time come first.  Hardly any share a time, so
    # adding them up by time first would hold most rows of a task in memory and save nothing.
    near = happened.join(asked, [*group, "_b"], "left_semi")
    in_bucket = Window.partitionBy(*group, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (near.withColumn("_kind", F.lit(0))
               .unionByName(moments.select("*", *nothing, F.lit(1).alias("_kind")))
               .select(*group, "_b", "_t", "_kind", *[F.sum(name).over(in_bucket).alias(name) for name in names])
               .where("_kind = 1").drop("_kind"))

    def both(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"_before_{name}", F.lit(0))

    known = (running.join(carried, [*group, "_b"], "left")
             .select(*group, "_t", *[both(name).alias(f"_sum_{name}") for name in names]))
    match = [spine[key] == known[own] for own, key in zip(group, keys)] + [spine[spine_ts] == known["_t"]]
    return spine.join(known, match, "left").select(
        *[spine[c] for c in spine.columns], *[F.coalesce(f"_sum_{name}", F.lit(0)).alias(name) for name in names])

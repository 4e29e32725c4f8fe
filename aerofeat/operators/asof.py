"""Point-in-time (as-of) left join with a time-to-live bound.

Each spine row gets the latest feature row with equal keys whose timestamp is
at or before the spine's timestamp and no older than the TTL.  All feature
values come from that one row, nulls included.

Two plans are offered:

``asof_join_unique``
    For feature tables that hold at most one row per key (the yearly and
    lifetime profiles, keyed by their grouping columns).  The join is an
    equi-join followed by the time condition: no window at all.

``asof_join``
    For feature sources with many versions per key.  Spine and feature rows
    are cut into time buckets.  Inside a ``(key, bucket)`` partition a
    running ``last(..., ignorenulls)`` over the time order finds the latest
    earlier feature; a spine row whose bucket has no earlier feature takes the
    last feature of the preceding buckets, found from a per-bucket summary
    that holds one row per key and bucket.  A key holding a third of all rows
    is therefore spread over as many tasks as it has buckets, and no pairs of
    spine and feature rows are ever formed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = dt.date(1970, 1, 1)


def time_bucket(ts_col: str, bucket_days: int):
    """Number of the stretch of ``bucket_days`` days that holds a time."""
    days = F.datediff(F.to_date(F.col(ts_col)), F.lit(_EPOCH))
    return F.floor(days / F.lit(bucket_days)).cast("long")


def _within_ttl(spine_ts, feature_ts, ttl_days: int):
    lower = F.timestamp_add("DAY", F.lit(-ttl_days), spine_ts)
    return (feature_ts <= spine_ts) & (feature_ts >= lower)


def asof_join_unique(spine: DataFrame, features: DataFrame, keys: Sequence[str],
                     feature_cols: Sequence[str], ttl_days: int,
                     spine_ts: str = "event_timestamp", feature_ts: str = "event_timestamp",
                     feature_ts_alias: str | None = None) -> DataFrame:
    """As-of join for feature tables with at most one row per key.

    Keeps every spine row; features are null unless the key's row is
    available at the spine time and within the TTL.
    """
    keys = list(keys)
    f = features.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                        F.col(feature_ts).alias("_fts"),
                        *[F.col(c).alias(f"_f_{c}") for c in feature_cols])
    cond = [spine[k] == f[f"_k_{k}"] for k in keys]
    cond.append(_within_ttl(spine[spine_ts], f["_fts"], ttl_days))
    joined = spine.join(f, cond, "left")
    extra = [F.col("_fts").alias(feature_ts_alias)] if feature_ts_alias else []
    return joined.select(*[spine[c] for c in spine.columns], *extra,
                         *[F.col(f"_f_{c}").alias(c) for c in feature_cols])


def asof_join(spine: DataFrame, features: DataFrame, keys: Sequence[str],
              feature_cols: Sequence[str], ttl_days: int,
              spine_ts: str = "event_timestamp", feature_ts: str = "event_timestamp",
              tie_breakers: Sequence[str] = (), bucket_days: int = 30,
              feature_ts_alias: str = "feature_timestamp") -> DataFrame:
    """As-of left join for feature sources with many versions per key.

    Among candidates with equal keys and
    ``spine_ts - ttl_days <= feature_ts <= spine_ts`` the one with the
    greatest ``feature_ts``, then the greatest ``tie_breakers``, wins.  A
    feature stamped exactly at the spine time matches.  Null keys or a null
    spine time match nothing.  Every spine row is kept, repeats included.
    """
    keys, tie_breakers, feature_cols = list(keys), list(tie_breakers), list(feature_cols)
    spine_cols = spine.columns
    order_fields = ["_fts", *[f"_tb{i}" for i in range(len(tie_breakers))]]
    feat_struct = F.struct(F.col(feature_ts).alias("_fts"),
                           *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(tie_breakers)],
                           *[F.col(c).alias(f"_f_{c}") for c in feature_cols])

    usable = F.col(feature_ts).isNotNull()
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    feats = (features.where(usable)
             .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                     time_bucket(feature_ts, bucket_days).alias("_b"),
                     F.col(feature_ts).alias("_t"), F.lit(0).alias("_kind"),
                     F.lit(None).cast(spine.schema).alias("_spine"),
                     feat_struct.alias("_feat")))
    feat_type = feats.schema["_feat"].dataType
    spines = spine.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                          time_bucket(spine_ts, bucket_days).alias("_b"),
                          F.col(spine_ts).alias("_t"), F.lit(1).alias("_kind"),
                          F.struct(*spine_cols).alias("_spine"),
                          F.lit(None).cast(feat_type).alias("_feat"))
    key_cols = [f"_k{i}" for i in range(len(keys))]

    # Latest feature at or before each spine row inside its own bucket.
    ordering = [F.col("_t"), F.col("_kind"),
                *[F.col("_feat")[f] for f in order_fields[1:]]]
    in_bucket = Window.partitionBy(*key_cols, "_b").orderBy(*ordering).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (feats.unionByName(spines)
              .withColumn("_near", F.last("_feat", ignorenulls=True).over(in_bucket))
              .where(F.col("_kind") == 1))

    # Latest feature of all earlier buckets, per key and spine bucket.
    summary = (feats.groupBy(*key_cols, "_b").agg(F.max("_feat").alias("_last"))
               .withColumn("_kind", F.lit(1)))
    markers = (spines.select(*key_cols, "_b").distinct()
               .withColumn("_last", F.lit(None).cast(feat_type)).withColumn("_kind", F.lit(0)))
    before = Window.partitionBy(*key_cols).orderBy("_b", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carry = (markers.unionByName(summary)
             .withColumn("_prior", F.last("_last", ignorenulls=True).over(before))
             .where(F.col("_kind") == 0)
             .select(*key_cols, "_b", "_prior"))

    joined = ranked.join(carry, [*key_cols, "_b"], "left")
    match = F.coalesce(F.col("_near"), F.col("_prior"))
    fresh = F.when(_within_ttl(F.col("_t"), match["_fts"], ttl_days), match)
    out = joined.withColumn("_m", fresh)
    return out.select(*[F.col("_spine")[c].alias(c) for c in spine_cols],
                      F.col("_m._fts").alias(feature_ts_alias),
                      *[F.col("_m")[f"_f_{c}"].alias(c) for c in feature_cols])

"""Feature store: declared views, serving snapshots, key lookups and
point-in-time training sets.

A feature view names its entity keys, its timestamp field, its features with
their served types, a time-to-live and, for sources with several versions of
a key, the columns that order versions.  A feature service is a tuple of views.

Serving snapshots keep the latest version per key within a time range.  They
are written as new versions of a table (see ``sources.tables``), so a
snapshot is never overwritten while it is being read, an incremental merge
keeps the previous snapshot readable and a rerun changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeat.functions.keys import route_key
from aerofeat.operators.asof import asof_join, asof_join_unique
from aerofeat.operators.latest import latest_per_key
from aerofeat.sources.tables import SchemaMismatch

TTL_DAYS = 36_500
LONG, FLOAT = T.LongType(), T.FloatType()


@dataclass(frozen=True)
class FeatureView:
    name: str
    keys: tuple[str, ...]
    features: tuple[tuple[str, T.DataType], ...]
    timestamp: str = "event_timestamp"
    ttl_days: int = TTL_DAYS
    version_order: tuple[str, ...] = ()
    online: bool = True

    @property
    def feature_names(self) -> list[str]:
        return [n for n, _ in self.features]

    def int_features(self) -> list[str]:
        return [n for n, t in self.features if isinstance(t, T.IntegralType)]


@dataclass(frozen=True)
class FeatureService:
    name: str
    views: tuple[FeatureView, ...] = field(default_factory=tuple)

    @property
    def feature_names(self) -> list[str]:
        return [n for v in self.views for n in v.feature_names]


ORIGIN_VIEW = FeatureView(
    "airport_origin_stats", ("airport_id", "flight_year"),
    (("origin_flights", LONG), ("origin_avg_arr_delay", FLOAT), ("origin_delay_rate_15", FLOAT),
     ("origin_avg_distance", FLOAT), ("origin_avg_elapsed_min", FLOAT)))
CARRIER_VIEW = FeatureView(
    "carrier_stats", ("carrier_id", "flight_year"),
    (("carrier_flights", LONG), ("carrier_avg_arr_delay", FLOAT),
     ("carrier_delay_rate_15", FLOAT), ("carrier_ontime_pct", FLOAT)))
ROUTE_VIEW = FeatureView(
    "route_stats", ("route_id",),
    (("route_flights", LONG), ("route_avg_arr_delay", FLOAT), ("route_delay_rate_15", FLOAT),
     ("route_distance", FLOAT)))
WEATHER_VIEW = FeatureView(
    "airport_weather_stats", ("airport_id", "flight_year"),
    (("wx_avg_tmax_c", FLOAT), ("wx_avg_tmin_c", FLOAT), ("wx_total_precip_mm", FLOAT),
     ("wx_precip_days", LONG), ("wx_total_snow_mm", FLOAT), ("wx_snow_days", LONG),
     ("wx_avg_wind_ms", FLOAT), ("wx_fog_days", LONG), ("wx_thunder_days", LONG)))

DELAY_SERVICE = FeatureService("flight_delay_service",
                               (ORIGIN_VIEW, CARRIER_VIEW, ROUTE_VIEW, WEATHER_VIEW))

# A view over a versioned offline source keyed by origin airport alone.
ORIGIN_LOG_VIEW = FeatureView(
    "origin_airport_features", ("airport_id",), ORIGIN_VIEW.features,
    version_order=("event_timestamp", "created_at", "log_id"))

ENTITY_KEYS = ("airport_id", "carrier_id", "route_id", "flight_year")


def conform_to_view(source: DataFrame, view: FeatureView) -> DataFrame:
    """Project a source onto the view's keys, timestamp and features, in served types.

    A declared column missing from the source raises ``SchemaMismatch`` naming it.
    """
    have = set(source.columns)
    for name in [*view.keys, view.timestamp, *view.feature_names]:
        if name not in have:
            raise SchemaMismatch(f"feature view {view.name!r}: declared column {name!r} "
                                 f"is missing from the source")
    return source.select(*view.keys, view.timestamp,
                         *[F.col(n).cast(t).alias(n) for n, t in view.features])


def _in_range(df: DataFrame, ts: str, start: str | None, end: str | None,
              start_inclusive: bool = True) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        lo = F.lit(start).cast("timestamp_ntz")
        cond = cond & ((F.col(ts) >= lo) if start_inclusive else (F.col(ts) > lo))
    if end is not None:
        cond = cond & (F.col(ts) <= F.lit(end).cast("timestamp_ntz"))
    return df.where(cond)


def stamped_between(source: DataFrame, view: FeatureView, after: datetime | None, until: datetime) -> DataFrame:
    """Source rows stamped in (after, until]; without ``after``, all up to ``until``."""
    return _in_range(source, view.timestamp, None if after is None else str(after), str(until), start_inclusive=False)


def snapshot_order(view: FeatureView) -> list[str]:
    """Columns ordering versions of a key: the version order, else the timestamp."""
    return list(view.version_order) or [view.timestamp]


def materialize(source: DataFrame, view: FeatureView, start: str | None, end: str | None,
                start_inclusive: bool = True) -> DataFrame:
    """Latest version per key among rows stamped within [start, end].

    The winner is the row with the greatest version order; all its values are
    taken together, so a null is never filled from an older version.
    """
    order = snapshot_order(view)
    rows = _in_range(source, view.timestamp, start, end, start_inclusive)
    payload = [c for c in source.columns if c not in view.keys and c not in order]
    return latest_per_key(rows, view.keys, order, payload)


def merge_into_snapshot(snapshot: DataFrame, source: DataFrame, view: FeatureView,
                        since: str, end: str) -> DataFrame:
    """Merge source rows stamped in (since, end] into a snapshot.

    Per key the newer version wins, so merging the same rows again is a no-op.
    """
    newer = _in_range(source, view.timestamp, since, end, start_inclusive=False)
    order = snapshot_order(view)
    combined = snapshot.select(*source.columns).unionByName(newer)
    payload = [c for c in source.columns if c not in view.keys and c not in order]
    return latest_per_key(combined, view.keys, order, payload)


def step_winners(source: DataFrame, view: FeatureView, first_year: int, last_year: int
                 ) -> DataFrame:
    """Winning version per key and yearly step, from one pass over the source.

    Step Y holds rows stamped in (Y-01-01, (Y+1)-01-01]; the first step also
    holds rows stamped exactly at its start.  Merging the steps in order gives
    the snapshot over [first_year-01-01, (last_year+1)-01-01].
    """
    ts = F.col(view.timestamp)
    start = F.lit(f"{first_year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{last_year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    just_before = F.timestamp_add("MICROSECOND", F.lit(-1), ts)
    step = F.greatest(F.year(just_before), F.lit(first_year)).cast("int")
    rows = source.where((ts >= start) & (ts <= end)).withColumn("_step", step)
    order = snapshot_order(view)
    payload = [c for c in source.columns if c not in view.keys and c not in order]
    return latest_per_key(rows, [*view.keys, "_step"], order, payload)


def merge_step(snapshot: DataFrame, winners: DataFrame, view: FeatureView, step: int
               ) -> DataFrame:
    """The snapshot after merging one yearly step's winners; newer versions win."""
    order = snapshot_order(view)
    newer = winners.where(F.col("_step") == step).drop("_step")
    combined = snapshot.unionByName(newer.select(*snapshot.columns))
    payload = [c for c in snapshot.columns if c not in view.keys and c not in order]
    return latest_per_key(combined, view.keys, order, payload)


def to_long(snapshot: DataFrame, view: FeatureView) -> DataFrame:
    """One row per entity key and feature name, as an online store holds it.

    Integer features go to ``int_value`` and the others to ``float_value``,
    so neither loses precision; a null feature still gives its row.
    """
    ints = set(view.int_features())
    cells = [F.struct(F.lit(n).alias("feature_name"),
                      (F.col(n) if n in ints else F.lit(None)).cast("long").alias("int_value"),
                      (F.lit(None) if n in ints else F.col(n)).cast("double").alias("float_value"))
             for n in view.feature_names]
    return (snapshot.select(*view.keys, view.timestamp, F.inline(F.array(*cells)))
            .select(*view.keys, "feature_name", "int_value", "float_value", view.timestamp))


def from_long(long_rows: DataFrame, view: FeatureView) -> DataFrame:
    """Pivot long feature rows back to one row per key with the view's served types."""
    ints = set(view.int_features())
    aggs = [F.max(F.when(F.col("feature_name") == n,
                         F.col("int_value" if n in ints else "float_value"))).cast(t).alias(n)
            for n, t in view.features]
    return long_rows.groupBy(*view.keys).agg(*aggs)


def entity_rows(requests: DataFrame) -> DataFrame:
    """The four entity keys of each scoring request, codes kept exactly as sent."""
    return requests.select(
        "request_id", F.col("origin").alias("airport_id"), F.col("carrier").alias("carrier_id"),
        route_key(F.col("origin"), F.col("dest")).alias("route_id"),
        F.col("flight_year").cast("long").alias("flight_year"))


def _served(snapshot: DataFrame, view: FeatureView) -> DataFrame:
    return snapshot.select(*[F.col(k).alias(f"_{view.name}_{k}") for k in view.keys],
                           *[F.col(n).cast(t).alias(n) for n, t in view.features])


def lookup(rows: DataFrame, snapshots: dict[str, DataFrame],
           service: FeatureService = DELAY_SERVICE) -> DataFrame:
    """Left-join every view's snapshot on its keys, ignoring time.

    A missing key gives nulls.  Features come out in their served types.
    """
    out = rows
    for view in service.views:
        served = _served(snapshots[view.name], view)
        cond = [out[k] == served[f"_{view.name}_{k}"] for k in view.keys]
        out = out.join(served, cond, "left").drop(*[f"_{view.name}_{k}" for k in view.keys])
    return out.select(*rows.columns, *service.feature_names)


def lookup_long(rows: DataFrame, long_tables: dict[str, DataFrame],
                service: FeatureService = DELAY_SERVICE) -> DataFrame:
    """The same lookup answered from long per-feature tables.

    For each view the distinct requested keys pick their long rows, which are
    pivoted to a fixed feature vector per key and joined back to the requests;
    a view without rows for a key leaves that key's features null.
    """
    out = rows
    for view in service.views:
        present = F.lit(True)
        for k in view.keys:
            present = present & F.col(k).isNotNull()
        wanted = rows.select(*view.keys).where(present).distinct()
        picked = long_tables[view.name].join(wanted, list(view.keys), "left_semi")
        wide = from_long(picked, view)
        renamed = wide.select(*[F.col(k).alias(f"_{view.name}_{k}") for k in view.keys],
                              *view.feature_names)
        cond = [out[k] == renamed[f"_{view.name}_{k}"] for k in view.keys]
        out = out.join(renamed, cond, "left").drop(*[f"_{view.name}_{k}" for k in view.keys])
    return out.select(*rows.columns, *service.feature_names)


def training_set(spine: DataFrame, tables: dict[str, DataFrame],
                 service: FeatureService = DELAY_SERVICE, unique_keys: bool = True) -> DataFrame:
    """Every spine row with each view's features as known at the spine's time.

    The service's tables hold one row per key (they are aggregates grouped by
    exactly those keys), so each view is an equi-join with the availability
    and TTL condition.  Pass ``unique_keys=False`` for versioned sources.
    """
    out = spine
    for view in service.views:
        table = tables[view.name]
        if unique_keys:
            out = asof_join_unique(out, table, view.keys, view.feature_names, view.ttl_days,
                                   view.timestamp, view.timestamp)
        else:
            out = asof_join(out, table, view.keys, view.feature_names, view.ttl_days,
                            view.timestamp, view.timestamp,
                            tie_breakers=list(view.version_order)[1:]).drop("feature_timestamp")
    return out


def point_in_time_join(spine: DataFrame, source: DataFrame, view: FeatureView,
                       bucket_days: int = 30) -> DataFrame:
    """Attach to each spine row the latest version of its key available at its time."""
    return asof_join(spine, source, view.keys, view.feature_names, view.ttl_days,
                     view.timestamp, view.timestamp,
                     tie_breakers=list(view.version_order)[1:], bucket_days=bucket_days)


def keys_loaded(snapshots: dict[str, DataFrame], views: Sequence[FeatureView]):
    """(view name, number of keys) pairs; the counts are small aggregates."""
    return [(v.name, snapshots[v.name].count()) for v in views]

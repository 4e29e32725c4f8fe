"""Feature-store jobs over a folder of raw input tables.

Serving snapshots are committed as versions of tables under the folder's
warehouse (``serving/``), so reading a snapshot while a newer one is being
written is always safe and the previous snapshot stays readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerofeat.plans import known_features
from aerofeat.plans import store as fs
from aerofeat.plans.catch_up import catch_up, last_end
from aerofeat.plans.warehouse import Warehouse
from aerofeat.session import join_path
from aerofeat.sources import serving
from aerofeat.sources.tables import TableStore

MATERIALIZE_START = "1988-01-01 00:00:00"
MATERIALIZE_END = "2009-01-01 00:00:00"
INCREMENTAL_SINCE = "2000-01-01 00:00:00"
BACKFILL_YEARS = range(1988, 2009)
#: Ends of successive runs; the third has nothing new to load.
CATCH_UP_ENDS = ("1995-01-01 00:00:00", "2002-06-30 00:00:00", "2002-06-30 00:00:00", "2009-01-01 00:00:00")
CATCH_UP_SCHEMA = ("view_name string, run int, loaded_after timestamp_ntz, loaded_until timestamp_ntz, "
                   "rows_loaded long, keys_served long")
KEYS_SCHEMA = T.StructType([T.StructField("view_name", T.StringType()),
                            T.StructField("keys_loaded", T.LongType())])


def _serving(wh: Warehouse) -> TableStore:
    return TableStore(wh.spark, wh.subdir("serving"))


def view_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned origin feature source projected onto its declared view."""
    log = Warehouse(spark, data_dir).input("origin_feature_log")
    return fs.conform_to_view(log, fs.ORIGIN_LOG_VIEW)


def snapshot_of_log(wh: Warehouse, start: str = MATERIALIZE_START,
                    end: str = MATERIALIZE_END) -> DataFrame:
    """The origin feature log materialized over [start, end] (lazy)."""
    return fs.materialize(wh.input("origin_feature_log"), fs.ORIGIN_LOG_VIEW, start, end)


def materialize_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per airport within the range, committed as the serving snapshot."""
    wh = Warehouse(spark, data_dir)
    return _serving(wh).replace(snapshot_of_log(wh), fs.ORIGIN_LOG_VIEW.name)


def current_log_snapshot(wh: Warehouse) -> DataFrame:
    """The committed origin snapshot, materialized first when there is none."""
    snap = _serving(wh).read_or_none(fs.ORIGIN_LOG_VIEW.name)
    if snap is None:
        snap = _serving(wh).replace(snapshot_of_log(wh), fs.ORIGIN_LOG_VIEW.name)
    return snap


def materialize_incremental(spark: SparkSession, data_dir: str, end: str = MATERIALIZE_END,
                            first_end: str = INCREMENTAL_SINCE) -> DataFrame:
    """Merge the rows stamped after the last run's end, up to ``end``, into the snapshot.

    Before the first run the snapshot is filled up to ``first_end``.  A run that gets the
    last end again changes nothing, and an earlier end is an error.  The snapshot belongs to
    the folder ``data_dir``, so new rows there are added to what was loaded before.
    """
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, join_path(wh.names, "incremental"))
    view, log = fs.ORIGIN_LOG_VIEW, wh.input("origin_feature_log")
    if last_end(store, view) is None:
        catch_up(store, log, view, min(first_end, end), MATERIALIZE_START)
    return catch_up(store, log, view, end).snapshot


def catch_up_feature_service(spark: SparkSession, data_dir: str, ends: Sequence[str] = CATCH_UP_ENDS,
                             folder: str | None = None) -> DataFrame:
    """Bring the served views up to date in one run for each end, and report every run.

    ``folder`` keeps the snapshots and how far they are loaded; a later application that
    names it goes on from there.  Without it, the snapshots start empty in a new folder.
    """
    wh = Warehouse(spark, data_dir)
    store = TableStore(spark, folder or wh.subdir("catch_up", uuid.uuid4().hex))
    rows = []
    for view in fs.DELAY_SERVICE.views:
        if not view.online:
            continue
        source = wh.table(view.name)
        for number, end in enumerate(ends, 1):
            run = catch_up(store, source, view, end)
            loaded = fs.stamped_between(source, view, run.after, run.until).count()
            rows.append((view.name, number, run.after, run.until, loaded, run.snapshot.count()))
    return spark.createDataFrame(rows, CATCH_UP_SCHEMA)


def bring_service_up_to_date(spark: SparkSession, data_dir: str, end: str = MATERIALIZE_END) -> DataFrame:
    """One run of ``catch_up_feature_service`` up to ``end``, going on where the last run stopped.

    The snapshots belong to the folder ``data_dir``.  With ``spark.aerofeat.home`` set, a later
    application finds them.
    """
    return catch_up_feature_service(spark, data_dir, [end], join_path(Warehouse(spark, data_dir).names, "catch_up"))


def materialize_backfill_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a snapshot one year of rows at a time, resuming after the last completed year.

    The source is read once: the winning version per airport and yearly step
    is computed in one aggregation and committed, so each sequential step
    merges only a small table.  Each step commits its snapshot as table
    ``step_<year>``; a committed step is the record of progress, so a stopped
    run resumes after it.
    """
    wh = Warehouse(spark, data_dir)
    view = fs.ORIGIN_LOG_VIEW
    store = TableStore(spark, wh.subdir("backfill", view.name))
    source = wh.input("origin_feature_log")
    winners = store.read_or_none("step_winners")
    if winners is None:
        winners = store.replace(
            fs.step_winners(source, view, BACKFILL_YEARS[0], BACKFILL_YEARS[-1]), "step_winners")
    done = [y for y in BACKFILL_YEARS if store.exists(f"step_{y}")]
    last = max(done) if done else None
    if last is None:
        snapshot = spark.createDataFrame([], winners.drop("_step").schema)
    else:
        snapshot = store.read(f"step_{last}")
    for year in BACKFILL_YEARS:
        if last is not None and year <= last:
            continue
        snapshot = store.replace(fs.merge_step(snapshot, winners, view, year), f"step_{year}")
    return snapshot


def service_snapshots(wh: Warehouse, start: str = MATERIALIZE_START,
                      end: str = MATERIALIZE_END, rebuild: bool = False) -> dict[str, DataFrame]:
    """Serving snapshots of the delay service's four views, materialized when absent."""
    store = _serving(wh)
    out = {}
    for view in fs.DELAY_SERVICE.views:
        snap = None if rebuild else store.read_or_none(view.name)
        if snap is None:
            snap = store.replace(fs.materialize(wh.table(view.name), view, start, end), view.name)
        out[view.name] = snap
    return out


def materialize_feature_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the four views of the delay service and report keys per snapshot."""
    wh = Warehouse(spark, data_dir)
    snaps = service_snapshots(wh, rebuild=True)
    return spark.createDataFrame(fs.keys_loaded(snaps, fs.DELAY_SERVICE.views), KEYS_SCHEMA)


def feature_long_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The origin snapshot as one row per airport and feature name."""
    wh = Warehouse(spark, data_dir)
    return fs.to_long(current_log_snapshot(wh), fs.ORIGIN_LOG_VIEW)


def long_service_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Long per-feature layouts of the service snapshots, committed once per build."""
    store = TableStore(wh.spark, wh.subdir("serving_long"))
    snaps = service_snapshots(wh)
    out = {}
    for view in fs.DELAY_SERVICE.views:
        table = store.read_or_none(view.name)
        if table is None:
            table = store.replace(fs.to_long(snaps[view.name], view), view.name)
        out[view.name] = table
    return out


def online_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 22 served features of each scoring request, by exact key, ignoring time."""
    wh = Warehouse(spark, data_dir)
    rows = fs.entity_rows(wh.input("score_requests"))
    return fs.lookup(rows, service_snapshots(wh))


def lookup_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk lookup answered from the long per-feature layout."""
    wh = Warehouse(spark, data_dir)
    rows = fs.entity_rows(wh.input("score_requests"))
    return fs.lookup_long(rows, long_service_tables(wh))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spine row with the latest origin-feature version available at its time."""
    wh = Warehouse(spark, data_dir)
    spine = wh.input("training_spine").select("spine_id", "airport_id", "event_timestamp")
    return fs.point_in_time_join(spine, wh.input("origin_feature_log"), fs.ORIGIN_LOG_VIEW)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spine row with the 22 service features as known at its time."""
    wh = Warehouse(spark, data_dir)
    return fs.training_set(wh.input("training_spine"), wh.feature_tables())


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spine row with the delay profiles of its year from flights loaded by its time."""
    wh = Warehouse(spark, data_dir)
    return known_features.features_as_known(wh.input("training_spine"), wh.input("flight_records"))


def publish_serving_snapshot(spark: SparkSession, data_dir: str,
                             target: serving.ServingTarget | None = None) -> DataFrame:
    """Publish the origin snapshot to the configured serving target and read it back."""
    wh = Warehouse(spark, data_dir)
    snap = current_log_snapshot(wh)
    if target is None:
        target = serving.ServingTarget.from_conf(spark, default_root=wh.subdir("published"))
    return serving.publish(snap, fs.ORIGIN_LOG_VIEW.name, target)


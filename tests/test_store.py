"""Feature-store laws and rules: snapshots, merges, layouts, lookups, training sets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerofeat.plans import build_jobs, store_jobs
from aerofeat.plans import store as fs
from aerofeat.plans.warehouse import Warehouse, names_folder
from aerofeat.sources import serving
from aerofeat.sources.newest import read_newest
from aerofeat.sources.schemas import ORIGIN_FEATURE_LOG
from aerofeat.sources.tables import SchemaMismatch, TableStore
from tests.conftest import data_dir

T0 = dt.datetime


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_never_fills_a_null_from_an_older_version(spark):
    rows = [(1, "A", T0(1990, 1, 1), T0(1990, 2, 1), 10, 1.0, 0.1, 100.0, 60.0),
            (2, "A", T0(1991, 1, 1), T0(1991, 2, 1), 11, None, 0.2, 110.0, 61.0),
            (3, "A", T0(1991, 1, 1), T0(1990, 2, 1), 12, 3.0, 0.3, 120.0, 62.0),
            (4, "B", T0(2010, 1, 1), T0(2010, 2, 1), 13, 4.0, 0.4, 130.0, 63.0)]
    log = spark.createDataFrame(rows, ORIGIN_FEATURE_LOG)
    snap = fs.materialize(log, fs.ORIGIN_LOG_VIEW, "1988-01-01 00:00:00", "2009-01-01 00:00:00").collect()
    assert [(r.airport_id, r.log_id, r.origin_avg_arr_delay) for r in snap] == [("A", 2, None)]


def test_incremental_and_backfill_equal_full_snapshot(spark):
    d = data_dir("sf0.01")
    full = store_jobs.materialize_snapshot(spark, d)
    incremental = store_jobs.materialize_incremental(spark, d)
    same(full, incremental)
    same(full, store_jobs.materialize_incremental(spark, d))  # rerun is a no-op
    same(full, store_jobs.materialize_backfill_by_year(spark, d))


def test_backfill_resumes_after_last_committed_year(spark):
    d = data_dir("sf0.001")
    wh = Warehouse(spark, d)
    view = fs.ORIGIN_LOG_VIEW
    store = TableStore(spark, wh.subdir("backfill", view.name))
    source = wh.input("origin_feature_log")
    # A stopped run that committed the winners and the steps up to 1995 only.
    winners = store.replace(fs.step_winners(source, view, 1988, 2008), "step_winners")
    snapshot = spark.createDataFrame([], winners.drop("_step").schema)
    for year in range(1988, 1996):
        snapshot = store.replace(fs.merge_step(snapshot, winners, view, year), f"step_{year}")
    resumed = store_jobs.materialize_backfill_by_year(spark, d)
    same(resumed, store_jobs.snapshot_of_log(wh))


def test_yearly_steps_equal_range_merges(spark):
    log = Warehouse(spark, data_dir("sf0.01")).input("origin_feature_log")
    view = fs.ORIGIN_LOG_VIEW
    winners = fs.step_winners(log, view, 1988, 2008)
    by_steps = spark.createDataFrame([], winners.drop("_step").schema)
    by_ranges = spark.createDataFrame([], log.schema)
    for year in (1988, 1989, 1990):
        by_steps = fs.merge_step(by_steps, winners, view, year)
        lower = "1987-12-31 23:59:59.999999" if year == 1988 else f"{year}-01-01 00:00:00"
        by_ranges = fs.merge_into_snapshot(by_ranges, log, view, lower, f"{year + 1}-01-01 00:00:00")
    same(by_steps, by_ranges)


def test_long_layout_round_trips(spark):
    d = data_dir("sf0.01")
    snap = store_jobs.materialize_snapshot(spark, d)
    long_rows = fs.to_long(snap, fs.ORIGIN_LOG_VIEW)
    assert long_rows.count() == 5 * snap.count()
    back = fs.from_long(long_rows, fs.ORIGIN_LOG_VIEW)
    served = fs.conform_to_view(snap, fs.ORIGIN_LOG_VIEW).drop("event_timestamp")
    same(back, served)


def test_long_lookup_equals_wide_lookup(spark):
    d = data_dir("sf0.01")
    same(store_jobs.lookup_features_long(spark, d), store_jobs.online_lookup(spark, d))


def test_view_conformance_names_missing_column(spark):
    log = Warehouse(spark, data_dir("sf0.001")).input("origin_feature_log").drop("origin_delay_rate_15")
    with pytest.raises(SchemaMismatch, match="origin_delay_rate_15"):
        fs.conform_to_view(log, fs.ORIGIN_LOG_VIEW)


def test_training_set_availability_and_ttl(spark):
    origin = spark.createDataFrame(
        [("ORD", 1995, T0(1996, 1, 1), 10, 1.0, 0.5, 100.0, 60.0)],
        "airport_id string, flight_year long, event_timestamp timestamp_ntz, origin_flights long, "
        "origin_avg_arr_delay double, origin_delay_rate_15 double, origin_avg_distance double, "
        "origin_avg_elapsed_min double")
    spine = spark.createDataFrame(
        [(1, "ORD", 1995, T0(1995, 12, 31, 23, 59, 59)), (2, "ORD", 1995, T0(1996, 1, 1)),
         (3, "ORD", 1995, None), (4, "ord", 1995, T0(1997, 1, 1))],
        "spine_id long, airport_id string, flight_year long, event_timestamp timestamp_ntz")
    service = fs.FeatureService("one", (fs.ORIGIN_VIEW,))
    got = {r.spine_id: r.origin_flights for r in
           fs.training_set(spine, {fs.ORIGIN_VIEW.name: origin}, service).collect()}
    assert got == {1: None, 2: 10, 3: None, 4: None}


def test_route_features_start_in_1988(spark):
    routes = spark.createDataFrame([("A-B", T0(1988, 1, 1), 60, 1.0, 0.5, 300.0)],
                                   "route_id string, event_timestamp timestamp_ntz, route_flights long, "
                                   "route_avg_arr_delay double, route_delay_rate_15 double, route_distance double")
    assert fs.materialize(routes, fs.ROUTE_VIEW, "1989-01-01 00:00:00", "2009-01-01 00:00:00").count() == 0
    assert fs.materialize(routes, fs.ROUTE_VIEW, "1988-01-01 00:00:00", "2009-01-01 00:00:00").count() == 1


def test_point_in_time_join_never_returns_future_rows(spark):
    d = data_dir("sf0.01")
    pit = store_jobs.point_in_time_join(spark, d)
    assert pit.count() == Warehouse(spark, d).input("training_spine").count()
    assert pit.where(F.col("feature_timestamp") > F.col("event_timestamp")).count() == 0


def test_publish_targets_round_trip(spark, scratch):
    d = data_dir("sf0.001")
    wh = Warehouse(spark, d)
    snap = store_jobs.current_log_snapshot(wh)
    to_parquet = serving.publish(snap, "origin", serving.ServingTarget("parquet", root=scratch + "/p"))
    same(to_parquet, snap)
    target = serving.ServingTarget("catalog", root=scratch + "/c", prefix="test")
    same(serving.publish(snap, "origin", target), snap)
    same(serving.publish(snap, "origin", target), snap)  # replacing keeps one copy
    assert spark.catalog.tableExists("test_origin")


def test_export_writes_plain_table_folders_and_reports_failures(spark, scratch):
    d = data_dir("sf0.001")
    wh = Warehouse(spark, d)
    tables = {"airport_locations": wh.table("airport_locations"), "missing": None}
    report = {r.table_name: (r.row_count, r.exported)
              for r in build_jobs.export_tables(spark, tables, scratch).collect()}
    assert report == {"airport_locations": (tables["airport_locations"].count(), True),
                      "missing": (None, False)}
    run = build_jobs.latest_export(spark, scratch)
    back = spark.read.parquet(run + "/airport_locations")
    assert back.columns == tables["airport_locations"].columns
    same(back, tables["airport_locations"])


def test_scoring_from_long_layout_equals_wide(spark):
    from aerofeat.plans import scoring_jobs

    d = data_dir("sf0.001")
    same(scoring_jobs.score_flights(spark, d, layout="long"), scoring_jobs.score_flights(spark, d))


def test_build_without_weather_inputs_reports_null_weather_table(spark, scratch):
    import shutil
    from pathlib import Path

    from aerofeat.plans import build_jobs

    source = Path(data_dir("sf0.001"))
    for name in ("flight_records", "airport_directory", "carrier_directory"):
        shutil.copy(source / f"{name}.parquet", Path(scratch) / f"{name}.parquet")
    built = {r.table_name: r.row_count for r in build_jobs.build_feature_tables(spark, scratch).collect()}
    assert built["airport_weather_stats"] is None
    assert all(built[n] is not None and built[n] > 0 for n in built if n != "airport_weather_stats")
    audit = {r.table_name: r.row_count for r in build_jobs.table_row_counts(spark, scratch).collect()}
    assert audit["airport_weather_stats"] is None and audit["flights"] > 0


def test_tables_in_the_home_folder_are_found_by_the_next_application(spark, scratch):
    from aerofeat.plans import build_jobs
    from aerofeat.plans.warehouse import Warehouse
    from aerofeat.session import HOME_SETTING
    from tests.conftest import data_dir

    spark.conf.set(HOME_SETTING, scratch + "/home")
    try:
        built = build_jobs.carrier_stats(spark, data_dir("sf0.001"))
        later = Warehouse(spark.newSession(), data_dir("sf0.001"))
        assert not later.root.startswith(scratch)  # a session without the setting has its own folder
        later = Warehouse(spark, data_dir("sf0.001"))
        assert later.root.startswith(scratch + "/home/")
        assert later.store.read("carrier_stats").count() == built.count()
    finally:
        spark.conf.unset(HOME_SETTING)


def test_a_new_file_deep_in_an_input_folder_starts_a_fresh_build(spark, scratch):
    from aerofeat.sources import files

    spark.range(3).write.parquet(scratch + "/input/a/b")
    before = files.fingerprint(spark, scratch + "/input")
    spark.range(5).write.mode("append").parquet(scratch + "/input/a/b")
    assert files.fingerprint(spark, scratch + "/input") != before


def test_a_republished_catalog_table_shows_new_columns(spark, scratch):
    target = serving.ServingTarget("catalog", root=scratch, prefix="grown")
    first = serving.publish(spark.createDataFrame([("A", 1)], "k string, v long"), "origin", target)
    second = serving.publish(spark.createDataFrame([("B", 2, 0.5)], "k string, v long, share double"), "origin", target)
    assert [tuple(r) for r in spark.table("grown_origin").collect()] == [("B", 2, 0.5)]
    assert [tuple(r) for r in second.collect()] == [("B", 2, 0.5)]
    assert first.columns == ["k", "v"]


def test_fixed_names_lead_to_the_newest_export(spark, scratch):
    for value in (1, 2):
        build_jobs.export_tables(spark, {"t": spark.createDataFrame([(value,)], "v long"), "gone": None}, scratch)
        assert [r.v for r in read_newest(spark, scratch, "t").collect()] == [value]
    with pytest.raises(FileNotFoundError):
        read_newest(spark, scratch, "gone")


def test_fixed_names_survive_a_change_of_the_inputs(spark, scratch):
    """A new input starts a new build elsewhere; the name leads there."""
    carriers = spark.createDataFrame([("AA", "American")], "carrier_id string, carrier_name string")
    carriers.write.parquet(scratch + "/carrier_directory")
    Warehouse(spark, scratch).build("carrier_names")
    old = Warehouse(spark, scratch)
    carriers.union(spark.createDataFrame([("DL", "Delta")], carriers.schema)).write.mode("append").parquet(scratch + "/carrier_directory")
    new = Warehouse(spark, scratch)
    assert new.root != old.root
    new.build("carrier_names")
    assert read_newest(spark, names_folder(spark, scratch), "carrier_names").count() == 3


def test_catching_up_goes_on_in_the_same_folder(spark):
    d = data_dir("sf0.001")
    first = store_jobs.bring_service_up_to_date(spark, d, "1995-01-01 00:00:00").collect()
    second = store_jobs.bring_service_up_to_date(spark, d).collect()
    assert all(r.loaded_after is None for r in first)
    assert {r.loaded_after for r in second} == {r.loaded_until for r in first}

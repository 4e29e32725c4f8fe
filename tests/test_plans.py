"""Physical plans: no Python UDFs, no all-pairs joins, filters pushed to the scan."""

from __future__ import annotations

import contextlib
import io

from aerofeat.plans import build_jobs, fleet_jobs, scoring_jobs, store_jobs
from aerofeat.plans import flights as fl
from aerofeat.plans.warehouse import Warehouse
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def test_heavy_jobs_have_no_python_udfs_or_all_pairs_joins(spark):
    d = data_dir("sf0.001")
    jobs = [build_jobs.nearest_station_match, build_jobs.airport_weather_stats,
            store_jobs.point_in_time_join, store_jobs.training_set, store_jobs.lookup_features_long,
            scoring_jobs.score_flights, scoring_jobs.route_endpoints, scoring_jobs.compare_years,
            fleet_jobs.latency_summary, fleet_jobs.entity_catalog, fleet_jobs.trend_series]
    wh = Warehouse(spark, d)
    plans = [plan_text(job(spark, d)) for job in jobs]
    plans.append(plan_text(wh.compute("nearest_station_match")))
    for text in plans:
        for word in FORBIDDEN:
            assert word not in text


def test_year_range_reaches_the_parquet_scan(spark):
    flights = Warehouse(spark, data_dir("sf0.001")).input("flight_records")
    text = plan_text(fl.airport_origin_stats(flights))
    assert "GreaterThanOrEqual(flight_date,1988-01-01)" in text
    assert "LessThan(flight_date,2008-01-01)" in text
    scan = text.split("ReadSchema:")[1].splitlines()[0]
    assert "tail_num" not in scan and "ingested_at" not in scan


def test_scoring_broadcasts_snapshots_and_never_shuffles_requests(spark):
    text = plan_text(scoring_jobs.score_flights(spark, data_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in text


def test_hot_keys_are_spread_over_time_buckets_and_combined_map_side(spark):
    d = data_dir("sf0.001")
    pit = plan_text(store_jobs.point_in_time_join(spark, d))
    # the as-of window is partitioned by key and time bucket, not by key alone
    exchange = pit.split("hashpartitioning(_k0#")[1].split(")")[0]
    assert ", _b#" in exchange
    latency = plan_text(fleet_jobs.latency_summary(spark, d))
    assert latency.count("partial_") >= 2
    sums = plan_text(fl.flight_sums(Warehouse(spark, d).input("flight_records")))
    assert "partial_sum" in sums


def test_a_build_scans_each_large_table_once(spark, scratch, monkeypatch):
    wh, reads = Warehouse(spark, data_dir("sf0.001"), root=scratch), []
    read = wh.inputs.read
    monkeypatch.setattr(wh.inputs, "read", lambda name: reads.append(name) or read(name))
    assert all(table is not None for table in wh.build_all().values())
    assert reads.count("flight_records") == reads.count("weather_readings") == 1
    derived = plan_text(fl.profiles_from_sums(wh.table("flight_sums"))["carrier_stats"])
    assert "unique_carrier" in derived and "flight_records" not in derived

"""Studies of the flight log, catching up, and builds without some inputs: small cases by hand."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from aerofeat.plans import build_jobs, delay_studies, model, store_jobs
from aerofeat.plans import store as fs
from aerofeat.plans.catch_up import catch_up, last_end
from aerofeat.plans.warehouse import Warehouse
from aerofeat.sources.tables import TableStore
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

FLIGHTS = ("flight_date date, origin string, dest string, unique_carrier string, arr_delay int, distance int, "
           "crs_elapsed_time int, cancelled int, diverted int")


def flight(day, origin="AAA", dest="BBB", carrier="X1", delay=0, cancelled=0, diverted=0):
    return dt.date.fromisoformat(day), origin, dest, carrier, delay, 100, 60, cancelled, diverted


def test_audit_accounts_for_every_record(spark):
    rows = [flight("1990-01-01"), flight("1990-01-01"), flight("1990-01-02", dest=None, delay=30),
            flight("1990-01-03", origin="ZZZ", delay=None), flight("1990-01-04", delay=None, cancelled=1),
            flight("1990-01-05", origin=None, carrier=None), flight("1987-12-31", carrier="Q")]
    result = delay_studies.flight_log_audit(
        spark.createDataFrame(rows, FLIGHTS), spark.createDataFrame([("AAA",), ("AAA",), (None,)], "iata string"),
        spark.createDataFrame([("X1",)], "carrier_id string"), min_route_flights=2)
    assert_same_rows(result.collect(), [(1990, 6, 1, 1, 0, 1, 1, 0, 3, 3, 2), (1987, 1, 0, 0, 0, 0, 0, 1, 0, 0, 0)])


def test_repeated_records_are_equal_in_every_column(spark):
    """The same values in other columns, or null instead of 0, make another record."""
    day, codes = dt.date(1990, 1, 1), ("AAA", None, "X1")
    rows = [(day, *codes, None, 60, None, 0, 0), (day, *codes, None, None, 60, 0, 0), (day, *codes, 60, None, None, 0, 0),
            (day, *codes, None, 60, None, 0, None), (day, None, "AAA", "X1", None, 60, None, 0, 0),
            (day, *codes, None, 60, None, 0, 0), (None, *codes, 1, 1, 1, 0, 0), (None, *codes, 1, 1, 1, 0, 0)]
    result = delay_studies.flight_log_audit(
        spark.createDataFrame(rows, FLIGHTS), spark.createDataFrame([("AAA",)], "iata string"),
        spark.createDataFrame([("X1",)], "carrier_id string"))
    assert_same_rows(result.collect(), [(1990, 6, 1, 0, 0, 5, 0, 0, 1, 1, 0), (None, 2, 1, 0, 0, 0, 0, 0, 0, 0, 0)])


def test_routes_count_by_their_flights_of_all_years(spark):
    """Codes may hold the sign between them, so two pairs of codes can be one route."""
    rows = [flight("1988-01-01", "A-B", "C"), flight("2007-12-31", "A", "B-C"), flight("1999-01-01", "A", "B"),
            flight("1987-12-31", "A", "B"), flight("1999-01-01", "A", "B", delay=None)]
    nothing = spark.createDataFrame([], "iata string, carrier_id string")
    result = delay_studies.flight_log_audit(spark.createDataFrame(rows, FLIGHTS), nothing, nothing, min_route_flights=2)
    assert {r.flight_year: r.in_route_stats for r in result.collect()} == {1987: 0, 1988: 1, 1999: 0, 2007: 1}
    assert delay_studies.flight_log_audit(spark.createDataFrame([], FLIGHTS), nothing, nothing).isEmpty()


def test_audit_never_shuffles_whole_records(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    result = delay_studies.flight_log_audit(*(wh.input(n) for n in ("flight_records", "airport_directory", "carrier_directory")))
    keys = re.findall(r"hashpartitioning\((.*)\)", result._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("tail_num" in k for k in keys)


def test_backtest_scores_with_the_year_before(spark):
    flights = spark.createDataFrame(
        [flight("1990-05-01"), flight("1991-05-01", delay=20), flight("1991-05-02"),
         flight("1991-05-03", origin="CCC", delay=16), flight("1991-05-04", origin="DDD", dest=None, carrier=None)], FLIGHTS)
    stats = "string, flight_year long,"
    result = delay_studies.backtest_flight_risk(
        flights, spark.createDataFrame([("AAA", 1990, 0.2), ("CCC", 1990, 0.6), ("AAA", 1991, 0.9)],
                                       f"airport_id {stats} origin_delay_rate_15 double"),
        spark.createDataFrame([("X1", 1990, 0.4)], f"carrier_id {stats} carrier_delay_rate_15 double"),
        spark.createDataFrame([], f"route_id {stats} route_delay_rate_15 double"))
    # Risks in 1991: 0.3 late, 0.3 not late, 0.5 late; one flight has no profile.
    error = (0.7 ** 2 + 0.3 ** 2 + 0.5 ** 2) / 3
    assert_same_rows(result.collect(), [(1990, 1, 0, None, None, None, None), (1991, 4, 3, 2 / 3, 1.1 / 3, error, 0.75)])


def test_delays_by_weather_of_the_day(spark):
    flights = spark.createDataFrame(
        [flight("1990-01-01", delay=20), flight("1990-01-02", delay=5), flight("1990-01-03", delay=1),
         flight("1990-01-01", origin="CCC")], FLIGHTS)
    readings = spark.createDataFrame(
        [("S", dt.date(1990, 1, 1), "SNOW", 5), ("S", dt.date(1990, 1, 1), "SNOW", 7), ("S", dt.date(1990, 1, 1), "WT01", 0),
         ("S", dt.date(1990, 1, 2), "PRCP", 0)], "station_id string, obs_date date, element string, data_value int")
    matches = spark.createDataFrame([("AAA", "S")], "airport_id string, station_id string")
    result = delay_studies.delay_by_daily_weather(flights, readings, matches)
    assert_same_rows(result.collect(), [("AAA", "snow", 1, 20.0, 1.0), ("AAA", "fog", 1, 20.0, 1.0), ("AAA", "calm", 1, 5.0, 0.0),
                                        ("AAA", "unknown", 1, 1.0, 0.0), ("CCC", "unknown", 1, 0.0, 0.0)])


def test_any_rising_ends_give_the_full_snapshot(spark, scratch):
    view, log = fs.ORIGIN_LOG_VIEW, Warehouse(spark, data_dir("sf0.001")).input("origin_feature_log")
    store = TableStore(spark, scratch)
    for end in ("1993-03-01", "1999-12-31", "2009-01-01"):
        run = catch_up(store, log, view, end)
    full = fs.materialize(log, view, None, "2009-01-01")
    assert_same_rows(run.snapshot.collect(), full.select(*run.snapshot.columns).collect())
    tables = store.names()
    assert catch_up(store, log, view, "2009-01-01").after == last_end(store, view) == dt.datetime(2009, 1, 1)
    assert store.names() == tables
    with pytest.raises(ValueError, match="already loaded"):
        catch_up(store, log, view, "2001-01-01")


def test_service_catches_up_to_its_full_snapshots(spark):
    d = data_dir("sf0.001")
    runs = store_jobs.catch_up_feature_service(spark, d).collect()
    loaded = {r.view_name: r.keys_loaded for r in store_jobs.materialize_feature_service(spark, d).collect()}
    assert {r.view_name: r.keys_served for r in runs if r.run == 4} == loaded
    assert [r.rows_loaded for r in runs if r.run == 3] == [0] * 4
    assert all((r.loaded_after is None) == (r.run == 1) for r in runs)


@pytest.mark.parametrize("missing, unbuilt", [
    ("airport_directory", {"airport_locations", "airport_weather_stats"}),
    ("weather_readings", {"airport_weather_stats"}),
    ("carrier_directory", {"carrier_names"})])
def test_builds_what_the_present_inputs_allow(spark, scratch, missing, unbuilt):
    for name in ("flight_records", "airport_directory", "carrier_directory", "weather_stations", "weather_readings"):
        if name != missing:
            os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet")
    built = build_jobs.build_feature_tables(spark, scratch).collect()
    assert len(built) == 6 and {r.table_name for r in built if r.row_count is None} == unbuilt
    counted = build_jobs.table_row_counts(spark, scratch).collect()
    assert {r.table_name for r in counted if r.row_count is None} == unbuilt - {"carrier_names"}


def test_no_entity_is_both_trained_on_and_held_out(spark):
    scored = model.delay_risk_model(spark, data_dir("sf0.01"))
    sides = scored.groupBy(*model.ENTITY).agg(F.countDistinct("split").alias("n"))
    assert sides.where("n > 1").isEmpty()

"""Taking in flights load by load equals building from all of them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerofeat.plans import flights as fl
from aerofeat.plans import refresh
from aerofeat.plans import weather as wx
from aerofeat.plans.warehouse import Warehouse
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def full_build(wh, flights):
    """Every table from all flights at once, each by its own aggregation."""
    locations = fl.airport_locations(wh.input("airport_directory"), flights)
    matches = wx.nearest_station_match(locations, wh.table("reporting_stations"))
    return {
        "airport_locations": locations, "airport_origin_stats": fl.airport_origin_stats(flights),
        "carrier_stats": fl.carrier_stats(flights), "route_stats": fl.route_stats(flights),
        "airport_weather_stats": wx.airport_weather_stats(
            wx.station_year_climate(wx.quality_readings(wh.input("weather_readings"))), matches)}


@pytest.fixture()
def landed(spark, scratch):
    """Three loads: old flights, later ones, and some that arrive very late."""
    wh = Warehouse(spark, data_dir("odd"))
    flights = wh.input("flight_records")
    load = F.when(F.year("ingested_at") < 1995, 1).when(F.year("ingested_at") < 2003, 2).otherwise(3)
    flights.withColumn("load", load).write.partitionBy("load").parquet(scratch + "/loads")
    return wh, scratch


def test_each_load_leaves_the_tables_of_all_flights_so_far(spark, landed):
    wh, scratch = landed
    tables, earlier = refresh.RefreshedTables(wh, scratch + "/tables"), None
    for number in (1, 2, 3):
        path = f"{scratch}/loads/load={number}"
        report = {r.table_name: r for r in tables.take_in(f"load={number}", path).collect()}
        so_far = spark.read.parquet(*[f"{scratch}/loads/load={n}" for n in range(1, number + 1)])
        expected = {name: df.collect() for name, df in full_build(wh, so_far).items()}
        for name, rows in expected.items():
            assert_same_rows(tables.table(name).collect(), rows)
            old = Counter(earlier[name]) if earlier else Counter()
            known = {tuple(r[k] for k in refresh.KEYS[name]) for r in old}
            other = Counter(rows) - old
            added = sum(n for r, n in other.items() if tuple(r[k] for k in refresh.KEYS[name]) not in known)
            assert tuple(report[name])[2:] == (spark.read.parquet(path).count(), added, other.total() - added, len(rows))
        earlier = expected


def test_finished_loads_are_not_read_again(spark, landed, monkeypatch):
    wh, scratch = landed
    read, sums = [], fl.flight_sums
    monkeypatch.setattr(refresh.fl, "flight_sums", lambda flights: read.append(flights) or sums(flights))
    first = refresh.RefreshedTables(wh, scratch + "/tables").take_in_new(scratch + "/loads").collect()
    assert len(read) == 3 and len(first) == 15
    again = refresh.RefreshedTables(wh, scratch + "/tables").take_in_new(scratch + "/loads").collect()
    assert len(read) == 3 and sorted(again) == sorted(first)


def test_a_load_that_stopped_halfway_counts_once(spark, landed, monkeypatch):
    wh, scratch = landed
    tables = refresh.RefreshedTables(wh, scratch + "/tables")
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.take_in_new(scratch + "/loads")
    assert tables.finished() == []
    report = tables.take_in_new(scratch + "/loads")
    assert report.where("table_name = 'carrier_stats'").agg(F.sum("flights_loaded")).first()[0] == wh.input("flight_records").count()

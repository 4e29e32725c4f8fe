"""Profiles that count only what was loaded by a row's own time."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from aerofeat.operators.asof_sums import asof_sums
from aerofeat.plans.known_features import features_as_known
from aerofeat.plans.warehouse import Warehouse
from aerofeat.sources.schemas import FLIGHT_RECORDS, TRAINING_SPINE
from tests.conftest import data_dir

START = dt.datetime(2000, 1, 1)


@pytest.mark.parametrize("bucket_days", [1, 30, 10_000])
def test_sums_equal_adding_up_every_earlier_event(spark, bucket_days):
    draw = random.Random(bucket_days)

    def moment():
        return draw.choice([None, START, *[START + dt.timedelta(hours=draw.randrange(2400)) for _ in range(8)]])

    events = [(draw.choice(["a", "b", None]), moment(), draw.randrange(-9, 9)) for _ in range(400)]
    spine = [(i % 90, draw.choice(["a", "b", "c", None]), moment()) for i in range(120)]
    got = asof_sums(spark.createDataFrame(spine, "id long, k string, at timestamp_ntz"),
                    spark.createDataFrame(events, "k string, t timestamp_ntz, v long"),
                    ["k"], {"n": F.lit(1), "total": F.col("v")}, "at", "t", bucket_days)
    expected = []
    for row in spine:
        known = [v for k, t, v in events if k is not None and k == row[1] and t and row[2] and t <= row[2]]
        expected.append((*row, len(known), sum(known)))

    def key(row):
        return tuple((x is None, x) for x in row)

    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)


def flight(loaded, delay, origin="ORD", dest="LAX", carrier="AA", date=dt.date(2000, 5, 1)):
    return (date, carrier, 1, "N1", origin, dest, 900, 900, 0, delay, 60, 60, 100, 0, None, 0, loaded)


def test_a_late_load_is_unknown_until_it_arrives(spark):
    june, next_year = dt.datetime(2000, 6, 1), dt.datetime(2003, 1, 1)
    flights = spark.createDataFrame([
        flight(june, 10), flight(june, 21), flight(june, 21, dest=None), flight(june, None),
        flight(next_year, 100), flight(june, 99, date=dt.date(1999, 5, 1)), flight(june, 50, carrier=None, origin="ord"),
    ], FLIGHT_RECORDS)
    spine = spark.createDataFrame([
        (1, "ORD", "AA", "ORD-LAX", 2000, june, 1), (2, "ORD", "AA", "ORD-LAX", 2000, next_year, 0),
        (3, "ORD", "AA", "ORD-LAX", 2000, june - dt.timedelta(microseconds=1), None),
        (4, "ORD", "AA", "ORD-LAX", 2000, None, 1), (4, "ORD", "AA", "ORD-LAX", 2000, None, 1)], TRAINING_SPINE)
    rows = sorted(map(tuple, features_as_known(spine, flights).collect()), key=lambda r: r[0])
    nothing = (0, None, None)
    assert rows == [
        (1, 1, 3, 17.33, 0.6667, 3, 17.33, 0.6667, 2, 15.5, 0.5),
        (2, 0, 4, 38.0, 0.75, 4, 38.0, 0.75, 3, 43.67, 0.6667),
        (3, None, *nothing * 3), (4, 1, *nothing * 3), (4, 1, *nothing * 3)]


def test_a_busy_airport_is_spread_over_its_time_buckets(spark):
    """Flights meet training rows by key, year and time bucket, not by key alone."""
    wh = Warehouse(spark, data_dir("sf0.01"))
    plan = features_as_known(wh.input("training_spine"), wh.input("flight_records"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "NestedLoop" not in text
    assert re.search(r"hashpartitioning\(_k0#\d+, _k1#\d+L, _b#\d+L", text)


def test_events_are_not_grouped_by_their_exact_time(spark):
    """Nearly every event has a time of its own, so such groups would hold a task's whole input."""
    wh = Warehouse(spark, data_dir("sf0.01"))
    plan = features_as_known(wh.input("training_spine"), wh.input("flight_records"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text
    assert not re.search(r"Aggregate\(keys=\[[^\]]*\b_t#\d+[^\]]*\], functions=\[partial_sum", text)

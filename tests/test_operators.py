"""Generic operators against brute-force versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerofeat.operators import quantiles
from aerofeat.operators.asof import asof_join, asof_join_unique
from aerofeat.operators.latest import latest_per_key
from aerofeat.operators.quantiles import RankTarget, median_targets, order_statistics
from aerofeat.operators.spatial import nearest_within, pairs_within
from aerofeat.functions.geo import haversine_km

BASE = dt.datetime(1990, 1, 1)


def _spine_and_features(seed: int):
    rng = random.Random(seed)
    keys = ["A", "B", "C", None]
    features = []
    for i in range(300):
        key = rng.choice(keys[:3]) if i % 50 else None
        ts = BASE + dt.timedelta(days=rng.randrange(0, 3000))
        if i % 7 == 0 and features:
            ts = features[-1][2]  # a second version at the same time
        created = ts + dt.timedelta(days=rng.randrange(0, 400))
        value = None if i % 11 == 0 else float(i)
        features.append((i, key, ts, created, value))
    spine = []
    for j in range(400):
        key = rng.choice(keys)
        ts = None if j % 37 == 0 else BASE + dt.timedelta(days=rng.randrange(-100, 3300),
                                                          seconds=rng.randrange(0, 86400))
        if j % 13 == 0:
            ts = rng.choice(features)[2]  # exactly at a feature time
        spine.append((j, key, ts))
    return spine, features


def _brute_asof(spine, features, ttl_days):
    out = {}
    for sid, key, ts in spine:
        best = None
        if key is not None and ts is not None:
            for fid, fkey, fts, created, value in features:
                if fkey == key and fts <= ts and fts >= ts - dt.timedelta(days=ttl_days):
                    cand = (fts, created, fid, value)
                    if best is None or cand[:3] > best[:3]:
                        best = cand
        out[sid] = (best[0], best[3]) if best else (None, None)
    return out


def test_asof_join_matches_brute_force(spark):
    spine, features = _spine_and_features(1)
    sdf = spark.createDataFrame(spine, "spine_id long, airport_id string, event_timestamp timestamp_ntz")
    fdf = spark.createDataFrame(features, "log_id long, airport_id string, event_timestamp timestamp_ntz, "
                                          "created_at timestamp_ntz, value double")
    for ttl, bucket in [(36500, 30), (200, 7), (36500, 1000)]:
        got = asof_join(sdf, fdf, ["airport_id"], ["value"], ttl, tie_breakers=["created_at", "log_id"],
                        bucket_days=bucket)
        rows = {r.spine_id: (r.feature_timestamp, r.value) for r in got.collect()}
        assert got.count() == len(spine)
        assert rows == _brute_asof(spine, features, ttl)


def test_asof_join_keeps_repeated_spine_rows_and_ttl_edges(spark):
    spine = [(1, "A", dt.datetime(2000, 1, 1)), (1, "A", dt.datetime(2000, 1, 1)),
             (2, "A", dt.datetime(2000, 1, 1, 0, 0, 1))]
    feats = [(10, "A", dt.datetime(1999, 12, 31), dt.datetime(1999, 12, 31), 5.0)]
    sdf = spark.createDataFrame(spine, "spine_id long, airport_id string, event_timestamp timestamp_ntz")
    fdf = spark.createDataFrame(feats, "log_id long, airport_id string, event_timestamp timestamp_ntz, "
                                       "created_at timestamp_ntz, value double")
    got = asof_join(sdf, fdf, ["airport_id"], ["value"], 1, tie_breakers=["created_at", "log_id"])
    rows = sorted((r.spine_id, r.value) for r in got.collect())
    # exactly one TTL old matches; one second older does not
    assert rows == [(1, 5.0), (1, 5.0), (2, None)]


def test_asof_join_unique_equals_general_join_on_unique_keys(spark):
    spine, features = _spine_and_features(2)
    unique = {}
    for f in features:
        if f[1] is not None:
            unique[(f[1], f[2].year)] = f
    rows = [(k[0], k[1], v[2], v[4]) for k, v in unique.items()]
    fdf = spark.createDataFrame(rows, "airport_id string, y long, event_timestamp timestamp_ntz, value double")
    sdf = spark.createDataFrame([(s[0], s[1], (s[2].year if s[2] else 1990), s[2]) for s in spine],
                                "spine_id long, airport_id string, y long, event_timestamp timestamp_ntz")
    a = asof_join_unique(sdf, fdf, ["airport_id", "y"], ["value"], 365)
    b = asof_join(sdf, fdf.withColumn("log_id", F.lit(0)), ["airport_id", "y"], ["value"], 365,
                  tie_breakers=["log_id"]).drop("feature_timestamp")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_latest_per_key_takes_whole_row(spark):
    rows = [("A", 1, 10, 1.0), ("A", 2, 11, None), ("A", 2, 9, 3.0), ("B", 5, 1, 4.0)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v double")
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["t", "id"]).collect()))
    assert got == [("A", 2, 11, None), ("B", 5, 1, 4.0)]


def _points(seed, n, spread):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lat = rng.uniform(-89.9, 89.9) if i % 10 == 0 else 40 + rng.uniform(-spread, spread)
        lon = rng.uniform(-180, 180) if i % 10 == 0 else 179.8 + rng.uniform(-spread, spread)
        if lon > 180:
            lon -= 360
        out.append((f"P{i:04d}", lat, lon))
    out.append(("NULLPT", None, 1.0))
    return out


def test_nearest_within_matches_all_pairs(spark):
    left = spark.createDataFrame(_points(3, 80, 0.6), "airport_id string, lat double, lon double")
    right = spark.createDataFrame(_points(4, 300, 0.6) + [("DUP", 40.0, 179.8), ("DUQ", 40.0, 179.8)],
                                  "station_id string, lat double, lon double")
    got = {r.airport_id: (r.station_id, r.dist_km)
           for r in nearest_within(left, right, "airport_id", "station_id", 25.0).collect()}
    pairs = (left.where(F.col("lat").isNotNull()).alias("l")
             .crossJoin(right.where(F.col("lat").isNotNull()).alias("r"))
             .select("l.airport_id", "r.station_id",
                     haversine_km(F.col("l.lat"), F.col("l.lon"), F.col("r.lat"), F.col("r.lon")).alias("d")))
    best = {}
    for r in pairs.collect():
        cand = (r.d, r.station_id)
        if r.airport_id not in best or cand < best[r.airport_id]:
            best[r.airport_id] = cand
    expected = {k: (v[1], v[0]) for k, v in best.items() if v[0] <= 25.0}
    assert got == expected
    within = pairs_within(left, right, "airport_id", "station_id", 25.0).count()
    assert within == pairs.where(F.col("d") <= 25.0).count()


@pytest.mark.parametrize("guess", [0.0, 1.0])
def test_order_statistics_are_exact_whatever_the_first_guess(spark, monkeypatch, guess):
    monkeypatch.setattr(quantiles, "_clip", lambda _: guess)
    draw = random.Random(9)
    groups = {"wide": [10 ** draw.uniform(-9, 9) for _ in range(3000)], "ties": [draw.choice([1.0, 2.0, 2.5]) for _ in range(500)],
              "one": [7.0], "signs": [-math.inf, -5.0, -5.0, 0.0, math.inf]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [("one", None), (None, 1.0)], "g string, v double")
    high = RankTarget("high", lambda n: F.floor(F.lit(0.95) * (n - 1)).cast("long"), 0.95)
    got = {r.g: r for r in order_statistics(df, ["g"], "v", [*median_targets(), high]).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        assert tuple(got[g]) == (g, n, values[(n - 1) // 2], values[n // 2], values[int(0.95 * (n - 1))])


def test_order_statistics_exact_on_small_and_banded_groups(spark):
    rng = np.random.default_rng(5)
    rows = []
    sizes = {"big": 6000, "mid": 37, "one": 1, "two": 2}
    for g, n in sizes.items():
        vals = np.round(rng.lognormal(3, 1, n), 3)
        if g == "big":
            vals[:500] = 7.0  # many ties
        rows += [(g, float(v)) for v in vals]
    rows += [("mid", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    p95 = RankTarget("p95", lambda n: F.floor(F.lit(0.95) * (n - 1)).cast("long"), 0.95)
    # accuracy 100 forces the banded path for the large group
    got = {r.g: r for r in order_statistics(df, ["g"], "v", [*median_targets(), p95], accuracy=100).collect()}
    for g, n in sizes.items():
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        assert got[g]["_n"] == n
        assert got[g]["_mid_lo"] == vals[(n - 1) // 2]
        assert got[g]["_mid_hi"] == vals[n // 2]
        assert got[g]["p95"] == vals[int(np.floor(0.95 * (n - 1)))]


def test_results_do_not_depend_on_partitioning(spark):
    from aerofeat.plans import flights as fl
    from aerofeat.plans import store as fs
    from aerofeat.plans.warehouse import Warehouse
    from tests.conftest import data_dir

    wh = Warehouse(spark, data_dir("odd"))
    flights, spine, log = wh.input("flight_records"), wh.input("training_spine"), wh.input("origin_feature_log")
    spine = spine.select("spine_id", "airport_id", "event_timestamp")
    samples = wh.input("latency_samples")
    p95 = RankTarget("p95", lambda n: F.floor(F.lit(0.95) * (n - 1)).cast("long"), 0.95)

    def run(parts):
        return [
            fl.airport_origin_stats(flights.repartition(parts)),
            fl.flight_sums(flights.repartition(parts)),
            fs.point_in_time_join(spine.repartition(parts), log.repartition(parts), fs.ORIGIN_LOG_VIEW),
            fs.materialize(log.repartition(parts), fs.ORIGIN_LOG_VIEW, "1988-01-01 00:00:00",
                           "2009-01-01 00:00:00"),
            order_statistics(samples.repartition(parts), ["mode", "region"], "latency_ms",
                             [*median_targets(), p95], accuracy=50),
        ]

    for a, b in zip(run(1), run(13)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

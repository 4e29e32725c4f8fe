"""Scoring and fleet-view rules on small built rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from aerofeat.plans import scoring as sc
from aerofeat.plans import store as fs

T0 = dt.datetime


def test_compare_years_uses_first_pinned_score(spark):
    pins = spark.createDataFrame(
        [(1, 9, 1, "ORD", "AA", "ORD-LAX", 2001, 0.25, T0(2026, 1, 1)),
         (2, 9, 2, "ORD", "AA", "ORD-LAX", 1995, 0.375, T0(2026, 1, 1)),
         (3, 9, 3, "ORD", "AA", "ORD-LAX", 2003, 0.125, T0(2026, 1, 1)),
         (4, 9, 4, "ORD", "AA", "ORD-LAX", 2005, None, T0(2026, 1, 1)),
         (5, 9, 5, "ORD", "AA", "ORD-LAX", 2001, 0.30, T0(2026, 1, 1))],
        "pin_id long, session_id long, seq long, airport_id string, carrier_id string, route_id string, "
        "flight_year long, blended_delay_risk double, pinned_at timestamp_ntz")
    latest = sc.latest_scores(pins)
    got = {r.flight_year: (r.is_baseline, r.baseline_year, r.delta_pp)
           for r in sc.compare_years(latest).collect()}
    # re-scoring 2001 moved it last, so 1995 (seq 2) is the baseline; deltas are
    # floor(d * 100 + 0.5) in doubles, where 0.30 - 0.375 lies just below -0.075
    expected = {y: math.floor(((r or 0.0) - 0.375) * 100 + 0.5)
                for y, r in [(1995, 0.375), (2003, 0.125), (2005, None), (2001, 0.30)]}
    assert expected == {1995: 0, 2003: -25, 2005: -37, 2001: -8}
    assert got == {y: (y == 1995, 1995, d) for y, d in expected.items()}


def test_compare_years_example_deltas(spark):
    latest = spark.createDataFrame(
        [(1, "R", "C", 2000, "A", 0.25, 1, 1), (1, "R", "C", 2001, "A", 0.375, 2, 2),
         (1, "R", "C", 2002, "A", 0.125, 3, 3), (1, "R", "C", 2003, "A", None, 4, 4)],
        "session_id long, route_id string, carrier_id string, flight_year long, airport_id string, "
        "blended_delay_risk double, seq long, pin_id long")
    got = sorted((r.flight_year, r.delta_pp) for r in sc.compare_years(latest).collect())
    assert got == [(2000, 0), (2001, 13), (2002, -12), (2003, -25)]


def test_score_names_unknown_carriers_by_code(spark):
    rows = spark.createDataFrame([(1, "ORD", "ZZ", "ORD-LAX", 2000), (2, "ORD", None, None, 2000)],
                                 "request_id long, airport_id string, carrier_id string, route_id string, "
                                 "flight_year long")
    looked = rows.select("*", *[F.lit(None).cast(t).alias(n) for v in fs.DELAY_SERVICE.views
                                for n, t in v.features])
    carriers = spark.createDataFrame([("AA", "American")], "carrier_id string, carrier_name string")
    got = {r.request_id: (r.carrier_name, r.blended_delay_risk, r.year)
           for r in sc.score(looked, carriers).collect()}
    assert got == {1: ("ZZ", None, 2000), 2: (None, None, 2000)}


def test_report_units_round_halves_up(spark):
    scores = spark.createDataFrame([(1, 37.5, -0.025), (2, None, None), (3, -20.25, 0.125)],
                                   "request_id long, wx_avg_tmax_c float, blended_delay_risk double")
    got = {r.request_id: (r.tmax_f, r.risk_pct) for r in sc.report_units(scores).collect()}
    assert got == {1: (100, -2), 2: (None, None), 3: (-4, 13)}


def test_feature_vector_json_keeps_nulls_and_values(spark):
    import json

    from aerofeat.plans import scoring_jobs
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    scores = {r.request_id: r.asDict() for r in scoring_jobs.score_flights(spark, d).collect()}
    docs = scoring_jobs.feature_vector_json(spark, d).collect()
    assert len(docs) == len(scores)
    members = [*fs.ENTITY_KEYS, *fs.DELAY_SERVICE.feature_names, "blended_delay_risk"]
    for row in docs:
        doc = json.loads(row.doc)
        assert list(doc) == members
        for name in members:
            want = scores[row.request_id][name]
            if isinstance(want, float):
                assert math.isclose(doc[name], want, rel_tol=1e-6)
            else:
                assert doc[name] == want


def test_approximate_percentiles_within_stated_rank_error(spark):
    from aerofeat.plans import fleet_jobs
    from tests.conftest import data_dir

    d = data_dir("sf0.01")
    got = {(r.mode, r.region): r for r in fleet_jobs.approx_latency_percentiles(spark, d).collect()}
    samples = spark.read.parquet(d + "/latency_samples.parquet").where(F.col("latency_ms").isNotNull())
    by_group = {}
    for r in samples.select("mode", "region", "latency_ms").collect():
        by_group.setdefault((r.mode, r.region), []).append(r.latency_ms)
    for key, values in by_group.items():
        n = len(values)
        assert got[key].samples == n
        for q, v in [(0.5, got[key].p50_ms), (0.95, got[key].p95_ms), (0.99, got[key].p99_ms)]:
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_distinct_destinations_are_exact(spark):
    from aerofeat.plans import build_jobs
    from tests.conftest import data_dir

    d = data_dir("sf0.01")
    got = build_jobs.approx_distinct_destinations(spark, d)
    flights = spark.read.parquet(d + "/flight_records.parquet")
    exact = (flights.where(F.col("arr_delay").isNotNull() & F.col("origin").isNotNull()
                           & F.col("dest").isNotNull() & (F.year("flight_date").between(1988, 2007)))
             .groupBy("origin", F.year("flight_date").cast("long").alias("flight_year"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("dest").alias("exact")))
    joined = got.join(exact, ["origin", "flight_year"], "full_outer").collect()
    assert all(r.flights == r.n for r in joined)
    assert all(r.destinations == r.exact for r in joined)

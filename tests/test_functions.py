"""Column functions: rounding rules, risk arithmetic, keys and geodesy."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeat.functions import geo, keys, risk
from aerofeat.functions.rounding import mean_half_away, round_half_even_binary, round_half_up_js


def _one_col(spark, values, dtype):
    schema = T.StructType([T.StructField("x", dtype)])
    return spark.createDataFrame([(v,) for v in values], schema)


def _exact_mean(total: int, count: int, places: int, per: int = 1) -> float:
    q = (Decimal(total) / Decimal(count * per)).quantize(Decimal(1).scaleb(-places),
                                                          rounding=ROUND_HALF_UP)
    return float(q)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)),
                min_size=1, max_size=40),
       st.sampled_from([1, 2, 4]), st.sampled_from([1, 10]))
def test_mean_half_away_is_exact(spark, pairs, places, per):
    schema = T.StructType([T.StructField("s", T.LongType()), T.StructField("n", T.LongType())])
    df = spark.createDataFrame(pairs, schema)
    got = [r[0] for r in df.select(mean_half_away(F.col("s"), F.col("n"), places, per)).collect()]
    assert got == [_exact_mean(s, n, places, per) for s, n in pairs]


def test_mean_half_away_ties_and_empty(spark):
    schema = T.StructType([T.StructField("s", T.LongType()), T.StructField("n", T.LongType())])
    df = spark.createDataFrame([(323, 40), (-323, 40), (5, 0), (None, 3), (1, 8)], schema)
    got = [r[0] for r in df.select(mean_half_away(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [8.08, -8.08, None, None, 0.13]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50),
       st.sampled_from([2, 3]))
def test_round_half_even_binary_matches_python_round(spark, values, places):
    df = _one_col(spark, values, T.DoubleType())
    got = [r[0] for r in df.select(round_half_even_binary(F.col("x"), places)).collect()]
    assert got == [round(v, places) for v in values]


def test_round_half_even_binary_edge_values(spark):
    values = [0.2035, 0.0005, 2.675, -0.0005, 0.125, 0.375, 1e-9, float("nan"), None]
    df = _one_col(spark, values, T.DoubleType())
    got = [r[0] for r in df.select(round_half_even_binary(F.col("x"), 3)).collect()]
    expected = [round(v, 3) if v is not None and not math.isnan(v) else None for v in values]
    assert got == expected
    assert got[0] == 0.203


def test_round_half_up_js(spark):
    df = _one_col(spark, [-2.5, 2.5, -0.5, 12.4999, None], T.DoubleType())
    assert [r[0] for r in df.select(round_half_up_js(F.col("x"))).collect()] == [-2, 3, 0, 12, None]


def test_blended_risk_skips_nulls(spark):
    schema = "o double, c double, r double"
    df = spark.createDataFrame([(0.25, None, 0.5), (None, None, None), (0.1, 0.2, 0.3)], schema)
    got = [r[0] for r in df.select(risk.blended_risk(F.col("o"), F.col("c"), F.col("r"))).collect()]
    assert got[0] == 0.375 and got[1] is None
    assert got[2] == (0.1 + 0.2 + 0.3) / 3


def test_risk_bands_and_float_widening(spark):
    df = _one_col(spark, [0.1799, 0.18, 0.30, 0.42, None], T.DoubleType())
    got = [r[0] for r in df.select(risk.risk_band(F.col("x"))).collect()]
    assert got == ["Low", "Moderate", "Elevated", "High", "no data"]
    lone = _one_col(spark, [0.42], T.FloatType()).select(
        risk.blended_risk(F.col("x"), F.lit(None).cast("float"), F.lit(None).cast("float")).alias("r"))
    assert lone.select(risk.risk_band(F.col("r"))).first()[0] == "Elevated"


def test_severity_clamps_and_nulls(spark):
    df = spark.createDataFrame([(0.7, 30, None, 40)], "rate double, snow long, thunder long, fog long")
    row = df.select(
        risk.severity(F.col("rate"), risk.DELAY_RATE_FULL_SCALE),
        risk.severity(F.col("snow"), risk.SNOW_DAYS_FULL_SCALE),
        risk.severity(F.coalesce(F.col("thunder"), F.lit(0)) + F.coalesce(F.col("fog"), F.lit(0)),
                      risk.STORM_DAYS_FULL_SCALE)).first()
    assert tuple(row) == (1.0, 0.5, 0.25)


def test_route_keys_keep_nulls_and_split(spark):
    df = spark.createDataFrame([("ORD", "LAX"), ("ORD", None), ("ord ", "x")], "o string, d string")
    built = [r[0] for r in df.select(keys.route_key(F.col("o"), F.col("d"))).collect()]
    assert built == ["ORD-LAX", None, "ord -x"]
    routes = spark.createDataFrame([("ORD-LAX",), ("A-B-C",), ("NOPE",)], "r string")
    parts = [tuple(r) for r in routes.select(keys.route_origin(F.col("r")),
                                             keys.route_dest(F.col("r"))).collect()]
    assert parts == [("ORD", "LAX"), ("A", "B"), ("NOPE", None)]


def test_haversine_matches_reference_distances(spark):
    df = spark.createDataFrame([(40.0, -100.0, 40.22, -100.0), (40.0, -100.0, 40.23, -100.0),
                                (10.0, 179.9, 10.0, -179.9)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"),
                                                    F.col("d"))).collect()]
    assert round(got[0], 2) == 24.46 and round(got[1], 2) == 25.57
    assert 21.8 < got[2] < 22.0

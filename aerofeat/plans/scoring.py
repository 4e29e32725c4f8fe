"""Bulk scoring of flights and the analytics built on scores and pins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeat.functions import risk as rk
from aerofeat.functions.keys import route_dest, route_origin
from aerofeat.functions.rounding import round_half_up_js
from aerofeat.operators.latest import latest_per_key
from aerofeat.plans.flights import with_display_name
from aerofeat.plans.store import DELAY_SERVICE, ENTITY_KEYS

RATE_FEATURES = ("origin_delay_rate_15", "carrier_delay_rate_15", "route_delay_rate_15")
# Leakage cut-off: route profiles include flights up to the end of 2007.
ROUTE_DATA_END = "2008-01-01 00:00:00"


def score(looked_up: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add the blended delay risk, the carrier display name and the year.

    The risk is the mean of the non-null origin, carrier and route delay
    rates, each widened from its served 32-bit value; weather takes no part.
    """
    named = with_display_name(looked_up, carriers, "carrier_id", name="carrier_name")
    return named.select(
        *looked_up.columns,
        rk.blended_risk(*[F.col(c) for c in RATE_FEATURES]).alias("blended_delay_risk"),
        "carrier_name", F.col("flight_year").alias("year"))


def risk_bands(scores: DataFrame) -> DataFrame:
    """Each score's display band: Low, Moderate, Elevated, High or no data."""
    return scores.select("request_id", "blended_delay_risk",
                         rk.risk_band(F.col("blended_delay_risk")).alias("risk_band"))


def report_units(scores: DataFrame) -> DataFrame:
    """Whole degrees Fahrenheit and whole percent risk; halves round up."""
    return scores.select("request_id",
                         rk.celsius_to_whole_fahrenheit(F.col("wx_avg_tmax_c")).alias("tmax_f"),
                         rk.whole_percent(F.col("blended_delay_risk")).alias("risk_pct"))


def feature_vector_json(scores: DataFrame) -> DataFrame:
    """One JSON document per score: keys, features and risk, nulls kept as JSON null."""
    members = []
    for c in [*ENTITY_KEYS, *DELAY_SERVICE.feature_names, "blended_delay_risk"]:
        dtype = scores.schema[c].dataType.typeName()
        members.append(F.nanvl(F.col(c), F.lit(None)).alias(c) if dtype in ("float", "double")
                       else F.col(c))
    doc = F.to_json(F.struct(*members), {"ignoreNullFields": "false"})
    return scores.select("request_id", doc.alias("doc"))


def served_airports(origin_stats: DataFrame, locations: DataFrame) -> DataFrame:
    """Codes with both delay statistics and a location, each once."""
    return (origin_stats.select(F.col("airport_id").alias("code"))
            .intersect(locations.select(F.col("airport_id").alias("code"))))


def route_endpoints(scores: DataFrame, locations: DataFrame, served: DataFrame) -> DataFrame:
    """Origin and destination positions of each scored route whose ends are located."""
    located = locations.join(served.withColumnRenamed("code", "airport_id"), "airport_id",
                             "left_semi").select("airport_id", "lat", "lon")
    origin = located.select(F.col("airport_id").alias("_o"),
                            F.array(F.col("lon"), F.col("lat")).alias("origin_pos"))
    dest = located.select(F.col("airport_id").alias("_d"),
                          F.array(F.col("lon"), F.col("lat")).alias("dest_pos"))
    routed = (scores.where(F.col("route_id").isNotNull())
              .select("request_id", "route_id", "blended_delay_risk",
                      F.col("airport_id").alias("_origin"),
                      route_dest(F.col("route_id")).alias("_dest")))
    return (routed.join(origin, routed["_origin"] == origin["_o"], "inner")
            .join(dest, F.col("_dest") == dest["_d"], "inner")
            .select("request_id", "route_id", "origin_pos", "dest_pos", "blended_delay_risk"))


def route_key_split(routes: DataFrame) -> DataFrame:
    """Origin and destination codes recovered from route keys."""
    return routes.select("route_id", route_origin(F.col("route_id")).alias("origin"),
                         route_dest(F.col("route_id")).alias("dest"))


PIN_KEYS = ("session_id", "route_id", "carrier_id", "flight_year")


def latest_scores(pins: DataFrame) -> DataFrame:
    """The last pinned score per session, route, carrier and year (greatest seq)."""
    latest = latest_per_key(pins, PIN_KEYS, ["seq", "pin_id"],
                            ["airport_id", "blended_delay_risk"])
    return latest.select(*PIN_KEYS, "airport_id", "blended_delay_risk", "seq", "pin_id")


def compare_years(latest: DataFrame) -> DataFrame:
    """Risk change of each pinned year against the flight's first pinned score.

    The baseline is the row with the smallest seq per session, route and
    carrier, found by an aggregate and joined back, so no group is gathered
    into one task.  Null risk counts as 0; the change is in whole points.
    """
    group = ["session_id", "route_id", "carrier_id"]
    base = (latest.groupBy(*group)
            .agg(F.min(F.struct("seq", "flight_year", "blended_delay_risk")).alias("_b"))
            .select(*[F.col(g).alias(f"_g_{g}") for g in group],
                    F.col("_b.seq").alias("_bseq"), F.col("_b.flight_year").alias("baseline_year"),
                    F.col("_b.blended_delay_risk").alias("_brisk")))
    cond = [latest[g].eqNullSafe(base[f"_g_{g}"]) for g in group]
    joined = latest.join(base, cond, "inner")
    delta = (F.coalesce(F.col("blended_delay_risk"), F.lit(0.0))
             - F.coalesce(F.col("_brisk"), F.lit(0.0))) * 100
    return joined.select(
        *group, "flight_year", "seq",
        ((F.col("seq") == F.col("_bseq")) & (F.col("flight_year") == F.col("baseline_year")))
        .alias("is_baseline"),
        "baseline_year", round_half_up_js(delta).alias("delta_pp"))


def risk_calibration_by_band(training: DataFrame) -> DataFrame:
    """Late share of labelled training rows per band of the blended risk."""
    risk = rk.blended_risk(*[F.col(c) for c in RATE_FEATURES])
    banded = training.select(risk.alias("risk"), "is_late").withColumn(
        "risk_band", rk.risk_band(F.col("risk")))
    return banded.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("spine_rows"), F.count("is_late").alias("labelled_rows"),
        F.avg(F.col("is_late").cast("double")).alias("late_share"),
        F.avg("risk").alias("mean_risk"))


def route_feature_leakage(training: DataFrame) -> DataFrame:
    """Training rows per event year that got route features built from later flights."""
    rows = training.where(F.col("event_timestamp").isNotNull())
    matched = F.col("route_flights").isNotNull()
    return rows.groupBy(F.year("event_timestamp").alias("event_year")).agg(
        F.count(F.lit(1)).alias("spine_rows"), F.count_if(matched).alias("route_matched"),
        F.count_if(matched & (F.col("event_timestamp")
                              < F.lit(ROUTE_DATA_END).cast("timestamp_ntz"))).alias("leaking"))

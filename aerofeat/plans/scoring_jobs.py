"""Scoring jobs over a folder of raw input tables.

Scoring reads the committed serving snapshots (small tables with known file
sizes), so the planner broadcasts them under the session's broadcast size
limit and the request table is never shuffled; above the limit it falls back
to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerofeat.plans import scoring as sc
from aerofeat.plans import store as fs
from aerofeat.plans.store_jobs import long_service_tables, service_snapshots
from aerofeat.plans.warehouse import Warehouse


def entity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four entity keys of each scoring request."""
    return fs.entity_rows(Warehouse(spark, data_dir).input("score_requests"))


def scored(wh: Warehouse, layout: str = "wide") -> DataFrame:
    """Scored requests, looked up from the wide snapshots or the long per-feature layout."""
    rows = fs.entity_rows(wh.input("score_requests"))
    if layout == "wide":
        looked_up = fs.lookup(rows, service_snapshots(wh))
    elif layout == "long":
        looked_up = fs.lookup_long(rows, long_service_tables(wh))
    else:
        raise ValueError(f"unknown serving layout {layout!r}")
    return sc.score(looked_up, wh.table("carrier_names"))


def score_flights(spark: SparkSession, data_dir: str, layout: str = "wide") -> DataFrame:
    """Every request with its 22 served features, blended risk and carrier name.

    ``layout`` picks where the features are read from: the wide snapshots or the
    long per-feature layout; both give the same rows.
    """
    return scored(Warehouse(spark, data_dir), layout)


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored request's blended risk and display band."""
    return sc.risk_bands(scored(Warehouse(spark, data_dir)))


def report_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored requests in whole degrees Fahrenheit and whole percent risk."""
    return sc.report_units(scored(Warehouse(spark, data_dir)))


def feature_vector_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per scored request with keys, features and risk."""
    return sc.feature_vector_json(scored(Warehouse(spark, data_dir)))


def route_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map arcs of scored routes whose two ends are located and served."""
    wh = Warehouse(spark, data_dir)
    locations = wh.table("airport_locations")
    served = sc.served_airports(wh.table("airport_origin_stats"), locations)
    return sc.route_endpoints(scored(wh), locations, served)


def route_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination of every route in the route profile."""
    return sc.route_key_split(Warehouse(spark, data_dir).table("route_stats"))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last pinned score per session, route, carrier and year."""
    return sc.latest_scores(Warehouse(spark, data_dir).input("score_pins"))


def compare_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pinned yearly risks against the flight's first pinned score, in whole points."""
    return sc.compare_years(sc.latest_scores(Warehouse(spark, data_dir).input("score_pins")))


def _training(wh: Warehouse) -> DataFrame:
    return fs.training_set(wh.input("training_spine"), wh.feature_tables())


def risk_calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late share of training flights per band of the blended risk."""
    return sc.risk_calibration_by_band(_training(Warehouse(spark, data_dir)))


def route_feature_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per event year whose route features include later flights."""
    return sc.route_feature_leakage(_training(Warehouse(spark, data_dir)))

"""Fleet-view jobs over a folder of raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerofeat.plans import fleet as fv
from aerofeat.plans import scoring as sc
from aerofeat.plans.dashboard import Dashboard
from aerofeat.plans.warehouse import Warehouse
from aerofeat.sources.public_files import PublicFiles

SEARCH_TEXT = "  Ka "


def _map(wh: Warehouse) -> DataFrame:
    return fv.airport_map(wh.table("airport_origin_stats"), wh.table("airport_locations"),
                          wh.table("airport_weather_stats"))


def airport_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rows for every located airport and year: place, delay profile, weather counts."""
    return _map(Warehouse(spark, data_dir))


def map_from_public_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same map rows, built from the public files of a folder as they are published."""
    return _map(Warehouse(spark, data_dir, inputs=PublicFiles(spark, data_dir)))


def dashboard_documents(spark: SparkSession, data_dir: str, year: int | None = None,
                        airport: str | None = None) -> DataFrame:
    """Write every response of the dashboard as a document, or only those of one year or airport."""
    board = Dashboard(Warehouse(spark, data_dir))
    if year is not None:
        return board.rebuild_year(year)
    return board.rebuild_airport(airport) if airport is not None else board.build()


def airport_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-year delay and weather trend of each airport."""
    wh = Warehouse(spark, data_dir)
    return fv.airport_trend(wh.table("airport_origin_stats"), wh.table("airport_weather_stats"))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's trend nested as one year-ordered record list, with its display name."""
    wh = Warehouse(spark, data_dir)
    origin = wh.table("airport_origin_stats")
    trend = fv.airport_trend(origin, wh.table("airport_weather_stats"))
    return fv.trend_series(trend, origin, wh.table("airport_locations"))


def carrier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked within each year by mean arrival delay, with display names."""
    wh = Warehouse(spark, data_dir)
    return fv.carrier_leaderboard(wh.table("carrier_stats"), wh.table("carrier_names"))


def ontime_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked within each year by on-time share, relative to the year's best."""
    wh = Warehouse(spark, data_dir)
    return fv.ontime_ranking(fv.carrier_leaderboard(wh.table("carrier_stats"),
                                                    wh.table("carrier_names")))


def served_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports with both delay statistics and a known location."""
    wh = Warehouse(spark, data_dir)
    return sc.served_airports(wh.table("airport_origin_stats"), wh.table("airport_locations"))


def _catalog(wh: Warehouse) -> DataFrame:
    return fv.entity_catalog(wh.table("airport_origin_stats"), wh.table("airport_locations"),
                             wh.table("carrier_stats"), wh.table("carrier_names"))


def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row catalog behind the dashboard: years, served airports, named carriers."""
    return _catalog(Warehouse(spark, data_dir))


def search_entities(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Catalog airports whose code, name or city contains the typed text, first 80."""
    return fv.search_entities(_catalog(Warehouse(spark, data_dir)), text)


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per map year with all-years counts of airports, carriers and years."""
    wh = Warehouse(spark, data_dir)
    return fv.fleet_summary(_map(wh), wh.table("airport_origin_stats"),
                            wh.table("airport_locations"), wh.table("carrier_stats"))


def severity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-scale 0..1 delay, snow and storm severity of each map point."""
    return fv.severity_index(_map(Warehouse(spark, data_dir)))


def feature_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature years in ascending order, numbered from 1."""
    return fv.feature_years(Warehouse(spark, data_dir).table("airport_origin_stats"))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact min, median, p95, max and mean of timed feature reads per mode and region."""
    return fv.latency_summary(Warehouse(spark, data_dir).input("latency_samples"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based latency percentiles per mode and region, for very many samples."""
    return fv.approx_latency_percentiles(Warehouse(spark, data_dir).input("latency_samples"))

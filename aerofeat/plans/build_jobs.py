"""Feature-build jobs over a folder of raw input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
produce a table commit it as a new version in the folder's warehouse (see
``plans.warehouse``) and return the committed table, so what a job returns is
exactly what later jobs read.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerofeat.plans import delay_studies
from aerofeat.plans import flights as fl
from aerofeat.plans import weather as wx
from aerofeat.plans.refresh import RefreshedTables
from aerofeat.plans.warehouse import FEATURE_TABLES, Warehouse, or_none
from aerofeat.session import join_path, work_dir
from aerofeat.sources import files
from aerofeat.sources.newest import point_to

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("row_count", T.LongType())])
EXPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("row_count", T.LongType()),
                              T.StructField("exported", T.BooleanType())])
#: Names the folder for exports.
EXPORT_SETTING = "spark.aerofeat.exports"
AUDITED_TABLES = ("flights", "airport_locations", "airport_origin_stats", "carrier_stats",
                  "route_stats", "airport_weather_stats")


def ingest_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw flight records, type-checked, into the replaceable ``flights`` table."""
    return Warehouse(spark, data_dir).build("flights")


def valid_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights usable for delay features, with their flight year."""
    return fl.valid_flights(Warehouse(spark, data_dir).input("flight_records"))


def airport_origin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and commit the yearly origin-airport profile table."""
    return Warehouse(spark, data_dir).build("airport_origin_stats")


def carrier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and commit the yearly carrier profile table."""
    return Warehouse(spark, data_dir).build("carrier_stats")


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and commit the lifetime route profile table."""
    return Warehouse(spark, data_dir).build("route_stats")


def route_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and commit the yearly route profile table."""
    return Warehouse(spark, data_dir).build("route_year_stats")


def airport_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and commit the located origin airports."""
    return Warehouse(spark, data_dir).build("airport_locations")


def airport_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and commit yearly airport climate from each airport's nearest station."""
    return Warehouse(spark, data_dir).build("airport_weather_stats")


def carrier_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flying carrier code with its display name and whether the directory lists it."""
    wh = Warehouse(spark, data_dir)
    return fl.carrier_display_names(wh.input("flight_records"), wh.input("carrier_directory"))


def approx_distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and year: valid flights and an estimate of distinct destinations."""
    return fl.approx_distinct_destinations(Warehouse(spark, data_dir).input("flight_records"))


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations usable for distances: located, with lost longitude signs repaired."""
    return wx.clean_stations(Warehouse(spark, data_dir).input("weather_stations"))


def reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located US stations that ever reported a daily maximum temperature."""
    wh = Warehouse(spark, data_dir)
    return wx.reporting_stations(wh.input("weather_stations"), wh.input("weather_readings"))


def quality_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings fit for climate features: wanted elements, passed check, feature years."""
    return wx.quality_readings(Warehouse(spark, data_dir).input("weather_readings"))


def nearest_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest reporting station within 25 km of each located airport."""
    return Warehouse(spark, data_dir).build("nearest_station_match")


def station_pairs_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and reporting-station pairs within 25 km, with their distance."""
    wh = Warehouse(spark, data_dir)
    return wx.station_pairs_within_radius(wh.table("airport_locations"),
                                          wh.table("reporting_stations"))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport-year with delay statistics: whether weather exists, and why not."""
    wh = Warehouse(spark, data_dir)
    return wx.weather_coverage(wh.table("airport_origin_stats"), wh.table("airport_locations"),
                               wh.table("nearest_station_match"), wx.climate_from_sums(wh.table("station_year_sums")))


def matched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality readings of only the stations matched to an airport."""
    wh = Warehouse(spark, data_dir)
    return wx.matched_readings(wx.quality_readings(wh.input("weather_readings")),
                               wh.table("nearest_station_match"))


def station_year_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly climate of every station, widened from daily readings."""
    wh = Warehouse(spark, data_dir)
    return wx.station_year_climate(wx.quality_readings(wh.input("weather_readings")))


def _counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    rows = [(name, None if df is None else df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six derived tables and report rows per written table.

    A table that cannot be built, such as the weather table without weather
    inputs, is reported with a null count and the others are still built.
    """
    return _counts(spark, Warehouse(spark, data_dir).build_all())


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the ingested flights and the five feature tables; null when absent."""
    wh = Warehouse(spark, data_dir)
    tables = {"flights": or_none("flight_records", lambda: wh.input("flight_records"))}  # counted in place
    for name in AUDITED_TABLES[1:]:
        tables[name] = or_none(name, lambda: wh.table(name))
    return _counts(spark, tables)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame | None],
                  out_dir: str) -> DataFrame:
    """Write each table to its own Parquet folder, named after it, in a new export run.

    Every export writes a fresh run folder ``<out_dir>/export-<sequence>``
    holding one folder per table, so an export never overwrites one that is
    being read.  Its report is written last, as table ``export_report``, which marks the
    run as complete; ``latest_export`` finds the newest complete run, and
    ``sources.newest.read_newest(spark, out_dir, name)`` the newest version of one table.  A table that is missing
    or fails to write is reported with ``exported`` false and a null count; the
    others are still written.  Every write is a distributed Parquet write, so
    no table passes through a single machine.
    """
    run = join_path(out_dir, f"export-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def exported(name: str, df: DataFrame) -> int:
        df.write.mode("errorifexists").parquet(join_path(run, name))
        return spark.read.parquet(join_path(run, name)).count()

    rows = []
    for name, df in tables.items():
        count = None if df is None else or_none(f"export of {name}", lambda: exported(name, df))
        rows.append((name, count, count is not None))
    report = spark.createDataFrame(rows, EXPORT_SCHEMA)
    report.write.parquet(join_path(run, "export_report"))
    for name, _, exported_now in rows:
        if exported_now:
            point_to(spark, out_dir, name, join_path(run, name))
    return report


def latest_export(spark: SparkSession, out_dir: str) -> str | None:
    """The newest complete export run folder under ``out_dir``, if any."""
    for run in reversed(files.list_dirs(spark, out_dir)):
        if run.startswith("export-") and files.exists(spark, join_path(out_dir, run, "export_report", "_SUCCESS")):
            return join_path(out_dir, run)
    return None


def export_feature_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Export the six derived tables to Parquet folders for the serving side.

    They go below ``out_dir``, else below the folder that ``spark.aerofeat.exports`` names.
    """
    wh = Warehouse(spark, data_dir)
    tables = {name: or_none(name, lambda: wh.table(name)) for name in FEATURE_TABLES}
    target = out_dir or spark.conf.get(EXPORT_SETTING, None) or wh.subdir("exports")
    return export_tables(spark, tables, target)


def refresh_from_new_flights(spark: SparkSession, data_dir: str, loads_dir: str | None = None,
                             folder: str | None = None) -> DataFrame:
    """Take in the loads of flights that are new, and report all loads so far.

    Each sub-folder of ``loads_dir`` (by default ``flight_loads`` in ``data_dir``) is one load.
    The tables are kept in ``folder``, by default one that belongs to ``loads_dir``, where a
    later application with the same ``spark.aerofeat.home`` goes on.
    """
    loads_dir = loads_dir or join_path(data_dir, "flight_loads")
    folder = folder or join_path(work_dir(spark), "refreshed", hashlib.sha1(loads_dir.encode()).hexdigest()[:12])
    return RefreshedTables(Warehouse(spark, data_dir), folder).take_in_new(loads_dir)


def flight_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every raw flight record by year."""
    wh = Warehouse(spark, data_dir)
    return delay_studies.flight_log_audit(
        wh.input("flight_records"), wh.input("airport_directory"), wh.input("carrier_directory"))


def backtest_flight_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the blended risk on every flight with the profiles of the year before."""
    wh = Warehouse(spark, data_dir)
    return delay_studies.backtest_flight_risk(
        wh.input("flight_records"), wh.table("airport_origin_stats"), wh.table("carrier_stats"),
        wh.table("route_year_stats"))


def delay_by_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays of each origin airport by the weather on the day of departure."""
    wh = Warehouse(spark, data_dir)
    return delay_studies.delay_by_daily_weather(
        wh.input("flight_records"), wx.quality_readings(wh.input("weather_readings")), wh.table("nearest_station_match"))

"""The derived tables of one folder of raw inputs.

``Warehouse`` reads the raw inputs of a folder under their declared schemas
and keeps the tables derived from them (the ingested flights, the six feature
tables, the station matches and the serving snapshots) as versioned tables
under the session's work folder.  The tables of a folder live under a name
derived from the sizes and modification times of its inputs, so a changed
input never reuses an older build, while jobs over the same inputs share one
build instead of recomputing the flight aggregates.

``table(name)`` returns the current version, building it first if needed;
``build(name)`` always computes the table afresh and commits a new version,
replacing the earlier one as a whole.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from aerofeat.plans import flights as fl
from aerofeat.plans import weather as wx
from aerofeat.session import join_path, work_dir
from aerofeat.sources import files
from aerofeat.sources.newest import point_to
from aerofeat.sources.public_files import PublicFiles
from aerofeat.sources.tables import TableInputs, TableStore

FEATURE_TABLES = ("airport_locations", "airport_origin_stats", "carrier_stats",
                  "route_stats", "airport_weather_stats", "carrier_names")


log = logging.getLogger(__name__)


def or_none(what: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, or None if it fails; the cause is logged."""
    try:
        return make()
    except Exception:
        log.warning("%s cannot be provided", what, exc_info=True)
        return None


def names_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder of fixed names for the tables derived from ``data_dir``, whatever its state.

    ``sources.newest.read_newest`` reads a table by its name there, also after the inputs
    have changed and a new build has begun elsewhere.
    """
    return join_path(work_dir(spark), "newest", hashlib.sha1(data_dir.encode()).hexdigest()[:12])


class Warehouse:
    """``inputs`` says how the raw tables are stored; by default each is a table of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None,
                 inputs: TableInputs | PublicFiles | None = None):
        self.spark = spark
        self.inputs = inputs or TableInputs(spark, data_dir)
        self.names = names_folder(spark, data_dir)
        if root is None:
            root = join_path(work_dir(spark), "warehouse", files.fingerprint(spark, *self.inputs.paths()))
        self.root = root
        self.store = TableStore(spark, root)

    # raw inputs -----------------------------------------------------------
    def input(self, name: str) -> DataFrame:
        return self.inputs.read(name)

    # derived tables -------------------------------------------------------
    def compute(self, name: str) -> DataFrame:
        """The lazy plan of a derived table, over raw inputs and other tables."""
        if name == "flights":
            return self.input("flight_records")
        if name == "flight_sums":
            return fl.flight_sums(self.input("flight_records"))
        if name == "airport_locations":
            return fl.airport_locations(self.input("airport_directory"), self.input("flight_records"))
        if name == "airport_origin_stats":
            return fl.airport_origin_stats(self.input("flight_records"))
        if name == "carrier_stats":
            return fl.carrier_stats(self.input("flight_records"))
        if name == "route_stats":
            return fl.route_stats(self.input("flight_records"))
        if name == "route_year_stats":
            return fl.route_year_stats(self.input("flight_records"))
        if name == "carrier_names":
            return fl.carrier_names(self.input("carrier_directory"))
        if name == "station_year_sums":
            return wx.station_year_sums(self.input("weather_readings"))
        if name == "reporting_stations":
            return wx.reporting_from_sums(self.input("weather_stations"), self.table("station_year_sums"))
        if name == "nearest_station_match":
            return wx.nearest_station_match(self.table("airport_locations"),
                                            self.table("reporting_stations"))
        if name == "airport_weather_stats":
            matches = self.table("nearest_station_match")
            climate = wx.climate_from_sums(self.table("station_year_sums"))
            return wx.airport_weather_stats(climate, matches)
        raise KeyError(f"unknown derived table {name!r}")

    def build(self, name: str) -> DataFrame:
        """Compute ``name`` and commit it as its new version; returns the committed table."""
        return self.replace(self.compute(name), name)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Commit ``df`` as the table ``name``, and let its fixed name lead there."""
        path = self.store.write(df, name)
        point_to(self.spark, self.names, name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def table(self, name: str) -> DataFrame:
        """The current version of ``name``, built first when there is none."""
        existing = self.store.read_or_none(name)
        return existing if existing is not None else self.build(name)

    def feature_tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in FEATURE_TABLES}

    def build_flight_tables(self) -> dict[str, DataFrame | None]:
        """The flight profiles and the airport locations, from one scan of the flights."""
        sums = self.build("flight_sums")
        tables = {name: self.replace(df, name) for name, df in fl.profiles_from_sums(sums).items()}
        tables["airport_locations"] = or_none("airport_locations", lambda: self.replace(
            fl.airport_locations(self.input("airport_directory"), sums), "airport_locations"))
        return tables

    def build_all(self) -> dict[str, DataFrame | None]:
        """Build the six feature tables, with one scan of each large input.

        Independent branches (flight tables, station sums, carrier names) are submitted
        as concurrent Spark jobs so the scans of the two large tables overlap; the
        station match and airport weather follow once their inputs are committed.  A
        table that cannot be built, for example because an input is missing, is
        ``None``; the others are built.
        """
        with ThreadPoolExecutor(max_workers=3) as pool:
            flights = pool.submit(or_none, "flight tables", self.build_flight_tables)
            names = pool.submit(or_none, "carrier_names", lambda: self.build("carrier_names"))
            sums = pool.submit(or_none, "station_year_sums", lambda: self.build("station_year_sums"))
        built = {"carrier_names": names.result(), **(flights.result() or {})}
        if built.get("airport_locations") is not None and sums.result() is not None:
            built["airport_weather_stats"] = or_none("airport_weather_stats", self._build_weather)
        return {n: built.get(n) for n in FEATURE_TABLES}

    def _build_weather(self) -> DataFrame:
        self.build("reporting_stations")
        self.build("nearest_station_match")
        return self.build("airport_weather_stats")

    def subdir(self, *parts: str) -> str:
        return join_path(self.root, *parts)

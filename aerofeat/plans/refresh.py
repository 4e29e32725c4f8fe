"""Feature tables that take in new flights load by load.

The additive flight sums of all loads so far are kept.  A load is read once, its sums are
added, and the tables are derived from the sums anew, so late flights restate old years.
Each load has a folder of its own with the sums, the tables and, written last, a report.
The report marks the load as finished: repeating it changes nothing, and one that stopped
halfway is taken up again without counting a flight twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeat.plans import flights as fl
from aerofeat.plans import weather as wx
from aerofeat.plans.warehouse import Warehouse
from aerofeat.session import join_path
from aerofeat.sources import files
from aerofeat.sources.tables import TableStore

#: The refreshed tables with the columns that tell their rows apart.
KEYS = {
    "airport_locations": ["airport_id"],
    "airport_origin_stats": ["airport_id", "flight_year"],
    "carrier_stats": ["carrier_id", "flight_year"],
    "route_stats": ["route_id"],
    "airport_weather_stats": ["airport_id", "flight_year"],
}
REPORT = "load_name string, table_name string, flights_loaded long, rows_added long, rows_changed long, row_count long"


class RefreshedTables:
    """The tables below ``root``; airports, stations and readings come from ``wh``."""

    def __init__(self, wh: Warehouse, root: str):
        self.wh = wh
        self.spark = wh.spark
        self.root = root

    def _store(self, folder: str) -> TableStore:
        return TableStore(self.spark, join_path(self.root, folder))

    def finished(self) -> list[str]:
        """Folders of the finished loads, in the order in which they were taken in."""
        return [folder for folder in files.list_dirs(self.spark, self.root) if self._store(folder).exists("report")]

    def table(self, name: str) -> DataFrame:
        """The newest state of a table, after the last finished load."""
        done = self.finished()
        if not done:
            raise FileNotFoundError(f"no load has been taken in below {self.root}")
        return self._store(done[-1]).read(name)

    def take_in(self, load: str, path: str) -> DataFrame:
        """Add the flights stored at ``path`` under the name ``load``; returns the load's report.

        The report says for each table how many rows have a new key, how many have other
        values than before, and how many there are.
        """
        done = self.finished()
        for folder in done:
            if folder.partition("-")[2] == load:
                return self._store(folder).read("report")
        before = self._store(done[-1]) if done else None
        store = self._store(f"{len(done):06d}-{load}")
        sums = store.read_or_none("flight_sums")
        if sums is None:
            sums = fl.flight_sums(self.spark.read.parquet(path))
            if before:
                sums = fl.merged_flight_sums(before.read("flight_sums").unionByName(sums))
            sums = store.replace(sums, "flight_sums")
        derived = fl.profiles_from_sums(sums) | {
            "airport_locations": fl.airport_locations(self.wh.input("airport_directory"), sums),
            "airport_weather_stats": self._weather_of_all_airports().join(
                fl.origin_codes(sums).withColumnRenamed("origin", "airport_id"), "airport_id", "left_semi")}
        with ThreadPoolExecutor(max_workers=1 + len(derived)) as pool:
            loaded = pool.submit(self.spark.read.parquet(path).count)
            written = dict(zip(derived, pool.map(lambda name: store.replace(derived[name], name), derived)))
        changes = _changes(written, {name: before.read(name) for name in KEYS} if before else {})
        report = [(load, name, loaded.result(), *changes.get(name, (0, 0, 0))) for name in KEYS]
        return store.replace(self.spark.createDataFrame(report, REPORT), "report")

    def _weather_of_all_airports(self) -> DataFrame:
        """Yearly climate of every airport that may ever appear; flights do not change it."""
        store = self._store("fixed")
        known = store.read_or_none("weather")
        if known is None:
            airports = fl.directory_locations(self.wh.input("airport_directory"))
            matches = wx.nearest_station_match(airports, self.wh.table("reporting_stations"))
            known = store.replace(wx.airport_weather_stats(wx.climate_from_sums(self.wh.table("station_year_sums")), matches), "weather")
        return known

    def take_in_new(self, loads_dir: str) -> DataFrame:
        """Take in every sub-folder of ``loads_dir`` that is new, by name; returns the reports of all loads."""
        for load in files.list_dirs(self.spark, loads_dir):
            self.take_in(load, join_path(loads_dir, load))
        paths = [self._store(folder).current_path("report") for folder in self.finished()]
        return self.spark.read.schema(REPORT).parquet(*paths) if paths else self.spark.createDataFrame([], REPORT)


def _changes(after: dict[str, DataFrame], before: dict[str, DataFrame]) -> dict[str, tuple[int, int, int]]:
    """Per table: rows with a new key, rows with a known key but other values, and all rows."""
    def rows(tables: dict[str, DataFrame], side: str) -> list[DataFrame]:
        return [df.select(F.lit(name).alias("name"), F.to_json(F.struct(*KEYS[name])).alias("key"),
                          F.to_json(F.struct(*df.columns)).alias("row"), F.lit(side == "after").alias("now"))
                for name, df in tables.items()]

    every = reduce(DataFrame.union, [*rows(after, "after"), *rows(before, "before")])
    alike = every.groupBy("name", "key", "row").agg(F.count_if("now").alias("now"), F.count_if(~F.col("now")).alias("then"))
    other = F.greatest(F.col("now") - F.col("then"), F.lit(0))
    of_key = alike.groupBy("name", "key").agg(
        (F.sum("then") > 0).alias("known"), F.sum(other).alias("other"), F.sum("now").alias("rows"))
    counts = of_key.groupBy("name").agg(
        F.sum(F.when(~F.col("known"), F.col("other")).otherwise(0)), F.sum(F.when(F.col("known"), F.col("other")).otherwise(0)),
        F.sum("rows"))
    return {name: tuple(of_table) for name, *of_table in counts.collect()}

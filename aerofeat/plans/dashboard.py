"""Every response of the dashboard as a ready JSON document, found by its path.

The documents of a year lie in a table of their own, as do those of all airports, so one
year or one airport can be built anew without the rest.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeat.plans import fleet as fv
from aerofeat.plans.warehouse import Warehouse
from aerofeat.sources.tables import TableStore

MAP, CARRIERS, META = "/api/map/", "/api/carriers/", "/api/meta"


def _json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "false"})


def _plain(df: DataFrame) -> DataFrame:
    """``df`` with null in place of NaN, which JSON does not have."""
    return df.select(*[F.nanvl(c, F.lit(None)).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes])


def _of_years(years: DataFrame, rows: DataFrame, path: str, order: str) -> DataFrame:
    """For each year an array of its rows, in the given order; a year has few hundred rows."""
    members = [c for c in rows.columns if c not in ("year", "position")]
    own = _plain(rows).groupBy("year").agg(F.sort_array(F.collect_list(F.struct(order, F.struct(*members).alias("row")))).alias("rows"))
    body = F.coalesce(_json(F.col("rows.row")), F.lit("[]"))
    return years.join(own, "year", "left").select(F.concat(F.lit(path), "year").alias("path"), body.alias("body"), "year")


def year_documents(wh: Warehouse, year: int | None = None) -> DataFrame:
    """``path``, ``body`` and ``year`` of the map and the carrier leaderboard of all years or one."""
    origin, weather, carrier = (fv.slice_features(wh.table(name), year=year, year_col="flight_year")
                                for name in ("airport_origin_stats", "airport_weather_stats", "carrier_stats"))
    years = fv.feature_years(origin).select("year")
    return (_of_years(years, fv.airport_map(origin, wh.table("airport_locations"), weather), MAP, "code")
            .unionByName(_of_years(years, fv.carrier_leaderboard(carrier, wh.table("carrier_names")), CARRIERS, "position")))


def airport_documents(wh: Warehouse, airport: str | None = None) -> DataFrame:
    """``path`` and ``body`` of the trend of every airport, or of one."""
    origin, weather, locations = (fv.slice_features(wh.table(name), airport=airport, airport_col="airport_id")
                                  for name in ("airport_origin_stats", "airport_weather_stats", "airport_locations"))
    series = fv.trend_series(fv.airport_trend(origin, weather), origin, locations)
    return series.select(F.concat(F.lit("/api/airport/"), "code", F.lit("/trend")).alias("path"),
                         _json(F.struct(*series.columns)).alias("body"))


class Dashboard:
    """The written documents of one warehouse."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.store = TableStore(wh.spark, wh.subdir("dashboard"))

    def build(self) -> DataFrame:
        """Write all documents; returns their ``path`` and ``body``."""
        wh = self.wh
        catalog = fv.entity_catalog(wh.table("airport_origin_stats"), wh.table("airport_locations"),
                                    wh.table("carrier_stats"), wh.table("carrier_names"))
        meta = catalog.select(F.lit(META).alias("path"), _json(F.struct(*catalog.columns)).alias("body"))
        parts = [self.store.replace(meta, "meta"), self.store.replace(airport_documents(wh), "airports"),
                 self.store.replace(year_documents(wh), "years").drop("year")]
        return reduce(DataFrame.unionByName, parts)

    def rebuild_year(self, year: int) -> DataFrame:
        """Write the documents of one year anew, from that year's rows alone."""
        return self.store.replace(year_documents(self.wh, year), f"year-{year}").drop("year")

    def rebuild_airport(self, airport: str) -> DataFrame:
        """Write the document of one airport anew, from that airport's rows alone."""
        return self.store.replace(airport_documents(self.wh, airport), _airport_table(airport))

    def document(self, path: str) -> str | None:
        """The newest document at ``path``; None if there is none."""
        if path == META:
            tables = ["meta"]
        elif path.startswith((MAP, CARRIERS)):
            tables = ["years", f"year-{path.rpartition('/')[2]}"]
        else:
            tables = ["airports", _airport_table(path.removeprefix("/api/airport/").removesuffix("/trend"))]
        versions = [at for at in map(self.store.current_path, tables) if at]
        if not versions:
            return None
        newest = max(versions, key=lambda at: at.rpartition("/")[2])  # names of versions ascend with time
        found = self.wh.spark.read.parquet(newest).where(F.col("path") == path).first()
        return found.body if found else None


def _airport_table(airport: str) -> str:
    return f"airport-{hashlib.sha1(airport.encode()).hexdigest()[:16]}"

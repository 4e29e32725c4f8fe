"""The public files of flights, weather, stations and airports, as they are published.

They have their own column names.  Reading only renames columns, so filters and column
choices still reach the scan.  Declared columns that a file lacks are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeat.session import join_path
from aerofeat.sources import files
from aerofeat.sources.airports_csv import read_airports_csv
from aerofeat.sources.schemas import RAW_TABLES
from aerofeat.sources.tables import SchemaMismatch

#: Published column names and the declared ones.
FLIGHT_COLUMNS = {
    "Year_Month_DayofMonth": "flight_date", "UniqueCarrier": "unique_carrier", "FlightNum": "flight_num",
    "TailNum": "tail_num", "Origin": "origin", "Dest": "dest", "CRSDepTime": "crs_dep_time", "DepTime": "dep_time",
    "DepDelay": "dep_delay", "ArrDelay": "arr_delay", "CRSElapsedTime": "crs_elapsed_time",
    "ActualElapsedTime": "actual_elapsed_time", "Distance": "distance", "Cancelled": "cancelled",
    "CancellationCode": "cancellation_code", "Diverted": "diverted",
}
READING_COLUMNS = {
    "ID": "station_id", "YEAR/MONTH/DAY": "obs_date", "ELEMENT": "element", "DATA VALUE": "data_value",
    "M-FLAG": "m_flag", "Q-FLAG": "q_flag", "S-FLAG": "s_flag", "OBS-TIME": "obs_time",
}
STATION_COLUMNS = {
    "ID": "station_id", "LATITUDE": "latitude", "LONGITUDE": "longitude", "ELEVATION": "elevation",
    "STATE": "state", "NAME": "name",
}
#: Each table's file in a folder, with its columns and those that it must have; the airport list is text.
FILES = {
    "flight_records": ("flights.parquet", FLIGHT_COLUMNS, ("flight_date", "unique_carrier", "origin", "dest", "arr_delay")),
    "weather_readings": ("weather.parquet", READING_COLUMNS, ("station_id", "obs_date", "element", "data_value", "q_flag")),
    "weather_stations": ("stations.parquet", STATION_COLUMNS, ("station_id", "latitude", "longitude")),
    "airport_directory": ("airports.dat", None, ()),
}
#: Stored types that hold no more than the declared one, and so may be widened.
_WIDENS = {T.LongType(): (T.ByteType(), T.ShortType(), T.IntegerType()), T.DoubleType(): (T.FloatType(),)}


def renamed(published: DataFrame, columns: dict[str, str], declared: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """A published table under its declared names and types."""
    source = {own: name for name, own in columns.items() if name in published.columns}
    missing = [own for own in required if own not in source]
    if missing:
        raise SchemaMismatch(f"the published file has no column for {', '.join(missing)}")
    out = []
    for field in declared.fields:
        if field.name not in source:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        column, stored = F.col(f"`{source[field.name]}`"), published.schema[source[field.name]].dataType
        if stored != field.dataType:
            if stored not in _WIDENS.get(field.dataType, ()):
                raise SchemaMismatch(f"published column {source[field.name]!r} is stored as {stored.simpleString()}, "
                                     f"declared {field.dataType.simpleString()}")
            column = column.cast(field.dataType)
        out.append(column.alias(field.name))
    return published.select(*out)


class PublicFiles:
    """The four public files of a folder, readable like tables of raw inputs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def paths(self) -> list[str]:
        """Where the files that exist are."""
        every = [join_path(self.folder, name) for name, _, _ in FILES.values()]
        return [path for path in every if files.exists(self.spark, path)]

    def read(self, name: str) -> DataFrame:
        if name not in FILES:
            raise FileNotFoundError(f"{name!r} is not among the public files")
        file, columns, required = FILES[name]
        path = join_path(self.folder, file)
        if columns is None:
            return read_airports_csv(self.spark, path)
        return renamed(self.spark.read.parquet(path), columns, RAW_TABLES[name], required)

"""Reading the airport directory from the public airport list's CSV layout.

The list is a headerless, comma-separated file with double-quoted text, one
airport per line, in the column order: directory id, name, city, country,
IATA code, ICAO code, latitude, longitude, altitude in feet, UTC offset, DST
rule, time-zone name, kind, data source.  Later columns may be left out.  Missing values
are written ``\\N``; two quotes are an empty text.

Every column is read as text first, so quotes, commas and non-ASCII letters in
names survive, as do line breaks, backslashes and outer spaces, and numbers are converted with ``try_cast`` so a ``\\N`` becomes
null.  The IATA code keeps the ``\\N`` marker as text, as the directory table
does; the jobs filter it out explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofeat.sources.schemas import AIRPORT_DIRECTORY

# Column order of the public airport list.
CSV_COLUMNS = ("airport_ref", "name", "city", "country", "iata", "icao", "latitude",
               "longitude", "altitude_ft", "utc_offset", "dst", "tz_name", "kind", "source")
MISSING = "\\N"
_TEXT = {"header": "false", "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": MISSING, "emptyValue": "",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airport directory table from a headerless airport-list CSV."""
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
    raw = spark.read.schema(text_schema).options(**_TEXT, multiLine="true", mode="PERMISSIVE").csv(path)
    out = []
    for field in AIRPORT_DIRECTORY.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            out.append((F.when(col.isNotNull(), col).otherwise(MISSING) if field.name == "iata" else col).alias(field.name))
        else:
            out.append(col.try_cast(field.dataType).alias(field.name))
    return raw.select(*out)


def write_airports_csv(directory: DataFrame, path: str, columns: Sequence[str] = CSV_COLUMNS) -> None:
    """Write a directory table in the airport-list layout (the inverse of reading).

    ``columns`` may leave out columns at the end of the layout.
    """
    cols = [F.col(c).cast("string").alias(c) if c in directory.columns else F.lit(None).cast("string").alias(c)
            for c in columns]
    directory.select(*cols).write.mode("errorifexists").options(**_TEXT | {"emptyValue": '""'}, quoteAll="true").csv(path)

"""Flight feature tables: valid flights, yearly origin and carrier profiles,
lifetime route profiles, airport locations and carrier display names.

All functions take and return DataFrames.  Codes are used exactly as stored:
case and spaces matter and nothing is trimmed.  Repeated rows count each time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeat.functions.keys import route_key
from aerofeat.operators import aggregates as agg

FIRST_FEATURE_YEAR = 1988
LAST_FEATURE_YEAR = 2007
MIN_ROUTE_FLIGHTS = 50
# Route profiles span all feature years but are stamped with the first day of
# the first year; a point-in-time join therefore sees later flights in them.
ROUTE_STAMP = "1988-01-01 00:00:00"
NO_CODE = "\\N"  # directory marker for an airport without an IATA code
_SUMMED_BY = ("origin", "dest", "unique_carrier", "flight_year", "counts")

def year_range(col: str, first_year: int, last_year: int):
    """``first_year <= year(col) <= last_year`` as a half-open date range.

    Written on the date itself rather than on ``year(col)`` so the bounds reach
    the Parquet scan as pushed filters.
    """
    start = dt.date(first_year, 1, 1)
    end = dt.date(last_year + 1, 1, 1)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def valid_flights(flights: DataFrame, first_year: int = FIRST_FEATURE_YEAR,
                  last_year: int = LAST_FEATURE_YEAR, also: Sequence[str] = ()) -> DataFrame:
    """Flights with a known arrival delay in the feature years, with ``flight_year``.

    Null origin, destination or carrier are kept: each profile checks only its
    own keys.  ``also`` names further columns to keep.
    """
    return (flights
            .where(F.col("arr_delay").isNotNull() & year_range("flight_date", first_year, last_year))
            .select("flight_date", F.year("flight_date").cast("long").alias("flight_year"),
                    "origin", "dest", "unique_carrier", "arr_delay", "distance",
                    "crs_elapsed_time", *also))


def origin_sums(valid: DataFrame) -> DataFrame:
    """Additive delay sums per origin airport and year over valid flights."""
    return (valid.where(F.col("origin").isNotNull())
            .groupBy(F.col("origin").alias("airport_id"), "flight_year")
            .agg(*agg.delay_sums(["n", "delay_sum", "late_n", "distance_sum", "distance_n",
                                  "elapsed_sum", "elapsed_n"])))


def carrier_sums(valid: DataFrame) -> DataFrame:
    """Additive delay sums per carrier and year over valid flights."""
    return (valid.where(F.col("unique_carrier").isNotNull())
            .groupBy(F.col("unique_carrier").alias("carrier_id"), "flight_year")
            .agg(*agg.delay_sums(["n", "delay_sum", "late_n", "ontime_n"])))


def route_sums(valid: DataFrame) -> DataFrame:
    """Additive delay sums per directed route over valid flights of all years."""
    return (valid.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
            .groupBy(route_key(F.col("origin"), F.col("dest")).alias("route_id"))
            .agg(*agg.delay_sums(["n", "delay_sum", "late_n", "distance_sum", "distance_n"])))


def finish_origin(sums: DataFrame) -> DataFrame:
    """Origin profile rows from merged sums, stamped 1 January of the next year."""
    return agg.finish(sums, [F.col("airport_id"), F.col("flight_year")],
                      agg.availability_after_year(F.col("flight_year")), agg.ORIGIN_FEATURES)


def finish_carrier(sums: DataFrame) -> DataFrame:
    """Carrier profile rows from merged sums, stamped 1 January of the next year."""
    return agg.finish(sums, [F.col("carrier_id"), F.col("flight_year")],
                      agg.availability_after_year(F.col("flight_year")), agg.CARRIER_FEATURES)


def finish_route(sums: DataFrame, min_flights: int = MIN_ROUTE_FLIGHTS,
                 stamp: str = ROUTE_STAMP) -> DataFrame:
    """Route profile rows from merged sums, kept from ``min_flights`` on, with a fixed stamp."""
    kept = sums.where(F.col("n") >= min_flights)
    return agg.finish(kept, [F.col("route_id")], agg.fixed_time(stamp), agg.ROUTE_FEATURES)


def airport_origin_stats(flights: DataFrame) -> DataFrame:
    """Yearly delay profile per origin airport, available from 1 January of the next year."""
    return finish_origin(origin_sums(valid_flights(flights)))


def carrier_stats(flights: DataFrame) -> DataFrame:
    """Yearly delay profile per carrier, available from 1 January of the next year."""
    return finish_carrier(carrier_sums(valid_flights(flights)))


def route_stats(flights: DataFrame, min_flights: int = MIN_ROUTE_FLIGHTS,
                stamp: str = ROUTE_STAMP) -> DataFrame:
    """Lifetime profile of each directed route flown at least ``min_flights`` times."""
    return finish_route(route_sums(valid_flights(flights)), min_flights, stamp)


def route_year_stats(flights: DataFrame) -> DataFrame:
    """Yearly profile of each directed route, available from 1 January of the next year.

    Unlike the lifetime profile it never counts a flight after its own time stamp, and it
    has every route, however few its flights.
    """
    valid = valid_flights(flights).where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    sums = (valid.groupBy(route_key(F.col("origin"), F.col("dest")).alias("route_id"), "flight_year")
            .agg(*agg.delay_sums(["n", "delay_sum", "late_n", "distance_sum", "distance_n"])))
    return agg.finish(sums, [F.col("route_id"), F.col("flight_year")],
                      agg.availability_after_year(F.col("flight_year")), agg.ROUTE_FEATURES)


def flight_sums(flights: DataFrame) -> DataFrame:
    """Additive sums for each of the three profiles, from one scan of the flights.

    ``profile`` names the table that a row belongs to: a row stands for an origin and year,
    a carrier and year, or an origin and destination.  Every table about flights derives
    from these sums, and sums of later flights are added to them.  Their number is bounded
    by the airports, carriers and years; sums by all four codes at once would grow with the
    flights.  Flights that count in no profile have rows of their own, with a false
    ``counts``, because their codes still matter.
    """
    counts = F.col("arr_delay").isNotNull() & year_range("flight_date", FIRST_FEATURE_YEAR, LAST_FEATURE_YEAR)
    marked = flights.withColumns({"counts": F.coalesce(counts, F.lit(False)),
                                  "flight_year": F.when(counts, F.year("flight_date").cast("long"))})
    profile = (F.when(F.grouping("unique_carrier") == 0, "carrier_stats")
               .when(F.grouping("dest") == 0, "route_stats").otherwise("airport_origin_stats"))
    return (marked.groupingSets([["origin", "flight_year", "counts"], ["unique_carrier", "flight_year", "counts"],
                                 ["origin", "dest", "counts"]], *_SUMMED_BY)
            .agg(profile.alias("profile"), *agg.delay_sums()))


def merged_flight_sums(sums: DataFrame) -> DataFrame:
    """The sums of several loads of flights as one."""
    return sums.groupBy(*_SUMMED_BY, "profile").agg(*agg.merge_sums(agg.DELAY_SUMS))


def profiles_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """The three profile tables from the written flight sums."""
    def of(profile: str, key: str, code: Column) -> DataFrame:
        return sums.where((F.col("profile") == profile) & F.col("counts")).withColumn(key, code).where(F.col(key).isNotNull())

    # Codes may hold the sign between them, so two pairs of codes can share a route key.
    routes = (of("route_stats", "route_id", route_key(F.col("origin"), F.col("dest")))
              .groupBy("route_id").agg(*agg.merge_sums(agg.DELAY_SUMS)))
    return {
        "airport_origin_stats": finish_origin(of("airport_origin_stats", "airport_id", F.col("origin"))),
        "carrier_stats": finish_carrier(of("carrier_stats", "carrier_id", F.col("unique_carrier"))),
        "route_stats": finish_route(routes),
    }


def delay_profiles(flights: DataFrame) -> dict[str, DataFrame]:
    """Origin, carrier and route profiles (lazy; write ``flight_sums`` first for one scan)."""
    return profiles_from_sums(flight_sums(flights))


def origin_codes(flights: DataFrame) -> DataFrame:
    """Distinct non-null origin codes of all flights (any year, any delay), or of their sums."""
    return flights.where(F.col("origin").isNotNull()).select("origin").distinct()


def directory_locations(directory: DataFrame) -> DataFrame:
    """Every directory airport with a three-character code other than the no-code marker.

    Nothing is deduplicated: a code listed twice in the directory gives two rows.
    """
    return (directory.where((F.length("iata") == 3) & (F.col("iata") != NO_CODE))
            .select(F.col("iata").alias("airport_id"), F.col("latitude").alias("lat"),
                    F.col("longitude").alias("lon"), "name", "city"))


def airport_locations(directory: DataFrame, flights: DataFrame) -> DataFrame:
    """Directory airports that appear as a flight origin, with coordinates."""
    codes = origin_codes(flights).withColumnRenamed("origin", "airport_id")
    return directory_locations(directory).join(codes, "airport_id", "left_semi")


def carrier_names(carriers: DataFrame) -> DataFrame:
    """The carrier directory as the code-to-name table."""
    return carriers.select("carrier_id", "carrier_name")


def with_display_name(df: DataFrame, names: DataFrame, code: str, name: str = "name",
                      names_code: str = "carrier_id", names_name: str = "carrier_name"
                      ) -> DataFrame:
    """Add ``name``: the directory name of ``code``, or the code itself when the
    directory lacks it (null when the code is null).  The directory is a small
    dimension, joined by broadcast under the size limit."""
    lookup = names.select(F.col(names_code).alias("_code"), F.col(names_name).alias("_name"))
    joined = df.join(lookup, df[code] == lookup["_code"], "left")
    return joined.withColumn(name, F.coalesce(F.col("_name"), F.col(code))).drop("_code", "_name")


def carrier_display_names(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every carrier code that flies, with its display name and whether it is listed."""
    codes = (flights.where(F.col("unique_carrier").isNotNull())
             .select(F.col("unique_carrier").alias("carrier_id")).distinct())
    listed = carriers.select(F.col("carrier_id").alias("_code"), "carrier_name")
    joined = codes.join(listed, codes["carrier_id"] == listed["_code"], "left")
    return joined.select("carrier_id",
                         F.coalesce(F.col("carrier_name"), F.col("carrier_id")).alias("carrier_name"),
                         F.col("_code").isNotNull().alias("known"))


def approx_distinct_destinations(flights: DataFrame) -> DataFrame:
    """Per origin and year: valid flights and distinct destinations.

    Flights are first counted by destination, which combines map-side; a busy origin
    then has one row for each destination.  The count is exact and costs less than a
    sketch with many registers for each group.
    """
    valid = valid_flights(flights).where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    return (valid.groupBy("origin", "flight_year", "dest").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("origin", "flight_year")
            .agg(F.sum("n").alias("flights"), F.count(F.lit(1)).alias("destinations")))

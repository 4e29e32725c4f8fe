"""Weather features: station cleaning, nearest reporting station per airport,
quality readings and yearly climate per station and per airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeat.operators import aggregates as agg
from aerofeat.operators.spatial import nearest_within, pairs_within
from aerofeat.plans.flights import FIRST_FEATURE_YEAR, LAST_FEATURE_YEAR, year_range

# Longitudes above this value lost their minus sign in the station list.
LOST_SIGN_ABOVE = 100.0
REPORTING_PREFIX = "US"
REPORTING_ELEMENT = "TMAX"
MATCH_RADIUS_KM = 25.0
# Elements kept for climate features.
CLIMATE_ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW", "AWND", "WT01", "WT03")


def repaired_longitude(lon):
    """Negate longitudes above 100, which lost their minus sign."""
    return F.when(lon > F.lit(LOST_SIGN_ABOVE), -lon).otherwise(lon)


def clean_stations(stations: DataFrame) -> DataFrame:
    """Stations with both coordinates; longitudes strictly above 100 are negated."""
    return (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("station_id", F.col("latitude").alias("lat"),
                    repaired_longitude(F.col("longitude")).alias("lon")))


def reporting_stations(stations: DataFrame, readings: DataFrame,
                       prefix: str = REPORTING_PREFIX,
                       element: str = REPORTING_ELEMENT) -> DataFrame:
    """Located stations with the prefix that ever reported ``element``.

    Any reading counts, whatever its date, value or quality flag.  The distinct
    reporting station ids are computed first (combined map-side), so the
    semi-join never moves the readings themselves.
    """
    reporters = (readings.where(F.col("element") == element)
                 .select("station_id").distinct())
    return (clean_stations(stations.where(F.col("station_id").startswith(prefix)))
            .join(reporters, "station_id", "left_semi"))


def is_quality(first_year: int = FIRST_FEATURE_YEAR, last_year: int = LAST_FEATURE_YEAR):
    """A climate element that passed the quality check, dated in the feature years.

    A null or empty quality flag passes; anything else, spaces included, fails.
    """
    return (F.col("element").isin(*CLIMATE_ELEMENTS)
            & (F.coalesce(F.col("q_flag"), F.lit("")) == "")
            & year_range("obs_date", first_year, last_year))


def quality_readings(readings: DataFrame, first_year: int = FIRST_FEATURE_YEAR,
                     last_year: int = LAST_FEATURE_YEAR) -> DataFrame:
    """Readings of the climate elements that passed the quality check, in the feature years."""
    return (readings.where(is_quality(first_year, last_year))
            .select("station_id", "obs_date", "element", "data_value"))


def nearest_station_match(locations: DataFrame, reporting: DataFrame,
                          max_km: float = MATCH_RADIUS_KM) -> DataFrame:
    """Each located airport's nearest reporting station, kept if within ``max_km``."""
    return nearest_within(locations, reporting, "airport_id", "station_id", max_km)


def station_pairs_within_radius(locations: DataFrame, reporting: DataFrame,
                                max_km: float = MATCH_RADIUS_KM) -> DataFrame:
    """Every located airport and reporting station at most ``max_km`` apart.

    The candidate stations of an airport, e.g. for choosing a fallback when
    its nearest station has a gap; pairs farther apart are never formed.
    """
    return pairs_within(locations, reporting, "airport_id", "station_id", max_km)


def matched_readings(quality: DataFrame, matches: DataFrame) -> DataFrame:
    """Quality readings of the stations matched to some airport."""
    stations = matches.select("station_id").distinct()
    return quality.join(stations, "station_id", "left_semi")


def climate_sums(quality: DataFrame) -> DataFrame:
    """Additive climate sums per station and year over quality readings."""
    return (quality.groupBy("station_id", F.year("obs_date").cast("long").alias("flight_year"))
            .agg(*agg.climate_sums()))


def finish_climate(sums: DataFrame) -> DataFrame:
    """Climate rows from merged station-year sums."""
    return sums.select("station_id", "flight_year", *agg.climate_features())


def station_year_climate(quality: DataFrame) -> DataFrame:
    """Yearly climate per station, widened from long daily readings in one pass."""
    return finish_climate(climate_sums(quality))


def airport_weather_stats(climate: DataFrame, matches: DataFrame) -> DataFrame:
    """Each matched airport gets every year of its station's climate.

    One station serves an airport for all years; a year the station lacks
    gives no row.
    """
    keys = matches.select("airport_id", "station_id")
    joined = climate.join(keys, "station_id", "inner")
    return joined.select("airport_id", "flight_year",
                         agg.availability_after_year(F.col("flight_year")).alias("event_timestamp"),
                         *[F.col(c) for c in agg.CLIMATE_FEATURES])


NO_LOCATION = "airport has no known location"
NO_STATION = "no station within radius"
STATION_GAP = "station has no readings that year"
COVERED = "covered"


def weather_coverage(origin: DataFrame, locations: DataFrame, matches: DataFrame, climate: DataFrame) -> DataFrame:
    """For every airport-year with delay statistics: its matched station, whether
    weather features exist, and why not when they do not.

    One station serves an airport for all years, so an airport without a
    station within the radius never has weather, and a matched airport lacks it
    in the years its station did not report.
    """
    keys = matches.select("airport_id", "station_id", "dist_km")
    years = climate.select(F.col("station_id").alias("_s"), F.col("flight_year").alias("_y"))
    located = locations.select("airport_id", F.lit(True).alias("_located")).distinct()
    rows = (origin.select("airport_id", "flight_year").join(keys, "airport_id", "left")
            .join(located, "airport_id", "left"))
    joined = rows.join(years, (rows["station_id"] == years["_s"])
                       & (rows["flight_year"] == years["_y"]), "left")
    reason = (F.when(F.col("_located").isNull(), F.lit(NO_LOCATION))
              .when(F.col("station_id").isNull(), F.lit(NO_STATION))
              .when(F.col("_s").isNull(), F.lit(STATION_GAP)).otherwise(F.lit(COVERED)))
    return joined.select("airport_id", "flight_year", "station_id", "dist_km",
                         F.col("_s").isNotNull().alias("has_weather"), reason.alias("coverage"))


def station_year_sums(readings_all: DataFrame, reporting_element: str = REPORTING_ELEMENT
                      ) -> DataFrame:
    """Per station and calendar year, from one scan of all readings: climate sums
    over the quality readings, their count, and the count of readings of the
    reporting element whatever their date or flag.

    Both the reporting stations and the station climate derive from this one
    small table, so the large readings table is read once per build.
    """
    ok = is_quality()
    return (readings_all.where(F.col("element").isin(*CLIMATE_ELEMENTS, reporting_element))
            .groupBy("station_id", F.year("obs_date").cast("long").alias("flight_year"))
            .agg(F.count_if(ok).alias("quality_n"),
                 F.count_if(F.col("element") == reporting_element).alias("reporting_n"),
                 *agg.climate_sums(ok)))


def reporting_from_sums(stations: DataFrame, sums: DataFrame,
                        prefix: str = REPORTING_PREFIX) -> DataFrame:
    """Located stations with the prefix whose readings include the reporting element."""
    reporters = sums.where(F.col("reporting_n") > 0).select("station_id").distinct()
    return (clean_stations(stations.where(F.col("station_id").startswith(prefix)))
            .join(reporters, "station_id", "left_semi"))


def climate_from_sums(sums: DataFrame) -> DataFrame:
    """Yearly climate of every station-year with at least one quality reading."""
    return finish_climate(sums.where(F.col("quality_n") > 0))

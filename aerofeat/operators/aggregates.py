"""Delay-profile aggregation in two phases: additive sums, then rounded features.

The sums (counts and integer totals) are additive, so they can be computed
per partition, per micro-batch or per grouping set and merged by addition.
Features are derived from the merged sums only at the end, with exact
rounding, which keeps batch, incremental and streaming results identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeat.functions.rounding import mean_half_away

LATE_MINUTES = 15  # late means strictly more than 15 minutes
ONTIME_MINUTES = 0  # on time means at most 0 minutes

# Additive sums over valid flights: name -> builder of the aggregate.
DELAY_SUMS = {
    "n": lambda: F.count(F.lit(1)),
    "delay_sum": lambda: F.sum("arr_delay"),
    "late_n": lambda: F.count_if(F.col("arr_delay") > LATE_MINUTES),
    "ontime_n": lambda: F.count_if(F.col("arr_delay") <= ONTIME_MINUTES),
    "distance_sum": lambda: F.sum("distance"),
    "distance_n": lambda: F.count("distance"),
    "elapsed_sum": lambda: F.sum("crs_elapsed_time"),
    "elapsed_n": lambda: F.count("crs_elapsed_time"),
}


def delay_sums(names: Sequence[str] = tuple(DELAY_SUMS)) -> list[Column]:
    """The named additive sums over valid flights, as aggregate columns."""
    return [DELAY_SUMS[n]().alias(n) for n in names]


def merge_sums(names: Sequence[str]) -> list[Column]:
    """Aggregates that merge already computed sums by addition."""
    return [F.sum(n).alias(n) for n in names]


def availability_after_year(year: Column) -> Column:
    """1 January of ``year + 1`` at midnight: when a year's aggregate is known."""
    return F.make_timestamp_ntz(year + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def fixed_time(ts: str) -> Column:
    """A constant timestamp without zone, such as ``'1988-01-01 00:00:00'``."""
    return F.lit(ts).cast("timestamp_ntz")


ORIGIN_FEATURES = {
    "origin_flights": lambda: F.col("n"),
    "origin_avg_arr_delay": lambda: mean_half_away(F.col("delay_sum"), F.col("n"), 2),
    "origin_delay_rate_15": lambda: mean_half_away(F.col("late_n"), F.col("n"), 4),
    "origin_avg_distance": lambda: mean_half_away(F.col("distance_sum"), F.col("distance_n"), 1),
    "origin_avg_elapsed_min": lambda: mean_half_away(F.col("elapsed_sum"), F.col("elapsed_n"), 1),
}

CARRIER_FEATURES = {
    "carrier_flights": lambda: F.col("n"),
    "carrier_avg_arr_delay": lambda: mean_half_away(F.col("delay_sum"), F.col("n"), 2),
    "carrier_delay_rate_15": lambda: mean_half_away(F.col("late_n"), F.col("n"), 4),
    "carrier_ontime_pct": lambda: mean_half_away(F.col("ontime_n"), F.col("n"), 4),
}

ROUTE_FEATURES = {
    "route_flights": lambda: F.col("n"),
    "route_avg_arr_delay": lambda: mean_half_away(F.col("delay_sum"), F.col("n"), 2),
    "route_delay_rate_15": lambda: mean_half_away(F.col("late_n"), F.col("n"), 4),
    "route_distance": lambda: mean_half_away(F.col("distance_sum"), F.col("distance_n"), 1),
}


def finish(sums: DataFrame, keys: Sequence[Column], timestamp: Column,
           features: dict) -> DataFrame:
    """Project keys, availability timestamp and rounded features from sums."""
    return sums.select(*keys, timestamp.alias("event_timestamp"),
                       *[make().alias(name) for name, make in features.items()])


# Weather: additive sums per station-year over quality readings.  Each builder
# takes a condition that a reading must also meet to count.
def _value_if(ok: Column, element: str) -> Column:
    return F.when(ok & (F.col("element") == element), F.col("data_value"))


def _days_if(ok: Column, element: str, positive: bool) -> Column:
    cond = ok & (F.col("element") == element)
    return F.count_if(cond & (F.col("data_value") > 0) if positive else cond)


CLIMATE_SUMS = {
    "tmax_sum": lambda ok: F.sum(_value_if(ok, "TMAX")), "tmax_n": lambda ok: F.count(_value_if(ok, "TMAX")),
    "tmin_sum": lambda ok: F.sum(_value_if(ok, "TMIN")), "tmin_n": lambda ok: F.count(_value_if(ok, "TMIN")),
    "wind_sum": lambda ok: F.sum(_value_if(ok, "AWND")), "wind_n": lambda ok: F.count(_value_if(ok, "AWND")),
    "precip_sum": lambda ok: F.sum(_value_if(ok, "PRCP")),
    "snow_sum": lambda ok: F.sum(_value_if(ok, "SNOW")),
    "precip_days": lambda ok: _days_if(ok, "PRCP", True),
    "snow_days": lambda ok: _days_if(ok, "SNOW", True),
    "fog_days": lambda ok: _days_if(ok, "WT01", False),
    "thunder_days": lambda ok: _days_if(ok, "WT03", False),
}

CLIMATE_FEATURES = {
    "wx_avg_tmax_c": lambda: mean_half_away(F.col("tmax_sum"), F.col("tmax_n"), 2, per=10),
    "wx_avg_tmin_c": lambda: mean_half_away(F.col("tmin_sum"), F.col("tmin_n"), 2, per=10),
    "wx_total_precip_mm": lambda: F.coalesce(F.col("precip_sum"), F.lit(0)).cast("double") / 10.0,
    "wx_precip_days": lambda: F.col("precip_days"),
    "wx_total_snow_mm": lambda: F.coalesce(F.col("snow_sum"), F.lit(0)).cast("double"),
    "wx_snow_days": lambda: F.col("snow_days"),
    "wx_avg_wind_ms": lambda: mean_half_away(F.col("wind_sum"), F.col("wind_n"), 2, per=10),
    "wx_fog_days": lambda: F.col("fog_days"),
    "wx_thunder_days": lambda: F.col("thunder_days"),
}


def climate_sums(ok: Column | None = None) -> list[Column]:
    """Climate sums over the rows that meet ``ok`` (all rows when omitted)."""
    cond = F.lit(True) if ok is None else ok
    return [make(cond).alias(name) for name, make in CLIMATE_SUMS.items()]


def climate_features() -> list[Column]:
    """The nine climate features from merged climate sums."""
    return [make().alias(name) for name, make in CLIMATE_FEATURES.items()]

"""Studies over the whole flight log: what is in it, how well past delays foretell later
ones, and how delays go with the day's weather.

Each study first combines the flights into sums by the few columns that it needs, so
that all joins and orderings work on small tables and a busy airport costs no more than
a quiet one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofeat.functions.keys import route_key
from aerofeat.functions.risk import blended_risk
from aerofeat.functions.rounding import mean_half_away
from aerofeat.operators import aggregates as agg
from aerofeat.plans.flights import (FIRST_FEATURE_YEAR, LAST_FEATURE_YEAR, MIN_ROUTE_FLIGHTS,
                                    valid_flights, year_range)


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0))


def _record_digest(records: DataFrame) -> list[Column]:
    """Two 64-bit hashes that stand for a whole record.

    Hashing passes over nulls, so which columns are null is hashed too.
    """
    empty = [F.col(c).isNull() for c in records.columns]
    return [F.xxhash64(F.lit(seed), *records.columns, *empty).alias(f"digest_{seed}") for seed in (1, 2)]


def _flights_on_kept_routes(valid: DataFrame, min_flights: int) -> DataFrame:
    """Valid flights per year on the routes that have ``min_flights`` over all years.

    A route has one row with a count for each year, so only one shuffle is needed.
    """
    years = [str(year) for year in range(FIRST_FEATURE_YEAR, LAST_FEATURE_YEAR + 1)]
    routes = (valid.select("flight_year", route_key(F.col("origin"), F.col("dest")).alias("route_id"))
              .where(F.col("route_id").isNotNull()).groupBy("route_id")
              .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("flight_year") == int(y)).alias(y) for y in years]))
    return (routes.where(F.col("n") >= min_flights).agg(*[F.sum(y).alias(y) for y in years])
            .unpivot([], years, "flight_year", "in_route_stats").where(F.col("in_route_stats") > 0)
            .withColumn("flight_year", F.col("flight_year").cast("long")))


def flight_log_audit(flights: DataFrame, directory: DataFrame, carriers: DataFrame,
                     min_route_flights: int = MIN_ROUTE_FLIGHTS) -> DataFrame:
    """Per calendar year: records, repeated ones, gaps, unlisted codes, and how many
    records count in each delay profile.

    Records are repeated when all their columns are equal, null equalling null.  They are
    told apart by 128-bit digests, so that whole records are never shuffled.
    """
    year = F.year("flight_date").cast("long").alias("flight_year")
    usable = F.col("arr_delay").isNotNull() & year_range("flight_date", FIRST_FEATURE_YEAR, LAST_FEATURE_YEAR)
    cancelled, diverted = F.col("cancelled").eqNullSafe(1), F.col("diverted").eqNullSafe(1)
    counts = {"records": F.count(F.lit(1)), "usable": F.count_if(usable)}
    gaps = {"cancelled": F.count_if(cancelled), "diverted": F.count_if(diverted),
            "delay_missing": F.count_if(F.col("arr_delay").isNull() & ~cancelled & ~diverted)}
    airports = directory.select(F.col("iata").alias("origin"), F.lit(True).alias("listed")).distinct()
    codes = carriers.select(F.col("carrier_id").alias("unique_carrier"), F.lit(True).alias("listed")).distinct()
    by_origin = (flights.groupBy(year, "origin").agg(*[v.alias(k) for k, v in (counts | gaps).items()])
                 .join(airports, "origin", "left"))
    by_carrier = (flights.groupBy(year, "unique_carrier").agg(*[v.alias(k) for k, v in counts.items()])
                  .join(codes, "unique_carrier", "left"))
    has_origin, has_carrier, unlisted = F.col("origin").isNotNull(), F.col("unique_carrier").isNotNull(), F.col("listed").isNull()
    parts = [
        flights.select(year, *_record_digest(flights)).distinct().select("flight_year", F.lit(1).alias("different")),
        by_origin.select("flight_year", "records", *gaps, F.when(has_origin & unlisted, F.col("records")).alias("origin_unlisted"),
                         F.when(has_origin, F.col("usable")).alias("in_origin_stats")),
        by_carrier.select("flight_year", F.when(has_carrier & unlisted, F.col("records")).alias("carrier_unlisted"),
                          F.when(has_carrier, F.col("usable")).alias("in_carrier_stats")),
        _flights_on_kept_routes(valid_flights(flights), min_route_flights)]
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("flight_year")
            .agg(_total("records").alias("records"), (_total("records") - _total("different")).alias("repeated"),
                 *[_total(c).alias(c) for c in (*gaps, "origin_unlisted", "carrier_unlisted", "in_origin_stats",
                                                "in_carrier_stats", "in_route_stats")]))


def backtest_flight_risk(flights: DataFrame, origin_stats: DataFrame, carrier_stats: DataFrame,
                         route_years: DataFrame) -> DataFrame:
    """Per year: how well the blended risk from the year before foretold late arrivals.

    ``brier_score`` is the mean squared error of the risk; ``auc`` the chance that a late
    flight had a higher risk than another one, equal risks counting half.  Flights
    without any profile of the year before have no risk and count in ``flights`` only.
    """
    sums = (valid_flights(flights).groupBy("flight_year", "origin", "dest", "unique_carrier")
            .agg(*agg.delay_sums(["n", "late_n"]))
            .withColumn("route_id", route_key(F.col("origin"), F.col("dest"))))
    rates = []
    for table, key, column, rate in ((origin_stats, "airport_id", "origin", "origin_delay_rate_15"),
                                     (carrier_stats, "carrier_id", "unique_carrier", "carrier_delay_rate_15"),
                                     (route_years, "route_id", "route_id", "route_delay_rate_15")):
        before = table.select(F.col(key).alias(column), (F.col("flight_year") + 1).alias("flight_year"), rate)
        sums = sums.join(before, [column, "flight_year"], "left")
        rates.append(F.col(rate))
    by_risk = (sums.withColumn("risk", blended_risk(*rates)).groupBy("flight_year", "risk")
               .agg(F.sum("n").alias("n"), F.sum("late_n").alias("late"))
               .withColumn("other", F.col("n") - F.col("late")))
    lower = Window.partitionBy("flight_year").orderBy(F.col("risk").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    scored = F.col("risk").isNotNull()
    ranked = by_risk.withColumn("below", F.coalesce(F.sum(F.when(scored, F.col("other"))).over(lower), F.lit(0)))
    of_scored = {name: F.sum(F.when(scored, value)) for name, value in {
        "scored": F.col("n"), "late": F.col("late"), "other": F.col("other"),
        "risk": F.col("risk") * F.col("n"),
        "error": F.col("late") * F.pow(F.col("risk") - 1, 2) + F.col("other") * F.pow("risk", F.lit(2)),
        "wins": F.col("late").cast("double") * (F.col("below") + F.col("other") / 2)}.items()}
    totals = ranked.groupBy("flight_year").agg(F.sum("n").alias("flights"), *[v.alias(k) for k, v in of_scored.items()])
    pairs = F.col("late").cast("double") * F.col("other")
    return totals.select(
        "flight_year", "flights", F.coalesce("scored", F.lit(0)).alias("scored_flights"),
        (F.col("late") / F.col("scored")).alias("late_share"), (F.col("risk") / F.col("scored")).alias("mean_risk"),
        (F.col("error") / F.col("scored")).alias("brier_score"),
        F.when(pairs > 0, F.col("wins") / pairs).alias("auc"))


#: Condition of a day, the weather element that shows it, and whether its value must be above 0.
CONDITIONS = (("snow", "SNOW", True), ("precip", "PRCP", True), ("fog", "WT01", False), ("thunder", "WT03", False))


def delay_by_daily_weather(flights: DataFrame, readings: DataFrame, matches: DataFrame) -> DataFrame:
    """Arrival delays per origin airport and weather condition of the day of departure.

    ``readings`` are quality readings, ``matches`` the station of each airport.  A flight
    counts once in every condition of its day; a day with readings but no condition is
    ``calm``, one without readings ``unknown``.
    """
    shown = [F.max(F.when((F.col("element") == element) & ((F.col("data_value") > 0) if above else F.lit(True)),
                          F.lit(name))) for name, element, above in CONDITIONS]
    days = (readings.join(matches.select("airport_id", "station_id").distinct(), "station_id")
            .groupBy("airport_id", F.col("obs_date").alias("flight_date"))
            .agg(F.array_compact(F.array(*shown)).alias("conditions")))
    conditions = (F.when(F.col("conditions").isNull(), F.array(F.lit("unknown")))
                  .when(F.size("conditions") == 0, F.array(F.lit("calm"))).otherwise(F.col("conditions")))
    sums = ["n", "delay_sum", "late_n"]
    flown = (valid_flights(flights).where(F.col("origin").isNotNull())
             .groupBy(F.col("origin").alias("airport_id"), "flight_date").agg(*agg.delay_sums(sums)))
    return (flown.join(days, ["airport_id", "flight_date"], "left")
            .select("airport_id", F.explode(conditions).alias("condition"), *sums)
            .groupBy("airport_id", "condition").agg(*agg.merge_sums(sums))
            .select("airport_id", "condition", F.col("n").alias("flights"),
                    mean_half_away(F.col("delay_sum"), F.col("n"), 2).alias("avg_arr_delay"),
                    mean_half_away(F.col("late_n"), F.col("n"), 4).alias("delay_rate_15")))

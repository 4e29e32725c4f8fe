"""Delay profiles as they were really known, for training rows without hindsight.

A yearly profile stamped 1 January also counts flights that were loaded later.  Here a
training row sees only flights that had been loaded by its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeat.functions.keys import route_key
from aerofeat.functions.rounding import mean_half_away
from aerofeat.operators import aggregates as agg
from aerofeat.operators.asof_sums import asof_sums
from aerofeat.plans.flights import valid_flights


def features_as_known(spine: DataFrame, flights: DataFrame) -> DataFrame:
    """Origin, carrier and route profile of each spine row's year from the flights loaded by then.

    A year still under way counts as far as it is loaded.  A profile without known flights
    has a count of 0 and null means.  Every spine row stays, repeats included.
    """
    valid = valid_flights(flights, also=["ingested_at"])
    keyed = {"origin": ("airport_id", F.col("origin")), "carrier": ("carrier_id", F.col("unique_carrier")),
             "route": ("route_id", route_key(F.col("origin"), F.col("dest")))}
    rows, features = spine, []
    for name, (key, of_flight) in keyed.items():
        known = valid.select(of_flight.alias(key), "flight_year", "ingested_at", "arr_delay")
        n, total, late = f"_{name}_n", f"_{name}_delay", f"_{name}_late"
        rows = asof_sums(rows, known, [key, "flight_year"], {
            n: F.lit(1), total: F.col("arr_delay"), late: (F.col("arr_delay") > agg.LATE_MINUTES).cast("long"),
        }, spine_ts="event_timestamp", event_ts="ingested_at")
        features += [F.col(n).cast("long").alias(f"{name}_flights"),
                     mean_half_away(F.col(total), F.col(n), 2).alias(f"{name}_avg_arr_delay"),
                     mean_half_away(F.col(late), F.col(n), 4).alias(f"{name}_delay_rate_15")]
    return rows.select("spine_id", "is_late", *features)

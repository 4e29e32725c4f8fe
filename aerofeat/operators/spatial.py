"""Nearest neighbour within a radius, without comparing all pairs.

Both sides are placed into cubes of side ``max_km`` in 3-D Earth
coordinates.  Each left point looks only at the 27 cubes around its own, so
the join is an equi-join on the cube, and only pairs that can be within the
radius are ever formed.  The exact great-circle distance then filters and
ranks the candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeat.functions.geo import haversine_km, neighbour_cells, unit_cell


def pairs_within(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 max_km: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """All (left, right) pairs at most ``max_km`` apart, with ``dist_km``.

    Rows with a null coordinate never pair.  A left key listed more than once
    pairs once per listing.
    """
    lpts = (left.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .select(F.col(left_key).alias("_lkey"), F.col(lat).alias("_llat"),
                    F.col(lon).alias("_llon"))
            .withColumn("_cell", F.explode(neighbour_cells(unit_cell(F.col("_llat"), F.col("_llon"), max_km))))
            .select("_lkey", "_llat", "_llon", F.col("_cell.cx").alias("cx"),
                    F.col("_cell.cy").alias("cy"), F.col("_cell.cz").alias("cz")))
    rpts = (right.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .select(F.col(right_key).alias("_rkey"), F.col(lat).alias("_rlat"),
                    F.col(lon).alias("_rlon"))
            .withColumn("_cell", unit_cell(F.col("_rlat"), F.col("_rlon"), max_km))
            .select("_rkey", "_rlat", "_rlon", F.col("_cell.cx").alias("cx"),
                    F.col("_cell.cy").alias("cy"), F.col("_cell.cz").alias("cz")))
    pairs = lpts.join(rpts, ["cx", "cy", "cz"], "inner")
    dist = haversine_km(F.col("_llat"), F.col("_llon"), F.col("_rlat"), F.col("_rlon"))
    return (pairs.select(F.col("_lkey").alias(left_key), F.col("_rkey").alias(right_key),
                         dist.alias("dist_km"))
            .where(F.col("dist_km") <= F.lit(float(max_km))))


def nearest_within(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   max_km: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """For each left key, the nearest right point if at most ``max_km`` away.

    Ties on distance go to the smaller right key.  Keeping only candidates
    within the radius before picking the nearest gives the same answer as
    picking the nearest over all pairs and then applying the radius.
    """
    pairs = pairs_within(left, right, left_key, right_key, max_km, lat, lon)
    best = pairs.groupBy(left_key).agg(F.min(F.struct("dist_km", right_key)).alias("_best"))
    return best.select(left_key, F.col("_best")[right_key].alias(right_key),
                       F.col("_best.dist_km").alias("dist_km"))

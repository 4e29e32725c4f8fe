"""Great-circle distance and spatial cells on the sphere."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km.

    ``2 R asin(sqrt(sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)))`` with
    the ``asin`` argument clamped to 1, because rounding can push it just above.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlambda = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlambda / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def unit_cell(lat: Column, lon: Column, cell_km: float) -> Column:
    """Cube of side ``cell_km`` holding the point in 3-D Earth coordinates (km).

    Two points whose great-circle distance is at most ``cell_km`` are at most
    ``cell_km`` apart in a straight line (a chord is never longer than its
    arc), so their cells differ by at most one step along each axis.  This
    holds at the poles and across the date line alike.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    x = F.cos(phi) * F.cos(lam) * F.lit(EARTH_RADIUS_KM)
    y = F.cos(phi) * F.sin(lam) * F.lit(EARTH_RADIUS_KM)
    z = F.sin(phi) * F.lit(EARTH_RADIUS_KM)
    size = F.lit(float(cell_km))
    return F.struct(F.floor(x / size).alias("cx"), F.floor(y / size).alias("cy"),
                    F.floor(z / size).alias("cz"))


def neighbour_cells(cell: Column) -> Column:
    """The 27 cells around and including ``cell``, as an array of cell structs."""
    offsets = list(itertools.product((-1, 0, 1), repeat=3))
    return F.array(*[
        F.struct((cell["cx"] + dx).alias("cx"), (cell["cy"] + dy).alias("cy"),
                 (cell["cz"] + dz).alias("cz"))
        for dx, dy, dz in offsets
    ])

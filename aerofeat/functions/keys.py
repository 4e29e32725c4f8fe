"""Entity keys: directed route keys and their inverse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_key(origin: Column, dest: Column) -> Column:
    """``ORIGIN-DEST``; null when either end is null (``concat`` keeps nulls)."""
    return F.concat(origin, F.lit("-"), dest)


def route_origin(route_id: Column) -> Column:
    """Text before the first '-'."""
    return F.get(F.split(route_id, "-"), 0)


def route_dest(route_id: Column) -> Column:
    """Text after the first '-' up to any next '-'; null without a '-'."""
    return F.get(F.split(route_id, "-"), 1)

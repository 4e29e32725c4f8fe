"""Latest row per key, computed as an aggregate rather than a window.

``max(struct(order..., payload...))`` is an ordinary aggregate, so Spark
combines it map-side before the shuffle.  A key holding a third of all rows
therefore costs one partial result per task instead of one task holding all
of its rows, which a ``row_number()`` window would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] | None = None, newest: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order`` tuple.

    All payload columns come from that one row, nulls included, so a null is
    never filled from another row.  Rows whose ordering ties exactly are
    resolved by the payload values, which keeps the result deterministic.
    """
    keys, order = list(keys), list(order)
    if payload is None:
        payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + list(payload)])
    pick = F.max if newest else F.min
    best = df.groupBy(*keys).agg(pick(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in order + list(payload)])

"""Idempotent upserts of micro-batches into a versioned result table.

Each micro-batch of a stateful aggregation in ``update`` mode carries the
complete, restated rows of the keys it touched.  ``upsert_batch`` merges them
into the newest committed version of the result table (new rows replace old
rows with equal keys) and commits the merge as a new version.  Replaying a
micro-batch after a failure restates the same rows, so the merge is
idempotent, and a batch whose commit never finished leaves the previous
version current.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from aerofeat.sources.tables import TableStore


def upsert_batch(store: TableStore, name: str, keys: Sequence[str]
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging restated rows into table ``name`` by ``keys``."""
    keys = list(keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The restated rows are used twice (keys to drop, rows to add); keep the
        # small batch so the stateful aggregation behind it runs once.
        restated = batch.persist()
        try:
            current = store.read_or_none(name)
            if current is None:
                merged = restated
            else:
                untouched = current.join(restated.select(*keys), keys, "left_anti")
                merged = untouched.unionByName(restated.select(*current.columns))
            store.replace(merged, name)
        finally:
            restated.unpersist()

    return apply

"""Serving snapshots that remember how far they were loaded.

A run gets only an end time.  It commits its snapshot as table
``<view>-until-<end>``, so the newest committed snapshot is also the record of
progress.  A run that stopped halfway has committed nothing and can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from aerofeat.plans import store as fs
from aerofeat.sources.tables import TableStore

_END = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class Run:
    """A snapshot after a run, with the bounds (after, until] of the rows that it loaded."""
    snapshot: DataFrame
    after: datetime | None
    until: datetime


def _table(view: fs.FeatureView, end: datetime) -> str:
    return f"{view.name}-until-{end.strftime(_END)}"


def last_end(store: TableStore, view: fs.FeatureView) -> datetime | None:
    """Up to when the view's snapshot is loaded; None before its first run."""
    prefix = f"{view.name}-until-"
    for name in reversed(store.names()):
        if name.startswith(prefix) and store.exists(name):
            return datetime.strptime(name.removeprefix(prefix), _END)
    return None


def catch_up(store: TableStore, source: DataFrame, view: fs.FeatureView, end: str,
             start: str | None = None) -> Run:
    """Load the rows stamped after the last run's end, up to and including ``end``.

    The first run loads every row from ``start`` on.  A run with the last end again
    changes nothing; one with an earlier end is an error, because the snapshot already
    holds later rows.
    """
    until, after = datetime.fromisoformat(end), last_end(store, view)
    if after == until:
        return Run(store.read(_table(view, until)), after, until)
    if after is None:
        snapshot = fs.materialize(source, view, start, end)
    elif until < after:
        raise ValueError(f"{view.name} is already loaded up to {after}, which is later than {until}")
    else:
        snapshot = fs.merge_into_snapshot(store.read(_table(view, after)), source, view, str(after), end)
    return Run(store.replace(snapshot, _table(view, until)), after, until)

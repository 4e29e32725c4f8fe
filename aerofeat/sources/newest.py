"""Fixed names that lead to the newest version of a table.

Versions are folders that never change.  Beside them stands a small file ``<name>.newest``
with the path of the current one.  It is replaced in one step, so a reader who knows only
the name always finds a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerofeat.session import join_path
from aerofeat.sources import files


def point_to(spark: SparkSession, folder: str, name: str, path: str) -> None:
    """Let ``name`` in ``folder`` lead to the table at ``path``."""
    files.replace_text(spark, join_path(folder, f"{name}.newest"), path)


def newest_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """Where the table ``name`` is now; None before its first version."""
    pointer = join_path(folder, f"{name}.newest")
    return files.read_text(spark, pointer) if files.exists(spark, pointer) else None


def read_newest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The newest version of the table ``name``."""
    path = newest_path(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"{folder} has no table {name!r}")
    return spark.read.parquet(path)

"""Reading raw inputs under declared schemas, and versioned table folders.

Raw inputs are Parquet tables ``<folder>/<name>.parquet`` (a file or a
folder of part files) or ``<folder>/<name>``.  They are read with their
declared column types; a column whose stored type differs is an error, never a
silent cast.

Derived tables are written as immutable versions under
``<root>/<table>/v=<sequence>``.  A version counts once Spark's job commit
has written its ``_SUCCESS`` marker, and readers always take the newest
committed version.  Replacing a table is therefore atomic for readers: a
reader never sees a half-written table, a failed or stopped write leaves the
previous version current, and a rerun simply commits an equal new version.
Nothing is ever overwritten in place, so a table can be replaced while another
job is reading it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerofeat.session import join_path, work_dir
from aerofeat.sources import files
from aerofeat.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it under another type."""


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of raw table ``name`` in ``data_dir``: ``name.parquet`` or ``name``."""
    candidate = join_path(data_dir, f"{name}.parquet")
    if files.exists(spark, candidate):
        return candidate
    bare = join_path(data_dir, name)
    if files.exists(spark, bare):
        return bare
    raise FileNotFoundError(f"input table {name!r} not found in {data_dir}")


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` naming the first missing or mistyped column."""
    have = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{what}: declared column {field.name!r} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is stored as "
                f"{have[field.name].simpleString()}, declared "
                f"{field.dataType.simpleString()}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  what: str) -> DataFrame:
    """Read Parquet at ``path`` and project the declared columns, type-checked."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what)
    return df.select(*[f.name for f in schema.fields])


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw input tables of ``data_dir`` under its declared schema."""
    return read_declared(spark, input_path(spark, data_dir, name), RAW_TABLES[name], name)


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether raw table ``name`` exists in ``data_dir``."""
    try:
        input_path(spark, data_dir, name)
        return True
    except FileNotFoundError:
        return False


class TableInputs:
    """The raw tables of one folder, as ``<name>.parquet`` or ``<name>``, under their declared types."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def paths(self) -> list[str]:
        """Where the tables that exist are."""
        return [input_path(self.spark, self.data_dir, name) for name in RAW_TABLES if has_input(self.spark, self.data_dir, name)]

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)


def _new_version_name() -> str:
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under ``root``, each write a new committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return join_path(self.root, name)

    def names(self) -> list[str]:
        """Names of all tables in order, also of those without a committed version."""
        return files.list_dirs(self.spark, self.root)

    def committed_versions(self, name: str) -> list[str]:
        base = self.table_dir(name)
        return [v for v in files.list_dirs(self.spark, base)
                if v.startswith("v=") and files.exists(self.spark, join_path(base, v, "_SUCCESS"))]

    def current_path(self, name: str) -> str | None:
        base = self.table_dir(name)
        for version in reversed(files.list_dirs(self.spark, base)):
            if version.startswith("v=") and files.exists(self.spark, join_path(base, version, "_SUCCESS")):
                return join_path(base, version)
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write(self, df: DataFrame, name: str) -> str:
        """Commit ``df`` as the newest version of ``name``; returns its path."""
        path = join_path(self.table_dir(name), _new_version_name())
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def read_or_none(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` as a whole and return the committed table.

        The committed files are read back with the schema just written, which
        skips schema discovery.
        """
        return self.spark.read.schema(df.schema).parquet(self.write(df, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    For a step whose result is needed more than once: later jobs read it instead of running
    it again, also after the loss of an executor.
    """
    path = join_path(work_dir(df.sparkSession), "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Offline feature sources: a Parquet path or a catalog table, with its timestamp field."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FileSource:
    """Features stored as Parquet at ``path``."""
    name: str
    path: str
    timestamp_field: str = "event_timestamp"


@dataclass(frozen=True)
class TableSource:
    """Features stored in the catalog table ``table``."""
    name: str
    table: str
    timestamp_field: str = "event_timestamp"


def read_feature_source(spark: SparkSession, source: FileSource | TableSource) -> DataFrame:
    """Read a feature source; it must carry its timestamp field."""
    if isinstance(source, FileSource):
        df = spark.read.parquet(source.path)
    else:
        df = spark.table(source.table)
    if source.timestamp_field not in df.columns:
        raise ValueError(f"feature source {source.name!r} has no timestamp field "
                         f"{source.timestamp_field!r}")
    return df

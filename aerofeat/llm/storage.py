"""Written tables between the steps of an operator.

A step whose result is read more than once is written to the work folder that
all executors share.  That cuts the lineage: a lost executor never causes the
steps before it to run again.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from aerofeat.session import join_path, work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder in the shared work folder; nothing is created."""
    return join_path(work_dir(spark), "llm", f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mounted_path(uri: str) -> str:
    """The path by which every machine's file system reaches ``uri``.

    Memory-mapped files need a mounted folder (a network file system on a
    cluster); an address that only Spark can open is an error.
    """
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{uri} is not on a mounted file system, which memory-mapped files need")
    return os.path.abspath(unquote(parts.path) if parts.scheme else uri)

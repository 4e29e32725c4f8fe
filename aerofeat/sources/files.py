"""Small file-system queries through the Hadoop FileSystem of the session.

They work the same on a local disk, HDFS or object storage, because they go
through the file system Spark itself uses for the path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in place of an earlier one; readers see either of them whole."""
    fs, _ = _fs_and_path(spark, path)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    target, draft = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    overwrite = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(draft, target, overwrite)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short digest of the paths and the status of each input path.

    It covers the modification time of the path and the number and total size of
    all files below it, however deeply they are nested.  Derived outputs are named
    after it, so new or removed files of an input start a fresh build.
    """
    import hashlib

    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        if not fs.exists(hpath):
            digest.update(f"{path}:missing".encode())
            continue
        status = fs.getFileStatus(hpath)
        below = fs.getContentSummary(hpath)
        digest.update(f"{path}:{status.getModificationTime()}:{below.getFileCount()}:{below.getLength()}".encode())
    return digest.hexdigest()[:12]

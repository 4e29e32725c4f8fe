"""Session helpers: a local session for development and the shared work folder.

Jobs that write tables (feature tables, snapshots, stream checkpoints) write
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors, so written tables survive the loss of any
executor and cut long lineages.  Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_WORK_SUBDIR = "aerofeat"
#: A folder for tables that later applications go on with.
HOME_SETTING = "spark.aerofeat.home"
#: Grows when a change of code makes earlier tables unusable.
LAYOUT_VERSION = 2


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "aerofeat", conf: dict[str, str] | None = None) -> SparkSession:
    """A local[cores] session with adaptive execution and a UTC clock.

    ``conf`` adds or overrides settings, e.g. ``spark.sql.warehouse.dir``.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession) -> str:
    """Root folder for tables and stream state written by the jobs.

    ``spark.aerofeat.home`` names a folder that outlives the application: the next one
    finds its tables, replaces them and continues where it stopped.  Without that setting
    it is ``<checkpoint dir>/aerofeat``, which is new for each application.  When no checkpoint folder is set and
    the session is local, a private temporary folder is created and set as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not be visible to other executors.
    """
    home = spark.conf.get(HOME_SETTING, None)
    if home:
        return join_path(home, f"{_WORK_SUBDIR}-{LAYOUT_VERSION}")
    root = _configured_checkpoint_dir(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors (for example on HDFS or object storage)")
        local = tempfile.mkdtemp(prefix="aerofeat-")
        spark.sparkContext.setCheckpointDir(local)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") + "/" + _WORK_SUBDIR


def join_path(*parts: str) -> str:
    """Join path pieces with '/', keeping any URI scheme of the first."""
    head, *rest = parts
    out = head.rstrip("/")
    for piece in rest:
        out = out + "/" + piece.strip("/")
    return out


__all__ = ["local_session", "work_dir", "join_path"]

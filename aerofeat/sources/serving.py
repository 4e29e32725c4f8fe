"""Publishing serving snapshots to the store chosen by configuration.

The target is chosen only by configuration, never by the calling code:

- ``parquet`` (default): a versioned Parquet table folder under a root path.
- ``catalog``: a new Parquet version under a root path, published in the session
  catalog as a view of that version.  Replacing the view changes columns and data
  in one step, so readers never see a gap, and it never deletes data.
- ``jdbc``: a table in an external database, replaced as a whole.

Session settings (all optional) pick and shape the target:
``spark.aerofeat.serving.target``, ``spark.aerofeat.serving.prefix``,
``spark.aerofeat.serving.path``, ``spark.aerofeat.serving.database``,
``spark.aerofeat.serving.jdbc.url`` and ``spark.aerofeat.serving.jdbc.driver``.
The published table is named ``<prefix>_<view name>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerofeat.sources.tables import TableStore

_CONF = "spark.aerofeat.serving."
DEFAULT_PREFIX = "flight_delay"


@dataclass(frozen=True)
class ServingTarget:
    kind: str = "parquet"
    root: str | None = None
    prefix: str = DEFAULT_PREFIX
    database: str | None = None
    jdbc_url: str | None = None
    jdbc_driver: str | None = None

    @classmethod
    def from_conf(cls, spark: SparkSession, default_root: str) -> ServingTarget:
        get = spark.conf.get
        return cls(kind=get(_CONF + "target", "parquet"),
                   root=get(_CONF + "path", default_root),
                   prefix=get(_CONF + "prefix", DEFAULT_PREFIX),
                   database=get(_CONF + "database", None),
                   jdbc_url=get(_CONF + "jdbc.url", None),
                   jdbc_driver=get(_CONF + "jdbc.driver", None))

    def table_name(self, view_name: str) -> str:
        return f"{self.prefix}_{view_name}"


def publish(snapshot: DataFrame, view_name: str, target: ServingTarget) -> DataFrame:
    """Replace the published table of ``view_name`` and return it as read back."""
    spark = snapshot.sparkSession
    name = target.table_name(view_name)
    if target.kind == "parquet":
        return TableStore(spark, target.root).replace(snapshot, name)
    if target.kind == "catalog":
        path = TableStore(spark, target.root).write(snapshot, name)
        qualified = f"`{target.database}`.`{name}`" if target.database else f"`{name}`"
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM parquet.`{path}`")
        return spark.table(qualified)
    if target.kind == "jdbc":
        if not target.jdbc_url:
            raise ValueError("jdbc serving target needs spark.aerofeat.serving.jdbc.url")
        props = {"driver": target.jdbc_driver} if target.jdbc_driver else {}
        snapshot.write.jdbc(target.jdbc_url, name, mode="overwrite", properties=props)
        return (spark.read.option("preferTimestampNTZ", "true")
                .jdbc(target.jdbc_url, name, properties=props)
                .select(*[c for c in snapshot.columns]))
    raise ValueError(f"unknown serving target {target.kind!r}")

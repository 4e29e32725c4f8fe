"""Streaming versions of the feature build and of bulk scoring.

Sources are landing folders of Parquet files that arrive over time (one
micro-batch per ``files_per_batch`` files, in arrival order).  Every job keeps
its progress in a checkpoint folder, so a stop and restart resumes where it
left off, without losing or repeating input.

Feature tables are kept up to date with Spark's stateful aggregation: the
state store holds the additive sums per key (a few counters per airport,
carrier or station and year, bounded by the directories and the year span),
no watermark drops late rows, and each micro-batch restates exactly the keys
it touched.  The restated rows are upserted into a versioned result table.

Scoring joins each micro-batch of requests with the committed serving
snapshots and appends the scored rows through the Parquet file sink, whose
commit log makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerofeat.plans import flights as fl
from aerofeat.plans import scoring as sc
from aerofeat.plans import store as fs
from aerofeat.plans import weather as wx
from aerofeat.session import join_path
from aerofeat.sources.schemas import FLIGHT_RECORDS, SCORE_REQUESTS, WEATHER_READINGS
from aerofeat.sources.tables import TableStore
from aerofeat.streaming.upsert import upsert_batch

#: Beyond the age of any file.
ANY_AGE = "36500d"
SCORED_COLUMNS = ["request_id", "airport_id", "carrier_id", "route_id", "flight_year",
                  "blended_delay_risk", "carrier_name"]


def read_landing(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    """A file stream over a landing folder: all waiting files, or ``files_per_batch`` at a time.

    A file counts however old it is.  Spark would skip files dated a week before the
    newest one, which late deliveries often are.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", "true").parquet(source_dir)


def _start(stream: DataFrame, store: TableStore, name: str, keys: list[str], checkpoint: str,
           until_done: bool) -> StreamingQuery:
    """Start the upserting stream; the result table exists (empty) before any batch."""
    if not store.exists(name):
        store.replace(stream.sparkSession.createDataFrame([], stream.schema), name)
    writer = (stream.writeStream.outputMode("update").foreachBatch(upsert_batch(store, name, keys))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 minute")
    return writer.start()


def origin_stats_stream(spark: SparkSession, source_dir: str, out_root: str,
                        files_per_batch: int | None = None, until_done: bool = True) -> StreamingQuery:
    """Keep ``airport_origin_stats`` under ``out_root`` up to date from arriving flights."""
    flights = read_landing(spark, source_dir, FLIGHT_RECORDS, files_per_batch)
    sums = fl.origin_sums(fl.valid_flights(flights))
    restated = fl.finish_origin(sums)
    store = TableStore(spark, join_path(out_root, "tables"))
    return _start(restated, store, "airport_origin_stats", ["airport_id", "flight_year"],
                  join_path(out_root, "checkpoints", "airport_origin_stats"), until_done)


def carrier_stats_stream(spark: SparkSession, source_dir: str, out_root: str,
                         files_per_batch: int | None = None, until_done: bool = True) -> StreamingQuery:
    """Keep ``carrier_stats`` under ``out_root`` up to date from arriving flights."""
    flights = read_landing(spark, source_dir, FLIGHT_RECORDS, files_per_batch)
    restated = fl.finish_carrier(fl.carrier_sums(fl.valid_flights(flights)))
    store = TableStore(spark, join_path(out_root, "tables"))
    return _start(restated, store, "carrier_stats", ["carrier_id", "flight_year"],
                  join_path(out_root, "checkpoints", "carrier_stats"), until_done)


def station_climate_stream(spark: SparkSession, source_dir: str, out_root: str,
                           files_per_batch: int | None = None, until_done: bool = True) -> StreamingQuery:
    """Keep ``station_year_climate`` under ``out_root`` up to date from arriving readings."""
    readings = read_landing(spark, source_dir, WEATHER_READINGS, files_per_batch)
    restated = wx.finish_climate(wx.climate_sums(wx.quality_readings(readings)))
    store = TableStore(spark, join_path(out_root, "tables"))
    return _start(restated, store, "station_year_climate", ["station_id", "flight_year"],
                  join_path(out_root, "checkpoints", "station_year_climate"), until_done)


def score_requests_stream(spark: SparkSession, source_dir: str, snapshots: dict[str, DataFrame],
                          carriers: DataFrame, out_root: str, files_per_batch: int | None = None,
                          until_done: bool = True) -> StreamingQuery:
    """Score arriving requests against fixed serving snapshots, exactly once each.

    The snapshots should be committed tables (small, with known sizes), so
    each micro-batch joins them by broadcast.
    """
    requests = read_landing(spark, source_dir, SCORE_REQUESTS, files_per_batch)
    scored = sc.score(fs.lookup(fs.entity_rows(requests), snapshots), carriers)
    writer = (scored.select(*SCORED_COLUMNS).writeStream.format("parquet")
              .option("path", join_path(out_root, "scored"))
              .option("checkpointLocation", join_path(out_root, "checkpoints", "scored")))
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="1 minute")
    return writer.start()


def result_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The newest committed version of a streamed result table."""
    return TableStore(spark, join_path(out_root, "tables")).read(name)


def scored_output(spark: SparkSession, out_root: str) -> DataFrame:
    """Scored requests written so far; the sink's log lists only committed files."""
    return spark.read.parquet(join_path(out_root, "scored"))


"""Streaming jobs: after consuming all files they equal the batch results, and a
stop and restart neither loses nor repeats input."""

from __future__ import annotations

import os
import time
from pathlib import Path

from pyspark.sql import functions as F

from aerofeat.plans import flights as fl
from aerofeat.plans import scoring as sc
from aerofeat.plans import store as fs
from aerofeat.plans import weather as wx
from aerofeat.plans.store_jobs import service_snapshots
from aerofeat.plans.warehouse import Warehouse
from aerofeat.streaming import jobs as stream
from tests.conftest import data_dir


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(df, folder, parts):
    """Write ``df`` split into ``parts`` files under ``folder``, one write per part."""
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.parquet(f"{folder}/part={i}")


def test_origin_and_carrier_streams_survive_restart_with_late_rows(spark, scratch):
    flights = Warehouse(spark, data_dir("sf0.001")).input("flight_records")
    # the second arrival holds late rows for early years, and a repeated file
    early = F.col("ingested_at") < F.lit("1998-01-01").cast("timestamp_ntz")
    landing, out = scratch + "/landing", scratch + "/out"
    land(flights, landing, [early])
    stream.origin_stats_stream(spark, landing, out).awaitTermination()
    stream.carrier_stats_stream(spark, landing, out).awaitTermination()
    partial = stream.result_table(spark, out, "airport_origin_stats")
    same(partial, fl.airport_origin_stats(flights.where(early)))

    land(flights, landing + "/later", [~early, F.col("flight_num") % 2 == 0])
    for _ in range(2):  # the second run finds nothing new and changes nothing
        stream.origin_stats_stream(spark, landing, out).awaitTermination()
        stream.carrier_stats_stream(spark, landing, out).awaitTermination()
    everything = flights.unionByName(flights.where(F.col("flight_num") % 2 == 0))
    same(stream.result_table(spark, out, "airport_origin_stats"), fl.airport_origin_stats(everything))
    same(stream.result_table(spark, out, "carrier_stats"), fl.carrier_stats(everything))


def test_station_climate_stream_equals_batch(spark, scratch):
    readings = Warehouse(spark, data_dir("sf0.001")).input("weather_readings")
    landing, out = scratch + "/landing", scratch + "/out"
    land(readings, landing, [F.col("obs_date") >= F.lit("2000-01-01").cast("date"),
                             F.col("obs_date") < F.lit("2000-01-01").cast("date")])
    stream.station_climate_stream(spark, landing, out, files_per_batch=1).awaitTermination()
    same(stream.result_table(spark, out, "station_year_climate"),
         wx.station_year_climate(wx.quality_readings(readings)))


def test_scoring_stream_is_exactly_once_across_restart(spark, scratch):
    d = data_dir("sf0.001")
    wh = Warehouse(spark, d)
    requests = wh.input("score_requests")
    snaps, carriers = service_snapshots(wh), wh.table("carrier_names")
    landing, out = scratch + "/landing", scratch + "/out"
    first = F.col("request_id") % 3 == 0
    land(requests, landing, [first])
    stream.score_requests_stream(spark, landing, snaps, carriers, out).awaitTermination()
    land(requests, landing + "/more", [~first])
    stream.score_requests_stream(spark, landing, snaps, carriers, out).awaitTermination()
    stream.score_requests_stream(spark, landing, snaps, carriers, out).awaitTermination()
    got = stream.scored_output(spark, out)
    assert got.count() == requests.count() == got.select("request_id").distinct().count()
    batch = sc.score(fs.lookup(fs.entity_rows(requests), snaps), carriers).select(*stream.SCORED_COLUMNS)
    same(got, batch)


def test_stream_reads_a_file_dated_long_before_the_newest(spark, scratch):
    flights = Warehouse(spark, data_dir("sf0.001")).input("flight_records")
    landing, out = scratch + "/landing", scratch + "/out"
    land(flights, landing, [F.col("flight_num") % 2 == 0])
    stream.carrier_stats_stream(spark, landing, out).awaitTermination()
    land(flights, landing + "/late", [F.col("flight_num") % 2 == 1])
    year_ago = time.time() - 365 * 86400
    for path in Path(landing, "late").rglob("*.parquet"):
        os.utime(path, (year_ago, year_ago))
    stream.carrier_stats_stream(spark, landing, out).awaitTermination()
    same(stream.result_table(spark, out, "carrier_stats"), fl.carrier_stats(flights))

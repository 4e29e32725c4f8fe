"""Reading the public files under their own column names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerofeat.plans import flights as fl
from aerofeat.plans import weather as wx
from aerofeat.sources.public_files import PublicFiles
from aerofeat.sources.schemas import RAW_TABLES
from aerofeat.sources.tables import SchemaMismatch
from tests.test_plans import plan_text


@pytest.fixture()
def folder(spark, scratch):
    day = dt.date(2001, 2, 3)
    spark.createDataFrame(
        [(day, "AA", "ORD", "LAX", 16, 500, 90), (day, None, "ord", None, None, None, None)],
        "Year_Month_DayofMonth date, UniqueCarrier string, Origin string, Dest string, ArrDelay int, Distance long, "
        "CRSElapsedTime long").write.parquet(scratch + "/flights.parquet")
    spark.createDataFrame(
        [("US1", day, "TMAX", 100, None), ("US1", day, "TMAX", 300, ""), ("US1", day, "TMAX", 900, "X")],
        "ID string, `YEAR/MONTH/DAY` date, ELEMENT string, `DATA VALUE` long, `Q-FLAG` string"
    ).write.parquet(scratch + "/weather.parquet")
    return scratch


def test_published_columns_get_their_declared_names(spark, folder):
    inputs = PublicFiles(spark, folder)
    flights = inputs.read("flight_records")
    assert flights.schema == RAW_TABLES["flight_records"]
    profile = fl.airport_origin_stats(flights).collect()
    assert [(r.airport_id, r.origin_flights, r.origin_avg_distance) for r in profile] == [("ORD", 1, 500.0)]
    climate = wx.station_year_climate(wx.quality_readings(inputs.read("weather_readings"))).collect()
    assert [(r.station_id, r.wx_avg_tmax_c) for r in climate] == [("US1", 20.0)]
    assert len(inputs.paths()) == 2
    with pytest.raises(FileNotFoundError):
        inputs.read("score_requests")


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = plan_text(fl.carrier_stats(PublicFiles(spark, folder).read("flight_records")))
    assert "GreaterThanOrEqual(Year_Month_DayofMonth,1988-01-01)" in plan
    assert "Distance" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_other_types_and_missing_columns_are_errors(spark, folder):
    flights = spark.read.parquet(folder + "/flights.parquet")
    flights.withColumn("Origin", F.lit(5)).write.parquet(folder + "/typed/flights.parquet")
    with pytest.raises(SchemaMismatch, match="Origin"):
        PublicFiles(spark, folder + "/typed").read("flight_records")
    flights.drop("ArrDelay").write.parquet(folder + "/short/flights.parquet")
    with pytest.raises(SchemaMismatch, match="arr_delay"):
        PublicFiles(spark, folder + "/short").read("flight_records")

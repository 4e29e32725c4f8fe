"""Feature-build rules on small built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerofeat.plans import flights as fl
from aerofeat.plans import weather as wx
from aerofeat.sources.schemas import FLIGHT_RECORDS, WEATHER_READINGS, WEATHER_STATIONS
from aerofeat.sources.tables import SchemaMismatch, read_declared

D = dt.date


def flights(spark, rows):
    """Rows of (date, carrier, origin, dest, arr_delay, distance, elapsed)."""
    full = [(d, c, 1, "N1", o, de, 900, 900, 0, a, e, e, dist, 0, None, 0, dt.datetime(2010, 1, 1))
            for d, c, o, de, a, dist, e in rows]
    return spark.createDataFrame(full, FLIGHT_RECORDS)


def test_carrier_rates_late_and_ontime(spark):
    rows = [(D(2000, 5, 1), "AA", "ORD", "LAX", d, 100, 60) for d in (-5, 0, 15, 16, None)]
    got = fl.carrier_stats(flights(spark, rows)).first()
    assert (got.carrier_flights, got.carrier_avg_arr_delay, got.carrier_delay_rate_15,
            got.carrier_ontime_pct) == (4, 6.5, 0.25, 0.5)
    assert got.event_timestamp == dt.datetime(2001, 1, 1)


def test_year_bounds_and_null_keys(spark):
    rows = [(D(1987, 12, 31), "AA", "ORD", "LAX", 1, 1, 1), (D(1988, 1, 1), None, "ORD", "LAX", 1, 1, 1),
            (D(2007, 12, 31), "AA", "ORD", "LAX", 1, 1, 1), (D(2008, 1, 1), "AA", "ORD", "LAX", 1, 1, 1),
            (None, "AA", "ORD", "LAX", 1, 1, 1)]
    f = flights(spark, rows)
    assert sorted(r.flight_date for r in fl.valid_flights(f).collect()) == [D(1988, 1, 1), D(2007, 12, 31)]
    assert fl.airport_origin_stats(f).agg(F.sum("origin_flights")).first()[0] == 2
    assert fl.carrier_stats(f).agg(F.sum("carrier_flights")).first()[0] == 1


def test_route_threshold_is_directed(spark):
    rows = ([(D(1990, 1, 1), "AA", "AAA", "BBB", 20, 500, 60)] * 50
            + [(D(1990, 1, 1), "AA", "BBB", "AAA", 20, 500, 60)] * 49)
    got = fl.route_stats(flights(spark, rows)).collect()
    assert [(r.route_id, r.route_flights, r.route_delay_rate_15) for r in got] == [("AAA-BBB", 50, 1.0)]
    assert got[0].event_timestamp == dt.datetime(1988, 1, 1)


def test_single_scan_profiles_equal_separate_aggregations(spark):
    rows = [(D(1990 + i % 5, 1 + i % 12, 1), ["AA", "DL", None][i % 3], ["ORD", "ord", None, "ATL "][i % 4],
             ["LAX", None, "ORD"][i % 3], (i * 7) % 60 - 20 if i % 9 else None, 100 + i if i % 5 else None,
             60 + i % 7 if i % 4 else None) for i in range(2000)]
    f = flights(spark, rows)
    single = fl.delay_profiles(f)
    for name, expected in [("airport_origin_stats", fl.airport_origin_stats(f)),
                           ("carrier_stats", fl.carrier_stats(f)), ("route_stats", fl.route_stats(f))]:
        assert single[name].exceptAll(expected).count() == 0
        assert expected.exceptAll(single[name]).count() == 0


def test_flight_sums_do_not_grow_with_combinations_of_codes(spark):
    codes = ["AAA", "BBB", "CCC", "DDD", None]
    rows = [(D(year, 1, 1), carrier, origin, dest, delay, 100, 60) for year in (1990, 1991, 1992, 1993) for carrier in codes
            for origin in codes for dest in codes for delay in (5, None)]
    sums = fl.flight_sums(flights(spark, rows))
    # For each of two: 5 origins and 5 carriers with their years, and 25 routes; no year without a delay.
    assert sums.count() == (5 * 4 + 5 * 4 + 25) + (5 + 5 + 25)
    twice = fl.merged_flight_sums(sums.union(sums))
    assert twice.count() == sums.count()
    assert {r.carrier_flights for r in fl.profiles_from_sums(twice)["carrier_stats"].collect()} == {50}


def test_locations_semi_join_keeps_directory_repeats(spark):
    directory = spark.createDataFrame(
        [(1, "One", "C1", "US", "ORD", "KORD", 41.9, -87.9, 600, -6.0, "A", "airport"),
         (2, "One bis", "C1", "US", "ORD", "KORX", 42.0, -87.0, 600, -6.0, "A", "airport"),
         (3, "Dest only", "C2", "US", "LAX", "KLAX", 33.9, -118.4, 100, -8.0, "A", "airport"),
         (4, "No code", "C3", "US", "\\N", "KXXX", 1.0, 1.0, 1, 0.0, "A", "airport"),
         (5, "Short", "C4", "US", "OR", "KOR", 1.0, 1.0, 1, 0.0, "A", "airport")],
        "airport_ref long, name string, city string, country string, iata string, icao string, "
        "latitude double, longitude double, altitude_ft long, utc_offset double, dst string, kind string")
    f = flights(spark, [(D(1980, 1, 1), "AA", "ORD", "LAX", None, 1, 1), (D(1990, 1, 1), "AA", "OR", "LAX", 1, 1, 1)])
    got = sorted((r.airport_id, r.name) for r in fl.airport_locations(directory, f).collect())
    assert got == [("ORD", "One"), ("ORD", "One bis")]


def test_carrier_display_names_fall_back_to_code(spark):
    carriers = spark.createDataFrame([("AA", "American"), ("XQ (1)", "Bracketed")],
                                     "carrier_id string, carrier_name string")
    f = flights(spark, [(D(1990, 1, 1), c, "ORD", "LAX", 1, 1, 1) for c in ("AA", "ZZ", "XQ (1)", "XQ", None)])
    got = sorted(map(tuple, fl.carrier_display_names(f, carriers).collect()))
    assert got == [("AA", "American", True), ("XQ", "XQ", False), ("XQ (1)", "Bracketed", True),
                   ("ZZ", "ZZ", False)]


def stations(spark, rows):
    return spark.createDataFrame([(s, lat, lon, 1.0, "XX", "N") for s, lat, lon in rows], WEATHER_STATIONS)


def readings(spark, rows):
    return spark.createDataFrame([(s, d, e, v, None, q, None, None) for s, d, e, v, q in rows],
                                 WEATHER_READINGS)


def test_clean_stations_longitude_repair(spark):
    st = stations(spark, [("US1", 30.0, 118.4), ("US2", 30.0, 100.0), ("US3", 30.0, -87.9),
                          ("US4", 30.0, None), ("US5", None, 1.0), ("US6", 30.0, -100.0)])
    got = sorted(map(tuple, wx.clean_stations(st).collect()))
    assert got == [("US1", 30.0, -118.4), ("US2", 30.0, 100.0), ("US3", 30.0, -87.9), ("US6", 30.0, -100.0)]


def test_reporting_and_nearest_match_edges(spark):
    st = stations(spark, [("US0000000A1", 40.22, -100.0), ("US0000000B1", 41.23, -90.0),
                          ("US0000000C2", 50.0, -80.0), ("US0000000C1", 50.0, -80.0),
                          ("CA0000000D1", 60.0, -70.0), ("US0000000E1", 45.0, -75.0)])
    rd = readings(spark, [(s, D(1970, 1, 1), "TMAX", 1, "X") for s in
                          ("US0000000A1", "US0000000B1", "US0000000C1", "US0000000C2", "CA0000000D1")]
                  + [("US0000000E1", D(1990, 1, 1), "TMIN", 1, None)])
    reporting = wx.reporting_stations(st, rd)
    assert sorted(r.station_id for r in reporting.collect()) == [
        "US0000000A1", "US0000000B1", "US0000000C1", "US0000000C2"]
    airports = spark.createDataFrame([("AAA", 40.0, -100.0), ("BBB", 41.0, -90.0), ("CCC", 50.0, -80.0),
                                      ("DDD", 60.0, -70.0), ("EEE", 45.0, -75.0)],
                                     "airport_id string, lat double, lon double")
    got = {r.airport_id: (r.station_id, round(r.dist_km, 2))
           for r in wx.nearest_station_match(airports, reporting).collect()}
    assert got == {"AAA": ("US0000000A1", 24.46), "CCC": ("US0000000C1", 0.0)}


def test_quality_filter_and_climate_measures(spark):
    rows = [("S", D(1999, 3, 1), "TMAX", 100, None), ("S", D(1999, 3, 2), "TMAX", 205, ""),
            ("S", D(1999, 3, 3), "PRCP", 0, None), ("S", D(1999, 3, 4), "PRCP", 25, None),
            ("S", D(1999, 3, 5), "SNOW", 30, None), ("S", D(1999, 3, 6), "WT01", 0, None),
            ("S", D(1999, 3, 7), "TMAX", 999, "X"), ("S", D(1999, 3, 8), "TMAX", 999, " "),
            ("S", D(1999, 3, 9), "SNWD", 5, None), ("S", D(2008, 1, 1), "TMAX", 999, None)]
    q = wx.quality_readings(readings(spark, rows))
    assert q.count() == 6
    got = wx.station_year_climate(q).first().asDict()
    assert got == {"station_id": "S", "flight_year": 1999, "wx_avg_tmax_c": 15.25, "wx_avg_tmin_c": None,
                   "wx_total_precip_mm": 2.5, "wx_precip_days": 1, "wx_total_snow_mm": 30.0,
                   "wx_snow_days": 1, "wx_avg_wind_ms": None, "wx_fog_days": 1, "wx_thunder_days": 0}


def test_declared_schema_rejects_mistyped_column(spark, scratch):
    path = scratch + "/flights"
    bad = flights(spark, [(D(1990, 1, 1), "AA", "ORD", "LAX", 1, 1, 1)]).withColumn(
        "arr_delay", F.col("arr_delay").cast("int"))
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch, match="arr_delay"):
        read_declared(spark, path, FLIGHT_RECORDS, "flight_records")
    missing = scratch + "/missing"
    bad.drop("origin").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="origin"):
        read_declared(spark, missing, FLIGHT_RECORDS, "flight_records")


def test_airport_csv_round_trip_keeps_quotes_commas_and_markers(spark, scratch):
    from aerofeat.sources.airports_csv import CSV_COLUMNS, read_airports_csv, write_airports_csv

    directory = spark.createDataFrame(
        [(1, 'Selbel Regional Airport, Terminal "Sel"', "Nalka", "United States", "FWS", "KFWS",
          46.49, -110.78, 5666, -7.0, "A", "airport"),
         (2, "Zürich \\N-free name", "Zürich", "Switzerland", "\\N", "LSZH", 47.46, 8.55, None, 1.0,
          "E", "airport"),
         (3, "two\nlines\r\nand \\ a backslash\\", "", "", "ABC", None, 0.1 + 0.2, -1e-7, None, None, "", "airport"),
         (4, "  outer spaces ", None, None, "ABD", "", 1 / 3, 5e-324, 0, 0.0, None, '"')],
        "airport_ref long, name string, city string, country string, iata string, icao string, "
        "latitude double, longitude double, altitude_ft long, utc_offset double, dst string, kind string")
    write_airports_csv(directory, scratch + "/airports")
    back = read_airports_csv(spark, scratch + "/airports")
    assert back.schema == directory.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, directory.collect()))
    write_airports_csv(directory, scratch + "/short", CSV_COLUMNS[:8])
    short = read_airports_csv(spark, scratch + "/short").orderBy("airport_ref").collect()
    assert [tuple(r)[:8] for r in short] == [tuple(r)[:8] for r in directory.orderBy("airport_ref").collect()]
    assert all(r.kind is None and r.altitude_ft is None for r in short)


def test_feature_source_from_path_and_catalog(spark, scratch):
    from aerofeat.sources.feature_sources import FileSource, TableSource, read_feature_source

    df = spark.createDataFrame([("A", dt.datetime(1990, 1, 1), 1)], "k string, event_timestamp timestamp_ntz, v long")
    df.write.parquet(scratch + "/src")
    assert read_feature_source(spark, FileSource("s", scratch + "/src")).count() == 1
    df.createOrReplaceTempView("feature_source_view")
    assert read_feature_source(spark, TableSource("s", "feature_source_view")).count() == 1
    with pytest.raises(ValueError, match="created"):
        read_feature_source(spark, FileSource("s", scratch + "/src", "created"))


def test_single_scan_weather_sums_equal_direct_results(spark):
    from aerofeat.plans.warehouse import Warehouse
    from tests.conftest import data_dir

    wh = Warehouse(spark, data_dir("odd"))
    st, rd = wh.input("weather_stations"), wh.input("weather_readings")
    sums = wx.station_year_sums(rd)
    for a, b in [(wx.reporting_from_sums(st, sums), wx.reporting_stations(st, rd)),
                 (wx.climate_from_sums(sums), wx.station_year_climate(wx.quality_readings(rd)))]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

"""Declared schemas of the raw input tables and of the derived feature tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS, DT = (T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType(),
                   T.DateType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A struct type of nullable fields."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw inputs, as the jobs receive them.
FLIGHT_RECORDS = struct(
    ("flight_date", DT), ("unique_carrier", S), ("flight_num", L), ("tail_num", S),
    ("origin", S), ("dest", S), ("crs_dep_time", L), ("dep_time", L),
    ("dep_delay", L), ("arr_delay", L), ("crs_elapsed_time", L),
    ("actual_elapsed_time", L), ("distance", L), ("cancelled", L),
    ("cancellation_code", S), ("diverted", L), ("ingested_at", TS))

WEATHER_READINGS = struct(
    ("station_id", S), ("obs_date", DT), ("element", S), ("data_value", L),
    ("m_flag", S), ("q_flag", S), ("s_flag", S), ("obs_time", S))

WEATHER_STATIONS = struct(
    ("station_id", S), ("latitude", D), ("longitude", D), ("elevation", D),
    ("state", S), ("name", S))

AIRPORT_DIRECTORY = struct(
    ("airport_ref", L), ("name", S), ("city", S), ("country", S), ("iata", S),
    ("icao", S), ("latitude", D), ("longitude", D), ("altitude_ft", L),
    ("utc_offset", D), ("dst", S), ("kind", S))

CARRIER_DIRECTORY = struct(("carrier_id", S), ("carrier_name", S))

SCORE_REQUESTS = struct(
    ("request_id", L), ("origin", S), ("dest", S), ("carrier", S),
    ("flight_year", L), ("mode", S), ("requested_at", TS))

SCORE_PINS = struct(
    ("pin_id", L), ("session_id", L), ("seq", L), ("airport_id", S),
    ("carrier_id", S), ("route_id", S), ("flight_year", L),
    ("blended_delay_risk", D), ("pinned_at", TS))

LATENCY_SAMPLES = struct(
    ("sample_id", L), ("run_id", L), ("mode", S), ("region", S),
    ("started_at", TS), ("latency_ms", D))

TRAINING_SPINE = struct(
    ("spine_id", L), ("airport_id", S), ("carrier_id", S), ("route_id", S),
    ("flight_year", L), ("event_timestamp", TS), ("is_late", L))

ORIGIN_FEATURE_LOG = struct(
    ("log_id", L), ("airport_id", S), ("event_timestamp", TS), ("created_at", TS),
    ("origin_flights", L), ("origin_avg_arr_delay", D), ("origin_delay_rate_15", D),
    ("origin_avg_distance", D), ("origin_avg_elapsed_min", D))

RAW_TABLES: dict[str, T.StructType] = {
    "flight_records": FLIGHT_RECORDS,
    "weather_readings": WEATHER_READINGS,
    "weather_stations": WEATHER_STATIONS,
    "airport_directory": AIRPORT_DIRECTORY,
    "carrier_directory": CARRIER_DIRECTORY,
    "score_requests": SCORE_REQUESTS,
    "score_pins": SCORE_PINS,
    "latency_samples": LATENCY_SAMPLES,
    "training_spine": TRAINING_SPINE,
    "origin_feature_log": ORIGIN_FEATURE_LOG,
}

"""Every query with reference SQL equals that SQL run in DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from aerofeat.plans import build_jobs, fleet_jobs, scoring_jobs, store_jobs
from tests.conftest import data_dir
from tests.helpers import SQL_DIR, assert_same_rows, reference_rows

JOB_MODULES = (build_jobs, fleet_jobs, scoring_jobs, store_jobs)
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, query):
    d = data_dir("sf0.01")
    result = job(query)(spark, d)
    cols, expected = reference_rows(d, query)
    assert result.columns == cols
    assert_same_rows(result.collect(), expected)


ODD_QUERIES = ["airport_origin_stats", "carrier_stats", "route_stats", "airport_locations",
               "station_year_climate", "airport_weather_stats", "nearest_station_match",
               "score_flights", "training_set", "point_in_time_join", "materialize_snapshot",
               "latest_scores", "compare_years", "latency_summary", "carrier_display_names",
               "features_as_known"]

"""The command-line entry lists the jobs and runs one over an input folder."""

from __future__ import annotations

from aerofeat.__main__ import jobs, main
from tests.conftest import data_dir


def test_cli_lists_the_jobs():
    names = set(jobs())
    for name in ("build_feature_tables", "score_flights", "training_set", "carrier_leaderboard",
                 "point_in_time_join", "weather_coverage", "delay_risk_model"):
        assert name in names


def test_cli_runs_a_job_into_a_new_folder(spark, scratch):
    out = scratch + "/leaderboard"
    assert main(["carrier_leaderboard", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0

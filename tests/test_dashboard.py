"""Dashboard documents hold the rows of the fleet views, and parts can be built alone."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from aerofeat.__main__ import main
from aerofeat.plans import fleet_jobs
from aerofeat.plans.dashboard import Dashboard, year_documents
from aerofeat.plans.warehouse import Warehouse
from tests.conftest import data_dir
from tests.test_plans import plan_text


def plain(row, *dropped):
    return {k: v for k, v in json.loads(json.dumps(row.asDict(recursive=True))).items() if k not in dropped}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_hold_the_rows_of_the_views(spark, scale):
    d = data_dir(scale)
    bodies = {r.path: json.loads(r.body) for r in fleet_jobs.dashboard_documents(spark, d).collect()}
    expected = {"/api/meta": plain(fleet_jobs.entity_catalog(spark, d).first())}
    maps, carriers = defaultdict(list), defaultdict(list)
    for row in fleet_jobs.airport_map(spark, d).collect():
        maps[row.year].append(plain(row, "year"))
    for row in sorted(fleet_jobs.carrier_leaderboard(spark, d).collect(), key=lambda r: r.position):
        carriers[row.year].append(plain(row, "year", "position"))
    for row in fleet_jobs.feature_years(spark, d).collect():
        expected[f"/api/map/{row.year}"] = maps[row.year]
        expected[f"/api/carriers/{row.year}"] = carriers[row.year]
    for row in fleet_jobs.trend_series(spark, d).collect():
        expected[f"/api/airport/{row.code}/trend"] = plain(row)
    assert bodies.keys() == expected.keys()
    for path, body in bodies.items():
        if path.startswith("/api/map/"):
            body, expected[path] = (sorted(rows, key=repr) for rows in (body, expected[path]))
        assert body == expected[path], path


def test_one_year_or_airport_alone_gives_the_same_documents(spark, capsys):
    d = data_dir("sf0.001")
    every = {r.path: r.body for r in fleet_jobs.dashboard_documents(spark, d).collect()}
    year = {r.path: r.body for r in fleet_jobs.dashboard_documents(spark, d, year=1995).collect()}
    assert year == {path: every[path] for path in ("/api/map/1995", "/api/carriers/1995")}
    airport = next(path for path in every if path.startswith("/api/airport/")).split("/")[3]
    alone = fleet_jobs.dashboard_documents(spark, d, airport=airport).collect()
    path = f"/api/airport/{airport}/trend"
    assert [(r.path, r.body) for r in alone] == [(path, every[path])]
    board = Dashboard(Warehouse(spark, d))
    assert board.document(path) == every[path] and board.document("/api/map/1995") == every["/api/map/1995"]
    assert board.document("/api/map/2050") is None
    assert main(["dashboard_documents", d, "--year", "1995"]) == 0
    assert "/api/carriers/1995" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["airport_map", d, "--year", "1995"])


def test_the_year_reaches_the_scans(spark):
    text = plan_text(year_documents(Warehouse(spark, data_dir("sf0.001")), 1995))
    assert text.count("EqualTo(flight_year,1995)") >= 3

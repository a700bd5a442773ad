"""Reports over scored history on small made-up seasons: accuracy, teams, aliases and stored SQL."""

import datetime as dt

import pytest
from icecap.operators import alias_suggestions as al
from icecap.sources.history import HistoryStore, season_of

DAY = dt.date(2023, 1, 5)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


SKATERS = "season int, game_id long, player string, team string, opponent string, position string, fpts double"


def test_aliases_compare_letters_alone(spark):
    box = spark.createDataFrame([("ÉLAN.O'ROS-KO", "OTT"), ("E..ROSKO", "OTT"), ("BO.BAY", "OTT"), ("CY.COLE", "OTT"),
                                 ("DI.DUNN", "GUL"), ("ÉLAN.O'ROS-KO", "OTT"), (None, "OTT")], "player string, team string")
    site = spark.createDataFrame([("Elan Orosko", "OTT"), ("Eli O'Rosko", "OTT"), ("Ed Rosko", "OTT"), ("Bo Bay", "OTT"),
                                  ("Cyril Cole", "OTT"), ("Dia Dunn", "OTT")] * 2, "name string, team_abbrev string")
    known = spark.createDataFrame([("Cy Cole", "Cyril Cole")], "player string, dk_name string")
    got = rows(al.suggest_aliases(box, site, known), "dk_name", "same_name", "choices")
    assert set(got) == {("Ed Rosko", False, 1), ("Elan Orosko", True, 2), ("Eli O'Rosko", False, 2)} and len(got) == 3


def test_stored_sql_leaves_the_callers_views_alone(spark, tmp_dir):
    store = HistoryStore(spark, f"{tmp_dir}/store")
    blank = {"games": {"session": "R", "season": 20212022}, "skater_dfs": {"season": 20212022, "player": "Al"}}
    data = {"games": [{"game_id": 1, "game_date": dt.date(2021, 9, 30)}, {"game_id": 2, "game_date": DAY},
                      {"game_id": 3, "game_date": DAY}],
            "skater_dfs": [{"game_id": g, "fpts": f} for g, f in ((1, 1.0), (2, 2.0), (3, None), (3, 5.0))]}
    for name, given in data.items():
        schema = store.read(name).schema
        store.append(name, spark.createDataFrame(
            [tuple({**blank[name], "fetched_at": dt.datetime(2023, 1, 6), **row}.get(c) for c in schema.names) for row in given],
            schema))
    spark.range(5).createOrReplaceTempView("games")
    got = sorted(store.query().collect(), key=lambda r: r.gm)
    assert [(r.game_id, r.fpts, r.gm) for r in got] == [(3, 5.0, 1), (3, None, 2), (2, 2.0, 3)]
    assert store.query("SELECT count(*) FROM skater_dfs").first()[0] == 4
    assert spark.table("games").count() == 5
    spark.catalog.dropTempView("games")
    assert (season_of("2021-10-01"), season_of("2022-05-01")) == (20212022, 20212022)
    assert store.scores_for_form().skaters.count() == 4

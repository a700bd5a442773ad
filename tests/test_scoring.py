"""Scoring formulas and the replay, shootout and empty-net rules, on built rows."""

import pytest
from pyspark.sql import functions as F

from icecap.functions.scoring import goalie_fpts, skater_fpts
from icecap.operators import events as ev
from icecap.operators import goalies as go
from icecap.operators import skaters as sk
from icecap.sources.feeds import SCHEMAS


def test_skater_points_worked_cases(spark):
    rows = [(3, 1, 6, 3, 1, 1, 58.9), (2, 0, 4, 2, 0, 0, 25.6), (1, 2, 5, 0, 0, 0, 32.0),
            (0, 0, 0, 0, 0, 0, 0.0), (1, 0, None, 0, 0, 0, None)]
    df = spark.createDataFrame(rows, "g int, a int, s int, bs int, shp int, sog int, want double")
    got = df.select(skater_fpts(sog=F.col("sog"), shp=F.col("shp")).alias("got"), "want").collect()
    for r in got:
        assert r.got == pytest.approx(r.want) if r.want is not None else r.got is None


def test_goalie_points_worked_cases(spark):
    # sv, ga, is_home, home, away, last period, expected flags and points.
    rows = [(35, 0, 1, 2, 0, 3, 1, 1, 0, 37.5), (5, 0, 1, 2, 0, 3, 1, 1, 0, 13.5),
            (34, 3, 0, 3, 2, 4, 0, 0, 1, 15.3), (30, 0, 0, 1, 0, 5, 0, 0, 1, 23.0),
            (10, 5, 1, 1, 5, 3, 0, 0, 0, -10.5)]
    df = spark.createDataFrame(rows, "sv long, ga long, is_home int, home_score int, "
                               "away_score int, last_period int, win int, shutout int, otl int, "
                               "want double")
    df = df.withColumn("overtime", (F.col("last_period") > 3).cast("int")).withColumn(
        "sv_bns", (F.col("sv") >= 35).cast("int"))
    flagged = go.outcome_flags(df.withColumnsRenamed(
        {"win": "w0", "shutout": "s0", "otl": "o0"}))
    for r in flagged.select("*", goalie_fpts().alias("got")).collect():
        assert (r.win, r.shutout, r.otl) == (r.w0, r.s0, r.o0)
        assert r.got == pytest.approx(r.want)


def _plays(spark, rows):
    cols = [c.split()[0] for c in SCHEMAS["plays"].split(", ")]
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS["plays"])


def _event(gid, idx, etype, period=1, team="AAA", p1=None, p2=None, p3=None, state="5v5",
           session="R", home_goalie="HOME.GOALIE", away_goalie="AWAY.GOALIE"):
    return dict(game_id=gid, event_index=idx, session=session, game_period=period,
                event_type=etype, event_team=team, home_team="AAA", home_goalie=home_goalie,
                away_goalie=away_goalie, event_player_1=p1, event_player_2=p2,
                event_player_3=p3, game_strength_state=state)


def test_repeat_shootout_scorer_gets_one_row(spark):
    plays = _plays(spark, [
        _event(1, 10, "GOAL", period=5, p1="ANA.ONE"),
        _event(1, 11, "GOAL", period=5, p1="ANA.ONE"),
        _event(1, 11, "GOAL", period=5, p1="ANA.ONE"),  # a feed replay of event 11
        _event(1, 12, "GOAL", period=5, p1="BO.TWO", session="P"),
        _event(1, 13, "GOAL", period=5, p1=None),
    ])
    got = sk.shootout_goals(ev.scoring_events(plays)).collect()
    assert [(r.game_id, r.player, r.sog) for r in got] == [(1, "Ana One", 2)]


def test_shorthanded_points_credit_each_named_player(spark):
    plays = _plays(spark, [
        _event(2, 1, "GOAL", p1="ANA.ONE", p2="BO.TWO", p3="CY.THREE", state="4v5"),
        _event(2, 2, "GOAL", p1="ANA.ONE", state="3v4"),
        _event(2, 3, "GOAL", p1="ANA.ONE", state="5v4"),
        _event(2, 4, "SHOT", p1="ANA.ONE", state="4v5"),
    ])
    got = {r.player: r.shp for r in
           sk.shorthanded_points(ev.scoring_events(plays)).collect()}
    assert got == {"Ana One": 2, "Bo Two": 1, "Cy Three": 1}


def test_empty_net_and_neutral_events_are_not_charged(spark):
    plays = _plays(spark, [
        _event(3, 1, "SHOT", team="AAA"),
        _event(3, 2, "SHOT", team="BBB"),
        _event(3, 3, "GOAL", team="AAA", away_goalie=None),
        _event(3, 4, "SHOT", team=None),
        _event(3, 5, "GOAL", team="AAA", period=5),
        _event(3, 6, "GEND", team=None, period=4),
        _event(3, 7, "GEND", team=None, period=5),
    ])
    events = ev.scoring_events(plays)
    saves = {r.goalie: (r.sv, r.ga) for r in
             go.goalie_saves(go.defending_goalie(events)).collect()}
    assert saves == {"Away Goalie": (1, 0), "Home Goalie": (1, 0)}
    end = go.game_end_state(events).collect()[0]
    assert (end.last_period, end.overtime) == (4, 1)


def test_saves_of_both_spellings_of_a_goalie_add_up(spark):
    row = dict(zip([c.split()[0] for c in SCHEMAS["plays"].split(", ")], [None] * 13)) | {
        "game_id": 1, "session": "R", "game_period": 1, "event_team": "AAA", "home_team": "AAA"}
    shots = [tuple((row | {"event_index": i, "event_type": "GOAL" if i == 40 else "SHOT",
                           "away_goalie": "GUS.GRAY" if i % 2 else "gus.gray"}).values()) for i in range(41)]
    events = ev.scoring_events(spark.createDataFrame(shots, SCHEMAS["plays"]))
    assert [tuple(r) for r in go.count_saves(events).collect()] == [(1, "Gus Gray", 40, 1, 1)]
    assert go.count_saves(events).collect() == go.goalie_saves(go.defending_goalie(events)).collect()


def test_skater_rows_are_shuffled_once_for_repeats_and_totals(spark):
    rows = [("AL.AMES", "C", 1, "AAA", "BBB", 1, 9.0, 1.0, 1, 0, 2, 0)] * 2
    box = spark.createDataFrame(rows, SCHEMAS["box_scores"])
    totals = sk.skater_rows(box).groupBy("game_id", "player").count()
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_scored_skater_rows_are_shuffled_once_beside_large_tables(spark):
    box = spark.createDataFrame([("AL.AMES", "C", 1, "AAA", "BBB", 1, 9.0, 1.0, 1, 0, 2, 0),
                                 ("BO.BELL", "C", 1, "AAA", "BBB", 1, 9.0, 1.0, 1, 0, 2, 0)] * 2, SCHEMAS["box_scores"])
    games = spark.createDataFrame([(1, 20232024)], "game_id long, season int")
    sog = spark.createDataFrame([(1, "Al Ames", 2), (1, None, 4)], "game_id long, player string, sog long")
    shp = spark.createDataFrame([(1, "Bo Bell", 1), (2, "Al Ames", 3)], "game_id long, player string, shp long")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = sk.attach_special_points(sk.skater_rows(box, games), sog, shp)
        # One for each of the four tables.
        assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 4
        assert sorted((r.player, r.season, r.sog, r.shp) for r in rows.collect()) == [
            ("Al Ames", 20232024, 2, 0), ("Bo Bell", 20232024, 0, 1)]
    finally:
        spark.conf.set(setting, before)


def test_scoring_events_hold_only_what_scores_read(spark):
    players = dict(p1="ANA.ONE", p2="BO.TWO")
    plays = _plays(spark, [_event(1, 1, "SHOT", **players), _event(1, 2, "GOAL", team="BBB", **players),
                           _event(1, 3, "GEND"), _event(1, 4, "HIT")])
    rows = ev.scoring_events(plays).orderBy("event_index").select(
        "event_type", "home_goalie", "away_goalie", "event_player_1", "event_player_2", "game_strength_state")
    assert [tuple(r) for r in rows.collect()] == [
        ("SHOT", None, "AWAY.GOALIE", None, None, None),
        ("GOAL", "HOME.GOALIE", None, "ANA.ONE", "BO.TWO", "5v5"), ("GEND", None, None, None, None, None)]


def test_box_score_repeats_count_once(spark):
    row = ("ANA.ONE", "C", 7, "AAA", "BBB", 1, 15.0, 1.0, 1, 1, 3, 0)
    box = spark.createDataFrame([row, row, row[:1] + (None,) + row[2:]], SCHEMAS["box_scores"])
    assert sk.skater_rows(box).count() == 1
    assert sk.split_by_role(box).count() == 1

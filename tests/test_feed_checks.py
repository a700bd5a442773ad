"""Feed checks on a few made-up games."""

import datetime as dt

import pytest
from icecap.operators import feed_checks as fc

DAY = dt.date(2023, 1, 5)
BOX = ("player string, position string, game_id long, team string, opponent string, is_home int, toi_all double, "
       "toi_pp double, g int, a int, s int, bs int")
PLAYS = ("game_id long, event_index int, session string, game_period int, event_type string, event_team string, "
         "home_team string, home_goalie string, away_goalie string, event_player_1 string, event_player_2 string, "
         "event_player_3 string, game_strength_state string")
SCHEDULE = "game_id long, season int, session string, game_datetime timestamp, est_time_convert string, est_date date"


def dressed(player, game, team, opponent, home=0, toi=10.0, goals=0, shots=0, position="C"):
    return (player, position, game, team, opponent, home, toi, None, goals, 0, shots, 0)


def schedule(spark, *games):
    return spark.createDataFrame([(g, 20222023, session, None, None, day) for g, day, session in games], SCHEDULE)


@pytest.fixture()
def compared(spark):
    def event(game, index, period, kind, team):
        return (game, index, "R", period, kind, team, "OTT", None, None, None, None, None, "5v5")
    plays = [event(1, 1, 1, "GOAL", "OTT"), event(1, 2, 2, "GOAL", "GUL"), event(1, 3, 3, "SHOT", "GUL"),
             event(1, 4, 5, "GOAL", "OTT"), event(1, 5, 5, "SHOT", "GUL"), event(1, 6, 1, "SHOT", None),
             event(2, 1, 1, "GOAL", "OTT"), event(4, 1, 1, "GOAL", "OTT")]
    box = [dressed("AL.AMES", 1, "OTT", "GUL", 1, goals=1, shots=1), dressed("BO.BAY", 1, "GUL", "OTT", goals=1, shots=2),
           dressed("CY.COLE", 1, "GUL", "OTT", shots=None, position=None), dressed("AL.AMES", 2, "OTT", "GUL", 1, goals=1, shots=2)]
    info = spark.createDataFrame([(g, h, a, None, dt.datetime(2023, 1, 6)) for g, h, a in ((1, 2, 1), (2, 1, 0), (3, 0, 0), (4, 1, 0))],
                                 "game_id long, home_score int, away_score int, attendance int, fetched_at timestamp")
    days = schedule(spark, (1, DAY, "R"), (2, DAY, "R"), (3, DAY, "R"), (4, DAY, "PR"), (5, DAY, "R"))
    # Every event and box-score row arrives twice.
    return fc.compare_feeds(spark.createDataFrame(box * 2, BOX), spark.createDataFrame(plays * 2, PLAYS), days, info)


def test_sources_of_a_game_are_compared_by_side(compared):
    got = {(r.game_id, r.is_home): tuple(r)[2:] for r in compared.collect()}
    assert got == {(1, 1): (2, 2, 2, 1, 1, True), (1, 0): (1, 1, 1, 2, 2, True),
                   (2, 1): (1, 1, 1, 1, 2, False), (2, 0): (0, 0, 0, 0, 0, True),
                   (3, 1): (0, 0, 0, 0, 0, True), (3, 0): (0, 0, 0, 0, 0, True)}


def test_a_disagreeing_side_sets_its_game_aside(compared):
    assert sorted((r.game_id, r.is_home) for r in fc.disagreeing_games(compared).collect()) == [(2, 0), (2, 1)]


def test_names_on_two_teams_in_one_night_are_shared(spark):
    later = dt.date(2023, 2, 1)
    box = [dressed("AL.AMES", 1, "OTT", "GUL"), dressed("AL.AMES", 2, "ELK", "FOX"), dressed("AL.AMES", 3, "FOX", "ELK"),
           dressed("BO.BAY", 1, "OTT", "GUL"), dressed("BO.BAY", 3, "ELK", "FOX"), dressed("AL.AMES", 9, "GUL", "FOX"),
           dressed(None, 1, "OTT", "GUL"), dressed(None, 1, "GUL", "OTT")]
    site = spark.createDataFrame([("Alan Ames", 7, "OTT"), ("Alan Ames", 5, "OTT"), ("Al Ames", 8, "ELK"), ("Alan Ames", 9, "ELK")] * 2,
                                 "name string, id long, team_abbrev string")
    aliases = spark.createDataFrame([("Al Ames", "Alan Ames")] * 2, "player string, dk_name string")
    got = fc.find_namesakes(spark.createDataFrame(box * 2, BOX), schedule(spark, (1, DAY, "PR"), (2, DAY, "R"), (3, later, "R")),
                            site, aliases)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Al Ames", "ELK", 1, DAY, DAY, 1, [9]), ("Al Ames", "FOX", 1, later, later, 0, []),
        ("Al Ames", "OTT", 1, DAY, DAY, 1, [5, 7])]

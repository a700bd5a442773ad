"""One made-up set of slates from pages and salary files to the player pool.

Slate 1 has a page of the day, slate 2 only a stale one and a fallback page, slate 3 only
stale pages. All people, teams and figures are made up for the test.
"""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest
from icecap.operators import rosters as ro
from icecap.plans import ingest
from icecap.plans.ingest import ScoredLoad
from icecap.plans.slate import SlateJob
from icecap.rules import DEFAULT_RULES, FormRules
from icecap.sources.feeds import SCHEMAS, FeedTables

DAY = dt.date(2023, 1, 5)
NOON = dt.datetime(2023, 1, 5, 12)


def primary(date, *lines):
    return (f'<div class="nhl-c-article__date"><time>{date}</time></div>'
            + "".join(f"<p>{line}</p>" for line in lines))


def fallback(date, *names):
    return f"<h1><span>{date} (Thursday)</span></h1>" + "".join(f'<div class="pname">{n}</div>' for n in names)


PAGES = [
    (11, 1, "primary", NOON, primary(
        "January 5, 2023", "Otters projected lineup", "Al Ames -- Jean-Luc Bay -- Cy Cole", "Di Dunn -- Ed Eng",
        "Gus Gray", "Gulls projected lineup", "Hal Hunt -- Ike Ives -- Jo Judd")),
    (12, 1, "fallback", NOON, fallback("January 5, 2023", "A. Ames")),
    (21, 2, "primary", NOON, primary("January 4, 2023", "Otters projected lineup", "Al Ames -- Jean-Luc Bay -- Cy Cole")),
    (22, 2, "fallback", NOON, fallback("January 5, 2023", "A. Ames", "Z. Zorn")),
    (31, 3, "primary", NOON, primary("January 4, 2023", "Otters projected lineup", "Al Ames")),
    (32, 3, "fallback", NOON, fallback("January 3, 2023", "A. Ames")),
]

# name, id, roster position, salary in the newest file, site average
PLAYERS = [("Al Ames", 1, "C/UTIL", 5000.0, 10.0), ("Jean Luc Bay", 2, "W/UTIL", 4000.0, 8.0),
           ("Cy Cole", 3, "C/W/UTIL", 3000.0, None), ("Cy Cole", 4, "D/UTIL", 2600.0, 3.0),
           ("Di Dunn", 5, "D/UTIL", 3500.0, 6.0), ("Gus Gray", 6, "G", 7000.0, 9.0)]


def salary_rows():
    rows = []
    for slate in (1, 2):
        for file, hour, extra in (("a.csv", 8, 500.0), ("b.csv", 10, 0.0)):
            for name, id_, position, salary, average in PLAYERS:
                rows.append((file, dt.datetime(2023, 1, 5, hour), slate, f"{name} ({id_})", name, id_, position,
                             salary + extra, "GUL@OTT 01/05/2023 07:00PM ET", "OTT", average))
    return rows


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("slates"))
    tables = {
        "slates": [(1, DAY, "Main"), (2, DAY, "Early"), (3, DAY, "Late")],
        "roster_pages": PAGES, "salary_files": salary_rows(), "exclusions": [],
        "name_aliases": [("Jean-Luc Bay", "Jean Luc Bay"), ("Alan Ames", "Al Ames")],
        "off_slate_teams": [(1, "Gulls"), (2, "Otters")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    games = spark.createDataFrame([(g, dt.date(2022, 12, g), 20222023, "R") for g in (1, 2, 3, 4)],
                                  "game_id long, game_date date, season int, session string")
    skaters = spark.createDataFrame(
        [("Al Ames", 1, 4.0), ("Al Ames", 2, 8.0), ("Alan Ames", 3, 12.0), ("Jean-Luc Bay", 3, 5.0),
         ("Jean-Luc Bay", 4, 7.0), ("Di Dunn", 4, 9.0), ("Nobody Listed", 3, 1.0), ("Nobody Listed", 4, 1.0)],
        "player string, game_id long, fpts double")
    goalies = spark.createDataFrame([("Gus Gray", 2, 6.0)], "player string, game_id long, fpts double")
    rules = replace(DEFAULT_RULES, form=FormRules(skater_games=2, goalie_games=1))
    return SlateJob(FeedTables(spark, folder), rules, ScoredLoad(games, skaters, goalies))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_source_is_the_page_of_the_day(job):
    assert rows(job.sources, "slate_id", "source") == [(1, "primary"), (2, "fallback"), (3, "none")]


def test_listed_players_are_priced_from_the_newest_file(job):
    assert rows(job.priced, "player", "id", "salary", "team") == [
        ("Al Ames", 1, 5000.0, "OTT"), ("Cy Cole", 3, 3000.0, "OTT"), ("Cy Cole", 4, 2600.0, "OTT"),
        ("Di Dunn", 5, 3500.0, "OTT"), ("Ed Eng", None, None, "Otters"), ("Gus Gray", 6, 7000.0, "OTT"),
        ("Hal Hunt", None, None, "Gulls"), ("Ike Ives", None, None, "Gulls"), ("Jean Luc Bay", 2, 4000.0, "OTT"),
        ("Jo Judd", None, None, "Gulls")]


def test_fallback_names_match_by_key(job):
    assert rows(job.matched, "slate_id", "name", "id", "line") == [(2, "Al Ames", 1, None)]
    assert rows(ro.unmatched_name_keys(job.fallback_keys, job.salaries), "slate_id", "last7") == [(2, "Zorn")]


def test_roster_leaves_out_teams_that_play_elsewhere(job):
    assert rows(job.off_slate_players, "slate_id", "player", "team") == [
        (1, "Hal Hunt", "Gulls"), (1, "Ike Ives", "Gulls"), (1, "Jo Judd", "Gulls")]
    assert rows(job.roster, "slate_id", "player", "id") == [
        (1, "Al Ames", 1), (1, "Cy Cole", 3), (1, "Cy Cole", 4), (1, "Di Dunn", 5), (1, "Ed Eng", None),
        (1, "Gus Gray", 6), (1, "Jean Luc Bay", 2), (2, "Al Ames", 1)]


def test_candidates_blend_recent_and_site_averages(job):
    assert rows(job.skaters, "slate_id", "player", "objective") == [
        (1, "Al Ames", 10.0), (1, "Jean Luc Bay", 7.0), (2, "Al Ames", 10.0)]


def test_form_of_one_role_scores_that_role_only(spark, data_root, monkeypatch):
    staged = []
    write = ingest.score_role
    monkeypatch.setattr("icecap.plans.slate.score_role", lambda t, path, *a: staged.append(path) or write(t, path, *a))
    form = SlateJob(FeedTables(spark, str(data_root / "sf0.001"))).form_of(roles=("goalie",))
    assert sorted(p.name for p in Path(staged[0].removeprefix("file:")).iterdir()) == ["games", "goalies"]
    both = SlateJob(FeedTables(spark, str(data_root / "sf0.001"))).form
    assert sorted(form.goalies().collect()) == sorted(both.goalies().collect())


def test_form_is_computed_for_rostered_players_only(job):
    listed = {(r.slate_id, r.player) for r in job.roster.collect()}
    form = job.form_of(job.roster).as_of.collect()
    assert form and {(r.slate_id, r.player) for r in form} <= listed

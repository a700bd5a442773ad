"""Lineup pages: element extraction, dates, line classification and name keys."""

import datetime as dt

from pyspark.sql import functions as F

from icecap.functions.dates import parse_month_day_year
from icecap.functions.salary import full_name_key, short_name_key
from icecap.operators import rosters as ro
from icecap.sources.html import extract_elements, page_elements


def test_unclosed_paragraphs_scripts_and_entities():
    html = ('<html><head><script>var s = "</p>";</script><style>p{x:1}</style></head><body>'
            '<p>First line<p>Second &amp; more</p><div class="a b"><span>In</span></div>'
            '<p>Open until div<div>after</div><ul><li class="name">A. Bee<li class="pname">'
            'C. Dee</ul></body></html>')
    got = extract_elements(html, ["p", ".a span", ".pname, .name", "div"])
    assert got["p"] == ["First line", "Second & more", "Open until div"]
    assert got[".a span"] == ["In"]
    assert got[".pname, .name"] == ["A. Bee", "C. Dee"]
    assert got["div"] == ["In", "after"]


def test_page_elements_in_spark(spark):
    pages = spark.createDataFrame([(1, "<p>a</p><p>b"), (2, None)], "page_id long, html string")
    rows = sorted(tuple(r) for r in page_elements(pages, "p").collect())
    assert rows == [(1, "p", 0, "a"), (1, "p", 1, "b")]


def test_page_dates(spark):
    texts = ["January 5, 2023", "Jan. 5, 2023", "Jan 5th, 2023", "Sept. 21, 2022",
             "Updated earlier today", "Janviary 5, 2023", "February 30, 2023", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_month_day_year(F.col("t")).alias("d")).collect()]
    day = dt.date(2023, 1, 5)
    assert got == [day, day, day, dt.date(2022, 9, 21), None, None, None, None]


def test_worked_roster_page(spark):
    # A made-up primary page, one paragraph per row.
    paragraphs = ["Welcome back", "Below are the projected lineups", "Check again later",
                  "Otters projected lineup", "Al Ames -- Jean-Luc Bay -- Cy Cole",
                  "Di Dunn--Ed Eng--Fay Ford", "Gus Gray – Hal Hunt", "Ike Ives",
                  "Scratched: Jo Judd"]
    df = spark.createDataFrame([(1, 1, i, t) for i, t in enumerate(paragraphs)],
                               "page_id long, slate_id long, ord int, text string")
    lines = ro.classify_roster_lines(df)
    got = [(r.ord, r.team, r.pos, r.line, r.players)
           for r in lines.orderBy("ord").collect()]
    assert got == [
        (4, "Otters", "F", 1, ["Al Ames", "Jean-Luc Bay", "Cy Cole"]),
        (5, "Otters", "F", 2, ["Di Dunn", "Ed Eng", "Fay Ford"]),
        (6, "Otters", "D", 1, ["Gus Gray", "Hal Hunt"]),
        (7, "Otters", "G", 1, ["Ike Ives"]),
    ]
    incomplete = {(r.pos, r.n) for r in ro.incomplete_rosters(lines).collect()}
    assert incomplete == {("F", 2), ("D", 1), ("G", 1)}
    players = [r.player for r in ro.explode_roster(lines).orderBy("ord").collect()]
    assert players[:3] == ["Al Ames", "Jean-Luc Bay", "Cy Cole"]
    filled = ro.fill_down_team(df).select("ord", "team").orderBy("ord").collect()
    assert [(r.ord, r.team) for r in filled] == [(o, "Otters") for o in range(4, 8)]


def test_noise_separators_and_headings(spark):
    # Made-up paragraphs: noise words and digits anywhere in the first name, odd separators.
    paragraphs = ["Gulls Projected Lineup", "  Al Ames- Bo Bay –Cy Cole ", "Coach says Listen -- Di Dunn", "Ed Eng 2 -- Fay Ford",
                  "Gus Gray -- Watch him", " \u00a0", "watch Hal–Hunt", "Scratched projected lineup", "Ike-Ives"]
    df = spark.createDataFrame([(1, 1, i, t) for i, t in enumerate(paragraphs)],
                               "page_id long, slate_id long, ord int, text string")
    expected = [(1, "F", 1, ["Al Ames", "Bo Bay", "Cy Cole"]), (4, "D", 1, ["Gus Gray", "Watch him"]),
                (6, "G", 1, ["watch Hal–Hunt"]), (8, "G", 2, ["Ike-Ives"])]
    lines = ro.classify_roster_lines(df).orderBy("ord").collect()
    assert [(r.ord, r.pos, r.line, r.players) for r in lines] == expected
    filled = ro.fill_down_team(df).orderBy("ord").collect()
    assert [(r.ord, r.text, r.team) for r in filled] == [(o, paragraphs[o], "Gulls") for o, *_ in expected]


def test_name_keys(spark):
    df = spark.createDataFrame([("J.T. Miller",), ("Bo Horvat",), ("Adam Fox",),
                                ("Pello O'Yorren",), ("Jorin Dunko-Jorsen",)], "t string")
    full = {r.t: (r.first, r.last7) for r in df.select(
        "t", *[c.alias(n) for n, c in full_name_key(F.col("t")).items()]).collect()}
    assert full["J.T. Miller"] == ("J", "Miller")
    assert full["Pello O'Yorren"] == ("P", "O'Yorre")
    assert full["Jorin Dunko-Jorsen"] == ("J", "Dunko")
    short = {r.t: (r.first, r.last7) for r in df.select(
        "t", *[c.alias(n) for n, c in short_name_key(F.col("t")).items()]).collect()}
    assert short["Bo Horvat"] == ("B", "Horvat")
    assert short["Adam Fox"] == (None, None)
    assert short["J.T. Miller"] == ("T", "Miller")

"""Recent form: worked cases and the as-of plan against a brute-force ranking."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from icecap.operators import form as fm

DAY0 = dt.date(2023, 1, 1)


def _history(spark, series):
    rows = []
    for player, scores in series.items():
        for i, s in enumerate(scores):
            rows.append((player, "skater", 1000 + i, DAY0 + dt.timedelta(days=2 * i), s))
    return spark.createDataFrame(rows, "player string, role string, game_id long, "
                                 "game_date date, fpts double")


def test_worked_form_cases(spark):
    series = {
        "Twentyone": [float(x) for x in range(1, 22)],
        "Zeros": [0.0] * 20,
        "Short": [float(x) for x in range(1, 20)],
        "Gap": [1.0] * 5 + [None] + [1.0] * 14,
    }
    history = _history(spark, series)
    slates = spark.createDataFrame([(1, DAY0 + dt.timedelta(days=60))],
                                   "slate_id long, slate_date date")
    rolling = fm.rolling_form(history, {"skater": 20})
    form = {r.player: r for r in
            fm.recent_form(fm.as_of_slates(rolling, slates), "skater", 20).collect()}
    assert set(form) == {"Twentyone", "Zeros", "Gap"}
    t = form["Twentyone"]
    assert (t.n, t.avg_fpts, t.max_fpts) == (20, 11.5, 21.0)
    assert t.sd_pct == pytest.approx(0.514442, abs=1e-6)
    assert form["Zeros"].avg_fpts == 0.0 and form["Zeros"].sd_pct is None
    assert form["Gap"].avg_fpts is None and form["Gap"].sd_pct is None and form["Gap"].max_fpts is None


def test_goalie_window_of_fifteen(spark):
    rows = [("Keeper", "goalie", 50 + i, DAY0 + dt.timedelta(days=i), float(i + 1))
            for i in range(15)]
    history = spark.createDataFrame(rows, "player string, role string, game_id long, "
                                    "game_date date, fpts double")
    slates = spark.createDataFrame([(9, DAY0 + dt.timedelta(days=30))],
                                   "slate_id long, slate_date date")
    rolling = fm.rolling_form(history, {"goalie": 15})
    r = fm.recent_form(fm.as_of_slates(rolling, slates), "goalie", 15).collect()[0]
    assert (r.avg_fpts, r.max_fpts) == (8.0, 15.0)
    assert r.sd_pct == pytest.approx(0.559017, abs=1e-6)


def test_as_of_plan_equals_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for p in range(12):
        day = DAY0 + dt.timedelta(days=rnd.randint(0, 20))
        for g in range(rnd.randint(1, 40)):
            day += dt.timedelta(days=rnd.choice([0, 1, 2, 3, 9, 40]))
            rows.append((f"P{p}", "skater", 10_000 * p + g, day, float(rnd.randint(-5, 30))))
    history = spark.createDataFrame(rows, "player string, role string, game_id long, "
                                    "game_date date, fpts double")
    slate_rows = [(i, DAY0 + dt.timedelta(days=rnd.randint(0, 400))) for i in range(25)]
    slates = spark.createDataFrame(slate_rows, "slate_id long, slate_date date")
    rolling = fm.rolling_form(history, {"skater": 5})
    as_of = fm.as_of_slates(rolling, slates, bin_days=3)
    got = sorted((r.slate_id, r.player, r.game_id, r.gm)
                 for r in fm.game_recency(rolling, as_of).collect())
    small_blocks = sorted((r.slate_id, r.player, r.game_id, r.gm)
                          for r in fm.game_recency(rolling, as_of, block=3).collect())
    assert small_blocks == got
    expected = []
    for sid, sdate in slate_rows:
        for p in {r[0] for r in rows}:
            earlier = sorted([r for r in rows if r[0] == p and r[3] < sdate],
                             key=lambda r: (r[3], r[2], r[4]), reverse=True)
            expected += [(sid, p, r[2], i + 1) for i, r in enumerate(earlier)]
    assert got == sorted(expected)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(f"P{i % 7}", "skater", i, DAY0 + dt.timedelta(days=i // 3), float(i % 11))
            for i in range(400)]
    history = spark.createDataFrame(rows, "player string, role string, game_id long, "
                                    "game_date date, fpts double")
    slates = spark.createDataFrame([(1, DAY0 + dt.timedelta(days=90)),
                                    (2, DAY0 + dt.timedelta(days=140))],
                                   "slate_id long, slate_date date")

    def run(h):
        rolling = fm.rolling_form(h, {"skater": 20})
        return sorted(fm.recent_form(fm.as_of_slates(rolling, slates), "skater", 20).collect())

    assert run(history) == run(history.repartition(5).orderBy(F.rand(3)))


def _window_reference(history, games_by_role):
    """The trailing statistics as plain per-player windows (one task per player)."""
    from pyspark.sql import Window
    parts = []
    for role, n_games in games_by_role.items():
        order = Window.partitionBy("player", "role").orderBy("game_date", "game_id", "fpts")
        frame = order.rowsBetween(-(n_games - 1), Window.currentRow)
        complete = F.count("fpts").over(frame) == F.count(F.lit(1)).over(frame)
        avg = F.when(complete, F.avg("fpts").over(frame))
        parts.append(history.where(F.col("role") == role).select(
            "player", "role", "game_id", "game_date", "fpts",
            F.row_number().over(order).alias("k"),
            F.count(F.lit(1)).over(frame).alias("n"), avg.alias("avg_fpts"),
            F.when(complete | F.lit(role == "goalie"), F.max("fpts").over(frame)).alias("max_fpts"),
            F.try_divide(F.stddev_samp("fpts").over(frame), avg).alias("sd_pct"),
            F.lead("game_date").over(order).alias("next_date")))
    return parts[0].unionByName(parts[1])


def test_block_frames_equal_plain_windows_with_a_hot_player(spark, tmp_dir):
    rnd = random.Random(11)
    rows = []
    # One made-up name carries most rows, as a data error could make it.
    for g in range(900):
        day = DAY0 + dt.timedelta(days=g // 3)
        score = None if g % 97 == 5 else float(rnd.randint(-4, 40)) / 2
        rows.append(("Hot Name", "skater", g, day, score))
    for p in range(8):
        for g in range(rnd.randint(0, 45)):
            day = DAY0 + dt.timedelta(days=rnd.randint(0, 200))
            role = "goalie" if p % 3 == 0 else "skater"
            rows.append((f"P{p}", role, 5000 + rnd.randint(0, 60), day,
                         float(rnd.choice([0, 0, 3, 7, 12]))))
    rows += [rows[-1], rows[-1]]
    rows.append(("Short", "goalie", 1, DAY0, 4.0))
    history = spark.createDataFrame(rows, "player string, role string, game_id long, "
                                    "game_date date, fpts double").repartition(5)
    sizes = {"skater": 20, "goalie": 15}
    # Keep every range partition, so the hot name really spans several of them.
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "false")
    try:
        got = fm.rolling_form(history, sizes, f"{tmp_dir}/numbered")
        spans = spark.read.parquet(f"{tmp_dir}/numbered").where(F.col("player") == "Hot Name")
        assert spans.select("_part").distinct().count() > 1
    finally:
        spark.conf.set(conf, before)
    assert sorted(got.columns) == sorted(_window_reference(history, sizes).columns)

    def key(r):
        return (r.player, r.role, r.k)

    def same(a, b):
        return a is None and b is None or (a is not None and b is not None
                                           and abs(a - b) < 1e-9 * max(1.0, abs(b)))

    want = {key(r): r for r in _window_reference(history, sizes).collect()}
    have = {key(r): r for r in got.collect()}
    assert set(have) == set(want)
    for k, w in want.items():
        h = have[k]
        assert (h.game_id, h.game_date, h.n, h.next_date) == (w.game_id, w.game_date, w.n,
                                                               w.next_date), k
        assert same(h.fpts, w.fpts) and same(h.avg_fpts, w.avg_fpts), k
        assert same(h.max_fpts, w.max_fpts) and same(h.sd_pct, w.sd_pct), k


def test_slates_of_one_date_share_one_form(spark):
    """Form is worked out per date and copied, with the rows that each slate alone would get."""
    games = spark.createDataFrame([(g, DAY0 + dt.timedelta(g), 20222023, "R") for g in range(30)],
                                  "game_id long, game_date date, season int, session string")
    scores = spark.createDataFrame([(p, g, float(g % 7)) for p in ("Ann Or", "Bo Li") for g in range(30)],
                                   "player string, game_id long, fpts double")
    aliases = spark.createDataFrame([], "player string, dk_name string")
    dates = {1: 22, 2: 22, 3: 25, 4: 22, 5: 25, 6: 3}
    slates = spark.createDataFrame([(s, DAY0 + dt.timedelta(d)) for s, d in dates.items()],
                                   "slate_id long, slate_date date")

    def rows(some):
        t = fm.FormTables(scores, scores.limit(0), games, some, aliases)
        return t, sorted(map(tuple, t.combined().collect())), sorted(map(tuple, t.recency().collect()))

    tables, combined, recency = rows(slates)
    assert tables.as_of.count() == 2 * len(set(dates.values()))
    alone = [rows(slates.where(F.col("slate_id") == s)) for s in dates]
    assert combined == sorted(r for _, c, _ in alone for r in c) and len(combined) == 10
    assert recency == sorted(r for _, _, g in alone for r in g)
    assert len(recency) == 2 * sum(dates.values())

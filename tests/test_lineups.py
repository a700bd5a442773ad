"""Lineup selection: the exact solver against exhaustive search, and one worked slate."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from icecap.operators import lineups as lu
from icecap.operators import pool as pl
from icecap.operators.lineup_dp import prune_dominated, solve


def brute_force(players, cap, n=8):
    best = None
    for combo in itertools.combinations(players, n):
        if sum(p["salary"] for p in combo) > cap:
            continue
        if (sum(p["c"] for p in combo) < 2 or sum(p["w"] for p in combo) < 3
                or sum(p["d"] for p in combo) < 2):
            continue
        key = (-round(sum(p["objective"] for p in combo) * 400), sum(p["salary"] for p in combo))
        if best is None or key < best:
            best = key
    return best


player = st.fixed_dictionaries({
    "objective": st.integers(-40, 120).map(lambda x: x / 4),
    "salary": st.integers(25, 90).map(lambda x: x * 100),
    "kind": st.sampled_from(["C", "W", "D", "CW"]),
})


@settings(max_examples=40, deadline=None)
@given(st.lists(player, min_size=8, max_size=12), st.sampled_from([25000, 38000, 45000, 70000]))
def test_solver_matches_exhaustive_search(players, cap):
    for i, p in enumerate(players):
        p.update(id=i + 1, c="C" in p["kind"], w="W" in p["kind"], d=p["kind"] == "D")
    got = solve([p["id"] for p in players], [p["objective"] for p in players],
                [p["salary"] for p in players], [p["c"] for p in players],
                [p["w"] for p in players], [p["d"] for p in players], [True] * len(players),
                [cap])[0]
    best = brute_force(players, cap)
    if best is None:
        assert got is None
    else:
        assert got is not None
        assert (round(got[1] * 400), got[2]) == (-best[0], best[1])
        chosen = [p for p in players if p["id"] in got[0]]
        assert len(chosen) == 8 and sum(p["salary"] for p in chosen) == got[2]


def test_ties_are_deterministic_and_infeasible_cap_has_no_lineup():
    ids = list(range(1, 11))
    c = [True] * 2 + [False] * 8
    w = [False] * 2 + [True] * 5 + [False] * 3
    d = [False] * 7 + [True] * 3
    res = solve(ids, [1.0] * 10, [3000] * 10, c, w, d, [True] * 10, [24000, 23900])
    chosen, total, spent = res[0]
    assert (total, spent) == (8.0, 24000)
    assert {1, 2} <= set(chosen) and sum(x in chosen for x in (8, 9, 10)) >= 2
    assert res[1] is None
    order = [9, 3, 1, 10, 7, 2, 5, 8, 4, 6]
    again = solve(order, [1.0] * 10, [3000] * 10, [c[i - 1] for i in order],
                  [w[i - 1] for i in order], [d[i - 1] for i in order], [True] * 10, [24000])
    assert again[0][0] == chosen



def _columns(players):
    return ([p["id"] for p in players], [p["objective"] for p in players],
            [p["salary"] for p in players], [p["c"] for p in players],
            [p["w"] for p in players], [p["d"] for p in players], [True] * len(players))


@settings(max_examples=25, deadline=None)
@given(st.lists(player, min_size=8, max_size=16),
       st.lists(st.sampled_from([30000, 38000, 41000, 45000, 70000]), min_size=1, max_size=4))
def test_chunked_walk_back_equals_one_pass(players, caps):
    for i, p in enumerate(players):
        p.update(id=(i * 7) % 23 + 1 + i * 23, c="C" in p["kind"], w="W" in p["kind"],
                 d=p["kind"] == "D")
    whole = solve(*_columns(players), caps)
    for budget in (1, 3 * 9 * 3 * 4 * 3 * 701):
        assert solve(*_columns(players), caps, max_decision_bytes=budget) == whole


@settings(max_examples=25, deadline=None)
@given(st.lists(player, min_size=8, max_size=40))
def test_pruning_in_blocks_equals_pruning_at_once(players):
    import numpy as np
    salary = np.array([p["salary"] for p in players], dtype=np.int64)
    value = np.array([round(p["objective"] * 4) for p in players], dtype=np.int64)
    flags = np.array([("C" in p["kind"], "W" in p["kind"], p["kind"] == "D") for p in players])
    util = np.ones(len(players), dtype=bool)
    ids = np.arange(len(players))
    at_once = prune_dominated(salary, value, flags, util, ids, 8, block=len(players))
    assert list(prune_dominated(salary, value, flags, util, ids, 8, block=3)) == list(at_once)


def test_any_whole_salary_is_accepted():
    """Salaries that share no unit make a large table, and still the best lineup."""
    salary = [3001, 4237, 3000, 3100, 5003, 3500, 2999, 4100, 3777, 3333]
    objective = [9, 8, 7, 6, 5, 4, 3, 2, 1, 10]
    c, w, d = ([k in kinds for k in "CWDCWDWWDC"] for kinds in ("C", "W", "D"))
    got = solve(list(range(10)), objective, salary, c, w, d, [True] * 10, [50000, 27911], max_decision_bytes=1 << 26)
    for cap, lineup in zip([50000, 27911], got):
        true = [(-sum(objective[i] for i in k), sum(salary[i] for i in k), list(k))
                for k in itertools.combinations(range(10), 8)
                if sum(salary[i] for i in k) <= cap and sum(c[i] for i in k) >= 2
                and sum(w[i] for i in k) >= 3 and sum(d[i] for i in k) >= 2]
        assert (lineup is None) == (not true)
        if true:
            best = min(true)
            assert lineup == (best[2], -best[0], best[1])


def test_zero_minimum_drops_that_position_rule():
    ids = list(range(1, 11))
    objective = [9, 8, 7, 6, 5, 4, 3, 2, 1, 10]
    c = [False] * 9 + [True]
    w = [True] * 6 + [False] * 4
    d = [False] * 6 + [True] * 4
    got = solve(ids, objective, [3000] * 10, c, w, d, [True] * 10, [24000], min_c=0,
                min_w=3, min_d=2)[0]
    combos = [k for k in itertools.combinations(range(10), 8)
              if sum(w[i] for i in k) >= 3 and sum(d[i] for i in k) >= 2]
    best = max(sum(objective[i] for i in k) for k in combos)
    assert got[1] == best and len(got[0]) == 8


tied_player = st.fixed_dictionaries({
    "objective": st.sampled_from([2.0, 4.0, 6.0]),
    "salary": st.sampled_from([3000, 4000, 5000]),
    "kind": st.sampled_from(["C", "W", "D", "CW", "WD"]),
})


@settings(max_examples=60, deadline=None)
@given(st.lists(tied_player, min_size=8, max_size=13), st.sampled_from([30000, 34000, 40000]),
       st.randoms(use_true_random=False))
def test_ties_pick_the_smallest_id_list(players, cap, rnd):
    ids = rnd.sample(range(1, 100), len(players))
    for p, pid in zip(players, ids):
        p.update(id=pid, c="C" in p["kind"], w="W" in p["kind"], d="D" in p["kind"])
    best = None
    for combo in itertools.combinations(players, 8):
        if sum(p["salary"] for p in combo) > cap:
            continue
        if (sum(p["c"] for p in combo) < 2 or sum(p["w"] for p in combo) < 3
                or sum(p["d"] for p in combo) < 2):
            continue
        key = (-sum(p["objective"] for p in combo), sum(p["salary"] for p in combo),
               sorted(p["id"] for p in combo))
        if best is None or key < best:
            best = key
    got = solve(*_columns(players), [cap])[0]
    if best is None:
        assert got is None
    else:
        assert (got[1], got[2], got[0]) == (-best[0], best[1], best[2])
        assert solve(*_columns(players), [cap], max_decision_bytes=1)[0] == got

# One made-up slate: AAA plays BBB and CCC plays DDD; every skater is UTIL.
SKATERS = [
    (1, "AAA", "C", 1, 8500, 18, 17, 40, 0.5), (2, "AAA", "W", 1, 7500, 15, 16, 35, 0.6),
    (3, "AAA", "W", 2, 4000, 9, 8, 22, 0.8), (4, "AAA", "D", 1, 6000, 12, 13, 28, 0.5),
    (5, "BBB", "C", 1, 6500, 13, 14, 30, 0.6), (6, "BBB", "W", 1, 5500, 12, 10, 27, 0.7),
    (7, "BBB", "W", 2, 3000, 6, 7, 18, 0.9), (8, "BBB", "D", 1, 4500, 10, 9, 21, 0.6),
    (9, "CCC", "C", 1, 7000, 16, 13, 38, 0.7), (10, "CCC", "W", 1, 8000, 17, 17, 41, 0.5),
    (11, "CCC", "W", 2, 3500, 7, 8, 19, 0.8), (12, "CCC", "D", 2, 2800, 5, 6, 14, 0.9),
    (13, "DDD", "C", 2, 4200, 9, 9, 24, 0.8), (14, "DDD", "W", 1, 6200, 11, 14, 29, 0.6),
    (15, "DDD", "W", 2, 2500, 4, 5, 13, 1.0), (16, "DDD", "D", 1, 6800, 14, 13, 31, 0.4),
]
GOALIES = [
    (21, "AAA", "G", 1, 8200, 14, 16, 32, 0.6), (22, "BBB", "G", 1, 7400, None, 13, None, None),
    (23, "CCC", "G", 1, 7900, 17, 15, 30, 0.7), (24, "DDD", "G", 1, 7000, 11, 12, 27, 0.8),
    (25, "DDD", "G", 2, 20000, None, 10, None, None),
]
OPP = {"AAA": "BBB", "BBB": "AAA", "CCC": "DDD", "DDD": "CCC"}


@pytest.fixture(scope="module")
def slate(spark):
    rows = []
    for pid, team, pos, line, sal, avg, dk, mx, sd in SKATERS + GOALIES:
        rows.append((7, pid, f"Player {pid}", team, OPP[team], pos, line, sal, float(dk),
                     None if avg is None else float(avg), None if mx is None else float(mx), sd,
                     pos == "C", pos == "W", pos == "D", pos == "G", pos != "G", pid))
    pool = spark.createDataFrame(rows, (
        "slate_id long, id long, player string, team string, opp string, pos string, line int, "
        "salary int, dk_pts double, avg_fpts double, max_fpts double, sd_pct double, c boolean, "
        "w boolean, d boolean, g boolean, util boolean, ord int")).withColumn("pred", F.col("avg_fpts"))
    exclusions = spark.createDataFrame([], "slate_id long, id long, player string, team string")
    goalies = lu.goalies_of(pool)
    picks = lu.solve_lineups(lu.lineup_skaters(pl.blend_projection(pool), exclusions), goalies)
    members = lu.stack_sizes(lu.assemble_lineup(picks, pool, goalies))
    summary = lu.lineup_summary(members)
    ranked = lu.rank_lineups(lu.nest_lineups(members, summary, goalies))
    return picks, ranked, members


def test_worked_slate_lineups(slate):
    picks, ranked, _ = slate
    chosen = {}
    for r in picks.collect():
        chosen.setdefault(r.goalie_id, set()).add(r.id)
    assert chosen == {22: {6, 7, 8, 9, 10, 11, 13, 16}, 23: {2, 3, 4, 5, 7, 8, 9, 11},
                      21: {3, 4, 9, 10, 11, 12, 13, 14}, 24: {1, 3, 4, 5, 7, 8, 13, 14}}
    rows = {r.goalie_id: r for r in ranked.collect()}
    expected = {22: (1, 49900, 99, 104, 219, 17 / 9, 0.675, 3),
                23: (2, 49900, 103, 103, 241, 15 / 9, 0.688889, 3),
                21: (3, 49900, 104, 102, 247, 15 / 9, 0.688889, 3),
                24: (4, 49900, 103, 100, 239, 15 / 9, 0.677778, 3)}
    assert set(rows) == set(expected)
    for gid, (rank, sal, dk, pred, mx, stack, risk, teams) in expected.items():
        r = rows[gid]
        assert (r["rank"], r.salary, r.n_teams) == (rank, sal, teams)
        assert (r.dk_pts, r.pred, r["max"]) == pytest.approx((dk, pred, mx))
        assert r.stack_score == pytest.approx(stack) and r.risk == pytest.approx(risk, abs=1e-6)
        assert len(r.lineup) == 9


def test_worked_slate_optimum_and_sheet(slate):
    picks, ranked, members = slate
    best = {r.goalie_id: (r.objective, r.salary) for r in lu.lineup_optimum(picks).collect()}
    assert best == {22: (88.5, 42500), 23: (88.0, 42000), 21: (87.0, 41700),
                    24: (89.5, 42900)}
    sheet = lu.top_lineup_sheet(ranked, members).orderBy("sheet_order").collect()
    assert [r.id for r in sheet] == [9, 13, 6, 7, 10, 11, 8, 16, 22]


def test_one_best_lineup_is_found_without_the_table_by_id(monkeypatch):
    """Position by position, a large group with a single best lineup needs no table of all counts."""
    from icecap.operators import lineup_dp

    monkeypatch.setattr(lineup_dp, "_first_by_id", None)
    players = [{"id": i, "objective": 2.0 ** (i % 12) / 4, "salary": 2500 + 100 * (i % 12), "kind": "CWDW"[i % 4]}
               for i in range(12)]
    for p in players:
        p.update(c=p["kind"] == "C", w=p["kind"] == "W", d=p["kind"] == "D")
    chosen, total, spent = solve(*_columns(players), [26000])[0]
    assert (-round(total * 400), spent) == brute_force(players, 26000) and len(chosen) == 8


def test_bounds_leave_out_no_member_of_a_best_lineup(monkeypatch):
    """Few players reach the bounds, and the lineups stay those found among all players."""
    from icecap.operators import lineup_dp

    rng = np.random.default_rng(5)
    walked = []
    walk = lineup_dp.walk_positions
    monkeypatch.setattr(lineup_dp, "walk_positions", lambda units, *rest: walked.append(len(units)) or walk(units, *rest))
    for case in range(30):
        n = 120
        flags = np.array([(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0)])[rng.integers(0, 4, n)]
        # Coarse scores make many equally good lineups.
        salary = rng.integers(25, 95, n) * 100
        score = np.round(salary / 600 + rng.normal(0, 2, n), case % 3)
        # Every other case has a cap that no lineup meets.
        pool = (np.arange(n), score, salary, *flags.T, np.ones(n, bool), [42_000, 41_500, 42_500 if case % 2 else 9_000])
        monkeypatch.setattr(lineup_dp, "FIRST_LOOK", 28)
        walked.clear()
        found = solve(*pool)
        assert case % 2 == 0 or max(walked) < 80
        monkeypatch.setattr(lineup_dp, "FIRST_LOOK", n)
        assert solve(*pool) == found

"""Near vectors: links and components equal those of a comparison of all pairs."""

import math

import numpy as np
import pytest

from icecap.llm import near_vectors


def made_up_vectors(seed, n=900):
    """Random directions, small groups of near copies, one large group, and odd rows."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 16))
    for i in range(0, n // 3, 3):
        base[i + 1] = base[i] + rng.normal(size=16) * 0.3
    base[-200:] = base[0] + rng.normal(size=(200, 16)) * 0.25
    base[5] = base[6] = base[7]
    vectors = [list(map(float, v)) for v in base]
    vectors += [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [math.inf] * 16, [None] + [1.0] * 15, [1.0], [2.0], vectors[0]]
    return list(enumerate(vectors, 10))


def brute_force(rows):
    ok = [i for i, (_, v) in enumerate(rows)
          if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    links, root = [0] * len(rows), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ok:
        a = np.array(rows[i][1])
        for j in ok:
            b = np.array(rows[j][1])
            if j < i and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.9:
                links[i], links[j] = links[i] + 1, links[j] + 1
                a_root, b_root = find(i), find(j)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {rows[i][0]: (links[i], rows[find(i)][0]) for i in range(len(rows))}


@pytest.mark.parametrize("block", [1000, 60])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "SHARD", 150)
    rows = made_up_vectors(block)
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, node int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table).collect()}
    true = brute_force(rows)
    assert got.keys() == true.keys()
    assert all(got[i][0] <= true[i][0] for i in true)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in true.values())
    assert sum(got[i] == true[i] for i in true) >= 0.97 * len(true)


def test_large_group_of_different_vectors_is_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", 40)
    monkeypatch.setattr(near_vectors, "BLOCK", 300)
    rng = np.random.default_rng(8)
    pairs = np.repeat(rng.normal(size=(300, 32)), 2, axis=0) + rng.normal(size=(600, 32)) * 0.05
    group = rng.normal(size=32) + rng.normal(size=(1000, 32)) * 0.15
    vectors = np.concatenate([pairs, group])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(table).collect()}
    found = np.array([got[i] for i in range(len(vectors))])
    assert (found <= true).all() and true[600:].min() > 900
    assert (found[600:] / true[600:]).mean() >= 0.98 and (found[:600] / true[:600]).mean() >= 0.98


def test_vectors_that_share_no_shard_are_found_by_going_on(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", 15)
    monkeypatch.setattr(near_vectors, "OVERLAP", 1)
    placed, place = [], near_vectors.nearest_shards
    monkeypatch.setattr(near_vectors, "nearest_shards", lambda *args: placed.append(args[3:]) or place(*args))
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(400, 24)), 2, axis=0) + rng.normal(size=(800, 24)) * 0.2
    rows = list(enumerate(vectors.tolist()))
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    true = brute_force(rows)
    assert len(placed) > 1 and placed[:2] == [(0, 1), (1, 2)]
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in true.values())
    assert all(got[i][0] <= true[i][0] for i in true)


def test_chain_is_one_component(spark):
    rows = [(i, [math.cos(i / 3), math.sin(i / 3)]) for i in range(9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table).collect()}
    assert got == {i: (1 if i in (0, 8) else 2, 0) for i in range(9)}


def test_missing_ids_repeats_and_empty_table(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [2.0, 0.1]), (3, [0.0, 1.0]), (None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in near_vectors.near_vectors(table).collect())
    assert got == [(0, 0, 0, False), (0, 2, 1, False), (1, 2, 1, True), (1, 2, 1, True), (3, 0, 3, True)]
    assert near_vectors.near_vectors(table.limit(0)).count() == 0

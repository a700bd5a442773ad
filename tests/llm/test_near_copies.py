"""Near copies: components equal those of a comparison of all pairs of texts."""

import random
import re

from icecap.llm import near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, min(len(words), 1)))}


def components(rows):
    """Smallest id reachable for every row, by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), key), key)
    return [least[find(i)] for i in range(len(rows))]


def made_up_rows(seed, bases=12, copies=25):
    """Random words: each base text with copies that differ in a few places, and odd texts."""
    rng = random.Random(seed)
    texts = []
    for _ in range(bases):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 8, 30, 120]))]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 8)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(400)}"
            texts.append(" ".join(copy))
    texts += [None, "", "  \t\n", "", "alone", "ALONE", "é É", "é é", "one two", "One\x0btwo", "a\x00b c", "x " * 3000]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = {r.doc_id: r for r in near_copies.near_copies(docs, width=2).collect()}
    assert len(got) == len(rows)
    for (key, text), component in zip(rows, components(rows)):
        assert got[key].n_shingles == len(shingles(text))
        assert (got[key].component_id, got[key].kept) == (component, component == key), text


def test_components_equal_comparison_of_all_pairs(spark):
    check(spark, made_up_rows(3))


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 10)
    check(spark, made_up_rows(4, bases=5, copies=50))


def test_isolated_pairs_of_a_large_posting_meet(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 5)
    rng = random.Random(5)
    rows = []
    for pair in range(30):
        signature = [7] + [rng.randrange(1 << 30) for _ in range(near_copies.COORDINATES - 1)]
        rows += [(2 * pair, signature), (2 * pair + 1, signature)]
    classes = spark.createDataFrame(rows, "node long, signature array<int>")
    postings = classes.selectExpr("7L as token", "node")
    got = {(r.node, r.root) for r in near_copies.clusters(postings, classes).collect()}
    assert got == {(i, i - i % 2) for i in range(60)}


def test_scattered_changes_count_more_in_longer_shingles(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [f"other{i}" if i % 20 == 10 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.kept for r in near_copies.near_copies(docs).orderBy("doc_id").collect()] == [True, True]
    assert [r.kept for r in near_copies.near_copies(docs, width=2).orderBy("doc_id").collect()] == [True, False]


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(4, "a b c"), (4, "a b c"), (None, "a b c"), (None, None), (2, "other words"), (2, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_copies.near_copies(docs, width=2).collect())
    assert got == [(0, 0, True), (0, 2, False), (2, 2, True), (2, 2, True), (4, 2, False), (4, 2, False)]
    assert near_copies.near_copies(docs.limit(0), width=2).count() == 0

"""Document scores: exact counts and base scores, and a model that beats them on held-out texts."""

import math
import random
import re
from collections import Counter

from icecap.llm import language_model


def test_scores(spark):
    # Made up for the test: words follow each other in a fixed order most of the time, plus odd texts.
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    texts = []
    for _ in range(500):
        at, text = rng.randrange(40), []
        for _ in range(40):
            text.append(words[at])
            at = (at + 1) % 40 if rng.random() < 0.9 else rng.randrange(40)
        texts.append(" ".join(text))
    texts += [None, "", " \t", "never seen before", "W1 w1\x0bW2", "é É"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, training int")
    got = {r.doc_id: r for r in language_model.score_documents(docs, docs["doc_id"] % 5 > 0).collect()}
    assert len(got) == len(texts)

    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    counts = Counter(t for i, text in enumerate(texts) if i % 5 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        own, r = tokens(text), got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-6) and math.isfinite(r.score) and r.score < 0
    held_out = [r for i, r in got.items() if i % 5 == 0 and i < 500]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_empty_table_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert language_model.score_documents(docs.limit(0), docs["doc_id"] > 0).count() == 0
    unlearnt = language_model.score_documents(docs, docs["doc_id"] > 5).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in unlearnt) == [(1, 0, 0), (3, 0, 0)]

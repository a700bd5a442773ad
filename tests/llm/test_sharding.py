"""Sharding: nearly equal bytes, gapless slots, also with one very common text."""

import zlib
from collections import defaultdict

from icecap.llm import sharding


def test_shards_are_even_and_whole(spark):
    # Made up for the test: a third of the rows share one text; ids repeat and are missing.
    rows = [(i, "same text" if i % 3 == 0 else f"{i} " * (i % 90), "x") for i in range(3000)]
    rows += [(None, None, "x"), (7, "", "x"), (7, "", "x"), (8, "é" * 40, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string")
    got = sharding.shard_documents(docs, shards=8).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(8)) and max(size.values()) - min(size.values()) < 0.02 * sum(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

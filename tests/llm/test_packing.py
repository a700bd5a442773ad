"""Packing: placements are whole, in bounds, gapless, and close to the fewest sequences."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from icecap.llm import packing


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest_bins(sizes, capacity):
    """Exhaustive search with symmetry breaking, for a handful of sizes."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[i] <= capacity:
                place(i + 1, bins[:b] + (bins[b] + sizes[i],) + bins[b + 1:])
        place(i + 1, bins + (sizes[i],))

    place(0, ())
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.choice([10, 15, 24])
        sizes = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 8))), reverse=True)
        counts = Counter(sizes)
        fixed = packing.fix_dominating_sets(counts, capacity)
        left = sorted(counts.elements(), reverse=True)
        assert all(sum(s) <= capacity for s, _ in fixed)
        assert sorted(itertools.chain(left, *(s * n for s, n in fixed)), reverse=True) == sizes
        assert sum(n for _, n in fixed) + (fewest_bins(left, capacity) if left else 0) == fewest_bins(sizes, capacity)


def test_documents_are_packed_whole(spark, tokenizer_path):
    # Texts made up for the test: null, empty, repeated, and longer than a sequence.
    texts = [None, "", "one two three", "one two three", "long text " * 90, "<|endoftext|>", "é" * 40]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = packing.pack_documents(docs, tokenizer_path, capacity=32).collect()
    own = Tokenizer.from_file(tokenizer_path)
    own.encode_special_tokens = True
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [t for p in pieces for t in p.ids] == own.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(p.length == 32 for p in pieces[1:])
        assert [p.start for p in pieces] == [sum(x.length for x in pieces[:k]) for k in range(len(pieces))]
    for pieces in by_sequence.values():
        end = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == end
            end += p.length
        assert end <= 32


def test_empty_table(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_path).count() == 0

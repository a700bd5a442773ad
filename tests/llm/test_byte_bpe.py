"""Byte-level BPE: ids equal an independent encoder's, decoding gives the text back."""

import os
import random

import pytest
import tiktoken

from icecap.llm import byte_bpe

# Texts made up for the test: empty, odd spaces, control strings, many scripts, long runs.
TEXTS = ["", " ", "  \n\n a", "I'll say it's fine", "<|endoftext|> </s>", "naïve Ünïcode 漢字 🙂🙂", "x" * 5000,
         "zqzqzqzq " * 300, "\x00\x01 tab\tend ", "1234567 89", "word", "word"]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_reference_encoder(ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    codec = byte_bpe.ByteBpe(ranks)
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = codec.encode_all(TEXTS)
    assert ids == [other.encode_ordinary(t) for t in TEXTS]
    assert [codec.decode(x).decode() for x in ids] == TEXTS


def test_short_pieces_merge_without_a_heap(ranks_path, monkeypatch):
    """Made-up words: the quick way for short pieces gives the ids of the heap."""
    codec = byte_bpe.ByteBpe(byte_bpe.read_ranks(ranks_path))
    rng = random.Random(3)
    words = ["".join(rng.choices("aaeinorst漢é1", k=rng.randint(1, 30))).encode() for _ in range(3000)]
    monkeypatch.setattr(byte_bpe, "SHORT_PIECE", 0)
    by_heap = [codec.merge(w) for w in words]
    monkeypatch.setattr(byte_bpe, "SHORT_PIECE", 100)
    monkeypatch.setattr(byte_bpe, "heapify", None)
    assert [codec.merge(w) for w in words] == by_heap


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slots.tolist()) == list(range(3000))
    assert (table.lookup(keys) == table.slots).all()


def test_documents_with_nulls_repeats_and_other_columns(spark, ranks_path):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = byte_bpe.encode_documents(docs, ranks_path)
    assert out.columns == ["doc_id", "ids"]
    got = sorted(((r.doc_id or 0), len(r.ids)) for r in out.collect())
    assert got == [(0, 0), (1, 2), (1, 2), (2, 0)]
    assert byte_bpe.round_trip(docs.limit(0), ranks_path).count() == 0

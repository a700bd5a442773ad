"""Chat formatting: packs read back to the conversations, and shared turns are written once."""

import hashlib
import os
from collections import defaultdict

import pytest

from icecap.llm import chat_tree

# Conversations made up for the test: shared beginnings, control strings, and odd rows.
CHATS = {
    1: [("user", "hello there"), ("assistant", "hi <s> </s> [INST] x [/INST] \\ \\n"), ("user", "and now?"), ("assistant", "")],
    2: [("user", "hello there"), ("assistant", "hi <s> </s> [INST] x [/INST] \\ \\n"), ("user", "something else")],
    3: [("user", "hello there")],
    4: [("us\ner</s>", "<|im_end|>\n\\"), ("assistant", "漢字 🙂\n\nnew line")],
    5: [("", "")],
}


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, i, r or None, t or None, 0) for c, chat in CHATS.items() for i, (r, t) in enumerate(chat)]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int").repartition(3)


def test_reads_back_whole(turns, ranks_path):
    told = {r.conv_id: r for r in chat_tree.read_back(*chat_tree.build_packs(turns, ranks_path), ranks_path).collect()}
    assert told.keys() == CHATS.keys()
    for conv, chat in CHATS.items():
        learnt = "".join(t for r, t in chat if r == "assistant")
        r = told[conv]
        assert (r.n_turns, r.loss_chars) == (len(chat), len(learnt))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in chat).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_shared_turns_are_written_once_and_attention_covers_ancestors(turns, ranks_path):
    segments, paths = (x.collect() for x in chat_tree.build_packs(turns.coalesce(1), ranks_path))
    by_place = {(s.pack, s.node): s for s in segments}
    assert len(by_place) == len(segments)
    chats = defaultdict(list)
    for p in sorted(paths, key=lambda p: p.place):
        chats[p.conv_id].append(by_place[p.pack, p.node])
    for chat in chats.values():
        seen, position = set(), 0
        for s in chat:
            assert {i for a, b in s.attends for i in range(a, b)} == seen
            assert s.position == position
            seen |= set(range(s.start, s.start + len(s.ids)))
            position += len(s.ids)


def test_empty_table(turns, ranks_path):
    assert chat_tree.read_back(*chat_tree.build_packs(turns.limit(0), ranks_path), ranks_path).count() == 0

"""Conversations as prefix trees: turns that several conversations share are written once.

A turn is written as ``<s>role``, a line feed, the text and ``</s>``. Control strings
inside roles and texts are escaped with a backslash, so no text can end its own turn and
the original can always be read back.

Conversations are sorted by their turns, so those that begin alike are neighbours. Each
range of them is written as one pack, depth first: a conversation adds only the turns
that the one before it does not share. Every turn carries the position its first token
has in its own conversation and the stretches of the pack that it may attend to: those
of its ancestors. A first turn shared by very many conversations is spread over several
packs and repeated once in each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icecap.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from icecap.llm.common import staged

OPEN, CLOSE = "<s>", "</s>"
#: Strings with a meaning in this or other common chat templates.
CONTROL = re.compile(r"\\|(?<=<)(?=/?s>)|(?<=\[)(?=/?INST\])|(?<=<)(?=\|)")
LEARNT_ROLE = "assistant"


def escaped(text: str) -> str:
    """The text with every control string broken up and every backslash doubled."""
    return CONTROL.sub(lambda m: m.group() + "\\", text)


def unescaped(text: str) -> str:
    """What ``escaped`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def written_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before, in and after the text of a turn."""
    return f"{OPEN}{escaped(role).replace(chr(10), chr(92) + 'n')}\n", escaped(text), CLOSE


def read_turn(segment: str) -> tuple[str, str]:
    """Role and text of a written turn."""
    role, _, text = segment[len(OPEN):-len(CLOSE)].partition("\n")
    role = re.sub(r"\\(\\|n|)", lambda m: "\n" if m.group(1) == "n" else m.group(1), role)
    return role, unescaped(text)


def chained_turns(turns: DataFrame, ranks_path: str) -> DataFrame:
    """Every turn with the digest of its conversation up to it (``node``) and its token ids.

    ``learnt_from`` and ``learnt_to`` bound the tokens that the loss counts: the text of
    each assistant turn. Conversations stream through in order; only a running digest is kept.
    """
    ranks = read_ranks(ranks_path)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        open_, digest, place = object(), b"", 0
        for batch in batches:
            nodes, places, ids, starts, ends = [], [], [], [], []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv != open_:
                    open_, digest, place = conv, b"", 0
                before, inside, after = (codec.encode_ordinary(x) for x in written_turn(role, text))
                digest = hashlib.blake2b(digest + f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
                nodes.append(int.from_bytes(digest[:8], "little", signed=True))
                places.append(place)
                ids.append(before + inside + after)
                starts.append(len(before))
                ends.append(len(before) + (len(inside) if role == LEARNT_ROLE else 0))
                place += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(places, pa.int32()), pa.array(nodes, pa.int64()),
                 pa.array(ids, pa.list_(pa.int32())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["conv_id", "place", "node", "ids", "learnt_from", "learnt_to"])

    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    ordered = clean.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(chain, f"conv_id {kind}, place int, node long, ids array<int>, learnt_from int, "
                                     "learnt_to int")


def build_packs(turns: DataFrame, ranks_path: str) -> tuple[DataFrame, DataFrame]:
    """Write conversations (conv_id, turn, role, text) as packed prefix trees.

    Returns two tables. ``segments``: one row per written turn with ``pack``, ``node``,
    ``start`` (its place in the pack), ``position`` (its first token's position id), ``ids``,
    ``learnt_from``/``learnt_to`` (tokens under the loss) and ``attends`` (stretches of the
    pack before it that it sees). ``paths``: ``conv_id``, ``place``, ``pack`` and ``node`` of
    every turn of every conversation.

    Turns come in the order of ``turn`` (nulls first), then role and text; null roles and
    texts are empty; repeated turns stay; rows without a conv_id form one conversation.
    """
    chained = staged(chained_turns(turns, ranks_path), "chat-turns")
    steps = F.array_sort(F.collect_list(F.struct("place", "node", F.size("ids").alias("n"))))
    paths = chained.groupBy("conv_id").agg(steps.alias("steps")).select(
        "conv_id", F.col("steps.node").alias("path"), F.col("steps.n").alias("lengths"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, end = TaskContext.get().partitionId(), 0
        last: list[int] = []
        stretches: list[tuple[int, int]] = []
        for batch in batches:
            rows = []
            for conv, path, lengths in zip(*(batch.column(i).to_pylist() for i in range(3))):
                shared = 0
                while shared < min(len(path), len(last)) and path[shared] == last[shared]:
                    shared += 1
                stretches = stretches[:shared]
                position = sum(lengths[:shared])
                for place, (node, n) in enumerate(zip(path, lengths)):
                    if place < shared:
                        rows.append((conv, place, pack, node, None, None, None))
                        continue
                    seen: list[list[int]] = []
                    for a, b in stretches:
                        if seen and seen[-1][1] == a:
                            seen[-1][1] = b
                        else:
                            seen.append([a, b])
                    rows.append((conv, place, pack, node, end, position, seen))
                    stretches.append((end, end + n))
                    end, position = end + n, position + n
                last = path
            names = ["conv_id", "place", "pack", "node", "start", "position", "attends"]
            types = [batch.schema.field(0).type, pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                     pa.list_(pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, types)],
                                             names)

    placed = staged(paths.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        lay_out, f"conv_id {kind}, place int, pack int, node long, start long, position long, "
                 "attends array<array<long>>"), "chat-packs")
    written = placed.where("start is not null").select("pack", "node", "start", "position", "attends")
    content = chained.dropDuplicates(["node"]).select("node", "ids", "learnt_from", "learnt_to")
    return written.join(content, "node"), placed.select("conv_id", "place", "pack", "node")


def read_back(segments: DataFrame, paths: DataFrame, ranks_path: str) -> DataFrame:
    """Conversations as the packs tell them: digests of their turns and of all text under the loss.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed of
    each turn), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    bytes_of = {i: token for token, i in read_ranks(ranks_path).items()}

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        open_: list | None = None
        key_type = None

        def told(rows: list[list]) -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*[(c, n, t.hexdigest(), k, x.hexdigest(), z) for c, n, t, k, x, z in rows])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            key_type, done = batch.schema.field(0).type, []
            for conv, ids, low, high in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                if open_ is None or conv != open_[0]:
                    if open_ is not None:
                        done.append(open_)
                    open_ = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                segment = b"".join(bytes_of[i] for i in ids).decode()
                learnt = unescaped(b"".join(bytes_of[i] for i in ids[low:high]).decode())
                role, text = read_turn(segment)
                open_[1] += 1
                open_[2].update(f"{role}\n{text}\n".encode())
                open_[3] += len(learnt)
                open_[4].update(learnt.encode())
                open_[5] += len(segment)
            if done:
                yield told(done)
        if open_ is not None:
            yield told([open_])

    turns = paths.join(segments.select("pack", "node", "ids", "learnt_from", "learnt_to"), ["pack", "node"])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place") \
        .select("conv_id", "place", "ids", "learnt_from", "learnt_to")
    kind = paths.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(tell, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")

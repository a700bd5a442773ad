"""Packing token sequences of bounded length with as little padding as possible.

Texts are tokenised where they lie; only texts longer than a sequence are cut. What
is packed afterwards are lengths, and there are only as many different lengths as a
sequence has places. The packing is therefore planned on the histogram of lengths:

1. Dominance reduction (Martello and Toth): for the longest remaining piece, a set of
   at most two partners is fixed for good when it provably is at least as good as every
   other set that fits beside it. One proof covers all pieces of the same lengths.
2. Best fit, longest first, for what is left.

Each piece then finds its sequence from its length and its number among the pieces of
that length. The numbers come from counts per task, so no piece is shuffled and no
length, however common, gathers in one task.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icecap.llm.byte_bpe import SPLIT_PATTERN, text_slices
from icecap.llm.common import run_of, staged


def read_tokenizer(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level tokenizer file in JSON.

    Such files write each byte as a printable character: printable Latin-1 bytes as
    themselves, the others as the characters from U+0100 on, in byte order.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", [])}
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    return {bytes(byte_of[c] for c in token): i
            for token, i in content["model"]["vocab"].items() if token not in special}


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                     with_ids: bool, id_column: str, text_column: str) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every whole text, each text ended by ``end_id``.

    Of a text that is too long for one sequence, the first piece takes the remainder, so
    all others are full. ``task`` and ``number`` (within task and length) identify a piece.
    """
    ranks = read_tokenizer(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
        task = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for keys, texts in text_slices(batches):
            rows, piece, start, length, digest, number, tokens = [], [], [], [], [], [], []
            for row, text in enumerate(texts):
                ids = np.append(codec.encode_to_numpy(text, disallowed_special=()), end_id).astype("<u4")
                first = len(ids) % capacity or min(len(ids), capacity)
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append(row)
                    piece.append(i)
                    start.append(a)
                    length.append(b - a)
                    digest.append(zlib.crc32(ids[a:b].tobytes()))
                    number.append(seen[b - a])
                    seen[b - a] += 1
                    if with_ids:
                        tokens.append(ids[a:b].astype(np.int32))
            columns = [keys.take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(digest, pa.int64()),
                       pa.array([task] * len(rows), pa.int32()), pa.array(number, pa.int64())]
            names = ["key", "piece", "start", "length", "ids_crc32", "task", "number"]
            if with_ids:
                columns.append(pa.array(tokens, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([T.StructField("key", docs.schema[id_column].dataType),
                           T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
                           T.StructField("task", T.IntegerType()), T.StructField("number", T.LongType())])
    if with_ids:
        schema.add("ids", T.ArrayType(T.IntegerType()))
    return docs.select(docs[id_column].alias("key"), docs[text_column].alias("text")).mapInArrow(cut, schema)


Pattern = tuple[tuple[int, ...], int]


def fix_dominating_sets(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Take sets that provably dominate every alternative out of ``counts``.

    Returns (lengths in one sequence, number of such sequences). A set dominates when
    every other set that fits beside the longest piece could be exchanged for it piece
    by piece. Each test stays true while pieces are taken away, so one test fixes as
    many sequences as the counts allow.
    """
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for longest in sorted(counts, reverse=True):
            while counts[longest] > 0:
                counts[longest] -= 1
                partners = _dominating_partners(counts, capacity - longest)
                counts[longest] += 1
                if partners is None:
                    break
                together = (longest, *partners)
                times = min(counts[x] // n for x, n in Counter(together).items())
                for x in together:
                    counts[x] -= times
                fixed.append((together, times))
                changed = True
        for x in [x for x, n in counts.items() if n == 0]:
            del counts[x]
    return fixed


def _dominating_partners(counts: Counter[int], room: int) -> tuple[int, ...] | None:
    """Partners that are at least as good as any others for ``room``; None if none is proven."""
    fits = sorted(x for x, n in counts.items() if n > 0 and x <= room)
    if not fits:
        return ()
    if fits[-1] == room:
        return (room,)
    least: list[int] = []
    for x in fits:
        least += [x] * min(3 - len(least), counts[x])
        if len(least) == 3:
            break
    largest = fits[-1]
    if len(least) < 2 or least[0] + least[1] > room:
        return (largest,)
    if len(least) == 3 and sum(least) <= room:
        return None
    best_pair = 0
    beside_largest = 0
    for x in fits:
        other = next((y for y in reversed(fits) if x + y <= room and (y != x or counts[x] > 1)), 0)
        if other:
            best_pair = max(best_pair, x + other)
            if other == largest or x == largest:
                beside_largest = max(beside_largest, min(x, other))
    if largest >= best_pair:
        return (largest,)
    if beside_largest:
        larger = [x for x in fits if x > beside_largest]
        two = [x for x in larger for _ in range(min(2, counts[x]))][:2]
        if len(two) < 2 or sum(two) > room:
            return (largest, beside_largest)
    return None


def best_fit(counts: Counter[int], capacity: int) -> list[Pattern]:
    """Best fit, longest first, on counts: every length goes where it leaves least room."""
    open_: dict[int, list[Pattern]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, own in open_.items() if r >= length and own), default=capacity)
            lengths, n = open_[room].pop() if open_.get(room) else ((), left)
            each = room // length
            times = min(n, left // each)
            if times:
                taken = each * times
                open_.setdefault(room - each * length, []).append((lengths + (length,) * each, times))
            else:
                taken, times = left, 1
                open_.setdefault(room - left * length, []).append((lengths + (length,) * left, 1))
            if lengths and n > times:
                open_.setdefault(room, []).append((lengths, n - times))
            left -= taken
    return [own for groups in open_.values() for own in groups]


def plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    One row per run: pieces ``first`` to ``last`` (exclusive) of a length take the
    sequences from ``sequence`` on, one each, at ``offset``.
    """
    left = Counter({k: n for k, n in counts.items() if n})
    patterns = fix_dominating_sets(left, capacity)
    patterns += best_fit(left, capacity)
    rows, used, sequence = [], Counter(), 0
    for lengths, times in patterns:
        offset = 0
        for x in lengths:
            rows.append((x, used[x], used[x] + times, sequence, offset))
            used[x] += times
            offset += x
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   with_ids: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every whole text in sequences of at most ``capacity`` tokens.

    Returns one row per piece: the id column, ``piece``, ``start`` (tokens of the text
    before it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` and, with
    ``with_ids``, ``ids``. Null and empty texts are one end token; repeated rows are packed
    as often as they occur; an empty table gives no rows; other columns are ignored.
    Control strings inside texts are encoded as ordinary text.
    """
    pieces = staged(tokenised_pieces(docs, tokenizer_path, capacity, end_id, with_ids, id_column, text_column),
                    "pieces")
    by_task = staged(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = pieces.join(by_task, ["task", "length"]).withColumn("number", F.col("number") + F.col("before"))
    keep = ["key", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    length, first = runs["length"].to_numpy(np.int64), runs["first"].to_numpy(np.int64)
    sequence, offset = runs["sequence"].to_numpy(np.int64), runs["offset"].to_numpy(np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(of: pd.Series, number: pd.Series) -> pd.DataFrame:
        n = number.to_numpy(np.int64)
        run = run_of(length, first, of.to_numpy(np.int64), n)
        return pd.DataFrame({"sequence_id": sequence[run] + n - first[run], "offset": offset[run]})

    return (numbered.select(*keep, place("length", "number").alias("at"))
            .select(F.col("key").alias(id_column), *keep[1:], "at.sequence_id", "at.offset"))

"""Repair the order of speakers in conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another speaker, deleted or inserted. The least cost
of finishing a conversation depends on the speaker so far and the turns ahead: a vector of
four costs. Less its minimum, only a few such vectors exist, so their changes over every
possible block of turns are tabulated once. A conversation is then read from its end, block by
block, one lookup each. To list the edits, each block is opened again from the vector behind it,
and of several cheapest edits the one whose initial comes first is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icecap.llm.common import staged

RE_ROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
ROLES = "sua"
BLOCK = 3
# What was said last: nothing, system, user or assistant. A turn that is inserted or given
# another speaker has the one speaker that may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
FINISH = (0, 2 * INSERT, INSERT, 0)
# Kinds of turns: 0 must go; 1 to 4 are sound turns of system, user, assistant and others; 5 to
# 8 the same with a text that is cut off.
KINDS = 9


def _kept(said: int, kind: int) -> int | None:
    """What was said last once a turn is kept; None where its speaker may not follow."""
    role = (kind - 1) % 4 + 1
    if role == SYSTEM:
        return SYSTEM if said == NOTHING else None
    return role if role == FOLLOWS[said] else None


def _edits(said: int, kind: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """(initial, least cost from here on, said last) of every edit that uses up a turn."""
    edits = [("D", DELETE + after[said], said)]
    if kind:
        extra = CUT_OFF if kind > 4 else 0
        kept = _kept(said, kind)
        if kept is not None:
            edits.append(("K", extra + after[kept], kept))
        edits.append(("R", extra + RE_ROLE + after[FOLLOWS[said]], FOLLOWS[said]))
    return edits


def costs_before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from before a turn, given those from after it."""
    costs = [min(cost for _, cost, _ in _edits(said, kind, after)) for said in range(4)]
    for said in (USER, ASSISTANT, NOTHING, SYSTEM):
        costs[said] = min(costs[said], INSERT + costs[FOLLOWS[said]])
    return tuple(costs)


class BlockTables:
    """All cost vectors less their minimum, and where each kind and each block of turns leads."""

    def __init__(self):
        vectors, step, added = [FINISH], [], []
        for vector in vectors:
            reached = [costs_before(kind, vector) for kind in range(KINDS)]
            added.append([min(r) for r in reached])
            plain = [tuple(c - min(r) for c in r) for r in reached]
            vectors.extend(dict.fromkeys(p for p in plain if p not in vectors))
            step.append([vectors.index(p) for p in plain])
        self.vectors, self.step, self.added = vectors, np.array(step), np.array(added)
        blocks = np.arange(KINDS ** BLOCK)
        self.block_step = np.repeat(np.arange(len(vectors))[:, None], len(blocks), axis=1)
        self.block_added = np.zeros_like(self.block_step)
        for place in range(BLOCK):  # the last turn of a block is its lowest digit and comes first
            kind = blocks // KINDS ** place % KINDS
            self.block_added += self.added[self.block_step, kind]
            self.block_step = self.step[self.block_step, kind]
        self.walks: dict[tuple[bytes, int, int], tuple[str, int]] = {}

    def _walk(self, kinds: bytes, behind: int, said: int) -> tuple[str, int]:
        """Initials of the cheapest edits over a block, first in order, and what was said last."""
        known = self.walks.get((kinds, behind, said))
        if known:
            return known
        costs = [self.vectors[behind]]
        for kind in reversed(kinds):
            costs.append(costs_before(kind, costs[-1]))
        costs.reverse()
        audit, last = "", said
        for place, kind in enumerate(kinds):
            initial = "I"
            while initial == "I":
                here = costs[place]
                options = [*_edits(last, kind, costs[place + 1]), ("I", INSERT + here[FOLLOWS[last]], FOLLOWS[last])]
                initial, _, last = min(o for o in options if o[1] == here[last])
                audit += initial
        self.walks[kinds, behind, said] = audit, last
        return audit, last

    def cheapest_edits(self, kinds: bytes) -> tuple[int, str]:
        """Least cost of mending a conversation, and the initials of its edits in order."""
        head = len(kinds) % BLOCK
        digits = np.frombuffer(kinds, np.uint8)[head:].reshape(-1, BLOCK).astype(int)
        numbers = digits @ KINDS ** np.arange(BLOCK)[::-1]
        at, cost, behind = 0, 0, []
        for number in numbers[::-1].tolist():
            behind.append(at)
            cost += int(self.block_added[at, number])
            at = int(self.block_step[at, number])
        first = at
        for kind in reversed(kinds[:head]):
            cost += int(self.added[at, kind])
            at = int(self.step[at, kind])
        cost += self.vectors[at][NOTHING]
        part, said = self._walk(kinds[:head], first, NOTHING)
        audit = [part]
        for start in range(head, len(kinds), BLOCK):
            part, said = self._walk(kinds[start:start + BLOCK], behind.pop(), said)
            audit.append(part)
        return cost, "".join(audit) + "I" * (FINISH[said] // INSERT)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _output(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fault counts, cost and edits of each conversation in a stream sorted by conversation and place."""
    tables = BlockTables()

    def summary(conversation, roles: bytearray, faults: bytearray) -> tuple:
        role, fault = np.frombuffer(bytes(roles), np.uint8), np.frombuffer(bytes(faults), np.uint8)
        legal = np.isin(role[:-1] * 4 + role[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        kinds = np.where(fault >= 2, 0, role % 4 + np.where(role == 0, 4, 0) + 4 * fault).astype(np.uint8)
        cost, audit = tables.cheapest_edits(kinds.tobytes())
        return (conversation, int((fault == 2).sum()), int((fault == 3).sum()), int((fault == 1).sum()),
                int((~legal).sum()), cost, audit)

    def conversations() -> Iterator[tuple]:
        current, roles, faults = None, bytearray(), bytearray()
        for conversation, role, fault in _rows(batches):
            if roles and conversation != current:
                yield summary(current, roles, faults)
                roles, faults = bytearray(), bytearray()
            current = conversation
            roles.append(role)
            faults.append(fault)
        if roles:
            yield summary(current, roles, faults)

    yield from _output(conversations(), pa.schema([("conv_id", pa.int64())] + [
        (name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each mended conversation; its edits come before its turns in the stream."""
    def digests() -> Iterator[tuple]:
        current = None
        for conversation, role, text, audit in _rows(batches):
            if audit is not None:
                if current:
                    yield current.finish()
                current = _Mended(conversation, audit)
            else:
                current.add(role, text)
        if current:
            yield current.finish()

    yield from _output(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


class _Mended:
    """Applies edits to turns as they pass by; holds no text."""

    def __init__(self, conversation: int | None, audit: str):
        self.conversation, self.audit, self.at, self.said = conversation, audit, 0, NOTHING
        self.digest, self.gap = hashlib.sha256(), b""

    def write(self, role: str, text: str) -> None:
        self.digest.update(self.gap + f"{role}:{text}".encode())
        self.gap = b"\n"

    def insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            self.said = FOLLOWS[self.said]
            self.write(NAMES[self.said], "")

    def add(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.said = ROLES.index(role[0]) + 1
            self.write(role, text)
        elif edit == "R":
            self.said = FOLLOWS[self.said]
            self.write(NAMES[self.said], text)

    def finish(self) -> tuple:
        self.insert()
        return self.conversation, self.digest.hexdigest()


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and the digest of the mended text of every conversation.

    ``turns`` has conv_id (long), turn, role and text. Rows are taken by turn, nulls first, then by
    role and text; a null role or text counts as one space. A turn is blank, or repeats an
    earlier one, or is cut off (its text doesn't end in ``.``, ``!`` or ``?``); the first that holds
    counts. Turns without conv_id form one conversation. ``conversations`` may name more
    conv_ids to report; those without turns, like empty tables, have zeros and no edits.

    One conversation's turns pass through one task, since a digest runs from start to end, but
    as a stream: a task holds two bytes per turn and the edits, never the texts.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    said = staged(said.withColumn("place", place), "turns")
    content = F.rtrim("text", F.lit(BLANKS))
    light = said.select("conv_id", "place", "role", F.sha2("text", 256).alias("digest"), (content == "").alias("blank"),
                        F.right(content, F.lit(1)).isin(*".!?").alias("ended"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("blank"), 2).when(F.col("again"), 3).when(~F.col("ended"), 1).otherwise(0)
    kinds = light.withColumn("again", again).select(
        "conv_id", "place", F.instr(F.lit(ROLES), F.rpad(F.left("role", F.lit(1)), 1, " ")).alias("role"), fault.alias("fault"))
    judged = staged(kinds.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "fault")
                    .mapInArrow(_judged, "conv_id long, blank long, duplicate long, truncated long, illegal long, "
                                         "cost long, audit string"), "edits")
    none = F.lit(None).cast("string")
    stream = said.select("conv_id", "place", "role", "text", none.alias("audit")).unionByName(
        judged.select("conv_id", F.lit(0).alias("place"), none.alias("role"), none.alias("text"), "audit"))
    digests = (stream.repartition("conv_id").sortWithinPartitions("conv_id", "place")
               .select("conv_id", "role", "text", "audit").mapInArrow(_repaired, "conv_id long, repaired_sha256 string"))
    gaps = said.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    out = ids.distinct()
    for part in (gaps, judged, digests):
        part = part.withColumnRenamed("conv_id", "__id")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("__id")), "left").drop("__id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))

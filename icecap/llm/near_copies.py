"""Near copies by an inverted join on MinHash signature coordinates.

A document's set is its distinct shingles: runs of a few words, five unless told otherwise. Documents with equal sets form one
class, and only classes are compared. A class has a signature of 48 coordinates; two
classes agree in a coordinate with a probability equal to their sets' similarity.

* Every class is posted under its coordinate-value pairs. Values that nobody shares are
  dropped, the others are ordered from rare to common.
* Prefix: classes that agree in at least ``MATCHES`` coordinates share one of their rarest
  ``COORDINATES - MATCHES + 1`` values, so only those are posted for the join. Boilerplate
  that many documents share is common and stays out of it.
* Skip: inside a posting, matches are counted only to join its members up, never to list
  its pairs: each posting passes on at most one link per member. Large postings are dealt
  into blocks that share one centre, another centre in every posting. Where that leaves a
  posting in several clusters, its blocks are compared with each other, but for those
  within its largest cluster.
* The clusters that come out hold every pair above the match threshold. Their members are
  compared on full sets, again in blocks of bounded size, and each block passes on at most
  one confirmed link per member. A class that reaches another by confirmed links shares
  its component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icecap.llm.common import connected_groups, joined_up, over_groups, staged
from icecap.llm.language_id import text_chunks
from icecap.llm.word_hashes import mixed, words

COORDINATES = 48
#: Agreeing coordinates that make a pair a candidate. A pair with similarity 0.8 has fewer
#: with a chance of about one in 10,000.
MATCHES = 27
#: Similarity of a link, in hundredths.
LEAST = 80
#: Members of a posting, and of a cluster, that are compared with each other at once.
BLOCK = 700
#: Shingles that the members of one block may hold together, but for a single longer text.
BLOCK_SHINGLES = 1_000_000

SEEDS = np.random.default_rng(17).integers(1, 1 << 63, (COORDINATES, 2), np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of ``width`` words of every text, as hashes; a shorter text is one shingle."""
    hashes, _, first = words(data, offsets)
    runs = [hashes]
    for i in range(1, width):
        runs.append(mixed(runs[-1][:-1] * np.uint64(0x9FB21C651E98DF25) + hashes[i:]))
    lengths = np.clip(np.diff(first), 1, width)
    return [np.unique(runs[n - 1][a:max(b - n + 1, a)]) for a, b, n in zip(first[:-1], first[1:], lengths)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest of each of the 48 hashes over every set (rows); zeros for empty sets."""
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.zeros((len(sets), COORDINATES), np.uint32)
    full = np.flatnonzero(sizes)
    if len(full):
        joined = np.concatenate(sets)
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        for i, (flip, odd) in enumerate(SEEDS):
            out[full, i] = np.minimum.reduceat(((joined ^ flip) * odd >> np.uint64(32)).astype(np.uint32), starts)
    return out


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal keys."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketched(texts: DataFrame, width: int) -> DataFrame:
    """id, n_shingles, node (key of the set) and signature of every row of (id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch.column(1).fill_null("")):
                sets = shingle_sets(data, offsets, width)
                values = pa.array(signatures(sets).view(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_key(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES, values)],
                    ["id", "n_shingles", "node", "signature"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sketch, f"id {kind}, n_shingles long, node long, signature array<int>")


def prefix_postings(classes: DataFrame) -> DataFrame:
    """token, node: every class under its rarest shared coordinate-value pairs."""
    tokens = classes.select("node", F.posexplode("signature").alias("i", "value")).select(
        "node", (F.shiftleft(F.col("i").cast("long"), 32) + F.col("value")).alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    shared = tokens.join(common, "token").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("n", "token"))).alias("steps"))
    # Values that nobody shares are the rarest, and take their places in the prefix.
    length = F.size("steps") - (MATCHES - 1)
    return shared.where(length > 0).select("node", F.explode(F.slice("steps", F.lit(1), length)).alias("s")) \
        .select(F.col("s.token").alias("token"), "node")


def clusters(postings: DataFrame, classes: DataFrame) -> DataFrame:
    """node, root: classes joined up by enough matching coordinates, directly or through others."""
    tokens = postings.groupBy("token").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.min_by("node", F.xxhash64("node", "token")).alias("centre"))
    dealt = postings.join(tokens, "token")
    own = F.array(F.pmod(F.xxhash64("token", "node"), F.col("blocks").cast("long")).cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = dealt.select("token", "node", F.explode(
        F.when(F.col("node") == F.col("centre"), everywhere).otherwise(own)).alias("block"))

    def join_up(pdf: pd.DataFrame) -> pd.DataFrame | None:
        signature = np.stack(pdf["signature"].to_numpy())
        nodes = pdf["node"].to_numpy()
        matches = (signature == signature[0]).sum(axis=1)
        label = np.where(matches >= MATCHES, 0, -1)
        if len(pdf) > 2 and (label < 0).any():
            equal = np.zeros((len(pdf), len(pdf)), np.uint8)
            for column in signature.T:
                equal += column[:, None] == column
            label = joined_up(equal >= MATCHES)
        some = np.flatnonzero((label >= 0) & (label != np.arange(len(pdf))))
        return pd.DataFrame({"a": nodes[some], "b": nodes[label[some]]}) if len(some) else None

    def compared(dealt: DataFrame, keys: list[str]) -> DataFrame:
        rows = (dealt.join(classes.select("node", "signature"), "node")
                .repartition(*keys).sortWithinPartitions(*keys))
        return rows.mapInPandas(lambda batches: over_groups(batches, keys, join_up), "a long, b long")

    groups = staged(connected_groups(compared(dealt, ["token", "block"])), "posting-groups")
    large = staged(postings.join(tokens.where("blocks > 1").select("token"), "token").join(groups, "node", "left")
                   .select("token", "node", F.coalesce("root", "node").alias("root")), "large-postings")
    parted = staged(large.groupBy("token", "root").agg(F.count("*").alias("n")).groupBy("token").agg(
        F.max_by("root", "n").alias("largest"), F.max("n").alias("inside"), F.sum("n").alias("n"))
        .where("n > inside").select("token", "largest", F.ceil(F.col("inside") / BLOCK).cast("int").alias("joined"),
                                    F.ceil((F.col("n") - F.col("inside")) / BLOCK).cast("int").alias("apart")),
        "parted-postings")
    if parted.isEmpty():
        return groups
    inside, place = F.col("root") == F.col("largest"), F.xxhash64("token", "node")
    own = F.when(inside, F.col("apart") + F.pmod(place, F.col("joined").cast("long"))) \
        .otherwise(F.pmod(place, F.col("apart").cast("long"))).cast("int")
    # Blocks of the largest cluster come last and meet only the others.
    others = F.when(inside, F.sequence(F.lit(0), F.col("apart") - 1)).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("apart") + F.col("joined") - 1), F.col("own")))
    pairs = large.join(parted, "token").withColumn("own", own).withColumn("other", F.explode(others)).select(
        "token", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node")
    more = compared(pairs, ["token", "low", "high"])
    return connected_groups(more.union(groups.select("node", "root")))


def confirmed_links(sets: DataFrame, members: DataFrame) -> DataFrame:
    """a, b: links between cluster members (node, root) whose full sets (node, shingles) are similar enough."""
    sized = staged(members.join(sets, "node"), "cluster-sets")
    blocks = sized.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks").cast("long")).cast("int")
    # Each pair of blocks is one group; a cluster of a single block is a group of its own.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    dealt = (sized.join(blocks, "root").withColumn("own", own).withColumn("other", F.explode(others))
             .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "node", "shingles"))

    def confirm(pdf: pd.DataFrame) -> pd.DataFrame | None:
        if len(pdf) < 2:
            return None
        sizes = pdf["shingles"].map(len).to_numpy(np.int64)
        found, codes, n = np.unique(np.concatenate(pdf["shingles"].to_numpy()), return_inverse=True, return_counts=True)
        shared = n > 1
        column, row = (np.cumsum(shared) - 1)[codes], np.repeat(np.arange(len(pdf)), sizes)
        row, column = row[shared[codes]], column[shared[codes]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(pdf), len(pdf)), np.float32)
        for start in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            holds = np.zeros((len(pdf), 4096), np.float32)
            holds[row[a:b], column[a:b] - start] = 1
            common += holds @ holds.T
        common = np.rint(common).astype(np.int64)
        label = joined_up(100 * common >= LEAST * (sizes[:, None] + sizes - common))
        some = np.flatnonzero(label != np.arange(len(pdf)))
        nodes = pdf["node"].to_numpy()
        return pd.DataFrame({"a": nodes[some], "b": nodes[label[some]]}) if len(some) else None

    keys = ["root", "low", "high"]
    rows = dealt.repartition(*keys).sortWithinPartitions(*keys)
    return rows.mapInPandas(lambda batches: over_groups(batches, keys, confirm), "a long, b long")


def full_sets(texts: DataFrame, width: int) -> DataFrame:
    """node and shingles of every row of (id, text)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(1).fill_null("")):
                sets = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_key(s) for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])

    return texts.mapInArrow(collect, "node long, shingles array<long>")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5) -> DataFrame:
    """Component of every document under links of similarity 0.8 or more between shingles of ``width`` words.

    Returns the id column, ``n_shingles``, ``component_id`` (the smallest id that links
    reach, its own included) and ``kept`` (whether that is the row's own id), one row per
    row of ``docs``. Null, empty and blank texts are linked with nothing. Rows without an
    id can link others but are never kept where a row with one is; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = staged(sketched(texts, width), "sketches")
    classes = staged(rows.where("n_shingles > 0").groupBy("node").agg(
        F.first("signature").alias("signature"), F.min("id").alias("id")), "classes")
    members = staged(clusters(staged(prefix_postings(classes), "postings"), classes), "clusters")
    some = classes.join(members, "node").select(F.col("id").alias("wanted")).distinct()
    sets = full_sets(texts.join(some, F.col("id").eqNullSafe(F.col("wanted")), "left_semi"), width).dropDuplicates(["node"])
    groups = connected_groups(confirmed_links(sets, members))
    placed = rows.select("id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "group", F.coalesce("root", "node"))
    least = placed.where("n_shingles > 0").groupBy("group").agg(F.min("id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id"))
    return placed.join(least, "group", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component.eqNullSafe(F.col("id")), F.lit(False)).alias("kept"))

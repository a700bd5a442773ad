"""Near copies among embeddings by search on a robust-pruned flat graph.

1. Centres from a bounded sample cut the vectors into shards; every vector goes to its
   nearest few, so shards overlap. Centres whose vectors are mostly within range of each
   other share one shard. A shard too large for one task is dealt into blocks.
2. Every block gets a flat graph: a vector keeps its nearest neighbour, drops all others
   that this one is clearly nearer to, and goes on with the next. The adjacency lists that
   a vector has from all its shards are united.
3. Every vector is searched in each of its shards: best-first from the medoid and its own
   neighbours, then onwards from every vector found within range until no more turn up.
   Two blocks of one shard have no common graph and are compared directly.
4. The search goes on across shards: a vector with links to vectors that are at home in
   another shard is compared there as well. Only these newcomers cost work.
5. Found pairs are verified in double precision and counted once, in the first shard where
   both meet. A task passes on one count and one link per vector, never its pairs, so
   a large group of copies costs no more rows than any other vectors.
6. The recall is audited against brute force for a fixed number of vectors. While it is too
   low, every vector also goes to the shards of its next nearest centres; what was found
   before stays.

Equal vectors are one node with a weight.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icecap.llm.common import connected_groups, joined_up, over_groups, staged

log = logging.getLogger(__name__)

#: Vectors per centre, and the most centres; beyond these, shards have more blocks.
SHARD, MOST_CENTRES = 400, 4096
#: Sampled vectors per centre that the centres are fitted on.
SAMPLED = 16
#: Vectors of a shard that are indexed together.
BLOCK = 1000
#: Neighbours kept per vector and block, and how much nearer another neighbour must be to drop one.
DEGREE, SLACK = 24, 1.2
#: Vectors that a search expands before it turns to those in range.
STEPS = 24
#: Shards that every vector is searched in at first.
OVERLAP = 2
#: Vectors whose links are checked by brute force, drawn evenly and once more by their links,
#: and the part of the links that must be found.
AUDITED, RECALL = 1024, 0.98


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Unit vectors as rows, shorter ones filled up with zeros."""
    longest = max(map(len, vectors), default=1)
    width = width or longest
    if len(vectors) and width == longest == min(map(len, vectors)):
        out = np.stack(vectors.to_numpy())
    else:
        out = np.zeros((len(vectors), width))
        for row, v in zip(out, vectors):
            row[:len(v)] = v[:width]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def fit_centres(nodes: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres of about ``SHARD`` vectors each, fitted on at most ``SAMPLED`` vectors per centre.

    Also returns the mean cosine between the sampled vectors of every two centres.
    """
    k = min(MOST_CENTRES, -(-n // SHARD))
    drawn = nodes.orderBy(F.xxhash64("node"), "node").limit(k * SAMPLED).select("vector").toPandas()
    points = matrix(drawn["vector"])
    centres = points[:k]

    def nearest_centre() -> np.ndarray:
        return np.concatenate([(points[i:i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(points), 4096)])

    for _ in range(4):
        own = nearest_centre()
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    own = nearest_centre()
    means = np.zeros_like(centres)
    np.add.at(means, own, points)
    means /= np.maximum(np.bincount(own, minlength=k), 1)[:, None]
    return centres, means @ means.T


def pruned_neighbours(unit: np.ndarray) -> list[np.ndarray]:
    """Neighbours of every row: the nearest first, each standing for all that it is clearly nearer to."""
    apart = np.maximum(2 - 2 * unit @ unit.T, 0).astype(np.float32)
    left = apart.copy()
    np.fill_diagonal(left, np.inf)
    rows = np.arange(len(unit))
    kept: list[list[int]] = [[] for _ in rows]
    for _ in range(min(DEGREE, len(unit) - 1)):
        nearest = left.argmin(axis=1)
        going = np.isfinite(left[rows, nearest])
        if not going.any():
            break
        for i in np.flatnonzero(going):
            kept[i].append(nearest[i])
        left[apart[nearest] * np.float32(SLACK ** 2) <= apart] = np.inf
        left[rows, nearest] = np.inf
    return [np.array(x, np.int64) for x in kept]


def search(unit: np.ndarray, edges: np.ndarray, starts: list[int], least: float) -> np.ndarray:
    """Which rows (columns) a search for every row finds within range of it.

    It starts from the given rows and from the row's own neighbours.
    """
    n = len(unit)
    rows = np.arange(n)
    seen, within = np.eye(n, dtype=bool), np.zeros((n, n), bool)
    ahead = np.full((n, n), -np.inf, np.float32)

    def reach(new: np.ndarray) -> None:
        a, b = np.nonzero(new & ~seen)
        for i in range(0, len(a), 100_000):
            p, q = a[i:i + 100_000], b[i:i + 100_000]
            near = np.einsum("ij,ij->i", unit[p], unit[q])
            seen[p, q], within[p, q], ahead[p, q] = True, near >= least, near

    reach(edges)
    first = np.zeros((n, n), bool)
    first[:, starts] = True
    reach(first)
    for _ in range(min(STEPS, n - 1)):
        best = ahead.argmax(axis=1)
        ahead[rows, best] = -np.inf
        reach(edges[best])
    links = edges.astype(np.float32)
    done = np.zeros((n, n), bool)
    while len(todo := np.flatnonzero((within & ~done).any(axis=1))):
        new = np.zeros((n, n), bool)
        new[todo] = (within & ~done)[todo].astype(np.float32) @ links > 0
        done |= within
        reach(new)
    return within


def nearest_shards(nodes: DataFrame, centres: np.ndarray, shard_of: np.ndarray, first: int, last: int) -> DataFrame:
    """node, home (shard of the nearest centre) and fresh (shards of the nearest centres from first to last)."""
    @F.pandas_udf("array<int>")
    def ranked(vectors: pd.Series) -> pd.Series:
        near = matrix(vectors, centres.shape[1]) @ centres.T
        return pd.Series(list(shard_of[np.argsort(-near, axis=1, kind="stable")[:, :last]].astype(np.int32)))

    return nodes.select("node", ranked("vector").alias("ranked")).select(
        "node", F.col("ranked")[0].alias("home"),
        F.array_distinct(F.slice("ranked", first + 1, last - first)).alias("fresh"))


def in_blocks(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """Nodes once per shard and its number of blocks, for all shards that a node is new in."""
    each = places.withColumn("shard", F.explode(F.array_union("before", "fresh"))).withColumn(
        "new", F.array_contains("fresh", F.col("shard")))
    sizes = each.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
                                      F.max("new").alias("any_new")).where("any_new").drop("any_new")
    return each.join(F.broadcast(sizes), "shard").join(nodes, "node").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks").cast("long")).cast("int"))


def with_neighbours(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """Adds ``near``: the neighbours that a node has in the graphs of all its shards."""
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        unit, own = matrix(pdf["vector"]), pdf["node"].to_numpy()
        return pd.DataFrame({"node": own, "near": [own[x] for x in pruned_neighbours(unit)]})

    blocks = in_blocks(nodes, places).select("shard", "block", "node", "vector").repartition("shard", "block") \
        .sortWithinPartitions("shard", "block")
    graph = blocks.mapInPandas(lambda b: over_groups(b, ["shard", "block"], build), "node long, near array<long>") \
        .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return nodes.join(graph, "node")


def among(sets: pd.Series) -> np.ndarray:
    """Rows by distinct members: 1 where the row's set holds the member."""
    sizes = sets.map(len).to_numpy()
    members, at = np.unique(np.concatenate([*sets, np.empty(0, np.int32)]), return_inverse=True)
    out = np.zeros((len(sets), len(members)), np.float32)
    out[np.repeat(np.arange(len(sets)), sizes), at] = 1
    return out


def linked_nodes(nodes: DataFrame, places: DataFrame, least: float) -> DataFrame:
    """Links that nodes have through the shards they are new in.

    ``places`` has per node its ``home``, the shards it was searched in ``before`` and the
    ``fresh`` ones. Returns node, links (weight of all nodes newly found within range), root
    (a node that it reaches) and ahead (homes of the found nodes that it hasn't been in).
    """
    def find(pdf: pd.DataFrame) -> pd.DataFrame:
        shard, low, high = (pdf[c].iloc[0] for c in ("shard", "low", "high"))
        unit, own, block = matrix(pdf["vector"]), pdf["node"].to_numpy(), pdf["block"].to_numpy()
        new = pdf["new"].to_numpy()
        if low != high or not new.all():
            found = np.zeros((len(pdf), len(pdf)), bool)
            found[new] = unit[new] @ unit.T >= least
        else:
            order = np.argsort(own)
            edges = np.zeros((len(pdf), len(pdf)), bool)
            ends = np.concatenate(pdf["near"].to_numpy())
            begins = np.repeat(np.arange(len(pdf)), pdf["near"].map(len))
            at = order[np.minimum(np.searchsorted(own, ends, sorter=order), len(own) - 1)]
            edges[begins[own[at] == ends], at[own[at] == ends]] = True
            edges |= edges.T
            medoid = (unit @ unit.sum(axis=0)).argmax()
            found = search(unit, edges, [medoid], least)
        found |= found.T
        np.fill_diagonal(found, False)
        length = pdf["vector"].map(len).to_numpy()
        found &= length[:, None] == length
        if low != high:
            found &= block[:, None] != block
        # A pair counts in one place: the first shard that both are in, unless they met before.
        before = among(pdf["before"])
        sooner = among(pd.Series([s[s < shard] for s in pdf["shards"]]))
        found &= (before @ before.T == 0) & (sooner @ sooner.T == 0)
        homes, at = np.unique(pdf["home"], return_inverse=True)
        led = found.astype(np.float32) @ np.eye(len(homes), dtype=np.float32)[at] > 0
        ahead = [np.setdiff1d(homes[x], s) if x.any() else homes[:0] for x, s in zip(led, pdf["shards"])]
        out = pd.DataFrame({"node": own, "links": found @ pdf["weight"].to_numpy(np.int64),
                            "root": own[joined_up(found)], "ahead": ahead})
        return out[out["links"] > 0]

    keys = ["shard", "low", "high"]
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    groups = (in_blocks(nodes, places).withColumn("other", F.explode(others))
              .select("shard", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "node", "vector", "weight", "near", "home", "new", "before",
                      F.array_union("before", "fresh").alias("shards"))
              .repartition(*keys).sortWithinPartitions(*keys))
    return groups.mapInPandas(lambda b: over_groups(b, keys, find), "node long, links long, root long, ahead array<int>")


def moved_on(places: DataFrame, further: DataFrame) -> DataFrame:
    """Places after a search: its shards are done, those in ``further`` (node, ahead) are next."""
    ahead = further.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("ahead"))).alias("ahead"))
    done = F.array_union("before", "fresh")
    return places.join(ahead, "node", "left").select(
        "node", "home", done.alias("before"),
        F.coalesce(F.array_except("ahead", done), F.array().cast("array<int>")).alias("fresh"))


def audited_recall(nodes: DataFrame, found: DataFrame, least: float) -> float:
    """Part of the links of drawn nodes that ``found`` counts; all nodes are compared with them.

    The lowest of three means: over nodes drawn evenly, over the same with less weight the
    more links a node has, and over nodes drawn in proportion to their links. So neither a
    large group hides what is missed elsewhere, nor the others what is missed in it.
    """
    evenly = nodes.orderBy(F.xxhash64("node", F.lit("audit")), "node").limit(AUDITED)
    chance = (F.pmod(F.xxhash64("node", F.lit("links")), F.lit(1 << 40)) + 1) / float(1 << 40)
    by_links = nodes.join(found.where("links > 0").orderBy(-F.log(chance) / F.col("links"), "node").limit(AUDITED)
                          .select("node"), "node")
    drawn = evenly.withColumn("even", F.lit(1)).unionByName(by_links.withColumn("even", F.lit(0))).groupBy("node").agg(
        F.first("vector").alias("vector"), F.max("even").alias("even"), F.min("even").alias("uneven")).toPandas()
    even, by_link = (set(drawn["node"][drawn[c] == v]) for c, v in (("even", 1), ("uneven", 0)))
    wanted, length = matrix(drawn["vector"]), drawn["vector"].map(len).to_numpy()
    own = drawn["node"].to_numpy()

    def count(batches):
        total = np.zeros(len(own), np.int64)
        for pdf in batches:
            width = max(wanted.shape[1], pdf["vector"].map(len).max())
            filled = np.pad(wanted, ((0, 0), (0, width - wanted.shape[1])))
            near = (filled @ matrix(pdf["vector"], width).T >= least) & (length[:, None] == pdf["vector"].map(len).to_numpy())
            total += (near & (own[:, None] != pdf["node"].to_numpy())) @ pdf["weight"].to_numpy(np.int64)
        yield pd.DataFrame({"node": own, "true_links": total})

    true = nodes.mapInPandas(count, "node long, true_links long").groupBy("node").agg(F.sum("true_links").alias("true_links"))
    checked = true.where("true_links > 0").join(found, "node", "left").select(
        "node", "true_links", F.coalesce("links", F.lit(0)).alias("links")).toPandas()
    part, weight = checked["links"] / checked["true_links"], 1 / checked["true_links"]
    in_even, in_links = checked["node"].isin(even), checked["node"].isin(by_link)
    means = [np.average(part[rows], weights=w[rows]) for rows, w in
             ((in_even, weight), (in_even, weight * 0 + 1), (in_links, weight * 0 + 1)) if rows.any()]
    return min(means, default=1.0)


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 least: float = 0.9) -> DataFrame:
    """Links with cosine ``least`` or more, and what they connect, for every row.

    Returns the id column, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (whether that is its own).
    Vectors that are null, empty or zero, or have null or non-finite components, link with
    nothing, as do vectors of different lengths. Repeated rows link with each other; an
    empty table gives no rows.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)
    rows = rows.select(F.col(id_column).alias("id"), F.when(sound, vector).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = staged(rows.dropna(subset=["node"]).groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("weight")), "vectors")
    n = nodes.count()
    centres, alike = fit_centres(nodes, n) if n else (np.ones((1, 1)), np.ones((1, 1)))
    shard_of, width = joined_up(alike >= least), OVERLAP
    places = staged(nearest_shards(nodes, centres, shard_of, 0, width).withColumn(
        "before", F.array().cast("array<int>")), "vector-places")
    nodes = staged(with_neighbours(nodes, places), "vector-graph")
    found = staged(linked_nodes(nodes, places, least), "vector-links")
    last = found
    while True:
        places = staged(moved_on(places, last), "vector-places")
        found = found.unionByName(staged(linked_nodes(nodes, places, least), "vector-links"))
        links = staged(nodes.select("node", F.lit(0).cast("long").alias("links")).unionByName(
            found.select("node", "links")).groupBy("node").agg(F.sum("links").alias("links")), "link-counts")
        recall = audited_recall(nodes, links, least)
        if recall >= RECALL or width >= len(centres):
            break
        last = nearest_shards(nodes, centres, shard_of, width, 2 * width).withColumnRenamed("fresh", "ahead")
        width *= 2
    if recall < RECALL:
        log.warning("%.1f %% of the audited links were found", 100 * recall)
    groups = connected_groups(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = (rows.select("id", "node").join(links.join(nodes.select("node", "weight"), "node"), "node", "left")
              .join(groups, "node", "left").withColumn("group", F.coalesce("root", "node")))
    smallest = placed.dropna(subset=["group"]).groupBy("group").agg(F.min("id").alias("least"))
    component = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("least"))
    return placed.join(smallest, "group", "left").select(
        F.col("id").alias(id_column), F.coalesce(F.col("links") + F.col("weight") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))

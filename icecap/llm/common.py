"""Helpers shared by the corpus operators: staging, row streams, connected groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icecap.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts lineage without tying rows to an executor: a lost executor costs
    a re-read, never a recomputation of everything before.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def over_groups(batches: Iterator[pd.DataFrame], keys: list[str],
                fn: Callable[[pd.DataFrame], pd.DataFrame | None]) -> Iterator[pd.DataFrame]:
    """Call ``fn`` for every run of rows with equal ``keys`` in a sorted stream.

    For use in ``mapInPandas`` after ``repartition(*keys).sortWithinPartitions``:
    many small groups cost one function call each instead of one Arrow stream
    each. Only the open group is held back between batches.
    """
    kept: list[pd.DataFrame] = []
    last = None
    for pdf in batches:
        if not len(pdf):
            continue
        columns = [pdf[k].to_numpy() for k in keys]
        change = columns[0][1:] != columns[0][:-1]
        for c in columns[1:]:
            change |= c[1:] != c[:-1]
        cuts = [0, *(change.nonzero()[0] + 1), len(pdf)]
        out = []
        if kept and tuple(c[0] for c in columns) != last:
            out.append(fn(pd.concat(kept, ignore_index=True)))
            kept = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = pdf.iloc[a:b]
            if b == len(pdf):
                kept.append(part)
            elif kept:
                out.append(fn(pd.concat([*kept, part], ignore_index=True)))
                kept = []
            else:
                out.append(fn(part.reset_index(drop=True)))
        last = tuple(c[-1] for c in columns)
        out = [x for x in out if x is not None and len(x)]
        if out:
            yield pd.concat(out, ignore_index=True)
    if kept:
        end = fn(pd.concat(kept, ignore_index=True))
        if end is not None and len(end):
            yield end


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every node of an undirected graph.

    ``links`` has long columns ``a`` and ``b``. Returns ``node`` and ``root``
    for every node with a link to another. Alternates two star contractions:
    each node's larger, then smaller neighbours are linked to its smallest
    neighbour, until every link points at a root. The work per pass is a
    grouped minimum and a join, so a node with very many links is pre-aggregated;
    only one number per pass reaches the driver.
    """
    edges = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small_least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = staged(large.join(small_least, "u")
                       .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                               F.col("m").alias("v")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
        before = tuple(state)


def joined_up(linked: np.ndarray) -> np.ndarray:
    """Smallest index that each row of a symmetric link matrix can reach."""
    label = np.arange(len(linked))
    while True:
        reached = np.minimum(np.where(linked, label, len(linked)).min(axis=1), label)
        reached = np.minimum(reached, reached[reached])
        if (reached == label).all():
            return label
        label = reached


def run_of(first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Index of the last pair (first, second) at or before each pair (a, b); -1 before all.

    The pairs must be sorted by ``first``, then ``second``.
    """
    low, high = np.searchsorted(first, a, "left"), np.searchsorted(first, a, "right")
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at_or_before = open_ & (second[np.minimum(middle, len(second) - 1)] <= b)
        low, high = np.where(at_or_before, middle + 1, low), np.where(open_ & ~at_or_before, middle, high)
    return low - 1

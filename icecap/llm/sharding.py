"""Shards of nearly equal size by range partitioning on sampled splitters.

Rows are ordered by a hash of their text, then by id, so equal texts are neighbours
and the order says nothing about source or age. A size-weighted sample of the keys
gives quantile boundaries for many small ranges; the exact size of every range is then
counted, and ranges that came out overfull are subdivided by a sample of their own. A
very common text is cut by id in the same way, so no range can hold too much. Running
totals inside the ranges, shifted by the sizes of the ranges before, place every row
exactly: only the splitters and one total per range pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icecap.llm.common import run_of, staged

#: Keys drawn for every range; more draws make ranges more even.
DRAWS = 8
#: A range is overfull beyond this many times the mean size.
OVERFULL = 2.0
#: Equal texts stay in one shard up to this part of a shard's size.
TOGETHER = 1 / 8

LOWEST = np.iinfo(np.int64).min


def draw_keys(rows: DataFrame, n: int) -> list[tuple[int, int]]:
    """``n`` keys (key, tie), drawn without replacement with chances in proportion to size."""
    chance = (F.pmod(F.xxhash64("tie", "key", F.lit("draw")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = rows.select("key", "tie", (F.log(chance) / F.col("size")).alias("order"))
    return [(r["key"], r["tie"]) for r in drawn.orderBy(F.desc("order"), "key", "tie").limit(n).collect()]


def boundaries(keys: list[tuple[int, int]], every: int) -> list[tuple[int, int]]:
    """Every so many-th sampled key; a text drawn only once is never cut."""
    keys = sorted(keys)
    drawn = pd.Series([k for k, _ in keys]).value_counts() if keys else {}
    return [(k, t if drawn[k] > 1 else LOWEST) for k, t in keys[every::every]]


def with_range(rows: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    """Number of the range that each row's key falls into."""
    first = np.array([k for k, _ in bounds], np.int64)
    second = np.array([t for _, t in bounds], np.int64)

    @F.pandas_udf("int")
    def locate(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series(run_of(first, second, key.to_numpy(np.int64), tie.to_numpy(np.int64)) + 1)

    return rows.withColumn("range", locate("key", "tie") if bounds else F.lit(0))


def even_ranges(rows: DataFrame, ranges: int) -> tuple[list[tuple[int, int]], list]:
    """Boundaries of ranges none of which is overfull, and each range's size and row count."""
    bounds = sorted(set(boundaries(draw_keys(rows, ranges * DRAWS), DRAWS)))
    while True:
        totals = (with_range(rows, bounds).groupBy("range")
                  .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
        limit = OVERFULL * sum(t["size"] for t in totals) / ranges
        over = [t["range"] for t in totals if t["size"] > limit and t["n"] > 1]
        if not over:
            return bounds, totals
        inside = with_range(rows, bounds).where(F.col("range").isin(over))
        more = sorted(set(bounds) | set(draw_keys(inside, len(over) * DRAWS)))
        if more == bounds:
            return bounds, totals
        bounds = more


def shard_documents(docs: DataFrame, shards: int = 40, id_column: str = "doc_id",
                    text_column: str = "text", row_bytes: int = 16) -> DataFrame:
    """Assign every row to one of ``shards`` shards of nearly equal bytes.

    Returns the id column, ``size`` (UTF-8 bytes of the text plus ``row_bytes``),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).
    Null texts count as empty ones. Equal texts share a shard unless together they are a
    large part of one. Repeated rows keep a slot each; rows without an id come first among
    equal texts; an empty table gives no rows.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = staged(docs.select(
        docs[id_column].alias("id"), F.coalesce(docs[id_column].cast("long"), F.lit(LOWEST)).alias("tie"),
        F.xxhash64(text).alias("key"), (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "shard-keys")
    spark = docs.sparkSession
    ranges = max(4 * shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds, totals = even_ranges(rows, ranges)
    total = sum(t["size"] for t in totals) or 1
    offsets, size, n = [], 0, 0
    for t in sorted(totals, key=lambda t: t["range"]):
        offsets.append((t["range"], size, n))
        size, n = size + t["size"], n + t["n"]
    shifts = spark.createDataFrame(offsets, "range int, size_before long, rows_before long")

    own = Window.partitionBy("range").orderBy("key", "tie")
    text_rows = Window.partitionBy("range", "key")
    placed = (with_range(rows, bounds)
              .withColumn("end", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("row", F.row_number().over(own))
              .withColumn("same", F.sum("size").over(text_rows))
              .withColumn("same_end", F.max("end").over(text_rows))
              .join(F.broadcast(shifts), "range"))
    middle = F.when(F.col("same") <= TOGETHER * total / shards, F.col("same_end") - F.col("same") / 2) \
        .otherwise(F.col("end") - F.col("size") / 2) + F.col("size_before")
    placed = staged(placed.select(
        "id", "size", "text_crc32", (F.col("row") + F.col("rows_before")).alias("row"),
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard")), "shards")
    starts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))

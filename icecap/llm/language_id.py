"""Language of a text by Bayesian fusion of its wording with what surrounds it.

Four kinds of evidence are combined as log probabilities:

* the text: byte trigrams under one multinomial model per language, trained on labelled
  texts. Neighbouring trigrams are not independent, so their sum counts like the square
  root of their number;
* the declared language of the markup, weighted by how often that declaration agrees
  with texts of each language;
* the host's own mix of languages, smoothed towards its domain's, that towards its
  address suffix's, and that towards the mix of all rows.

A text is in none of the languages when even the best one explains the trigrams of its
words worse than chance would, each bucket being as likely as any other.

The last two are learned from all rows by grouped aggregation on the texts' own
verdicts, so a declaration that is always "en" carries no weight, and a host with few
pages says little. Trigrams are hashed into a fixed number of buckets: the model's size
depends on the languages, not on the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icecap.llm.common import staged

BUCKETS = 1 << 14
#: Pseudo-rows by which a host (or domain, or suffix) is drawn towards the level above.
SMOOTHING = 20.0
#: Bytes of text worked on at once.
CHUNK_BYTES = 1_000_000
#: Bytes of words: letters, spaces and all of other scripts.
PLAIN = np.array([b >= 128 or chr(b).isalpha() or chr(b).isspace() for b in range(256)])


def next_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte after each byte, and the one after that; zero beyond the end of each text."""
    second, third = np.append(data[1:], 0)[:len(data)], np.append(data[2:], [0, 0])[:len(data)]
    ends, lengths = offsets[1:], np.diff(offsets)
    second[ends[lengths > 0] - 1] = third[ends[lengths > 0] - 1] = third[ends[lengths > 1] - 2] = 0
    return second, third


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that starts at each byte of each text; A-Z in lower case."""
    mixed = np.zeros(len(data), np.uint32)
    for part in (data, *next_bytes(data, offsets)):
        low = np.where((part >= 65) & (part <= 90), part + 32, part)
        mixed = mixed * np.uint32(65_599) + low.astype(np.uint32)
    return (mixed * np.uint32(2_654_435_761)) >> np.uint32(32 - 14)


def text_chunks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, their joined UTF-8 bytes and the offsets of their texts, about a megabyte at a time."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield slice(at, end), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's bytes; 0 for empty texts."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class TextModel:
    """Log probability of every trigram bucket in every language."""

    languages: list[str]
    table: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tempered log likelihood of each text (rows) in each language (columns)."""
        buckets = trigram_buckets(data, offsets)
        sums = np.stack([sums_by_text(own[buckets], offsets) for own in self.table], axis=1)
        return sums / np.sqrt(np.maximum(np.diff(offsets), 1))[:, None]

    def fit(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean log likelihood of each text's trigrams without digits and signs, in its best language."""
        second, third = next_bytes(data, offsets)
        plain = PLAIN[data] & PLAIN[second] & PLAIN[third]
        buckets = trigram_buckets(data, offsets)
        sums = np.stack([sums_by_text(np.where(plain, own[buckets], 0), offsets) for own in self.table], axis=1)
        return sums.max(axis=1) / np.maximum(sums_by_text(plain, offsets), 1)


def train_text_model(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> TextModel:
    """Count trigrams of all labelled texts by language; rows without text or label are left out."""
    rows = labelled.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text")) \
        .dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, codes = np.unique(np.array(batch.column(0).to_pylist()), return_inverse=True)
            for rows_, data, offsets in text_chunks(batch.column(1)):
                own = np.repeat(codes[rows_], np.diff(offsets)) * BUCKETS + trigram_buckets(data, offsets)
                counts = np.bincount(own, minlength=len(langs) * BUCKETS).reshape(len(langs), BUCKETS)
                for lang, n in zip(langs, counts):
                    totals[lang] = totals.get(lang, 0) + n
        for lang, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                              pa.array(n[seen], pa.int64())], ["lang", "bucket", "n"])

    counted = (rows.mapInArrow(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counted["bucket"]] += counted["n"]
    return TextModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def host_of(url: Column) -> Column:
    """Host of an address in lower case, without ``www.``; null where there is none."""
    host = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def identify(rows: DataFrame, model: TextModel, key: str, text: Column, declared: Column | None = None,
             host: Column | None = None, least: float = 0.5) -> DataFrame:
    """Language of every row.

    Returns ``key``, ``language`` (null where no language reaches probability ``least`` or
    the text has no words in any of them), ``confidence``, ``text_language`` (wording alone), ``declared``
    and ``host``. Missing declarations and hosts count as values of their own. Repeated rows
    stay repeated; an empty table gives no rows.
    """
    none = F.lit("")
    rows = rows.select(F.col(key).alias("key"), text.alias("text"),
                       F.coalesce(F.lower(F.substring(none if declared is None else declared, 1, 2)), none).alias("declared"),
                       F.coalesce(none if host is None else host, none).alias("host"))
    languages = model.languages

    @F.pandas_udf("scores array<double>, fit double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        parts = list(text_chunks(pa.array(texts.fillna(""), pa.large_string())))
        return pd.DataFrame({"scores": [x for _, data, offsets in parts for x in model.scores(data, offsets)],
                             "fit": [x for _, data, offsets in parts for x in model.fit(data, offsets)]})

    def best(scores: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, languages)),
                            F.array_position(scores, F.array_max(scores)).cast("int"))

    if not languages:
        return rows.select(F.col("key").alias(key), F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("confidence"), F.lit(None).cast("string").alias("text_language"),
                           "declared", "host")
    letters = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False))
    scored = rows.select("key", "declared", "host", letters.alias("letters"), judged("text").alias("text"))
    scored = staged(scored.select(
        "key", "declared", "host", (F.col("letters") & (F.col("text.fit") >= -float(np.log(BUCKETS)))).alias("known"),
        "text.scores").withColumn("text_language", F.when(F.col("known"), best(F.col("scores")))), "language-scores")
    learnt = scored.where("known")

    # Counts of languages per host lead up to those per domain, suffix and in all.
    per_host = staged(learnt.groupBy("host").agg(*[
        F.sum((F.col("text_language") == x).cast("double")).alias(f"n{i}") for i, x in enumerate(languages)])
        .withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}), "host-counts")
    names = [f"n{i}" for i in range(len(languages))]

    def shares(level: str, above: DataFrame, *keep: str) -> DataFrame:
        """Mix of languages of each value of ``level``, drawn towards the mix ``p`` of the level above."""
        counts = per_host.groupBy(level, *keep).agg(*[F.sum(n).alias(n) for n in names])
        total = sum((F.col(n) for n in names), F.lit(SMOOTHING))
        mix = F.array(*[(F.col(n) + SMOOTHING * F.col("p")[i]) / total for i, n in enumerate(names)])
        joined = counts.join(above, keep[0]) if keep else counts.crossJoin(F.broadcast(above))
        return joined.select(level, mix.alias("p"))

    sums = per_host.agg(*[F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in names]).first()
    overall = (np.array([sums[n] for n in names]) + 1) / (sum(sums[n] for n in names) + len(names))
    everywhere = rows.sparkSession.createDataFrame([(overall.tolist(),)], "p array<double>")
    by_suffix = shares("suffix", everywhere)
    by_domain = shares("domain", by_suffix, "suffix")
    priors = shares("host", by_domain, "domain")

    # How often each declaration is made for texts of each language.
    agreed = learnt.groupBy("text_language", "declared").agg(F.count("*").alias("n"))
    codes = agreed.groupBy("declared").agg(*[
        F.sum(F.when(F.col("text_language") == x, F.col("n")).otherwise(0)).alias(n) for x, n in zip(languages, names)])
    said = codes.select("declared", F.array(*[
        F.log((F.col(n) + 0.5) / F.lit(float(sums[n]) + 1.0)) for n in names]).alias("said"))

    fused = scored.join(priors, "host", "left").join(said, "declared", "left")
    level = [F.col("scores")[i] + F.coalesce(F.log(F.col("p")[i]), F.lit(float(np.log(overall[i]))))
             + F.coalesce(F.col("said")[i], F.lit(0.0)) for i in range(len(languages))]
    fused = fused.withColumn("fused", F.array(*level))
    odds = F.aggregate("fused", F.lit(0.0), lambda s, x: s + F.exp(x - F.array_max("fused")))
    sure = F.when(F.col("known"), 1 / odds).otherwise(0.0)
    return fused.select(
        F.col("key").alias(key), F.when(sure >= least, best(F.col("fused"))).alias("language"),
        sure.alias("confidence"), "text_language", F.nullif("declared", F.lit("")).alias("declared"),
        F.nullif("host", F.lit("")).alias("host"))


def page_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """The ``lang`` attribute of a page's root element; empty where it has none."""
    return F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1)

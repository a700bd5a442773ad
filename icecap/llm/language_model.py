"""Log-bilinear language model: normalised log probabilities of every token of every text.

Counting comes first: every token of the training texts is counted, and the counts stay
a distributed table. The commonest tokens are units of their own, all others share a unit
with the tokens that end alike. Then

    P(token | two tokens before) = P(unit | units of the two before) * P(token | unit)

The first factor is a log-bilinear model: a context is the sum of its units' vectors, each
turned by a matrix for its place; its product with every unit's vector, through a softmax
over all units, gives the probability. It is trained in numpy with noise-contrastive
estimation: every task passes once over all its own training tokens, and the tasks'
parameters are averaged by the tokens they saw. The second factor is the token's count
within its unit, each count raised by one, with one place left for unseen tokens.

Counts of the ``COMMON`` most frequent tokens travel with the tasks; the others are joined
by token, and as they are rare, no key of that join is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icecap.llm.common import staged
from icecap.llm.language_id import text_chunks
from icecap.llm.word_hashes import words

OWN_UNITS = 192
ENDINGS = 64
UNITS = OWN_UNITS + ENDINGS
#: At most so many tokens have their counts sent to every task.
COMMON = 1 << 16
WIDTH = 16
BATCH = 2048
NOISE = 64
RATE = 0.1
#: Hash that stands for the end of a text.
END = np.uint64(0x0E0D)
COUNTED = 2_000_000


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token, an end after each text, and each text's first token."""
    hashes, ends, first = words(data, offsets)
    last = data[ends - 1].astype(np.int64)
    before = np.where(ends > 1, data[np.maximum(ends - 2, 0)], 0).astype(np.int64)
    ending = (last * 31 + before * 7) % ENDINGS
    texts = len(offsets) - 1
    at = first[1:]
    return (np.insert(hashes, at, np.full(texts, END)), np.insert(ending, at, np.zeros(texts, np.int64)),
            first + np.arange(texts + 1))


def count_tokens(texts: DataFrame) -> DataFrame:
    """(token, ending, n) over all rows of a text column; null texts are one end token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            token, ending, n = (np.concatenate(x) for x in zip(*kept))
            token, at, own = np.unique(token, return_index=True, return_inverse=True)
            return token, ending[at], np.bincount(own, n, len(token)).astype(np.int64)

        def rows(own: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(own[0].view(np.int64)), pa.array(own[1].astype(np.int32)),
                                               pa.array(own[2])], ["token", "ending", "n"])

        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0).fill_null("")):
                token, ending, _ = tokens(data, offsets)
                token, at, n = np.unique(token, return_index=True, return_counts=True)
                kept.append((token, ending[at], n))
                size += len(token)
                if size > COUNTED:
                    kept = [merged()]
                    size = len(kept[0][0])
                    if size > COUNTED // 2:
                        yield rows(kept.pop())
                        size = 0
        if kept:
            yield rows(merged())

    counted = texts.mapInArrow(count, "token long, ending int, n long")
    return counted.groupBy("token").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Totals of the training tokens and the counts of the commonest ones."""

    total: int
    distinct: int
    common: np.ndarray
    counts: np.ndarray
    unit_of_common: np.ndarray
    unit_total: np.ndarray
    unit_distinct: np.ndarray

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit of every token, and its place among the common ones (-1: not one of them)."""
        at = np.minimum(np.searchsorted(self.common, hashes), max(len(self.common) - 1, 0))
        found = self.common[at] == hashes if len(self.common) else np.zeros(len(hashes), bool)
        at = np.where(found, at, -1)
        units = OWN_UNITS + endings
        units[found] = self.unit_of_common[at[found]]
        return units, at


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Choose the units. Reads one row per count class, the common tokens and the units' totals."""
    classes = counts.groupBy(F.floor(F.log2("n") * 16).alias("size")).agg(F.count("*").alias("rows")).collect()
    kept, least = 0, None
    for c in sorted(classes, key=lambda c: -c["size"]):
        if kept + c["rows"] > COMMON:
            break
        kept, least = kept + c["rows"], c["size"]
    end = int(END)
    wanted = (F.col("token") == end) | (F.floor(F.log2("n") * 16) >= (least if least is not None else 1 << 30))
    rows = counts.where(wanted).toPandas().sort_values(["n", "token"], ascending=[False, True])
    token = rows["token"].to_numpy(np.int64).view(np.uint64)
    unit = OWN_UNITS + rows["ending"].to_numpy(np.int64)
    own = np.flatnonzero(token != END)[:OWN_UNITS - 1]
    unit[own] = np.arange(1, len(own) + 1)
    unit[token == END] = 0
    order = np.argsort(token)
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    total, distinct = np.zeros(UNITS), np.zeros(UNITS)
    for r in by_ending:
        total[OWN_UNITS + r["ending"]], distinct[OWN_UNITS + r["ending"]] = r["n"], r["v"]
    alone = unit < OWN_UNITS
    n = rows["n"].to_numpy(np.int64)
    np.subtract.at(total, OWN_UNITS + rows["ending"].to_numpy(np.int64)[alone], n[alone])
    np.subtract.at(distinct, OWN_UNITS + rows["ending"].to_numpy(np.int64)[alone], 1)
    total[unit[alone]], distinct[unit[alone]] = n[alone], 1
    return Vocabulary(int(sum(r["n"] for r in by_ending)), int(sum(r["v"] for r in by_ending)), token[order],
                      n[order], unit[order], total, distinct)


class LogBilinear:
    """Vectors of context and target units, one matrix per context place, and target biases."""

    def __init__(self, unit_total: np.ndarray):
        rng = np.random.default_rng(3)
        share = (unit_total + 1) / (unit_total + 1).sum()
        self.noise = share
        self.context = rng.normal(0, 0.1, (UNITS, WIDTH)).astype(np.float32)
        self.target = rng.normal(0, 0.1, (UNITS, WIDTH)).astype(np.float32)
        self.turn = np.stack([np.eye(WIDTH), np.eye(WIDTH) / 2]).astype(np.float32)
        self.bias = np.log(share).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.target, self.turn, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters()]).astype(np.float64)

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for p in self.parameters():
            p[...] = flat[at:at + p.size].reshape(p.shape)
            at += p.size

    def train(self, before: np.ndarray, second: np.ndarray, unit: np.ndarray, rng: np.random.Generator,
              squares: list[np.ndarray]) -> None:
        """One pass over tokens in random order: tell each from shared noise tokens."""
        order = rng.permutation(len(unit))
        log_noise = np.log(NOISE * self.noise).astype(np.float32)
        drawn = rng.choice(UNITS, (len(unit) // BATCH + 1, NOISE), p=self.noise)
        for step, at in enumerate(range(0, len(order), BATCH)):
            rows = order[at:at + BATCH]
            u1, u2, w, k = before[rows], second[rows], unit[rows], drawn[step]
            r1, r2 = self.context[u1], self.context[u2]
            hidden = r1 @ self.turn[0] + r2 @ self.turn[1]
            own = self.target[w]
            real = (hidden * own).sum(axis=1) + self.bias[w] - log_noise[w]
            false = hidden @ self.target[k].T + self.bias[k] - log_noise[k]
            up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
            down = -1 / (1 + np.exp(np.clip(-false, -30, 30)))
            d_hidden = up[:, None] * own + down @ self.target[k]
            d_target, d_bias = np.zeros_like(self.target), np.bincount(w, up, UNITS)
            chosen = np.zeros((UNITS, len(rows)), np.float32)
            chosen[w, np.arange(len(rows))] = up
            d_target += chosen @ hidden
            np.add.at(d_target, k, down.T @ hidden)
            np.add.at(d_bias, k, down.sum(axis=0))
            chosen[w, np.arange(len(rows))] = 0
            chosen[u1, np.arange(len(rows))] = 1
            d_context = chosen @ (d_hidden @ self.turn[0].T)
            chosen[u1, np.arange(len(rows))] = 0
            chosen[u2, np.arange(len(rows))] = 1
            d_context += chosen @ (d_hidden @ self.turn[1].T)
            d_turn = np.stack([r1.T @ d_hidden, r2.T @ d_hidden])
            for p, d, s in zip(self.parameters(), (d_context, d_target, d_turn, d_bias), squares):
                d = d / len(rows)
                s += d * d
                p += RATE * d / np.sqrt(s + 1e-8)

    def log10_probabilities(self) -> np.ndarray:
        """Normalised log10 P(unit | context) for every pair of context units, as [before, second, unit]."""
        first, second = self.context @ self.turn[0], self.context @ self.turn[1]
        table = np.empty((UNITS, UNITS, UNITS), np.float32)
        for before in range(UNITS):
            scores = (first[before] + second) @ self.target.T + self.bias
            top = scores.max(axis=1, keepdims=True)
            norm = top + np.log(np.exp(scores - top).sum(axis=1, keepdims=True))
            table[before] = (scores - norm) / np.float32(np.log(10))
        return table


def contexts(units: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units of the one and two tokens before; before a text's first token stands an end."""
    before, second = np.roll(units, 1), np.roll(units, 2)
    starts = first[:-1]
    before[starts] = 0
    second[starts] = 0
    second[np.minimum(starts + 1, len(units) - 1)] = 0
    return before, second


def train_model(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Train on every token of a text column and average the tasks' parameters."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LogBilinear(vocabulary.unit_total)
        rng = np.random.default_rng(TaskContext.get().partitionId())
        squares = [np.zeros(p.shape) for p in model.parameters()]
        seen = 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0).fill_null("")):
                hashes, endings, first = tokens(data, offsets)
                units, _ = vocabulary.look_up(hashes, endings)
                model.train(*contexts(units, first), units, rng, squares)
                seen += len(units)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), pa.array([model.flat()], pa.list_(pa.float64()))],
                                             ["seen", "values"])

    fitted = texts.mapInArrow(fit, "seen double, values array<double>")
    averaged = (fitted.select("seen", F.posexplode("values").alias("at", "value"))
                .groupBy("at").agg((F.sum(F.col("seen") * F.col("value")) / F.sum("seen")).alias("value"))
                .toPandas().sort_values("at"))
    model = LogBilinear(vocabulary.unit_total)
    if len(averaged):
        model.load(averaged["value"].to_numpy())
    return model


def score_documents(docs: DataFrame, training: Column, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from the ``training`` rows.

    Returns the id column, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that the training texts have), ``train_tokens``, ``base_score`` (each token by
    its own frequency alone, raised by one) and ``score``. Null and empty texts are one
    end; repeated rows are scored each; an empty table gives no rows.
    """
    docs = docs.select(docs[id_column].alias("key"), docs[text_column].alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    learnt = docs.where("training").select("text")
    counts = staged(count_tokens(learnt), "token-counts")
    vocabulary = build_vocabulary(counts)
    model = train_model(learnt, vocabulary)
    within = np.log10(vocabulary.unit_total + vocabulary.unit_distinct + 1)
    common = np.log10(vocabulary.counts + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        probabilities = model.log10_probabilities()
        for batch in batches:
            for rows, data, offsets in text_chunks(batch.column(1).fill_null("")):
                hashes, endings, first = tokens(data, offsets)
                units, at = vocabulary.look_up(hashes, endings)
                counted = np.where(at >= 0, common[at] if len(common) else 0.0, 0.0)
                shared = units >= OWN_UNITS
                by_unit = probabilities[*contexts(units, first), units].astype(np.float64)
                by_unit[shared] += counted[shared] - within[units[shared]]
                rare = at < 0
                rare_before = np.concatenate([[0], np.cumsum(rare)])[first]
                n = len(first) - 1
                part = batch.slice(rows.start, n)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), pa.array(np.arange(row, row + n)), pa.array(np.diff(first)),
                    pa.array(np.add.reduceat((at >= 0).astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(counted, first[:-1])), pa.array(np.add.reduceat(by_unit, first[:-1])),
                    pa.ListArray.from_arrays(pa.array(rare_before.astype(np.int32)),
                                             pa.array(hashes[rare].view(np.int64)))],
                    ["key", "training", "row", "n_tokens", "known", "counted", "by_unit", "rare"])
                row += n

    scored = staged(docs.mapInArrow(
        score, f"key {docs.schema['key'].dataType.simpleString()}, training boolean, row long, n_tokens long, "
               "known long, counted double, by_unit double, rare array<long>"), "token-scores")
    rare = (scored.select("row", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("gain")))
    gain, more = F.coalesce("gain", F.lit(0.0)), F.coalesce("more", F.lit(0))
    base = F.col("counted") + gain - F.col("n_tokens") * float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(id_column), "training", "n_tokens", (F.col("known") + more).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("by_unit") + gain).alias("score"))

"""Find license notices in texts by ordered signature rules.

A rule is tried only where its keyword occurs, which spares nearly all texts nearly all
expressions. Detections may overlap, as ``mit license`` does with a sentence that holds it;
one that lies within a detection of an equal or stronger rule is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from icecap.llm import license_rules

# Letters A to Z become small; other ASCII signs but digits part words. All else belongs to words.
FOLDED = {c: chr(c).lower() if chr(c).isalnum() else " " for c in range(128)}
SPACES = re.compile(" {2,}")


class Rule(NamedTuple):
    """One signature; ``rank`` 0 is the strongest, and -1 marks phrases that are always reported."""

    keyword: str
    label: str
    pattern: str
    rank: int
    confidence: float


def default_rules() -> list[Rule]:
    """All signatures in order of strength."""
    rules = [Rule(max(phrase.split(), key=len), label, phrase, -1, 1.0) for phrase, label in license_rules.PHRASES.items()]
    tags = license_rules.TAGS.replace("\n", ";").split(";")
    for label, name in (tag.split(maxsplit=1) for tag in tags if tag.strip()):
        rules.append(Rule("spdx", label, f"{license_rules.TAG} {name}(?: only| or later)?", 0, 1.0))
    groups = [(license_rules.TEXTS, 0, 1.0), (license_rules.VERSIONED, 1, 0.95), (license_rules.NAMES, 2, 0.8),
              (license_rules.HINTS, 3, 0.4)]
    for lines, rank, confidence in groups:
        rules += [Rule(*line.split(maxsplit=2), rank, confidence) for line in lines.strip().splitlines()]
    return rules


def plain_words(text: str) -> str:
    """The words of a text in lower case, joined by single spaces."""
    return SPACES.sub(" ", text.translate(FOLDED)).strip(" ")


class Detection(NamedTuple):
    label: str
    first_word: int
    last_word: int
    rank: int
    confidence: float


def without_contained(found: list[Detection]) -> list[Detection]:
    """Drops detections that lie within one of an equal or stronger rank; phrases stay.

    Of equal detections of one rank the first rule's is kept.
    """
    furthest: dict[int, int] = {}
    kept = []
    for d in sorted(found, key=lambda d: (d.first_word, -d.last_word, d.rank)):
        if d.rank < 0 or all(end < d.last_word for rank, end in furthest.items() if rank <= d.rank):
            kept.append(d)
        furthest[d.rank] = max(furthest.get(d.rank, -1), d.last_word)
    return kept


class Scanner:
    """Compiled rules by keyword."""

    def __init__(self, rules: list[Rule]):
        self.by_keyword: dict[str, list[tuple[int, Rule, re.Pattern]]] = {}
        for order, rule in enumerate(rules):
            whole_words = re.compile(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", re.DOTALL)
            self.by_keyword.setdefault(rule.keyword, []).append((order, rule, whole_words))

    def detections(self, words: str) -> list[Detection]:
        """What the rules find in text made by ``plain_words``, contained detections dropped."""
        present = self.by_keyword.keys() & set(words.split(" "))
        found = []
        for _, rule, pattern in sorted((r for k in present for r in self.by_keyword[k]), key=lambda r: r[0]):
            at = word = 0
            for match in pattern.finditer(words):
                word += words.count(" ", at, match.start())
                at = match.start()
                last = word + match.group().count(" ")
                found.append(Detection(rule.label, word, last, rule.rank, rule.confidence))
        return without_contained(found)


def scan(docs: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """One row per document: the id, ``n_words`` and ``detections`` in text order.

    A detection has its label, first and last word (counted from 0), rank (-1: a phrase that is
    always reported) and confidence. Null and empty texts have no words and no detections;
    repeated rows are each reported.
    """
    scanner_rules = rules if rules is not None else default_rules()
    found_type = "array<struct<label:string,first_word:long,last_word:long,rank:int,confidence:double>>"
    schema = f"{id_column} {docs.schema[id_column].dataType.simpleString()}, n_words long, detections {found_type}"
    detection = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                           ("rank", pa.int32()), ("confidence", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(scanner_rules)
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1):
                words = plain_words(text.as_py() or "")
                counts.append(words.count(" ") + 1 if words else 0)
                found.append([d._asdict() for d in scanner.detections(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(detection))],
                [id_column, "n_words", "detections"])

    return docs.select(id_column, text_column).mapInArrow(scanned, schema)

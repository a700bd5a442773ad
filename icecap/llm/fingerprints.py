"""Merkle fingerprints of texts: equal roots mean equal texts, differing branches locate edits.

A text is a tree of sections (separated by an empty line), paragraphs (lines) and
leaves (sentences, or 64 characters of a longer one). Each node's digest covers its
children, so two texts are compared from the root down and only differing branches are
opened. Everything is a column expression: the work stays in the scan's own tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Covers a line completely: runs of up to 64 characters, each ended early by a full stop.
LEAF = r"[^.]{1,64}\.?|\."


def tree(text: Column) -> Column:
    """array<struct<digest long, paragraphs array<struct<digest long, leaves array<long>>>>> of a text.

    Null texts have the tree of the empty text: one section with one empty paragraph.
    """
    def paragraph(line: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(line, F.lit(LEAF), F.lit(0)), lambda s: F.xxhash64(s))
        return F.struct(leaves.alias("leaves"))

    def section(block: Column) -> Column:
        lines = F.transform(F.split(block, "\n"), paragraph)
        return F.struct(F.transform(lines, lambda p: F.struct(
            F.xxhash64(p["leaves"]).alias("digest"), p["leaves"].alias("leaves"))).alias("paragraphs"))

    blocks = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    return F.transform(blocks, lambda s: F.struct(
        F.xxhash64(F.transform(s["paragraphs"], lambda p: p["digest"])).alias("digest"),
        s["paragraphs"].alias("paragraphs")))


def root(of: Column) -> Column:
    """128-bit digest of a tree, as hexadecimal digits."""
    sections = F.transform(of, lambda s: s["digest"])
    halves = [F.lower(F.lpad(F.hex(F.xxhash64(F.lit(seed), sections)), 16, "0")) for seed in ("first", "second")]
    return F.concat(*halves)


def written(of: Column) -> Column:
    """The fingerprint as one string: root, then sections ``/``, paragraphs ``,`` and leaves in short digests."""
    def short(x: Column) -> Column:
        return F.lower(F.right(F.lpad(F.hex(x), 16, "0"), F.lit(6)))

    def paragraph(p: Column) -> Column:
        return F.array_join(F.transform(p["leaves"], short), "")

    return F.concat(root(of), F.lit("/"), F.array_join(F.transform(
        of, lambda s: F.array_join(F.transform(s["paragraphs"], paragraph), ",")), "/"))


def leaves(of: Column) -> Column:
    """All leaf digests of a tree in order."""
    return F.flatten(F.transform(of, lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["leaves"]))))


def likeness(a: Column, b: Column) -> Column:
    """Part of two texts' distinct leaves that both have, 0 to 1; 1 where neither has any."""
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """(section, paragraph), counted from 0, of the second tree's branches that the first has nowhere.

    Sections whose digest occurs in the first tree are not opened.
    """
    known = F.transform(a, lambda s: s["digest"])
    lines = F.flatten(F.transform(a, lambda s: F.transform(s["paragraphs"], lambda p: p["digest"])))

    def opened(s: Column, i: Column) -> Column:
        marked = F.transform(s["paragraphs"], lambda p, j: F.struct(
            i.alias("section"), j.alias("paragraph"), (~F.array_contains(lines, p["digest"])).alias("changed")))
        return F.when(F.array_contains(known, s["digest"]), F.slice(marked, 1, 0)).otherwise(marked)

    found = F.filter(F.flatten(F.transform(b, opened)), lambda x: x["changed"])
    return F.transform(found, lambda x: F.struct(x["section"], x["paragraph"]))


def fingerprint_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds ``fingerprint`` (string) and ``tree`` to every row; repeated rows stay repeated."""
    return docs.withColumn("tree", tree(docs[text_column])).withColumn("fingerprint", written(F.col("tree")))


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of a text, of its edited version and their likeness.

    ``rows`` has doc_id, text, edited_text and next_text (some other document).
    """
    with_trees = rows.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        tree(F.col("text")).alias("own"), tree(F.col("edited_text")).alias("edited"),
        leaves(tree(F.col("next_text"))).alias("next"))
    with_leaves = with_trees.select("*", leaves(F.col("own")).alias("own_leaves"),
                                    leaves(F.col("edited")).alias("edited_leaves"))
    return with_leaves.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"),
        written(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own_leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("own_leaves"), F.col("next")).alias("near_next"))

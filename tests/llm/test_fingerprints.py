"""Fingerprints: equal exactly for equal texts, alike for edited ones, and edits are located."""

from pyspark.sql import functions as F

from icecap.llm import fingerprints

TEXT = "First line. Second sentence.\nNext line\n\nA new section\nwith two lines"
# Made up for the test: small edits, odd line ends, empty and missing texts.
VARIANTS = [TEXT, TEXT + "\n", TEXT.replace("two", "ten"), TEXT.replace("\n\n", "\n"), "", None, "\n", "\n\n", ".", "x" * 500]


def test_equal_only_for_equal_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(VARIANTS * 2)], "doc_id long, text string, own string")
    prints = {}
    for r in fingerprints.fingerprint_documents(docs).collect():
        prints.setdefault(r.fingerprint, set()).add(r.text or "")
    assert all(len(texts) == 1 for texts in prints.values())
    assert len(prints) == len({t or "" for t in VARIANTS})


def test_edit_is_located_and_leaves_the_rest_alike(spark):
    rows = spark.createDataFrame([(1, TEXT, TEXT.replace("two", "ten"), "unrelated"), (2, None, None, None)],
                                 "doc_id long, text string, edited_text string, next_text string")
    changed = rows.select(fingerprints.changed_paragraphs(
        fingerprints.tree(F.col("text")), fingerprints.tree(F.col("edited_text"))).alias("c")).collect()
    assert [[tuple(x) for x in r.c] for r in changed] == [[(1, 1)], []]
    first, second = fingerprints.compare_versions(rows).orderBy("doc_id").collect()
    assert 0.5 < first.near_edited < 1 and first.near_next == 0
    assert second.fingerprint == second.edited_fingerprint and second.near_edited == 1

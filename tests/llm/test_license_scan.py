"""License notices: signatures, words, and which of two overlapping detections stays."""

import re

from icecap.llm.license_scan import Detection, Scanner, default_rules, plain_words, scan, without_contained


def labels(text):
    return {d.label for d in Scanner(default_rules()).detections(plain_words(text))}


def test_every_rule_needs_its_keyword():
    rules = default_rules()
    assert len(rules) > 200
    for rule in rules:
        assert re.search(rf"\b{rule.keyword}\b", rule.pattern), rule


def test_known_notices():
    assert labels("Licensed under the Apache License, Version 2.0") == {"apache-2"}
    assert labels("Released under the MIT License.") == {"mit"}
    assert labels("licensed under the GNU General Public License, version 3") == {"gpl-3"}
    assert labels("Licensed under CC BY-NC 4.0") == {"cc-by-nc"}
    assert labels("// SPDX-License-Identifier: BSD-3-Clause") == {"bsd-3-clause"}
    assert labels("https://creativecommons.org/licenses/by-sa/4.0/") == {"cc-by-sa"}
    assert labels("GNU Lesser General Public License v2.1") == {"lgpl-2-1"}
    assert labels("the driver renewed a licence to fish; we commit to quality") == set()


def test_contained_detections_give_way_to_stronger_ones():
    long, inside = Detection("a", 2, 9, 1, 1.0), Detection("b", 3, 5, 2, 1.0)
    stronger, phrase = Detection("c", 4, 6, 0, 1.0), Detection("d", 3, 5, -1, 1.0)
    overlapping = Detection("e", 8, 12, 3, 1.0)
    assert without_contained([inside, long, stronger, phrase, overlapping]) == [long, phrase, stronger, overlapping]
    assert without_contained([long, long._replace(label="z")]) == [long]


def test_words_and_places(spark):
    #   and other signs outside ASCII belong to words.
    texts = ["Under THE mit-license! under the mit license", "x y ZÄh 7", "", None, "CC BY\tNC " * 3,
             "word " * 300_000 + "under the MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n_words")
    got = {r.doc_id: r for r in scan(docs).collect()}
    places = {i: [(d.label, d.first_word, d.last_word) for d in r.detections if d.rank < 0] for i, r in got.items()}
    assert [got[i].n_words for i in range(6)] == [8, 3, 0, 0, 9, 300_004]
    assert places == {0: [("mit", 0, 3), ("mit", 4, 7)], 1: [], 2: [], 3: [],
                      4: [("cc-by-nc", 0, 2), ("cc-by-nc", 3, 5), ("cc-by-nc", 6, 8)], 5: [("mit", 300_000, 300_003)]}
    assert scan(docs.limit(0)).count() == 0

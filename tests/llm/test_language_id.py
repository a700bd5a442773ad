"""Language identification: held-out accuracy, the weight of hosts, and texts in no known language."""

import random

import pytest

from icecap.llm import language_id

# Everyday words, strung together at random for the test.
WORDS = {"en": "the and with house water between through shall would morning which their every night",
         "de": "der und mit haus wasser zwischen durch soll würde morgen welche ihre jede nacht restaurant",
         "fr": "le et avec maison entre par doit serait matin lequel leurs chaque nuit eau restaurant"}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang, 30), lang) for lang in WORDS for _ in range(60)]
    return language_id.train_text_model(spark.createDataFrame([*rows, (None, "en"), ("text", None)], "text string, lang string"))


def test_new_sentences_are_recognised(spark, model):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, 12), lang) for i, lang in enumerate(list(WORDS) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = {r.doc_id: r.language for r in language_id.identify(docs, model, "doc_id", docs["text"]).collect()}
    assert sum(got[i] == lang for i, _, lang in rows) >= 0.98 * len(rows)


def test_odd_and_foreign_texts_have_no_language(spark, model):
    texts = [None, "", " \n", "12345 ... 678", "これは日本語の文章です", "Это русский текст о погоде", "zqxj vkqz jxwq qzzx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = language_id.identify(docs, model, "doc_id", docs["text"]).collect()
    assert len(got) == len(texts) and all(r.language is None for r in got)
    assert language_id.identify(docs.limit(0), model, "doc_id", docs["text"]).count() == 0


def test_host_decides_where_the_text_cannot(spark, model):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang, 20), f"www.{lang}-news.test") for i, lang in enumerate(["de", "fr"] * 50)]
    rows += [(1000, "restaurant", "www.de-news.test"), (1001, "restaurant", "www.fr-news.test")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string")
    out = language_id.identify(docs, model, "doc_id", docs["text"], host=docs["url"]).where("doc_id >= 1000")
    assert {r.doc_id: r.language for r in out.collect()} == {1000: "de", 1001: "fr"}

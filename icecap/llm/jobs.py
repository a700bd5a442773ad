"""The corpus operators applied to whole tables of a folder: one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icecap.llm import (
    byte_bpe,
    chat_tree,
    language_id,
    language_model,
    license_scan,
    near_copies,
    near_vectors,
    packing,
    secret_scan,
    sharding,
    whitening,
)
from icecap.llm.common import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"), with_ids=False)
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip(read_table(spark, data_dir, "documents"),
                               tokenizer_file("byte_bpe_50k.tiktoken"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the 40 shards hold nearly equal bytes."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its text, markup and host; trained on labelled documents."""
    model = language_id.train_text_model(read_table(spark, data_dir, "documents"))
    pages = read_table(spark, data_dir, "pages")
    return language_id.identify(pages, model, "page_id", language_id.page_text(pages["html"]),
                                declared=language_id.declared_language(pages["html"]),
                                host=language_id.host_of(pages["url"]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential-like string of every document with the forest's verdict."""
    return secret_scan.scan(read_table(spark, data_dir, "documents"), path_column="source")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % 7 == 2
    scores = language_model.score_documents(docs, ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def chats_read_back(turns: DataFrame) -> DataFrame:
    """Write conversations as packed prefix trees and report what the packs say of each."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return chat_tree.read_back(*chat_tree.build_packs(turns, ranks), ranks)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies by two-word shingles of every document; the one with the smallest id is kept."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), width=2)


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings with cosine 0.9 or more, and the components they form."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest uncorrelated components of every embedding, each with variance one."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document; the three base phrases are counted wherever they stand."""
    found = license_scan.scan(read_table(spark, data_dir, "documents"))
    base = F.filter("detections", lambda d: d["rank"] < 0)

    def listed(detections):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    firsts = F.transform(base, lambda d: d["first_word"])
    confidence = F.array_max(F.transform("detections", lambda d: d["confidence"]))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
                        listed(base).alias("base_labels"), listed(F.col("detections")).alias("labels"),
                        F.coalesce(confidence, F.lit(0.0)).alias("score"))

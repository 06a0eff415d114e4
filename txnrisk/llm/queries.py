"""The text operators applied to whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import work_dir
from txnrisk.llm import (byte_pair, cross_entropy, decontamination, language_id, line_index, sharding, shingle_join, spot_signatures,
                         suffix_dedup, toxicity, url_markov, whitening)

SHARD_BYTES = 128 << 20
# Ids of rated documents, 8 bytes each, that may go to every task (32 MB).
MAX_BROADCAST_IDS = 4 << 20
VOCABULARY_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    work_dir(spark)  # sets the checkpoint folder
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page, by domain rules and else by the character models."""
    pages = _table(spark, folder, "pages")
    return url_markov.judge_urls(pages, url_markov.fit_url_filter(pages))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_pair.encode_documents(documents, vocabulary_path(), {
        "n_tokens": ("long", lambda ids, _: len(ids)), "ids_sha256": ("string", byte_pair.ids_digest),
        "decoded_sha256": ("string", byte_pair.decoded_digest)}).drop("text")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; held_out marks the other quarter."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit_language_model(documents.where(~held_out))
    return language_id.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judge_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether it is to be rejected."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.judge_toxicity(documents, toxicity.fit_toxicity_chain(documents, _table(spark, folder, "labels"))).drop("text")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, with no shard over SHARD_BYTES of text."""
    return sharding.assign_shards(_table(spark, folder, "documents"), "doc_id", F.octet_length("text"), SHARD_BYTES)


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere, as sizes and a digest."""
    cut = suffix_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and its coverage."""
    return decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fingerprint_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, with their likeness."""
    return spot_signatures.fingerprint_documents(_table(spark, folder, "documents"))


def score_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy difference of every document between a model of well-rated documents and one of all.

    Up to MAX_BROADCAST_IDS rated documents the texts needn't be shuffled to mark them; beyond that a plain join does it.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    rated = _table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct().withColumn("wanted", F.lit(True))
    if rated.count() <= MAX_BROADCAST_IDS:
        rated = F.broadcast(rated)
    return cross_entropy.score_documents(documents.join(rated, "doc_id", "left"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def remove_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that ten documents or more share, as sizes and a digest."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_index.drop_shared_lines(documents, line_index.add_documents(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four strongest components, with unit variance over the distinct embeddings."""
    vectors = whitening.whole_steps(_table(spark, folder, "embeddings"))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))

"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

STAGES lists the steps.  Each takes (spark, docs, folder), where docs is what
the step before it kept and folder holds the tables labels and benchmark.  All
but the last return the columns of docs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import work_dir
from txnrisk.llm import byte_pair, decontamination, shingle_join, suffix_dedup, toxicity
from txnrisk.llm.queries import vocabulary_path


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one struct, so that none can clash with what an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True), *others).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs`` again, in their order, then the added ones."""
    own = [c for c in docs.columns if c not in added]
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in own], *added)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain rejects go; the chain learns from the labelled ones among docs."""
    chain = toxicity.fit_toxicity_chain(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return unpacked(toxicity.judge_toxicity(packed(docs), chain).where("NOT rejected"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates one row stays, that with the smallest doc_id; documents without words all stay."""
    work_dir(spark)
    return unpacked(shingle_join.one_of_each_group(packed(docs)), docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Strings of 200 bytes that occur elsewhere are cut out; documents of which nothing is left go.

    A character that a cut divides becomes a replacement character.
    """
    work_dir(spark)
    cut = suffix_dedup.remove_repeats(packed(docs)).where("size(removed) = 0 OR octet_length(kept) > 0")
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.make_valid_utf8(F.col("kept").cast("string")))
    return unpacked(cut.withColumn("text", text), docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return unpacked(decontamination.without_leaks(packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet")), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds token_ids and n_tokens; columns that docs has under these names are replaced."""
    encoded = byte_pair.encode_documents(packed(docs), vocabulary_path(), {
        "token_ids": ("array<int>", lambda ids, _: ids), "n_tokens": ("long", lambda ids, _: len(ids))})
    return unpacked(encoded, docs, "token_ids", "n_tokens")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each group of near-duplicates", keep_one_of_each_group),
    ("cut repeated strings", cut_repeated_strings),
    ("drop leaked benchmark items", drop_leaked),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the table documents; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs

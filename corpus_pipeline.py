"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept, does its work on all
of them, and hands on a table with the same columns; the last returns tokens.
``run`` writes every stage's table to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeflow.llm import byte_bpe, decontamination, pii, quality_rules, simhash
from swipeflow.llm.common import read_table, staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or their language's certified cutoff."""
    return quality_rules.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=4, max_bits=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat text of benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts; ``n_chars`` follows."""
    masked = pii.redact(docs)
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, packed little-endian 32-bit token ids and the digest of the text they decode to."""
    ids = docs.select("doc_id", byte_bpe.encoded(F.col("text")).alias("ids"))
    return ids.withColumn("decoded", byte_bpe.decoded(F.col("ids"))).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark text", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

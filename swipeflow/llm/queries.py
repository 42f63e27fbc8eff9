"""The text operators applied to a folder of Parquet tables.

Each function takes a session and the folder and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeflow.llm import (
    byte_bpe,
    decontamination,
    lexical_search,
    main_content,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    repeated_text,
    simhash,
    token_counts,
    url_filters,
)
from swipeflow.llm.common import read_table

#: Crawl rules: sites to take and sections to leave out.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def certified_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    judged = quality_rules.judge(documents, read_table(spark, sf_dir, "labels"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much benchmark text each document repeats, and of which items."""
    found = decontamination.report(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint over 4-word shingles and near-duplicate component of every document."""
    found = simhash.components(read_table(spark, sf_dir, "documents"), shingle=4, max_bits=4)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the encoded and the decoded text of every document."""
    ids = read_table(spark, sf_dir, "documents").select("doc_id", byte_bpe.encoded(F.col("text")).alias("ids"))
    return ids.withColumn("decoded", byte_bpe.decoded(F.col("ids"))).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", pii.find(F.col("text")).alias("found"))

    def listed(spans: str) -> Column:
        return F.array_join(
            F.transform(f"found.{spans}", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def counted(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(counted, pii.BASE_KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without passages found in earlier ones."""
    found = repeated_text.remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    documents = read_table(spark, sf_dir, "documents")
    return documents.select("doc_id", token_counts.token_count(F.col("text")).alias("n_tokens"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Co-trained quality probability and verdict of every document."""
    return quality_classifier.score(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select("page_id", "url", main_content.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048, with a checksum of each piece."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), top=20)

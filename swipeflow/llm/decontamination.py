"""Benchmark decontamination by winnowed word fingerprints.

Texts are compared as sequences of letters-and-digits words, A-Z in lower
case.  A document is contaminated where it repeats any ``WINDOW`` consecutive
words of a benchmark item.  To find such places, every window on both sides
keeps the minimum of its ``GRAM``-word hashes as its fingerprint.
Neighbouring windows mostly share their minimum, so few distinct fingerprints
stand for the whole benchmark, and two texts that share a window always share
its fingerprint.  Documents' fingerprints join those of the benchmark, and
each hit is extended to its full window, which must equal one of an item.

An item shorter than ``WINDOW`` words is one window by itself.  It may hold no
whole fingerprint, so its hash is looked up among the documents' windows of
that length; this costs one more pass per distinct short length, nine at most.

Only DataFrame functions are used.  The join key is spread over many distinct
hashes, only rows that hit are shuffled on, and the benchmark's tables are
written first, so that the planner broadcasts them only if they are small.

Defined results: null texts have no words and match nothing; repeated rows get
equal results; items with the same text are each reported; null item ids take
part in hits but are left out of the list of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeflow.llm.common import staged

WINDOW = 10
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def compared_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    # lower() may only be trusted with pure ASCII; other letters keep their case.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def windows_of(texts: DataFrame, width: int) -> DataFrame:
    """One row per run of ``width`` words: the other columns, ``at`` and word hashes ``w0``, ``w1``...

    ``texts`` has an array column ``words``.
    """
    others = [c for c in texts.columns if c != "words"]
    hashed = texts.where(F.size("words") >= width).select(
        *others, F.transform("words", lambda w: F.when(w.isNotNull(), F.xxhash64(w))).alias("hashes")
    )
    n = F.size("hashes") - (width - 1)
    shifted = [F.slice("hashes", step + 1, n).alias(f"w{step}") for step in range(width)]
    return hashed.select(*others, F.inline(F.arrays_zip(F.sequence(F.lit(0), n - 1).alias("at"), *shifted)))


def gram_hash(first: int, size: int) -> Column:
    """Hash of ``size`` neighbouring words of a window."""
    return F.xxhash64(*[F.col(f"w{first + step}") for step in range(size)])


def fingerprint() -> Column:
    """The minimum hash of the grams of a full window."""
    return F.least(*[gram_hash(first, GRAM) for first in range(WINDOW - GRAM + 1)])


def item_windows(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item, width, window, fingerprint) of every window of every item.

    A short item is padded with nulls, which hashing skips, so its hash is that
    of its words alone.
    """
    words = benchmark.select(
        F.col(item_id).cast("string").alias("item"), compared_words(F.col(text)).alias("words")
    ).withColumn("width", F.least(F.size("words"), F.lit(WINDOW)))
    padded = words.where("width > 0").withColumn(
        "words",
        F.when(F.col("width") == WINDOW, F.col("words")).otherwise(
            F.concat("words", F.array_repeat(F.lit(None).cast("string"), WINDOW - F.col("width")))
        ),
    )
    return (
        windows_of(padded, WINDOW)
        .select(
            "item",
            "width",
            gram_hash(0, WINDOW).alias("window"),
            F.when(F.col("width") == WINDOW, fingerprint()).alias("fingerprint"),
        )
        .distinct()
    )


def find_hits(documents: DataFrame, benchmark: DataFrame, text: str, item_id: str) -> DataFrame:
    """(key, at, width, item): where windows of items occur in documents.

    ``documents`` has the columns ``key``, which stands for the row, and ``text``.
    """
    windows = staged(item_windows(benchmark, item_id, text), "benchmark-windows")
    fingerprints = staged(
        windows.where("fingerprint is not null").select("fingerprint").distinct(), "benchmark-fingerprints"
    )
    short = windows.where(F.col("width") < WINDOW).select("width").distinct()
    widths = sorted(row["width"] for row in short.collect())  # nine at most

    words = documents.select("key", compared_words(F.col("text")).alias("words"))
    candidates = (
        windows_of(words, WINDOW)
        .withColumn("fingerprint", fingerprint())
        .join(fingerprints, "fingerprint", "left_semi")
        .select("key", "at", F.lit(WINDOW).alias("width"), gram_hash(0, WINDOW).alias("window"))
    )
    for width in widths:
        candidates = candidates.unionByName(
            windows_of(words, width).select(
                "key", "at", F.lit(width).alias("width"), gram_hash(0, width).alias("window")
            )
        )
    return candidates.join(windows, ["window", "width"]).select("key", "at", "width", "item")


def covered_by_any(spans: Column) -> Column:
    """Positions covered by (at, width) spans, sorted by ``at``."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["at"] + s["width"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["at"] + s["width"] - F.greatest(acc["end"], s["at"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )


def row_key(doc_id: Column, text: Column) -> Column:
    """Stands for a row when ids may be null or repeated: equal rows have equal results."""
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text"))


def contaminated_rows(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """(key, n_hit, n_items, items) of every document that repeats benchmark text."""
    keyed = documents.select(row_key(F.col(doc_id), F.col(text)).alias("key"), F.col(text).alias("text"))
    hits = find_hits(keyed, benchmark, text, item_id).distinct()
    places = hits.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("at", "width"))).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    return places.select(
        "key", covered_by_any(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items"
    )


def report(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words, ``n_items``, the ``items`` and ``contaminated``."""
    found = contaminated_rows(documents, benchmark, doc_id, text)
    rows = documents.select(
        F.col(doc_id).alias("doc_id"),
        row_key(F.col(doc_id), F.col(text)).alias("key"),
        F.size(compared_words(F.col(text))).cast("long").alias("n_words"),
    )
    joined = rows.join(found, rows["key"].eqNullSafe(found["key"]), "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without benchmark text, with their columns as they came."""
    found = contaminated_rows(documents, benchmark, doc_id, text).select("key")
    rows = documents.select(F.struct("*").alias("row"))
    key = row_key(F.col(f"row.`{doc_id}`"), F.col(f"row.`{text}`"))
    rows = rows.withColumn("own_key", key)
    return rows.join(found, F.col("own_key").eqNullSafe(F.col("key")), "left_anti").select("row.*")

"""Quality rules with cutoffs that labelled documents certify.

Every document gets plain counts (words, symbols, repeated lines and phrases)
and from them one *strain* score: the largest ratio of a measure to the value
at which web-text filters commonly reject it.  A cutoff on the score is not
set by hand.  Documents labelled good act as a holdout: per stratum (language)
the strictest cutoff is taken whose false-rejection rate is, by an exact
binomial test, below ``max_false_rejection``.  All tests of a run, one per
stratum and candidate cutoff, share the error probability ``error`` equally
(Bonferroni), so every guarantee holds at once.  Strata without enough labelled
documents to certify any cutoff are pooled and certified together; their
guarantee then holds for the pool as a whole, not for each of them.  Which ones
are pooled depends on the number of labels alone, never on the scores.  If the
pool has too few labels as well, it rejects nothing beyond the base rule.

Only DataFrame functions are used; texts are read once and never shuffled.

Defined results: a null text has no words and fails the base rule; documents
with a null and an empty stratum share one stratum; an empty label table
certifies nothing; labels that are null or name unknown documents are ignored;
input columns are carried in a struct, so their names never clash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeflow.llm.common import blank_split_words, bound, covered, staged, window_hashes

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Candidate cutoffs on the strain score; 1 is the customary limit itself.
CUTOFFS = (1.0, 1.25, 1.5, 2.0, 3.0, 4.0)
#: Shares at which common web-text filters reject a document.
LIMITS = {"symbols": 0.1, "duplicate_lines": 0.3, "repeats": 0.2, "capitals": 0.3}


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text."""
    def repeated_starts(found: Column) -> Column:
        in_order = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return bound(
            in_order,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        s,
                        lambda x, i: (x["h"] == F.get(s, i + 1)["h"])
                        | ((i > 0) & (x["h"] == F.get(s, i - 1)["h"])),
                    ),
                    lambda x: x["at"],
                )
            ),
        )

    return bound(
        window_hashes(words, WINDOW),
        lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")
        ).otherwise(covered(repeated_starts(found), F.lit(WINDOW))),
    )


def measure(documents: DataFrame, text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts, base rule and strain score of each row, with the row itself in ``row``."""
    content = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        documents.select(F.struct("*").alias("row"))
        .withColumn("words", blank_split_words(content))
        .withColumn("lines", lines)
        .select(
            "row",
            F.coalesce(F.col(f"row.`{stratum}`").cast("string"), F.lit("")).alias("stratum"),
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(content, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
            F.regexp_count(content, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        )
    )
    shares = {
        "symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "duplicate_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    }
    return counted.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            "strain": F.greatest(*[share / LIMITS[name] for name, share in shares.items()]),
        }
    )


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series after a shift that makes it exact to 1e-12."""
    z = n + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi)
    series = series + 1 / (12 * z) - 1 / (360 * F.pow(z, 3)) + 1 / (1260 * F.pow(z, 5))
    for step in range(1, 9):
        series = series - F.log(n + float(step))
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``p``.

    Terms are summed downwards from ``k``; those more than eight square roots
    of ``n`` below it add less than double precision can hold.
    """
    log_top = (
        log_factorial(n) - log_factorial(k) - log_factorial(n - k)
        + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    lowest = F.greatest(F.lit(0), F.floor(k - 8 * F.sqrt(n)).cast("long"))
    ratio_sum = F.aggregate(
        F.sequence(k, lowest, F.lit(-1).cast("long")),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda acc, i: F.struct(
            (acc["term"] * i * (1 - p) / ((n - i + 1) * p)).alias("term"),
            (acc["sum"] + acc["term"]).alias("sum"),
        ),
        lambda acc: acc["sum"],
    )
    return F.exp(log_top + F.log(ratio_sum))


def certified_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    max_false_rejection: float = 0.005,
    error: float = 0.05,
) -> DataFrame:
    """(stratum, cutoff): the strictest cutoff certified for each stratum with enough labels.

    It is infinite if such a stratum has no certified cutoff.  The null stratum
    is the pool of all others, and is missing if that has too few labels.
    """
    good = labels.where(F.col("quality") == 1).select(F.col(doc_id).alias("labelled")).distinct()
    holdout = measured.where(~F.col("base_failed")).select(
        F.col(f"row.`{doc_id}`").alias("labelled"), "stratum", "strain"
    )
    per_stratum = (
        holdout.join(good, "labelled")
        .groupBy("stratum")
        .agg(
            F.count("*").alias("n"),
            F.array(
                *[
                    F.struct(F.lit(c).alias("cutoff"), F.count_if(F.col("strain") > c).alias("k"))
                    for c in (*CUTOFFS, math.inf)  # infinity rejects nothing, so it needs no test of its own
                ]
            ).alias("candidates"),
        )
    )
    n_strata = F.greatest(holdout.agg(F.count_distinct("stratum")).scalar(), F.lit(1))
    none_rejected = binomial_tail(F.lit(0).cast("long"), F.col("n"), max_false_rejection)

    def share(n_own: Column) -> Column:
        """Error of each test if ``n_own`` strata stand alone and the others, if any, form the pool."""
        return F.lit(error) / (F.least(n_own + 1, n_strata) * len(CUTOFFS))

    alone = (
        per_stratum.where(none_rejected <= share(F.lit(0)))
        .withColumn("n_own", F.count("*").over(Window.orderBy(F.desc("n"))))
        .where(none_rejected <= share(F.col("n_own")))
        .agg(F.struct(F.min("n").alias("least"), F.coalesce(F.max("n_own"), F.lit(0)).alias("n_own")))
    )
    return (
        per_stratum.withColumn("alone", alone.scalar())
        .select(
            F.when(F.col("n") >= F.col("alone.least"), F.col("stratum")).alias("stratum"),
            "n",
            share(F.col("alone.n_own")).alias("share"),
            F.inline("candidates"),
        )
        .groupBy("stratum", "cutoff", "share")
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        .where(F.col("k") < F.col("n") * max_false_rejection)
        .where(binomial_tail(F.col("k"), F.col("n"), max_false_rejection) <= F.col("share"))
        .groupBy("stratum")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def judge(documents: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """Measures and the ``kept`` verdict of every document, the document in ``row``."""
    measured = staged(measure(documents), "quality-measures")
    cutoffs = certified_cutoffs(measured, labels, **limits)
    own = F.when(F.col("stratum").isNotNull(), F.struct("stratum", "cutoff"))
    by_stratum = cutoffs.agg(
        F.struct(
            F.map_from_entries(F.collect_list(own)).alias("own"),
            F.min(F.when(F.col("stratum").isNull(), F.col("cutoff"))).alias("pool"),
        )
    )
    allowed = F.coalesce(
        F.try_element_at(F.col("cutoffs.own"), F.col("stratum")), F.col("cutoffs.pool"), F.lit(math.inf)
    )
    return measured.withColumn("cutoffs", by_stratum.scalar()).select(
        *measured.columns, (~F.col("base_failed") & (F.col("strain") <= allowed)).alias("kept")
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """The documents that the rules keep, with their columns as they came."""
    return judge(documents, labels, **limits).where("kept").select("row.*")

"""URL filters: allow and block rules matched to every URL by hashed joins.

A rule names a host and a path prefix.  It fits the host itself and all its
subdomains when the URL's path starts with the rule's path.  Every distinct
(host, path) of the input is expanded into its host suffixes combined with the
path prefixes of those lengths that occur in rules.  Expressions and rules are
equi-joined on a 32-bit hash prefix, then confirmed by the full SHA-256
digest, and the longest fitting rule decides (the longer host on equal
length, then ``block``).  A URL without a fitting rule gets ``default``.

Only DataFrame functions are used.  URLs are reduced to distinct pairs before
they are expanded, so a host that fills a third of the table costs one row per
task and distinct path; the verdicts join back by equality, which adaptive
execution splits where one pair is hot.

Defined results: a null URL, or one without ``://``, has an empty host and
path and no rule; repeated rows each get their verdict; rules that are null in
any field, or have an empty host, are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def short_hash(full: Column) -> Column:
    """The first 32 bits of a hexadecimal digest, the key of the join."""
    return F.substring(full, 1, 8)


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule (``rule``, ``verdict``) of each distinct (host, path) that has one."""
    usable = (
        rules.where("length(host) > 0 and path is not null and verdict is not null")
        .select(
            F.concat("host", "path").alias("rule"),
            "verdict",
            "host",
            F.length("host").alias("host_length"),
            digest(F.col("host"), F.col("path")).alias("digest"),
        )
        .withColumn("short", short_hash(F.col("digest")))
    )
    lengths = rules.where("path is not null").agg(F.collect_set(F.length("path")))
    labels = F.split("host", r"\.")
    # No suffix with more labels than the longest rule host can fit.
    most = usable.agg(F.max(F.size(F.split("host", r"\."))))
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - F.col("most") + 1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    expressions = (
        addresses.where("host != ''")
        .select("host", "path")
        .distinct()
        .withColumn("n", F.explode(lengths.scalar()))
        .where(F.col("n") <= F.length("path"))
        .withColumn("most", most.scalar())
        .withColumn("suffix", F.explode(suffixes))
        .select("host", "path", digest(F.col("suffix"), F.substr("path", F.lit(1), F.col("n"))).alias("full"))
    )
    matched = expressions.join(
        usable.drop("host"), (short_hash(F.col("full")) == F.col("short")) & (F.col("full") == F.col("digest"))
    )
    precedence = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block")
    return matched.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), precedence).alias("decided")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``row`` (the input row), ``host``, ``path``, ``rule`` and ``verdict`` of every row."""
    address = F.col(f"row.`{url}`")
    addressed = pages.select(F.struct("*").alias("row")).select(
        "row", host_of(address).alias("host"), path_of(address).alias("path")
    )
    return addressed.join(fitting_rules(addressed, rules), ["host", "path"], "left").select(
        "row",
        "host",
        "path",
        F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", F.lit(default)).alias("verdict"),
    )

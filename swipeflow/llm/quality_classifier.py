"""A quality classifier co-trained on two views of each document.

One classifier sees only the text's content: which words it holds, and shares
of symbols, capitals, repeated words and lines.  The other sees only its
metadata: language, source and length.  Both start from the labelled documents.  In every round each labels
the unlabelled documents that it is sure of, and the other learns from these
too.  A fold of labelled documents that neither has seen then calibrates and
combines the two views into one probability, given to every document.

Fitting covers all documents and runs on Spark; only coefficients reach the
driver.  Texts are read once.

Defined results: null texts have all shares zero; null metadata is a category
of its own; without labelled documents of both classes, in training and in
calibration, nothing can be learnt, so scores are null and every document is
kept.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeflow.llm.common import blank_split_words, staged

ROUNDS = 2
#: Probability from which a view is sure of a label.
SURE = 0.98
FOLDS = 5
METADATA_SLOTS = 256
#: Slots that lower-cased words are hashed into.
WORD_SLOTS = 4096
CONTENT = ("symbols", "capitals", "digits", "marks", "word_length", "distinct_words", "distinct_lines")


def views(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` with the feature vectors ``content`` and ``metadata``."""
    content = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce("lang", F.lit("unknown")).alias("lang"),
        F.coalesce("source", F.lit("unknown")).alias("source"),
        F.log1p(F.char_length(content)).alias("length"),
        content.alias("text"),
        blank_split_words(F.lower(content)).alias("words"),
        F.split(content, "\n").alias("lines"),
    )
    n_chars = F.greatest(F.char_length("text"), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / n_chars

    def distinct(parts: str) -> Column:
        return F.size(F.array_distinct(parts)) / F.greatest(F.size(parts), F.lit(1))

    measured = split.select(
        "doc_id",
        "lang",
        "source",
        "length",
        "words",
        share("[#*$%&|<>]").alias("symbols"),
        share(r"\p{Lu}").alias("capitals"),
        share("[0-9]").alias("digits"),
        share("[!?]").alias("marks"),
        F.least(n_chars / F.greatest(F.size("words"), F.lit(1)), F.lit(50)).alias("word_length"),
        distinct("words").alias("distinct_words"),
        distinct("lines").alias("distinct_lines"),
    )
    hasher = FeatureHasher(inputCols=["lang", "source", "length"], outputCol="metadata", numFeatures=METADATA_SLOTS)
    present = HashingTF(inputCol="words", outputCol="vocabulary", numFeatures=WORD_SLOTS, binary=True)
    assembler = VectorAssembler(inputCols=[*CONTENT, "vocabulary"], outputCol="content")
    return assembler.transform(present.transform(hasher.transform(measured))).select("doc_id", "content", "metadata")


def fit(rows: DataFrame, features: str, label: Column) -> object:
    """A logistic regression of one view on the rows that have a label.

    Words are kept on their own scale: blown up to equal spread, rare ones
    would count most, and few labels say little about them.
    """
    wordy = features == "content"
    estimator = LogisticRegression(
        featuresCol=features, labelCol="target", probabilityCol="p", rawPredictionCol="raw", maxIter=20,
        regParam=1e-3 if wordy else 1e-4, standardization=not wordy,
    )
    return estimator.fit(rows.select(features, label.cast("double").alias("target")).where("target is not null"))


def scored(rows: DataFrame, models: dict) -> DataFrame:
    """``rows`` with the probability ``p_<view>`` of being good under each view's model."""
    for view, model in models.items():
        rows = (
            model.transform(rows)
            .withColumn(f"p_{view}", vector_to_array("p")[1])
            .drop("p", "raw", "prediction")
        )
    return rows


def sure_label(view: str) -> Column:
    """The label that a view gives to rows it is sure of, else null."""
    p = F.col(f"p_{view}")
    return F.when(p >= SURE, 1).when(p <= 1 - SURE, 0)


def score(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """``doc_id``, ``content_score``, ``metadata_score``, combined ``score`` and ``kept`` of every document."""
    known = (
        labels.where("quality in (0, 1)").groupBy(F.col(doc_id).alias("doc_id")).agg(F.max("quality").alias("quality"))
    )
    rows = staged(views(documents, doc_id, text).join(known.hint("merge"), "doc_id", "left"), "quality-views")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) == 0
    taught = F.when(~held_out, F.col("quality"))
    classes = rows.where("quality is not null").groupBy(held_out.alias("held_out")).agg(F.count_distinct("quality").alias("n"))
    if sum(row["n"] for row in classes.collect()) < 4:
        nothing = F.lit(None).cast("double")
        return rows.select(
            "doc_id",
            nothing.alias("content_score"),
            nothing.alias("metadata_score"),
            nothing.alias("score"),
            F.lit(True).alias("kept"),
        )
    models = {view: fit(rows, view, taught) for view in ("content", "metadata")}
    for _ in range(ROUNDS):
        told = scored(rows, models)
        unlabelled = F.col("quality").isNull()
        models = {
            view: fit(told, view, F.coalesce(taught, F.when(unlabelled, sure_label(other))))
            for view, other in (("content", "metadata"), ("metadata", "content"))
        }

    def log_odds(view: str) -> Column:
        p = F.greatest(F.least(F.col(f"p_{view}"), F.lit(1 - 1e-9)), F.lit(1e-9))
        return F.log(p / (1 - p))

    both = scored(rows, models).withColumns({"odds_content": log_odds("content"), "odds_metadata": log_odds("metadata")})
    both = VectorAssembler(inputCols=["odds_content", "odds_metadata"], outputCol="odds").transform(both)
    combined = scored(both, {"both": fit(both, "odds", F.when(held_out, F.col("quality")))})
    return combined.select(
        "doc_id",
        F.col("p_content").alias("content_score"),
        F.col("p_metadata").alias("metadata_score"),
        F.col("p_both").alias("score"),
        (F.col("p_both") >= threshold).alias("kept"),
    )

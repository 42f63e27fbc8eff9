"""Walk-forward test of the fraud model: train on the past, score the next month."""

from __future__ import annotations

from math import ceil

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeflow.functions.fields import int_field
from swipeflow.operators.fraud_model import fit_classifier, labelled, score_features, with_features
from swipeflow.session import fresh_dir

#: Scores are counted in so many bins at a time.
BINS = 1024
RESULT = "year int, month int, labelled long, frauds long, auc double, caught double"


def frauds_on_top(scored: DataFrame, rows: int) -> int:
    """Frauds among the ``rows`` rows of the highest ``score``, without sorting them.

    Scores are counted in bins.  The bin that holds the last place is counted
    again in finer bins, until its scores are equal; these share the remaining
    places in proportion.
    """
    caught, low, high = 0, 0.0, 1.0
    while True:
        at = F.least(F.floor((F.col("score") - low) / (high - low) * BINS), F.lit(BINS - 1))
        inside = scored.where(F.col("score").between(low, high))
        counts = inside.groupBy(at.alias("bin")).agg(
            F.count("*").alias("n"), F.sum("label").alias("frauds"), F.min("score").alias("low"), F.max("score").alias("high")
        )
        for found in sorted(counts.collect(), key=lambda c: -c["bin"]):
            if found["n"] > rows:
                break
            caught, rows = caught + int(found["frauds"]), rows - found["n"]
        else:
            return caught
        low, high = found["low"], found["high"]
        if rows == 0 or low == high:
            return caught + round(rows * int(found["frauds"]) / found["n"])


def backtest(transactions: DataFrame, scores: str) -> DataFrame:
    """One row per calendar month after the first: how well a model of all earlier months finds its fraud.

    ``auc`` is the area under the ROC curve; ``caught`` is the share of the
    month's frauds among the 1 % of its rows with the highest scores.  Both are
    null where the month or its past lacks frauds or legitimate rows.  Every
    scored row goes to ``scores``, in a folder per month, so that the figures
    can be checked.  The months are tested one after the other, each by all
    tasks.  Features are worked out once and stored by month, as most months
    are read for every later one.
    """
    spark, year, month = transactions.sparkSession, F.trim("Year").rlike(r"^[0-9]{4}\z"), int_field("Month")
    number = int_field("Year") * 12 + month - 1
    rows = labelled(transactions.where(year & month.between(1, 12))).withColumn("month_number", number)
    stored = f"{fresh_dir(spark, 'backtest-features')}/rows"
    featured = with_features(rows)
    featured.write.partitionBy("month_number").parquet(stored)
    rows = spark.read.schema(featured.schema).parquet(stored)
    months = rows.groupBy("month_number").agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("frauds")).collect()
    results, past, past_frauds = [], 0, 0
    for tested in sorted(months, key=lambda m: m["month_number"]):
        n, frauds = tested["n"], tested["frauds"]
        figures = (None, None)
        if 0 < frauds < n and 0 < past_frauds < past:
            model = fit_classifier(rows.where(F.col("month_number") < tested["month_number"]))
            folder = f"{scores}/month_number={tested['month_number']}"
            score_features(model, rows.where(F.col("month_number") == tested["month_number"])).drop("month_number").write.parquet(folder)
            scored = spark.read.parquet(folder).select("label", "score")
            exact = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
            figures = (exact.evaluate(scored), frauds_on_top(scored, ceil(n / 100)) / frauds)
        if past:
            results.append((tested["month_number"] // 12, tested["month_number"] % 12 + 1, n, frauds, *figures))
        past, past_frauds = past + n, past_frauds + frauds
    return spark.createDataFrame(results, RESULT)

"""Helpers shared by the text operators: tables between steps, word windows."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeflow.session import shared_dir

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Cuts lineage so that lost executors never repeat the work, and gives the
    planner the table's true size when it chooses between join strategies.
    """
    path = f"{shared_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def blank_split_words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for null."""
    text = F.coalesce(text, F.lit(""))
    # One plain separator splits twice as fast as a regular expression.
    for blank in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def window_hashes(words: Column, width: int) -> Column:
    """Hash of every run of ``width`` neighbouring words, in order.

    Elements are picked singly: ``slice`` copies the whole array on each call.
    """
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get(words, i + step) for step in range(width)]),
    )


def total(values: Column) -> Column:
    """Sum of an array of whole numbers, 0 if empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def covered(starts: Column, width: Column) -> Column:
    """Positions covered by windows of one ``width`` at the ascending ``starts``."""
    return bound(
        starts,
        lambda at: total(F.transform(at, lambda x, i: F.least(width, F.get(at, i + 1) - x))),
    )

"""Sessionisation of card uses: runs of uses separated by more than a gap.

Ordering all uses of a card in one window would put a very active card (or
a card id shared by a broken producer) in a single task.  Uses are therefore
cut into fixed time slices and each (card, slice) is sessionised on its own.
A session inside a slice is already final unless it is the first or last of
its slice: only those can touch a neighbouring slice.  So only two partial
sessions per card and slice are merged per card, a number bounded by the
card's time span, never by its number of uses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def card_sessions(events: DataFrame, gap_minutes: int = 30, slice_hours: int = 24,
                  keys: tuple[str, ...] = ("user", "card"), time_col: str = "event_time") -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end`` and ``uses``.

    A new session starts when a use follows the previous one by more than
    ``gap_minutes``; equal times share a session.  ``time_col`` is a
    ``timestamp_ntz``; rows with a null time are ignored.
    """
    gap = gap_minutes * 60
    secs = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(time_col))
    ev = (
        events.where(F.col(time_col).isNotNull())
        .select(*keys, F.col(time_col).alias("_et"), secs.alias("_t"))
        .withColumn("_slice", F.floor(F.col("_t") / F.lit(slice_hours * 3600)))
    )
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("_t")
    prev = F.lag("_t").over(in_slice)
    ev = ev.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev > gap), 1).otherwise(0))
    ev = ev.withColumn("_sid", F.sum("_new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    ev = ev.withColumn("_last_sid", F.max("_sid").over(Window.partitionBy(*keys, "_slice")))
    local = ev.groupBy(*keys, "_slice", "_sid").agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"),
        F.min("_et").alias("_start"), F.max("_et").alias("_end"), F.count(F.lit(1)).alias("_uses"),
        F.max("_last_sid").alias("_last_sid"),
    )
    edge = (F.col("_sid") == 1) | (F.col("_sid") == F.col("_last_sid"))
    out = [*keys, "session_start", "session_end", "uses"]
    inner = local.where(~edge).select(
        *keys, F.col("_start").alias("session_start"), F.col("_end").alias("session_end"),
        F.col("_uses").cast("long").alias("uses"),
    )
    edges = local.where(edge)
    per_card = Window.partitionBy(*keys).orderBy("_lo", "_hi")
    reach = F.max("_hi").over(per_card.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.withColumn("_new", F.when(reach.isNull() | (F.col("_lo") - reach > gap), 1).otherwise(0))
    edges = edges.withColumn("_gid", F.sum("_new").over(per_card.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edges.groupBy(*keys, "_gid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_uses").cast("long").alias("uses"),
    ).select(*out)
    return merged.unionByName(inner)

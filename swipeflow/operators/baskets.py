"""Merchants that share customers: pairs that cards use on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeflow.functions.fields import event_time
from swipeflow.session import fresh_dir

TRIP = ("User", "Card", "date")

#: Merchants are dealt into so many parts; every two parts are counted in one place.
PARTS = 32


def merchants_used_together(rows: DataFrame, min_shared: int = 10) -> DataFrame:
    """Pairs of merchants on at least ``min_shared`` common trips, with their lift.

    A trip is one card on one day.  A merchant on fewer trips can't be in a pair
    and is left out before trips are joined, so only merchants that matter meet.
    A lift above 1 means that the pair occurs more often than by chance.

    A trip of n merchants holds about n * n / 2 pairs.  They aren't shuffled:
    the trip's merchants of every two parts travel together as lists, to where
    all pairs of these parts are spelled out and counted.  So a merchant is sent
    at most ``PARTS`` + 1 times per trip, however long the trip.
    """
    spark = rows.sparkSession
    date = event_time(time=F.lit("0:00")).cast("date")
    work = fresh_dir(spark, "merchants-together")
    rows.select("User", "Card", date.alias("date"), F.col("Merchant_Name").alias("merchant")).where(
        F.col("date").isNotNull() & F.col("merchant").isNotNull()
    ).distinct().write.parquet(f"{work}/visits")
    visits = spark.read.parquet(f"{work}/visits")
    all_trips = visits.select(*TRIP).distinct().count()
    # Stored, so that a merchant keeps its number wherever the table is read.
    visits.groupBy("merchant").agg(F.count(F.lit(1)).alias("trips")).where(F.col("trips") >= min_shared).select(
        "*", F.monotonically_increasing_id().alias("id")
    ).write.parquet(f"{work}/merchants")
    merchants = spark.read.parquet(f"{work}/merchants")

    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part")
    kept = visits.join(merchants, "merchant").select(*TRIP, part, "id").repartition(*TRIP)
    trips = kept.groupBy(*TRIP, "part").agg(F.collect_list("id").alias("ids")).groupBy(*TRIP).agg(
        F.collect_list(F.struct("part", "ids")).alias("parts")
    )
    met = trips.select("parts", F.explode("parts").alias("a")).select("a", F.explode("parts").alias("b")).where(
        (F.col("a.part") < F.col("b.part")) | ((F.col("a.part") == F.col("b.part")) & (F.size("a.ids") > 1))
    ).select(F.col("a.part").alias("a_part"), F.col("b.part").alias("b_part"), F.col("a.ids").alias("a_ids"), F.col("b.ids").alias("b_ids"))
    pairs = met.repartition(PARTS * (PARTS + 1) // 2, "a_part", "b_part").select("a_part", "b_part", "b_ids", F.explode("a_ids").alias("a")).select(
        "a_part", "b_part", "a", F.explode("b_ids").alias("b")
    ).where((F.col("a_part") < F.col("b_part")) | (F.col("a") < F.col("b")))
    shared = pairs.groupBy("a_part", "b_part", "a", "b").agg(F.count(F.lit(1)).alias("shared_trips")).where(F.col("shared_trips") >= min_shared)

    a, b = (merchants.select(F.col("id").alias(side), F.struct("merchant", "trips").alias(f"{side}_found")) for side in ("a", "b"))
    named = shared.join(a, "a").join(b, "b").select(
        "shared_trips", F.least("a_found", "b_found").alias("first"), F.greatest("a_found", "b_found").alias("second")
    )
    lift = F.col("shared_trips").cast("double") * all_trips / (F.col("first.trips").cast("double") * F.col("second.trips"))
    return named.select(
        F.col("first.merchant").alias("first_merchant"), F.col("second.merchant").alias("second_merchant"), "shared_trips",
        F.col("first.trips").alias("first_trips"), F.col("second.trips").alias("second_trips"), lift.alias("lift"),
    )

import os

import pytest
from pyspark.sql import functions as F

from swipeflow.sinks import paths
from swipeflow.sinks.lakes import SinkGuardError, guard_compaction_target, trigger_options, write_csv
from swipeflow.schemas import TXN_COLUMNS
from swipeflow.sources.files import read_headered_csv, read_lake
from swipeflow.sources.topics import TopicSource
from tests.oracle import rows_of_spark, same_rows


def test_headered_csv_reads_every_field_as_text(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    header = ",".join(c if c != "Is_Fraud" else "Is Fraud?" for c in TXN_COLUMNS)
    # Invented feed rows, including an empty cell and a quoted comma.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        fh.write('1,0,2002,9,1,6:21,$134.09,Swipe Transaction,123,"Paris, TX",TX,75460,5411,,No\n')
        fh.write('2,1,2002,10,2,7:05,$1.00,Online Transaction,456,ONLINE,,,5311,Bad PIN,Yes\n')
    df = read_headered_csv(spark, path)
    assert df.columns == TXN_COLUMNS
    rows = df.collect()
    assert rows[0].Merchant_City == "Paris, TX" and rows[0].Errors == ""
    assert rows[1].Merchant_State == "" and rows[1].Zip == ""
    assert all(t == "string" for _, t in df.dtypes)


def test_headered_csv_with_wrong_header_is_rejected(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b\n1,2\n")
    with pytest.raises(Exception):
        read_headered_csv(spark, path, columns=["x", "y"], header_names=["a", "c"]).collect()
    assert read_headered_csv(spark, path, columns=["x", "y"], header_names=["a", "b"]).collect()[0].y == "2"


def test_headered_csv_binds_by_name_and_splits_large_files(spark, scratch):
    path = os.path.join(scratch, "reordered.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Is Fraud?,User\n" + "No,7\n" * 200_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        df = read_headered_csv(spark, path, columns=["User", "Is_Fraud"])
        assert df.rdd.getNumPartitions() > 1
        assert df.distinct().collect() == [("7", "No")] and df.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_headered_csv_with_a_broken_record_raises(spark, scratch):
    path = os.path.join(scratch, "broken.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a,b\n1,"x\ny"\n')  # a line break inside a value, made up for the test
    with pytest.raises(Exception):
        read_headered_csv(spark, path, columns=["a", "b"]).collect()
    assert read_headered_csv(spark, path, columns=["a", "b"], multi_line=True).collect()[0].b == "x\ny"


def test_lake_round_trip_keeps_empty_text_apart_from_null(spark, scratch):
    # Report lines made up for the test: padded city, empty state, null amount.
    rows = [("1/9/2002", "2002", "9", "6:21:00", "3218160.0", " La Verne ", "", "No"),
            ("9/2002", None, "9", "00", None, "ONLINE", None, "No")]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in
                                              ["Transaction_Date", "Year", "Month", "Time", "Amount",
                                               "Merchant_City", "Merchant_State", "Is_Fraud"]))
    write_csv(df, f"{scratch}/lake")
    assert same_rows(rows_of_spark(read_lake(spark, f"{scratch}/lake", keep_empty=True)), rows_of_spark(df))
    plain = read_lake(spark, f"{scratch}/lake").where(F.col("Merchant_State").isNull()).count()
    assert plain == 2


def test_kafka_options():
    src = TopicSource(topics=("card-txn",), brokers="b:9092", starting_offsets="latest",
                      fail_on_data_loss=False, max_per_trigger=1000, spread=12)
    opts = src.kafka_reader_options()
    assert opts["kafka.bootstrap.servers"] == "b:9092"
    assert opts["subscribe"] == "card-txn"
    assert opts["startingOffsets"] == "latest"
    assert opts["failOnDataLoss"] == "false"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["minPartitions"] == "12"


def test_trigger_options():
    assert trigger_options("availableNow") == {"availableNow": True}
    assert trigger_options("5 seconds") == {"processingTime": "5 seconds"}
    assert trigger_options(None) == {}


def test_compaction_target_guard(spark, scratch):
    with pytest.raises(SinkGuardError):
        guard_compaction_target(spark, f"{scratch}/src", f"{scratch}/src")
    with pytest.raises(SinkGuardError):
        guard_compaction_target(spark, f"{scratch}/src/sub", f"{scratch}/src")
    guard_compaction_target(spark, f"{scratch}/src", f"{scratch}/other")
    assert paths.overlaps(spark, "/a/b", "/a/b/c") and not paths.overlaps(spark, "/a/b", "/a/bc")


def test_invalid_rows_and_sides_are_written(spark, small, scratch):
    from swipeflow.operators.quality import validate_transactions, write_invalid_rows, write_sides
    rows = spark.read.parquet(f"{small}/card_txn.parquet")
    checked = validate_transactions(rows)
    write_invalid_rows(checked, f"{scratch}/invalid")
    assert spark.read.parquet(f"{scratch}/invalid").count() == checked.where(~F.col("valid")).count()
    write_sides(rows, f"{scratch}/sides")
    fraud = spark.read.parquet(f"{scratch}/sides/side=fraud").count()
    other = spark.read.parquet(f"{scratch}/sides/side=not_fraud").count()
    assert fraud + other == rows.count() and fraud == rows.where(F.col("Is_Fraud") == "Yes").count()


def test_exports_with_different_headers_are_published_by_name(spark, scratch):
    import json
    from swipeflow.plans.loads import publish_csv_exports
    # Exports made up for the test.
    texts = {"a": 'User,Is Fraud?,City\n1,No,"Köln, ""Altstadt"""\n2,,\n', "b": 'City,User\n"two\nlines",3\n', "c": "City,User\nRome,4\n"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    sent = publish_csv_exports(spark, [f"{scratch}/{name}.csv" for name in texts], topic="exports").collect()
    assert {m.topic for m in sent} == {"exports"} and all(m.key is None for m in sent)
    assert sorted((json.loads(bytes(m.value)) for m in sent), key=lambda m: m["User"]) == [
        {"User": "1", "Is Fraud?": "No", "City": 'Köln, "Altstadt"'}, {"User": "2", "Is Fraud?": "", "City": ""},
        {"City": "two\nlines", "User": "3"}, {"City": "Rome", "User": "4"},
    ]


def test_row_comparison_sees_lost_and_changed_rows(spark):
    from swipeflow.operators.compare import require_same_rows
    rows = spark.createDataFrame([("a", 1.5), ("a", 1.5), (None, None)], "t string, x float")
    require_same_rows(rows.orderBy("x"), rows, "copy")
    for other in (rows.distinct(), rows.withColumn("t", F.lit("b"))):
        with pytest.raises(RuntimeError):
            require_same_rows(other, rows, "copy")

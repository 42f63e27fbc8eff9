import argparse
import os

from pyspark.sql import functions as F

from swipeflow import cli
from swipeflow.plans.loads import EMBEDDED_DRIVER
from swipeflow.schemas import TOPIC_JSON, TXN_COLUMNS
from swipeflow.sinks.lakes import write_csv
from swipeflow.sources.files import read_lake


def test_publish_clean_load_and_compact_from_the_command_line(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/card_txn.parquet")
    csv_path = os.path.join(scratch, "feed")
    header = [c if c != "Is_Fraud" else "Is Fraud?" for c in TXN_COLUMNS]
    write_csv(rows.toDF(*header), csv_path)

    topic = os.path.join(scratch, "topic", "run-0")
    assert cli.main(["publish", "--csv", csv_path, "--topic-path", topic, "--topic", "card-txn"]) == 0
    assert spark.read.parquet(topic).count() == rows.count()

    lake, ck = os.path.join(scratch, "lake"), os.path.join(scratch, "ck")
    assert cli.main(["clean-stream", "--topic-path", topic, "--topic", "card-txn", "--lake", lake,
                     "--checkpoint", ck, "--trigger", "availableNow"]) == 0
    legit = rows.fillna("").where(F.col("Is_Fraud") == "No").count()
    assert read_lake(spark, lake).count() == legit

    url = f"jdbc:derby:{scratch}/db;create=true"
    assert cli.main(["load-report", "--lake", lake, "--url", url, "--driver", EMBEDDED_DRIVER]) == 0
    loaded = spark.read.jdbc(url, "report", properties={"driver": EMBEDDED_DRIVER})
    assert 0 < loaded.count() <= legit

    fraud_src = os.path.join(scratch, "fraud")
    spark.read.parquet(f"{small}/fraud_lake.parquet").drop("part_file").repartition(5).write.csv(fraud_src)
    assert cli.main(["compact", "--source", fraud_src, "--target", os.path.join(scratch, "fraud-c"),
                     "--files", "2"]) == 0
    assert spark.read.csv(os.path.join(scratch, "fraud-c")).count() == spark.read.csv(fraud_src).count()


def test_stream_commands_choose_where_and_how_to_read():
    parser = argparse.ArgumentParser()
    cli._stream_args(parser, "--out")

    def options(*given, **defaults):
        args = parser.parse_args(["--brokers", "b:9092", "--out", "o", "--checkpoint", "c", *given])
        return cli._source(args, TOPIC_JSON, **defaults).kafka_reader_options()

    plain = options(starting="latest", fail_on_loss=False)
    assert (plain["startingOffsets"], plain["failOnDataLoss"], "minPartitions" in plain) == ("latest", "false", False)
    chosen = options("--starting-offsets", '{"card-txn":{"0":5}}', "--fail-on-data-loss", "--min-partitions", "64", fail_on_loss=False)
    assert (chosen["startingOffsets"], chosen["failOnDataLoss"], chosen["minPartitions"]) == ('{"card-txn":{"0":5}}', "true", "64")
    assert options("--no-fail-on-data-loss")["failOnDataLoss"] == "false"

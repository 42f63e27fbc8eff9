import csv
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from swipeflow.plans import loads
from swipeflow.schemas import REPORT_COLUMNS, TXN_COLUMNS, TXN_JSON_KEYS
from swipeflow.sinks.lakes import SinkGuardError, write_csv
from swipeflow.sinks import paths
from swipeflow.sources.files import read_lake
from tests.oracle import assert_same, rows_of_spark, same_rows

SQL_CASES = [
    ("report_load_all", loads.REPORT_LOAD_ALL_SQL),
    ("report_load_period", loads.REPORT_LOAD_PERIOD_SQL),
    ("report_load_year_text", loads.REPORT_LOAD_YEAR_TEXT_SQL),
    ("report_replace_period", loads.REPORT_REPLACE_PERIOD_SQL),
    ("report_table_reconciliation", loads.REPORT_TABLE_RECONCILIATION_SQL),
    ("report_load_new_files", loads.REPORT_LOAD_NEW_FILES_SQL),
    ("fraud_lake_compaction", loads.FRAUD_LAKE_COMPACTION_SQL),
    ("report_lake_compaction", loads.REPORT_LAKE_COMPACTION_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[n for n, _ in SQL_CASES])
def test_load_matches_sql(spark, folder, name, sql):
    assert_same(getattr(loads, name)(spark, folder), folder, sql)


def _lines(spark, small):
    return spark.read.parquet(f"{small}/report_lake.parquet").select(*REPORT_COLUMNS)


def test_compaction_keeps_rows_and_refuses_overlap(spark, small, scratch):
    src = f"{scratch}/fraud"
    lines = spark.read.parquet(f"{small}/fraud_lake.parquet").drop("part_file")
    write_csv(lines.repartition(7), src, header=False)
    before = paths.count_files(spark, src, ".csv")
    with pytest.raises(SinkGuardError):
        loads.compact_csv_folder(spark, src, f"{src}/inside", files=2)
    loads.compact_csv_folder(spark, src, f"{scratch}/compacted", files=2)
    assert paths.count_files(spark, f"{scratch}/compacted", ".csv") <= 2
    assert paths.count_files(spark, src, ".csv") == before
    got = loads.read_headerless(spark, f"{scratch}/compacted", loads.FRAUD_LAKE_DDL)
    assert same_rows(rows_of_spark(got), rows_of_spark(loads.read_headerless(spark, src, loads.FRAUD_LAKE_DDL)))


def test_report_compaction_writes_one_file_per_folder(spark, small):
    df = loads.report_lake_compaction(spark, small)
    files = df.select(F.col("folder"), F.input_file_name().alias("f")).distinct()
    per_folder = files.groupBy("folder").count().collect()
    assert per_folder and all(r["count"] == 1 for r in per_folder)


def test_published_json_decodes_to_the_source_rows(spark, small):
    got = sorted(tuple(json.loads(bytes(r.value).decode("utf-8"))[k] for k in TXN_JSON_KEYS)
                 for r in loads.publish_transactions(spark, small).collect())
    want = sorted(tuple("" if r[c] is None else r[c] for c in TXN_COLUMNS)
                  for r in spark.read.parquet(f"{small}/card_txn.parquet").collect())
    assert got == want
    msgs = loads.publish_transactions(spark, small)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    assert {r.topic for r in msgs.select("topic").distinct().collect()} == {"card-txn"}


def test_published_lines_split_back_into_fields(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.exists(folder):
        folder = os.path.join(data_root, "sf0.001")
    got = sorted(tuple(next(csv.reader(io.StringIO(r.value, newline=""))))
                 for r in loads.publish_delimited(spark, folder).collect())
    def norm(r):
        out = []
        for c in TXN_COLUMNS:
            v = "" if r[c] is None else r[c]
            if c == "Amount" and v.startswith("$"):
                v = v[1:]
            out.append(v)
        return tuple(out)
    want = sorted(norm(r) for r in spark.read.parquet(f"{folder}/card_txn.parquet").collect())
    assert got == want


def test_report_lake_folder_compaction_round_trips(spark, small, scratch):
    src = f"{scratch}/lake-src"
    first = loads.report_lake_compaction(spark, small)
    loads.compact_report_lake(first, src)
    with pytest.raises(SinkGuardError):
        loads.compact_report_lake_folder(spark, src, f"{src}/Year=1999")
    loads.compact_report_lake_folder(spark, src, f"{scratch}/lake-dst")
    again = loads.read_compacted_report_lake(spark, f"{scratch}/lake-dst")
    assert same_rows(rows_of_spark(again), rows_of_spark(first))


def test_report_lake_without_flat_files_compacts(spark, small, scratch):
    lines = loads.report_lake_compaction(spark, small).where(F.col("folder") != "")
    src = f"{scratch}/parted-only"
    loads.compact_report_lake(lines, src)
    loads.compact_report_lake_folder(spark, src, f"{scratch}/parted-out")
    out = loads.read_compacted_report_lake(spark, f"{scratch}/parted-out")
    assert same_rows(rows_of_spark(out), rows_of_spark(lines))


def test_a_large_lake_file_is_read_by_several_tasks(spark, small, scratch):
    lines = _lines(spark, small).fillna("").where(~F.concat_ws("", *REPORT_COLUMNS).rlike("[\r\n]"))
    write_csv(lines.coalesce(1), f"{scratch}/lake")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        whole, split = read_lake(spark, f"{scratch}/lake"), read_lake(spark, f"{scratch}/lake", multi_line=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert rows_of_spark(whole) == rows_of_spark(split)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

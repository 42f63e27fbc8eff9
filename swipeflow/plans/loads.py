"""Report loads, lake compaction and publishing: the batch jobs of the feed.

The job functions take DataFrames, paths and a JDBC target; the query
functions of (spark, folder) run them over a folder's tables into a fresh
scratch folder (and an embedded database there) and return the result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeflow.operators.lake import lake_folder
from swipeflow.operators.report import blank_to_null, lines_of_period, period_condition, reconcile_periods
from swipeflow.schemas import (
    FRAUD_LAKE_COLUMNS,
    FRAUD_LAKE_DDL,
    REPORT_COLUMNS,
    TOPIC_DELIMITED,
    TOPIC_JSON,
    text_struct,
)
from swipeflow.session import fresh_dir, table_path
from swipeflow.sinks import jdbc, paths
from swipeflow.sinks.lakes import SinkGuardError, guard_compaction_target, write_csv
from swipeflow.sinks.topics import delimited_messages, export_messages, json_messages, publish_to_files
from swipeflow.sources.files import LAKE_CSV_OPTIONS, NULL_MARKER, read_exports, read_headerless, read_lake, read_table

#: Columns that split the report table into parts read in parallel.
PERIOD = ("Year", "Month")
REPORT_URL_KEY = "spark.swipeflow.report.url"
EMBEDDED_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def embedded_report_table(spark: SparkSession, label: str) -> jdbc.JdbcTable:
    """A report table in a fresh embedded database under the checkpoint folder.

    Only one process can open such a database.  On a cluster the session
    setting ``spark.swipeflow.report.url`` must name a database that all
    executors reach; each call then uses a new table in it.
    """
    url = spark.conf.get(REPORT_URL_KEY, None)
    if url:
        return jdbc.JdbcTable.from_env(url, f"report_{uuid.uuid4().hex[:12]}")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{REPORT_URL_KEY} is not set; set it to the JDBC URL of a database every executor reaches")
    work = fresh_dir(spark, label)
    return jdbc.JdbcTable(f"jdbc:derby:{work}/reportdb;create=true", "report", {"driver": EMBEDDED_DRIVER})


# --- Report loads -----------------------------------------------------------

def load_report(lines: DataFrame, target: jdbc.JdbcTable, year: int | str | None = None,
                month: int | str | None = None, preview: bool = False) -> DataFrame:
    """Replace the whole report table with one period of lake lines.

    Loading October and then November leaves only November: the table is
    dropped and recreated on every load.  Returns the rows that were loaded.
    """
    rows = lines_of_period(lines, year, month)
    if preview:
        rows.show(20)
        rows.printSchema()
    jdbc.overwrite(rows, target)
    return rows


def load_report_from_lake(spark: SparkSession, lake: str, target: jdbc.JdbcTable,
                          year: int | str | None = None, month: int | str | None = None,
                          partitioned: bool = False, preview: bool = True, multi_line: bool = True) -> DataFrame:
    """Read a CSV report lake with the fixed text schema and load one period.

    For a partitioned lake the period filter on ``Year``/``Month`` prunes the
    scan to the matching folders.  Without ``multi_line`` large files are read
    by many tasks, see :func:`read_lake`.
    """
    lines = read_lake(spark, lake, partition_columns=("Year", "Month") if partitioned else (), multi_line=multi_line)
    return load_report(lines, target, year, month, preview)


def replace_report_period(spark: SparkSession, lines: DataFrame, target: jdbc.JdbcTable,
                          year: int, month: int) -> int:
    """Replace one year and month in the report table, keeping every other period.

    The period's lines are staged in a side table by the executors; then a
    single transaction deletes the table's rows of that period and inserts
    the staged rows.  Rerunning it gives the same table.  Returns the number
    of rows deleted.
    """
    staged = target.with_table(f"{target.table}_stage")
    jdbc.overwrite(lines_of_period(lines, year, month), staged)
    labels = jdbc.query(
        spark, target,
        f'SELECT DISTINCT CAST("Year" AS {jdbc.TEXT_CAST}) AS "Year", '
        f'CAST("Month" AS {jdbc.TEXT_CAST}) AS "Month" FROM {target.table}',
    )
    # The distinct (year, month) labels of a table are few: one per period
    # and spelling, never one per row.
    matching = [
        (r["Year"], r["Month"])
        for r in labels.where(
            (F.col("Year").try_cast("int") == year) & (F.col("Month").try_cast("int") == month)
        ).collect()
    ]
    deleted = jdbc.replace_rows(spark, target, staged, ["Year", "Month"], matching)
    jdbc.drop_table(spark, staged)
    return deleted


def load_new_files(spark: SparkSession, lines: DataFrame, target: jdbc.JdbcTable) -> int:
    """Append the lines of those lake files that no earlier load has taken; returns the number of new files.

    ``lines`` has the report columns and ``part_file``.  A second table, named
    after the report table, lists the files taken and the load that took them.
    The executors write new lines and file names to two side tables; one
    transaction then adds both to the real ones.  A load that stops before that
    leaves no trace, and one that stops after it finds nothing left to do.
    Loads of one table must not run at the same time.
    """
    ledger = target.with_table(f"{target.table}_files")
    new_lines, new_files = target.with_table(f"{target.table}_new"), target.with_table(f"{target.table}_new_files")
    stored = blank_to_null(lines, [*REPORT_COLUMNS, "part_file"]).where(period_condition()).withColumn("load_no", F.lit(0))
    files = lines.select("part_file").distinct().withColumn("load_no", F.lit(0))
    jdbc.create_if_missing(stored, target)
    jdbc.create_if_missing(files, ledger)
    taken = jdbc.read(spark, ledger)
    number = taken.agg(F.coalesce(F.max("load_no"), F.lit(0)) + 1).first()[0]
    jdbc.overwrite(files.join(taken, "part_file", "left_anti").withColumn("load_no", F.lit(number)), new_files)
    # The files now listed are fixed, whatever arrives in the lake meanwhile.
    chosen = jdbc.read(spark, new_files).select("part_file").persist()
    added = chosen.count()
    if added:
        fresh = stored.join(chosen, "part_file", "left_semi").withColumn("load_no", F.lit(number))
        jdbc.overwrite(fresh.select(*stored.columns), new_lines)
        jdbc.execute_together(spark, target, [
            f"INSERT INTO {target.table} SELECT * FROM {new_lines.table}",
            f"INSERT INTO {ledger.table} SELECT * FROM {new_files.table}",
        ])
    chosen.unpersist()
    return added


def _lake_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "report_lake"))


def report_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load every lake line with a real year into a fresh report table; read it back."""
    target = embedded_report_table(spark, "report-load-all")
    load_report(_lake_lines(spark, folder).select(*REPORT_COLUMNS), target)
    return jdbc.read(spark, target, split_by=PERIOD)


def report_load_period(spark: SparkSession, folder: str, year: int | None = 2002,
                       month: int | None = 10) -> DataFrame:
    """Load one year and month (integers) into a fresh report table; read it back."""
    target = embedded_report_table(spark, "report-load-period")
    load_report(_lake_lines(spark, folder).select(*REPORT_COLUMNS), target, year, month)
    return jdbc.read(spark, target, split_by=PERIOD)


def report_load_year_text(spark: SparkSession, folder: str, year: str = "2003") -> DataFrame:
    """Load the lines whose year is exactly the given text; read the table back."""
    target = embedded_report_table(spark, "report-load-year")
    load_report(_lake_lines(spark, folder).select(*REPORT_COLUMNS), target, year, None)
    return jdbc.read(spark, target, split_by=PERIOD)


def report_replace_period(spark: SparkSession, folder: str, year: int = 2002, month: int = 10) -> DataFrame:
    """Start from the flat-file lines, then replace one period with all of its lines."""
    target = embedded_report_table(spark, "report-replace")
    lines = _lake_lines(spark, folder)
    flat = lines.where(~F.col("part_file").contains("/")).select(*REPORT_COLUMNS)
    load_report(flat, target)
    replace_report_period(spark, lines.select(*REPORT_COLUMNS), target, year, month)
    return jdbc.read(spark, target, split_by=PERIOD)


def report_load_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lake's flat files, then what is new in the whole lake, then nothing; read the table back."""
    target = embedded_report_table(spark, "report-new-files")
    lines = _lake_lines(spark, folder)
    for present in (lines.where(~F.col("part_file").contains("/")), lines, lines):
        load_new_files(spark, present, target)
    return jdbc.read(spark, target, split_by=PERIOD)


def report_table_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lake's flat files only, then count all lake lines against table rows per stored period.

    ``missing`` shows which periods still lack the lines of the lake's
    ``Year=`` folders, as after a load that does not know these.
    """
    target = embedded_report_table(spark, "report-reconcile")
    lines = _lake_lines(spark, folder)
    load_report(lines.where(~F.col("part_file").contains("/")).select(*REPORT_COLUMNS), target)
    return reconcile_periods(lines_of_period(lines), jdbc.read(spark, target, split_by=PERIOD))


# --- Compaction -------------------------------------------------------------

def compact_lines(lines: DataFrame, target: str, files: int = 1, header: bool = False) -> None:
    """Rewrite rows as at most ``files`` CSV files in ``target``, replacing it.

    Rows are spread evenly over the files, so the read side stays fully
    parallel and only the final write uses ``files`` tasks.
    """
    write_csv(lines.repartition(files), target, header=header, mode="overwrite")


def compact_csv_folder(spark: SparkSession, source: str, target: str, schema: str = FRAUD_LAKE_DDL,
                       files: int = 1, header: bool = False) -> None:
    """Compact a folder of small headerless CSV files into a separate target folder.

    The target must not equal or overlap the source or any running file
    sink; the source is only read.
    """
    guard_compaction_target(spark, source, target)
    lines = (
        spark.read.schema(schema).options(**LAKE_CSV_OPTIONS).option("header", header)
        .option("lineSep", "\n").option("nullValue", NULL_MARKER).option("emptyValue", "").csv(source)
    )
    compact_lines(lines, target, files, header)


def fraud_lake_compaction(spark: SparkSession, folder: str, files: int = 1) -> DataFrame:
    """The fraud lake rewritten as ``files`` files in a separate folder, read back."""
    target = f"{fresh_dir(spark, 'fraud-compaction')}/compacted"
    lines = read_table(spark, table_path(folder, "fraud_lake"), FRAUD_LAKE_COLUMNS)
    compact_lines(lines, target, files)
    return read_headerless(spark, target, FRAUD_LAKE_DDL)


def compact_report_lake(lines: DataFrame, target: str) -> None:
    """Rewrite report-lake lines as exactly one headered CSV file per folder.

    ``lines`` carries the eight report columns and ``folder`` ("" for flat
    files, ``Year=Y`` or ``Year=Y/Month=M``).  Each layout is written with
    the matching ``partitionBy`` on the values named by the folder itself, so
    a line never changes folder and, inside a partition folder, its year and
    month are the folder's, as a partitioned lake stores them.

    Lines of any other folder, and a target that already exists, raise: the
    first would be lost, and a second run would double every line.
    """
    if paths.exists(lines.sparkSession, target):
        raise SinkGuardError(f"compaction target {target} already exists")
    known = r"^(Year=[^/]*(/Month=[^/]*)?)?$"
    strays = lines.where(~F.coalesce(F.col("folder").rlike(known), F.lit(False))).select("folder").take(1)
    if strays:
        raise ValueError(f"folder {strays[0]['folder']!r} fits no layout of the report lake")
    year_dir = F.regexp_extract(F.col("folder"), r"^Year=([^/]*)", 1)
    month_dir = F.regexp_extract(F.col("folder"), r"/Month=([^/]*)$", 1)
    flat = lines.where(F.col("folder") == "").select(*REPORT_COLUMNS)
    by_year = lines.where(F.col("folder").rlike(r"^Year=[^/]*$")).select(
        *[c for c in REPORT_COLUMNS if c != "Year"], year_dir.alias("Year")
    )
    by_month = lines.where(F.col("folder").rlike(r"^Year=[^/]*/Month=[^/]*$")).select(
        *[c for c in REPORT_COLUMNS if c not in ("Year", "Month")], year_dir.alias("Year"),
        month_dir.alias("Month"),
    )
    write_csv(flat.repartition(1), target, header=True, mode="append")
    write_csv(by_year.repartition("Year"), target, header=True, mode="append", partition_by=("Year",))
    write_csv(by_month.repartition("Year", "Month"), target, header=True, mode="append",
              partition_by=("Year", "Month"))


_NULL_DIR = "__HIVE_DEFAULT_PARTITION__"


def read_compacted_report_lake(spark: SparkSession, root: str) -> DataFrame:
    """Lines of a compacted report lake with their folder, layouts read separately."""
    def reader(schema):
        return (
            spark.read.schema(schema).options(**LAKE_CSV_OPTIONS).option("header", True)
            .option("nullValue", NULL_MARKER).option("emptyValue", "").option("basePath", root)
        )

    def dir_value(c: str):
        return F.coalesce(F.col(c), F.lit(_NULL_DIR))

    layouts = []
    if paths.has_matches(spark, f"{root}/*.csv"):
        layouts.append(reader(text_struct(REPORT_COLUMNS)).csv(f"{root}/*.csv").withColumn("folder", F.lit("")))
    if paths.has_matches(spark, f"{root}/Year=*/*.csv"):
        year_schema = text_struct([c for c in REPORT_COLUMNS if c != "Year"] + ["Year"])
        layouts.append(reader(year_schema).csv(f"{root}/Year=*/*.csv").withColumn(
            "folder", F.concat(F.lit("Year="), dir_value("Year"))
        ))
    if paths.has_matches(spark, f"{root}/Year=*/Month=*/*.csv"):
        month_schema = text_struct([c for c in REPORT_COLUMNS if c not in ("Year", "Month")] + ["Year", "Month"])
        layouts.append(reader(month_schema).csv(f"{root}/Year=*/Month=*/*.csv").withColumn(
            "folder", F.concat(F.lit("Year="), dir_value("Year"), F.lit("/Month="), dir_value("Month"))
        ))
    cols = REPORT_COLUMNS + ["folder"]
    if not layouts:
        return spark.createDataFrame([], text_struct(cols))
    return reduce(lambda a, b: a.unionByName(b), [df.select(*cols) for df in layouts])


def compact_report_lake_folder(spark: SparkSession, source: str, target: str) -> None:
    """Compact a CSV report lake (flat, ``Year=`` and ``Year=/Month=`` files) into ``target``.

    One headered file per folder; the target must not overlap the source or
    a running sink, and the source is only read.
    """
    guard_compaction_target(spark, source, target)
    compact_report_lake(read_compacted_report_lake(spark, source), target)


def report_lake_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The report lake merged to one file per folder in a separate target, read back."""
    target = f"{fresh_dir(spark, 'report-compaction')}/compacted"
    lines = read_table(spark, table_path(folder, "report_lake")).select(
        *REPORT_COLUMNS, lake_folder().alias("folder")
    )
    compact_report_lake(lines, target)
    return read_compacted_report_lake(spark, target)


# --- Publishing -------------------------------------------------------------

def _published(spark: SparkSession, messages: DataFrame, label: str) -> DataFrame:
    topic_dir = f"{fresh_dir(spark, label)}/topic/run-0"
    publish_to_files(messages, topic_dir)
    return spark.read.parquet(topic_dir)


def publish_transactions(spark: SparkSession, folder: str, topic: str = TOPIC_JSON) -> DataFrame:
    """Every source row published as one unkeyed JSON message; the topic read back."""
    rows = read_table(spark, table_path(folder, "card_txn"))
    return _published(spark, json_messages(rows, topic), "publish-json").select("key", "value", "topic")


def publish_csv_exports(spark: SparkSession, exports: list[str], topic: str = TOPIC_JSON) -> DataFrame:
    """Every row of several CSV exports published by its own export's header; the topic read back."""
    messages = export_messages(read_exports(spark, exports), topic)
    return _published(spark, messages, "publish-exports").select("key", "value", "topic")


def publish_delimited(spark: SparkSession, folder: str, topic: str = TOPIC_DELIMITED) -> DataFrame:
    """Every source row published as one comma-separated message; the topic read back."""
    rows = read_table(spark, table_path(folder, "card_txn"))
    out = _published(spark, delimited_messages(rows, topic), "publish-delimited")
    return out.select("key", F.col("value").cast("string").alias("value"), "topic")


# --- The same results in SQL over report_lake and fraud_lake views ---------

_LOADED = ", ".join(f"nullif(\"{c}\", '') AS \"{c}\"" for c in REPORT_COLUMNS)

REPORT_LOAD_ALL_SQL = f"""
SELECT * FROM (SELECT {_LOADED} FROM report_lake) WHERE "Year" IS NOT NULL AND "Year" <> '-1'
"""

REPORT_LOAD_PERIOD_SQL = f"""
SELECT * FROM (SELECT {_LOADED} FROM report_lake)
WHERE TRY_CAST("Year" AS INTEGER) = 2002 AND TRY_CAST("Month" AS INTEGER) = 10
"""

REPORT_LOAD_YEAR_TEXT_SQL = f"""
SELECT * FROM (SELECT {_LOADED} FROM report_lake) WHERE "Year" = '2003'
"""

REPORT_REPLACE_PERIOD_SQL = f"""
WITH flat AS (
  SELECT * FROM (SELECT {_LOADED} FROM report_lake WHERE NOT contains(part_file, '/'))
  WHERE "Year" IS NOT NULL AND "Year" <> '-1'
)
SELECT * FROM flat
WHERE NOT (coalesce(TRY_CAST("Year" AS INTEGER) = 2002, false) AND coalesce(TRY_CAST("Month" AS INTEGER) = 10, false))
UNION ALL
SELECT * FROM (SELECT {_LOADED} FROM report_lake)
WHERE TRY_CAST("Year" AS INTEGER) = 2002 AND TRY_CAST("Month" AS INTEGER) = 10
"""

REPORT_LOAD_NEW_FILES_SQL = f"""
SELECT * FROM (SELECT {_LOADED}, part_file, CASE WHEN contains(part_file, '/') THEN 2 ELSE 1 END AS load_no FROM report_lake)
WHERE "Year" IS NOT NULL AND "Year" <> '-1'
"""

REPORT_TABLE_RECONCILIATION_SQL = f"""
SELECT "Year" AS year, "Month" AS month, count(*) AS lake_lines, count(*) FILTER (WHERE flat) AS table_rows,
       count(*) FILTER (WHERE NOT flat) AS missing
FROM (SELECT {_LOADED}, NOT contains(part_file, '/') AS flat FROM report_lake) WHERE "Year" IS NOT NULL AND "Year" <> '-1'
GROUP BY 1, 2
"""

FRAUD_LAKE_COMPACTION_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in FRAUD_LAKE_COLUMNS)} FROM fraud_lake
"""

REPORT_LAKE_COMPACTION_SQL = """
WITH l AS (SELECT *, regexp_extract(part_file, '^(.*)/[^/]*$', 1) AS folder FROM report_lake)
SELECT "Transaction_Date",
       CASE WHEN folder = '' THEN "Year" ELSE regexp_extract(folder, '^Year=([^/]*)', 1) END AS "Year",
       CASE WHEN contains(folder, '/Month=') THEN regexp_extract(folder, '/Month=([^/]*)$', 1)
            ELSE "Month" END AS "Month",
       "Time", "Amount", "Merchant_City", "Merchant_State", "Is_Fraud", folder
FROM l
"""

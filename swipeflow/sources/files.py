"""Batch readers for the feed's files and the lakes it writes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from swipeflow.schemas import REPORT_COLUMNS, TXN_COLUMNS, text_struct

# CSV dialect of every lake the jobs write: headered, double quotes doubled,
# values never trimmed, so a row reads back exactly as it was written.
LAKE_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

# On read, an unquoted empty field is null and a quoted one ("") is empty
# text; this marker only has to differ from every real value.
NULL_MARKER = "\u0000"


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A Parquet table, optionally pruned to ``columns`` at the scan."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def plain_name(header: str) -> str:
    """A header cell as a column name: ``Is Fraud?`` reads as ``Is_Fraud``."""
    return re.sub(r"\W+", "_", header.strip()).strip("_")


def read_headered_csv(spark: SparkSession, path: str, columns: list[str] = TXN_COLUMNS,
                      header_names: list[str] | None = None, multi_line: bool = False) -> DataFrame:
    """The source feed: headered CSV, every field text, empty cells as ``""``.

    Fields bind to ``columns`` by their names in the header (``header_names``
    if these differ), in whatever order the files hold them.  A missing name
    raises, and so does a file whose header differs from the first one's.

    Large files are split over many tasks.  Values may then hold no line
    break: a record with too few or too many fields raises.  ``multi_line``
    allows line breaks and reads each file in one task.
    """
    reader = spark.read.options(**LAKE_CSV_OPTIONS | {"multiLine": str(multi_line).lower()}).option("header", True)
    found = reader.csv(path).columns
    places = {plain_name(name): i for i, name in enumerate(found)}
    missing = [name for name in header_names or columns if plain_name(name) not in places]
    if missing:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    rows = _numbered_fields(reader, path, found)
    bound = [F.col(f"field_{places[plain_name(h)]}").alias(c) for h, c in zip(header_names or columns, columns)]
    return rows.select(*bound).fillna("")


def _numbered_fields(reader: DataFrameReader, paths: str | list[str], names: list[str]) -> DataFrame:
    """All fields as text, as ``field_0``, ``field_1`` and so on; a file with another header than ``names`` raises."""
    rows = reader.schema(text_struct(names)).option("enforceSchema", False).option("mode", "FAILFAST").csv(paths)
    return rows.toDF(*[f"field_{i}" for i in range(len(names))])


def read_exports(spark: SparkSession, exports: list[str]) -> list[tuple[list[str], DataFrame]]:
    """CSV exports whose columns differ in order and number: one pair of header and rows per distinct header.

    Each export is a file, or a folder of files with one header.  Its fields
    are text, named ``field_0`` and so on in the header's order; empty cells
    read as ``""``.  Values may hold line breaks, so each file is read in one
    task.  Exports that share a header are read together.
    """
    reader = spark.read.options(**LAKE_CSV_OPTIONS).option("header", True)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for export in exports:
        by_header.setdefault(tuple(reader.csv(export).columns), []).append(export)
    return [(list(names), _numbered_fields(reader, paths, names).fillna("")) for names, paths in by_header.items()]


def read_headerless(spark: SparkSession, path: str, schema) -> DataFrame:
    """A headerless CSV folder in the lake's dialect, with empty text kept apart from null.

    Rows end at line feeds only: the reader would otherwise take a carriage
    return inside the first row's values for the row separator.
    """
    return (
        spark.read.schema(schema).options(**LAKE_CSV_OPTIONS).option("header", False).option("lineSep", "\n")
        .option("nullValue", NULL_MARKER).option("emptyValue", "").csv(path)
    )


def read_lake(spark: SparkSession, path: str, keep_empty: bool = False,
              partition_columns: tuple[str, ...] = (), multi_line: bool = True) -> DataFrame:
    """Read a report lake with the fixed eight-column text schema.

    By default empty text reads as null, as a plain CSV reader sees it; with
    ``keep_empty`` a quoted ``""`` stays empty.  For a lake partitioned into
    ``Year=``/``Month=`` folders pass ``partition_columns``: they are read as
    text from the folder names (``09`` stays ``09``) and the result keeps the
    report column order.

    Values may hold line breaks, so each file is read in one task.  Without
    ``multi_line`` large files are split over many tasks; use that where no
    value has a line break.
    """
    file_cols = [c for c in REPORT_COLUMNS if c not in partition_columns]
    schema = text_struct(file_cols + list(partition_columns))
    options = LAKE_CSV_OPTIONS | {"multiLine": str(multi_line).lower()}
    reader = spark.read.schema(schema).options(**options).option("header", True)
    if keep_empty:
        reader = reader.option("nullValue", NULL_MARKER).option("emptyValue", "")
    return reader.csv(path).select(*REPORT_COLUMNS)

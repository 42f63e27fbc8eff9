"""Message payload codecs: JSON objects and comma-separated lines.

Producers publish one transaction per message, either as a JSON object keyed
by field name or as one CSV line bound by position.  Decoding never fails a
job: unreadable payloads decode to all-null fields and the caller decides what
to do with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeflow.schemas import TXN_COLUMNS, TXN_JSON_KEYS, text_struct

# CSV dialect of the delimited topic: comma separated, double quotes around
# fields that need them, inner quotes doubled, values never trimmed.
DELIMITED_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes decoded as UTF-8 text (null stays null)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def json_object_text(value: Column | str = "value") -> Column:
    """The payload as text if it is one JSON value and nothing more, else null.

    The JSON functions read the first value and ignore what follows it, which
    would hide a second transaction in the same payload.
    """
    text = payload_text(value)
    return F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, text)


def decode_json(df: DataFrame, value: str = "value", keys: list[str] = TXN_JSON_KEYS,
                names: list[str] = TXN_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode a JSON payload column into one text column per transaction field.

    ``keys`` are the JSON keys to bind, matched exactly (case counts), in the
    order of the output ``names``; the ``keep`` columns come first.  A JSON
    number or boolean is kept as its text; a missing key gives null;
    malformed, empty or null payloads give null in every field.

    The payload is parsed once into a struct in its own projection, and the
    fields are read from that struct: reading fields straight off the parser
    would make the optimizer split it into one parse per field.
    """
    parsed = df.select(*keep, F.from_json(json_object_text(value), text_struct(keys)).alias("_json"))
    return parsed.select(*keep, *[F.col("_json").getField(k).alias(n) for k, n in zip(keys, names)])


def encode_json(columns: list[str] = TXN_COLUMNS, keys: list[str] = TXN_JSON_KEYS,
                null_as_empty: bool = True) -> Column:
    """One JSON object per row, as UTF-8 bytes, with every key present.

    With ``null_as_empty`` a null field is published as ``""``, as a CSV
    reader of the source file would have seen it.
    """
    fields = []
    for c, k in zip(columns, keys):
        v = F.col(c).cast("string")
        fields.append((F.coalesce(v, F.lit("")) if null_as_empty else v).alias(k))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def decode_delimited(df: DataFrame, value: str = "value", names: list[str] = TXN_COLUMNS,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Split a comma-separated payload column into positional text fields.

    Quoted fields may hold commas and doubled quotes; missing trailing fields
    and empty fields are null; extra fields are ignored; a null payload gives
    null in every field.  Parsed once per row, like :func:`decode_json`.
    """
    ddl = ", ".join(f"`{c}` STRING" for c in names)
    parsed = df.select(*keep, F.from_csv(payload_text(value), ddl, DELIMITED_OPTIONS).alias("_csv"))
    return parsed.select(*keep, *[F.col("_csv").getField(n).alias(n) for n in names])


def encode_delimited(columns: list[Column]) -> Column:
    """One CSV line (no line end) from the given text columns.

    Null and empty values are written as empty fields; a field holding a
    comma, quote or line break is quoted, with inner quotes doubled.
    """
    return F.to_csv(F.struct(*columns), DELIMITED_OPTIONS)


def decode_json_fields(df: DataFrame, names: list[str], value: str = "value",
                       keep: tuple[str, ...] = (), keys: list[str] = TXN_JSON_KEYS) -> DataFrame:
    """Decode only the named transaction fields of a JSON payload.

    Parsing against the fields a job actually uses keeps the JSON parser from
    materialising the rest of every message.
    """
    by_name = dict(zip(TXN_COLUMNS, keys))
    return decode_json(df, value, keys=[by_name[n] for n in names], names=names, keep=keep)

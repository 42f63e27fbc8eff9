"""Column expressions of the feed: payload codecs and field formats.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation and works unchanged
in batch and streaming plans.
"""

from swipeflow.functions.fields import (
    converted_amount,
    date_label,
    dollars,
    event_time,
    hour_of_time,
    int_field,
    is_fraud,
    is_legit,
    plain_amount,
    time_with_seconds,
)
from swipeflow.functions.payloads import (
    decode_delimited,
    decode_json,
    decode_json_fields,
    encode_delimited,
    encode_json,
    payload_text,
)

__all__ = [
    "converted_amount",
    "date_label",
    "decode_delimited",
    "decode_json",
    "decode_json_fields",
    "dollars",
    "encode_delimited",
    "encode_json",
    "event_time",
    "hour_of_time",
    "int_field",
    "is_fraud",
    "is_legit",
    "payload_text",
    "plain_amount",
    "time_with_seconds",
]

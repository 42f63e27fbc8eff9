"""Round trips of the payload codecs on generated rows (values made up by the generator)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from swipeflow.functions.payloads import decode_delimited, decode_json, encode_delimited, encode_json
from swipeflow.schemas import TXN_COLUMNS
from pyspark.sql import functions as F

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
                 st.sampled_from(["", " ", "a,b", 'q"t', "x\ny", "é ü", "$-7.00", " No"]))
ROWS = st.lists(st.tuples(*[TEXT] * len(TXN_COLUMNS)), min_size=1, max_size=8)
SCHEMA = ", ".join(f"`{c}` string" for c in TXN_COLUMNS)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_json_decoding_undoes_encoding(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    back = decode_json(df.select(encode_json().alias("value")))
    want = sorted(tuple("" if v is None else v for v in r) for r in rows)
    assert sorted(tuple(r) for r in back.collect()) == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_delimited_decoding_undoes_encoding(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    line = encode_delimited([F.col(c) for c in TXN_COLUMNS])
    back = decode_delimited(df.select(line.alias("value")))
    want = sorted((tuple(None if v in (None, "") else v for v in r) for r in rows), key=repr)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == want

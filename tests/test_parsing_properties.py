"""The lenient numeral parsers against a plain-Python definition, on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patrolstat.functions.parsing import decimal_number, whole_number

WHOLE = re.compile(r"^[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*$")
DECIMAL = re.compile(r"^[ \t\n\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t\n\r]*$")


def expected_whole(text):
    if text is None or not WHOLE.match(text):
        return None
    value = int(text.strip())
    return value if -(2**31) <= value < 2**31 else None


def expected_decimal(text):
    if text is None or not DECIMAL.match(text):
        return None
    return float(text.strip())


numeral_like = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. eE\tNaInfity:x", max_size=12),
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{0,4})? ?\Z"),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(numeral_like, min_size=1, max_size=60))
def test_numeral_parsers_match_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(whole_number("t").alias("w"), decimal_number("t").alias("d")).collect()
    assert [r.w for r in got] == [expected_whole(t) for t in texts]
    assert [r.d for r in got] == [expected_decimal(t) for t in texts]

"""Typing of CSV fields agrees with a plain statement of the rules on random field text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.sources.csv import typed_field

# Made-up field text for the test: characters of flight CSV fields, some that never parse.
fields = st.one_of(
    st.text(alphabet="0123456789-.+eENAa ", max_size=12),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.sampled_from(["NA", "NaN", "nan", "", "-", ".", "-.5", "5.", "1e3", "2147483647", "2147483648", "-2147483648"]),
)


def _as_int(text: str):
    if not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def _as_double(text: str):
    if text == "NaN":
        return math.nan
    if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    return float(text)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(fields, min_size=1, max_size=300))
def test_fields_type_as_the_rules_say(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i",
        typed_field(F.col("t"), T.IntegerType()).alias("n"),
        typed_field(F.col("t"), T.DoubleType()).alias("d"),
    ).orderBy("i").collect()
    for text, row in zip(texts, rows):
        assert row.n == _as_int(text), text
        assert _same(row.d, _as_double(text)), text

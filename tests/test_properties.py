"""Generated inputs: Spark-side formatting and text rules agree with Python's own behaviour."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.functions import fixed_decimals, grouped_number, last_token

FINITE = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)
VALUES = st.lists(st.one_of(FINITE, st.sampled_from([math.inf, -math.inf, 0.0, -0.0, 0.05, 2.5, 0.125])),
                  min_size=1, max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=VALUES)
def test_number_text_matches_python_formatting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(fixed_decimals("x", 1).alias("one"), fixed_decimals("x", 2).alias("two"),
                     grouped_number("x", 0).alias("whole")).collect()
    for v, r in zip(values, rows):
        assert r.one == f"{v:.1f}"
        assert r.two == f"{v:.2f}"
        assert r.whole == f"{v:,.0f}"


# Words from a small alphabet separated by runs of spaces, tabs, no-break spaces and line breaks.
WORD = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdeøéüß", min_size=1, max_size=8)
GAP = st.text(alphabet=" \t\u00a0\n", min_size=1, max_size=3)
TYPES = st.lists(st.tuples(st.lists(WORD, max_size=4), GAP, st.booleans()), min_size=1, max_size=100)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=TYPES)
def test_last_word_matches_python_split(spark, parts):
    texts = [gap.join(words) + (gap if trailing else "") for words, gap, trailing in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in df.select(last_token("t").alias("w")).collect()]
    want = [t.split()[-1] if t.split() else None for t in texts]
    assert got == want

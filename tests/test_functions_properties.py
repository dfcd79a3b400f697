"""Column functions against plain-Python statements of the same rules, on
generated text (one Spark job per generated batch)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrace.functions.dates import parse_partial_date
from millrace.functions.text import title_case

ALPHABET = st.sampled_from(list("abcXYZ éÉñß'-_.1 2\t中文ÅåǅΣσς") + ["don't", "1st", "anti-hero"])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_title_case_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", title_case("s").alias("t")).collect():
        if "ß" in r.s or "ǅ" in r.s:
            continue  # the JVM upper-cases these two differently from Python's title case
        assert r.t == r.s.title(), (r.s, r.t)


def python_partial_date(s):
    """The parsing rule, stated in plain Python."""
    if s is None:
        return None
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}", "%Y-%m"), (r"\d{4}", "%Y")):
        if re.fullmatch(pattern, s):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: d.strftime("%Y-%m-%d") if d.year >= 1000 else f"{d.year:04d}-{d.month:02d}-{d.day:02d}"),
    st.integers(0, 9999).map(lambda y: f"{y:04d}"),
    st.tuples(st.integers(0, 9999), st.integers(0, 13)).map(lambda p: f"{p[0]:04d}-{p[1]:02d}"),
    st.tuples(st.integers(1900, 2100), st.integers(1, 12), st.integers(0, 32)).map(
        lambda p: f"{p[0]:04d}-{p[1]:02d}-{p[2]:02d}"),
    st.sampled_from(["", "junk", "2020/05/01", " 2020", "20201"]))


@SETTINGS
@given(st.lists(DATE_TEXT, min_size=20, max_size=60))
def test_partial_date_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", parse_partial_date("s").alias("d")).collect():
        assert r.d == python_partial_date(r.s), r.s

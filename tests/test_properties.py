"""Property checks: the Column versions of the name and severity rules agree with plain Python on random text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.functions.names import clean_header_name, clean_header_name_col, record_column_name, record_column_name_col
from roadpulse.functions.parsing import parse_decimal, parse_severity

HEADER_CHARS = st.text(alphabet=st.sampled_from(list("abcXYZ_09 ().%[]{};:-é")), max_size=12)
SEVERITY_TEXT = st.one_of(
    st.text(alphabet=st.sampled_from(list("0123456789.+- \t\nxa")), max_size=8),
    st.integers(-5, 12).map(str),
    st.floats(-5, 12, allow_nan=False).map(lambda f: f"{f:.2f}"),
)


def python_severity(text):
    if text is None:
        return None
    stripped = re.sub(r"^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$", "", text)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", stripped):
        return None
    whole = int(re.match(r"[+-]?[0-9]+", stripped).group(0))
    return whole if -(2 ** 31) <= whole < 2 ** 31 else None


def python_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t == "NaN":
        return "NaN"
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(HEADER_CHARS, min_size=1, max_size=20))
def test_header_rules_agree(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(clean_header_name_col(F.col("n")), record_column_name_col(F.col("n"))).collect()
    assert [(r[0], r[1]) for r in got] == [(clean_header_name(n), record_column_name(n)) for n in names]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), SEVERITY_TEXT), min_size=1, max_size=20))
def test_severity_and_decimal_agree(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_severity(F.col("t")), parse_decimal(F.col("t"))).collect()
    for text, row in zip(texts, got):
        assert row[0] == python_severity(text), text
        want = python_decimal(text)
        if want == "NaN":
            assert row[1] != row[1], text
        else:
            assert row[1] == want, text


PARAM_TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789-+. \nabx")), max_size=6),
    st.integers(-200, 2000).map(str),
)


def python_param(text, default):
    if text is None:
        return default
    if re.fullmatch(r"-?[0-9]+", text):
        value = int(text)
        return value if -(2 ** 63) <= value < 2 ** 63 else None
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(PARAM_TEXT, PARAM_TEXT), min_size=1, max_size=20))
def test_request_parameters_agree(spark, params):
    from roadpulse.operators.requests import validate_requests

    rows = [(i, "/temporal-analysis", o, n) for i, (o, n) in enumerate(params)]
    log = spark.createDataFrame(rows, "request_id long, endpoint string, offset_param string, limit_param string")
    got = {r.request_id: (r.page_offset, r.page_limit, r.outcome) for r in validate_requests(log).collect()}
    for i, (o, n) in enumerate(params):
        offset, limit = python_param(o, 0), python_param(n, 10)
        ok = offset is not None and limit is not None and offset >= 0 and 0 <= limit <= 100
        assert got[i] == (offset, limit, "ok" if ok else "invalid_params"), (o, n)


def _two(n):
    return f"{n:02d}"


TIME_TEXT = st.one_of(
    st.none(),
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, tail: f"{y}-{_two(mo)}-{_two(d)}{sep}{_two(h)}:{_two(mi)}:{_two(s)}{frac}{tail}",
        st.sampled_from([2023, 2024]), st.integers(0, 13), st.integers(0, 32), st.sampled_from([" ", "T", "x"]),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61), st.sampled_from(["", ".5", ".000000000"]),
        st.sampled_from(["", "", "\n", " "]),
    ),
    st.builds(lambda y, mo, d: f"{y}-{_two(mo)}-{_two(d)}", st.sampled_from([2024]), st.integers(1, 12), st.integers(1, 31)),
    st.sampled_from(["unknown", "N/A", "-", ""]),
)


def python_timestamp(text, separators):
    import datetime as dt

    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:([" + separators + r"])([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?", text)
    if not m:
        return None
    try:
        day = dt.date(int(m[1]), int(m[2]), int(m[3]))
        if m[4] is None:
            return dt.datetime.combine(day, dt.time())
        return dt.datetime.combine(day, dt.time(int(m[5]), int(m[6]), int(m[7])))
    except ValueError:
        return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TIME_TEXT, TIME_TEXT), min_size=1, max_size=20))
def test_time_parsers_agree(spark, pairs):
    from roadpulse.functions.parsing import duration_minutes, parse_local_timestamp

    df = spark.createDataFrame(pairs, "s string, e string")
    got = df.select(F.hour(parse_local_timestamp(F.col("s"))), duration_minutes(F.col("s"), F.col("e"))).collect()
    for (s, e), row in zip(pairs, got):
        ts = python_timestamp(s, " T")
        assert row[0] == (ts.hour if ts else None), s
        a = python_timestamp(s, " ") if s is not None and len(s) > 10 else None
        b = python_timestamp(e, " ") if e is not None and len(e) > 10 else None
        want = (b - a).total_seconds() / 60 if a and b else None
        assert row[1] == want, (s, e)

"""The column rules against plain-Python statements of the same rules, on
random strings built from the characters that matter (digits, signs,
separators, R, spaces, tabs, no-break spaces, letters).  All inputs are
generated for the test."""

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimkit.functions import parse, standardize

ALPHABET = "0123456789+-.,R r\t aAmMfFyYnN/:"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))


def py_trim(s):
    return None if s is None else s.strip(" ")


def py_int(s):
    t = py_trim(s)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def py_money(s):
    t = py_trim(s)
    if t is None:
        return None
    t = t.replace(",", "").replace("R", "").strip(" ")
    if t == "" or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def py_title(s):
    out, start = [], True
    for ch in s:
        out.append(ch.upper() if start else ch.lower())
        start = ch == " "
    return "".join(out)


def py_category(s):
    t = py_trim(s)
    return "Unknown" if t is None or t == "" else py_title(t)


def py_fraud(s):
    t = (py_trim(s) or "").lower()
    return "Yes" if t in ("yes", "y", "1") else "No" if t in ("no", "n", "0") else "Unknown"


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn("raw")).collect()]


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=60))
def test_whole_numbers(spark, values):
    assert run(spark, parse.parse_int, values) == [py_int(v) for v in values]


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=60))
def test_amounts(spark, values):
    assert run(spark, parse.parse_money, values) == [py_money(v) for v in values]


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=60))
def test_categories_and_flags(spark, values):
    assert run(spark, standardize.standardize_title, values) == [py_category(v) for v in values]
    assert run(spark, standardize.standardize_fraud_flag, values) == [py_fraud(v) for v in values]


months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
date_texts = st.one_of(
    st.builds(lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from("-/.")),
    st.builds(lambda d, m, y, case: f"{d:02d}-{case(m)}-{y:04d}",
              st.integers(0, 32), st.sampled_from(months + ["xyz"]), st.integers(1900, 2100),
              st.sampled_from([str.lower, str.upper, str.title])),
    texts)


def py_date(s):
    if s is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return datetime.date(int(s[:4]), int(s[5:7]), int(s[8:]))
        if re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", s):
            return datetime.date(int(s[:4]), int(s[5:7]), int(s[8:]))
        if re.fullmatch(r"[0-9]{2}-[A-Za-z]{3}-[0-9]{4}", s):
            return datetime.date(int(s[7:]), months.index(s[3:6].lower()) + 1, int(s[:2]))
    except ValueError:
        return None
    return None


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=60))
def test_dates(spark, values):
    assert run(spark, parse.parse_date, values) == [py_date(v) for v in values]

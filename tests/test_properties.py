"""Parsers against plain-Python statements of the same rules, on generated text."""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter import functions as fn

# Text shaped like the feed's dates, with digits drawn freely so that impossible dates occur.
DATE_LIKE = st.builds(
    lambda m, d, y, h, mi, s, ap: f"{m:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d} {ap}",
    st.integers(0, 13), st.integers(0, 32), st.integers(0, 9999),
    st.integers(0, 13), st.integers(0, 61), st.integers(0, 61), st.sampled_from(["AM", "PM", "am", "XM"]),
)
SHORT_TEXT = st.text(alphabet="0123456789-+ .\tabO", max_size=8)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_strict_date(text):
    match = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)", text or "")
    if not match:
        return None
    month, day, year, hour, minute, second = (int(g) for g in match.groups()[:6])
    if not (1 <= hour <= 12 and minute < 60 and second < 60 and year >= 1):
        return None
    try:
        return datetime.date(year, month, day)
    except ValueError:
        return None


def python_signed_int(text):
    match = re.fullmatch(r"[ \t\n\x0b\f\r]*(-?\d+)[ \t\n\x0b\f\r]*", text or "")
    if not match:
        return None
    return max(min(int(match.group(1)), 2**63 - 1), -(2**63))


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(DATE_LIKE, min_size=1, max_size=200))
def test_strict_date_matches_calendar_rules(spark, values):
    assert evaluate(spark, values, fn.strict_date) == [python_strict_date(v) for v in values]


@SETTINGS
@given(st.lists(SHORT_TEXT, min_size=1, max_size=200))
def test_signed_int_matches_integer_text_rule(spark, values):
    assert evaluate(spark, values, fn.signed_int) == [python_signed_int(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet=" 0123abc\t", max_size=12), min_size=1, max_size=100))
def test_split_first_matches_strip_and_partition(spark, values):
    expected = []
    for v in values:
        line = v.strip(" \t\n\r\f\x0b")
        if not line:
            expected.append((None, None))
        elif " " in line:
            code, _, rest = line.partition(" ")
            expected.append((code, rest))
        else:
            expected.append((line, None))
    assert [tuple(r) for r in evaluate(spark, values, fn.split_first)] == expected


def python_currency(text):
    if text is None:
        return None
    cleaned = text.replace("$", "").replace(",", "")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", cleaned):
        return None
    return float(cleaned)


def python_clock_minutes(text):
    match = re.fullmatch(r"[ \t\n\x0b\f\r]*(\d+)[ \t\n\x0b\f\r]*", text or "")
    if not match:
        return None
    value = int(match.group(1))
    if value > 2359 or value % 100 >= 60:
        return None
    return value // 100 * 60 + value % 100


@SETTINGS
@given(st.lists(st.text(alphabet="$,0123456789.+-N/A ", max_size=10), min_size=1, max_size=200))
def test_currency_matches_strip_and_read_rule(spark, values):
    assert evaluate(spark, values, fn.parse_currency) == [python_currency(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.integers(0, 9999).map(str), SHORT_TEXT), min_size=1, max_size=200))
def test_clock_minutes_matches_time_rule(spark, values):
    assert evaluate(spark, values, fn.clock_minutes) == [python_clock_minutes(v) for v in values]

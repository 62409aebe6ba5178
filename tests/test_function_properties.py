"""Property tests of the column functions against plain-Python definitions."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.functions.numeric import exact_percentage
from tripmart.functions.parsing import parse_number, parse_timestamp, time_format_class

PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")

number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-.+e ,aN\n", max_size=8),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
    st.integers(-10**6, 10**6).map(str),
)


def expected_number(text):
    if text is None or PLAIN.fullmatch(text) is None:
        return 0.0
    return float(text)


@settings(max_examples=15, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=60))
def test_parse_number_matches_the_plain_number_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [expected_number(v) for v in values]


def fmt_parts(y, mo, d, h, mi, s, style):
    if style == "datetime":
        return f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
    if style == "us_datetime":
        return f"{mo:02d}/{d:02d}/{y:04d} {h:02d}:{mi:02d}:{s:02d}"
    if style == "date":
        return f"{y:04d}-{mo:02d}-{d:02d}"
    return f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}"


time_text = st.builds(
    fmt_parts,
    st.integers(1, 2999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 24),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from(["datetime", "us_datetime", "date", "iso_t"]),
)


def expected_time(text):
    for label, pattern in (("datetime", "%Y-%m-%d %H:%M:%S"), ("us_datetime", "%m/%d/%Y %H:%M:%S"), ("date", "%Y-%m-%d")):
        try:
            return label, dt.datetime.strptime(text, pattern)
        except ValueError:
            continue
    return "unreadable", None


@settings(max_examples=15, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=60))
def test_parse_timestamp_takes_the_first_fitting_format(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [(r[0], r[1]) for r in df.select(time_format_class(F.col("t")), parse_timestamp(F.col("t"))).collect()]
    assert got == [expected_time(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**12)), min_size=1, max_size=60))
def test_exact_percentage_rounds_half_up_on_the_exact_quotient(spark, pairs):
    df = spark.createDataFrame(pairs, "part long, whole long")
    got = [r[0] for r in df.select(exact_percentage(F.col("part"), F.col("whole"))).collect()]
    expected = [
        None if whole == 0 else (Decimal(100 * part) / Decimal(whole)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        for part, whole in pairs
    ]
    assert got == expected

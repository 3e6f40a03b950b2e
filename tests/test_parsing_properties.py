"""Date and number parsing against plain-Python statements of the same rules."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from eodlake.functions import columns as C

DATE_RULE = re.compile(
    r"[\s 　]*(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?[\s 　]*")
NUMBER_RULE = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")


def python_date(text):
    if text is None:
        return None
    m = DATE_RULE.fullmatch(text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def python_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not NUMBER_RULE.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
seps = st.sampled_from(["-", "/", ".", " "])
pads = st.sampled_from(["", " ", "  ", " ", "\t"])
times = st.sampled_from(["", " 00:00:00", "T10:30", " 9:05:07.25", " junk", "T"])
date_like = st.builds(lambda p, y, s1, m, s2, d, t, q: f"{p}{y}{s1}{m}{s2}{d}{t}{q}",
                      pads, digits, seps, digits, seps, digits, times, pads)
number_like = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**20, 10**20).map(str),
    st.builds(lambda a, b: f"{a},{b:03d}", st.integers(1, 999), st.integers(0, 999)),
    st.sampled_from(["-", "", " ", "NaN", "inf", "1.5d", "2f", "0x1p3", "1e400", ".5", "5.", "+3", " 12 ", "1_0", "1e", "e5"]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), date_like), min_size=1, max_size=60))
def test_trade_dates_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(C.try_trade_date("v")).collect()]
    assert got == [python_date(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), number_like), min_size=1, max_size=60))
def test_numbers_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(C.try_number("v")).collect()]
    assert got == [python_number(t) for t in texts]

"""Edge cases of the column helpers, on values built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eodlake.functions import columns as C


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_numbers_that_are_not_plain_decimals_become_null(spark):
    values = ["-", "1,200", "1.5d", "1f", "NaN", "", "  ", "inf", "1e400", None, "12", " 7.5 ", "1.057e+10", ".5"]
    got = [r[0] for r in one_column(spark, values).select(C.try_number("v")).collect()]
    assert got == [None] * 10 + [12.0, 7.5, 1.057e10, 0.5]


def test_whole_numbers_round_half_to_even(spark):
    values = ["12.0", "1e3", "2.7", "2.5", "3.5", "-2.5", "9.3e30"]
    got = [r[0] for r in one_column(spark, values).select(C.to_whole(C.try_number("v"))).collect()]
    assert got == [12, 1000, 3, 2, 4, -2, None]


@pytest.mark.parametrize("text,expected", [
    ("2020-03-04", dt.date(2020, 3, 4)),
    ("2020/03/04", dt.date(2020, 3, 4)),
    ("2020-3-4", dt.date(2020, 3, 4)),
    ("2020-03-04 10:00:00", dt.date(2020, 3, 4)),
    ("2020-03-04T00:00:00", dt.date(2020, 3, 4)),
    (" 2020-03-04 ", dt.date(2020, 3, 4)),
    ("2020", None), ("2020-03", None), ("2020-02-30", None), ("2019-02-29", None),
    ("04-03-2020", None), ("n/a", None), ("", None), (None, None),
    ("2020-03-04 junk", None),
    ("2020-03-4T", None),
    ("2020-03-4\x01", None),
    ("+12020-3-4", None),
])
def test_trade_dates(spark, text, expected):
    assert one_column(spark, [text]).select(C.try_trade_date("v")).first()[0] == expected


def test_trim_removes_unicode_spaces_but_keeps_case_and_tabs(spark):
    values = [" ABC ", "  abc ", "　X-Y　", "\tT\t", None, "   "]
    got = [r[0] for r in one_column(spark, values).select(C.trim_spaces("v")).collect()]
    assert got == ["ABC", "abc", "X-Y", "\tT\t", None, ""]


def test_rounding_is_on_the_scaled_double(spark):
    df = one_column(spark, [1.005, 0.285, 2.5, -2.5, -0.00001, None], "double")
    got = [r[0] for r in df.select(C.rnd("v", 2)).collect()]
    assert got == [1.0, 0.28, 2.5, -2.5, 0.0, None]


def test_daily_return_needs_positive_previous_close(spark):
    df = spark.createDataFrame(
        [(110.0, 100.0), (99.0, 110.0), (5.0, 0.0), (5.0, -1.0), (5.0, None), (None, 10.0), (99.99999, 100.0)],
        "c double, p double")
    got = [r[0] for r in df.select(C.pct_change("c", "p", 4)).collect()]
    assert got == [10.0, -10.0, None, None, None, None, 0.0]


def test_exact_mean_rounds_half_away_from_zero_and_ignores_order(spark):
    # The decimal mean is exactly 0.00005, halfway between two 4-place values;
    # a double sum in this order gives 0.0000499999..., which would round to 0.
    rows = [(0.3,), (-0.1,), (-0.2,), (0.0002,)]
    df = spark.createDataFrame(rows, "v double")
    got = {df.repartition(parts).agg(C.exact_mean("v", 4, 4)).first()[0] for parts in (1, 3, 7)}
    assert got == {0.0001}
    halves = spark.createDataFrame([(-0.00005 * 2,), (0.0,)], "v double")
    assert halves.agg(C.exact_mean("v", 5, 4)).first()[0] == -0.0001
    assert spark.createDataFrame([(None,)], "v double").agg(C.exact_mean("v", 4, 4)).first()[0] is None
    assert spark.createDataFrame([(3,), (4,)], "v bigint").agg(C.exact_mean("v", 0, 0)).first()[0] == 4.0
    assert spark.createDataFrame([(-3,), (-4,)], "v bigint").agg(C.exact_mean("v", 0, 0)).first()[0] == -4.0


def test_safe_divide_never_raises(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 2), (3, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(C.safe_divide("a", "b")).collect()] == [None, None, None, 1.5]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(2020, 1, dt.date(2024, 1, 7)), (None, 3, dt.date(2024, 1, 8))],
                               "y bigint, m bigint, d date")
    rows = df.select(C.month_start("y", "m"), C.period_key("y", "m"), C.week_start("d")).collect()
    assert rows[0] == (dt.date(2020, 1, 1), "2020-1", dt.date(2024, 1, 1))
    assert rows[1] == (None, None, dt.date(2024, 1, 8))


def test_date_order_breaks_date_ties_by_value_not_by_arrival(spark):
    rows = [("A", dt.date(2021, 1, 4), 10.0), ("A", dt.date(2021, 1, 5), 11.0), ("A", dt.date(2021, 1, 5), 12.0)]
    picked = set()
    for perm in (rows, rows[::-1], [rows[1], rows[0], rows[2]]):
        df = spark.createDataFrame(perm, "s string, d date, c double").repartition(3)
        picked.add(df.groupBy("s").agg(F.max_by("c", C.date_order("d", "c"))).first()[1])
    assert len(picked) == 1 and picked.pop() in (11.0, 12.0)

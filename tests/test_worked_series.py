"""Series analytics and data checks on a few made-up bars with results worked by hand.

SPL closes at 100 and 120, then splits two for one; it has no bar between 6 and 11 January.
"""

import datetime as dt

import pytest

from eodlake.operators import series

JAN4, JAN5, JAN6, JAN11, FEB1 = (dt.date(2021, *d) for d in [(1, 4), (1, 5), (1, 6), (1, 11), (2, 1)])


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        ("SPL", JAN4, None, 100.0, 104.0, 99.0, 100.0, 10, 1000.0, None),
        ("SPL", JAN5, 100.0, 101.0, 125.0, 100.0, 120.0, 10, 1200.0, 20.0),
        ("SPL", JAN6, 60.0, 60.0, 62.0, 53.0, 54.0, 40, 2160.0, -10.0),
        ("SPL", JAN11, 54.0, 55.0, 70.0, 54.0, 67.5, 20, 1350.0, 25.0),
        ("SPL", FEB1, 67.5, 66.0, 68.0, 59.0, 60.75, 30, 1800.0, -10.0),
    ]
    return spark.createDataFrame(
        rows, "symbol string, trade_date date, prev_close_price double, open_price double, high_price double, "
              "low_price double, close_price double, volume bigint, turnover double, daily_return_pct double").cache()


@pytest.fixture(scope="module")
def delivered(spark):
    """Two symbols; the second delivery restates one close and repeats no other bar."""
    first, second = dt.datetime(2021, 1, 12, 8), dt.datetime(2021, 1, 20, 8)
    rows = [
        ("SPL", JAN4, None, 100.0, 10, 1, first, 2), ("SPL", JAN5, 100.0, 118.0, 10, 1, first, 3),
        ("SPL", JAN6, 60.0, 54.0, 40, 1, first, 4), ("SPL", JAN11, 54.0, 67.5, 20, 1, first, 5),
        ("GAP", JAN4, None, 8.0, 1, 1, first, 6), ("GAP", JAN6, 8.0, 9.0, 1, 1, first, 7),
        ("SPL", JAN5, 100.0, 120.0, 10, 2, second, 2),
    ]
    return spark.createDataFrame(
        rows, "symbol string, trade_date date, prev_close_price double, close_price double, volume bigint, "
              "member_id bigint, received_at timestamp_ntz, line_no bigint").cache()


def in_order(df, *keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_weekly_bars(bars):
    assert in_order(series.weekly_bars(bars), "week_start") == [
        ("SPL", JAN4, 100.0, 125.0, 53.0, 54.0, 60, 4360.0, 3),
        ("SPL", JAN11, 55.0, 70.0, 54.0, 67.5, 20, 1350.0, 1),
        ("SPL", FEB1, 66.0, 68.0, 59.0, 60.75, 30, 1800.0, 1)]


def test_monthly_and_yearly_bars(bars):
    assert in_order(series.monthly_bars_clean(bars), "trade_month") == [
        ("SPL", 2021, 1, 100.0, 67.5, -32.5, 4, 5710.0), ("SPL", 2021, 2, 66.0, 60.75, -7.9545, 1, 1800.0)]
    assert in_order(series.yearly_performance(bars), "symbol") == [
        ("SPL", 2021, 100.0, 60.75, 125.0, 53.0, 5, -39.25, 18.8746)]


def test_drawdown_runs_from_the_peak_to_the_lowest_close(bars):
    assert in_order(series.drawdown_by_symbol(bars), "symbol") == [("SPL", -55.0, JAN5, JAN6)]


def test_split_halves_all_earlier_closes(bars):
    got = series.split_adjusted_prices(bars).select("trade_date", "adj_factor", "adjusted_close")
    assert in_order(got, "trade_date") == [(JAN4, 0.5, 50.0), (JAN5, 0.5, 60.0), (JAN6, 1.0, 54.0), (JAN11, 1.0, 67.5), (FEB1, 1.0, 60.75)]


def test_cumulative_return_counts_a_missing_return_as_none(bars):
    got = [r.growth_index for r in series.cumulative_return_index(bars).orderBy("trade_date").collect()]
    assert got == pytest.approx([1.0, 1.2, 1.08, 1.35, 1.215])


def test_rolling_volatility_and_sharpe(bars):
    two = series.rolling_volatility(bars, window=2).orderBy("trade_date").collect()
    assert [r.window_returns for r in two] == [0, 1, 2, 2, 2]
    assert [r.rolling_stddev for r in two[:2]] == [None, None]
    assert [r.rolling_stddev for r in two[2:]] == pytest.approx([21.2132, 24.7487, 24.7487], abs=1e-4)
    three = [r.sharpe for r in series.rolling_sharpe(bars, window=3, periods=4).orderBy("trade_date").collect()]
    assert three[:2] == [None, None]
    assert (three[2], three[4]) == pytest.approx((0.471405, 0.164957), abs=1e-6)


def test_volume_spike_must_exceed_the_multiple(bars):
    assert in_order(series.volume_spikes(bars, lookback=2, multiple=3.0), "trade_date") == [("SPL", JAN6, 40, 10.0, 4.0)]


def test_new_highs_and_lows_need_a_full_lookback(bars):
    assert in_order(series.new_highs_lows(bars, lookback=2), "trade_date") == [
        (JAN4, 0, 0, 0), (JAN5, 0, 0, 0), (JAN6, 1, 0, 1), (JAN11, 1, 0, 0), (FEB1, 1, 0, 0)]


def test_weekday_effect(bars):
    assert in_order(series.weekday_effect(bars), "weekday") == [
        (1, 2, 7.5, 24.7487, 50.0), (2, 1, 20.0, None, 100.0), (3, 1, -10.0, None, 0.0)]

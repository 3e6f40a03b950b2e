"""Sector analytics on made-up returns with results worked by hand.

Sector Tech holds AAA and BBB, sector Power holds CCC; DDD is listed but never traded, EEE has no sector.
"""

import datetime as dt

import pytest

from eodlake.operators import sectors

JAN4, JAN5, JAN6 = (dt.date(2021, 1, d) for d in (4, 5, 6))


@pytest.fixture(scope="module")
def members(spark):
    rows = [("AAA", "Tech"), ("BBB", "Tech"), ("CCC", "Power"), ("DDD", "Power")]
    return spark.createDataFrame(rows, "symbol string, sector string")


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        ("AAA", JAN4, 10.0), ("AAA", JAN5, -10.0), ("AAA", JAN6, 20.0),
        ("BBB", JAN4, 20.0), ("BBB", JAN5, 0.0), ("BBB", JAN6, -10.0),
        ("CCC", JAN4, None), ("CCC", JAN5, 5.0), ("CCC", JAN6, 5.0),
    ]
    return spark.createDataFrame(rows, "symbol string, trade_date date, daily_return_pct double")


@pytest.fixture(scope="module")
def monthly(spark):
    rows = [
        ("AAA", 2020, 12, 10.0, 100.0), ("AAA", 2021, 1, -10.0, 300.0),
        ("BBB", 2020, 12, 20.0, 100.0), ("BBB", 2021, 1, 30.0, 100.0),
        ("CCC", 2020, 12, 5.0, 200.0), ("CCC", 2021, 1, 12.0, 100.0),
        ("EEE", 2021, 1, 1.0, 500.0),
    ]
    return spark.createDataFrame(rows, "symbol string, trade_year bigint, trade_month bigint, monthly_return_pct double, total_turnover double")


def in_order(df, *keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_daily_index_and_its_drawdown(bars, members):
    index = sectors.sector_daily_index(bars, members).orderBy("sector", "trade_date").collect()
    assert [(r.sector, r.members) for r in index] == [("Power", 1), ("Power", 1), ("Tech", 2), ("Tech", 2), ("Tech", 2)]
    assert [r.index_level for r in index] == pytest.approx([1.05, 1.1025, 1.15, 1.0925, 1.147125])
    assert in_order(sectors.sector_drawdown(bars, members), "sector") == [("Power", 0.0, JAN5, JAN5), ("Tech", -5.0, JAN4, JAN5)]


def test_beta_needs_enough_days(bars, members):
    beta = {r.symbol: r for r in sectors.stock_beta(bars, members, min_days=3).collect()}
    assert {s: r.days for s, r in beta.items()} == {"AAA": 3, "BBB": 3, "CCC": 2, "DDD": 0}
    assert (beta["AAA"].beta, beta["AAA"].correlation) == pytest.approx((1.0, 0.654654), abs=1e-6)
    assert beta["CCC"].beta is None and beta["DDD"].correlation is None


def test_rolling_beta_and_market_correlation(bars, members):
    rolling = {(r.symbol, r.trade_date): r.beta for r in sectors.rolling_beta(bars, members, window=2).collect()}
    assert rolling[("AAA", JAN4)] is None and rolling[("CCC", JAN6)] is None
    assert [rolling[k] for k in (("AAA", JAN5), ("AAA", JAN6), ("BBB", JAN6))] == pytest.approx([1.0, 3.0, -1.0])
    market = {(r.symbol, r.trade_date): r.correlation for r in sectors.rolling_market_correlation(bars, window=2).collect()}
    assert [market[k] for k in (("AAA", JAN6), ("BBB", JAN6))] == pytest.approx([1.0, -1.0])
    assert market[("CCC", JAN6)] is None


def test_histogram_buckets_start_at_their_lower_edge(bars, members):
    assert in_order(sectors.return_histogram(bars, members, width=15.0).where("sector = 'Tech'"), "bucket_start") == [
        ("Tech", -15.0, 2), ("Tech", 0.0, 2), ("Tech", 15.0, 2)]


def test_rotation_and_cumulative_return_cross_the_year(monthly, members):
    assert in_order(sectors.sector_rotation(monthly, members), "trade_year", "sector_rank") == [
        (2020, 12, "Tech", 15.0, 1, None, None), (2020, 12, "Power", 5.0, 2, None, None),
        (2021, 1, "Power", 12.0, 1, 2, 1), (2021, 1, "Tech", 10.0, 2, 1, -1)]
    got = sectors.sector_cumulative_return(monthly, members).orderBy("sector", "trade_year").collect()
    assert [r.cumulative_return_pct for r in got] == pytest.approx([5.0, 17.6, 15.0, 26.5])


def test_dispersion_and_seasonality(monthly, members):
    assert in_order(sectors.sector_dispersion(monthly, members).where("trade_year = 2021"), "sector") == [
        (2021, 1, "Power", 1, None, 0.0), (2021, 1, "Tech", 2, 28.2843, 40.0)]
    assert in_order(sectors.month_of_year_seasonality(monthly, members).where("trade_month = 1"), "sector") == [
        ("Power", 1, 1, 12.0, 100.0, 1), ("Tech", 1, 2, 10.0, 50.0, 1)]


def test_turnover_shares_count_symbols_without_a_sector(monthly, members):
    assert in_order(sectors.sector_turnover_share(monthly, members).where("trade_year = 2021"), "sector") == [
        (2021, 1, "Power", 100.0, 10.0), (2021, 1, "Tech", 400.0, 40.0)]
    (jan,) = sectors.turnover_concentration(monthly, k=1).where("trade_year = 2021").collect()
    assert (jan.symbols, jan.total_turnover, jan.top_share_pct) == (4, 1000.0, 50.0)
    assert (jan.hhi, jan.effective_symbols) == pytest.approx((0.36, 1 / 0.36))


def test_return_pivot_leaves_other_months_empty(monthly):
    grid = {(r.symbol, r.trade_year): r for r in sectors.monthly_return_pivot(monthly).collect()}
    assert (grid[("AAA", 2020)].m12, grid[("AAA", 2021)].m01) == (10.0, -10.0)
    assert grid[("AAA", 2020)].m01 is None

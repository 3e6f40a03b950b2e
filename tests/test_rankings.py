"""Top-k and best/worst queries against pandas brute force, allowing ties."""

import pytest

from eodlake.operators import sectors, series
from eodlake.plans import analytics
from eodlake.sources.deliveries import read_deliveries


@pytest.fixture(scope="module")
def monthly(spark, sf001):
    d = read_deliveries(spark, sf001)
    m = series.monthly_bars_clean(analytics.clean_bars(d))
    return m, sectors.membership(d.sector_map), m.toPandas(), sectors.membership(d.sector_map).toPandas()


def test_monthly_top_movers(monthly):
    m, _, pdf, _ = monthly
    got = sectors.monthly_top_movers(m).toPandas()
    pdf = pdf.dropna(subset=["monthly_return_pct"])
    for (y, mo), g in pdf.groupby(["trade_year", "trade_month"]):
        for direction, asc in (("top", False), ("bottom", True)):
            exp = g.sort_values("monthly_return_pct", ascending=asc).monthly_return_pct.head(5).tolist()
            sel = got[(got.trade_year == y) & (got.trade_month == mo) & (got.direction == direction)].sort_values("position")
            assert sel.position.tolist() == list(range(1, len(exp) + 1))
            assert sel.monthly_return_pct.tolist() == exp
            have = g.set_index("symbol").monthly_return_pct
            assert all(have[s] == r for s, r in zip(sel.symbol, sel.monthly_return_pct))


def test_liquid_universe(monthly):
    m, _, pdf, _ = monthly
    got = sectors.liquid_universe(m, n=3).toPandas()
    pdf = pdf.dropna(subset=["total_turnover"])
    assert len(got) == sum(min(3, len(g)) for _, g in pdf.groupby(["trade_year", "trade_month"]))
    for (y, mo), g in pdf.groupby(["trade_year", "trade_month"]):
        exp = g.sort_values("total_turnover", ascending=False).total_turnover.head(3).tolist()
        sel = got[(got.trade_year == y) & (got.trade_month == mo)].sort_values("liquidity_rank")
        assert sel.total_turnover.tolist() == pytest.approx(exp)
        assert sel.share_pct.tolist() == pytest.approx([t / g.total_turnover.sum() * 100 for t in exp])


def test_best_worst_stock_names(monthly):
    m, mem, pdf, mpdf = monthly
    got = sectors.best_worst_stock_names(m, mem).toPandas()
    joined = pdf.dropna(subset=["monthly_return_pct"]).merge(mpdf, on="symbol")
    assert len(got) == joined.groupby(["trade_year", "trade_month", "sector"]).ngroups
    g_idx = got.set_index(["trade_year", "trade_month", "sector"])
    for key, g in joined.groupby(["trade_year", "trade_month", "sector"]):
        row = g_idx.loc[key]
        assert row.stocks == len(g)
        assert row.best_return_pct == g.monthly_return_pct.max()
        assert row.worst_return_pct == g.monthly_return_pct.min()
        assert row.best_symbol in set(g[g.monthly_return_pct == g.monthly_return_pct.max()].symbol)
        assert row.worst_symbol in set(g[g.monthly_return_pct == g.monthly_return_pct.min()].symbol)

"""Reports come back in their promised order on the delivered data."""

import pandas as pd

from eodlake.plans import pipeline


def test_sector_monthly_returns_by_month_then_sector(spark, sf001):
    rows = [(r.month_date, r.sector) for r in pipeline.sector_monthly_returns_job(spark, sf001).collect()]
    assert rows == sorted(rows) and len(rows) > 0


def test_volatility_overview_most_volatile_first(spark, sf001):
    vols = [r.overall_daily_volatility for r in pipeline.volatility_overview_job(spark, sf001).collect()]
    assert vols == sorted(vols, reverse=True) and None not in vols


def test_top_performers_best_first_and_at_most_fifteen(spark, sf001):
    rets = [r.total_return_pct for r in pipeline.top_performers_job(spark, sf001).collect()]
    assert rets == sorted(rets, reverse=True) and len(rets) == 15


def test_sector_summary_best_first_nulls_last(spark, sf001):
    vals = [r.avg_return for r in pipeline.sector_summary_job(spark, sf001).collect()]
    present = [v for v in vals if v is not None]
    assert present == sorted(present, reverse=True) and vals[: len(present)] == present


def test_value_at_risk_quantiles_within_rank_bound(spark, sf001):
    from eodlake.plans import analytics
    from eodlake.sources.deliveries import read_deliveries

    bars = analytics.clean_bars(read_deliveries(spark, sf001))
    got = analytics.approx_value_at_risk_job(spark, sf001).toPandas().set_index("symbol")
    rets = bars.where("daily_return_pct IS NOT NULL").select("symbol", "daily_return_pct").toPandas()
    counts = rets.groupby("symbol").size()
    assert set(got.index) == set(counts[counts >= 100].index)
    for sym, g in rets.groupby("symbol"):
        if sym not in got.index:
            continue
        v = pd.Series(sorted(g.daily_return_pct))
        n = len(v)
        for q, col in ((0.05, "var95_pct"), (0.01, "var99_pct")):
            x = -got.loc[sym, col]
            lo, hi = int((v < x).sum()) + 1, int((v <= x).sum())
            assert lo <= hi and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1

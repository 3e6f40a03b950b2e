"""Pair correlations and clusters against brute force."""

import itertools

import numpy as np
import pandas as pd
import pytest

from eodlake.operators import correlation, sectors
from eodlake.plans import analytics
from eodlake.sources.deliveries import read_deliveries


def test_blocked_pairs_equal_brute_force(spark, sf001):
    d = read_deliveries(spark, sf001)
    rets = sectors.member_returns(analytics.clean_bars(d), sectors.membership(d.sector_map))
    # Tiny blocks force many block pairs, including pairs of different blocks.
    got = correlation.return_correlation_pairs(rets, min_days=60, block=3).toPandas()
    pdf = rets.toPandas()
    expected = []
    for sector, g in pdf.groupby("sector"):
        wide = g.pivot_table(index="trade_date", columns="symbol", values="daily_return_pct")
        for a, b in itertools.combinations(sorted(wide.columns), 2):
            both = wide[[a, b]].dropna()
            if len(both) >= 60:
                c = both[a].corr(both[b]) if both[a].var() > 0 and both[b].var() > 0 else np.nan
                expected.append((sector, a, b, len(both), c))
    exp = pd.DataFrame(expected, columns=got.columns).sort_values(["sector", "symbol_a", "symbol_b"])
    got = got.sort_values(["sector", "symbol_a", "symbol_b"])
    assert len(got) == len(exp) > 0
    assert (got.common_days.values == exp.common_days.values).all()
    assert np.allclose(got.correlation.values, exp.correlation.values, atol=1e-9, equal_nan=True)


def test_clusters_are_connected_components(spark):
    # Made-up pairs: two chains and an isolated strong pair, plus weak edges that do not count.
    pairs = [("S", "A", "B", 100, 0.9), ("S", "B", "C", 100, 0.85), ("S", "C", "D", 100, 0.8),
             ("T", "E", "F", 100, 0.95), ("T", "X", "Y", 100, 0.5), ("T", "D", "Y", 100, 0.79),
             ("U", "G", "H", 100, 0.99), ("U", "H", "I", 100, None)]
    df = spark.createDataFrame(pairs, correlation.PAIR_SCHEMA)
    got = {r.symbol: (r.cluster_id, r.cluster_size) for r in correlation.correlation_clusters(df).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4),
                   "E": ("E", 2), "F": ("E", 2), "G": ("G", 2), "H": ("G", 2)}


def test_long_chain_converges(spark):
    names = [f"N{i:03d}" for i in range(300)]
    pairs = [("S", a, b, 100, 0.9) for a, b in zip(names[::-1], names[-2::-1])]
    pairs = [(s, min(a, b), max(a, b), n, c) for s, a, b, n, c in pairs]
    df = spark.createDataFrame(pairs, correlation.PAIR_SCHEMA)
    got = correlation.correlation_clusters(df).collect()
    assert {r.cluster_id for r in got} == {"N000"} and {r.cluster_size for r in got} == {300}


@pytest.mark.parametrize("q", [0.01, 0.05, 0.5, 0.95, 0.99])
def test_approx_quantiles_are_within_one_percent_of_rank(spark, sf001, q):
    d = read_deliveries(spark, sf001)
    bars = analytics.clean_bars(d)
    mem = sectors.membership(d.sector_map)
    got = sectors.approx_return_quantiles(bars, mem).toPandas().set_index("sector")
    rets = sectors.member_returns(bars, mem).toPandas()
    col = {0.01: "p01", 0.05: "p05", 0.5: "p50", 0.95: "p95", 0.99: "p99"}[q]
    for sector, g in rets.groupby("sector"):
        v = np.sort(g.daily_return_pct.values)
        n = len(v)
        x = got.loc[sector, col]
        assert got.loc[sector, "observations"] == n
        lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
        assert lo <= hi and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_symbols_close_to_exact(spark, sf001):
    staged = analytics.staged_with_source(read_deliveries(spark, sf001))
    got = sectors.approx_distinct_symbols(staged).toPandas()
    pdf = staged.select("trade_date", "symbol").toPandas()
    pdf["y"] = pd.to_datetime(pdf.trade_date).dt.year
    pdf["m"] = pd.to_datetime(pdf.trade_date).dt.month
    exact = pdf.groupby(["y", "m"]).agg(n=("symbol", "nunique"), bars=("symbol", "size")).reset_index()
    merged = got.merge(exact, left_on=["trade_year", "trade_month"], right_on=["y", "m"])
    assert len(merged) == len(got) == len(exact)
    assert (merged.bars_x == merged.bars_y).all()
    err = (merged.approx_symbols - merged.n).abs() / merged.n
    assert (err <= 0.10).mean() >= 0.95 and err.max() <= 0.20


def test_constant_returns_have_no_correlation(spark):
    """Made-up returns: one stock moves by 0.1 every day, one is constant only on the common days."""
    rng = np.random.default_rng(5)
    days = pd.date_range("2020-01-01", periods=120).date
    moves = {"A": np.full(120, 0.1), "B": rng.standard_normal(120).round(4), "C": np.r_[np.full(80, 0.3), np.full(40, 9.7)]}
    rows = [("S", s, d, float(v)) for s, m in moves.items() for d, v in zip(days, m) if not (s == "B" and d >= days[80])]
    df = spark.createDataFrame(rows, "sector string, symbol string, trade_date date, daily_return_pct double")
    got = {(r.symbol_a, r.symbol_b): r.correlation for r in correlation.return_correlation_pairs(df).collect()}
    assert len(got) == 3 and all(v is None or np.isnan(v) for v in got.values())


def test_threshold_keeps_the_strong_pairs(spark, sf001):
    d = read_deliveries(spark, sf001)
    rets = sectors.member_returns(analytics.clean_bars(d), sectors.membership(d.sector_map)).checkpoint()
    pairs = {(r.sector, r.symbol_a, r.symbol_b): r.correlation for r in correlation.return_correlation_pairs(rets, block=3).collect()}
    limit = sorted(v for v in pairs.values() if v is not None and not np.isnan(v))[-3]
    strong = correlation.return_correlation_pairs(rets, block=3, at_least=limit).collect()
    assert {(r.sector, r.symbol_a, r.symbol_b) for r in strong} == {k for k, v in pairs.items() if v is not None and v >= limit}


def test_few_links_give_the_components_of_many(spark):
    from eodlake.operators.graph import connected_components

    links = spark.createDataFrame([(f"n{i}", f"n{i * 7 % 40 + i % 3}") for i in range(30)] + [("x", None), ("y", "y")], "a string, b string")
    at_once, in_turns = ({(r.node, r.component) for r in connected_components(links, few=few).collect()} for few in (100, 0))
    assert at_once == in_turns and len(at_once) > 20
    assert connected_components(links.limit(0)).count() == 0

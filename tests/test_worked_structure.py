"""Ticker notices, cubes, sketches, trees, factors and patterns on made-up bars, against hand-worked values or a plain search."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eodlake.operators import correlation, factors, history, patterns, sectors

START = dt.date(2020, 1, 1)
CHANGES = "change_id long, old_symbol string, new_symbol string, effective_date date"


def days(n):
    return [START + dt.timedelta(days=i) for i in range(n)]


def test_notices_take_the_last_bar_before_them(spark):
    d = days(9)
    bars = spark.createDataFrame([("A", d[0], 1.0, 5), ("A", d[3], None, 6), ("A", d[5], 3.0, 7), ("a", d[1], 9.0, 9)],
                                 "symbol string, trade_date date, close_price double, volume long")
    notices = [(1, " A ", None, d[5]), (2, "A", "B", d[8]), (3, "A", "B", d[0]), (4, "A", "B", None), (5, None, "B", d[4]), (6, "A", "B", d[5]), (7, "Z", "B", d[5])]
    got = {r.change_id: (r.symbol, r.last_trade_date, r.close_price, r.volume, r.days_before)
           for r in history.price_before_notice(bars, spark.createDataFrame(notices, CHANGES)).collect()}
    none = (None,) * 4
    assert got == {1: ("A", d[3], None, 6, 2), 2: ("A", d[5], 3.0, 7, 3), 3: ("A", *none), 4: ("A", *none), 5: (None, *none), 6: ("A", d[3], None, 6, 2), 7: ("Z", *none)}


def test_returns_of_survivors(spark):
    """A became B, which trades on; C stopped in the first year."""
    rows = [("A", dt.date(2020, 1, 2), 10.0), ("C", dt.date(2020, 1, 2), -50.0), ("A", dt.date(2020, 1, 3), 10.0), ("B", dt.date(2021, 1, 4), 5.0), ("B", dt.date(2021, 1, 5), None)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, daily_return_pct double")
    changes = spark.createDataFrame([(1, "A", "B", dt.date(2021, 1, 1))], CHANGES)
    got = [tuple(r) for r in history.survivorship_bias(bars, changes).orderBy("trade_year").collect()]
    assert got == [(2020, 2, 1, pytest.approx(-12.0), pytest.approx(21.0), pytest.approx(33.0)), (2021, 1, 1, 5.0, 5.0, 0.0)]


def test_cube_counts_each_bar_once_in_totals(spark):
    rows = [("A", dt.date(2020, 1, 2), 10.0), ("A", dt.date(2021, 1, 2), 5.0), ("B", dt.date(2020, 2, 3), None), ("N", dt.date(2020, 1, 3), 7.0)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, turnover double")
    members = spark.createDataFrame([("A", "X"), ("A", "Y"), ("B", "Y")], "symbol string, sector string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in sectors.turnover_cube(bars, members).collect()}
    plain = {}
    sector = {"A": ["X", "Y"], "B": ["Y"], "N": [None]}
    for total, year, month in itertools.product([True, False], repeat=3):
        for s, d, t in rows:
            for x in [None] if total else sector[s]:
                plain.setdefault((total, x, None if year else d.year, None if month else d.month), []).append((s, t))
    assert got == {k: (len(v), len({s for s, _ in v}), sum(t for _, t in v if t is not None) if any(t is not None for _, t in v) else None) for k, v in plain.items()}


def test_sketches_count_symbols_over_years(spark):
    rows = [(f"S{i}", dt.date(2018 + i % 3 * 2, 1 + i % 12, 3)) for i in range(3000)] + [("S0", dt.date(2022, 5, 5))] * 2
    staged = spark.createDataFrame(rows, "symbol string, trade_date date")
    exact = sectors.symbols_by_span(sectors.symbol_sketches(staged)).collect()
    assert {(r.first_year, r.last_year): (r.approx_symbols, r.bars) for r in exact} == {
        (2018, 2018): (1000, 1000), (2018, 2020): (2000, 2000), (2018, 2022): (3000, 3002), (2020, 2020): (1000, 1000), (2020, 2022): (2001, 2002), (2022, 2022): (1001, 1002)}
    rough = {(r.first_year, r.last_year): r.approx_symbols for r in sectors.symbols_by_span(sectors.symbol_sketches(staged, 400), 400).collect()}
    assert all(abs(rough[r.first_year, r.last_year] / r.approx_symbols - 1) < 0.2 for r in exact)


def test_tree_keeps_the_strongest_links(spark):
    """Random links in two sectors that share a symbol, against a plain search that adds the strongest link first."""
    pick = random.Random(5)
    pairs = [(s, a, b, round(pick.uniform(-1, 1), 2)) for s, n in (("X", 14), ("Y", 9)) for a, b in itertools.combinations([f"{i:02}" for i in range(n)], 2) if pick.random() < 0.3]
    expected, root = set(), {}

    def top(i):
        while root.setdefault(i, i) != i:
            i = root[i]
        return i

    for s, a, b, c in sorted(pairs, key=lambda p: (p[3], p[1], p[2]), reverse=True):
        if top((s, a)) != top((s, b)):
            root[top((s, a))] = top((s, b))
            expected.add((s, a, b, c))
    df = spark.createDataFrame([*pairs, ("X", "00", "zz", None)], "sector string, symbol_a string, symbol_b string, correlation double")
    got = [tuple(r) for r in correlation.correlation_tree(df).collect()]
    assert set(got) == expected and len(got) == len(expected)
    assert correlation.correlation_tree(df.limit(0)).count() == 0


def test_factors_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    market, sector = rng.normal(size=(2, 300))
    returns = {f"S{i:02}": market + (i % 2) * 2 * sector + rng.normal(size=300) * (1 + i / 10) for i in range(24)}
    rows = [(s, d, float(x)) for s, r in returns.items() for j, (d, x) in enumerate(zip(days(300), r)) if (j + len(s)) % 7]
    rows += [("FLAT", d, 1.0) for d in days(300)] + [("NEW", d, float(i)) for i, d in enumerate(days(20))]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, daily_return_pct double")
    z = np.array(list(returns.values()))
    seen = np.array([(j + 3) % 7 != 0 for j in range(300)])
    z = np.where(seen, z - z[:, seen].mean(axis=1, keepdims=True), 0)
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    c = z @ z.T
    values = np.linalg.eigvalsh(c)[::-1]
    got = factors.return_factors(bars, factors=3).toPandas().pivot(index="symbol", columns="factor", values=["loading", "explained_share"])
    v, share = got["loading"].to_numpy(), got["explained_share"].to_numpy()[0]
    assert list(got.index) == list(returns) and np.allclose(share, values[:3] / 24, rtol=0.01) and np.allclose(v.T @ v, np.eye(3), atol=1e-6)
    assert (np.linalg.norm(c @ v - v * share * 24, axis=0) <= 0.05 * share * 24).all()
    assert factors.return_factors(bars.limit(0)).count() == 0
    assert factors.return_factors(bars.where(F.col("symbol") == "S01")).count() == 1


def test_spells_have_the_least_cost_of_all_cuts(spark):
    pick = random.Random(3)
    returns = [pick.gauss(0, s) for s in (1, 1, 6, 0.5) for _ in range(6)]
    n, least = len(returns), 5

    def cost(cut):
        ends = [*cut[1:], n]
        return sum(2 * (b - a) * math.log(max(sum(map(abs, returns[a:b])) / (b - a), 0.01)) for a, b in zip(cut, ends)) + 3 * math.log(n) * (len(cut) - 1)

    cuts = [(0, *c) for k in range(4) for c in itertools.combinations(range(least, n - least + 1), k) if all(b - a >= least for a, b in itertools.pairwise(c))]
    rows = [("A", d, r) for d, r in zip(days(n), returns)] + [("B", START, 2.0), ("C", START, None)]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, daily_return_pct double")
    got = patterns.volatility_breaks(bars, least).orderBy("symbol", "spell").collect()
    own = [r for r in got if r.symbol == "A"]
    first = [(r.first_date - START).days for r in own]
    assert cost(first) == pytest.approx(min(map(cost, cuts))) and len(first) > 1
    assert [r.returns for r in own] == np.diff([*first, n]).tolist() and own[0].daily_volatility == pytest.approx(np.std(returns[: first[1]], ddof=1))
    assert [tuple(r) for r in got if r.symbol != "A"] == [("B", 1, START, START, 1, None)]


def test_patterns_equal_a_plain_search(spark):
    pick = random.Random(9)
    prices = [10 + pick.random() for _ in range(40)] + [5.0] * 6 + [-1.0] + [100 + 10 * pick.random() for _ in range(30)]
    rows = [("A", d, p) for d, p in zip(days(len(prices)), prices)] + [("B", START, 1.0), ("C", START, None)]
    got = patterns.repeated_patterns(spark.createDataFrame(rows, "symbol string, trade_date date, adjusted_close double"), 5).collect()
    used = [(d, p) for d, p in zip(days(len(prices)), prices) if p > 0]
    shapes = {i: [p for _, p in used[i - 4 : i + 1]] for i in range(4, len(used)) if len({p for _, p in used[i - 4 : i + 1]}) > 1}
    best = {i: max(np.corrcoef(shapes[i], shapes[j])[0, 1] for j in shapes if j <= i - 5) for i in shapes if any(j <= i - 5 for j in shapes)}
    place = {d: i for i, (d, _) in enumerate(used)}
    assert {place[r.end_date]: pytest.approx(r.similarity, abs=1e-9) for r in got} == best and len(got) == len(best)
    assert all(np.corrcoef(shapes[place[r.end_date]], shapes[place[r.match_end_date]])[0, 1] == pytest.approx(r.similarity, abs=1e-6) for r in got)

"""Rolling figures against a plain search, and plans whose cost does not grow with the window."""

import datetime as dt
import random

import numpy as np

from builders import new_folder, worked_example
from eodlake.functions import rolling
from eodlake.operators import correlation, factors, sectors, series
from eodlake.plans import analytics

DAY = dt.date(2021, 1, 1)


def series_rows(spark):
    """Two series, one with missing values and a stretch of equal ones."""
    pick = random.Random(5)
    rows = [("A", DAY + dt.timedelta(i), None if i % 11 == 3 else float(pick.randrange(50)), 0.1 if i > 25 else pick.random()) for i in range(43)]
    rows += [("B", DAY + dt.timedelta(2 * i), float(i), pick.random()) for i in range(4)]
    return rows, spark.createDataFrame(rows, "symbol string, trade_date date, x double, y double").repartition(3)


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_extremes_equal_a_plain_search(spark):
    rows, df = series_rows(spark)
    got = {(r.symbol, r.trade_date): (r.row, r.low, r.high) for r in rolling.rolling_extremes(df, ["symbol"], "x", 7).collect() if r.row >= 6}
    a = [r for r in rows if r[0] == "A"]
    for i in range(6, len(a)):
        seen = [r[2] for r in a[i - 6 : i + 1] if r[2] is not None]
        assert got.pop(("A", a[i][1])) == (i, min(seen), max(seen))
    assert not got


def test_comovement_equals_a_plain_search(spark):
    rows, df = series_rows(spark)
    got = {(r.symbol, r.trade_date): r for r in rolling.rolling_comovement(df.fillna(3.0, ["x"]), ["symbol"], "x", "y", 7).collect()}
    a = [(r[1], 3.0 if r[2] is None else r[2], r[3]) for r in rows if r[0] == "A"]
    for i in range(len(a)):
        r, part = got[("A", a[i][0])], np.array([v[1:] for v in a[max(0, i - 6) : i + 1]])
        assert r.rows == len(part) and (r.xx is None) == (i < 6)
        if i >= 6:
            d = part - part.mean(axis=0)
            assert np.allclose([r.xx, r.yy, r.xy], [d[:, 0] @ d[:, 0], d[:, 1] @ d[:, 1], d[:, 0] @ d[:, 1]], atol=1e-9)
            assert i < 32 or r.yy == 0


def test_windows_are_not_read_again_for_every_row(spark):
    bars = spark.createDataFrame([("A", DAY, 1.0, 1.0)], "symbol string, trade_date date, close_price double, daily_return_pct double")
    assert "-252" not in plan(series.new_highs_lows(bars))
    assert "RowFrame, -62, currentrow" not in plan(sectors.rolling_market_correlation(bars))


def test_highs_and_lows_sort_each_series_once(spark):
    bars = spark.createDataFrame([("A", DAY, 1.0)], "symbol string, trade_date date, close_price double")
    steps = series.new_highs_lows(bars)._jdf.queryExecution().executedPlan().toString()
    assert "Window [" in steps and steps.count("Sort [") == 1


def test_only_needed_fields_are_read(spark, tmp_path):
    root = worked_example(spark, new_folder(tmp_path))
    for job in (analytics.drawdown_by_symbol_job, analytics.new_highs_lows_job, analytics.rolling_market_correlation_job):
        used = "\n".join(line for line in plan(job(spark, root)).splitlines() if "Relation [" not in line)
        assert "raw_close" in used and "raw_volume" not in used


def test_returns_travel_as_one_row_per_symbol(spark):
    rets = spark.createDataFrame([("S", s, DAY + dt.timedelta(i), float(i * k % 7)) for k, s in enumerate("ABC", 1) for i in range(5)],
                                 "sector string, symbol string, trade_date date, daily_return_pct double")
    pairs = correlation.return_correlation_pairs(rets, min_days=5)
    assert "trade_date" not in plan(pairs) and pairs.count() == 3


def test_series_are_scaled_by_one_length_per_symbol(spark):
    bars = spark.createDataFrame([("A", DAY + dt.timedelta(i), float(i * i % 7)) for i in range(9)], "symbol string, trade_date date, daily_return_pct double")
    scaled = factors.standard_series(bars, min_days=5)
    assert " aggregate(" not in plan(scaled)
    z = np.array(scaled.first()["z"])
    assert abs(z @ z - 1) < 1e-12 and abs(z.sum()) < 1e-12

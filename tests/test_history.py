"""Histories on a few made-up bars, with results worked out by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from eodlake.functions.columns import exact_mean, exact_sum
from eodlake.operators import history
from eodlake.schemas import STAGED_COLUMNS

D = date


def staged(spark, rows):
    """(symbol, trade_date, received day of January 2024, member, line, close) as staged bars."""
    df = spark.createDataFrame([(s, d, datetime(2024, 1, r), m, n, c) for s, d, r, m, n, c in rows],
                               "symbol string, trade_date date, received_at timestamp, member_id long, line_no long, close_price double")
    whole = {"volume", "trades", "deliverable_volume"}
    return df.withColumns({c: F.lit(None).cast("long" if c in whole else "double") for c in STAGED_COLUMNS if c not in df.columns})


def test_versions_change_with_values_only(spark):
    day = D(2023, 5, 2)
    rows = [("A", day, 1, 1, 2, 10.0), ("A", day, 1, 2, 2, 11.0), ("A", day, 3, 3, 2, 11.0), ("A", day, 4, 4, 2, None), ("A", day, 5, 5, 2, 11.0), ("B", day, 1, 1, 3, None)]
    got = [(r.symbol, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.close_price)
           for r in history.bar_version_history(staged(spark, rows)).orderBy("symbol", "version").collect()]
    assert got == [("A", 1, 1, 4, 11.0), ("A", 2, 4, 5, None), ("A", 3, 5, None, 11.0), ("B", 1, 1, None, None)]


CHANGES = [
    (1, " A", "B ", D(2020, 1, 10)), (2, "B", "C", D(2021, 1, 1)), (3, "C", "A", D(2022, 1, 1)), (4, "B", "X", D(2021, 1, 1)),
    (5, "X", None, D(2023, 1, 1)), (6, "Q", "Q", D(2023, 1, 1)), (7, "E", "F", None), (8, "B", "C", D(2019, 1, 1)),
]
CHANGE_SCHEMA = "change_id long, old_symbol string, new_symbol string, effective_date date"


def test_listings_and_renames(spark):
    rows = [("A", D(2019, 1, 1), 5, 9, 2, 1.0), ("A", D(2019, 1, 1), 4, 7, 2, 1.0), ("A", D(2020, 1, 9), 4, 8, 2, 1.0), ("A", D(2020, 1, 9), 4, 7, 3, 1.0),
            ("Z", D(2020, 6, 1), 6, 9, 3, 1.0), ("E", D(2020, 1, 1), 6, 9, 4, 1.0)]
    spans = history.symbol_spans(staged(spark, rows))
    got = {r.symbol: r for r in history.listing_events(spans, spark.createDataFrame(CHANGES, CHANGE_SCHEMA)).collect()}
    a = got["A"]
    assert (a.first_member_id, a.first_received_at.day, a.last_trade_date, a.last_member_id) == (7, 4, D(2020, 1, 9), 7)
    assert (a.renamed_to, a.renamed_on, a.renamed_from, a.delisted) == ("B", D(2020, 1, 10), "C", False)
    assert got["E"].delisted and not got["Z"].delisted and got["E"].renamed_to is None


def test_companies_keep_one_series(spark):
    """A became B, B became X (the later notice of that day), X stays; bars under B before 2019 went to C and on to A and B."""
    bars = [("A", D(2019, 5, 1)), ("A", D(2020, 1, 10)), ("B", D(2018, 1, 1)), ("B", D(2020, 2, 1)), ("B", D(2022, 1, 1)), ("N", D(2020, 1, 1))]
    df = spark.createDataFrame([(*b, 1.0, 1, 1.0) for b in bars], "symbol string, trade_date date, close_price double, volume long, turnover double")
    sectors = spark.createDataFrame([("X", "Y", "Metals"), ("X", "Z", "Energy"), ("N", "N", None)], "symbol string, company_name string, sector string")
    got = {(r.symbol, r.trade_date): (r.company_symbol, r.sector) for r in history.company_price_history(df, spark.createDataFrame(CHANGES, CHANGE_SCHEMA), sectors).collect()}

    def follow(symbol, day):
        usable = [(1, "A", "B", D(2020, 1, 10)), *[c for c in CHANGES if c[0] in (2, 3, 4, 8)]]
        while ahead := [(c[3], -c[0], c[2]) for c in usable if c[1] == symbol and c[3] > day]:
            day, _, symbol = min(ahead)
        return symbol

    assert {k: v[0] for k, v in got.items()} == {b: follow(*b) for b in bars} and got[("A", D(2019, 5, 1))] == ("X", "Energy")


def test_momentum_holds_the_past_winner(spark):
    prices = {"A": [10, 20, 30, 15], "B": [10, 10, 10, 20], "C": [10, 5, None, None]}
    rows = [(s, D(2020, m + 1, 20), float(p)) for s, ps in prices.items() for m, p in enumerate(ps) if p]
    df = spark.createDataFrame([*rows, ("A", D(2020, 1, 2), 99.0)], "symbol string, trade_date date, adjusted_close double")
    got = history.momentum_backtest(df, lookback=1, share=0.5).orderBy("trade_month").collect()
    # March: A, B, C are candidates and C has no price; A and B are held. April: A and B; A is held and halves.
    assert [(r.trade_month, r.candidates, r.held) for r in got] == [(3, 3, 2), (4, 2, 1)]
    assert [r.portfolio_return_pct for r in got] == pytest.approx([25, -50]) and [r.market_return_pct for r in got] == pytest.approx([50 / 3, 25])
    assert got[1].portfolio_growth == pytest.approx(0.625) and got[1].market_growth == pytest.approx(7 / 6 * 1.25)


def test_large_values_count_in_sums_and_means(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (1e19,), (None,)], "x double")
    assert df.select(exact_mean("x", 4, 4)).first()[0] == pytest.approx(1e19 / 3)
    assert df.where("x < 9 OR x IS NULL").select(exact_mean("x", 4, 4)).first()[0] == 2.0
    assert spark.createDataFrame([(1.0,), (1e25,)], "x double").select(exact_sum("x")).first()[0] == 1e25

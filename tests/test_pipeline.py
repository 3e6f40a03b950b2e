"""Ingest edge cases, the quality gate, reruns and the year-partitioned table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import FULL_HEADER, new_folder, worked_example, write_deliveries
from eodlake.plans import analytics, pipeline
from eodlake.sources.deliveries import read_deliveries

T0 = dt.datetime(2021, 3, 1, 8)


@pytest.fixture(scope="module")
def odd_root(spark, tmp_path_factory):
    """Reordered, missing and extra columns, bad values and a non-CSV member (made up)."""
    ok = dict(prev=10, open=10, high=11, low=9, close=10.5, volume=100, turnover=1000)
    files = {
        (1, "A_2020.csv", T0, FULL_HEADER): [
            dict(ok, date="2020/03/04", symbol=" AAA "),
            dict(ok, date="2020-3-5", symbol="AAA", volume="2.5"),
            dict(ok, date="2020-03-06 10:00:00", symbol="AAA", volume="3.5", prev="-"),
            dict(ok, date="2020-02-30", symbol="AAA"),
            dict(ok, date="04-03-2020", symbol="AAA"),
            dict(ok, date="2020-03-09", symbol="  "),
            dict(ok, date="2020-03-09", symbol=None),
            dict(ok, date="2020-03-10", symbol="AAA", close="1,200", turnover="NaN"),
            dict(date="Disclaimer: figures are provided for information only."),
        ],
        (2, "B_2020.csv", T0, "Symbol,Series,Open,High,Low,Close,Volume"): [
            dict(symbol="BBB", series="EQ", open=1, high=1, low=1, close=1, volume=1),
        ],
        (3, "README.txt", T0, None): [],
        (4, "backup/A_2020.csv", T0, FULL_HEADER): [dict(ok, date="2020-03-04", symbol="AAA")],
    }
    return write_deliveries(spark, new_folder(tmp_path_factory.mktemp("odd")), files,
                            [("AAA", "Alpha", "Tech"), ("AAA", "ALPHA", "Tech"), ("CCC", "Gamma", None)])


def test_staging_keeps_valid_lines_only(spark, odd_root):
    rows = pipeline.stage_prices_job(spark, odd_root).orderBy("trade_date").collect()
    assert [(r.trade_date, r.symbol) for r in rows] == [
        (dt.date(2020, 3, 4), "AAA"), (dt.date(2020, 3, 5), "AAA"),
        (dt.date(2020, 3, 6), "AAA"), (dt.date(2020, 3, 10), "AAA")]
    assert [r.volume for r in rows] == [100, 2, 4, 100]
    assert rows[2].daily_return_pct is None and rows[3].close_price is None and rows[3].turnover is None


def test_rejected_and_reconciled_lines_add_up(spark, odd_root):
    rejected = analytics.rejected_lines_job(spark, odd_root).collect()
    reasons = sorted(r.reason for r in rejected)
    assert reasons == ["missing_symbol"] * 2 + ["unparsed_date"] * 4
    rec = analytics.line_reconciliation_job(spark, odd_root).first()
    assert (rec.members_read, rec.members_skipped, rec.lines_read, rec.lines_kept, rec.lines_rejected) == (
        2, 2, 10, 4, 6)


def test_header_layouts_and_parse_failures(spark, odd_root):
    layouts = {r.header: r for r in analytics.header_layouts_job(spark, odd_root).collect()}
    short = layouts["Symbol,Series,Open,High,Low,Close,Volume"]
    assert short.members == 1 and short.lines == 1 and short.extra_columns == ["Series"]
    assert short.missing_columns[:3] == ["Date", "Prev Close", "Last"]
    assert layouts[FULL_HEADER].members == 2 and layouts[FULL_HEADER].lines == 10
    fails = {r.column_name: (r.present_values, r.unparsed_values) for r in analytics.parse_failures_job(spark, odd_root).collect()}
    assert fails["Close"] == (9, 1) and fails["Turnover"] == (8, 1) and fails["Prev Close"] == (8, 1)


def test_daily_trading_repeats_bars_per_dimension_row(spark, odd_root):
    daily = pipeline.daily_trading_job(spark, odd_root)
    assert daily.count() == 8 and daily.where(F.col("company_name") == "ALPHA").count() == 4


def test_empty_input_gives_empty_marts_with_full_schemas(spark, tmp_path):
    root = write_deliveries(spark, new_folder(tmp_path), {(1, "E.csv", T0, FULL_HEADER): []}, [])
    monthly = pipeline.monthly_performance_job(spark, root)
    assert monthly.count() == 0 and len(monthly.columns) == 20
    assert pipeline.quality_checks_job(spark, root).where("failures > 0").count() == 0


def test_year_partitions_are_replaced_only_when_loaded(spark, tmp_path):
    root = worked_example(spark, new_folder(tmp_path))
    daily = pipeline.layers(read_deliveries(spark, root)).daily
    path = str(tmp_path / "bars")
    pipeline.publish_bars_by_year(daily, path)
    moved = daily.withColumn("trade_year", F.lit(2022).cast("bigint")).limit(1)
    pipeline.publish_bars_by_year(moved, path)
    table = pipeline.read_bars_by_year(spark, path)
    assert table.where("trade_year = 2021").count() == 5 and table.where("trade_year = 2022").count() == 1
    pipeline.publish_bars_by_year(daily.where("trade_month = 2"), path)
    table = pipeline.read_bars_by_year(spark, path)
    assert table.where("trade_year = 2021").count() == 1
    plan = table.where("trade_year = 2022")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_year" in plan


def test_dashboard_extracts_count_what_they_wrote(spark, tmp_path):
    root = worked_example(spark, new_folder(tmp_path))
    got = {r.extract_name: r.row_count for r in pipeline.dashboard_extracts_job(spark, root).collect()}
    assert got == {"mart_monthly_performance": 4, "mart_sector_analysis": 2, "mart_stock_volatility": 3,
                   "stock_metadata": 2, "sector_monthly_returns": 2, "volatility_overview": 1,
                   "top_performers": 3, "sector_summary": 1}

"""Physical plans: pushdown, broadcast of the dimension, top-k and no Python in row work."""

import re

from eodlake.operators import dedup
from eodlake.plans import analytics, pipeline
from eodlake.sources.deliveries import read_deliveries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_the_file_filter(spark, sf001):
    plan = plan_of(pipeline.stage_prices_job(spark, sf001))
    scan = [ln for ln in plan.split("\n") if "FileScan parquet" in ln and "bar_lines" in ln][0]
    assert "StringEndsWith(file_name,.csv)" in scan
    assert "raw_series" not in scan and "line_no" not in scan


def test_dimension_join_is_broadcast_while_small(spark, sf001):
    plan = plan_of(pipeline.daily_trading_job(spark, sf001))
    assert re.search(r"BroadcastHashJoin \[symbol#\d+\], \[symbol#\d+\], LeftOuter", plan)


def test_monthly_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(analytics.monthly_top_movers_job(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_series_windows_run_on_merged_bars(spark, sf001):
    d = read_deliveries(spark, sf001)
    bars = dedup.latest_bars(analytics.staged_with_source(d))
    plan = plan_of(bars)
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, trade_date#\d+", plan)

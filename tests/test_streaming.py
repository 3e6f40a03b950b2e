"""Streaming jobs on a few made-up files that land one after the other."""

import datetime as dt

import pytest

from builders import FULL_HEADER, new_folder, write_deliveries
from eodlake.plans.bar_table import BarTable
from eodlake.sources.deliveries import read_deliveries
from eodlake.streaming import jobs
from eodlake.streaming.changelog import current, snapshot_batch
from eodlake.streaming.landing import landed_lines, read_landing, staged_stream


def bar(date, symbol, close, turnover):
    return dict(date=date, symbol=symbol, prev=100, open=100, high=120, low=80, close=close, volume=10, turnover=turnover)


ARRIVALS = [
    {(1, "AAA_2021.csv", dt.datetime(2021, 1, 5, 8), FULL_HEADER): [bar("2021-01-04", "AAA", 110, 10), bar("2021-01-05", "AAA", 90, 20)]},
    {(2, "BBB_2021.csv", dt.datetime(2021, 2, 1, 8), FULL_HEADER): [bar("2021-02-01", "BBB", 100, 5)],
     # On the same day, but after the file above: its first bar is more than ten days older.
     (3, "AAA_2021.csv", dt.datetime(2021, 2, 1, 9), FULL_HEADER): [bar("2021-01-05", "AAA", 95, 21), bar("2021-01-29", "AAA", 99, 7)],
     (4, "README.txt", dt.datetime(2021, 2, 1, 9), None): [dict(date="2021-02-01", symbol="NOT")]},
]


@pytest.fixture(scope="module")
def groups(spark, tmp_path_factory):
    out = []
    for files in ARRIVALS:
        d = read_deliveries(spark, write_deliveries(spark, new_folder(tmp_path_factory.mktemp("arrivals")), files, [("AAA", "Alpha Ltd", "Tech")]))
        out.append(landed_lines(d.files, d.lines))
    return out


def replay(spark, folder, groups, run):
    """Land and run each group, then run once more without new files."""
    for group in [*groups, None]:
        if group is not None:
            group.repartition(3).write.mode("append").parquet(f"{folder}/landing")
        run(staged_stream(read_landing(spark, f"{folder}/landing")), f"{folder}/out", f"{folder}/checkpoint")
    return f"{folder}/out"


def test_latest_bars_take_the_last_delivery(spark, tmp_path, groups):
    table = BarTable.create(spark, f"{tmp_path}/table")
    replay(spark, tmp_path, groups, lambda s, o, c: jobs.run_latest_bars(s, table, c))
    assert {(r.symbol, str(r.trade_date)): (r.close_price, r.member_id) for r in table.read().collect()} == {
        ("AAA", "2021-01-04"): (110.0, 1), ("AAA", "2021-01-05"): (95.0, 3), ("AAA", "2021-01-29"): (99.0, 3), ("BBB", "2021-02-01"): (100.0, 2)}


def test_last_close_follows_the_trade_date(spark, tmp_path, groups):
    out = replay(spark, tmp_path, groups, lambda s, o, c: jobs.run_updates(jobs.last_close_updates(s), jobs.LAST_CLOSE_KEYS, o, c))
    got = {r.symbol: (str(r.last_trade_date), r.last_close) for r in current(spark, out, jobs.LAST_CLOSE_KEYS).collect()}
    assert got == {"AAA": ("2021-01-29", 99.0), "BBB": ("2021-02-01", 100.0)}
    assert snapshot_batch(spark, out) == 1


def test_market_summary_counts_repeated_bars(spark, tmp_path, groups):
    out = replay(spark, tmp_path, groups, lambda s, o, c: jobs.run_updates(jobs.breadth_updates(s), jobs.BREADTH_KEYS, o, c))
    got = {str(r.trade_date): tuple(r)[1:] for r in jobs.daily_market_summary(current(spark, out, jobs.BREADTH_KEYS)).collect()}
    assert got == {"2021-01-04": (1, 1, 1, 0, 0, 10.0), "2021-01-05": (1, 2, 0, 2, 0, 41.0),
                   "2021-01-29": (1, 1, 0, 1, 0, 7.0), "2021-02-01": (1, 1, 0, 0, 1, 5.0)}


def test_market_summary_adds_up_without_streaming_state(spark, tmp_path, groups):
    out = replay(spark, tmp_path, groups, jobs.run_breadth)
    got = {str(r.trade_date): tuple(r)[1:] for r in jobs.daily_market_summary(jobs.current_breadth(spark, out)).collect()}
    assert got == {"2021-01-04": (1, 1, 1, 0, 0, 10.0), "2021-01-05": (1, 2, 0, 2, 0, 41.0),
                   "2021-01-29": (1, 1, 0, 1, 0, 7.0), "2021-02-01": (1, 1, 0, 0, 1, 5.0)}
    assert not (tmp_path / "checkpoint/state").exists()  # it would hold nearly every bar of the history


def test_bars_of_closed_days_are_late(spark, tmp_path, groups):
    out = replay(spark, tmp_path, groups, jobs.run_watermarked_turnover)
    got = {str(r.trade_date): tuple(r)[1:] for r in jobs.watermarked_turnover(spark, out).collect()}
    assert got == {"2021-01-04": (1, 10.0, 0), "2021-01-05": (1, 20.0, 1), "2021-01-29": (1, 7.0, 0), "2021-02-01": (1, 5.0, 0)}
    assert [(r.member_id, r.close_price) for r in jobs.late_rows(spark, out).collect()] == [(3, 95.0)]


def test_one_alert_for_each_deep_fall(spark, tmp_path):
    def day(date, close, prev, symbol="AAA"):
        return dict(bar(date, symbol, close, 1), prev=prev)

    deliveries = [
        {(1, "A_1.csv", dt.datetime(2021, 3, 1, 8), FULL_HEADER): [
            day("2021-01-04", 100, 90), day("2021-01-05", 120, 100), day("2021-01-06", 50, 60)]},  # a split: 120 became 60
        {(2, "A_2.csv", dt.datetime(2021, 3, 2, 8), FULL_HEADER): [
            day("2021-01-05", 1, 100),  # older than the last bar: passed over
            day("2021-01-07", 48, 50), day("2021-01-08", 40, 48), day("2021-01-11", 47, 40), day("2021-01-12", 30, 47)]},
        {(3, "A_3.csv", dt.datetime(2021, 3, 3, 8), FULL_HEADER): [
            day("2021-01-13", 61, 30), day("2021-01-14", None, 61), day("2021-01-15", 40, 61), day("2021-01-15", 10, 10, "BBB")]},
    ]
    groups = []
    for files in deliveries:
        d = read_deliveries(spark, write_deliveries(spark, new_folder(tmp_path), files, []))
        groups.append(landed_lines(d.files, d.lines))
    out = replay(spark, tmp_path, groups, lambda s, o, c: jobs.run_alerts(jobs.drawdown_alerts(s), o, c))
    got = sorted((r.symbol, str(r.trade_date), str(r.peak_date), round(r.drawdown_pct, 6), r.member_id) for r in jobs.raised_alerts(spark, out).collect())
    assert got == [("AAA", "2021-01-07", "2021-01-05", -20.0, 2), ("AAA", "2021-01-15", "2021-01-13", round((40 / 61 - 1) * 100, 6), 3)]

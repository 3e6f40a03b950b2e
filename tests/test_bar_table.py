"""The stored bar table against merging all deliveries at once, on the delivered tables."""

import itertools

import pytest
from pyspark.sql import functions as F

from eodlake.operators.dedup import VERSION_ORDER, latest_bars
from eodlake.plans import analytics
from eodlake.plans.bar_table import COLUMNS, BarTable, _latest_by_month
from eodlake.sources.deliveries import read_deliveries


@pytest.fixture(scope="module")
def staged(spark, tiny):
    return analytics.staged_with_source(read_deliveries(spark, tiny)).checkpoint()


def rows(df):
    return sorted(df.select(*COLUMNS).collect(), key=lambda r: (r.symbol, r.trade_date))


def test_order_and_repetition_of_deliveries_do_not_matter(spark, staged, tmp_path):
    parts = [staged.where(F.col("member_id") % 3 == n) for n in range(3)]
    expected = rows(latest_bars(staged, keep=VERSION_ORDER))
    for n, order in enumerate(itertools.islice(itertools.permutations(parts), 0, 6, 3)):
        table = BarTable.create(spark, f"{tmp_path}/{n}")
        assert table.read() is None
        for part in [*order, order[0]]:
            table.merge(part)
        assert rows(table.read()) == expected


def test_untouched_months_keep_their_files_and_a_stopped_change_is_ignored(spark, staged, tmp_path):
    table = BarTable.create(spark, f"{tmp_path}/bars")
    table.merge(staged)
    files, before = set(table.read().inputFiles()), rows(table.read())
    newest = staged.agg(F.max("trade_date")).first()[0]
    table.merge(staged.where(F.col("trade_date") == newest))
    month = f"bar_month={newest.year * 100 + newest.month}/"
    assert {f for f in files if month not in f} == {f for f in table.read().inputFiles() if month not in f}
    staged.limit(5).write.parquet(f"{tmp_path}/bars/bars/change=3/bar_month=202001")  # written, but never listed
    assert rows(table.read()) == before


def test_merging_shuffles_and_stores_each_bar_once(spark, staged, tmp_path):
    table = BarTable.create(spark, f"{tmp_path}/bars")
    for _ in range(2):
        table.merge(staged)
    assert {p.name for p in (tmp_path / "bars").iterdir()} == {"lists", "bars"}
    steps = _latest_by_month(staged)._jdf.queryExecution().executedPlan().toString()
    assert steps.count("Exchange ") == 1


def test_withdrawal_leaves_the_table_without_the_archive(spark, staged, tmp_path):
    archive = staged.groupBy("archive_name").count().orderBy("count", "archive_name").first()["archive_name"]
    table = BarTable.create(spark, f"{tmp_path}/bars")
    table.merge(staged)
    started = {(r.symbol, r.trade_date) for r in latest_bars(staged, keep=["archive_name"]).where(F.col("archive_name") == archive).collect()}
    others = staged.where(F.col("archive_name") != archive)
    taken = table.withdraw(staged.where(F.col("archive_name") == archive), others).collect()
    left = rows(latest_bars(others, keep=VERSION_ORDER))
    assert rows(table.read()) == left and {(r.symbol, r.trade_date) for r in taken} == started
    keys = {(r.symbol, r.trade_date) for r in left}
    assert all((r.action == "restored") == ((r.symbol, r.trade_date) in keys) for r in taken)


def test_withdrawal_prepares_only_bars_of_months_that_lose_some(spark, tiny, staged, tmp_path):
    table = BarTable.create(spark, f"{tmp_path}/bars")
    table.merge(staged)
    newest = table.read().orderBy(F.desc("trade_date"), "symbol").first()
    member = staged.where(F.col("member_id") == newest.member_id)
    touched = [r[0] for r in member.select(F.trunc("trade_date", "month")).distinct().collect()]
    others = analytics.staged_with_source(read_deliveries(spark, tiny)).where(F.col("member_id") != newest.member_id)
    expected = rows(latest_bars(others, keep=VERSION_ORDER))
    # Computing the close of a bar of any other month ends the run.
    other_month = F.raise_error(F.lit("a bar of an untouched month was prepared")).cast("double")
    guarded = others.withColumn("close_price", F.when(F.trunc("trade_date", "month").isin(touched), F.col("close_price")).otherwise(other_month))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # joined as large tables are
    try:
        taken = table.withdraw(member, guarded).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (newest.symbol, newest.trade_date, newest.close_price) in {(r.symbol, r.trade_date, r.withdrawn_close) for r in taken}
    assert rows(table.read()) == expected


def test_withdrawing_members_without_bars_changes_nothing(spark, staged, tmp_path):
    nobody = staged.where(F.col("member_id") < 0)
    empty = BarTable.create(spark, f"{tmp_path}/empty")
    empty.merge(nobody)
    assert empty.withdraw(staged, nobody).count() == 0 and empty.read() is None
    table = BarTable.create(spark, f"{tmp_path}/bars")
    table.merge(staged)
    before = table.state()
    assert table.withdraw(nobody, staged).count() == 0 and table.state() == before

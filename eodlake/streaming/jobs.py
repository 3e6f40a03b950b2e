"""Structured Streaming jobs that keep tables current as delivered files land.

* Current bars need no streaming state: each micro-batch is merged into the
  stored :class:`~eodlake.plans.bar_table.BarTable`, which rewrites only the
  months it touches.
* Daily breadth needs none either: each micro-batch stores what it adds per day and
  symbol, and readers sum it up.
* The other keyed jobs are streaming aggregations in update mode: the state
  store holds one aggregation buffer per key, every micro-batch emits the new
  value of the keys it touched, and :mod:`eodlake.streaming.changelog` stores
  those rows per batch and folds them into a snapshot at the end of a run.

Offsets and state live in the checkpoint folder, so a stopped job restarts where
it left off; a batch replayed after a failure gives the same tables again, so
nothing is lost or counted twice. Because versions have a total order and sums,
counts and means are exact, the final tables do not depend on how the files were
batched.

For large state, run these jobs with the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eodlake.functions.columns import exact_sum
from eodlake.operators import marts, staging
from eodlake.plans.bar_table import BarTable
from eodlake.streaming.changelog import compact, totals, write_batch

LAST_CLOSE_KEYS = ["symbol"]
BREADTH_KEYS = ["trade_date", "symbol"]

#: Batches of daily breadth that readers sum up before they are folded into a snapshot.
BREADTH_BATCHES = 16


STOCK_KEYS = ["symbol", "company_name", "sector"]
STOCK_MONTH_KEYS = ["trade_year", "trade_month", *STOCK_KEYS]


def _run(rows: DataFrame, checkpoint: str, store: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Pass every file that has landed since the last run to ``store``, batch by batch."""
    rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(store).trigger(
        availableNow=True).start().awaitTermination()


def run_updates(updates: DataFrame, keys: list[str], out: str, checkpoint: str) -> None:
    """Process every landed file now into the changelog at ``out``, then compact it."""
    _run(updates, checkpoint, lambda batch, batch_id: write_batch(batch, batch_id, out), "update")
    compact(updates.sparkSession, out, keys)


def run_latest_bars(staged: DataFrame, table: BarTable, checkpoint: str) -> None:
    """Merge every landed file now into the stored bar table.

    Merging a delivery twice changes nothing, so a replayed batch does no harm.
    """
    _run(staged, checkpoint, lambda batch, batch_id: BarTable(batch.sparkSession, table.root).merge(batch))


def last_close_updates(staged: DataFrame) -> DataFrame:
    """Per symbol, the bar with the greatest date, then the latest delivery."""
    order = F.struct("trade_date", "received_at", "member_id", "line_no")
    payload = F.struct(F.col("trade_date").alias("last_trade_date"),
                       F.col("close_price").alias("last_close"), "received_at")
    return staged.groupBy("symbol").agg(F.max_by(payload, order).alias("v")).select("symbol", "v.*")


def breadth_updates(staged: DataFrame) -> DataFrame:
    """Per trade date and symbol: bars, advancing/declining/unchanged bars and turnover."""
    r = F.col("daily_return_pct")
    return staged.groupBy(*BREADTH_KEYS).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(r > 0).alias("advancers"),
        F.count_if(r < 0).alias("decliners"),
        F.count_if(r == 0).alias("unchanged"),
        exact_sum("turnover").alias("turnover"),
    )


def run_breadth(staged: DataFrame, out: str, checkpoint: str) -> None:
    """Add the breadth of every landed file to the table at ``out``, read with :func:`current_breadth`.

    Each batch is stored on its own and replaces itself when replayed, so nothing counts twice.
    Apart from a snapshot once in ``BREADTH_BATCHES`` batches, a run costs what its new files
    hold, however long the history is.
    """
    bars = staged.select(*BREADTH_KEYS, "daily_return_pct", "turnover")
    _run(bars, checkpoint, lambda batch, batch_id: write_batch(breadth_updates(batch), batch_id, out))
    compact(staged.sparkSession, out, BREADTH_KEYS, totals, BREADTH_BATCHES)


def current_breadth(spark: SparkSession, out: str) -> DataFrame:
    """Per trade date and symbol, the breadth of all files so far."""
    return totals(spark, out, BREADTH_KEYS)


def daily_market_summary(breadth: DataFrame) -> DataFrame:
    """Market breadth per day from the current per-symbol rows."""
    return breadth.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("bars").alias("bars"),
        F.sum("advancers").alias("advancers"),
        F.sum("decliners").alias("decliners"),
        F.sum("unchanged").alias("unchanged"),
        exact_sum("turnover").alias("total_turnover"),
    )


def stock_volatility_updates(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """The lifetime risk mart, recomputed for every (symbol, company, sector) touched."""
    return marts.stock_volatility(staging.daily_trading(staged.select(*staging.STAGED_COLUMNS), dimension))


def monthly_performance_updates(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """The monthly mart, recomputed for every symbol-month touched."""
    return marts.monthly_performance(staging.daily_trading(staged.select(*staging.STAGED_COLUMNS), dimension))


# ------------------------------------------------------------ alerts

def _watch(fall_pct: float):
    """Follows one symbol's level from bar to bar; its state is all that later files need."""

    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, level, peak, peak_day, alerted = state.get if state.exists else (None, 1.0, 0.0, None, False)
        bars = pd.concat(list(parts)).sort_values(["received", "member_id", "day", "line_no"]).drop_duplicates(["member_id", "day"], keep="last")
        alerts = []
        for bar in bars.itertuples():
            if last is not None and bar.day <= last:
                continue
            if last is not None and bar.close_price > 0 and bar.prev_close_price > 0:
                level *= bar.close_price / bar.prev_close_price
            last = int(bar.day)
            # Levels within one part in a billion count as equal.
            if level > peak * (1 + 1e-9):
                peak, peak_day, alerted = level, last, False
            elif not alerted and level <= peak * (1 - fall_pct / 100) * (1 + 1e-9):
                alerted = True
                alerts.append((key[0], last, peak_day, (level / peak - 1) * 100, bar.member_id))
        state.update((last, float(level), float(peak), peak_day, alerted))
        yield pd.DataFrame(alerts, columns=["symbol", "day", "peak_day", "drawdown_pct", "member_id"])

    return run


def drawdown_alerts(staged: DataFrame, fall_pct: float = 20.0) -> DataFrame:
    """One row for each fall of a symbol to ``fall_pct`` percent or more below its peak.

    The level follows close over previous close, so splits are no falls. Files count in
    order of arrival; bars that are not newer than the symbol's last one are passed over. After
    an alert, the next needs a new, higher peak first.
    """
    bars = staged.select(
        "symbol", F.unix_micros(F.col("received_at").cast("timestamp")).alias("received"), "member_id", "line_no",
        F.unix_date("trade_date").alias("day"), "close_price", "prev_close_price")
    found = bars.groupBy("symbol").applyInPandasWithState(
        _watch(fall_pct), "symbol string, day int, peak_day int, drawdown_pct double, member_id long",
        "last int, level double, peak double, peak_day int, alerted boolean", "append", GroupStateTimeout.NoTimeout)
    return found.select(
        "symbol", F.date_from_unix_date("day").alias("trade_date"), F.date_from_unix_date("peak_day").alias("peak_date"), "drawdown_pct", "member_id")


def run_alerts(alerts: DataFrame, out: str, checkpoint: str) -> None:
    """Store the alerts of every landed file; a replayed batch replaces its own, so none is lost or repeated."""
    _run(alerts, checkpoint, lambda batch, batch_id: write_batch(batch, batch_id, out))


def raised_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(f"{out.rstrip('/')}/changes").drop("batch")


# ------------------------------------------------------------ lateness

def _watermarked_batch(batch: DataFrame, batch_id: int, out: str, lateness_days: int) -> None:
    """Classify one micro-batch's rows as on time or late and store its partial counts.

    Files are taken in (received_at, member_id) order. The watermark before a
    file is the newest trade date of all earlier files minus the allowed
    lateness: earlier batches contribute the maximum stored in ``state``,
    earlier files of this batch a running maximum, first over arrival days
    and then over the files of each day.
    """
    spark = batch.sparkSession
    root = out.rstrip("/")
    batch = batch.persist()
    state_path = f"{root}/state"
    prior = None
    try:
        prior_rows = (spark.read.parquet(state_path).where(F.col("batch") < batch_id)
                      .agg(F.max("max_trade_date")).collect())
        prior = prior_rows[0][0]
    except AnalysisException as exc:  # no earlier batch has stored state yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    files = batch.groupBy("received_at", "member_id").agg(F.max("trade_date").alias("_file_max"))
    files = files.withColumn("_day", F.to_date("received_at"))
    earlier = (Window.unboundedPreceding, -1)
    days = files.groupBy("_day").agg(F.max("_file_max").alias("_day_max")).select(
        F.col("_day").alias("_of_day"), F.max("_day_max").over(Window.orderBy("_day").rowsBetween(*earlier)).alias("_days_before"))
    same_day = F.max("_file_max").over(Window.partitionBy("_day").orderBy("received_at", "member_id").rowsBetween(*earlier))
    newest_before = F.greatest(same_day, F.col("_days_before"), F.lit(prior).cast("date"))
    files = files.join(days, F.col("_day").eqNullSafe(F.col("_of_day"))).select(
        "member_id", F.date_sub(newest_before, lateness_days).alias("_watermark"))
    rows = batch.join(files, "member_id")
    late = F.coalesce(F.col("trade_date") < F.col("_watermark"), F.lit(False))
    rows.where(late).drop("_watermark").write.mode("overwrite").parquet(
        f"{root}/late_rows/batch={batch_id:012d}")
    counts = rows.groupBy("trade_date").agg(
        F.count_if(~late).alias("on_time_bars"),
        exact_sum(F.when(~late, F.col("turnover"))).alias("on_time_turnover"),
        F.count_if(late).alias("late_bars"))
    counts.write.mode("overwrite").parquet(f"{root}/daily/batch={batch_id:012d}")
    newest = batch.agg(F.max("trade_date")).collect()[0][0]
    if prior is not None and (newest is None or prior > newest):
        newest = prior
    spark.createDataFrame([(batch_id, newest)], "batch long, max_trade_date date").write.mode(
        "overwrite").parquet(f"{state_path}/batch={batch_id:012d}")
    batch.unpersist()


def run_watermarked_turnover(staged: DataFrame, out: str, checkpoint: str, lateness_days: int = 10) -> None:
    """Count each landed bar as on time or late against an event-time watermark.

    Late rows are written to the side table ``<out>/late_rows``; per-day
    partial counts go to ``<out>/daily``. Every write is keyed by the batch
    id and replaces itself on replay.
    """
    _run(staged, checkpoint, lambda batch, batch_id: _watermarked_batch(batch, batch_id, out, lateness_days))


def watermarked_turnover(spark: SparkSession, out: str) -> DataFrame:
    """Per trade date: on-time bars and turnover, and late bars, over all batches."""
    daily = spark.read.parquet(f"{out.rstrip('/')}/daily")
    return daily.groupBy("trade_date").agg(
        F.sum("on_time_bars").alias("on_time_bars"),
        F.sum("on_time_turnover").alias("on_time_turnover"),
        F.sum("late_bars").alias("late_bars"))


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """The side table of rows that arrived after their day was closed."""
    return spark.read.parquet(f"{out.rstrip('/')}/late_rows")


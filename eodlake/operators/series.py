"""Per-symbol time-series analytics on the de-duplicated bar series.

Inputs are :func:`eodlake.operators.dedup.latest_bars` rows: one bar per
symbol and day. A symbol's series therefore holds at most one row per
calendar day (about 6,300 trading days in 25 years) however much data is
delivered, so windows partitioned by symbol stay bounded even for a symbol
that dominates the volume of raw lines. Running products and extremes use
incremental frames (``unboundedPreceding`` to the current row), never
frames that end at ``unboundedFollowing``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.columns import exact_mean, exact_sum, pct_change, rnd, rounded_stddev, week_start
from eodlake.functions.rolling import rolling_extremes


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def monthly_bars_clean(bars: DataFrame) -> DataFrame:
    """Monthly open, close, return, bar count and turnover per symbol."""
    m = bars.withColumns({"trade_year": F.year("trade_date").cast("bigint"),
                          "trade_month": F.month("trade_date").cast("bigint")})
    agg = m.groupBy("symbol", "trade_year", "trade_month").agg(
        F.min_by("open_price", "trade_date").alias("month_open"),
        F.max_by("close_price", "trade_date").alias("month_close"),
        F.count(F.lit(1)).alias("trading_days"),
        exact_sum("turnover").alias("total_turnover"),
    )
    return agg.select("symbol", "trade_year", "trade_month", "month_open", "month_close",
                      pct_change("month_close", "month_open", 4).alias("monthly_return_pct"),
                      "trading_days", "total_turnover")


def yearly_performance(bars: DataFrame) -> DataFrame:
    """Calendar-year OHLC, yearly return and daily-return volatility per symbol."""
    y = bars.withColumn("trade_year", F.year("trade_date").cast("bigint"))
    agg = y.groupBy("symbol", "trade_year").agg(
        F.min_by("open_price", "trade_date").alias("year_open"),
        F.max_by("close_price", "trade_date").alias("year_close"),
        F.max("high_price").alias("year_high"),
        F.min("low_price").alias("year_low"),
        F.count(F.lit(1)).alias("trading_days"),
        rounded_stddev("daily_return_pct", 4).alias("return_stddev"),
    )
    return agg.select("symbol", "trade_year", "year_open", "year_close", "year_high", "year_low",
                      "trading_days", pct_change("year_close", "year_open", 4).alias("yearly_return_pct"),
                      "return_stddev")


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Monday-to-Friday weekly OHLC, volume and turnover per symbol."""
    w = bars.withColumn("week_start", week_start("trade_date"))
    return w.groupBy("symbol", "week_start").agg(
        F.min_by("open_price", "trade_date").alias("week_open"),
        F.max("high_price").alias("week_high"),
        F.min("low_price").alias("week_low"),
        F.max_by("close_price", "trade_date").alias("week_close"),
        F.sum("volume").alias("week_volume"),
        exact_sum("turnover").alias("week_turnover"),
        F.count(F.lit(1)).alias("bars"),
    )


def max_drawdown(df: DataFrame, key: str, value: str) -> DataFrame:
    """Largest fall of ``value`` from its running peak per ``key``, in ``trade_date`` order.

    Returns ``key``, ``max_drawdown_pct`` (4 places, 0 when it never falls),
    ``peak_date`` (latest date at or before the trough whose value equals the
    peak then) and ``trough_date`` (earliest date reaching the maximum fall).
    """
    running = Window.partitionBy(key).orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    pos = df.where(F.col(value) > 0).select(key, "trade_date", F.col(value).alias("_v"))
    with_peak = pos.withColumn("_peak", F.max("_v").over(running))
    # The last running-peak touch up to a row is the date that row's peak was set.
    marked = with_peak.withColumns({
        "peak_date": F.max(F.when(F.col("_v") == F.col("_peak"), F.col("trade_date"))).over(running),
        "drawdown": F.col("_v") / F.col("_peak") - 1,
    })
    worst = marked.groupBy(key).agg(
        F.min_by(F.struct("drawdown", "trade_date", "peak_date"),
                 F.struct("drawdown", "trade_date")).alias("w"))
    return worst.select(
        key,
        rnd(F.col("w.drawdown") * 100, 4).alias("max_drawdown_pct"),
        F.col("w.peak_date").alias("peak_date"),
        F.col("w.trade_date").alias("trough_date"),
    )


def drawdown_by_symbol(bars: DataFrame) -> DataFrame:
    """Largest fall of the close from its running peak, with peak and trough dates."""
    return max_drawdown(bars, "symbol", "close_price")


def rolling_volatility(bars: DataFrame, window: int = 20) -> DataFrame:
    """Sample stddev of daily returns over each bar and its W - 1 predecessors."""
    w = _by_symbol().rowsBetween(-(window - 1), Window.currentRow)
    r = F.col("daily_return_pct")
    return bars.select("symbol", "trade_date",
                       F.count(r).over(w).alias("window_returns"),
                       F.stddev_samp(r).over(w).alias("rolling_stddev"))


def rolling_sharpe(bars: DataFrame, window: int = 63, periods: int = 252) -> DataFrame:
    """Annualised mean/stddev of daily returns over full windows of W bars."""
    w = _by_symbol().rowsBetween(-(window - 1), Window.currentRow)
    r = F.col("daily_return_pct")
    stats = bars.select(
        "symbol", "trade_date",
        F.count(F.lit(1)).over(w).alias("_bars"), F.count(r).over(w).alias("_n"),
        F.avg(r).over(w).alias("_mean"), F.stddev_samp(r).over(w).alias("_sd"))
    ok = (F.col("_bars") == window) & (F.col("_n") >= 2) & (F.col("_sd") > 0)
    return stats.select("symbol", "trade_date",
                        F.when(ok, F.col("_mean") / F.col("_sd") * math.sqrt(periods)).alias("sharpe"))


def cumulative_return_index(bars: DataFrame) -> DataFrame:
    """Growth of one unit compounded from daily returns (a NULL return counts as 0)."""
    running = _by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(1 + F.coalesce(F.col("daily_return_pct"), F.lit(0.0)) / 100).over(running)
    out = bars.select("symbol", "trade_date", growth.alias("growth_index"))
    return out.withColumn("cumulative_return_pct", (F.col("growth_index") - 1) * 100)


def split_adjusted_prices(bars: DataFrame) -> DataFrame:
    """Back-adjust closes by chaining prev-close / prior-close link ratios.

    A bar's factor is the product of the link ratios of all later bars: a
    running product over the series in descending date order, excluding the
    bar itself.
    """
    prior_close = F.lag("close_price").over(_by_symbol())
    linked = bars.select("symbol", "trade_date", "close_price", "prev_close_price",
                         prior_close.alias("_prior_close"))
    link = F.when((F.col("prev_close_price") > 0) & (F.col("_prior_close") > 0),
                  F.col("prev_close_price") / F.col("_prior_close")).otherwise(F.lit(1.0))
    linked = linked.withColumn("_link", link)
    later = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rowsBetween(
        Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("_link").over(later), F.lit(1.0))
    out = linked.withColumn("adj_factor", factor)
    return out.select("symbol", "trade_date", "close_price", "adj_factor",
                      (F.col("close_price") * F.col("adj_factor")).alias("adjusted_close"))


def volume_spikes(bars: DataFrame, lookback: int = 20, multiple: float = 3.0) -> DataFrame:
    """Days whose volume exceeds M times the mean volume of the L preceding bars."""
    w = _by_symbol().rowsBetween(-lookback, -1)
    v = F.col("volume")
    stats = bars.select("symbol", "trade_date", "volume",
                        F.count(F.lit(1)).over(w).alias("_prior"),
                        F.count(v).over(w).alias("_n"),
                        F.avg(v).over(w).alias("_avg"))
    trailing = F.when((F.col("_prior") >= lookback) & (F.col("_n") * 2 >= lookback), F.col("_avg"))
    out = stats.withColumn("trailing_avg_volume", trailing)
    return out.where(v.isNotNull() & F.col("trailing_avg_volume").isNotNull()
                     & (v > F.col("trailing_avg_volume") * multiple)).select(
        "symbol", "trade_date", "volume", "trailing_avg_volume",
        (v / F.col("trailing_avg_volume")).alias("spike_ratio"))


def new_highs_lows(bars: DataFrame, lookback: int = 252) -> DataFrame:
    """Per day: symbols eligible, and those closing at a new N-bar high or low."""
    c = F.col("close_price")
    ranges = rolling_extremes(bars.select("symbol", "trade_date", "close_price"), ["symbol"], "close_price", lookback)
    stats = ranges.select("trade_date", "close_price", F.col("row").alias("_prior"),
                          F.lag("high").over(_by_symbol()).alias("_hi"), F.lag("low").over(_by_symbol()).alias("_lo"))
    eligible = c.isNotNull() & (F.col("_prior") >= lookback) & F.col("_hi").isNotNull()
    return stats.groupBy("trade_date").agg(
        F.count_if(eligible).alias("eligible"),
        F.count_if(eligible & (c > F.col("_hi"))).alias("new_highs"),
        F.count_if(eligible & (c < F.col("_lo"))).alias("new_lows"),
    )


def weekday_effect(bars: DataFrame) -> DataFrame:
    """Mean, spread and up-share of daily returns by ISO weekday (1 = Monday)."""
    r = F.col("daily_return_pct")
    d = bars.where(r.isNotNull()).withColumn("weekday", (F.weekday("trade_date") + 1).cast("int"))
    return d.groupBy("weekday").agg(
        F.count(F.lit(1)).alias("observations"),
        exact_mean(r, 4, 4).alias("avg_return_pct"),
        rounded_stddev(r, 4).alias("return_stddev"),
        rnd(F.count_if(r >= 0) * 100.0 / F.count(F.lit(1)), 2).alias("up_share_pct"),
    )

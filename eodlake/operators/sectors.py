"""Cross-sectional sector analytics on the de-duplicated bars.

Sector membership: a symbol belongs to sector ``s`` when some sector-map
row has exactly its symbol and the non-NULL sector ``s``; a symbol listed
under two sectors counts in both. Membership is a dimension-sized table, and
every join to it is an equi-join that Spark broadcasts only while it is
under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.columns import exact_mean, exact_sum, rnd, share_pct
from eodlake.functions.rolling import rolling_comovement
from eodlake.operators.series import max_drawdown

MONTH = ["trade_year", "trade_month"]


def membership(sector_map: DataFrame) -> DataFrame:
    """Distinct (symbol, sector) pairs with both present."""
    return sector_map.where(F.col("symbol").isNotNull() & F.col("sector").isNotNull()).select(
        "symbol", "sector").distinct()


def member_returns(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Member bars with a daily return: (sector, symbol, trade_date, daily_return_pct)."""
    return bars.where(F.col("daily_return_pct").isNotNull()).select(
        "symbol", "trade_date", "daily_return_pct").join(members, "symbol").select(
        "sector", "symbol", "trade_date", "daily_return_pct")


def sector_daily_index(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Equal-weighted daily sector return and its compounded index level.

    The index is a running product per sector over its dates: at most one
    row per sector and calendar day, so each window partition is bounded.
    """
    daily = member_returns(bars, members).groupBy("sector", "trade_date").agg(
        F.count(F.lit(1)).alias("members"), F.avg("daily_return_pct").alias("sector_return_pct"))
    running = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("index_level", F.product(1 + F.col("sector_return_pct") / 100).over(running))


def sector_drawdown(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Maximum drawdown of each sector's compounded equal-weighted index."""
    index = sector_daily_index(bars, members)
    return max_drawdown(index, "sector", "index_level")


def rolling_beta(bars: DataFrame, members: DataFrame, window: int = 63) -> DataFrame:
    """Beta of each member stock to its sector index over its last ``window`` return days.

    One row per member (symbol, sector) and day with a return; beta is NULL
    until the window holds ``window`` days or when the sector return does
    not vary. The window runs per (symbol, sector) over at most one row per
    day, so it is bounded by the calendar.
    """
    stock = member_returns(bars, members)
    sector = stock.groupBy("sector", "trade_date").agg(F.avg("daily_return_pct").alias("_m"))
    joined = stock.join(sector, ["sector", "trade_date"])
    stats = rolling_comovement(joined, ["symbol", "sector"], "daily_return_pct", "_m", window)
    return stats.select("symbol", "sector", "trade_date", F.col("rows").alias("window_days"),
                        F.when(F.col("yy") > 0, F.col("xy") / F.col("yy")).alias("beta"))


def stock_beta(bars: DataFrame, members: DataFrame, min_days: int = 60) -> DataFrame:
    """Beta and correlation of each member's daily returns against its sector's.

    Every member (symbol, sector) pair of the sector map gets a row; pairs
    with fewer than ``min_days`` common days (none, for a listed ticker that
    never traded) have NULL beta and correlation.
    """
    stock = member_returns(bars, members)
    sector = stock.groupBy("sector", "trade_date").agg(F.avg("daily_return_pct").alias("_m"))
    joined = stock.join(sector, ["sector", "trade_date"])
    x, m = F.col("daily_return_pct"), F.col("_m")
    stats = joined.groupBy("symbol", "sector").agg(
        F.count(F.lit(1)).alias("days"), F.covar_samp(x, m).alias("_cov"),
        F.var_samp(m).alias("_vm"), F.var_samp(x).alias("_vx"))
    all_pairs = members.select("symbol", "sector").join(stats, ["symbol", "sector"], "left")
    ok = (F.col("days") >= min_days) & (F.col("_vm") > 0) & (F.col("_vx") > 0)
    return all_pairs.select("symbol", "sector", F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
                            F.when(ok, F.col("_cov") / F.col("_vm")).alias("beta"),
                            F.when(ok, F.col("_cov") / F.sqrt("_vx") / F.sqrt("_vm")).alias("correlation"))


def _member_months(monthly: DataFrame, members: DataFrame) -> DataFrame:
    return monthly.where(F.col("monthly_return_pct").isNotNull()).join(members, "symbol")


def sector_month_returns(monthly: DataFrame, members: DataFrame) -> DataFrame:
    """Exact equal-weighted mean monthly return per sector and month (4 places)."""
    return _member_months(monthly, members).groupBy(*MONTH, "sector").agg(
        exact_mean("monthly_return_pct", 4, 4).alias("sector_return_pct"))


def sector_rotation(monthly: DataFrame, members: DataFrame) -> DataFrame:
    """Sector rank per month by return, and the move since the previous calendar month.

    Ranks come from a window per month (one row per sector); the previous
    rank from a window per sector over its months, used only when the
    preceding row is the preceding calendar month. Both windows hold at most
    one row per sector and month, and no self-join re-reads the input.
    """
    ret = sector_month_returns(monthly, members)
    ranked = ret.withColumns({
        "sector_rank": F.rank().over(Window.partitionBy(*MONTH).orderBy(F.desc("sector_return_pct"))).cast("bigint"),
        "_month_no": F.col("trade_year") * 12 + F.col("trade_month"),
    })
    by_sector = Window.partitionBy("sector").orderBy("_month_no")
    prev = F.when(F.lag("_month_no").over(by_sector) == F.col("_month_no") - 1,
                  F.lag("sector_rank").over(by_sector))
    out = ranked.withColumn("prev_rank", prev)
    return out.select(*MONTH, "sector", "sector_return_pct", "sector_rank", "prev_rank",
                      (F.col("prev_rank") - F.col("sector_rank")).alias("rank_change"))


def sector_cumulative_return(monthly: DataFrame, members: DataFrame) -> DataFrame:
    """Compounded growth of each sector's equal-weighted, monthly rebalanced portfolio."""
    ret = sector_month_returns(monthly, members)
    running = Window.partitionBy("sector").orderBy(*MONTH).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    growth = F.product(1 + F.col("sector_return_pct") / 100).over(running)
    return ret.select(*MONTH, "sector", "sector_return_pct", ((growth - 1) * 100).alias("cumulative_return_pct"))


def best_worst_stock_names(monthly: DataFrame, members: DataFrame) -> DataFrame:
    """Best and worst member stock of every sector and month, by monthly return."""
    r = F.col("monthly_return_pct")
    key = F.struct(r, "symbol")
    return _member_months(monthly, members).groupBy(*MONTH, "sector").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.max_by("symbol", key).alias("best_symbol"), F.max(r).alias("best_return_pct"),
        F.min_by("symbol", key).alias("worst_symbol"), F.min(r).alias("worst_return_pct"))


def sector_dispersion(monthly: DataFrame, members: DataFrame) -> DataFrame:
    """Cross-sectional stddev and range of member monthly returns."""
    r = F.col("monthly_return_pct")
    return _member_months(monthly, members).groupBy(*MONTH, "sector").agg(
        F.count(F.lit(1)).alias("stocks"),
        rnd(F.stddev_samp(r), 4).alias("dispersion_pct"),
        (F.max(r) - F.min(r)).alias("return_range_pct"))


def month_of_year_seasonality(monthly: DataFrame, members: DataFrame) -> DataFrame:
    """Average member return per sector and calendar month, over all years."""
    r = F.col("monthly_return_pct")
    return _member_months(monthly, members).groupBy("sector", "trade_month").agg(
        F.count(F.lit(1)).alias("observations"),
        exact_mean(r, 4, 4).alias("avg_return_pct"),
        rnd(F.count_if(r > 0) * 100.0 / F.count(F.lit(1)), 2).alias("positive_share_pct"),
        F.count_distinct("trade_year").alias("years"))


def sector_turnover_share(monthly: DataFrame, members: DataFrame) -> DataFrame:
    """Each sector's share of the month's traded value across all symbols."""
    market = monthly.groupBy(*MONTH).agg(exact_sum("total_turnover").alias("_market"))
    sector = monthly.join(members, "symbol").groupBy(*MONTH, "sector").agg(
        exact_sum("total_turnover").alias("sector_turnover"))
    return sector.join(market, MONTH).select(
        *MONTH, "sector", "sector_turnover", share_pct("sector_turnover", "_market", 4).alias("share_pct"))


def return_histogram(bars: DataFrame, members: DataFrame, width: float = 0.5) -> DataFrame:
    """Counts of member daily returns per sector in fixed-width buckets."""
    bucket = F.floor(F.col("daily_return_pct") / width) * width
    return member_returns(bars, members).groupBy("sector", bucket.cast("double").alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("bars"))


def approx_return_quantiles(bars: DataFrame, members: DataFrame, accuracy: int = 1000) -> DataFrame:
    """1st, 5th, 50th, 95th and 99th percentile of member daily returns per sector.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    aggregates map-side; ``accuracy`` 1,000 bounds the rank error at 0.1% of
    the group size, a tenth of what the tail summaries can tolerate, while
    keeping each sketch small.
    """
    qs = F.percentile_approx("daily_return_pct", [0.01, 0.05, 0.5, 0.95, 0.99], accuracy)
    out = member_returns(bars, members).groupBy("sector").agg(
        F.count(F.lit(1)).alias("observations"), qs.alias("_q"))
    return out.select("sector", "observations", *[F.col("_q")[i].alias(n) for i, n in
                                                   enumerate(["p01", "p05", "p50", "p95", "p99"])])


def approx_value_at_risk(bars: DataFrame, min_obs: int = 100, accuracy: int = 1000) -> DataFrame:
    """Historical one-day 95% and 99% value at risk per symbol, from quantile sketches.

    One sketch per symbol; ``accuracy`` 1,000 (rank error 0.1%) keeps each
    small however many symbols are traded.
    """
    r = bars.where(F.col("daily_return_pct").isNotNull())
    out = r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("daily_return_pct", [0.05, 0.01], accuracy).alias("_q"))
    return out.where(F.col("observations") >= min_obs).select(
        "symbol", "observations", (-F.col("_q")[0]).alias("var95_pct"), (-F.col("_q")[1]).alias("var99_pct"))


def approx_distinct_symbols(staged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct symbols per month, with the exact bar count."""
    m = staged.withColumns({"trade_year": F.year("trade_date").cast("bigint"),
                            "trade_month": F.month("trade_date").cast("bigint")})
    return m.groupBy(*MONTH).agg(
        F.approx_count_distinct("symbol", rsd).alias("approx_symbols"),
        F.count(F.lit(1)).alias("bars"))


def top_k_per_month(df: DataFrame, order: F.Column, k: int, rank_name: str) -> DataFrame:
    """The first ``k`` rows of each month under ``order``, numbered from 1.

    ``row_number() <= k`` is planned with a per-partition group limit before
    the shuffle, so only k candidates per month and map task are exchanged,
    however many symbols trade in that month.
    """
    w = Window.partitionBy(*MONTH).orderBy(order, F.col("symbol"))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def monthly_top_movers(monthly: DataFrame, k: int = 5) -> DataFrame:
    """Each month's k best and k worst stocks by monthly return."""
    m = monthly.where(F.col("monthly_return_pct").isNotNull()).select(*MONTH, "symbol", "monthly_return_pct")
    top = top_k_per_month(m, F.desc("monthly_return_pct"), k, "position").withColumn("direction", F.lit("top"))
    bottom = top_k_per_month(m, F.asc("monthly_return_pct"), k, "position").withColumn("direction", F.lit("bottom"))
    return top.unionByName(bottom).select(*MONTH, "direction", F.col("position").cast("int"), "symbol",
                                          "monthly_return_pct")


def liquid_universe(monthly: DataFrame, n: int = 50) -> DataFrame:
    """Each month's N most traded stocks by value, with their share of the month's total."""
    m = monthly.where(F.col("total_turnover").isNotNull()).select(*MONTH, "symbol", "total_turnover")
    totals = m.groupBy(*MONTH).agg(exact_sum("total_turnover").alias("_total"))
    top = top_k_per_month(m, F.desc("total_turnover"), n, "liquidity_rank")
    return top.join(totals, MONTH).select(
        *MONTH, F.col("liquidity_rank").cast("int"), "symbol", "total_turnover",
        share_pct("total_turnover", "_total").alias("share_pct"))


def monthly_return_pivot(monthly: DataFrame) -> DataFrame:
    """Calendar grid: one row per symbol and year, a column per month."""
    grid = monthly.groupBy("symbol", "trade_year").pivot("trade_month", list(range(1, 13))).agg(
        F.first("monthly_return_pct"))
    return grid.select("symbol", "trade_year",
                       *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def rolling_market_correlation(bars: DataFrame, window: int = 63) -> DataFrame:
    """Correlation of each symbol's daily return with the equal-weighted market return.

    The market return of a day is the mean return of all symbols with one.
    Each symbol's window holds its last ``window`` return days; correlation
    is NULL until the window is full or when a return does not vary.
    """
    r = bars.where(F.col("daily_return_pct").isNotNull()).select("symbol", "trade_date", "daily_return_pct")
    market = r.groupBy("trade_date").agg(F.avg("daily_return_pct").alias("_m"))
    joined = r.join(market, "trade_date")
    stats = rolling_comovement(joined, ["symbol"], "daily_return_pct", "_m", window)
    ok = (F.col("xx") > 0) & (F.col("yy") > 0)
    return stats.select("symbol", "trade_date", F.col("rows").alias("window_days"), F.when(ok, F.col("xy") / F.sqrt("xx") / F.sqrt("yy")).alias("correlation"))


def turnover_concentration(monthly: DataFrame, k: int = 5) -> DataFrame:
    """How concentrated each month's traded value is across symbols.

    ``hhi`` is the Herfindahl index of turnover shares (1 when one symbol
    trades everything), ``effective_symbols`` its inverse, and
    ``top_share_pct`` the share of the ``k`` largest symbols. Sums and sums
    of squares combine map-side; the top ``k`` are chosen with a group
    limit before the shuffle.
    """
    m = monthly.where(F.col("total_turnover").isNotNull()).select(*MONTH, "symbol", "total_turnover")
    t = F.col("total_turnover")
    totals = m.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("symbols"), exact_sum(t).alias("total_turnover"),
        F.sum(t * t).alias("_sq"))
    top = top_k_per_month(m, F.desc("total_turnover"), k, "_rank").groupBy(*MONTH).agg(
        exact_sum("total_turnover").alias("_top"))
    hhi = F.try_divide(F.col("_sq"), F.col("total_turnover") * F.col("total_turnover"))
    return totals.join(top, MONTH).select(
        *MONTH, "symbols", "total_turnover", hhi.alias("hhi"),
        F.try_divide(F.lit(1.0), hhi).alias("effective_symbols"),
        share_pct("_top", "total_turnover").alias("top_share_pct"))


def turnover_cube(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Bars, symbols and turnover by sector, year and calendar month, with all their totals.

    Totalled dimensions are NULL; ``all_sectors`` tells a total from bars without a sector. A symbol
    in two sectors counts in both, but once where sectors are totalled. Bars are first
    summed up per symbol and month, so that the groupings multiply few rows.
    """
    dates = [F.year("trade_date").cast("bigint").alias("trade_year"), F.month("trade_date").cast("bigint").alias("trade_month")]
    months = bars.groupBy("symbol", *dates).agg(F.count(F.lit(1)).alias("n"), exact_sum("turnover").alias("t"))
    sums = [F.sum("n").alias("bars"), F.count_distinct("symbol").alias("symbols"), exact_sum("t").alias("turnover")]
    sets = [["sector", *d] for d in (MONTH, ["trade_year"], ["trade_month"], [])]
    by_sector = months.join(members, "symbol", "left").groupingSets(sets, "sector", *MONTH).agg(*sums)
    totals = months.cube(*MONTH).agg(*sums).withColumn("sector", F.lit(None).cast("string"))
    columns = ["sector", *MONTH, "bars", "symbols", "turnover"]
    return by_sector.select(F.lit(False).alias("all_sectors"), *columns).unionByName(totals.select(F.lit(True).alias("all_sectors"), *columns))


def symbol_sketches(staged: DataFrame, size: int = 4096) -> DataFrame:
    """One small summary per month: ``bars`` and ``sketch``, the ``size`` lowest hashes of its symbols.

    The lowest hashes of several months are those of their sketches, so summaries can be
    joined in any order, and how low they lie tells how many symbols there are.
    """
    month = F.trunc("trade_date", "month").alias("month")
    symbols = staged.groupBy(month, F.xxhash64("symbol").alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("month").orderBy("hash"))
    counts = symbols.groupBy("month").agg(F.sum("n").alias("bars"))
    lowest = symbols.select("month", "hash").withColumn("place", place).where(F.col("place") <= size)
    return counts.join(lowest.groupBy("month").agg(F.sort_array(F.collect_list("hash")).alias("sketch")), "month")


def symbols_by_span(sketches: DataFrame, size: int = 4096) -> DataFrame:
    """Estimated distinct symbols and exact bars of every span of calendar years, from stored sketches alone.

    With fewer than ``size`` symbols the count is exact; beyond, its standard error is about 1 / sqrt(size).
    """
    def lowest(df: DataFrame, *span: str) -> DataFrame:
        """The lowest hashes of each span."""
        hashes = df.select(*span, F.explode("sketch").alias("hash")).distinct()
        kept = hashes.withColumn("place", F.row_number().over(Window.partitionBy(*span).orderBy("hash"))).where(F.col("place") <= size)
        return kept.groupBy(*span).agg(F.sort_array(F.collect_list("hash")).alias("sketch"))

    dated = sketches.withColumn("year", F.year("month").cast("bigint"))
    years = lowest(dated, "year").join(dated.groupBy("year").agg(F.sum("bars").alias("bars")), "year")
    known = years.agg(F.sort_array(F.collect_list("year")).alias("years"))  # one row of calendar years
    spans = known.select("years", F.explode("years").alias("first_year")).select(
        "first_year", F.explode(F.filter("years", lambda y: y >= F.col("first_year"))).alias("last_year"), "years")
    inside = spans.select("first_year", "last_year", F.explode(F.filter("years", lambda y: (y >= F.col("first_year")) & (y <= F.col("last_year")))).alias("year")).join(years, "year")
    span = ["first_year", "last_year"]
    share = (F.element_at("sketch", -1).cast("double") + 2.0**63) / 2.0**64  # of all hashes up to the highest one kept
    estimate = F.when(F.size("sketch") < size, F.size("sketch").cast("double")).otherwise((size - 1) / share)
    return lowest(inside, *span).join(inside.groupBy(*span).agg(F.sum("bars").alias("bars")), span).select(
        *span, F.round(estimate).cast("bigint").alias("approx_symbols"), "bars")

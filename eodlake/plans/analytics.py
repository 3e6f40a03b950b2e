"""Jobs for the delivery audits, data checks and analytics on de-duplicated bars.

Each job takes ``(spark, root)`` with ``root`` the folder of the delivered
tables and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.operators import audits, correlation, dedup, factors, history, models, patterns, sectors, series, staging
from eodlake.plans.bar_table import BarTable
from eodlake.plans.warehouse import Warehouse
from eodlake.session import run_folder, shared_dir
from eodlake.sources.deliveries import Deliveries, ingest_raw_files, read_deliveries, read_members


def staged_with_source(d: Deliveries) -> DataFrame:
    """Staged bars with the member, line number and arrival time of each line."""
    return staging.stage_prices(ingest_raw_files(d.files, d.lines), keep_source=True)


def clean_bars(d: Deliveries, *columns: str) -> DataFrame:
    """One bar per symbol and day, the latest delivered version; with ``columns``, only those beside the key."""
    staged = staged_with_source(d)
    return dedup.latest_bars(staged, (), columns) if columns else dedup.latest_bars(staged)


def _monthly_clean(d: Deliveries) -> DataFrame:
    return series.monthly_bars_clean(clean_bars(d))


def _members(d: Deliveries) -> DataFrame:
    return sectors.membership(d.sector_map)


# ------------------------------------------------------------ delivery audits

def rejected_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the lines staging drops to a quarantine table and return it."""
    d = read_deliveries(spark, root)
    wh = Warehouse(spark, run_folder(spark, "quarantine"))
    return wh.publish(audits.rejected_lines(d.files, d.lines), "rejected_lines")


def parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Per numeric column: values present in the read files and those that are not numbers."""
    d = read_deliveries(spark, root)
    return audits.parse_failures(d.files, d.lines)


def header_layouts_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct CSV header: members and lines using it, missing and extra columns."""
    d = read_deliveries(spark, root)
    return audits.header_layouts(d.files, d.lines)


def line_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: members read and skipped, lines read, kept and rejected."""
    d = read_deliveries(spark, root)
    return audits.line_reconciliation(d.files, d.lines)


def late_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Read files that arrived more than 30 days after their last trade date."""
    d = read_deliveries(spark, root)
    staged = staging.stage_prices(ingest_raw_files(d.files, d.lines, with_arrival=False), keep_source=True)
    return audits.late_deliveries(staged, read_members(d.files))


# ------------------------------------------------------------ data checks

def duplicate_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days with more than one staged bar and how much the copies disagree."""
    return audits.duplicate_bars(staged_with_source(read_deliveries(spark, root)))


def price_sanity_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per staged bar and broken price, volume or delivery rule."""
    return audits.price_sanity_violations(staged_with_source(read_deliveries(spark, root)))


def prev_close_breaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose reported previous close matches no close of the prior trading day."""
    return audits.prev_close_breaks(staged_with_source(read_deliveries(spark, root)))


def unmatched_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Traded symbols with no sector-map row, with their bar counts and span."""
    d = read_deliveries(spark, root)
    return audits.unmatched_symbols(staged_with_source(d), d.sector_map)


def accepted_sector_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Sector-map rows whose sector is missing or not an agreed sector name."""
    return audits.accepted_sector_values(read_deliveries(spark, root).sector_map)


def data_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: latest trade date and delivery, and days behind the newest date."""
    return audits.data_freshness(staged_with_source(read_deliveries(spark, root)))


def trading_day_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Market days inside each symbol's span on which it has no bar."""
    return audits.trading_day_gaps(staged_with_source(read_deliveries(spark, root)))


def delivery_ratio_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose delivery share disagrees with deliverable volume / volume."""
    return audits.delivery_ratio_check(staged_with_source(read_deliveries(spark, root)))


# ------------------------------------------------------------ merged bar series

def latest_bars_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every delivery into a new keyed bar table and return it."""
    staged = staged_with_source(read_deliveries(spark, root))
    table = BarTable.create(spark, run_folder(spark, "latest_bars"))
    table.merge(staged)
    empty, stored = dedup.latest_bars(staged), table.read()
    return empty if stored is None else stored.select(*empty.columns)


def withdraw_delivery_job(spark: SparkSession, root: str, archive_name: str | None = None) -> DataFrame:
    """Take an archive (by default the one that arrived last) back out of the stored bars."""
    shared_dir(spark)
    d = read_deliveries(spark, root)
    members = read_members(d.files)
    newest = members.orderBy(F.desc("received_at"), F.desc("member_id")).first()
    archive = archive_name or (newest and newest["archive_name"])
    staged = staged_with_source(d)
    table = BarTable.create(spark, run_folder(spark, "withdrawal"))
    table.merge(staged)
    return table.withdraw(members.where(F.col("archive_name") == archive), staged.where(F.col("archive_name") != archive))


def bar_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of each bar and when it was current."""
    return history.bar_version_history(staged_with_source(read_deliveries(spark, root)))


def _symbol_changes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/symbol_changes.parquet")


def listing_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Listings, delistings and renames of every symbol."""
    spans = history.symbol_spans(staged_with_source(read_deliveries(spark, root)))
    stored = Warehouse(spark, run_folder(spark, "listings")).publish(spans, "symbol_spans")
    return history.listing_events(stored, _symbol_changes(spark, root))


def company_price_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Bars of renamed tickers joined into one series per company."""
    shared_dir(spark)
    d = read_deliveries(spark, root)
    return history.company_price_history(clean_bars(d), _symbol_changes(spark, root), d.sector_map)


def momentum_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly momentum strategy on split-adjusted prices against the market."""
    shared_dir(spark)
    return history.momentum_backtest(series.split_adjusted_prices(clean_bars(read_deliveries(spark, root))))


def restatement_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days whose first and latest delivered close or volume differ."""
    return dedup.restatement_changes(staged_with_source(read_deliveries(spark, root)))


def monthly_bars_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly open, close, return, bar count and turnover from the merged bars."""
    return _monthly_clean(read_deliveries(spark, root))


def yearly_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-year OHLC, return and daily volatility per symbol."""
    return series.yearly_performance(clean_bars(read_deliveries(spark, root)))


def weekly_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Monday-to-Friday weekly OHLC, volume and turnover per symbol."""
    return series.weekly_bars(clean_bars(read_deliveries(spark, root)))


def drawdown_by_symbol_job(spark: SparkSession, root: str) -> DataFrame:
    """Maximum drawdown of each symbol's close, with peak and trough dates."""
    return series.drawdown_by_symbol(clean_bars(read_deliveries(spark, root), "close_price"))


def rolling_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    """Standard deviation of daily returns over each bar's last twenty bars."""
    return series.rolling_volatility(clean_bars(read_deliveries(spark, root)))


def rolling_sharpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Annualised Sharpe ratio over each bar's last 63 bars."""
    return series.rolling_sharpe(clean_bars(read_deliveries(spark, root)))


def cumulative_return_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Growth of one unit compounded from daily returns, for every bar."""
    return series.cumulative_return_index(clean_bars(read_deliveries(spark, root)))


def split_adjusted_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Closes back-adjusted with previous-close link ratios."""
    return series.split_adjusted_prices(clean_bars(read_deliveries(spark, root)))


def volume_spikes_job(spark: SparkSession, root: str) -> DataFrame:
    """Days with volume above three times the mean of the preceding twenty bars."""
    return series.volume_spikes(clean_bars(read_deliveries(spark, root)))


def new_highs_lows_job(spark: SparkSession, root: str) -> DataFrame:
    """Per day: symbols eligible, at a new 252-bar high and at a new low."""
    return series.new_highs_lows(clean_bars(read_deliveries(spark, root), "close_price"))


def weekday_effect_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean, spread and up-share of daily returns by ISO weekday."""
    return series.weekday_effect(clean_bars(read_deliveries(spark, root)))


# ------------------------------------------------------------ cross-sectional

def approx_distinct_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct symbols per month, with exact bar counts."""
    return sectors.approx_distinct_symbols(staged_with_source(read_deliveries(spark, root)))


def approx_value_at_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """One-day 95% and 99% historical value at risk per symbol from quantile sketches."""
    return sectors.approx_value_at_risk(clean_bars(read_deliveries(spark, root)))


def approx_return_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily-return percentiles per sector."""
    d = read_deliveries(spark, root)
    return sectors.approx_return_quantiles(clean_bars(d), _members(d))


def return_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of member daily returns per sector in half-percent buckets."""
    d = read_deliveries(spark, root)
    return sectors.return_histogram(clean_bars(d), _members(d))


def sector_daily_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weighted daily sector return and compounded index level."""
    d = read_deliveries(spark, root)
    return sectors.sector_daily_index(clean_bars(d), _members(d))


def stock_beta_job(spark: SparkSession, root: str) -> DataFrame:
    """Beta and correlation of each member stock against its sector's daily return."""
    d = read_deliveries(spark, root)
    return sectors.stock_beta(clean_bars(d), _members(d))


def return_correlation_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of daily returns for every two members of a sector."""
    d = read_deliveries(spark, root)
    return correlation.return_correlation_pairs(sectors.member_returns(clean_bars(d, "daily_return_pct"), _members(d)))


def correlation_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of stocks whose returns correlate at 0.8 or more."""
    d = read_deliveries(spark, root)
    pairs = correlation.return_correlation_pairs(sectors.member_returns(clean_bars(d, "daily_return_pct"), _members(d)), at_least=correlation.STRONG)
    return correlation.correlation_clusters(pairs)


def sector_rotation_job(spark: SparkSession, root: str) -> DataFrame:
    """Sector rank per month by mean member return, and the move since last month."""
    d = read_deliveries(spark, root)
    return sectors.sector_rotation(_monthly_clean(d), _members(d))


def sector_cumulative_return_job(spark: SparkSession, root: str) -> DataFrame:
    """Compounded growth of each sector's monthly rebalanced portfolio."""
    d = read_deliveries(spark, root)
    return sectors.sector_cumulative_return(_monthly_clean(d), _members(d))


def monthly_top_movers_job(spark: SparkSession, root: str) -> DataFrame:
    """Each month's five best and five worst stocks by monthly return."""
    return sectors.monthly_top_movers(_monthly_clean(read_deliveries(spark, root)))


def best_worst_stock_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst member stock of every sector and month."""
    d = read_deliveries(spark, root)
    return sectors.best_worst_stock_names(_monthly_clean(d), _members(d))


def sector_dispersion_job(spark: SparkSession, root: str) -> DataFrame:
    """Cross-sectional spread of member monthly returns per sector and month."""
    d = read_deliveries(spark, root)
    return sectors.sector_dispersion(_monthly_clean(d), _members(d))


def month_of_year_seasonality_job(spark: SparkSession, root: str) -> DataFrame:
    """Average member return per sector and calendar month over all years."""
    d = read_deliveries(spark, root)
    return sectors.month_of_year_seasonality(_monthly_clean(d), _members(d))


def sector_turnover_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's share of the month's traded value."""
    d = read_deliveries(spark, root)
    return sectors.sector_turnover_share(_monthly_clean(d), _members(d))


def monthly_return_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar grid of monthly returns: one row per symbol and year."""
    return sectors.monthly_return_pivot(_monthly_clean(read_deliveries(spark, root)))


def liquid_universe_job(spark: SparkSession, root: str) -> DataFrame:
    """Each month's fifty most traded stocks by value, with their share."""
    return sectors.liquid_universe(_monthly_clean(read_deliveries(spark, root)))


# ------------------------------------------------------------ learned analytics

def stock_clustering_job(spark: SparkSession, root: str) -> DataFrame:
    """k-means peer groups of symbols by return, risk, beta and liquidity."""
    shared_dir(spark)
    return models.stock_clustering(clean_bars(read_deliveries(spark, root)))


def sector_inference_job(spark: SparkSession, root: str) -> DataFrame:
    """Suggested sectors for traded symbols missing from the sector map."""
    d = read_deliveries(spark, root)
    shared_dir(spark)
    bars = clean_bars(d).select("symbol", "trade_date", "daily_return_pct").checkpoint()
    members = _members(d).select("symbol", audits.agreed_sector("sector").alias("sector")).distinct()
    return models.sector_inference(bars, members)


def volatility_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Next-month volatility forecast per symbol from a model of lagged volatility."""
    shared_dir(spark)
    return models.volatility_forecast(clean_bars(read_deliveries(spark, root)))


# ------------------------------------------------------------ added analytics

def sector_drawdown_job(spark: SparkSession, root: str) -> DataFrame:
    """Maximum drawdown of every sector's equal-weighted index, with peak and trough dates."""
    d = read_deliveries(spark, root)
    return sectors.sector_drawdown(clean_bars(d), _members(d))


def rolling_beta_job(spark: SparkSession, root: str) -> DataFrame:
    """63-day rolling beta of each member stock to its sector index."""
    d = read_deliveries(spark, root)
    return sectors.rolling_beta(clean_bars(d, "daily_return_pct"), _members(d))


def symbol_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and year: market days in its span, days traded and coverage share."""
    return audits.symbol_coverage(staged_with_source(read_deliveries(spark, root)))


def rolling_market_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    """63-day rolling correlation of each stock's daily return to the equal-weighted market."""
    return sectors.rolling_market_correlation(clean_bars(read_deliveries(spark, root), "daily_return_pct"))


def turnover_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    """Per month: Herfindahl index of turnover shares, effective symbols and top-5 share."""
    return sectors.turnover_concentration(_monthly_clean(read_deliveries(spark, root)))


# ------------------------------------------------------------ tickers, structure and patterns

def price_before_notice_job(spark: SparkSession, root: str) -> DataFrame:
    """The last known bar of the old ticker before each notice of a ticker change."""
    return history.price_before_notice(clean_bars(read_deliveries(spark, root)), _symbol_changes(spark, root))


def survivorship_bias_job(spark: SparkSession, root: str) -> DataFrame:
    """How far yearly market returns are overstated when only surviving companies count."""
    shared_dir(spark)
    return history.survivorship_bias(clean_bars(read_deliveries(spark, root)), _symbol_changes(spark, root))


def turnover_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """Traded value and symbols by sector, year and month, with all subtotals."""
    d = read_deliveries(spark, root)
    return sectors.turnover_cube(clean_bars(d), _members(d))


def symbol_sketches_job(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of each month's symbols, then count those of every span of years from the summaries."""
    d = read_deliveries(spark, root)
    staged = staging.stage_prices(ingest_raw_files(d.files, d.lines, with_arrival=False))
    stored = Warehouse(spark, run_folder(spark, "sketches")).publish(sectors.symbol_sketches(staged), "monthly_symbol_sketches")
    return sectors.symbols_by_span(stored)


def correlation_tree_job(spark: SparkSession, root: str) -> DataFrame:
    """The strongest return correlations that still connect each sector's stocks."""
    return correlation.correlation_tree(return_correlation_pairs_job(spark, root))


def return_factors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five main common movements of all stocks, and how each stock follows them."""
    return factors.return_factors(clean_bars(read_deliveries(spark, root), "daily_return_pct"))


def volatility_breaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Spells of steady volatility of every symbol."""
    return patterns.volatility_breaks(clean_bars(read_deliveries(spark, root)))


def repeated_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    """The most similar earlier stretch for every twenty prices of a symbol."""
    return patterns.repeated_patterns(series.split_adjusted_prices(clean_bars(read_deliveries(spark, root))))

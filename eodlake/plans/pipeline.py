"""The batch pipeline: ingest, staging, marts, checks and publishing.

Job functions here take ``(spark, root)``, where ``root`` is the folder that
holds the delivered ``bar_files``, ``bar_lines`` and ``sector_map`` tables,
and return a DataFrame. Jobs that store tables write them to a new run
folder under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eodlake.functions.columns import safe_divide
from eodlake.operators import history, marts, quality, staging
from eodlake.plans import reports
from eodlake.plans.warehouse import MARTS, Warehouse
from eodlake.schemas import DAILY_TRADING_COLUMNS
from eodlake.session import run_folder
from eodlake.sources.deliveries import (
    Deliveries,
    ingest_raw_files,
    read_deliveries,
    register_parquet_view,
    sink_parquet,
)


@dataclass(frozen=True)
class Layers:
    """The lazily built layers of one load."""

    raw: DataFrame
    staged: DataFrame
    dimension: DataFrame
    daily: DataFrame


def layers(d: Deliveries) -> Layers:
    """Raw rows, staged bars, the dimension and enriched daily bars, built lazily."""
    raw = ingest_raw_files(d.files, d.lines, with_arrival=False)
    staged = staging.stage_prices(raw)
    dim = staging.stage_sector_map(d.sector_map)
    return Layers(raw, staged, dim, staging.daily_trading(staged, dim))


def publish_marts(spark: SparkSession, d: Deliveries, wh: Warehouse) -> dict[str, DataFrame]:
    """Ingest to raw Parquet, expose staging as views and replace the three marts.

    The raw rows are written once and every later layer reads them back, so
    the marts share one scan of the delivered lines. ``mart_sector_analysis``
    is computed from the stored monthly table, not from the bars again.
    Every write replaces its folder whole, so rerunning after a stop at any
    point leaves the same tables.
    """
    raw_path = wh.path("raw_stock_prices")
    sink_parquet(ingest_raw_files(d.files, d.lines, with_arrival=False), raw_path)
    register_parquet_view(spark, raw_path, "raw", "stock_prices")
    raw = spark.table("raw.stock_prices")

    dim = wh.publish(staging.stage_sector_map(d.sector_map), "stock_metadata")
    staged = staging.stage_prices(raw)
    daily = staging.daily_trading(staged, dim)
    dim.createOrReplaceTempView("stg_stock_metadata")
    staged.createOrReplaceTempView("stg_stock_prices")
    daily.createOrReplaceTempView("int_daily_trading")

    monthly = wh.publish(marts.monthly_performance(daily), "mart_monthly_performance")
    stocks = wh.publish(marts.stock_volatility(daily), "mart_stock_volatility")
    sectors = wh.publish(marts.sector_analysis(monthly), "mart_sector_analysis")
    return {"mart_monthly_performance": monthly, "mart_sector_analysis": sectors,
            "mart_stock_volatility": stocks, "staged": staged, "dimension": dim}


def run_full_refresh(spark: SparkSession, d: Deliveries, wh: Warehouse,
                     enforce: bool = True) -> DataFrame:
    """Rebuild everything from scratch, test, and report the stored row counts.

    The row counts are stored as table ``refresh_report`` before the quality
    checks run. With ``enforce`` a failing check raises
    :class:`~eodlake.operators.quality.DataQualityError`; marts and both reports
    stay readable.
    """
    built = publish_marts(spark, d, wh)
    counts = [(name, built[name].count()) for name in MARTS]
    refreshed = wh.publish(spark.createDataFrame(counts, "table_name string, row_count bigint"), "refresh_report")
    check_quality(wh, built["staged"], built["dimension"], enforce)
    return refreshed


def check_quality(wh: Warehouse, staged: DataFrame, dimension: DataFrame, enforce: bool = True) -> DataFrame:
    """Store the six check results as table ``quality_report``, then fail on failures if ``enforce``."""
    report = wh.publish(quality.quality_report(staged, dimension), "quality_report")
    if enforce:
        quality.enforce_quality(report)
    return report


# ---------------------------------------------------------------- jobs

def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, name))


def stage_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean and typed daily bars of every read line."""
    return layers(read_deliveries(spark, root)).staged


def stage_sector_map_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the delivered sector map as the dimension table and read it back."""
    d = read_deliveries(spark, root)
    return _warehouse(spark, "sector_map").publish(staging.stage_sector_map(d.sector_map), "stock_metadata")


def daily_trading_job(spark: SparkSession, root: str) -> DataFrame:
    """Every valid bar with company, sector, year and month."""
    return layers(read_deliveries(spark, root)).daily


def monthly_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the monthly performance mart."""
    wh = _warehouse(spark, "monthly")
    return wh.publish(marts.monthly_performance(layers(read_deliveries(spark, root)).daily),
                      "mart_monthly_performance")


def stock_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the lifetime risk-and-return mart."""
    wh = _warehouse(spark, "volatility")
    return wh.publish(marts.stock_volatility(layers(read_deliveries(spark, root)).daily),
                      "mart_stock_volatility")


def sector_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly mart, then build and store the sector mart from it."""
    wh = _warehouse(spark, "sectors")
    monthly = wh.publish(marts.monthly_performance(layers(read_deliveries(spark, root)).daily),
                         "mart_monthly_performance")
    return wh.publish(marts.sector_analysis(monthly), "mart_sector_analysis")


def quality_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """The six check results, stored as ``quality_report``; the run fails when a check does."""
    lay = layers(read_deliveries(spark, root))
    return check_quality(_warehouse(spark, "quality"), lay.staged, lay.dimension)


def mart_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the stored marts against the staged bars."""
    d = read_deliveries(spark, root)
    wh = _warehouse(spark, "reconciliation")
    publish_marts(spark, d, wh)
    return history.mart_reconciliation(layers(d).staged, wh.table("mart_monthly_performance"), wh.table("mart_sector_analysis"))


def full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish everything, failing the run when a quality check fails."""
    return run_full_refresh(spark, read_deliveries(spark, root), _warehouse(spark, "full_refresh"))


def _published_sector_months(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly and sector marts of ``root`` and read the sector mart back by name."""
    wh = _warehouse(spark, "reports")
    monthly = wh.publish(marts.monthly_performance(layers(read_deliveries(spark, root)).daily),
                         "mart_monthly_performance")
    wh.publish(marts.sector_analysis(monthly), "mart_sector_analysis")
    return wh.table("mart_sector_analysis")


def _published_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Publish the lifetime risk mart of ``root`` and read it back by name."""
    wh = _warehouse(spark, "reports")
    wh.publish(marts.stock_volatility(layers(read_deliveries(spark, root)).daily), "mart_stock_volatility")
    return wh.table("mart_stock_volatility")


def sector_monthly_returns_job(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's average monthly return, two places, in month then sector order."""
    return reports.sector_monthly_returns(_published_sector_months(spark, root))


def volatility_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with a daily volatility, most volatile first, with return, win rate and days."""
    return reports.volatility_overview(_published_stocks(spark, root))


def top_performers_job(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen symbols with the highest lifetime total return."""
    return reports.top_performers(_published_stocks(spark, root))


def sector_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """One line per sector over all months, best average return first."""
    return reports.sector_summary(_published_sector_months(spark, root))


DASHBOARD_REPORTS = {
    "sector_monthly_returns": ("mart_sector_analysis", reports.sector_monthly_returns),
    "volatility_overview": ("mart_stock_volatility", reports.volatility_overview),
    "top_performers": ("mart_stock_volatility", reports.top_performers),
    "sector_summary": ("mart_sector_analysis", reports.sector_summary),
}


def stored_report(wh: Warehouse, name: str) -> DataFrame:
    """A dashboard report over the marts that an earlier refresh stored in ``wh``; reads no bars."""
    source, report = DASHBOARD_REPORTS[name]
    return report(wh.stored(source))


def write_dashboard_extracts(spark: SparkSession, wh: Warehouse, out_root: str) -> DataFrame:
    """Read the published tables by name and write the dashboard's eight extracts.

    Each extract goes to its own folder and replaces earlier files; the row
    counts are read back from what was written.
    """
    extracts = {name: wh.table(name) for name in MARTS}
    extracts["stock_metadata"] = wh.table("stock_metadata")
    for name, (source, report) in DASHBOARD_REPORTS.items():
        extracts[name] = report(wh.table(source))
    counts = []
    for name, df in extracts.items():
        path = f"{out_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "extract_name string, row_count bigint")


def dashboard_extracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts, then write the dashboard extracts from the stored tables."""
    wh = _warehouse(spark, "dashboard")
    publish_marts(spark, read_deliveries(spark, root), wh)
    return write_dashboard_extracts(spark, wh, f"{wh.root}/extracts")


def turnover_per_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Average traded price per share of every valid bar, with a guarded division."""
    staged = layers(read_deliveries(spark, root)).staged
    return staged.select("trade_date", "symbol", "turnover", "volume",
                         safe_divide("turnover", "volume").alias("avg_trade_price"))



def publish_bars_by_year(daily: DataFrame, path: str) -> None:
    """Store enriched daily bars partitioned by ``trade_year``, replacing only loaded years.

    Dynamic partition overwrite rewrites exactly the year folders present in
    ``daily``; years absent from this load keep their files. Readers that
    filter on ``trade_year`` touch only that year's folder (partition
    pruning). Rows are gathered by year before the write, large years in several
    tasks, so a year gets few files of a good size.
    """
    (daily.hint("rebalance", "trade_year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_year").parquet(path))


def read_bars_by_year(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned bar table, in the column order of the daily-trading layer."""
    bars = spark.read.parquet(path)
    # Partition discovery types the folder values as int; the table's year is bigint.
    return bars.withColumn("trade_year", bars["trade_year"].cast("bigint")).select(*DAILY_TRADING_COLUMNS)


def publish_bars_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivered file into the year-partitioned bar table and read it back."""
    path = f"{run_folder(spark, 'bars_by_year')}/daily_bars"
    publish_bars_by_year(layers(read_deliveries(spark, root)).daily, path)
    return read_bars_by_year(spark, path)

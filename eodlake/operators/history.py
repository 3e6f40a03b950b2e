"""Histories across deliveries and tickers: bar versions, listings, renames, company series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.columns import rnd, trim_spaces
from eodlake.operators.dedup import KEY, VALUE_COLUMNS

#: The delivered values of a bar, without those derived from them.
DELIVERED = [c for c in VALUE_COLUMNS if c not in ("daily_return_pct", "price_range")]


def bar_version_history(staged_src: DataFrame) -> DataFrame:
    """Every delivered version of each bar with the time during which it was current.

    Of several lines that arrive together the last one stands. A new version
    starts when any delivered value changes; going back to earlier values is a
    change too.
    """
    values = F.struct(*DELIVERED)
    standing = staged_src.groupBy(*KEY, "received_at").agg(F.max_by(values, F.struct("member_id", "line_no")).alias("v"))
    arrived = Window.partitionBy(*KEY).orderBy("received_at")
    changed = standing.withColumn("first", F.row_number().over(arrived) == 1).withColumn("before", F.lag("v").over(arrived)).where(
        F.col("first") | ~F.col("v").eqNullSafe(F.col("before")))
    return changed.select(
        *KEY, F.row_number().over(arrived).cast("bigint").alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(arrived).alias("valid_to"), "v.*")


def usable_changes(symbol_changes: DataFrame) -> DataFrame:
    """Ticker changes with two different tickers and a day; tickers are trimmed as staging trims them."""
    trimmed = symbol_changes.withColumns({"old_symbol": trim_spaces(F.col("old_symbol")), "new_symbol": trim_spaces(F.col("new_symbol"))})
    return trimmed.where("old_symbol <> '' AND new_symbol <> '' AND old_symbol <> new_symbol AND effective_date IS NOT NULL")


def symbol_spans(staged_src: DataFrame) -> DataFrame:
    """First and last trading day of each symbol, and the member that first carried each day."""
    member = F.struct("trade_date", "member_id", "received_at")
    spans = staged_src.groupBy("symbol").agg(
        F.min_by(member, F.struct("trade_date", "received_at", "member_id")).alias("f"),
        F.min_by(member, F.struct(-F.unix_date("trade_date"), F.col("received_at"), F.col("member_id"))).alias("l"))
    return spans.select("symbol", *[F.col(f"{s}.{c}").alias(f"{name}_{c}") for s, name in (("f", "first"), ("l", "last")) for c in ("trade_date", "member_id", "received_at")])


def listing_events(spans: DataFrame, symbol_changes: DataFrame, silent_days: int = 30) -> DataFrame:
    """Listing, delisting and renames of every symbol.

    ``spans`` comes from :func:`symbol_spans`. A symbol counts as delisted when it
    has not traded for more than ``silent_days`` before the newest trading day and
    no later rename explains it.
    """
    changes = usable_changes(symbol_changes)
    latest = F.struct("effective_date", "change_id")
    to = changes.groupBy(F.col("old_symbol").alias("symbol")).agg(F.max_by(F.struct("new_symbol", "effective_date"), latest).alias("to"))
    came = changes.groupBy(F.col("new_symbol").alias("symbol")).agg(F.max_by("old_symbol", latest).alias("renamed_from"))
    newest = spans.agg(F.max("last_trade_date")).first()[0]
    silent = F.col("last_trade_date") < F.date_sub(F.lit(newest).cast("date"), silent_days)
    unexplained = F.col("renamed_on").isNull() | (F.col("renamed_on") <= F.col("last_trade_date"))
    return spans.join(to, "symbol", "left").join(came, "symbol", "left").withColumns(
        {"renamed_to": F.col("to.new_symbol"), "renamed_on": F.col("to.effective_date")}).select(
        *spans.columns, "renamed_to", "renamed_on", "renamed_from", (silent & unexplained).alias("delisted"))


def final_tickers(symbol_changes: DataFrame) -> DataFrame:
    """Where each ticker leads from each period on: ``old``, ``since``, ``until`` and ``final``.

    A row holds for days from ``since`` (NULL: always) up to the day before
    ``until``. Changes that follow one another are joined up in doubling steps,
    so chains of any length end; they cannot circle, as their days only rise.
    """
    once = usable_changes(symbol_changes).groupBy(F.col("old_symbol").alias("old"), F.col("effective_date").alias("until")).agg(
        F.max_by("new_symbol", "change_id").alias("final"))
    hops = once.withColumn("since", F.lag("until").over(Window.partitionBy("old").orderBy("until"))).withColumn("reached", F.col("until")).checkpoint()
    while True:
        onward = hops.select(F.col("old").alias("o"), F.col("since").alias("s"), F.col("until").alias("u"), F.col("final").alias("f"), F.col("reached").alias("r"))
        joined = hops.join(onward, (F.col("final") == F.col("o")) & in_period(F.col("reached"), F.col("s"), F.col("u")), "left")
        hops = joined.select("old", "since", "until", F.coalesce("f", "final").alias("final"), F.coalesce("r", "reached").alias("reached"), F.col("o").isNotNull().alias("moved")).checkpoint()
        if not hops.where("moved").limit(1).count():
            return hops.select("old", "since", "until", "final")
        hops = hops.drop("moved")


def in_period(day: Column, since: Column, until: Column) -> Column:
    return (since.isNull() | (day >= since)) & (day < until)


def with_company(bars: DataFrame, symbol_changes: DataFrame) -> DataFrame:
    """``bars`` with ``company_symbol``, the ticker that their company ended up with."""
    named = bars.join(final_tickers(symbol_changes), (F.col("symbol") == F.col("old")) & in_period(F.col("trade_date"), F.col("since"), F.col("until")), "left")
    return named.select(*bars.columns, F.coalesce("final", "symbol").alias("company_symbol"))


def company_price_history(bars: DataFrame, symbol_changes: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Bars under the ticker their company ended up with, and that ticker's sector."""
    sectors = sector_map.where("sector IS NOT NULL").groupBy(F.col("symbol").alias("company_symbol")).agg(F.min("sector").alias("sector"))
    return with_company(bars, symbol_changes).join(sectors, "company_symbol", "left").select(
        *KEY, "company_symbol", "sector", "close_price", "volume", "turnover")


def momentum_backtest(adjusted: DataFrame, lookback: int = 12, share: float = 0.1) -> DataFrame:
    """Monthly returns of the past winners against all candidates.

    ``adjusted`` has ``symbol``, ``trade_date`` and ``adjusted_close``. Each month holds the
    ``share`` of candidates with the highest price change over the ``lookback`` months before it.
    """
    month = F.year("trade_date") * 12 + F.month("trade_date") - 1
    prices = adjusted.where("adjusted_close IS NOT NULL").groupBy("symbol", month.alias("m")).agg(F.max_by("adjusted_close", "trade_date").alias("p")).checkpoint()
    last = prices.agg(F.max("m")).first()[0]
    past = prices.where("p > 0").select("symbol", (F.col("m") + lookback).alias("m"), F.col("p").alias("past"))
    after = prices.select("symbol", (F.col("m") - 1).alias("m"), F.col("p").alias("after"))
    rows = prices.where("p > 0").join(past, ["symbol", "m"]).join(after, ["symbol", "m"], "left").where(F.col("m") < F.lit(last)).select(
        (F.col("m") + 1).alias("t"), "symbol", (F.col("p") / F.col("past")).alias("signal"), F.coalesce(F.col("after") / F.col("p") - 1, F.lit(0.0)).alias("r"))
    by_month = Window.partitionBy("t")
    best = F.row_number().over(by_month.orderBy(F.desc("signal"), "symbol")) <= F.ceil(F.count(F.lit(1)).over(by_month) * share - 1e-9)
    months = rows.withColumn("in", best).groupBy("t").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if("in").alias("held"),
        (F.avg(F.when(F.col("in"), F.col("r"))) * 100).alias("portfolio_return_pct"), (F.avg("r") * 100).alias("market_return_pct"))
    so_far = Window.orderBy("t")  # one row per month
    growth = [F.product(1 + F.col(f"{x}_return_pct") / 100).over(so_far).alias(f"{x}_growth") for x in ("portfolio", "market")]
    return months.select(
        F.floor(F.col("t") / 12).cast("bigint").alias("trade_year"), (F.col("t") % 12 + 1).cast("bigint").alias("trade_month"),
        "candidates", "held", "portfolio_return_pct", "market_return_pct", *growth)


def mart_reconciliation(staged: DataFrame, monthly: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per month: bars and volume in staging and in the marts, and what repeated or missing map rows change."""
    names = ["staged_bars", "monthly_bars", "staged_volume", "monthly_volume", "sector_volume"]

    def part(df: DataFrame, **sums: Column) -> DataFrame:
        return df.select("trade_year", "trade_month", *[sums.get(n, F.lit(0)).cast("bigint").alias(n) for n in names])

    rows = part(
        staged.select(F.year("trade_date").cast("bigint").alias("trade_year"), F.month("trade_date").cast("bigint").alias("trade_month"), "volume"),
        staged_bars=F.lit(1), staged_volume=F.col("volume"),
    ).unionByName(part(monthly, monthly_bars=F.col("trading_days"), monthly_volume=F.col("total_volume"))).unionByName(
        part(sectors, sector_volume=F.col("sector_total_volume")))
    sums = rows.groupBy("trade_year", "trade_month").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    return sums.withColumns({
        "repeated_volume": F.col("monthly_volume") - F.col("staged_volume"), "unmapped_volume": F.col("monthly_volume") - F.col("sector_volume")})


def price_before_notice(bars: DataFrame, symbol_changes: DataFrame) -> DataFrame:
    """The last bar of the old ticker before each notice of a ticker change takes effect.

    Bars and notices of a ticker are put in one order by day; each notice takes the last
    bar that came before it. Notices without a ticker or a day, or without an earlier bar, get NULLs.
    """
    notices = symbol_changes.select("change_id", trim_spaces(F.col("old_symbol")).alias("symbol"), "effective_date")
    complete = F.col("symbol").isNotNull() & F.col("effective_date").isNotNull()
    asked = notices.where(complete)
    bar = F.struct("trade_date", "close_price", "volume")
    known = bars.join(asked.select("symbol").distinct(), "symbol", "left_semi").select("symbol", F.col("trade_date").alias("day"), F.lit(1).alias("kind"), bar.alias("bar"))
    both = known.unionByName(asked.withColumns({"day": F.col("effective_date"), "kind": F.lit(0)}), allowMissingColumns=True)
    before = Window.partitionBy("symbol").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = both.withColumn("last", F.last("bar", ignorenulls=True).over(before)).where("kind = 0").select("change_id", "symbol", "effective_date", "last")
    return valued.unionByName(notices.where(~complete), allowMissingColumns=True).select(
        "change_id", "symbol", "effective_date", F.col("last.trade_date").alias("last_trade_date"), F.col("last.close_price").alias("close_price"),
        F.col("last.volume").alias("volume"), F.date_diff("effective_date", F.col("last.trade_date")).cast("bigint").alias("days_before"))


def survivorship_bias(bars: DataFrame, symbol_changes: DataFrame, silent_days: int = 30) -> DataFrame:
    """Yearly market returns of all companies and of those that still trade.

    A company survives when it traded within ``silent_days`` before the newest day, under any
    ticker. Returns are compounded from unweighted daily means.
    """
    named = with_company(bars, symbol_changes).select("company_symbol", "trade_date", "daily_return_pct").checkpoint()
    newest = named.agg(F.max("trade_date")).first()[0]
    alive = named.groupBy(F.col("company_symbol").alias("company")).agg(
        (F.max("trade_date") >= F.date_sub(F.lit(newest).cast("date"), silent_days)).alias("survives"))
    rows = named.where("daily_return_pct IS NOT NULL").join(alive, F.col("company_symbol") == F.col("company"))
    year, survives = F.year("trade_date").cast("bigint").alias("trade_year"), F.col("survives")
    days = rows.groupBy("trade_date").agg(F.avg("daily_return_pct").alias("all"), F.avg(F.when(survives, F.col("daily_return_pct"))).alias("surviving"))
    grown = days.groupBy(year).agg(*[((F.product(1 + F.col(c) / 100) - 1) * 100).alias(c) for c in ("all", "surviving")])
    companies = rows.select(year, "company", "survives").distinct().groupBy("trade_year").agg(
        F.count(F.lit(1)).alias("companies"), F.count_if("survives").alias("survivors"))
    return grown.join(companies, "trade_year").select(
        "trade_year", "companies", "survivors", rnd(F.col("all"), 4).alias("all_return_pct"),
        rnd(F.col("surviving"), 4).alias("survivor_return_pct"), rnd(F.col("surviving") - F.col("all"), 4).alias("bias_pct"))

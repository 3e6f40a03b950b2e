"""Staging: typed, cleaned daily bars and the sector dimension.

Everything here is row-local (project, filter, one dimension join), so it
adds no shuffle beyond the dimension join and fuses into the scan's
whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.functions.columns import pct_change, to_whole, trim_spaces, try_trade_date
from eodlake.schemas import (
    DAILY_TRADING_COLUMNS,
    SECTOR_MAP_COLUMNS,
    STAGED_COLUMNS,
    STAGED_NAMES,
    WHOLE_NUMBER_COLUMNS,
)

SOURCE_KEEP = ["member_id", "archive_name", "file_name", "line_no", "received_at"]


def _typed(raw: DataFrame) -> DataFrame:
    """Raw rows with typed, renamed columns; provenance kept when present."""
    typed = []
    for header, name in STAGED_NAMES.items():
        c = F.col(f"`{header}`")
        typed.append((to_whole(c) if header in WHOLE_NUMBER_COLUMNS else c.cast("double")).alias(name))
    keep = [c for c in SOURCE_KEEP if c in raw.columns]
    return raw.select(
        *keep,
        try_trade_date(F.col("Date")).alias("trade_date"),
        trim_spaces(F.col("Symbol")).alias("symbol"),
        *typed,
    )


def is_kept_line(trade_date, symbol) -> F.Column:
    """Staging keeps a line when its date parses and its trimmed symbol is not empty."""
    return trade_date.isNotNull() & symbol.isNotNull() & (symbol != "")


def stage_prices(raw: DataFrame, keep_source: bool = False) -> DataFrame:
    """Clean, typed bars with daily return and price range.

    Lines whose date does not parse or whose symbol is missing are dropped;
    repeated lines are kept. ``daily_return_pct`` uses the exchange's own
    previous close, not the prior row. With ``keep_source`` the member, file,
    line number and arrival time of each line are kept in front.
    """
    t = _typed(raw)
    staged = t.where(is_kept_line(F.col("trade_date"), F.col("symbol"))).withColumns({
        "daily_return_pct": pct_change("close_price", "prev_close_price", 4),
        "price_range": F.col("high_price") - F.col("low_price"),
    })
    keep = [c for c in SOURCE_KEEP if keep_source and c in raw.columns]
    return staged.select(*keep, *STAGED_COLUMNS)


def stage_sector_map(sector_map: DataFrame) -> DataFrame:
    """The sector dimension as delivered: no trimming, case change or de-duplication."""
    return sector_map.select(*SECTOR_MAP_COLUMNS)


def daily_trading(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach company and sector to every bar and add calendar year and month.

    Left equi-join on the exact symbol text: unmatched bars keep NULL company
    and sector, a symbol listed k times yields k rows. Spark broadcasts the
    dimension when its size is under the broadcast threshold and otherwise
    shuffles both sides; AQE re-plans from the measured size at run time.
    """
    dim = dimension.select(*SECTOR_MAP_COLUMNS).where(F.col("symbol").isNotNull())
    joined = staged.join(dim, "symbol", "left")
    return joined.withColumns({
        "trade_year": F.year("trade_date").cast("bigint"),
        "trade_month": F.month("trade_date").cast("bigint"),
    }).select(*DAILY_TRADING_COLUMNS)

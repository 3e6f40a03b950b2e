"""Column layouts of the raw feed and of the published tables."""

from __future__ import annotations

# Header names of the daily-bar CSV files, in their declared order. The
# delivered-share column is spelt "%Deliverble" by the exchange.
DECLARED_COLUMNS = [
    "Date", "Symbol", "Prev Close", "Open", "High", "Low", "Last", "Close",
    "VWAP", "Volume", "Turnover", "Trades", "Deliverable Volume", "%Deliverble",
]

# The twelve numeric columns, from "Prev Close" to "%Deliverble".
NUMERIC_COLUMNS = DECLARED_COLUMNS[2:]

# Columns that are whole numbers once typed.
WHOLE_NUMBER_COLUMNS = ["Volume", "Trades", "Deliverable Volume"]

# Staged name of each raw column.
STAGED_NAMES = {
    "Prev Close": "prev_close_price",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Last": "last_price",
    "Close": "close_price",
    "VWAP": "vwap",
    "Volume": "volume",
    "Turnover": "turnover",
    "Trades": "trades",
    "Deliverable Volume": "deliverable_volume",
    "%Deliverble": "delivery_pct",
}

# Provenance of every raw line: which delivered file it came from and when.
SOURCE_COLUMNS = ["member_id", "archive_name", "file_name", "line_no", "received_at"]


def line_column(header_name: str) -> str:
    """Column of the line table that holds the field under a CSV header name.

    Lower case, '%' written 'pct_', blanks as '_', prefixed 'raw_'.
    """
    return "raw_" + header_name.lower().replace("%", "pct_").replace(" ", "_")


STAGED_COLUMNS = [
    "trade_date", "symbol", "prev_close_price", "open_price", "high_price",
    "low_price", "last_price", "close_price", "vwap", "volume", "turnover",
    "trades", "deliverable_volume", "delivery_pct", "daily_return_pct", "price_range",
]

DAILY_TRADING_COLUMNS = [
    "trade_date", "symbol", "company_name", "sector", "open_price", "high_price",
    "low_price", "close_price", "prev_close_price", "vwap", "volume", "turnover",
    "trades", "deliverable_volume", "delivery_pct", "daily_return_pct",
    "price_range", "trade_year", "trade_month",
]

SECTOR_MAP_COLUMNS = ["symbol", "company_name", "sector"]

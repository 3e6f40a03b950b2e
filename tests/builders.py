"""Small delivered-table sets built by the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import uuid

FULL_HEADER = ("Date,Symbol,Prev Close,Open,High,Low,Last,Close,VWAP,Volume,Turnover,Trades,"
               "Deliverable Volume,%Deliverble")
LINE_COLUMNS = ["raw_date", "raw_symbol", "raw_series", "raw_prev_close", "raw_open", "raw_high",
                "raw_low", "raw_last", "raw_close", "raw_vwap", "raw_volume", "raw_turnover",
                "raw_trades", "raw_deliverable_volume", "raw_pct_deliverble"]


def _text(v):
    return None if v is None else str(v)


def write_deliveries(spark, folder, files, sector_rows):
    """Write bar_files, bar_lines and sector_map Parquet tables under ``folder``.

    ``files`` maps (member_id, file_name, received_at) to a list of line
    dicts keyed by the short names date, symbol, prev, open, high, low,
    close, volume, turnover (others optional); a header of None marks a
    member that is not a CSV file.
    """
    file_rows, line_rows = [], []
    for (member_id, file_name, received_at, header), lines in files.items():
        file_rows.append((member_id, "eod_test.zip", file_name, header, received_at))
        for i, ln in enumerate(lines, start=2):
            line_rows.append((member_id, file_name, i, _text(ln.get("date")), _text(ln.get("symbol")),
                              _text(ln.get("series")), _text(ln.get("prev")), _text(ln.get("open")),
                              _text(ln.get("high")), _text(ln.get("low")), _text(ln.get("last", ln.get("close"))),
                              _text(ln.get("close")), _text(ln.get("vwap")), _text(ln.get("volume")),
                              _text(ln.get("turnover")), _text(ln.get("trades")), _text(ln.get("deliverable")),
                              _text(ln.get("pct"))))
    spark.createDataFrame(file_rows, "member_id bigint, archive_name string, file_name string, header string, "
                                     "received_at timestamp_ntz").write.parquet(f"{folder}/bar_files.parquet")
    spark.createDataFrame(line_rows, "member_id bigint, file_name string, line_no bigint, "
                          + ", ".join(f"{c} string" for c in LINE_COLUMNS)).write.parquet(f"{folder}/bar_lines.parquet")
    spark.createDataFrame(sector_rows, "symbol string, company_name string, sector string").write.parquet(
        f"{folder}/sector_map.parquet")
    return str(folder)


def new_folder(tmp_path):
    d = tmp_path / uuid.uuid4().hex[:8]
    d.mkdir()
    return d


WORKED_BARS = [
    # date, symbol, prev, open, high, low, close, volume, turnover
    ("2021-01-04", "AAA", 100, 100, 112, 99, 110, 10, 1000),
    ("2021-01-05", "AAA", 110, 109, 111, 98, 99, 15, 1500),
    ("2021-02-01", "AAA", 99, 90, 100, 90, 99, 20, 2000),
    ("2021-01-04", "BBB", 0, 50, 56, 49, 55, 5, 250),
    ("2021-01-04", "ZZZ", 20, 20, 22, 19, 21, 1, 20),
]


def worked_example(spark, folder):
    """Three symbols, two in sector Tech and one unmapped."""
    lines = [dict(date=d, symbol=s, prev=p, open=o, high=h, low=lo, close=c, volume=v, turnover=t)
             for d, s, p, o, h, lo, c, v, t in WORKED_BARS]
    files = {(1, "TEST_2021.csv", dt.datetime(2021, 3, 1, 8), FULL_HEADER): lines}
    sectors = [("AAA", "Alpha Ltd", "Tech"), ("BBB", "Beta Ltd", "Tech")]
    return write_deliveries(spark, folder, files, sectors)

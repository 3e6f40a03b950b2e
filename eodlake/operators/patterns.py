"""Shapes in single price series: volatility spells and earlier look-alikes.

Both need a whole series at once. A merged series has one row per calendar day at
most, so a symbol is one bounded task however much data is delivered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.session import ship_package


def best_cuts(size: np.ndarray, least: int) -> list[int]:
    """First positions of the spells whose costs are smallest in total.

    ``size`` holds absolute returns. A spell of k returns costs ``2 k ln(a)``, a being their
    mean (at least 0.01), and every spell after the first ``3 ln(n)`` more. The cheapest way
    to end a spell is found for each day from those of all days before.
    """
    n = len(size)
    if n < 2 * least:
        return [0]
    total = np.r_[0.0, np.cumsum(size)]
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
    best[0] = -3 * np.log(n)
    for end in range(least, n + 1):
        k = end - np.arange(end - least + 1)
        cost = best[: end - least + 1] + 2 * k * np.log(np.maximum((total[end] - total[: end - least + 1]) / k, 0.01))
        start[end] = cost.argmin()
        best[end] = cost[start[end]] + 3 * np.log(n)
    cuts, end = [], n
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def volatility_breaks(bars: DataFrame, min_returns: int = 60) -> DataFrame:
    """Spells of steady volatility of every symbol; each start after the first is a break.

    Spells have at least ``min_returns`` returns, unless a symbol has fewer than twice as
    many; it is one spell then. ``daily_volatility`` is NULL for a single return.
    """
    ship_package(bars.sparkSession)

    def spells(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date")
        returns, days = rows["daily_return_pct"].to_numpy(), rows["trade_date"].to_numpy()
        first = best_cuts(np.abs(returns), min_returns)
        last = [*first[1:], len(rows)]
        return pd.DataFrame({
            "symbol": rows["symbol"].iloc[0], "spell": range(1, len(first) + 1), "first_date": days[first], "last_date": days[np.array(last) - 1],
            "returns": np.subtract(last, first), "daily_volatility": [returns[a:b].std(ddof=1) if b - a > 1 else None for a, b in zip(first, last)]})

    rows = bars.where("daily_return_pct IS NOT NULL").select("symbol", "trade_date", "daily_return_pct")
    return rows.groupBy("symbol").applyInPandas(
        spells, "symbol string, spell long, first_date date, last_date date, returns long, daily_volatility double")


def nearest_earlier(prices: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of prices: its last position, that of the most similar earlier one, and their correlation.

    Only windows that share no price are compared. Flat windows have no shape and are left out.
    """
    if len(prices) < 2 * window:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
    shapes = np.lib.stride_tricks.sliding_window_view(prices, window)
    use = np.flatnonzero(shapes.max(axis=1) - shapes.min(axis=1) > 1e-9 * shapes.max(axis=1))
    shapes = shapes[use] / shapes[use].mean(axis=1, keepdims=True) - 1
    shapes /= np.linalg.norm(shapes, axis=1, keepdims=True)
    ends, matches, scores = [], [], []
    for i in range(0, len(use), 512):
        own = use[i : i + 512]
        alike = shapes[i : i + 512] @ shapes[: i + 512].T
        alike[own[:, None] - use[None, : i + 512] < window] = -np.inf
        best = alike.argmax(axis=1)
        score = alike[np.arange(len(own)), best]
        found = np.isfinite(score)
        ends.append(own[found])
        matches.append(use[best[found]])
        scores.append(score[found])
    if not ends:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
    return np.concatenate(ends) + window - 1, np.concatenate(matches) + window - 1, np.clip(np.concatenate(scores), -1, 1)


def repeated_patterns(adjusted: DataFrame, window: int = 20) -> DataFrame:
    """The most similar earlier stretch of ``window`` prices for every stretch of a symbol.

    ``adjusted`` has ``symbol``, ``trade_date`` and ``adjusted_close``; prices of 0 or less are
    passed over. Stretches are named by their last day and compared by the correlation of
    their prices, so neither price level nor size of the moves counts.
    """
    ship_package(adjusted.sparkSession)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date")
        days = rows["trade_date"].to_numpy()
        end, match, score = nearest_earlier(rows["adjusted_close"].to_numpy(), window)
        return pd.DataFrame({"symbol": rows["symbol"].iloc[0], "end_date": days[end], "match_end_date": days[match], "similarity": score})

    rows = adjusted.where("adjusted_close > 0").select("symbol", "trade_date", "adjusted_close")
    return rows.groupBy("symbol").applyInPandas(search, "symbol string, end_date date, match_end_date date, similarity double")

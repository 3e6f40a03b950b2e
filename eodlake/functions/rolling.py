"""Figures over the last rows of long series, at a cost per row that does not grow with the window.

A series is cut into blocks as long as the window. Every window is then the end of one
block and the beginning of the next, so two running figures give the figure of the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_parts(df: DataFrame, keys: list[str], window: int, figures: list[Column], order: str = "trade_date") -> DataFrame:
    """``df`` with the two parts of the window that ends at each row.

    Adds ``row`` (rows of the series before this one), ``tail`` and ``head``, structs of ``figures``
    over the earlier and the later part. ``tail`` is NULL where one block holds the whole
    window or the series starts less than a window earlier.
    """
    series = Window.partitionBy(*keys).orderBy(order)
    block = Window.partitionBy(*keys, "block")
    running = (Window.unboundedPreceding, Window.currentRow)
    rows = df.withColumn("row", F.row_number().over(series) - 1).withColumn("block", F.floor(F.col("row") / window))
    rows = rows.select("*", *[f.over(block.orderBy(F.desc(order)).rowsBetween(*running)).alias(f"t{i}") for i, f in enumerate(figures)])
    rows = rows.select("*", *[f.over(block.orderBy(order).rowsBetween(*running)).alias(f"h{i}") for i, f in enumerate(figures)])
    head, tail = (F.struct(*[F.col(f"{side}{i}").alias(f"f{i}") for i in range(len(figures))]) for side in "ht")
    first = F.lag(tail, window - 1).over(series)
    return rows.select(*df.columns, "row", F.when((F.col("row") + 1) % window != 0, first).alias("tail"), head.alias("head"))


def rolling_extremes(df: DataFrame, keys: list[str], value: str, window: int, order: str = "trade_date") -> DataFrame:
    """``df`` with ``row``, and the lowest and highest ``value`` of the last ``window`` rows as ``low`` and ``high``.

    Extremes may count a row twice, so those of a long window are the extremes of up to seven
    shorter ones that overlap. Every step keeps the order of the series, which is sorted once.
    """
    series = Window.partitionBy(*keys).orderBy(order)
    rows, low, high, reach = df.withColumn("row", F.row_number().over(series) - 1), value, value, 1
    while reach < window:
        back = sorted({min(n * reach, window - reach) for n in range(1, 7)})
        lowest, highest = F.least(low, *[F.lag(low, n).over(series) for n in back]), F.greatest(high, *[F.lag(high, n).over(series) for n in back])
        rows = rows.select(*df.columns, "row", lowest.alias("low"), highest.alias("high"))
        low, high, reach = "low", "high", min(7 * reach, window)
    return rows.select(*df.columns, "row", F.col(low).alias("low"), F.col(high).alias("high"))


def rolling_comovement(df: DataFrame, keys: list[str], x: str, y: str, window: int) -> DataFrame:
    """``df`` with sums of squares and products over the last ``window`` rows, each value less its mean there.

    Adds ``rows`` (size of the window so far), ``xx``, ``yy`` and ``xy``. They are NULL until the window
    is full; ``xx`` and ``yy`` are exactly 0 when the values are all equal. ``x`` and ``y`` must not be NULL.
    """
    figures = [F.count(F.lit(1)), F.avg(x), F.avg(y), F.var_pop(x), F.var_pop(y), F.covar_pop(x, y), F.min(x), F.max(x), F.min(y), F.max(y)]
    parts = window_parts(df, keys, window, figures)

    def tail(i: int) -> Column:
        return F.coalesce(F.col(f"tail.f{i}"), F.lit(0))

    def head(i: int) -> Column:
        return F.col(f"head.f{i}")

    def apart(i: int) -> Column:
        return F.coalesce(head(i) - F.col(f"tail.f{i}"), F.lit(0.0))

    def total(i: int, a: int, b: int) -> Column:
        """Sum of products in both parts, and what their different means add."""
        return tail(0) * tail(i) + head(0) * head(i) + apart(a) * apart(b) * tail(0) * head(0) / (tail(0) + head(0))

    def varies(low: int, high: int) -> Column:
        return F.least(f"tail.f{low}", f"head.f{low}") < F.greatest(f"tail.f{high}", f"head.f{high}")

    full = F.col("row") + 1 >= window
    return parts.select(
        *df.columns, F.least(F.col("row") + 1, F.lit(window)).cast("long").alias("rows"),
        F.when(full, F.when(varies(6, 7), total(3, 1, 1)).otherwise(0.0)).alias("xx"),
        F.when(full, F.when(varies(8, 9), total(4, 2, 2)).otherwise(0.0)).alias("yy"), F.when(full, total(5, 1, 2)).alias("xy"))

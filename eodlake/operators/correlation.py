"""Pairwise return correlation within sectors, and clusters of co-moving stocks.

Pair statistics are computed as blocked matrix products instead of a
self-join: each sector's members are hashed into blocks of about ``block``
symbols, and one task per pair of blocks builds
the dense day-by-symbol return matrices of its two blocks and gets every
pair's common-day count and sums from a handful of matrix multiplications.
No row per pair and day is ever materialised, a symbol's returns travel as
one row of numbers, and a task's memory is bounded by ``2 * block * trading days``, whatever the sector's size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.operators.graph import connected_components
from eodlake.session import run_folder, ship_package

#: Correlation from which two stocks count as moving together.
STRONG = 0.8

PAIR_SCHEMA = "sector string, symbol_a string, symbol_b string, common_days bigint, correlation double"


def _block_pair_stats(pdf: pd.DataFrame, min_days: int, at_least: float | None) -> pd.DataFrame:
    """Correlations of all symbol pairs of one sector drawn from two blocks."""
    sector, bi, bj = pdf["sector"].iat[0], pdf["pair_i"].iat[0], pdf["pair_j"].iat[0]
    calendar = np.unique(np.concatenate(pdf["days"].tolist()))

    def returns(block: int) -> tuple[list[str], np.ndarray]:
        """Symbols of a block and their returns, a column each."""
        part = pdf[pdf["block"] == block].sort_values("symbol")
        x = np.full((len(calendar), len(part)), np.nan)
        for i, (days, values) in enumerate(zip(part["days"], part["returns"])):
            x[np.searchsorted(calendar, days), i] = values
        return part["symbol"].tolist(), x

    syms_i, xi = returns(bi)
    syms_j, xj = (syms_i, xi) if bi == bj else returns(bj)
    mi, mj = ~np.isnan(xi), ~np.isnan(xj)
    # Centred series lose less to rounding; correlation does not depend on the centre.
    xi0 = np.where(mi, xi - np.where(mi, xi, 0.0).sum(axis=0) / np.maximum(mi.sum(axis=0), 1), 0.0)
    xj0 = np.where(mj, xj - np.where(mj, xj, 0.0).sum(axis=0) / np.maximum(mj.sum(axis=0), 1), 0.0)
    mi_f, mj_f = mi.astype(float), mj.astype(float)
    n = mi_f.T @ mj_f
    sx, sy = xi0.T @ mj_f, mi_f.T @ xj0
    sxx, syy = (xi0 * xi0).T @ mj_f, mi_f.T @ (xj0 * xj0)
    sxy = xi0.T @ xj0
    with np.errstate(invalid="ignore", divide="ignore"):
        vx = n * sxx - sx * sx
        vy = n * syy - sy * sy
        corr = (n * sxy - sx * sy) / np.sqrt(vx * vy)
    corr = np.where((vx > 0) & (vy > 0), corr, np.nan)
    # A variance near rounding noise may be zero: look at the values on the common days.
    doubtful = (n >= min_days) & ((vx <= 1e-9 * n * sxx) | (vy <= 1e-9 * n * syy))
    for i, j in zip(*np.nonzero(doubtful)):
        both = mi[:, i] & mj[:, j]
        if np.ptp(xi[both, i]) == 0 or np.ptp(xj[both, j]) == 0:
            corr[i, j] = np.nan
    wanted = n >= min_days
    if at_least is not None:
        wanted &= np.minimum(corr, 1.0) >= at_least
    a_idx, b_idx = np.nonzero(wanted)
    a = np.asarray(syms_i, dtype=object)[a_idx]
    b = np.asarray(syms_j, dtype=object)[b_idx]
    rows = pd.DataFrame({
        "sector": sector,
        "symbol_a": np.where(a < b, a, b),
        "symbol_b": np.where(a < b, b, a),
        "common_days": n[a_idx, b_idx].astype("int64"),
        "correlation": np.clip(corr[a_idx, b_idx], -1.0, 1.0),
    })
    # Within one block each pair appears twice (a, b) and (b, a); keep one.
    return rows[a < b] if bi == bj else rows


def return_correlation_pairs(member_rets: DataFrame, min_days: int = 60, block: int = 128, at_least: float | None = None) -> DataFrame:
    """Pearson correlation of daily returns for every two members of a sector.

    ``member_rets`` holds (sector, symbol, trade_date, daily_return_pct) with
    one row per member symbol and day. Only pairs with at least ``min_days``
    common days are returned; correlation is NULL when a variance is 0. With
    ``at_least``, weaker pairs never leave the task that compares them.
    """
    spark = member_rets.sparkSession
    ship_package(spark)
    day = F.struct(F.unix_date("trade_date").alias("day"), F.col("daily_return_pct").alias("r"))
    syms = member_rets.groupBy("sector", "symbol").agg(F.collect_list(day).alias("s")).select(
        "sector", "symbol", F.col("s.day").alias("days"), F.col("s.r").alias("returns"))
    path = run_folder(spark, "returns")
    syms.write.parquet(path)
    syms = spark.read.schema(syms.schema).parquet(path)
    counts = syms.groupBy("sector").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("n_blocks"))
    blocks = syms.join(counts, "sector").withColumn(
        "block", F.pmod(F.xxhash64("symbol"), F.col("n_blocks")).cast("int"))
    # A symbol of block b goes to every task (i, j), i <= j, that involves b.
    partners = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    rows = blocks.select(
        "sector", "symbol", "days", "returns", "block",
        F.explode(F.transform(partners, lambda p: F.struct(F.least(p, F.col("block")).alias("i"),
                                                         F.greatest(p, F.col("block")).alias("j")))
                  ).alias("task")).select("*", F.col("task.i").alias("pair_i"), F.col("task.j").alias("pair_j")).drop("task")
    return rows.groupBy("sector", "pair_i", "pair_j").applyInPandas(
        lambda pdf: _block_pair_stats(pdf, min_days, at_least), PAIR_SCHEMA)


def correlation_clusters(pairs: DataFrame, threshold: float = STRONG) -> DataFrame:
    """Connected components of the graph of pairs with correlation >= threshold."""
    edges = pairs.where(F.col("correlation") >= threshold).select(
        F.col("symbol_a").alias("a"), F.col("symbol_b").alias("b"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("symbol"), F.col("component").alias("cluster_id"), "cluster_size")


def correlation_tree(pairs: DataFrame) -> DataFrame:
    """The strongest links that still connect each sector's stocks, without a cycle.

    ``pairs`` has ``sector``, ``symbol_a``, ``symbol_b`` and ``correlation``. In each round
    every part chooses its strongest link to another part, and parts joined by chosen
    links become one, so their number at least halves. Equal correlations are ordered by symbol.
    """
    spark = pairs.sparkSession
    folder = run_folder(spark, "tree")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def end(symbol: str) -> Column:
        return F.concat_ws("\n", "sector", symbol)

    links = pairs.where("correlation IS NOT NULL").select("sector", "symbol_a", "symbol_b", "correlation", end("symbol_a").alias("a"), end("symbol_b").alias("b"))
    links, turn, kept = written(links, "links-0"), 0, []
    strongest = F.struct("correlation", "symbol_a", "symbol_b")
    while not links.isEmpty():
        turn += 1
        both = links.withColumn("part", F.col("a")).unionByName(links.withColumn("part", F.col("b")))
        best = both.groupBy("part").agg(F.max_by(F.struct(*links.columns), strongest).alias("l")).select("l.*").distinct()
        kept.append(written(best, f"kept-{turn}"))
        parts = connected_components(kept[-1].select("a", "b"))
        of = {side: parts.select(F.col("node").alias(side), F.col("component").alias(f"new_{side}")) for side in ("a", "b")}
        joined = links.join(of["a"], "a").join(of["b"], "b").where(F.col("new_a") != F.col("new_b"))
        links = written(joined.select("sector", "symbol_a", "symbol_b", "correlation", F.col("new_a").alias("a"), F.col("new_b").alias("b")), f"links-{turn}")
    out = links
    for chosen in kept:
        out = out.unionByName(chosen)
    return out.select("sector", "symbol_a", "symbol_b", "correlation")

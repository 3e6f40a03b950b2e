"""The main common movements of all stocks: leading factors of their return correlations.

With one row per symbol and one column per calendar day, the factors follow from
products of that table with a few columns at a time. Symbols stay distributed;
the Spark driver only holds columns of calendar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.session import run_folder, ship_package


def standard_series(bars: DataFrame, min_days: int = 60) -> DataFrame:
    """``symbol`` with its returns as ``day`` numbers and ``z``: less their mean, scaled to length 1.

    Symbols with under ``min_days`` returns or with equal ones only are left out.
    """
    rows = bars.where("daily_return_pct IS NOT NULL").groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), F.col("daily_return_pct").alias("r")))).alias("s"),
        F.avg("daily_return_pct").alias("mean"), F.sqrt(F.var_pop("daily_return_pct") * F.count("daily_return_pct")).alias("length"),
        F.min("daily_return_pct").alias("low"), F.max("daily_return_pct").alias("high"),
    ).where((F.size("s") >= min_days) & (F.col("low") < F.col("high")))
    return rows.select("symbol", F.col("s.day").alias("day"), F.transform("s.r", lambda r: (r - F.col("mean")) / F.col("length")).alias("z"))


def return_factors(bars: DataFrame, factors: int = 5, min_days: int = 60, tolerance: float = 0.005, seed: int = 3) -> DataFrame:
    """The leading eigenvectors of the correlation-like matrix of all symbols' returns.

    Days without a return count as the symbol's mean. Returns ``factor`` from 1, ``symbol``,
    ``explained_share`` (the eigenvalue divided by the number of symbols) and ``loading`` (the
    symbol's entry in the eigenvector of length 1). Columns are added to a Krylov space, a
    block in each pass over the symbols, until every factor's error is below ``tolerance`` of its eigenvalue.
    """
    spark = bars.sparkSession
    ship_package(spark)
    schema = "factor int, symbol string, explained_share double, loading double"
    path = f"{run_folder(spark, 'factors')}/series"
    standard_series(bars, min_days).write.parquet(path)
    series = spark.read.parquet(path)
    size = series.agg(F.count(F.lit(1)).alias("n"), F.min(F.array_min("day")).alias("first"), F.max(F.array_max("day")).alias("last")).first()
    if not size["n"]:
        return spark.createDataFrame([], schema)
    first, days, count = size["first"], size["last"] - size["first"] + 1, min(factors, size["n"])

    def times(block: np.ndarray) -> np.ndarray:
        """The sum over symbols of each series times its products with the columns of ``block``."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(block)
            for batch in batches:
                for day, z in zip(batch["day"], batch["z"]):
                    total[day - first] += np.outer(z, z @ block[day - first])
            yield pd.DataFrame({"column": range(block.shape[1]), "total": list(total.T)})

        parts = series.select("day", "z").mapInPandas(run, "column int, total array<double>").select("column", F.posexplode("total"))
        sums = parts.groupBy("column", "pos").agg(F.sum("col").alias("v")).toPandas()  # calendar days times columns
        out = np.zeros_like(block)
        out[sums["pos"], sums["column"]] = sums["v"]
        return out

    rng = np.random.default_rng(seed)
    block = np.linalg.qr(rng.standard_normal((days, min(days, count + 10))))[0]
    basis, images = np.empty((days, 0)), np.empty((days, 0))
    while True:
        basis, images = np.c_[basis, block], np.c_[images, times(block)]
        small = basis.T @ images
        values, vectors = np.linalg.eigh((small + small.T) / 2)
        values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
        found = basis @ vectors
        error = np.linalg.norm(images @ vectors - found * values, axis=0) * np.sqrt(values[0] / np.maximum(values, 1e-300))
        block = images[:, -block.shape[1] :]
        for _ in range(2):  # once more, against rounding
            block = block - basis @ (basis.T @ block)
        q, r = np.linalg.qr(block)
        block = q[:, np.abs(np.diag(r)) > 1e-9]
        if (error <= tolerance * values).all() or not block.shape[1]:
            break

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, day, z in zip(batch["symbol"], batch["day"], batch["z"]):
                yield pd.DataFrame({"factor": range(1, count + 1), "symbol": symbol, "explained_share": values / size["n"],
                                    "loading": z @ found[day - first] / np.sqrt(values)})

    return series.mapInPandas(load, schema)

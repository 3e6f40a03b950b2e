"""Connected components of graphs kept as tables of links."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eodlake.session import run_folder, ship_package

#: Up to this many links fit into the memory of any task and are followed in one.
FEW = 100_000


def hang_together(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` entries is connected to by the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The smallest node that each node of all links ``a``, ``b`` is connected to."""
    parts = [batch for batch in batches if len(batch)]
    if parts:
        links = pd.concat(parts)
        nodes, at = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
        root = hang_together(len(nodes), at[: len(links)], at[len(links) :])
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})


def _smallest_per(links: DataFrame, node: str, value: str) -> DataFrame:
    """The smallest ``value`` per ``node``, as ``of`` and ``low``.

    Grouping also by a hash of the node keeps the result from being partitioned
    like ``links``. A join of both then shuffles both sides, and Spark can split
    a node that has very many links.
    """
    return links.groupBy(F.xxhash64(node).alias("h"), F.col(node).alias("of")).agg(F.min(value).alias("low")).select("of", "low")


def connected_components(links: DataFrame, a: str = "a", b: str = "b", few: int = FEW) -> DataFrame:
    """The component of every linked node, as ``node`` and ``component`` (its smallest node).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Chains shrink
    by about half each time, so long ones need few turns. Up to ``few`` links are
    followed in one task instead, which saves the turns. Links with a NULL end
    and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def written(df: DataFrame) -> tuple[DataFrame, dict]:
        """``df`` stored, and a summary that changes with its rows."""
        seen, path = Observation(), f"{folder}/{uuid.uuid4().hex[:8]}"
        sums = [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")]
        df.observe(seen, *sums).write.parquet(path)
        return spark.read.schema(df.schema).parquet(path), seen.get

    ends = F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges, state = written(links.where(F.col(a) != F.col(b)).select(ends.alias("e")).select("e.a", "e.b").distinct())
    if state["rows"] <= few:
        ship_package(spark)
        kind = edges.schema["a"].dataType.simpleString()
        return edges.coalesce(1).mapInPandas(_follow, f"node {kind}, component {kind}")
    before = None
    while state["rows"] and state != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest_per(both, "a", "b").select("of", F.least("of", "low").alias("low"))
        larger, _ = written(both.join(low, F.col("a") == F.col("of")).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _smallest_per(larger, "a", "b")
        smaller = larger.join(low, F.col("a") == F.col("of")).where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges, state = written(smaller.unionByName(low.select(F.col("of").alias("a"), F.col("low").alias("b"))).distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

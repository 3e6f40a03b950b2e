"""Approximate nearest neighbours through learned partitions.

A bounded sample gives a neighbour graph, which is cut into equally large
partitions with few edges between them. A small classifier learns to name a
vector's partition. It places every row, and it sends each query to its most
probable partitions, where exact inner products rank the candidates. Partitions
that are still large are divided again in the same way, each by a classifier of
its own, so that their number grows with the table and their size does not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.llm.common import hashed_share, stored


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest rows (largest inner product) of every row, itself left out."""
    out = np.empty((len(x), k), dtype=np.int64)
    for i in range(0, len(x), 1024):
        s = x[i : i + 1024] @ x.T
        s[np.arange(len(s)), np.arange(i, i + len(s))] = -np.inf
        out[i : i + 1024] = np.argpartition(-s, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
    """Cuts the graph in halves of equal size ``depth`` times, each along its smoothest split.

    Averaging values over neighbours again and again leaves the slowest-mixing
    split of the part; its median divides the part in two.
    """
    parts = np.zeros(len(graph), dtype=np.int64)
    for _ in range(depth):
        inside = parts[graph] == parts[:, None]
        degree = np.maximum(inside.sum(axis=1), 1)
        v = rng.standard_normal(len(graph))
        for _ in range(40):
            v = 0.5 * v + 0.5 * (v[graph] * inside).sum(axis=1) / degree
            means = np.bincount(parts, v) / np.maximum(np.bincount(parts), 1)
            v -= means[parts]
            v /= np.abs(v).max() + 1e-300
        order = np.lexsort((v, parts))
        place = np.empty(len(v), dtype=np.int64)
        place[order] = np.arange(len(v))
        sizes = np.bincount(parts)
        place -= (np.cumsum(sizes) - sizes)[parts]
        parts = parts * 2 + (place >= sizes[parts] / 2)
    return parts


@dataclass
class Router:
    """A linear classifier over partitions, and the probability mass a query must cover."""

    weights: np.ndarray
    bias: np.ndarray
    mass: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights + self.bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def routes(self, x: np.ndarray) -> list[list[int]]:
        """The most probable partitions of each row, until their probabilities reach ``mass``."""
        p = self.probabilities(x)
        order = np.argsort(-p, axis=1, kind="stable")
        needed = (np.cumsum(np.take_along_axis(p, order, axis=1), axis=1) < self.mass).sum(axis=1) + 1
        return [o[:n].tolist() for o, n in zip(order, needed)]


def train_router(x: np.ndarray, partitions: int, k: int = 20, recall: float = 0.96, seed: int = 11) -> Router:
    """Partitions the sample's neighbour graph and fits the classifier.

    Its targets are the partitions of a row and of its neighbours. ``mass`` is
    the smallest probability mass at which the sample's rows find the share
    ``recall`` of their true neighbours.
    """
    dims = x.shape[1] if x.ndim == 2 else 0
    k = min(k, len(x) - 1)
    if k < 1 or partitions < 2 or len(x) < 4 * partitions:
        return Router(np.zeros((dims, 1)), np.zeros(1), 1.0)
    rng = np.random.default_rng(seed)
    graph = neighbour_graph(x, k)
    parts = balanced_parts(graph, int(np.log2(partitions)), rng)
    count = int(parts.max()) + 1
    target = np.zeros((len(x), count))
    np.add.at(target, (np.arange(len(x)), parts), k / 2)
    np.add.at(target, (np.repeat(np.arange(len(x)), k), parts[graph].ravel()), 1)
    target /= target.sum(axis=1, keepdims=True)
    scale = 1 / (np.sqrt((x**2).sum(axis=1).mean()) + 1e-300)
    xs, w, b = x * scale, np.zeros((dims, count)), np.zeros(count)
    mw, vw, mb, vb = np.zeros_like(w), np.zeros_like(w), np.zeros_like(b), np.zeros_like(b)
    for t in range(1, 301):
        z = xs @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        error = (p - target) / len(x)
        gw, gb = xs.T @ error, error.sum(axis=0)
        mw, mb = 0.9 * mw + 0.1 * gw, 0.9 * mb + 0.1 * gb
        vw, vb = 0.99 * vw + 0.01 * gw**2, 0.99 * vb + 0.01 * gb**2
        w -= 0.1 * (mw / (1 - 0.9**t)) / (np.sqrt(vw / (1 - 0.99**t)) + 1e-9)
        b -= 0.1 * (mb / (1 - 0.9**t)) / (np.sqrt(vb / (1 - 0.99**t)) + 1e-9)
    router = Router(w * scale, b, 1.0)
    # The mass already covered when each true neighbour's partition is reached.
    p = router.probabilities(x)
    placed = p.argmax(axis=1)
    order = np.argsort(-p, axis=1, kind="stable")
    ranked = np.take_along_axis(p, order, axis=1)
    before = np.cumsum(ranked, axis=1) - ranked
    position = np.argsort(order, axis=1)
    reached = np.take_along_axis(before, np.take_along_axis(position, placed[graph], axis=1), axis=1)
    router.mass = float(min(1.0, np.quantile(reached, recall) + 1e-9))
    return router


def usable(vector: Column) -> Column:
    """Whether a vector is neither NULL nor zero and holds finite numbers only."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _nearest(k: int, pairs: int = 1 << 16):
    """The k best ids for each query vector within one block of distinct vectors.

    Each row has the ids that share its vector, in order. At most about
    ``pairs`` candidates are held at once, however many tie.
    """

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": np.empty(0, "object"), "vec_id": np.empty(0, "int64"), "score": np.empty(0)})]
        if not len(queries) or not len(rows):
            return out[0]
        ids = rows["ids"].to_numpy()
        count, first = np.array([len(x) for x in ids]), np.array([x[0] for x in ids])
        a = np.stack(rows["v"].to_numpy()).astype(np.float64)
        for i in range(0, len(queries), 512):
            part = queries.iloc[i : i + 512]
            own = part["key"].to_numpy()
            b = np.stack(part["v"].to_numpy()).astype(np.float64)
            s = b @ a.T
            least = np.partition(s, max(len(a) - k, 0), axis=1)[:, max(len(a) - k, 0)]
            # Ties count within rounding noise; the kept pairs are summed again, each in the same order.
            near = s >= (least - 1e-9 * (1 + np.abs(least)))[:, None]
            turns = np.cumsum(near.sum(axis=1)) // pairs
            for turn in np.unique(turns):
                begin, end = np.searchsorted(turns, [turn, turn + 1])
                q, c = np.nonzero(near[begin:end])
                q += begin
                score = (b[q] * a[c]).sum(axis=1)
                q, c, score = _top(k, q, first[c], score, c)
                times = count[c]
                q, score, vec_id = np.repeat(q, times), np.repeat(score, times), np.concatenate([ids[x] for x in c])
                q, vec_id, score = _top(k, q, vec_id, score, vec_id)
                out.append(pd.DataFrame({"query": own[q], "vec_id": vec_id, "score": score}))
        return pd.concat(out[1:])

    return search


def _top(k: int, q: np.ndarray, vec_id: np.ndarray, score: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``q``, ``value`` and ``score`` of the k best entries of every q; ties go to the smaller id."""
    order = np.lexsort((vec_id, -score, q))
    order = order[np.arange(len(q)) - np.searchsorted(q[order], q[order]) < k]
    return q[order], value[order], score[order]


def _fit_parts(partitions: int, recall: float):
    """The classifier of one partition, from a sample of its vectors."""

    def fit(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        router = train_router(np.stack(sample["v"].to_numpy()).astype(np.float64), partitions, recall=recall)
        return pd.DataFrame({"part": [key[0]], "weights": [router.weights.ravel()], "bias": [router.bias], "mass": [router.mass]})

    return fit


def _descend(every: bool):
    """Moves the vectors of one partition into its parts: the likeliest one, or ``every`` one that they need."""

    def move(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(model):
            return rows[["key", "ids", "v", "part"]].iloc[:0]
        bias = np.asarray(model["bias"].iloc[0])
        router = Router(np.asarray(model["weights"].iloc[0]).reshape(-1, len(bias)), bias, model["mass"].iloc[0])
        routes = router.routes(np.stack(rows["v"].to_numpy()).astype(np.float64))
        moved = rows[["key", "ids", "v", "part"]].assign(route=[x if every else x[:1] for x in routes]).explode("route")
        return moved.assign(part=moved["part"] + "." + moved["route"].astype(str)).drop(columns="route")

    return move


def divide(held: DataFrame, asked: DataFrame, largest: int, partitions: int, fit_rows: int, block: int, recall: float = 0.98) -> tuple[DataFrame, DataFrame]:
    """Divides partitions of more than ``largest`` vectors until none is left or a division no longer helps.

    Both tables have ``key``, ``ids``, ``v`` and ``part``. Every classifier is fitted on about
    ``fit_rows`` vectors of its partition, chosen by hash, and no task holds more than about ``block`` vectors.
    """
    divided = None
    while True:
        sizes = stored(held.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > largest), "vector-parts")
        # A part that took nearly all of its partition stays as it is; it is searched in blocks.
        if divided is not None:
            own_parent = F.regexp_replace("part", r"\.[^.]*$", "") == F.col("parent")
            sizes = stored(sizes.join(divided, own_parent & (F.col("n") > 0.9 * F.col("before")), "left_anti"), "vector-parts")
        if sizes.isEmpty():
            return held, asked
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(2), "key"), 11) / F.lit(float(2**53))
        sample = held.join(sizes, "part").where(chance < F.lit(fit_rows) / F.col("n")).select("part", "v")
        models = sample.groupBy("part").applyInPandas(_fit_parts(partitions, recall), "part string, weights array<double>, bias array<double>, mass double")
        salts = F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / block).cast("int")))
        models = stored(models.join(sizes, "part").select("part", "weights", "bias", "mass", salts.alias("salt")), "vector-routers")

        def moved(df: DataFrame, every: bool, name: str) -> DataFrame:
            large = df.join(sizes, "part").withColumn("salt", F.pmod(F.xxhash64("key"), F.floor(F.col("n") / block) + 1).cast("int"))
            down = large.groupBy("part", "salt").cogroup(models.groupBy("part", "salt")).applyInPandas(_descend(every), df.schema)
            return stored(df.join(sizes, "part", "left_anti").select(df.columns).unionByName(down), name)

        held, asked = moved(held, False, "vector-rows"), moved(asked, True, "vector-queries")
        done = sizes.select(F.col("part").alias("parent"), F.col("n").alias("before"))
        divided = done if divided is None else divided.unionByName(done)


def search(rows: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
           partitions: int = 16, fit_rows: int = 8192, block: int = 8192, largest: int = 65536) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``is_query`` marks the queries among ``rows``; a query never finds its own id.
    Vectors that are NULL, zero or hold NULL or non-finite numbers take no part,
    nor do those of another length than the most common one. The model is fitted on ``fit_rows``
    vectors chosen by hash; every usable row is indexed. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score`` in double precision; ties go to the smaller id.

    Each distinct vector is searched once, and with the smallest ids that share it:
    no result can need more of them. Partitions of more than ``largest`` vectors are divided
    again; each is searched in blocks of about ``block`` vectors against as many queries.
    Tables with fewer than 4 sampled vectors for each of ``partitions`` are searched whole.
    """
    v = F.col(f"`{vector}`")
    good = rows.select(F.col(f"`{vec_id}`").cast("long").alias("id"), v.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(usable(v) & F.col(f"`{vec_id}`").isNotNull())
    length = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return rows.sparkSession.createDataFrame([], schema)
    good = good.where(F.size("v") == length["n"])
    # Equal vectors share a hash, so that a common vector cannot fill the sample with itself.
    sample = hashed_share(good.select(F.xxhash64("v").alias("h"), "v"), "h", 2 * fit_rows).dropDuplicates(["h"]).orderBy("h").limit(fit_rows)
    router = train_router(np.array([r["v"] for r in sample.collect()], dtype=np.float64), partitions)

    @F.pandas_udf("array<int>")
    def route(x: pd.Series) -> pd.Series:
        return pd.Series(router.routes(np.stack(x.to_numpy()).astype(np.float64)), dtype=object)

    # A query's own id is left out at the end, so one more is needed, or as many as an id has rows.
    most = k + good.groupBy("id").count().agg(F.max("count")).first()[0]
    good = good.withColumn("key", F.concat_ws(":", F.xxhash64("v"), F.xxhash64(F.lit(1), "v")))
    place = F.row_number().over(Window.partitionBy("key").orderBy("id"))

    def distinct(df: DataFrame, ids: int, name: str) -> DataFrame:
        """One row per vector with its ``ids`` smallest ids and its routes."""
        few = df.select("key", "id", "v").withColumn("place", place).where(F.col("place") <= ids)
        one = few.groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("v").alias("v"))
        return stored(one.withColumn("routes", route("v")), name)

    part = F.col("route").cast("string").alias("part")
    held = distinct(good, most, "vector-rows").withColumn("route", F.col("routes")[0]).select("key", "ids", "v", part)
    asked = distinct(good.where("asks"), 1, "vector-queries").withColumn("route", F.explode("routes")).select("key", "ids", "v", part)
    if asked.isEmpty():
        return rows.sparkSession.createDataFrame([], schema)
    held, asked = divide(held, asked, largest, partitions, fit_rows, block)

    def blocks(df: DataFrame, name: str) -> DataFrame:
        """Number of blocks of every partition."""
        return df.groupBy("part").agg((1 + F.floor(F.count(F.lit(1)) / block)).cast("int").alias(name))

    counts = stored(blocks(held, "row_blocks").join(blocks(asked, "query_blocks"), "part"), "vector-blocks")
    cell = ["part", "row_block", "query_block"]

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Every vector in one block of its kind, met by all blocks of the other kind."""
        placed = df.join(counts, "part").withColumn(f"{own}_block", F.pmod(F.xxhash64("key"), F.col(f"{own}_blocks")).cast("int"))
        return placed.withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))

    placed = dealt(held, "row", "query").select(*cell, "ids", "v")
    asking = dealt(asked, "query", "row").select(*cell, "key", "v")
    found = asking.groupBy(*cell).cogroup(placed.groupBy(*cell)).applyInPandas(_nearest(most), "query string, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= most).groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    best = stored(best, "vector-answers")
    answers = good.where("asks").select("id", "key").distinct().join(best, F.col("key") == F.col("query"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("id")), 1, k)
    return answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")

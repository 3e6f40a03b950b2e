"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Rows are sorted along a Hilbert curve within their label and stored in numbered
blocks, with the smallest and largest value of every dimension per block (a zone
map). Interval arithmetic turns a zone map into bounds on the scores that an anchor
can have in the block, so each anchor reads only blocks that can hold scores
inside its windows. Scores are exact whole-number inner products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.llm.common import stored
from eodlake.llm.integers import dot_products, whole_vectors

CURVE_BITS = 4  # per dimension


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def hilbert_keys(x: np.ndarray, low: np.ndarray, high: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Places on a Hilbert curve through the box from ``low`` to ``high``, as bytes that sort like the places.

    Skilling's transform: coordinates are rotated and reflected from the coarsest
    bit to the finest, then Gray-coded across dimensions and interleaved.
    """
    grid = ((x - low) * (2**bits) // np.maximum(high - low + 1, 1)).clip(0, 2**bits - 1).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, finer = 1 << level, (1 << level) - 1
        for row in grid:
            swap = np.where(row & bit, 0, (grid[0] ^ row) & finer)
            grid[0] ^= np.where(row & bit, finer, swap)
            row ^= swap
    for i in range(1, len(grid)):
        grid[i] ^= grid[i - 1]
    turn = np.zeros(grid.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(grid[-1] & (1 << level), (1 << level) - 1, 0)
    grid ^= turn
    planes = [(grid >> level) & 1 for level in range(bits - 1, -1, -1)]
    return [r.tobytes() for r in np.packbits(np.concatenate(planes).astype(np.uint8), axis=0).T]


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of every anchor with any vector inside every box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return dot_products(up, low) + dot_products(down, high), dot_products(up, high) + dot_products(down, low)


def _numbered(size: int, columns: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Gives the rows of a sorted partition block numbers; a block has one label and ``size`` rows at most."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, filled, label = -1, size, None
        for batch in batches:
            numbers = np.empty(len(batch), dtype=np.int64)
            for i, own in enumerate(batch["label"]):
                if filled == size or own != label:
                    block, filled, label = block + 1, 0, own
                numbers[i], filled = block, filled + 1
            yield batch.assign(block=batch["part"].astype("int64") * 2**32 + numbers)[columns]

    return run


def _zones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest and largest values of every block; a block read in two batches has two entries."""
    for batch in batches:
        found = [(b, g["label"].iloc[0], *(f(_matrix(g["v"]), axis=0) for f in (np.min, np.max))) for b, g in batch.groupby("block")]
        yield pd.DataFrame(found, columns=["block", "label", "low", "high"])


def _in_reach(negatives: bool, least_percent: int):
    """Which blocks an anchor must read: those of its label, or others whose score bounds meet one of its windows."""
    def choose(anchors: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"span": np.empty(0, "int64"), "block": np.empty(0, "int64"), "anchor_id": np.empty(0, "int64")})
        if not len(anchors) or not len(zones):
            return empty
        same = anchors["label"].to_numpy()[:, None] == zones["label"].to_numpy()[None, :]
        if not negatives:
            reach = same
        else:
            least, most = score_bounds(_matrix(anchors["v"]), _matrix(zones["low"]), _matrix(zones["high"]))
            reach = np.zeros_like(same)
            for i, scores in enumerate(anchors["scores"]):
                for p in set(scores.tolist()):
                    reach[i] |= (100 * most[i] >= least_percent * p) & (least[i] <= p)
            reach &= ~same
        a, z = np.nonzero(reach)
        return pd.DataFrame({"span": zones["span"].to_numpy()[z], "block": zones["block"].to_numpy()[z], "anchor_id": anchors["anchor_id"].to_numpy()[a]}).drop_duplicates()

    return choose


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _read(negatives: bool, k: int, least_percent: int):
    """The best rows of the blocks for every anchor, or for every window of it."""
    columns = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            rows = rows.sort_values("block", kind="stable")
            v, ids, block = _matrix(rows["v"]), rows["vec_id"].to_numpy(), rows["block"].to_numpy()
            for i in range(0, len(anchors), 256):
                some = anchors.iloc[i : i + 256]
                for j, score in enumerate(dot_products(_matrix(some["v"]), v)):
                    anchor = some.iloc[j]
                    open_ = np.isin(block, anchor["blocks"]) & (ids != anchor["anchor_id"])
                    if not negatives:
                        at = np.flatnonzero(open_)
                        at = at[_top(ids[at], score[at], k)]
                        out.append(pd.DataFrame({"anchor_id": anchor["anchor_id"], "positive_id": -1, "positive_score": 0, "found_id": ids[at], "score": score[at]}))
                        continue
                    for p, positive in zip(anchor["scores"].tolist(), anchor["positives"].tolist()):
                        at = np.flatnonzero(open_ & (100 * score >= least_percent * p) & (score <= p))
                        at = at[_top(ids[at], score[at], k)]
                        out.append(pd.DataFrame({"anchor_id": anchor["anchor_id"], "positive_id": positive, "positive_score": p, "found_id": ids[at], "score": score[at]}))
        return pd.concat(out)[columns].astype("int64") if out else pd.DataFrame({c: np.empty(0, "int64") for c in columns})

    return search


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
         vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", block: int = 512, span: int = 32, group: int = 1024) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``is_anchor`` marks the anchors among ``rows``. Components are multiplied by ``scale``
    and rounded down; a row's score is its inner product with the anchor. An anchor's positives are
    the other rows of its label with the highest scores. For each of them, the negatives are the highest rows
    of other labels that score ``least_percent`` to 100 percent of the positive's score. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; anchors without positives or negatives give no row. Rows with a NULL id or label take no part, nor do the vectors that
    :func:`eodlake.llm.integers.whole_vectors` leaves out. Of rows that repeat an id, the one with the
    smallest label and vector counts.

    Blocks of ``block`` rows are read by up to ``group`` anchors in spans of ``span`` blocks.
    """
    spark = rows.sparkSession
    id_, label_ = F.col(f"`{vec_id}`").cast("long"), F.col(f"`{label}`").cast("long")
    whole, _ = whole_vectors(rows, vector, scale, id_.alias("vec_id"), label_.alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    one = F.min(F.struct("label", "v", "asks")).alias("r")
    whole = stored(whole.where("vec_id IS NOT NULL AND label IS NOT NULL").groupBy("vec_id").agg(one).select("vec_id", "r.*"), "negative-rows")

    edges = whole.select(F.posexplode("v")).groupBy("pos").agg(F.min("col").alias("low"), F.max("col").alias("high")).orderBy("pos").collect()  # one row per dimension
    low, high = (np.array([r[c] for r in edges], dtype=np.int64) for c in ("low", "high"))

    @F.pandas_udf("binary")
    def place(v: pd.Series) -> pd.Series:
        return pd.Series(hilbert_keys(_matrix(v), low, high), index=v.index)

    size = max(1, -(-whole.count() // (block * span)))  # partitions of about one span
    ordered = whole.withColumn("place", place("v")).repartitionByRange(size, "label", "place", "vec_id").sortWithinPartitions("label", "place", "vec_id")
    columns = ["block", "label", "vec_id", "asks", "v"]
    held = stored(ordered.withColumn("part", F.spark_partition_id()).select("part", "label", "vec_id", "asks", "v").mapInPandas(
        _numbered(block, columns), "block long, label long, vec_id long, asks boolean, v array<int>"), "negative-blocks")
    zones = held.select("block", "label", "v").mapInPandas(_zones, "block long, label long, low array<int>, high array<int>")
    zones = stored(zones.withColumn("span", F.xxhash64(F.shiftright("block", 32), F.floor((F.col("block") % 2**32) / span))), "negative-zones")
    asking = held.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "v")

    zone_groups, anchor_groups = (max(1, -(-df.count() // n)) for df, n in ((zones, 4096), (asking, group)))
    mine_ = F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_groups))

    def spread(df: DataFrame, column: str, count: int) -> DataFrame:
        return df.withColumn(column, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))))

    def best(anchors: DataFrame, hard: bool, k: int) -> DataFrame:
        """Reads the blocks in reach of each anchor and keeps the ``k`` best rows."""
        cell = ["anchors", "zones"]
        a = spread(anchors.withColumn("anchors", mine_), "zones", zone_groups)
        z = spread(zones.withColumn("zones", F.pmod(F.xxhash64("block"), F.lit(zone_groups))), "anchors", anchor_groups)
        reach = stored(a.groupBy(*cell).cogroup(z.groupBy(*cell)).applyInPandas(_in_reach(hard, least_percent), "span long, block long, anchor_id long"), "negative-reach")
        wanted = reach.groupBy("span", "anchor_id").agg(F.collect_set("block").alias("blocks")).withColumn("anchors", mine_)
        asked = stored(wanted.join(anchors, "anchor_id"), "negative-asked")
        read = held.drop("asks", "label").join(reach.select("span", "block", mine_.alias("anchors")).distinct(), "block")
        cell = ["span", "anchors"]
        found = asked.groupBy(*cell).cogroup(read.groupBy(*cell)).applyInPandas(
            _read(hard, k, least_percent), "anchor_id long, positive_id long, positive_score long, found_id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    near = stored(best(asking, False, positives), "negative-positives")
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "found_id", "score"))).alias("near"))
    windows = windows.select("anchor_id", F.col("near.found_id").alias("positives"), F.col("near.score").alias("scores"))
    found = best(asking.join(windows, "anchor_id"), True, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Documents and shards are hashed onto one ring. A document belongs to the next
virtual node clockwise; once that node's shard is full it goes on to the next
shard with room. Shards therefore stay balanced, and adding one moves few rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.llm.common import stored

#: Equal pieces of the ring. Only their row counts reach the driver.
SEGMENTS = 65536


def ring(shards: int, nodes: int) -> list[tuple[int, int]]:
    """Virtual nodes as sorted (segment, shard); a shard's nodes do not depend on the other shards."""
    def place(s: int, n: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{s}:{n}".encode()).digest()[:8], "big") % SEGMENTS
    return sorted((place(s, n), s) for s in range(shards) for n in range(nodes))


def fill(counts: np.ndarray, shards: int, nodes: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Pieces (segment, first, last, shard, slot): rows ``first`` to ``last`` (exclusive) of a segment
    go to ``shard`` from ``slot`` on.

    With ``slack`` 0 the shards' row counts differ by one at most; otherwise a
    shard holds up to ``1 + slack`` times the mean.
    """
    total = int(counts.sum())
    if slack:
        room = [int(np.ceil(total / shards * (1 + slack)))] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    points = ring(shards, nodes)
    at = np.searchsorted([p for p, _ in points], np.arange(SEGMENTS)) % len(points)
    used, pieces, waiting = [0] * shards, [], []

    def put(segment: int, first: int, last: int, shard: int) -> int:
        take = min(last - first, room[shard] - used[shard])
        if take:
            pieces.append((segment, first, first + take, shard, used[shard]))
            used[shard] += take
        return first + take

    for segment in map(int, np.flatnonzero(counts)):  # homes first, so that overflow displaces nobody
        n = int(counts[segment])
        if (first := put(segment, 0, n, points[at[segment]][1])) < n:
            waiting.append((segment, first, n))
    for segment, first, last in waiting:
        node = int(at[segment])
        while first < last:
            node = (node + 1) % len(points)
            first = put(segment, first, last, points[node][1])
    return pieces


def shard(docs: DataFrame, shards: int = 16, nodes: int = 64, slack: float = 0.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and slot of every document.

    Returns ``key``'s column, ``size`` (bytes of the text plus one), ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, ... without gaps in each shard). A document's
    place on the ring follows from its key and text, so rows with equal or NULL
    keys spread too; NULL text counts as empty. An empty table gives no rows.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    k = F.col(f"`{key}`")
    rows = stored(docs.select(
        k.alias(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
    ).withColumn("place", F.xxhash64(F.col(key), F.when(F.col(key).isNull(), F.col("text_crc32")))), "shard-sizes")
    rows = rows.withColumn("segment", F.pmod(F.col("place"), F.lit(SEGMENTS)).cast("int"))
    counts = np.zeros(SEGMENTS, dtype=np.int64)
    for r in rows.groupBy("segment").count().collect():  # at most SEGMENTS rows
        counts[r["segment"]] = r["count"]
    pieces = docs.sparkSession.createDataFrame(fill(counts, shards, nodes, slack), "on_segment int, first long, last long, shard int, slot_from long")
    order = Window.partitionBy("segment").orderBy("place", key, "text_crc32", "size")
    rows = rows.withColumn("at", F.row_number().over(order) - 1)
    return rows.join(
        pieces, (F.col("segment") == F.col("on_segment")) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("last"))
    ).select(key, "size", "text_crc32", "shard", (F.col("slot_from") + F.col("at") - F.col("first")).alias("slot"))

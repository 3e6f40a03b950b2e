"""Groups of near-identical documents by MinHash and sequential Bayesian verification.

A document's set holds its distinct five-word shingles. Documents with equal sets
are one entry from the start. For the others:

1. A MinHash signature is cut into bands; entries that agree on a band meet.
2. Their signatures are compared a batch at a time. A pair is dropped as soon as
   the posterior probability that it reaches the threshold is below ``miss``.
3. Entries joined by surviving pairs form loose groups. Only inside those are full
   sets compared, exactly, and the true links give the final groups.

Both comparisons leave out entries that are in one group already, so neither work
nor reported links grow with the square of a group (:mod:`eodlake.llm.meeting`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.common import stored
from eodlake.llm.meeting import Compare, groups_by_meeting, only_bucket, pairs
from eodlake.llm.shingles import set_hash, shingles

HASHES = 100

_rng = np.random.default_rng(20240301)
_FACTOR = _rng.integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_OFFSET = _rng.integers(0, 2**63, HASHES, dtype=np.uint64)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set."""
    low = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(found), 4096):
        values = (found[i : i + 4096, None] * _FACTOR + _OFFSET) >> np.uint64(32)
        low = np.minimum(low, values.min(axis=0).astype(np.uint32))
    return low


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
            "set_hash": [set_hash(s) for s in sets],
            "signature": [signature(s).tobytes() if len(s) else None for s in sets],
        })


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["entry", "component"]].assign(shingles=[shingles(t).view(np.int64) for t in batch["text"]])


def band_rows(threshold: float, miss: float) -> int:
    """Hashes in a band: as many as let a pair at ``threshold`` miss all bands with a probability of ``miss`` at most."""
    return max((r for r in range(1, HASHES + 1) if HASHES % r == 0 and (1 - threshold**r) ** (HASHES // r) <= miss), default=1)


def least_matches(threshold: float, miss: float, batch: int = 20) -> list[tuple[int, int]]:
    """(hashes compared, matches needed) after every batch.

    With a uniform prior, the probability that a pair reaches ``threshold`` after m of h
    matches is that of at most m successes in h + 1 draws at ``threshold``.
    """
    out = []
    for h in range(batch, HASHES + 1, batch):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(h + 1, m) * threshold**m * (1 - threshold) ** (h + 1 - m)
        out.append((h, m))
    return out


def _likely(threshold: float, miss: float) -> Compare:
    """Links entries whose signatures leave the threshold possible."""
    steps = least_matches(threshold, miss)

    def compare(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        s = np.frombuffer(b"".join(part["signature"]), dtype=np.uint32).reshape(len(part), HASHES)
        left, right = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for a, b in pairs(part):
            done, matches = 0, np.zeros(len(a), dtype=np.int64)
            for h, needed in steps:
                matches += (s[a, done:h] == s[b, done:h]).sum(axis=1)
                stay = matches >= needed
                a, b, matches, done = a[stay], b[stay], matches[stay], h
            left.append(a)
            right.append(b)
        return np.concatenate(left), np.concatenate(right)

    return compare


def same_sets(percent: int) -> Compare:
    """Links entries whose full sets (``shingles``) share ``percent`` percent of their union."""
    def compare(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        cell, group, side = (part[c].to_numpy() for c in ("cell", "grp", "side"))
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        left, right = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for first, last in zip(starts, np.r_[starts[1:], len(part)]):
            if last - first < 2:
                continue
            sets = part["shingles"].iloc[first:last].tolist()
            sizes = np.array([len(x) for x in sets], dtype=np.int64)
            owner = np.repeat(np.arange(len(sets)), sizes)
            _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            shared = times[column] > 1
            column, owner = (np.cumsum(times > 1) - 1)[column[shared]], owner[shared]
            order = np.argsort(column, kind="stable")
            column, owner = column[order], owner[order]
            common = np.zeros((len(sets), len(sets)))
            for low in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
                i, j = np.searchsorted(column, [low, low + 8192])
                m = np.zeros((len(sets), 8192), dtype=np.float32)
                m[owner[i:j], column[i:j] - low] = 1
                common += m @ m.T
            a, b = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes[None, :] - common), 1))
            a, b = a + first, b + first
            meet = (group[a] != group[b]) & ((side[a] == 0) | (side[a] != side[b]))
            left.append(a[meet])
            right.append(b[meet])
        return np.concatenate(left), np.concatenate(right)

    return compare


def group_near_copies(docs: DataFrame, percent: int = 85, miss: float = 1e-5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near copies of every document.

    Documents are linked when their sets share ``percent`` percent of their union
    or more. Returns ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id reachable over links, one row per input
    row. Empty and NULL texts have no shingles and stay alone, as do rows with a
    NULL id. Rows that repeat an id are compared by their own texts.
    """
    docs = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows = stored(docs.mapInPandas(_sketch, "doc_id long, n_shingles long, set_hash binary, signature binary"), "near-sketches")
    firsts = stored(rows.where("set_hash IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_hash").agg(F.min("doc_id").alias("entry")), "near-sets")
    entries = rows.join(firsts.withColumnRenamed("set_hash", "of_set"), (F.col("doc_id") == F.col("entry")) & (F.col("set_hash") == F.col("of_set")))
    entries = stored(entries.select("entry", "set_hash", "signature").dropDuplicates(["entry", "set_hash"]).select("entry", "signature"), "near-entries")

    size = band_rows(percent / 100, miss)
    buckets = F.transform(F.sequence(F.lit(0), F.lit(HASHES // size - 1)), lambda band: F.struct(
        F.xxhash64(band, F.substring("signature", band * size * 4 + 1, F.lit(size * 4))).alias("bucket"), (band < 3).alias("early")))
    loose = groups_by_meeting(entries.withColumn("buckets", buckets), _likely(percent / 100, miss))

    texts = docs.join(loose, F.col("doc_id") == F.col("node")).select(F.col("doc_id").alias("entry"), "component", "text")
    whole = stored(texts.mapInPandas(_full_sets, "entry long, component long, shingles array<long>"), "near-full-sets")
    groups = groups_by_meeting(whole.select("entry", "shingles", only_bucket("component")), same_sets(percent))

    named = stored(firsts.join(groups, F.col("entry") == F.col("node"), "left").select(
        F.col("set_hash").alias("of_set"), F.coalesce("component", "entry").alias("group_id")), "near-named")
    return rows.join(named, F.col("set_hash") == F.col("of_set"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of every group: the one with the smallest id.

    Documents without words and rows with a NULL id always stay. Rows that repeat
    a kept id count as that document and stay with it.
    """
    groups = group_near_copies(docs, percent, key=key, text=text)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, docs[key] == gone["doc_id"], "left_anti")

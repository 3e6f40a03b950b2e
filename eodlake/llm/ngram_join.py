"""Documents that share nearly all their word n-grams: an exact similarity join with prefix filtering.

Two sets can only reach the threshold when each holds all but a few members of the
other, and when they share one of the first members in any common order. So:

1. In a quarter of all n-grams, chosen by hash, those of a single text are counted. A
   text with more of them than the threshold lets it lack has no partner and is left out.
2. The remaining texts order their n-grams from rare to common. Their first ones, the
   prefix, are the buckets in which texts meet.
3. Texts that meet are candidates unless their sizes (length filter), their places in the
   order (positional filter) or the n-grams counted by hash range (suffix filter) rule it out.
4. Candidates hang together in loose groups. Inside those, full sets are compared, each pair once.

All filters are exact: they drop no pair that reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.llm.common import stored
from eodlake.llm.meeting import Compare, groups_by_meeting, only_bucket, pairs
from eodlake.llm.near_copies import same_sets
from eodlake.llm.shingles import set_hash, shingles

CELLS = 64  # hash ranges in which the suffix filter counts n-grams


def may_lack(n: Column, percent: int) -> Column:
    """How many of ``n`` members a partner's set may lack."""
    return F.floor(n * (100 - percent) / 100).cast("long")


def _sketch(width: int):
    """Size and digest of every set, and its n-grams whose hash is divisible by four."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": np.array([len(s) for s in sets], dtype=np.int64),
                "set_hash": [set_hash(s) for s in sets],
                "quarter": [s[s % np.uint64(4) == 0].view(np.int64) for s in sets],
            })

    return run


def _full(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch["text"]]
            yield pd.DataFrame({
                "set_hash": [set_hash(s) for s in sets],
                "n": np.array([len(s) for s in sets], dtype=np.int64),
                "cells": [np.bincount(s >> np.uint64(58), minlength=CELLS).astype(np.int32).tobytes() for s in sets],
                "shingles": [s.view(np.int64) for s in sets],
            })

    return run


def candidates(percent: int) -> Compare:
    """Links texts that meet in a prefix n-gram and pass the length, positional and suffix filters.

    The positional bound holds for the first n-gram that two prefixes share. Every pair meets
    there, so a pair that is turned away in a later one is not lost.
    """
    def compare(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        n, at = part["n"].to_numpy(), part["at"].fillna(0).to_numpy()  # without a common n-gram to go by, no bound from places
        cells = np.frombuffer(b"".join(part["cells"]), dtype=np.int32).reshape(len(part), CELLS)
        left, right = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for a, b in pairs(part):
            both = n[a] + n[b]
            needed = -(-percent * both // (100 + percent))  # common n-grams at the threshold, rounded up
            ahead = np.minimum(n[a] - at[a], n[b] - at[b])  # this one and all that follow
            stay = (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])) & (ahead >= needed)
            a, b, most = a[stay], b[stay], (both - 2 * needed)[stay]
            stay = np.abs(cells[a] - cells[b]).sum(axis=1) <= most
            left.append(a[stay])
            right.append(b[stay])
        return np.concatenate(left), np.concatenate(right)

    return compare


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams of every set as its ``buckets``, with ``at``, the number of its n-grams that come before.

    N-grams of a single set come first; they fill places but are no buckets.
    """
    grams = sets.select("entry", "n", F.explode("shingles").alias("bucket"))
    counts = grams.groupBy(F.xxhash64("bucket").alias("h"), F.col("bucket").alias("gram")).agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = grams.join(counts.select("gram", "sets"), F.col("bucket") == F.col("gram"))
    mine = Window.partitionBy("entry")
    placed = shared.withColumn("single", F.col("n") - F.count(F.lit(1)).over(mine)).withColumn(
        "rank", F.row_number().over(mine.orderBy("sets", "bucket")) - 1)
    return placed.withColumn("at", F.col("single") + F.col("rank")).where(F.col("at") <= may_lack(F.col("n"), percent)).groupBy("entry").agg(
        F.collect_list(F.struct("bucket", (F.col("rank") < 2).alias("early"), "at")).alias("buckets"))


def group_by_ngrams(docs: DataFrame, percent: int = 90, width: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of documents that every document is linked with, directly or through others.

    Documents are linked when their sets of distinct ``width``-word n-grams share ``percent``
    percent of their union or more. Returns ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id of the group, one row per input row. Empty and NULL texts
    have no n-grams and stay alone, as do rows with a NULL id. Equal sets are one entry from the
    start. Rows that repeat an id are compared by their own texts.
    """
    docs = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows = stored(docs.mapInPandas(_sketch(width), "doc_id long, n_shingles long, set_hash binary, quarter array<long>"), "ngram-sketches")
    usable = rows.where("set_hash IS NOT NULL AND doc_id IS NOT NULL")
    # Numbered when written, so that the numbers stay.
    entries = stored(usable.groupBy("set_hash").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n")).select(
        F.monotonically_increasing_id().alias("entry"), "first", "n", F.col("set_hash").alias("of_set")), "ngram-sets")

    own = usable.join(entries, (F.col("doc_id") == F.col("first")) & (F.col("set_hash") == F.col("of_set")))
    single = own.select("entry", F.explode("quarter").alias("gram")).groupBy("gram").agg(F.min("entry").alias("low"), F.max("entry").alias("high")).where("low = high")
    alone = single.groupBy(F.col("low").alias("lonely")).agg(F.count(F.lit(1)).alias("single"))
    left = entries.join(alone, F.col("entry") == F.col("lonely"), "left").where(F.coalesce("single", F.lit(0)) <= may_lack(F.col("n"), percent))
    left = stored(left.select("entry", "first", "of_set"), "ngram-partners")

    texts = docs.join(left.select("first").distinct(), F.col("doc_id") == F.col("first")).select("text")
    sets = texts.mapInPandas(_full(width), "set_hash binary, n long, cells binary, shingles array<long>")
    sets = stored(sets.join(left, F.col("set_hash") == F.col("of_set")).dropDuplicates(["entry"]).select("entry", "n", "cells", "shingles"), "ngram-full-sets")
    meeting = stored(sets.select("entry", "n", "cells").join(prefixes(sets, percent), "entry"), "ngram-prefixes")
    loose = groups_by_meeting(meeting, candidates(percent))
    groups = groups_by_meeting(sets.join(loose, F.col("entry") == F.col("node")).select("entry", "shingles", only_bucket("component")), same_sets(percent))

    named = entries.join(groups, F.col("entry") == F.col("node"), "left").withColumn("grp", F.coalesce("component", "entry"))
    lowest = named.groupBy(F.col("grp").alias("of")).agg(F.min("first").alias("group_id"))
    named = stored(named.join(lowest, F.col("grp") == F.col("of")).select("of_set", "group_id"), "ngram-named")
    return rows.join(named, F.col("set_hash") == F.col("of_set"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"))

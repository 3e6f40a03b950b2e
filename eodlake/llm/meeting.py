"""Groups of entries that hang together through shared buckets.

Entries meet in buckets, and some of those that meet are linked. A bucket may hold
a large part of all entries, so neither its pairs nor their links can be listed.
Instead, groups grow in turns, and whatever lies in one group already is left out:

1. A few large buckets per entry are cut into blocks at random. Links inside the blocks
   join most of a group of similar entries.
2. In buckets that hold several groups, the members of all but the largest one meet each
   other and one block of the largest. Small buckets are done after this turn.
3. In large buckets that are still mixed, those members meet each other across blocks. What is
   left to compare with a largest group meets all of it, once, however many buckets they share.

So every two entries of different groups that share a bucket have met in the end. Tasks
report at most one link for each group that they see.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.llm.common import stored
from eodlake.operators.graph import connected_components, hang_together

#: Gives the row positions (a, b) of linked pairs among rows of the same ``cell``.
Compare = Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]


def pairs(part: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that must be compared: same ``cell``, different groups, and a visitor with a host where there are visitors.

    Rows are sorted by cell, so partners lie 1, 2, ... rows further on; one item for each distance.
    """
    cell, group, side = (part[c].to_numpy() for c in ("cell", "grp", "side"))
    for shift in range(1, len(part)):
        a = np.flatnonzero(cell[:-shift] == cell[shift:])
        if not len(a):
            return
        b = a + shift
        meet = (group[a] != group[b]) & ((side[a] == 0) | (side[a] != side[b]))
        yield a[meet], b[meet]


def _report(compare: Compare) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Runs ``compare`` on whole cells of a sorted partition and reports which groups hang together."""
    def linked(part: pd.DataFrame) -> pd.DataFrame:
        a, b = compare(part)
        ids, group = np.unique(part["grp"].to_numpy(), return_inverse=True)
        root = hang_together(len(ids), group[a], group[b])
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None or not len(rest) else pd.concat([rest, batch], ignore_index=True)
            if not len(rest):
                continue
            cells = rest["cell"].to_numpy()
            cut = int(np.flatnonzero(cells != cells[-1])[-1]) + 1 if cells[0] != cells[-1] else 0
            if cut:
                yield linked(rest.iloc[:cut].reset_index(drop=True))
                rest = rest.iloc[cut:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield linked(rest)

    return run


def only_bucket(column: str) -> Column:
    """``buckets`` of entries that lie in a single one."""
    return F.array(F.struct(F.col(column).alias("bucket"), F.lit(True).alias("early"))).alias("buckets")


def groups_by_meeting(entries: DataFrame, compare: Compare, block: int = 128) -> DataFrame:
    """The group of every linked entry, as ``node`` and ``component`` (the smallest entry of the group).

    ``entries`` is a stored table with ``entry`` (long), ``buckets`` and what ``compare`` needs. ``buckets`` is an
    array of structs with ``bucket`` (long), ``early`` (whether it takes part in the first turn; a few for each
    entry are enough) and any facts about the entry in that bucket; these are NULL where whole groups are
    compared. ``compare`` gets rows sorted by ``cell`` and returns the linked ones of the pairs that
    :func:`pairs` lists. Entries must not be NULL.
    """
    groups = None
    facts = entries.drop("buckets")
    every_bucket = entries.select("entry", F.inline("buckets"))
    shared = stored(every_bucket.groupBy(F.col("bucket").alias("of")).agg(F.count(F.lit(1)).alias("total")).where("total > 1"), "shared")
    # Most buckets hold a single entry. From here on, only the others and their entries count.
    meeting = every_bucket.join(shared, F.col("bucket") == F.col("of")).groupBy("entry").agg(
        F.collect_list(F.struct(*[c for c in every_bucket.columns if c != "entry"])).alias("buckets"))
    named = stored(meeting.withColumn("grp", F.col("entry")), "meeting")

    def renamed() -> DataFrame:
        """Entries with their buckets and their group so far; stored, as each turn reads them several times."""
        of = named.select("entry", "buckets").join(groups, F.col("entry") == F.col("node"), "left")
        return stored(of.select("entry", "buckets", F.coalesce("component", "entry").alias("grp")), "meeting")

    def members() -> DataFrame:
        return named.select("entry", "grp", F.inline("buckets"))

    def joined(rows: DataFrame) -> DataFrame:
        """``groups`` and the links found among ``rows``."""
        ready = rows.join(facts, "entry").repartition("cell").sortWithinPartitions("cell")
        more = stored(connected_components(ready.mapInPandas(_report(compare), "a long, b long")), "groups")
        if groups is None:
            return more
        further = more.select(F.col("node").alias("of"), F.col("component").alias("to"))
        merged = groups.join(further, F.col("component") == F.col("of"), "left").select("node", F.coalesce("to", "component").alias("component"))
        return stored(merged.unionByName(more.join(groups, "node", "left_anti")), "groups")

    def mixed() -> DataFrame:
        """Buckets with several groups: ``of``, the largest group as ``main``, all members and those of other groups as ``guests``."""
        sizes = members().groupBy("bucket", "grp").agg(F.count(F.lit(1)).alias("n"))
        found = sizes.groupBy(F.col("bucket").alias("of")).agg(
            F.max_by("grp", F.struct("n", "grp")).alias("main"), F.sum("n").alias("total"), (F.sum("n") - F.max("n")).alias("guests"), F.count(F.lit(1)).alias("groups"))
        return stored(found.where("groups > 1").drop("groups"), "mixed")

    def blocks(count: str) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.col(count) / block)).cast("long")

    def dealt(count: str, salt: str = "of") -> Column:
        """The block of an entry among those that ``count`` rows fill."""
        return F.pmod(F.xxhash64("entry", salt), blocks(count))

    def every(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), blocks(count) - 1)

    large = shared.where(F.col("total") > block)
    spread = not large.isEmpty()
    if spread:
        first = members().where("early").join(large, F.col("bucket") == F.col("of"))
        groups = joined(first.withColumn("cell", F.xxhash64("of", dealt("total"))).withColumn("side", F.lit(0)).drop("bucket", "early", "of", "total"))
        named = renamed()

    guest = F.col("grp") != F.col("main")
    all_meet = F.col("total") <= block
    met = members().join(mixed(), (F.col("bucket") == F.col("of")) & (guest | all_meet | (dealt("total") == 0)))
    cells = F.when(all_meet, F.array(F.lit(0).cast("long"))).when(guest, F.array(dealt("guests"))).otherwise(every("guests"))
    met = met.withColumn("at_block", F.explode(cells)).withColumn("cell", F.xxhash64("of", "at_block")).withColumn("side", F.lit(0))
    groups = joined(met.drop("bucket", "early", "of", "main", "total", "guests", "at_block"))
    if not spread:
        return groups

    named = renamed()
    rest = members().join(mixed().where(F.col("total") > block), (F.col("bucket") == F.col("of")) & guest)
    rest = stored(rest, "guests")
    if rest.isEmpty():
        return groups
    among = rest.withColumn("own", dealt("guests")).withColumn("other", F.explode(every("guests"))).withColumn(
        "cell", F.xxhash64("of", F.least("own", "other"), F.greatest("own", "other"))).withColumn("side", F.lit(0))
    among = among.drop("bucket", "early", "of", "main", "total", "guests", "own", "other")

    visits = rest.select("entry", "grp", "main").distinct()
    hosts = named.select("entry", "grp").join(visits.select(F.col("main").alias("grp")).distinct(), "grp")
    sizes = visits.groupBy(F.col("main").alias("of")).agg(F.count(F.lit(1)).alias("guests")).join(
        hosts.groupBy(F.col("grp").alias("of")).agg(F.count(F.lit(1)).alias("total")), "of")
    asking = visits.join(sizes, F.col("main") == F.col("of")).withColumn("i", dealt("guests")).withColumn("j", F.explode(every("total"))).withColumn("side", F.lit(1))
    asked = hosts.join(sizes, F.col("grp") == F.col("of")).withColumn("j", dealt("total")).withColumn("i", F.explode(every("guests"))).withColumn("side", F.lit(2))
    columns = ["entry", "grp", F.xxhash64("of", "i", "j").alias("cell"), "side"]
    return joined(among.unionByName(asking.select(*columns).unionByName(asked.select(*columns)), allowMissingColumns=True))

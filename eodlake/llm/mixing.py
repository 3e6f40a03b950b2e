"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Documents first receive the whole
copies that everyone in the source is sure of; the remainder is filled by a
random sample: documents are ranked by their random odds divided by their
inclusion odds, and taken from the top until the source's words are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.llm.common import SPACE, let, stored, words


def word_count(text: Column) -> Column:
    """Number of words; NULL text has none."""
    spaced = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    return (F.size(F.split(spaced, SPACE)) - 2).cast("long")


def variety(text: Column) -> Column:
    """A preference for texts that repeat themselves little: from 0.75, for hardly any distinct words, to 1.25 when all are."""
    share = let(F.transform(words(text), lambda w: F.xxhash64(w)), lambda w: F.try_divide(F.size(F.array_distinct(w)), F.size(w)))
    return F.lit(0.75) + F.coalesce(share, F.lit(0.0)) / 2


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target words per source (one row each; NULL is a source, ordered last).

    ``sizes`` has ``source`` and ``size``. Sources in code-point order take the
    ``weights`` in turn and share ``share`` times all words; no target exceeds
    ``most`` times its source's words, and what a capped source cannot take is
    shared again among the others by weight. That settles at
    ``min(cap, level * weight)`` for one common level, found from running sums
    over the sources sorted by cap per weight. The windows are unpartitioned:
    they hold one row per source, never documents.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    per = per.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    per = per.withColumn("cap", F.col("source_size") * float(most))
    w = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    per = per.withColumn("level", left / weight_left)
    return per.withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight"))).select("source", "source_size", "target")


def mix(docs: DataFrame, keep: list[str], weights: list[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        text: str = "text", source: str = "source", key: str = "doc_id", preference: str | Column | None = None, seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc`` (a struct of the ``keep`` columns), ``source``, ``size``
    (words), ``source_size``, ``target`` and ``copies`` (0 up to ``most``,
    rounded up), one row per input row. ``preference`` is an optional positive
    column, or its name, that makes some documents likelier than others of their
    source, such as :func:`variety`; without it all documents of a source are alike. The draw depends on
    the key, the text and ``seed`` only, so reruns agree. Taken words miss the
    target by at most about half a document. Empty documents (and NULL texts)
    have size 0 and take nothing; a NULL source is a source of its own.
    """
    t = F.col(f"`{text}`")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{key}`"), t), 11).cast("double") + 0.5) / float(2**53)
    liking = F.lit(1.0) if preference is None else F.coalesce((F.col(f"`{preference}`") if isinstance(preference, str) else preference).cast("double"), F.lit(1.0))
    rows = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{source}`").alias("source"), word_count(t).alias("size"),
        draw.alias("draw"), liking.alias("liking"),
    ), "mix-sizes")
    per = source_targets(rows, list(weights), share, most).withColumnRenamed("source", "of")
    liked = rows.groupBy(F.col("source").alias("of_liked")).agg(
        F.sum(F.col("size") * F.col("liking")).alias("liked_size"), F.count(F.lit(1)).alias("docs"))
    per = stored(per.join(liked, F.col("of").eqNullSafe(F.col("of_liked"))).drop("of_liked"), "mix-targets")

    expected = F.when(F.col("liked_size") > 0, F.least(F.lit(float(most)), F.col("target") * F.col("liking") / F.col("liked_size"))).otherwise(0.0)
    rows = rows.join(per, F.col("source").eqNullSafe(F.col("of"))).withColumn("expected", expected)
    rows = rows.withColumn("whole", F.floor("expected").cast("int"))
    chance = F.least(F.greatest(F.col("expected") - F.col("whole"), F.lit(1e-9)), F.lit(1 - 1e-9))
    ratio = F.col("draw") / (1 - F.col("draw")) * (1 - chance) / chance
    # Odds mapped to (0, 1) around the source's usual odds, cut into about sqrt(documents) steps,
    # so that neither one step nor the list of steps is large for any source.
    usual = F.least(F.greatest(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)) % 1, F.lit(1e-6)), F.lit(1 - 1e-6))
    scaled = ratio * usual / (1 - usual)
    rows = rows.withColumn("rank_key", scaled / (1 + scaled))
    rows = rows.withColumn("step", F.floor(F.col("rank_key") * F.ceil(F.sqrt("docs"))).cast("long"))

    steps = rows.groupBy("of", "step").agg(F.sum("size").alias("step_size"), F.sum(F.col("size") * F.col("whole")).alias("sure"))
    by_source = Window.partitionBy("of")
    running = by_source.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = stored(steps.select(
        F.col("of").alias("step_of"), F.col("step").alias("step_no"), "step_size",
        F.coalesce(F.sum("step_size").over(running), F.lit(0)).alias("before"), F.sum("sure").over(by_source).alias("sure"),
    ), "mix-steps")
    rows = rows.join(steps, F.col("of").eqNullSafe(F.col("step_of")) & (F.col("step") == F.col("step_no")))
    room = F.col("target") - F.col("sure") - F.col("before")
    inside = Window.partitionBy("of", "step").orderBy("rank_key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only the step in which the target is reached needs its documents in order.
    cut = (room > 0) & (room < F.col("step_size"))
    out = ["doc", "source", "size", "source_size", "target"]
    easy = rows.where(~cut).select(*out, (F.col("whole") + (room >= F.col("step_size")).cast("int")).alias("copies"))
    close = rows.where(cut).withColumn("middle", F.sum("size").over(inside) - F.col("size") / 2)
    close = close.select(*out, (F.col("whole") + (F.col("middle") <= room).cast("int")).alias("copies"))
    return easy.unionByName(close).withColumn("copies", F.when(F.col("size") > 0, F.least(F.col("copies"), F.lit(int(-(-most // 1))))).otherwise(0))

"""Quality rules judged per document and per host.

Every document is measured against simple rules. Failures are then counted by
host, each host's failure rate is shrunk towards the overall rate with an
empirical beta prior (so that a host with three pages is not judged by three
pages alone), and the host's verdict is joined back to its documents:

* a document that passes every rule always stays, whatever its host's rate;
* a borderline document fails a single soft rule (symbols, capitals, repeated lines,
  word length) by less than twice its limit. It stays only on a host whose shrunk rate is
  ``trust`` times the overall rate or less;
* a document that fails a hard rule (too short, mostly repeated), or soft ones clearly, always goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.llm.common import let, stored, words


def _repeated_words(w: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``w``."""
    windows = F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.size(w) - 2)

    def covered(keys: Column) -> Column:
        by_key = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        starts = let(by_key, lambda s: F.transform(
            F.filter(F.transform(s, lambda x, j: F.struct(
                x["i"].alias("i"),
                ((F.get(s, j - 1)["k"] == x["k"]) | F.coalesce(F.get(s, j + 1)["k"] == x["k"], F.lit(False))).alias("again"))),
                lambda x: x["again"]),
            lambda x: x["i"]))
        # Each window adds the words that the window before it did not cover.
        zero = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(
            F.sort_array(starts), zero,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    return F.when(F.size(w) < 4, F.lit(0)).otherwise(
        let(windows, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0)).otherwise(covered(k))))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use; NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
        return let(line_counts, lambda x: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            x["dup"].cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            x["n"].cast("long").alias("n_lines"),
            F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        ))

    return let(words(text), of)


def hard_failure(m: Column) -> Column:
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def soft_failures(m: Column, slack: int = 1) -> Column:
    """How many soft rules a document breaks, at limits ``slack`` times as wide."""
    broken = [
        10 * m["n_symbols"] > slack * m["n_words"],
        2 * m["n_capitals"] > slack * m["word_chars"],
        2 * m["n_dup_lines"] > slack * m["n_lines"],
        m["word_chars"] > slack * 20 * m["n_words"],
    ]
    return sum((F.coalesce(x, F.lit(False)).cast("int") for x in broken), F.lit(0))


def host_rates(rows: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk by a beta prior fitted to all hosts.

    ``rows`` has ``host`` and the boolean ``failed``. The prior's mean is the
    overall rate; its strength follows from how much host rates vary beyond
    sampling noise (method of moments). Hosts that vary no more than chance
    all get the overall rate, which is also returned, as ``overall``.
    """
    hosts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("f"))
    total = hosts.agg(
        (F.sum("f") / F.sum("n")).alias("mean"), F.sum("n").alias("docs"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("f") * F.col("f") / F.col("n")).alias("squares"),
    ).first()
    if not total["docs"]:
        return hosts.select("host", F.lit(0.0).alias("rate"), F.lit(0.0).alias("overall"))
    mean, noise = total["mean"], total["mean"] * (1 - total["mean"])
    # Weighted spread of host rates around the mean, less what chance alone gives.
    spread = total["squares"] / total["docs"] - mean**2 - noise * (total["hosts"] - 1) / total["docs"]
    if spread <= 0:
        return hosts.select("host", F.lit(float(mean)).alias("rate"), F.lit(float(mean)).alias("overall"))
    strength = max(noise / spread - 1, 0.0)
    return hosts.select("host", ((F.col("f") + strength * mean) / (F.col("n") + strength)).alias("rate"), F.lit(float(mean)).alias("overall"))


def judge(docs: DataFrame, keep: list[str], text: str = "text", host: str = "source",
          trust: float = 0.5) -> DataFrame:
    """Every document with its measures and verdict.

    Returns the columns ``doc`` (a struct of the ``keep`` columns), ``measures``
    (see :func:`measures`), ``base_failed``, ``host_rate`` and ``kept``, one row
    per input row, repeated rows included. NULL text counts as empty and fails;
    documents with a NULL host form one host. Texts are read once: measures are
    stored with the ``keep`` columns before hosts are counted.
    """
    m = F.col("measures")
    rows = stored(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), F.col(f"`{host}`").alias("host"), measures(F.col(f"`{text}`")).alias("measures")),
        "quality-measures",
    ).withColumns({"base_failed": hard_failure(m), "soft_failed": soft_failures(m) > 0})
    hosts = host_rates(rows.select("host", (F.col("base_failed") | F.col("soft_failed")).alias("failed"))).withColumnRenamed("host", "judged_host")
    hosts = stored(hosts, "quality-hosts")  # so that the join knows how small they are
    borderline = (soft_failures(m) == 1) & (soft_failures(m, slack=2) == 0)
    trusted = F.col("rate") <= trust * F.col("overall")
    return rows.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left").select(
        "doc", "measures", "base_failed", F.col("rate").alias("host_rate"),
        (~F.col("base_failed") & (~F.col("soft_failed") | (borderline & trusted))).alias("kept"),
    )

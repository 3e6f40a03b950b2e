"""Allow and block rules for web addresses, matched through hashed expressions.

An address is expanded into every pair of a host suffix and a path prefix that
ends in a slash, as far as the longest rules reach. Rules are stored under the same kind of expression, so one
equi-join on a four-byte hash prefix finds the candidates; full digests and the
rest of the rule's path confirm them, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules written in code as a table of ``host``, ``path`` and ``verdict``."""
    rows = [F.struct(*[F.lit(v).alias(n) for v, n in zip(r, ("host", "path", "verdict"))]) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_of(url: Column) -> Column:
    """Lower-cased (A to Z) text between ``://`` and the path, query or fragment; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path as written, up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column, most: int) -> Column:
    """The host's last 1, 2, ... labels, up to ``most``."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(most)), lambda k: F.call_function("substring_index", host, F.lit("."), -k)))


def _folders(path: Column, most: int) -> Column:
    """The empty prefix of the path and those that end in its first, second, ... slash, up to ``most``."""
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    return F.transform(F.sequence(F.lit(0), F.least(slashes, F.lit(most))), lambda k: F.when(k == 0, F.lit("")).otherwise(
        F.concat(F.call_function("substring_index", path, F.lit("/"), k), F.lit("/"))))


def _digest(host: Column, folder: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("\n", host, folder), 256))


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 4)


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """The rule and verdict for every address.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    its host and all subdomains when the address's path starts with the rule's
    path. The rule with the longest host and path together wins, then the longer
    host, then block; rules with a NULL host, path or verdict are ignored. Without
    a rule the verdict is ``otherwise`` and ``rule`` is NULL. NULL addresses and
    those without ``://`` have an empty host and path.

    Returns ``doc`` (a struct of the ``keep`` columns), ``host``, ``path``, ``rule``
    and ``verdict``, one row per input row. Each distinct address is judged once.
    """
    u = F.col(f"`{url}`")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), host_of(u).alias("host"), path_of(u).alias("path"))
    keyed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull()).select(
        F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
    ).withColumn("rule_digest", _digest(F.col("rule_host"), F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)))
    keyed = keyed.withColumn("rule_key", _short(F.col("rule_digest")))

    # No rule can match a longer suffix or a deeper folder than those of the longest rules.
    reach = keyed.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"), F.max(F.size(F.split("rule_path", "/")) - 1).alias("slashes")).first()
    wanted = rows.select("host", "path").where(F.col("host") != "").distinct()
    tried = wanted.withColumn("suffix", F.explode(_suffixes(F.col("host"), reach["labels"] or 1))).withColumn("folder", F.explode(_folders(F.col("path"), reach["slashes"] or 0)))
    tried = tried.withColumn("digest", _digest(F.col("suffix"), F.col("folder"))).withColumn("key", _short(F.col("digest")))
    hits = tried.join(keyed, F.col("key") == F.col("rule_key")).where(
        (F.col("digest") == F.col("rule_digest")) & F.startswith(F.col("path"), F.col("rule_path")))
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("both"), F.length("rule_host").alias("host"), (F.col("rule_verdict") == "block").alias("block"))
    verdicts = hits.groupBy(F.xxhash64("host", "path").alias("address"), F.col("host").alias("judged_host"), F.col("path").alias("judged_path")).agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")), rank).alias("best"))
    return rows.join(verdicts, (F.col("host") == F.col("judged_host")) & (F.col("path") == F.col("judged_path")), "left").select(
        "doc", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))

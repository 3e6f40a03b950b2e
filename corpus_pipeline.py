"""From raw documents to token ids: the stages of a training corpus.

Every stage takes ``(spark, docs, root)`` and returns a table. All but the last
keep the columns of ``docs``; ``run`` applies them in turn and writes each result
to the cluster's shared folder, so that a later stage starts from a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm import mixing, near_copies, personal, pieces, quality
from eodlake.llm.common import stored
from eodlake.session import ship_package


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs, docs.columns).where("kept").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies (80 percent of their shingles shared): the one with the smallest id."""
    ship_package(spark)
    return near_copies.drop_near_copies(docs, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    found = personal.find_personal_data(docs, docs.columns)
    text = personal.mask(F.col("doc.text"), F.sort_array(F.concat("seeds", "found")))
    new = {"text": text, "n_chars": F.when(F.col("doc.n_chars").isNotNull(), F.length(text)).cast("long")}
    return found.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; texts that repeat themselves little are likelier."""
    mixed = mixing.mix(docs, docs.columns, preference=mixing.variety(F.col("text"))).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def to_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    ship_package(spark)
    both = docs.select("doc_id", "lang", "source", "text", pieces.round_trip(F.col("text")).alias("both"))
    return both.select("*", "both.*").select(
        "doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("reversible"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", to_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

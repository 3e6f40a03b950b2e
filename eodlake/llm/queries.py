"""The text operators over whole tables: named jobs of ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm import licenses, mixing, near_copies, neighbours, ngram_join, personal, pieces, quality, sharding, url_rules, vector_codes
from eodlake.llm.common import stored
from eodlake.session import ship_package

#: Rules of the crawl by host, path and verdict.
CRAWL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digests of format matches, and all spans."""
    found = personal.find_personal_data(read(spark, root, "documents").select("doc_id", "text"), ["doc_id"])
    counts = [personal.count_kind(F.col("seeds"), k).alias(f"n_{k}") for k in personal.KINDS]
    return found.select(
        "doc.doc_id", *counts, F.sha2(personal.listed(F.col("seeds")), 256).alias("base_sha256"),
        personal.listed(F.sort_array(F.concat("seeds", "found"))).alias("spans"), F.size("found").cast("long").alias("n_found"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled address."""
    judged = url_rules.judge_urls(read(spark, root, "pages"), url_rules.rule_table(spark, CRAWL_RULES), ["page_id"])
    return judged.select("doc.page_id", "host", "path", "rule", "verdict")


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded: number of ids and digests of ids and decoded text."""
    docs = read(spark, root, "documents").select("doc_id", pieces.round_trip(F.col("text")).alias("both")).select("doc_id", "both.*")
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document; varied texts are likelier."""
    mixed = mixing.mix(read(spark, root, "documents"), ["doc_id"], preference=mixing.variety(F.col("text")))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one document kept of each."""
    groups = near_copies.group_near_copies(read(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document, and the families they name."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, licenses.train(licenses.background_paragraphs(docs)), ["doc_id"])
    return found.select("doc.doc_id", F.sort_array(F.array_distinct(F.col("notices.family"))).alias("families"), "notices")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return neighbours.search(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def even_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards whose document counts differ by one at most."""
    rows = sharding.shard(read(spark, root, "documents"), shards=16)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = quality.judge(read(spark, root, "documents"), ["doc_id"])
    return judged.select(
        "doc.doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "host_rate")


def ngram_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share nine tenths of their three-word n-grams, as groups."""
    return ngram_join.group_by_ngrams(read(spark, root, "documents"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four bytes, with its squared error and that of all rows of its label."""
    coded, books = vector_codes.encode(read(spark, root, "embeddings"))
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))

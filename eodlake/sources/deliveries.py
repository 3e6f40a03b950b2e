"""Delivered end-of-day files: the archive catalogue, their lines and the sector map.

Deliveries arrive as zip archives of CSV files. Upstream they are unpacked
into two tables: one row per archive member (``bar_files``) and one row per
CSV data line (``bar_lines``), with every field kept as the text that was
written. Columns are already aligned by header name, so files with reordered,
missing or extra columns line up; a field is NULL when its file's header
lacks the column.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions.columns import checked_number, is_number_text, number_value
from eodlake.schemas import DECLARED_COLUMNS, NUMERIC_COLUMNS, line_column


@dataclass(frozen=True)
class Deliveries:
    """The three delivered tables, read lazily."""

    files: DataFrame
    lines: DataFrame
    sector_map: DataFrame


def read_deliveries(spark: SparkSession, root: str) -> Deliveries:
    """Open ``bar_files``, ``bar_lines`` and ``sector_map`` Parquet tables under ``root``."""
    root = root.rstrip("/")
    return Deliveries(
        files=spark.read.parquet(f"{root}/bar_files.parquet"),
        lines=spark.read.parquet(f"{root}/bar_lines.parquet"),
        sector_map=spark.read.parquet(f"{root}/sector_map.parquet"),
    )


def is_read_file(file_name) -> F.Column:
    """Members that ingestion reads: top-level ``*.csv`` files (not ``backup/...``)."""
    return file_name.endswith(".csv") & ~file_name.contains("/")


def read_members(files: DataFrame) -> DataFrame:
    """Archive members that ingestion reads: top-level CSV files with a header."""
    return files.where(F.col("header").isNotNull() & is_read_file(F.col("file_name")))


def lines_read(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the read members, with the archive and arrival time of their file.

    The file-name test is applied to the line table too, so it reaches the
    Parquet scan; the member join is a plain equi-join that Spark broadcasts
    when the catalogue is small and shuffles (with AQE skew splitting) when
    it is not.
    """
    members = read_members(files).select("member_id", "archive_name", "received_at")
    return lines.where(is_read_file(F.col("file_name"))).join(members, "member_id")


def lines_of_read_members(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the read members, without their file's archive and arrival.

    Nearly every top-level CSV file has a header. Only the few without one are
    looked up, so the lines need not be shuffled against the whole catalogue.
    """
    unread = files.where(F.col("header").isNull() & is_read_file(F.col("file_name"))).select("member_id")
    return lines.where(is_read_file(F.col("file_name"))).join(unread, "member_id", "left_anti")


def raw_from_lines(read: DataFrame) -> DataFrame:
    """Raw price rows from read lines that carry their file's provenance.

    ``Date``, ``Symbol`` and the undeclared ``Series`` stay text. The twelve
    numeric columns are coerced to double; text that is not a plain decimal
    number ('-', 'NaN', '1,234', empty) becomes NULL. Provenance columns
    (member, archive, file, line number, arrival time) are carried along, as are
    the ``other_fields`` of files with undeclared columns.
    Row-local, so it serves batch and streaming input alike.
    """
    keep = [c for c in ("member_id", "archive_name", "file_name", "line_no", "received_at", "other_fields") if c in read.columns]
    text = [F.col(line_column(h)).alias(h) for h in DECLARED_COLUMNS[:2]]
    # Two projection levels: Spark keeps them apart because the second
    # refers to each cast twice, so every field is cast exactly once.
    parsed = read.select(
        *keep, *text, F.col("raw_series").alias("Series"),
        *[number_value(line_column(h)).alias(f"_v{i}") for i, h in enumerate(NUMERIC_COLUMNS)],
        *[is_number_text(line_column(h)).alias(f"_ok{i}") for i, h in enumerate(NUMERIC_COLUMNS)],
    )
    return parsed.select(
        *keep, *DECLARED_COLUMNS[:2], "Series",
        *[checked_number(f"_ok{i}", f"_v{i}").alias(h) for i, h in enumerate(NUMERIC_COLUMNS)],
    )


def ingest_raw_files(files: DataFrame, lines: DataFrame, with_arrival: bool = True) -> DataFrame:
    """Raw price rows: one per line of the read members, under the CSV header names.

    ``with_arrival`` adds each file's archive and arrival time, which costs a join
    with the whole catalogue.
    """
    return raw_from_lines((lines_read if with_arrival else lines_of_read_members)(files, lines))


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet data at ``path`` with ``df`` (Snappy, no index column)."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def register_parquet_view(spark: SparkSession, path: str, schema: str, name: str) -> str:
    """Create ``schema`` if needed and a replaceable view ``schema.name`` over ``path``.

    A new schema is placed next to ``path``, not in the session's default
    warehouse folder.
    """
    location = f"{path.rstrip('/').rsplit('/', 1)[0]}/{schema}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")
    spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{name}`")
    spark.sql(f"CREATE TABLE `{schema}`.`{name}` USING parquet LOCATION '{path}'")
    return f"{schema}.{name}"


def load_sector_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept sector map from a CSV file with a header, every column as text."""
    return (spark.read.schema("symbol string, company_name string, sector string")
            .option("header", True).csv(path))


def register_parquet_views(spark: SparkSession, folder: str, schema: str = "raw") -> list[str]:
    """Register every Parquet dataset in ``folder`` as a replaceable table of ``schema``.

    A dataset is a ``.parquet`` file or a folder that holds some, in subfolders if it is
    partitioned. The table is named after it, without ``.parquet`` and with ``_`` for anything
    but letters A to Z and digits. Other files and names that
    start with ``_`` or ``.`` are passed over. Returns the table names in order.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_dataset(entry) -> bool:
        if entry.isFile():
            return entry.getPath().getName().endswith(".parquet")
        inside = files.listFiles(entry.getPath(), True)
        while inside.hasNext():
            if inside.next().getPath().getName().endswith(".parquet"):
                return True
        return False

    found = {re.sub("[^A-Za-z0-9_]", "_", e.getPath().getName().removesuffix(".parquet")): e.getPath().toString()
             for e in files.listStatus(path) if e.getPath().getName()[0] not in "_." and is_dataset(e)}
    return [register_parquet_view(spark, found[name], schema, name) for name in sorted(found)]

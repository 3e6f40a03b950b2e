"""Reading delivered CSV files and zip archives directly.

Daily-bar files come with different headers: columns reordered, missing
(older layouts) or extra (``Series``). Spark's CSV reader applies one header
to all files by position, so files are grouped by their own header line
first and each group is read with its header, then the groups are stacked
by column name; absent columns become NULL and undeclared ones are kept in a map.

Zip archives cannot be split, so each archive is one unit of work: a
``binaryFile`` scan hands whole archives to ``mapInPandas``, which unpacks
the top-level CSV members on the executor and emits one row per line. The
work therefore scales with the number of archives.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from typing import TextIO

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from eodlake.operators.staging import stage_prices
from eodlake.schemas import DECLARED_COLUMNS, line_column
from eodlake.session import ship_package
from eodlake.sources.deliveries import raw_from_lines

EXTRA_COLUMNS = ["Series"]
_TEXT_NAMES = DECLARED_COLUMNS + EXTRA_COLUMNS

ARCHIVE_LINE_SCHEMA = StructType(
    [StructField("archive_name", StringType()), StructField("file_name", StringType()),
     StructField("line_no", LongType()), StructField("header", StringType())]
    + [StructField(line_column(h), StringType()) for h in _TEXT_NAMES]
    + [StructField("other_fields", MapType(StringType(), StringType()))]
)


def staged_from_files(lines: DataFrame) -> DataFrame:
    """Staged bars from file lines read by :func:`read_csv_files` or :func:`read_zip_archives`."""
    return stage_prices(raw_from_lines(lines))


def _text_lines(spark: SparkSession, glob: str) -> DataFrame:
    return spark.read.text(glob).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"))


def csv_headers(lines: DataFrame) -> DataFrame:
    """The header line of every CSV file: (file_path, header).

    Only the first block of each file can hold its header; within that
    block the first line has the smallest generated row id.
    """
    return lines.where(F.col("_block") == 0).groupBy("file_path").agg(
        F.min_by("value", "_id").alias("header"), F.min("_id").alias("_header_id"))


def read_csv_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every top-level CSV file in ``folder``, aligned by header name.

    The files are read once as text; each line is joined to its file's
    header and parsed with ``from_csv`` under that header's layout, and the
    layouts are stacked by column name. Only the distinct header texts (a
    handful of layouts, however many files) reach the driver. Returns the
    raw fields as text under ``raw_<name>`` columns (the layout of the line
    table) plus ``file_name`` and ``header``. Columns that the layout does not declare
    are kept by header name in the map ``other_fields``, which is NULL for files without any.
    Raises :class:`FileNotFoundError` when no file matches.
    """
    glob = f"{folder.rstrip('/')}/{pattern}"
    try:
        text = _text_lines(spark, glob)
        headers = csv_headers(text)
        layouts = sorted(r.header for r in headers.select("header").distinct().collect())
    except AnalysisException as exc:  # an unmatched glob is reported as a missing path
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(f"no CSV files match {glob}") from exc
        raise
    if not layouts:
        raise FileNotFoundError(f"no CSV files match {glob}")
    lines = text.join(headers, "file_path").where((F.col("_id") != F.col("_header_id")) & (F.trim("value") != "")).select(
        F.url_decode(F.replace(F.regexp_extract("file_path", r"([^/]+)$", 1), F.lit("+"), F.lit("%2B"))).alias("file_name"), "header", "value")
    parts = []
    for layout in layouts:
        names = next(csv.reader([layout]))
        ddl = ", ".join(f"_c{i} STRING" for i in range(len(names)))
        at = {n: F.col(f"_r._c{i}") for i, n in reversed(list(enumerate(names)))}  # the first of equal names counts
        other = [x for n, c in at.items() if n not in _TEXT_NAMES for x in (F.lit(n), c)]
        parts.append(lines.where(F.col("header") == layout).select("file_name", "header", F.from_csv("value", ddl).alias("_r")).select(
            "file_name", "header", *[c.alias(line_column(n)) for n, c in at.items() if n in _TEXT_NAMES],
            (F.create_map(*other) if other else F.lit(None)).cast("map<string,string>").alias("other_fields")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    for h in _TEXT_NAMES:
        if line_column(h) not in out.columns:
            out = out.withColumn(line_column(h), F.lit(None).cast("string"))
    return out.select("file_name", "header", *[line_column(h) for h in _TEXT_NAMES], "other_fields")


_CHUNK_ROWS = 50_000


def _member_lines(archive: str, member: str, text: TextIO) -> Iterator[pd.DataFrame]:
    """One CSV member as frames of at most ``_CHUNK_ROWS`` lines, fields kept as text.

    Blank lines are passed over but counted. Fields beyond the header are ignored and
    missing trailing fields are NULL.
    """
    reader = csv.reader(text)
    header = next((fields for fields in reader if fields), None)
    if header is None:
        return
    index = {n: i for i, n in reversed(list(enumerate(header)))}
    other = [n for n in index if n not in _TEXT_NAMES]
    rows, last = [], reader.line_num
    for fields in reader:
        line_no, last = last + 1, reader.line_num
        if not fields:
            continue
        values = {n: fields[i] if i < len(fields) else None for n, i in index.items()}
        rows.append([archive, member, line_no, ",".join(header), *map(values.get, _TEXT_NAMES), {n: values[n] for n in other} or None])
        if len(rows) >= _CHUNK_ROWS:
            yield pd.DataFrame(rows, columns=ARCHIVE_LINE_SCHEMA.names)
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=ARCHIVE_LINE_SCHEMA.names)


def _archive_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unpack each archive of the batch, yielding the lines of its top-level CSV members."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            archive = path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for member in zf.namelist():
                    if "/" in member or not member.endswith(".csv"):
                        continue
                    with io.TextIOWrapper(zf.open(member), encoding="utf-8-sig", errors="replace", newline="") as text:
                        yield from _member_lines(archive, member, text)


def read_zip_archives(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of the top-level CSV members of zip archives, aligned by header name.

    Non-CSV members (such as ``README.txt``) and members in sub-folders are
    skipped; archives are never extracted to disk or deleted.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").load(paths).select("path", "content")
    return archives.mapInPandas(_archive_lines, ARCHIVE_LINE_SCHEMA)

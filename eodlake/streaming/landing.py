"""Streaming input: delivered lines landing as Parquet files in a folder.

Upstream, each arriving archive member is unpacked into line rows that
carry their file's catalogue entry (archive, header, arrival time). Those
rows land as Parquet files; a file stream over the folder picks them up in
arrival order, and the same row-local ingest and staging functions as the
batch pipeline type them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from eodlake.operators.staging import stage_prices
from eodlake.schemas import DECLARED_COLUMNS, line_column
from eodlake.sources.deliveries import is_read_file, raw_from_lines

_TEXT_COLUMNS = [line_column(h) for h in DECLARED_COLUMNS[:2]] + ["raw_series"] + [
    line_column(h) for h in DECLARED_COLUMNS[2:]]

LANDED_LINE_SCHEMA = StructType(
    [StructField("member_id", LongType()), StructField("file_name", StringType()),
     StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in _TEXT_COLUMNS]
    + [StructField("archive_name", StringType()), StructField("header", StringType()),
       StructField("received_at", TimestampNTZType())]
)


def landed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Line rows with their file's catalogue entry: the layout that lands."""
    meta = files.select("member_id", "archive_name", "header", "received_at")
    return lines.join(meta, "member_id").select(*LANDED_LINE_SCHEMA.fieldNames())


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the landing folder.

    Without a file limit, a run takes all files that have landed as one batch.
    """
    stream = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(landing)


def staged_stream(landed: DataFrame) -> DataFrame:
    """Staged bars (with provenance) of the read members among landed lines."""
    read = landed.where(F.col("header").isNotNull() & is_read_file(F.col("file_name")))
    return stage_prices(raw_from_lines(read), keep_source=True)

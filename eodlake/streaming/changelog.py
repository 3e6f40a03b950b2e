"""A keyed table kept current by a stream of updates.

Every micro-batch writes the rows it changed to its own folder
``changes/batch=<id>``, replacing that folder if the batch is replayed after a
failure, so a restart neither loses nor repeats updates. The current table
is, per key, the row of the highest batch. Stateful streaming operators
emit the full new value of each changed key (update mode), so a key's
latest row is its current value.

Where nearly every row has a key of its own, state would be as large as the whole
history. Such a table's batches hold what they add instead, and :func:`totals` sums
them per key.

:func:`compact` stores the current table as a snapshot. Readers then start from
the newest complete snapshot and take only later changes, so reading does not
slow down as batches pile up. Folders before it are no longer read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions.columns import exact_sum


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's changed rows; a replayed batch overwrites itself."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/changes/batch={batch_id:012d}")


def snapshot_batch(spark: SparkSession, path: str) -> int:
    """The last batch that the newest complete snapshot includes; -1 without a snapshot."""
    try:
        done = spark.read.schema("rows long, upto long").parquet(f"{path.rstrip('/')}/complete")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return -1
    return done.agg(F.max("upto")).first()[0]


def _log(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot and all later changes, with their batch."""
    path, upto = path.rstrip("/"), snapshot_batch(spark, path)
    log = spark.read.parquet(f"{path}/changes").where(F.col("batch") > upto)
    if upto >= 0:
        log = log.unionByName(spark.read.parquet(f"{path}/snapshots/upto={upto}").withColumn("batch", F.lit(upto)))
    return log


def current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current row of every key: its row from the most recent batch."""
    log = _log(spark, path)
    latest = F.max_by(F.struct(*[c for c in log.columns if c not in keys and c != "batch"]), "batch")
    return log.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*")


def totals(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Every key's sums over all batches, for a table whose batches hold what they add."""
    log = _log(spark, path)
    sums = [(exact_sum(c) if kind == "double" else F.sum(c)).alias(c) for c, kind in log.dtypes if c not in keys and c != "batch"]
    return log.groupBy(*keys).agg(*sums)


def compact(spark: SparkSession, path: str, keys: list[str], table: Callable[..., DataFrame] = current, after: int = 1) -> None:
    """Store the table as a snapshot, listed only once it is complete.

    ``table`` is the function that reads it, :func:`current` or :func:`totals`. Fewer than
    ``after`` new batches are left for a later call.
    """
    path = path.rstrip("/")
    last = spark.read.parquet(f"{path}/changes").agg(F.max("batch")).first()[0]
    if last is None or last - snapshot_batch(spark, path) < after:
        return
    snapshot = f"{path}/snapshots/upto={last}"
    table(spark, path, keys).write.mode("overwrite").parquet(snapshot)
    rows = spark.read.parquet(snapshot).agg(F.count(F.lit(1)).alias("rows"))
    rows.write.mode("overwrite").parquet(f"{path}/complete/upto={last}")

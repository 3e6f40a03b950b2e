"""Column and table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.session import run_folder

#: ASCII white space; everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage: later steps survive lost executors without repeating
    the work, and joins see the table's true size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_share(df: DataFrame, hash_column: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, those whose 64-bit hash is lowest; all of them when there are no more."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.shiftrightunsigned(hash_column, 11) < int(2**53 * rows / total))

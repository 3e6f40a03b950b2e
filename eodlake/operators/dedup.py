"""One bar per symbol and day: merging deliveries and corrections.

A symbol-day can be delivered many times (consolidated files, corrections,
copies). The current version is the one from the latest delivery, ordered
by ``(received_at, member_id, line_no)``; exact duplicate lines are equal, so
the choice is unique. ``max_by``/``min_by`` over that order are ordinary
aggregates, so Spark merges versions map-side before the shuffle and a
symbol-day with many copies never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.schemas import STAGED_COLUMNS

KEY = ["symbol", "trade_date"]
VERSION_ORDER = ["received_at", "member_id", "line_no"]
VALUE_COLUMNS = [c for c in STAGED_COLUMNS if c not in KEY]


def _version() -> F.Column:
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def latest_bars(staged_src: DataFrame, keep: Sequence[str] = ("member_id", "received_at"), values: Sequence[str] = VALUE_COLUMNS,
                within: Sequence[str] = ()) -> DataFrame:
    """The most recently delivered version of every (symbol, trade_date), with the ``keep`` columns of its line.

    Only ``values`` are returned, so the others are neither parsed nor shuffled. Rows that are
    already dealt out by ``within``, columns that follow from the key, are not shuffled again.
    """
    payload = F.struct(*values, *keep)
    return staged_src.groupBy(*within, *KEY).agg(F.max_by(payload, _version()).alias("v")).select(*within, *KEY, "v.*")


def restatement_changes(staged_src: DataFrame) -> DataFrame:
    """Symbol-days whose first and latest delivered close or volume differ."""
    payload = F.struct("close_price", "volume", "member_id")
    both = staged_src.groupBy(*KEY).agg(
        F.min_by(payload, _version()).alias("first"), F.max_by(payload, _version()).alias("latest"))
    changed = ~F.col("first.close_price").eqNullSafe(F.col("latest.close_price")) | ~F.col(
        "first.volume").eqNullSafe(F.col("latest.volume"))
    return both.where(changed).select(
        *KEY,
        F.col("first.close_price").alias("first_close"),
        F.col("latest.close_price").alias("latest_close"),
        F.col("first.volume").alias("first_volume"),
        F.col("latest.volume").alias("latest_volume"),
        F.col("first.member_id").alias("first_member_id"),
        F.col("latest.member_id").alias("latest_member_id"),
    )

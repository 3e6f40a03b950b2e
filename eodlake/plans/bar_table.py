"""A stored table with one current bar per symbol and day, kept up by merging deliveries.

Bars lie in one folder per calendar month and change. A change writes new folders
for the months it touches; once they are complete, a new list of each month's
current folder is stored. Readers follow the newest list, so a job that stops half
way leaves the table as it was, and untouched months keep their files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.operators.dedup import KEY, VALUE_COLUMNS, VERSION_ORDER, latest_bars

COLUMNS = [*KEY, *VALUE_COLUMNS, *VERSION_ORDER]

#: Tasks that share the bars of one month.
MONTH_PARTS = 4


def _month() -> Column:
    return F.year("trade_date") * 100 + F.month("trade_date")


def _latest_by_month(bars: DataFrame) -> DataFrame:
    """The latest version of every bar, dealt out by month for writing: one shuffle serves both."""
    dealt = ["bar_month", "part"]
    parts = bars.select(*COLUMNS, _month().alias("bar_month"), F.pmod(F.hash("symbol"), F.lit(MONTH_PARTS)).alias("part"))
    return latest_bars(parts.repartition(*dealt), keep=VERSION_ORDER, within=dealt)


@dataclass(frozen=True)
class BarTable:
    """The table under ``root``; :meth:`create` makes an empty one."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> BarTable:
        table = cls(spark, root.rstrip("/"))
        table._list({}, 0)
        return table

    def _list(self, current: dict[int, int], change: int) -> None:
        # Month 0 stands for the list itself, so that one without months is seen too.
        rows = self.spark.createDataFrame([(0, change), *sorted(current.items())], "bar_month int, written_by int")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/lists/change={change}")

    def state(self) -> tuple[int, dict[int, int]]:
        """Number of the last complete change, and the change that wrote each month."""
        lists = self.spark.read.schema("bar_month int, written_by int, change int").parquet(f"{self.root}/lists")
        last = lists.agg(F.max("change")).first()[0]
        rows = lists.where((F.col("change") == last) & (F.col("bar_month") > 0)).collect()  # one row per calendar month
        return last, {r.bar_month: r.written_by for r in rows}

    def read(self, months: set[int] | None = None) -> DataFrame | None:
        """Current bars, of ``months`` only if given; None when there are none."""
        folders = [f"{self.root}/bars/change={c}/bar_month={m}" for m, c in self.state()[1].items() if months is None or m in months]
        return self.spark.read.parquet(*folders).select(*COLUMNS) if folders else None

    def _replace(self, by_month: DataFrame, months: set[int]) -> None:
        """Make these bars, with their ``bar_month``, the whole content of ``months`` and of all other months that they have."""
        last, current = self.state()
        path = f"{self.root}/bars/change={last + 1}"
        by_month.select(*COLUMNS, "bar_month").write.mode("overwrite").partitionBy("bar_month").parquet(path)
        # The folders' names tell the months; no bar is read back.
        files = self.spark.read.schema("symbol string, bar_month int").parquet(path).inputFiles()
        written = {int(f.split("/")[-2].removeprefix("bar_month=")) for f in files}
        self._list({m: c for m, c in current.items() if m not in months} | dict.fromkeys(written, last + 1), last + 1)

    def merge(self, delivery: DataFrame) -> None:
        """Add new bars and replace those that ``delivery`` brings in a later version.

        ``delivery`` holds staged bars with their source. Order and repetition of
        deliveries do not matter: the latest version of a bar always stands. If the table
        has bars, the delivery's months are looked up first, from its keys alone.
        """
        months = set()
        if self.state()[1]:
            months = {r[0] for r in delivery.select(_month()).distinct().collect()}
            if not months:
                return
            stored = self.read(months)
            delivery = delivery.select(*COLUMNS) if stored is None else delivery.select(*COLUMNS).unionByName(stored)
        self._replace(_latest_by_month(delivery), months)

    def withdraw(self, members: DataFrame, others: DataFrame) -> DataFrame:
        """Take back the bars that ``members`` supplied and restore what stands without them.

        ``others`` holds the staged bars of all other members; only those of the months
        that lose bars are prepared and compared. Returns one row per bar taken back,
        ``restored`` or ``removed``, with both versions.
        """
        stored = self.read()
        if stored is None:
            stored = others.select(*COLUMNS).limit(0)
        gone = stored.join(members.select("member_id").distinct(), "member_id", "left_semi").select(*KEY, "member_id", "close_price").checkpoint()
        keys = gone.select(*KEY)
        months = {r[0] for r in gone.select(_month()).distinct().collect()}
        back = latest_bars(others.where(_month().isin(months)).join(keys, KEY, "left_semi"), keep=VERSION_ORDER).checkpoint()
        if months:
            left = self.read(months).join(keys, KEY, "left_anti").unionByName(back)
            self._replace(left.withColumn("bar_month", _month()).hint("rebalance", "bar_month"), months)
        before = gone.select(*KEY, F.col("member_id").alias("withdrawn_member_id"), F.col("close_price").alias("withdrawn_close"))
        after = back.select(*KEY, F.col("member_id").alias("restored_member_id"), F.col("close_price").alias("restored_close"))
        action = F.when(F.col("restored_member_id").isNotNull(), "restored").otherwise("removed")
        return before.join(after, KEY, "left").select(*KEY, action.alias("action"), "withdrawn_member_id", "withdrawn_close", "restored_member_id", "restored_close")

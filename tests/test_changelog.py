"""Keyed changelog: later batches win per key, replays overwrite, snapshots replace old batches."""

from eodlake.streaming.changelog import compact, current, snapshot_batch, totals, write_batch

SCHEMA = "k string, v bigint"


def table(spark, path):
    return {r.k: r.v for r in current(spark, path, ["k"]).collect()}


def test_latest_batch_wins_and_replays_do_not_duplicate(spark, tmp_path):
    path = str(tmp_path / "log")
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0, path)
    write_batch(spark.createDataFrame([("a", 2)], SCHEMA), 1, path)
    # A replayed batch rewrites its own folder with the same content.
    write_batch(spark.createDataFrame([("a", 2)], SCHEMA), 1, path)
    write_batch(spark.createDataFrame([("c", 3), ("b", 5)], SCHEMA), 2, path)
    assert table(spark, path) == {"a": 2, "b": 5, "c": 3}


def test_snapshot_replaces_the_batches_before_it(spark, tmp_path):
    path = str(tmp_path / "log")
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0, path)
    write_batch(spark.createDataFrame([("a", 2)], SCHEMA), 1, path)
    assert snapshot_batch(spark, path) == -1
    for _ in range(2):  # without new batches, the second call has nothing to do
        compact(spark, path, ["k"])
    assert snapshot_batch(spark, path) == 1 and table(spark, path) == {"a": 2, "b": 1}
    write_batch(spark.createDataFrame([("b", 50)], SCHEMA), 0, path)  # batches before the snapshot are not read again
    assert table(spark, path) == {"a": 2, "b": 1}
    write_batch(spark.createDataFrame([("b", 7), ("c", 3)], SCHEMA), 2, path)
    assert table(spark, path) == {"a": 2, "b": 7, "c": 3}
    compact(spark, path, ["k"])
    assert table(spark, path) == {"a": 2, "b": 7, "c": 3}


def test_unfinished_snapshot_is_ignored(spark, tmp_path):
    path = str(tmp_path / "log")
    write_batch(spark.createDataFrame([("a", 1)], SCHEMA), 0, path)
    spark.createDataFrame([("a", 9)], SCHEMA).write.parquet(f"{path}/snapshots/upto=0")  # written, but never listed
    assert table(spark, path) == {"a": 1}


def test_totals_add_up_what_batches_hold(spark, tmp_path):
    path, kinds = str(tmp_path / "log"), "k string, n bigint, x double"

    def sums():
        return {r.k: (r.n, r.x) for r in totals(spark, path, ["k"]).collect()}

    write_batch(spark.createDataFrame([("a", 1, 0.1), ("b", 1, None)], kinds), 0, path)
    write_batch(spark.createDataFrame([("a", 2, 0.2)], kinds), 1, path)
    write_batch(spark.createDataFrame([("a", 2, 0.2)], kinds), 1, path)  # replayed
    compact(spark, path, ["k"], totals, after=3)
    assert snapshot_batch(spark, path) == -1 and sums() == {"a": (3, 0.3), "b": (1, None)}
    compact(spark, path, ["k"], totals, after=2)
    assert snapshot_batch(spark, path) == 1 and sums() == {"a": (3, 0.3), "b": (1, None)}
    write_batch(spark.createDataFrame([("b", 4, 1.5), ("c", 1, 2.0)], kinds), 2, path)
    assert sums() == {"a": (3, 0.3), "b": (5, 1.5), "c": (1, 2.0)}

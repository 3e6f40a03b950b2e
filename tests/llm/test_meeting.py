"""Groups found through shared buckets against a plain search, and the number of links that tasks report."""

import random

import numpy as np

from eodlake.llm import meeting
from eodlake.session import ship_package


def near():
    """Links values that lie at most 1 apart."""
    def compare(part):
        x = part["value"].to_numpy()
        found = [(a[np.abs(x[a] - x[b]) <= 1], b[np.abs(x[a] - x[b]) <= 1]) for a, b in meeting.pairs(part)]
        return tuple(np.concatenate([np.empty(0, dtype=np.int64), *[f[i] for f in found]]) for i in (0, 1))

    return compare


def chains(values):
    """Smallest id of each run of values without a gap above 1, for runs of two or more."""
    out, run = {}, []
    for value, i in sorted((v, i) for i, v in values.items()) + [(10**9, None)]:
        if run and value - run[-1][0] > 1:
            if len(run) > 1:
                out |= {j: min(k for _, k in run) for _, j in run}
            run = []
        run.append((value, i))
    return out


def search(spark, values, block, buckets=1):
    rows = [(i, v, [(b, b < 2) for b in range(buckets)]) for i, v in values.items()]
    entries = spark.createDataFrame(rows, "entry long, value double, buckets array<struct<bucket long, early boolean>>")
    return {r.node: r.component for r in meeting.groups_by_meeting(entries, near(), block=block).collect()}


def test_groups_equal_a_plain_search(spark):
    """Long chains of links in one large bucket: random blocks miss most of them, visits find the rest."""
    ship_package(spark)
    pick = random.Random(4)
    values = {i: float(pick.randrange(0, 400)) for i in range(260)}
    assert search(spark, values, block=16) == chains(values)
    assert search(spark, values, block=1000) == chains(values)
    assert search(spark, {1: 5.0, 2: 50.0}, block=16) == {} == search(spark, {1: 5.0}, block=1)


def test_reported_links_grow_in_proportion_to_a_group(spark, monkeypatch):
    ship_package(spark)
    reported = []

    def counted(links):
        reported.append(links.count())
        return components(links)

    components = meeting.connected_components
    monkeypatch.setattr(meeting, "connected_components", counted)
    totals = []
    for size in (300, 1200):
        reported.clear()
        assert set(search(spark, {i: i % 2 / 2 for i in range(size)}, block=16, buckets=5).values()) == {0}
        totals.append(sum(reported))
    assert totals[1] < 5 * totals[0]


def test_entries_that_meet_nobody_are_left_out(spark, monkeypatch):
    ship_package(spark)
    sizes, stored = [], meeting.stored

    def counted(df, name):
        out = stored(df, name)
        if name == "meeting":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(meeting, "stored", counted)
    rows = [(i, 1.0, [(i // 2 if i < 2 else i, True)]) for i in range(50)]
    entries = spark.createDataFrame(rows, "entry long, value double, buckets array<struct<bucket long, early boolean>>")
    assert {r.node: r.component for r in meeting.groups_by_meeting(entries, near()).collect()} == {0: 0, 1: 0}
    assert sizes == [2]

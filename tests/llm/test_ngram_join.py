"""The n-gram join against a comparison of all pairs, on made-up texts."""

import random
import re

from eodlake.llm import ngram_join
from eodlake.session import ship_package


def grams(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def groups(rows, percent=90):
    """(id, set size, smallest linked id) of every row, from all pairs."""
    sets = [grams(t) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if rows[i][0] is not None and rows[j][0] is not None and sets[i] and sets[j]:
                both = len(sets[i] & sets[j])
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    root[top(i)] = top(j)
    lowest = {}
    for i, (k, _) in enumerate(rows):
        if k is not None:
            lowest[top(i)] = min(k, lowest.get(top(i), k))
    return sorted((k is None, k or 0, len(sets[i]), lowest[top(i)] if k is not None else 0) for i, (k, _) in enumerate(rows))


def found(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in ngram_join.group_by_ngrams(df).collect())


def test_groups_equal_all_pairs(spark):
    """Texts of common words with 0 to 12 words changed, so that many pairs lie on either side of the threshold."""
    ship_package(spark)
    pick = random.Random(8)
    rows = [(0, None), (1, ""), (2, " \t"), (3, "one"), (4, "One"), (5, "one two"), (6, "x" * 3000), (7, None)]
    for family in range(12):
        base = [f"w{pick.randrange(40)}" for _ in range(pick.choice([6, 60, 150, 1500]))]
        for _ in range(14):
            words = list(base)
            for _ in range(pick.randrange(13) * len(words) // 150):
                words[pick.randrange(len(words))] = f"w{pick.randrange(400)}"
            rows.append((len(rows), " ".join(words)))
    rows += [(None, rows[20][1]), rows[21], (22, "another text under an id that exists")]
    df = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, n int, entry string")
    assert found(df) == groups(rows)
    assert ngram_join.group_by_ngrams(df.limit(0)).count() == 0


def test_one_large_group_of_near_copies(spark):
    """More copies than fit into one block, each with an edit of its own, next to texts that only share a passage."""
    ship_package(spark)
    rows = []
    for i in range(330):
        words = [f"g{j}" for j in range(200)]
        words[i % 200] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join([f"g{j}" for j in range(60)] + [f"own{i}x{j}" for j in range(60)])) for i in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(df) == groups(rows)

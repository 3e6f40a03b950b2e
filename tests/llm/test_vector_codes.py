"""Vector codes and exact products against plain Python with whole numbers."""

import math

import numpy as np
import pytest

from eodlake.llm import vector_codes
from eodlake.llm.integers import dot_products
from eodlake.session import ship_package

SCHEMA = "vec_id long, embedding array<double>, label int, error string, codes int"


def plain(rows, parts, entries, rounds, scale):
    """Codes and errors by trying every entry for every part, and the final codebooks."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    width = len(kept[0][1]) // parts
    pieces = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(parts)]
    first = [v for _, v in sorted(kept)[:entries]]
    books = [[v[p * width : (p + 1) * width] for v in first] for p in range(parts)]

    def assign(p):
        far = [[sum((a - b) ** 2 for a, b in zip(x, e)) for e in books[p]] for x in pieces[p]]
        return [(min(range(len(d)), key=lambda i: (d[i], i)), min(d)) for d in far]

    for _ in range(rounds):
        for p in range(parts):
            near = [c for c, _ in assign(p)]
            for e in set(near):
                own = [x for x, c in zip(pieces[p], near) if c == e]
                books[p][e] = [sum(col) // len(own) for col in zip(*own)]
    last = [assign(p) for p in range(parts)]
    return sorted((i, [last[p][j][0] for p in range(parts)], sum(last[p][j][1] for p in range(parts))) for j, (i, _) in enumerate(kept)), books


def test_products_are_exact_for_numbers_beyond_double_precision():
    rng = np.random.default_rng(5)
    for top in (10, 2**20, 2**28):
        a, b = rng.integers(-top, top, (20, 33)), rng.integers(-top, top, (9, 33))
        assert dot_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
    assert dot_products(np.zeros((0, 4), dtype=np.int64), np.zeros((2, 4), dtype=np.int64)).shape == (0, 2)


def test_codes_equal_a_plain_search(spark):
    """Made-up vectors with ties, repeated rows, an unused entry and odd rows that are left out."""
    ship_package(spark)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=8), 1)]) for i in range(90)]
    rows += [rows[4], (5, rows[0][1]), (200, [5e4] * 8)]
    odd = [(300, None), (301, []), (302, [1.0, None] * 4), (303, [float("nan")] * 8), (304, [float("inf")] * 8), (305, [1.0] * 4)]
    df = spark.createDataFrame([(i, v, i % 3, "x", 1) for i, v in rows + odd], SCHEMA).repartition(5)
    coded, books = vector_codes.encode(df, parts=4, entries=12, rounds=3, scale=16)
    expected, expected_books = plain(rows, 4, 12, 3, 16)
    assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == expected
    assert books.tolist() == expected_books


def test_few_or_no_vectors(spark):
    ship_package(spark)
    df = spark.createDataFrame([(7, [1.0, 2.0], None, None, None)], SCHEMA)
    coded, _ = vector_codes.encode(df, parts=2)
    assert [(r.vec_id, r.codes, r.error) for r in coded.collect()] == [(7, [0, 0], 0)]
    assert vector_codes.encode(df.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.encode(df, parts=4)

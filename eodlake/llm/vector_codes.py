"""Short codes for vectors: each part of a vector is replaced by the number of the nearest codebook entry.

Codebooks are trained over all rows with whole numbers only, so that codes do not
depend on how rows are spread over machines. Distances come from exact matrix
products (:func:`eodlake.llm.integers.dot_products`); the first nearest entry wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.common import stored
from eodlake.llm.integers import dot_products, whole_vectors


def nearest_entries(v: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of every part of every row, and its squared distance.

    ``books`` has the shape (parts, entries, length of a part). Ties go to the lower number.
    """
    parts, _, width = books.shape
    codes, errors = np.empty((len(v), parts), dtype=np.int64), np.empty((len(v), parts), dtype=np.int64)
    for p, book in enumerate(books):
        x = v[:, p * width : (p + 1) * width]
        distance = (book**2).sum(axis=1) - 2 * dot_products(x, book)
        codes[:, p] = distance.argmin(axis=1)
        errors[:, p] = (x**2).sum(axis=1) + distance[np.arange(len(x)), codes[:, p]]
    return codes, errors


def _matrix(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["v"].to_numpy()).astype(np.int64)


def _sums(books: np.ndarray):
    """Sums and numbers of the parts nearest to each entry, for every partition."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros((parts * entries, width), dtype=np.int64), np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            if len(batch):
                v = _matrix(batch)
                place = nearest_entries(v, books)[0] + np.arange(parts) * entries
                np.add.at(total, place, v.reshape(len(v), parts, width))
                count += np.bincount(place.ravel(), minlength=len(count))
        used = np.flatnonzero(count)
        if len(used):
            yield pd.DataFrame({"entry": used, "n": count[used], "total": list(total[used])})

    return run


def train_codebooks(rows: DataFrame, books: np.ndarray, rounds: int) -> np.ndarray:
    """Moves every entry to the rounded-down mean of its nearest parts, ``rounds`` times; unused entries stay.

    ``rows`` has the whole-number vectors ``v``. Each round reads all rows; only sums per entry leave the tasks.
    """
    width = books.shape[2]
    for _ in range(rounds):
        near = rows.select("v").mapInPandas(_sums(books), "entry long, n long, total array<long>")
        found = near.groupBy("entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)]).collect()
        flat = books.reshape(-1, width).copy()
        for r in found:  # one row per entry
            flat[r["entry"]] = [r[f"t{i}"] // r["n"] for i in range(width)]
        books = flat.reshape(books.shape)
    return books


def encode(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
           vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. Codebooks start as the parts of the
    ``entries`` vectors with the smallest ids (all, if there are fewer; equal ids in the order of
    their vectors) and are trained over all rows. Returns ``vec_id``, ``label``, ``codes`` (entry
    numbers in part order) and ``error`` (squared distances summed over parts), one row per usable
    vector, repeated rows included. See :func:`eodlake.llm.integers.whole_vectors` for those left
    out; vectors with a NULL id get a code but are the last to start a codebook. The number of components must be a
    multiple of ``parts``.
    """
    whole, length = whole_vectors(rows, vector, scale, F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"))
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    whole = stored(whole, "vector-integers")
    first = whole.select("vec_id", "v").orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()
    books = np.array([r["v"] for r in first], dtype=np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    if first:
        books = train_codebooks(whole, books, rounds)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                codes, errors = nearest_entries(_matrix(batch), books)
                yield batch.drop(columns="v").assign(codes=list(codes), error=errors.sum(axis=1))

    kind = whole.schema["label"].dataType.simpleString()
    return whole.mapInPandas(run, f"vec_id long, label {kind}, codes array<long>, error long"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

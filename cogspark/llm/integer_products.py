"""Exact searches by integer inner product, shared by the vector operators.

Queries come to the executors in batches of a bounded size. Every task keeps the best rows of each query while it reads
its part of the table, and returns only those, so that no row is shuffled and no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogspark.llm.stored import stored
from cogspark.session import run_folder

LEAST = np.iinfo(np.int64).min
MOST = np.iinfo(np.int64).max


def finite(embedding: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    # NaN counts as greater than infinity.
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def whole_rows(vectors: pd.Series, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, as doubles."""
    return np.floor(scale * np.stack(list(vectors)).astype(np.float64))


def integer_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of two sets of whole-number rows; one beyond 64 bits raises OverflowError."""
    largest = [np.linalg.norm(rows, axis=1).max(initial=0) for rows in (one, other)]
    if largest[0] * largest[1] < 2**52:  # No partial sum exceeds this, so doubles stay exact.
        return (one @ other.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return (whole(one) @ whole(other).T).astype(np.int64)


class BestRows:
    """The ``k`` best (score, id) of each query: higher scores first, ties by smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.least = np.full(queries, LEAST)  # score and id that a new row has to reach
        self.last = np.full(queries, MOST)

    def reached(self, scores: np.ndarray, ids: np.ndarray, queries: slice | np.ndarray = slice(None)) -> np.ndarray:
        """Which entries of ``scores`` (a row per query, a column per id) may be among the best."""
        least, last = self.least[queries, None], self.last[queries, None]
        return (scores > least) | ((scores == least) & (ids <= last))

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(query):
            return
        query, ids, scores = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = query[rank == self.k - 1]
        self.least[full], self.last[full] = scores[rank == self.k - 1], ids[rank == self.k - 1]
        best = rank < self.k
        self.query, self.id, self.score = query[best], ids[best], scores[best]


def in_batches(queries: DataFrame, key: str, batch: int, search: Callable[[pd.DataFrame], DataFrame],
               name: str) -> DataFrame:
    """Results of ``search`` for all ``queries``, about ``batch`` of them at a time.

    A batch is brought to the driver, which broadcasts it; results are written to the shared folder batch by batch.
    """
    spark, folder = queries.sparkSession, run_folder(queries.sparkSession, name)
    queries = stored(queries, f"{name}-queries")
    batches = max(1, -(-queries.count() // batch))
    for i in range(batches):
        found = search(queries.where(F.pmod(F.xxhash64(key), F.lit(batches)) == i).toPandas())
        found.write.parquet(f"{folder}/batch={i}")
    return spark.read.schema(found.schema).parquet(folder).select(found.columns)


def by_dimension(frame: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    """Rows of ``frame`` by the number of components of their ``embedding``."""
    return iter(frame.groupby(frame["embedding"].map(len))) if len(frame) else iter(())

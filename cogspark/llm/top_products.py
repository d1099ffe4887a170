"""Exact top-k search by inner product over vectors grouped by length.

The table is sorted by vector length, longest first, and read in buckets of vectors of similar length. The scores that a
query has found so far, divided by its own length and the longest vector of the bucket, give the cosine that a vector
of this bucket has to reach. Each query then picks a way to prune the bucket:

- beyond a cosine of 1, the whole bucket is skipped;
- at a steep cosine, only vectors are scored whose component along one of the query's largest coordinates lies in the
  range that this cosine leaves open;
- otherwise, only vectors are scored that are long enough to reach the score at all.

What remains is scored by exact integer products. Vectors meet only vectors of the same dimension. Those that are null or
hold a null or non-finite component take no part, nor do rows without an id. Rows that repeat a vector or an id count as
rows of their own, but a query is never compared with rows of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogspark.llm.integer_products import BestRows, by_dimension, finite, in_batches, integer_products, whole_rows
from cogspark.llm.stored import stored

STEEP = 0.6  # cosine from which one coordinate leaves few vectors open
COORDINATES = 4  # coordinates tried for each query
TILE = 256  # queries scored against a bucket at a time
ROUNDING = 1e-9


class Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        lengths = np.linalg.norm(rows, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.rows, self.lengths = ids[order], rows[order], lengths[order]
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def along(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """Components of the unit vectors along one coordinate in ascending order, and whose they are."""
        if coordinate not in self._sorted:
            values = self.rows[:, coordinate] / np.maximum(self.lengths, 1)
            order = np.argsort(values)
            self._sorted[coordinate] = values[order], order
        return self._sorted[coordinate]

    def long_enough(self, reach: np.ndarray) -> int:
        """Number of vectors at the front that are as long as the least of ``reach``."""
        return int(np.searchsorted(-self.lengths, -reach.min() * (1 - ROUNDING) + ROUNDING, side="right"))

    def near_coordinates(self, unit: np.ndarray, cosine: float) -> np.ndarray:
        """Vectors that can have ``cosine`` with ``unit``, judged by the coordinate that leaves the fewest open."""
        fewest = None
        for c in np.argsort(-np.abs(unit))[:COORDINATES]:
            values, order = self.along(int(c))
            own, wide = np.arccos(np.clip(unit[c], -1, 1)), np.arccos(cosine)
            low = np.searchsorted(values, np.cos(min(np.pi, own + wide)) - ROUNDING)
            high = np.searchsorted(values, np.cos(max(0.0, own - wide)) + ROUNDING, side="right")
            if fewest is None or high - low < len(fewest):
                fewest = order[low:high]
        return fewest


def search_bucket(best: BestRows, ids: np.ndarray, rows: np.ndarray, bucket: Bucket) -> None:
    """Adds the vectors of ``bucket`` that belong to the best of the queries ``ids`` with their whole-number ``rows``."""
    def score(queries: np.ndarray, vectors: slice | np.ndarray) -> None:
        scores, others = integer_products(rows[queries], bucket.rows[vectors]), bucket.ids[vectors]
        one, other = np.nonzero(best.reached(scores, others, queries) & (ids[queries, None] != others))
        best.add(queries[one], others[other], scores[one, other])

    lengths = np.linalg.norm(rows, axis=1)
    # A score of zero or less is in reach of any vector.
    wanted = np.maximum(best.least.astype(np.float64), 0)
    reach = wanted / np.maximum(lengths, ROUNDING)
    cosine = reach / max(bucket.lengths[0], ROUNDING)
    steep = (cosine >= STEEP) & (lengths > 0)
    for q in np.flatnonzero(steep & (cosine <= 1 + ROUNDING)):
        score(np.array([q]), bucket.near_coordinates(rows[q] / lengths[q], min(cosine[q] * (1 - ROUNDING), 1.0)))
    flat = np.flatnonzero(~steep)
    flat = flat[np.argsort(reach[flat], kind="stable")]
    for begin in range(0, len(flat), TILE):
        tile = flat[begin:begin + TILE]
        score(tile, slice(0, bucket.long_enough(reach[tile])))


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024, batch: int = 4096,
                 first: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables hold vec_id and embedding. Every component counts as floor(``scale`` * x). Ties go to the smaller vec_id.
    ``batch`` queries are searched at a time. The ``first`` longest vectors give them a score to start from.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite("embedding"))
    asked = (queries.select(F.col("vec_id").alias("query_id"), "embedding")
             .where(F.col("query_id").isNotNull() & finite("embedding"))
             .groupBy("query_id").agg(F.min("embedding").alias("embedding")))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    # Vectors of equal length, such as copies, are spread by their ids.
    order = [F.col("length").desc(), F.xxhash64("vec_id")]
    by_length = stored(usable.withColumn("length", F.sqrt(square)).repartitionByRange(*order)
                       .sortWithinPartitions(*order), "vectors-by-length")
    longest = dict(by_dimension(by_length.orderBy(*order).limit(first).select("vec_id", "embedding").toPandas()))

    def search(some: pd.DataFrame) -> DataFrame:
        prepared = {}
        for n, part in by_dimension(some):
            ids, rows, best = part["query_id"].to_numpy(), whole_rows(part["embedding"], scale), BestRows(len(part), k)
            if n in longest:
                search_bucket(best, ids, rows, Bucket(longest[n]["vec_id"].to_numpy(), whole_rows(longest[n]["embedding"], scale)))
            prepared[n] = ids, rows, best.least, best.last
        shared = spark.sparkContext.broadcast(prepared)

        def best_of_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            kept = {}
            for batch in batches:
                for n, part in by_dimension(batch):
                    if n not in shared.value:
                        continue
                    ids, rows, least, last = shared.value[n]
                    if n not in kept:
                        kept[n] = BestRows(len(ids), k)
                        kept[n].least, kept[n].last = least.copy(), last.copy()
                    search_bucket(kept[n], ids, rows, Bucket(part["vec_id"].to_numpy(), whole_rows(part["embedding"], scale)))
            for n, best in kept.items():
                yield pd.DataFrame({"query_id": shared.value[n][0][best.query], "vec_id": best.id, "score": best.score})

        return by_length.select("vec_id", "embedding").mapInPandas(best_of_part, "query_id long, vec_id long, score long")

    found = in_batches(asked, "query_id", batch, search, "top-products")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

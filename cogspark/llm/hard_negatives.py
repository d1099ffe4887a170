"""Hard negatives: rows of other labels that score nearly as high as an anchor's own positives.

Every vector is rotated at random (the same for all) and kept as one sign bit for each coordinate, with its alignment:
its inner product with the unit vector that these signs stand for. An anchor's rotated coordinates are cut to a few
bits, so that counting common bits gives its product with the signs, and with the alignment an estimate of the score.
What the signs leave over is bounded by the Cauchy-Schwarz inequality, which gives an interval that always holds the true
score. Only rows whose interval reaches what an anchor still looks for are scored, by exact integer products.

Rows without an id or label take no part, nor do vectors that are null or hold a null or non-finite component. Vectors of
different dimensions never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogspark.llm.integer_products import (
    LEAST,
    MOST,
    BestRows,
    by_dimension,
    finite,
    in_batches,
    integer_products,
    whole_rows,
)
from cogspark.llm.stored import stored

BITS = 6  # bits kept of an anchor's rotated coordinates
TILE = 64  # anchors compared with a batch of rows at a time
ROUNDING = 1e-9


@lru_cache(maxsize=8)
def rotation(dimension: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(17).normal(size=(dimension, dimension)))
    return q * np.where(np.diag(r) < 0, -1.0, 1.0)


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    data = np.packbits(bits, axis=1)
    return np.pad(data, [(0, 0), (0, -data.shape[1] % 8)]).view(np.uint64)


def sign_codes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits of every rotated row, its alignment with them, and the length of what they leave over."""
    turned = rows @ rotation(rows.shape[1])
    along = np.abs(turned).sum(axis=1) / max(1, rows.shape[1]) ** 0.5
    return packed(turned > 0), along, np.sqrt(np.maximum((turned**2).sum(axis=1) - along**2, 0))


class AnchorCodes:
    """Anchors with rotated coordinates cut to ``BITS`` bits, which are compared with sign codes by counting bits."""

    def __init__(self, rows: np.ndarray):
        turned = rows @ rotation(rows.shape[1])
        self.root = max(1, rows.shape[1]) ** 0.5
        self.low = turned.min(axis=1, initial=0)[:, None]
        self.step = np.maximum((turned.max(axis=1, initial=0)[:, None] - self.low) / (2**BITS - 1), ROUNDING)
        levels = np.rint((turned - self.low) / self.step).astype(np.uint8)
        self.planes = [packed(levels >> b & 1) for b in range(BITS)]
        cut = self.low + self.step * levels
        self.total, self.square = cut.sum(axis=1)[:, None], (rows**2).sum(axis=1)[:, None]
        self.lost = np.linalg.norm(turned - cut, axis=1)[:, None]

    def intervals(self, anchors: slice, codes: np.ndarray, along: np.ndarray, over: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and most that the score of each anchor with each coded row can be."""
        common = sum(np.bitwise_count(self.planes[b][anchors, None] & codes).sum(axis=2, dtype=np.float64) * 2**b
                     for b in range(BITS))
        signs = self.low[anchors] * np.bitwise_count(codes).sum(axis=1) + self.step[anchors] * common
        signs = (2 * signs - self.total[anchors]) / self.root
        lost, square = self.lost[anchors], self.square[anchors]
        rest = np.sqrt(np.maximum(square - np.maximum(np.abs(signs) - lost, 0) ** 2, 0))
        slack = along * lost + rest * over
        slack += ROUNDING * np.sqrt(square) * (along + over) + ROUNDING
        return along * signs - slack, along * signs + slack


def coded(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` (vec_id, label, embedding) with their sign codes."""
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in by_dimension(batch):
                codes, along, over = sign_codes(whole_rows(part["embedding"], scale))
                yield part.assign(code=[c.tobytes() for c in codes], along=along, over=over)

    return vectors.mapInPandas(code, "vec_id long, label long, embedding array<float>, code binary, along double, over double")


def best_rows(index: DataFrame, anchors: pd.DataFrame, scale: int, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, slot, vec_id, score): the ``k`` best rows of ``index`` for each slot of each anchor.

    ``anchors`` holds vec_id, label, embedding, low and high: lists with the least and the highest score that each slot
    takes. Rows need the anchor's label or, if not ``same_label``, another one.
    """
    prepared = {}
    for n, part in by_dimension(anchors):
        limits = [np.stack([np.array(x, dtype=np.int64) for x in part[c]]).T for c in ("low", "high")]
        prepared[n] = part["vec_id"].to_numpy(), part["label"].to_numpy(), *limits, whole_rows(part["embedding"], scale)
    shared = index.sparkSession.sparkContext.broadcast(prepared)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = {}
        for batch in batches:
            for n, part in by_dimension(batch):
                if n in shared.value:
                    ids, labels, low, high, rows = shared.value[n]
                    if n not in state:
                        state[n] = AnchorCodes(rows), [BestRows(len(ids), k) for _ in low]
                    for begin in range(0, len(ids), TILE):
                        search_rows(*state[n], ids, labels, low, high, rows, part, begin)
        for n, (_, slots) in state.items():
            for slot, best in enumerate(slots):
                yield pd.DataFrame({"anchor_id": shared.value[n][0][best.query], "slot": slot, "vec_id": best.id,
                                    "score": best.score})

    def search_rows(codes, slots, ids, labels, low, high, rows, part, begin) -> None:
        """Adds the rows of ``part`` that belong to the best of the anchors from ``begin`` on."""
        tile = slice(begin, begin + TILE)
        others, other_labels, along, over = (part[c].to_numpy() for c in ("vec_id", "label", "along", "over"))
        signs = np.frombuffer(b"".join(part["code"]), dtype=np.uint64).reshape(len(part), -1)
        fits = ((labels[tile, None] == other_labels) == same_label) & (ids[tile, None] != others)
        least, most = codes.intervals(tile, signs, along, over)
        wanted = np.zeros(len(part), dtype=bool)
        for slot, best in enumerate(slots):
            reach = np.maximum(low[slot, tile], best.least[tile])[:, None]
            wanted |= (fits & (most >= reach) & (least <= high[slot, tile, None])).any(axis=0)
        wanted = np.flatnonzero(wanted)
        scores = integer_products(rows[tile], whole_rows(part["embedding"].iloc[wanted], scale)) if len(wanted) else None
        for slot, best in enumerate(slots if len(wanted) else ()):
            one, other = np.nonzero(fits[:, wanted] & (scores >= low[slot, tile, None]) & (scores <= high[slot, tile, None])
                                    & best.reached(scores, others[wanted], tile))
            best.add(one + begin, others[wanted][other], scores[one, other])

    return index.mapInPandas(search, "anchor_id long, slot int, vec_id long, score long")


def ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of every group with their rank."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80,
                   scale: int = 256, batch: int = 4096) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ranked from 1 for each positive.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores. The negatives of a
    positive are the ``negatives`` rows of other labels with the highest scores between ``share`` per cent of its score
    and its score. The score is the inner product of floor(``scale`` * x); ties go to the smaller vec_id. Both tables
    hold vec_id, label (a whole number) and embedding. ``batch`` anchors are searched at a time.
    """
    def usable(table: DataFrame) -> DataFrame:
        return table.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").where(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding"))

    index = stored(coded(usable(vectors), scale), "sign-codes")
    asked = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")

    def alike(some: pd.DataFrame) -> DataFrame:
        any_score = {"low": [[LEAST]] * len(some), "high": [[MOST]] * len(some)}
        return best_rows(index, some.assign(**any_score), scale, positives, same_label=True)

    found = stored(ranked(in_batches(asked, "vec_id", batch, alike, "positives"), ["anchor_id"], positives), "positives")
    scores = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("slots"))

    def unlike(some: pd.DataFrame) -> DataFrame:
        high = [[s["score"] for s in slots] + [LEAST] * (positives - len(slots)) for slots in some["slots"]]
        # The least whole number from which 100 times it reaches the share of the positive's score.
        low = [[-(-share * int(s["score"]) // 100) for s in slots] + [MOST] * (positives - len(slots)) for slots in some["slots"]]
        return best_rows(index, some.assign(low=low, high=high), scale, negatives, same_label=False)

    tried = asked.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    near = ranked(in_batches(tried, "vec_id", batch, unlike, "negatives"), ["anchor_id", "slot"], negatives)
    return near.select("anchor_id", (F.col("slot") + 1).alias("of"), "rank", F.col("vec_id").alias("negative_id"),
                       F.col("score").alias("negative_score")).join(
        found.select("anchor_id", F.col("rank").alias("of"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score")), ["anchor_id", "of"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Toxicity: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are the distinct single words, their first four letters (which
inflected forms share), word pairs and pairs with one word between them, hashed into a fixed number of weights. Training visits one
document after another with a learning rate per weight; the L1 penalty
leaves most weights at exactly zero, so only the others are broadcast.

A null text counts as empty. An empty text has no feature and gets the
score of the bias alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogspark.llm import arrays

WEIGHTS = 1 << 18
STEM = 4


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of every word, pair and skip pair, and the number of the text each belongs to."""
    words, offsets = arrays.word_hashes(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    stems = arrays.mix(arrays.word_hashes(texts, STEM)[0] + np.uint64(1))
    hashes, owners = [words, stems], [text_of, text_of]
    for gap in (1, 2):
        if len(words) > gap:
            same = text_of[gap:] == text_of[:-gap]
            hashes.append(arrays.mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
            owners.append(text_of[gap:][same])
    return (np.concatenate(hashes) & np.uint64(WEIGHTS - 1)).astype(np.int64), np.concatenate(owners)


class ToxicityModel:
    """Sparse weights (sorted by number) and a bias."""

    def __init__(self, numbers: np.ndarray, weights: np.ndarray, bias: float):
        self.numbers, self.weights, self.bias = numbers, weights, bias

    @classmethod
    def fit(cls, texts: list[str], toxic: list[int], passes: int = 2, alpha: float = 1.0, beta: float = 1.0,
            l1: float = 3.0, l2: float = 1.0) -> ToxicityModel:
        """Fit on texts held in memory; callers bound their number."""
        documents = []
        for part in arrays.chunks(texts):
            numbers, owners = features(texts[part])
            distinct = np.unique(owners * WEIGHTS + numbers)
            ends = np.searchsorted(distinct, np.arange(1, len(texts[part])) * WEIGHTS)
            documents += np.split((distinct % WEIGHTS).astype(np.int32), ends)
        # The last place holds the bias.
        z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

        def weights_at(at: np.ndarray) -> np.ndarray:
            kept = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == WEIGHTS, 0.0, l1), 0.0)
            return -kept / ((beta + np.sqrt(n[at])) / alpha + l2)

        order = np.random.default_rng(7)
        for _ in range(passes):
            for i in order.permutation(len(documents)):
                at = np.append(documents[i], WEIGHTS)
                w = weights_at(at)
                error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - toxic[i]
                step = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
                z[at] += error - step * w
                n[at] += error * error
        w = weights_at(np.arange(WEIGHTS + 1))
        used = np.flatnonzero(w[:-1])
        return cls(used, w[used], float(w[-1]))

    def score_texts(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        dense = np.zeros(WEIGHTS)
        dense[self.numbers] = self.weights
        found = []
        for part in arrays.chunks(texts):
            some = [t or "" for t in texts[part]]
            numbers, owners = features(some)
            matters = dense[numbers] != 0
            distinct = np.unique(owners[matters] * WEIGHTS + numbers[matters])
            total = np.bincount(distinct // WEIGHTS, dense[distinct % WEIGHTS], minlength=len(some)) + self.bias
            found.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return np.concatenate(found) if found else np.zeros(0)

    def score(self, docs: DataFrame, text: str = "text") -> Column:
        """Column with the toxicity of each text of ``docs``."""
        model = docs.sparkSession.sparkContext.broadcast((self.numbers, self.weights, self.bias))

        @F.pandas_udf("double")
        def score(batch: pd.Series) -> pd.Series:
            return pd.Series(ToxicityModel(*model.value).score_texts(batch.tolist()), dtype="float64")

        return score(F.col(text))

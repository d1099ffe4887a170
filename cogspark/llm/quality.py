"""Text quality: a linear-chain conditional random field over the lines of a document.

Every line is good or bad. Its own shape and that of the lines before and
after it speak for either, and a coupling weight makes neighbouring lines
agree. The forward-backward algorithm gives each line's probability of
being good; their mean, weighted by line length, is the quality of the
document. Training only knows documents, so each line takes the label of
its document.

A null text counts as empty, and an empty text is one empty line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogspark.llm import arrays

SHAPES = 11


def line_shapes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape of every line with those of its neighbours, line lengths, and each text's offset among the lines."""
    points, offsets = arrays.code_points(texts)
    ends = np.flatnonzero(points == ord("\n"))
    begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    lines = np.searchsorted(begins, offsets)
    bounds = np.concatenate([[0], ends + 1])

    def count(mask: np.ndarray) -> np.ndarray:
        return arrays.sum_by_text(mask.astype(np.int64), bounds).astype(np.float64)

    letters = arrays.letter_table()[points]
    spaces = (points == 32) | (points == 9)
    upper = letters & arrays.upper_table()[points]
    digits = arrays.word_table()[points] & ~letters
    signs = ~(letters | spaces | digits | (points == ord("\n")))
    soft = signs & np.isin(points, np.array([ord(c) for c in ".,;:?'\"-()"]))
    word_starts = letters & np.concatenate([[True], ~letters[:-1]])
    length = (ends - begins).astype(np.float64)
    size = np.maximum(length, 1)
    words = np.maximum(count(word_starts), 1)
    substrings = arrays.SubstringHashes(points)
    word_begins, word_ends = arrays.runs(arrays.word_table()[points])
    said = substrings.of(word_begins, word_ends)
    echoes = np.zeros(len(points), dtype=bool)
    echoes[word_begins[1:][said[1:] == said[:-1]]] = True
    repeated = np.zeros(len(begins))
    hashes = substrings.of(begins, ends) + np.repeat(
        arrays.mix(np.arange(len(texts), dtype=np.uint64)), np.diff(lines))
    _, first, times = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated[:] = (times[first] > 1) & (length > 0)
    own = np.column_stack([
        count(letters) / size, count(upper) / np.maximum(count(letters), 1), count(digits) / size,
        (count(signs) - count(soft)) / size, count(soft) / size, count(spaces) / size,
        np.minimum(count(letters) / words, 20) / 10, np.log1p(length) / 5, repeated, count(echoes) / words, length == 0])
    text_of = np.repeat(np.arange(len(texts)), np.diff(lines))
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = (text_of[1:] == text_of[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * joined, own[1:] * joined
    return np.hstack([own, before, after, np.ones((len(own), 1))]), length, lines


def good_line_chances(evidence: np.ndarray, coupling: float, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once.

    ``evidence`` is each line's log-odds of being good by its features alone, ``coupling`` the weight of two
    neighbours agreeing. Returns each line's probability of being good, and of agreeing with the line before it
    (0 for a first line).
    """
    begins, counts = lines[:-1], np.diff(lines)
    longest_first = np.argsort(-counts, kind="stable")
    begins, counts = begins[longest_first], counts[longest_first]
    forward, backward = evidence.copy(), np.zeros_like(evidence)

    def passed(odds: np.ndarray) -> np.ndarray:
        """Log-odds that a message with ``odds`` gives to the next line."""
        return np.logaddexp(odds + coupling, 0) - np.logaddexp(odds, coupling)

    steps = int(counts[0]) if len(counts) else 0
    alive = np.searchsorted(-counts, -np.arange(1, steps + 1), side="right")
    for t in range(1, steps):
        at = begins[:alive[t]] + t
        forward[at] += passed(forward[at - 1])
    for t in range(steps - 1, 0, -1):
        at = begins[:alive[t]] + t
        backward[at - 1] = passed(backward[at] + evidence[at])
    good = 1 / (1 + np.exp(-np.clip(forward + backward, -35, 35)))
    agree = np.zeros_like(good)
    inner = np.ones(len(evidence), dtype=bool)
    inner[begins[counts > 0]] = False
    at = np.flatnonzero(inner)
    left, right = forward[at - 1], evidence[at] + backward[at]
    same = np.logaddexp(0, left + right) + coupling
    agree[at] = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - same, -35, 35)))
    return good, agree


class QualityModel:
    """Feature weights and the coupling of neighbouring lines."""

    def __init__(self, weights: np.ndarray, coupling: float):
        self.weights, self.coupling = weights, coupling

    @classmethod
    def fit(cls, texts: list[str], good: list[int], steps: int = 300, rate: float = 0.1,
            shrink: float = 1e-4) -> QualityModel:
        """Fit on texts held in memory by gradient ascent on the conditional likelihood; callers bound their number."""
        weights, coupling = np.zeros(3 * SHAPES + 1), 0.0
        if not texts:
            return cls(weights, coupling)
        # The character arrays of a few texts at a time; only the features of their lines stay.
        parts = [line_shapes(texts[part]) for part in arrays.chunks(texts)]
        shapes, counts = (np.concatenate(x) for x in zip(*((shapes, np.diff(lines)) for shapes, _, lines in parts)))
        lines = np.concatenate([[0], np.cumsum(counts)])
        truth = np.repeat(np.asarray(good, dtype=np.float64), counts)
        share = np.repeat(1 / np.maximum(counts, 1), counts) / len(texts)
        inner = np.ones(len(truth), dtype=bool)
        inner[lines[:-1]] = False
        momentum, scale = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
        for i in range(1, steps + 1):
            chance, agree = good_line_chances(shapes @ weights, coupling, lines)
            slope = np.append(((truth - chance) * share) @ shapes, ((1 - agree) * share)[inner].sum())
            slope -= shrink * np.append(weights, 10 * coupling)
            momentum = 0.9 * momentum + 0.1 * slope
            scale = 0.99 * scale + 0.01 * slope * slope
            move = rate * momentum / (1 - 0.9**i) / (np.sqrt(scale / (1 - 0.99**i)) + 1e-8)
            weights, coupling = weights + move[:-1], coupling + move[-1]
        return cls(weights, float(coupling))

    def score_texts(self, texts: list[str | None]) -> np.ndarray:
        """Share of each text, by length, that lies in good lines."""
        found = []
        for part in arrays.chunks(texts):
            shapes, length, lines = line_shapes([t or "" for t in texts[part]])
            chance, _ = good_line_chances(shapes @ self.weights, self.coupling, lines)
            weight = length + 1
            found.append(arrays.sum_by_text(chance * weight, lines) / arrays.sum_by_text(weight, lines))
        return np.clip(np.concatenate(found), 0, 1) if found else np.zeros(0)

    def score(self, docs: DataFrame, text: str = "text") -> Column:
        """Column with the quality of each text of ``docs``."""
        weights, coupling = self.weights, self.coupling

        @F.pandas_udf("double")
        def score(batch: pd.Series) -> pd.Series:
            return pd.Series(QualityModel(weights, coupling).score_texts(batch.tolist()), dtype="float64")

        return score(F.col(text))

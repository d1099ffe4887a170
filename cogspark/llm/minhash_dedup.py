"""Near-duplicate documents by weighted MinHash signatures of word shingles.

A document is the multiset of its runs of five words. Signatures follow
BagMinHash: every shingle owns one Poisson process for each level of its
weight (the first occurrence, the second, the next two, the next four and
so on), whose points carry a time, a signature place and an occurrence
number. A place keeps its earliest point whose occurrence the document
has. Two documents agree in a place with the probability of their weighted
Jaccard similarity. Most points come too late to matter and are never
made, so a signature costs about one hash per shingle.

Signatures are cut into bands. Documents that share a band may be similar;
whether they are is decided by the exact overlap of their multisets.

Texts with the same words (letters and digits, lower case, in order) are
one class from the start. Texts without any word are one class if all
their characters are equal; a null text counts as empty. Under five words,
the whole text is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogspark.llm import arrays
from cogspark.llm.grouping import classes_by_buckets
from cogspark.llm.stored import stored

WORDS = 5
BANDS, ROWS = 20, 4
PLACES = BANDS * ROWS


def _uniform(hashes: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1] from hashes."""
    return ((hashes >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each text and place, the hash of the earliest point. ``begins`` are the texts' offsets in ``shingles``."""
    texts = len(begins) - 1
    text_of = np.repeat(np.arange(texts), np.diff(begins))
    order = np.lexsort((shingles, text_of))
    shingles, text_of = shingles[order], text_of[order]
    new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])])[:len(shingles)]
    first = np.flatnonzero(new)
    have = np.diff(np.append(first, len(shingles)))
    shingles, text_of = shingles[first], text_of[first]
    # Level 0 covers the first occurrence, level k those above 2**(k-1) up to 2**k, at the rate of their number.
    levels = np.ceil(np.log2(have)).astype(np.int64)
    owner = np.repeat(np.arange(len(shingles)), levels + 1)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels + 1) - levels - 1, levels + 1)
    below = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(below, 1.0)
    state = arrays.mix(shingles[owner] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    text_of, have = text_of[owner], have[owner]
    time = -np.log(_uniform(arrays.mix(state + np.uint64(1)))) / rate

    out, earliest = np.zeros(texts * PLACES, dtype=np.uint64), np.full(texts * PLACES, np.inf)
    earliest.reshape(texts, PLACES)[np.diff(begins) == 0] = 0
    # Points before the horizon fill most texts' places at once; the few others get a later one.
    horizon = 1.5 * PLACES * np.log(PLACES) / np.maximum(np.diff(begins), 1)
    waiting = np.arange(len(state))
    while len(waiting):
        now = waiting[time[waiting] <= horizon[text_of[waiting]]]
        while len(now):
            state[now] = arrays.mix(state[now] + np.uint64(1))
            place = (arrays.mix(state[now] + np.uint64(2)) % np.uint64(PLACES)).astype(np.int64)
            occurrence = below[now] + np.ceil(_uniform(arrays.mix(state[now] + np.uint64(3))) * rate[now])
            valid = now[occurrence <= have[now]]
            at = text_of[valid] * PLACES + place[occurrence <= have[now]]
            np.minimum.at(earliest, at, time[valid])
            won = earliest[at] == time[valid]
            out[at[won]] = state[valid[won]]
            time[now] -= np.log(_uniform(arrays.mix(state[now] + np.uint64(1)))) / rate[now]
            now = now[time[now] <= horizon[text_of[now]]]
        open_ = earliest.reshape(texts, PLACES).max(axis=1) > horizon
        waiting = waiting[open_[text_of[waiting]]]
        horizon = np.where(open_, 2 * horizon, horizon)
    return out.reshape(texts, PLACES)


def band_hashes(signed: np.ndarray) -> np.ndarray:
    """One hash for each text and band of its signature."""
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signed), 1))
    for row in range(ROWS):
        out = arrays.mix(out + signed[:, row::ROWS])
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, texts in arrays.text_parts(batches):
        words, offsets = arrays.word_hashes(texts)
        high, low = arrays.wording_digests(texts).T
        shingles, begins = arrays.shingle_hashes(words, offsets, WORDS)
        bands = band_hashes(signatures(shingles, begins)).astype(np.int64)
        held = pa.array([b if n else b[:0] for b, n in zip(bands, np.diff(begins))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(high.copy()), pa.array(low.copy()), held],
                                         ["doc_id", "high", "low", "bands"])


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, texts in arrays.text_parts(batches):
        shingles, begins = arrays.shingle_hashes(*arrays.word_hashes(texts), WORDS)
        rows = [np.sort((shingles[a:b] >> np.uint64(33)).astype(np.int32)) for a, b in zip(begins[:-1], begins[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(rows, pa.list_(pa.int32()))], ["doc_id", "shingles"])


def overlap(one: np.ndarray, other: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted multisets."""
    both = np.concatenate([one, other])
    values, at = np.unique(both, return_inverse=True)
    counts = np.bincount(at[:len(one)], minlength=len(values)), np.bincount(at[len(one):], minlength=len(values))
    return float(np.minimum(*counts).sum() / np.maximum(*counts).sum()) if len(both) else 1.0


def shared_shingles(one: list[np.ndarray], other: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of the common multiset of each of ``one`` and each of ``other``, all sorted.

    Numbering the occurrences of a value turns multisets into sets, whose common sizes are a product of two matrices of
    zeros and ones; it is summed over ``width`` columns at a time.
    """
    sizes = np.array([len(s) for s in [*one, *other]])
    values, owner = np.concatenate([*one, *other]).astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)
    new = np.concatenate([[True], (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])])[:len(values)]
    first = np.flatnonzero(new)
    occurrence = np.arange(len(values)) - np.repeat(first, np.diff(np.append(first, len(values))))
    column = np.unique((values << 32) + occurrence, return_inverse=True)[1]
    held = owner < len(one)
    both = np.intersect1d(column[held], column[~held])
    place = np.full(column.max(initial=-1) + 1, -1)
    place[both] = np.arange(len(both))
    column = place[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(one), len(other)))
    for begin in range(0, len(both), width):
        part = slice(*np.searchsorted(column, [begin, begin + width]))
        has = np.zeros((len(sizes), min(width, len(both) - begin)), dtype=np.float32)
        has[owner[part], column[part] - begin] = 1
        total += has[:len(one)] @ has[len(one):].T
    return total


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, class_id) of every row of ``docs`` (doc_id, text); a class is named by its smallest doc_id.

    Classes join documents whose similarity is ``least`` or more, directly or through others.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, high long, low long, bands array<long>"), "signatures")
    equal = stored(signed.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"),
                                                     F.first("bands").alias("bands")), "equal-texts")
    bands = equal.select(F.explode("bands").alias("bucket"), F.col("first_id").alias("id"))
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("items")).where("items > 1")
    members = stored(bands.join(shared.select("bucket"), "bucket"), "bands")
    met = members.select(F.col("id").alias("doc_id")).distinct()
    shingles = stored(docs.select("doc_id", "text").join(met, "doc_id", "left_semi").mapInArrow(
        _shingle, "doc_id long, shingles array<int>"), "shingles")

    @F.pandas_udf("double")
    def similarity(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([overlap(a, b) for a, b in zip(one, other)], dtype="float64")

    def similar(pairs: DataFrame) -> DataFrame:
        one, other = (shingles.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"of_{n}")) for n in "ab")
        return pairs.join(one, "a").join(other, "b").where(similarity("of_a", "of_b") >= least).select("a", "b")

    def alike(one: list[np.ndarray], other: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
        common = shared_shingles(one, other)
        either = np.array([len(s) for s in one])[:, None] + np.array([len(s) for s in other]) - common
        return wanted & (common / either >= least)

    contents = shingles.select(F.col("doc_id").alias("id"), F.col("shingles").alias("content"))
    classes = classes_by_buckets(members, similar, contents, alike).withColumnRenamed("id", "first_id")
    named = equal.join(classes, "first_id", "left").select("high", "low", F.coalesce("class_id", "first_id").alias("class_id"))
    return signed.join(named, ["high", "low"]).select("doc_id", "class_id")


def without_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose document is the first of its class; columns stay as they are."""
    kept = near_duplicates(docs, least).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")

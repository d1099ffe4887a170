"""Bounded training samples and hold-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_TRAINING_TEXT = 200_000


def fold(key: Column, folds: int) -> Column:
    """Fold number of a key: CRC-32 of its text modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at the most, chosen by a hash of ``key`` so that reruns agree."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of about ``most`` labelled documents, for fitting a classifier.

    The sampled labels are few, whatever the size of the tables, so they are broadcast and the texts stay in place.
    Texts over 200,000 characters are left out of a sample; scoring reads texts of any length.
    """
    some = bounded_sample(labels.where(F.col(label).isNotNull()), "doc_id", most)
    texts = documents.select("doc_id", "text").where(F.length("text") <= LONGEST_TRAINING_TEXT)
    return texts.join(F.broadcast(some.select("doc_id", F.col(label).alias("label"))), "doc_id")

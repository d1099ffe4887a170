"""Document fingerprints: quartile bucket digests of byte triplets.

Every triplet of bytes spaced four apart is hashed into one of 1024 buckets;
the spacing joins bytes of different syllables, so that counts tell texts
apart rather than languages. The digest
writes for each bucket in which quarter of all buckets its count lies
(two bits), after the quartiles' ratios and the text's length on a log
scale. Small edits move few buckets, so similar texts have similar
digests, and any two digests compare in constant time.

The empty text has a digest of its own: length zero and all buckets in
the lowest quarter. A null text counts as empty.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
SPACING = 4
HEADER = 4
BLOCK = 50_000  # documents to a block in large tables


def digest(text: str) -> str:
    """Hexadecimal digest of a text's UTF-8 bytes."""
    data = text.encode("utf-8", "surrogatepass")
    padded = np.frombuffer(data + bytes(2 * SPACING), dtype=np.uint8).astype(np.uint32)
    triplets = ((padded[:len(data)] << 16) | (padded[SPACING:SPACING + len(data)] << 8)
                | padded[2 * SPACING:]) * np.uint32(2654435761)
    triplets = (triplets ^ (triplets >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    counts = np.bincount(triplets >> np.uint32(22), minlength=BUCKETS)
    low, middle, high = np.partition(counts, (BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1))[
        [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts > low).astype(np.uint8) + (counts > middle) + (counts > high)
    packed = (quarters[::4] << 6) | (quarters[1::4] << 4) | (quarters[2::4] << 2) | quarters[3::4]
    length = min(0xFFFF, round(1000 * math.log1p(len(data))))
    ratios = [min(15, 15 * int(q) // max(1, int(high))) for q in (low, middle)]
    return f"{length:04x}{ratios[0]:x}{ratios[1]:x}{packed.astype(np.uint8).tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """Likeness of two digests from 0 to 1.

    A bucket costs its distance in quarters, squared, so that far moves count most. A difference in length costs too,
    up to a tenth. The score is scaled so that unrelated counts come out near 0.
    """
    a, b = (np.frombuffer(bytes.fromhex(d[HEADER + 2:]), dtype=np.uint8) for d in (one, other))
    apart = sum(((((a >> s) & 3).astype(np.int16) - ((b >> s) & 3)) ** 2).sum() for s in (0, 2, 4, 6))
    length = abs(int(one[:HEADER], 16) - int(other[:HEADER], 16)) / 1000
    return float(max(0.0, 1 - apart / (2.5 * BUCKETS)) * (1 - min(0.1, length / 20)))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following`` (or all of it)."""
    moved = len(text) // 4
    return text[:len(text) - moved] + following[:moved]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by block and doc_id: each of a block's own documents with the one after it."""
    held = None
    for batch in batches:
        rows = []
        for block, doc_id, text, borrowed in zip(batch["block"], batch["doc_id"], batch["text"], batch["borrowed"]):
            now = (block, doc_id, text, digest(text))
            if held and held[0] == block:
                _, own_id, own, own_digest = held
                changed = edited(own, text)
                changed_digest = digest(changed)
                rows.append((own_id, len(own), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                             own_digest, changed_digest, likeness(own_digest, changed_digest),
                             likeness(own_digest, now[3])))
            held = None if borrowed else now
        yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                          "near_edited", "near_next"])


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, of its text edited with the next one's beginning, and their likeness.

    The next document is the one with the next higher doc_id, and the first one after the last. Documents are dealt to
    blocks of equally wide ranges of ids, a few for each task, so every text moves once. The first document of a block
    is also sent, as a borrowed row, to the block before it. There are so few blocks that a broadcast can name these.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, low, high = texts.agg(F.count(F.lit(1)), F.min("doc_id"), F.max("doc_id")).first()
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) + rows // BLOCK
    width = ((high or 0) - (low or 0)) // blocks + 1
    block = F.floor((F.col("doc_id") - F.lit(low or 0)) / width)
    firsts = texts.groupBy(block.alias("block")).agg(F.min("doc_id").alias("doc_id"))
    order = Window.orderBy("block")
    ends = firsts.agg(F.max("block").alias("last")).scalar()
    before = firsts.select("doc_id", F.coalesce(F.lag("block").over(order), ends).alias("block"))
    own = texts.select(block.alias("block"), "doc_id", "text", F.lit(0).alias("borrowed"))
    borrowed = texts.join(F.broadcast(before), "doc_id").select("block", "doc_id", "text", F.lit(1).alias("borrowed"))
    dealt = own.unionByName(borrowed).repartition("block").sortWithinPartitions("block", "borrowed", "doc_id")
    return dealt.mapInPandas(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")

"""Mixing sources to target weights, by exact quotas split among output shards.

Each source is a stream of its documents in an order given by a hash of
their ids, cut into blocks of words. A source's target says how many words
the mix takes from the stream; beyond its end the stream starts again. The
quotas of all sources, counted in blocks, are split between the two halves
of the output shards by a multivariate hypergeometric draw, and so on down
to single shards. So every shard holds the sources in about the target
proportions and the totals are exact. Shards take disjoint runs of each
source's permuted blocks, and a document goes where it begins. Within a
shard a hash sets the order.

Where a target is reached inside a document, the mix takes that document's
first words only: one document a source at the most.

A null text has no words and is never taken; a null source is a source.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogspark.llm.stored import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_BLOCKS = 10**8
WORDS_PER_SHARD = 2_000_000


def targets(sizes: list[int], weights: list[float], most_repeats: int = 3) -> list[float]:
    """Words to take from each source: the total shared by weight, no source above ``most_repeats`` times its size.

    What a source cannot give is shared again among the others.
    """
    total, open_, out = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    left = total
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most_repeats * sizes[i]}
        for i in full or open_:
            out[i] = float(most_repeats * sizes[i]) if full else share * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def split_quotas(quotas: list[int], shards: int, seed: int = 0) -> np.ndarray:
    """Blocks of each source (column) in each shard (row), by recursive hypergeometric halving."""
    if shards == 1:
        return np.array([quotas], dtype=np.int64)
    left = shards // 2
    draws = np.random.default_rng([seed, shards]).multivariate_hypergeometric(
        quotas, sum(quotas) * left // shards, method="marginals") if sum(quotas) else np.zeros(len(quotas), dtype=np.int64)
    rest = np.asarray(quotas, dtype=np.int64) - draws
    return np.vstack([split_quotas(draws.tolist(), left, 2 * seed + 1),
                      split_quotas(rest.tolist(), shards - left, 2 * seed + 2)])


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), shards: int | None = None,
             most_repeats: int = 3, block_words: int = 1024) -> DataFrame:
    """(doc_id, size, source_size, target, copies) of every document.

    ``copies`` lists the times that the mix takes the document, each with its shard and the number of words taken.
    Sources take ``weights`` in turn, by code point order with null last. One row per source reaches the driver and
    comes back as a broadcast table. Without ``shards``, a shard holds about two million words, up to 4096 shards.
    """
    spark = docs.sparkSession
    key = F.to_json(F.struct("source"))
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                               .alias("size")).withColumns({"key": key, "place": F.xxhash64("doc_id")})
                   .withColumn("slice", F.shiftright("place", 64 - 12)), "sizes")
    slices = sized.groupBy("key", "source", "slice").agg(F.sum("size").alias("words"))
    sources = sorted(slices.groupBy("key", "source").agg(F.sum("words").alias("words")).collect(),
                     key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_repeats)
    words = [round(t) for t in wanted]
    block = max(block_words, sum(words) // MOST_BLOCKS)
    shards = shards or min(4096, max(16, sum(words) // WORDS_PER_SHARD))
    ends = np.cumsum(split_quotas([-(-w // block) for w in words], shards), axis=0)
    table = spark.createDataFrame(
        [(r["key"], r["words"], wanted[i], words[i], [int(e) for e in ends[:, i]]) for i, r in enumerate(sources)],
        "key string, source_size long, target double, words_wanted long, shard_ends array<long>")
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("key", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("slice_begin"))
    within = Window.partitionBy("key", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("begin", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, ["key", "slice"]).join(F.broadcast(table), "key")
              .withColumn("begin", F.col("begin") + F.col("slice_begin")))
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda lap: F.struct(
        F.size(F.filter("shard_ends", lambda end: end <= F.floor((lap * F.col("source_size") + F.col("begin")) / block)))
        .alias("shard"),
        F.least(F.col("size"), F.col("words_wanted") - lap * F.col("source_size") - F.col("begin")).alias("words"))),
        lambda copy: copy["words"] > 0)
    return placed.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: repeated, left out, or cut to the words taken; columns as they were.

    Rows are dealt to partitions by shard and follow each other in a shuffled order there.
    """
    name = free_name(docs, "copy")
    copy = F.col(name)
    plan = mix_plan(docs, **options).dropDuplicates(["doc_id"]).select("doc_id", "size", F.explode("copies").alias("copy")).select(
        "doc_id", F.struct("copy.shard", "copy.words", "size").alias(name))
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), copy["words"].cast("int")), "")
    taken = docs.join(plan, "doc_id").withColumn(
        "text", F.when(copy["words"] < copy["size"], cut).otherwise(F.col("text")))
    return (taken.repartition(copy["shard"]).sortWithinPartitions(copy["shard"], F.xxhash64("doc_id", copy["words"]))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))

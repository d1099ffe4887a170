"""Classes of similar items that meet in buckets.

A bucket holds items that may be similar; an exact test decides. Three
passes follow each other, each over what the ones before left apart:

1. every item with the best-connected item of all its buckets;
2. every item with the best-connected item in each of its buckets;
3. all remaining pairs of a bucket whose items are in different classes.

An item in many full buckets lies in the middle of its group, where its
similarity to the others is highest, so the first two passes settle nearly
all items at the cost of a few tests each. For the third, a bucket's
members are dealt to blocks of bounded size, and each two blocks are
compared within one task, so that pairs never become rows and a full bucket
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogspark.llm.embedding_dedup import local_components
from cogspark.llm.stored import connected_components, stored

BLOCK = 256


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Each group of rows with equal ``keys``, from batches sorted by them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].iloc[-1].to_numpy() != values[0]).any():
            yield pd.concat(held)
            held = []
        for begin, end in zip([0, *cuts], cuts):
            yield pd.concat([*held, batch.iloc[begin:end]]) if held else batch.iloc[begin:end]
            held = []
        held.append(batch.iloc[cuts[-1] if len(cuts) else 0:])
    if held:
        yield pd.concat(held)


def links_in_blocks(members: DataFrame, contents: DataFrame,
                    alike: Callable[[list, list, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) that join all similar items that share a bucket and differ in class.

    Two blocks return one star for each linked set of theirs, so that a full bucket gives no more links than it has
    rows. ``members`` has rows (bucket, id, class); the other arguments are those of ``classes_by_buckets``.
    """
    blocks = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("items")).where("items > 2").select(
        "bucket", F.ceil(F.col("items") / BLOCK).cast("int").alias("blocks"))
    dealt = (members.select("bucket", "id", "class").join(blocks, "bucket").join(contents, "id")
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                     "own", "id", "class", "content"))
    keys = ["bucket", "one", "two"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, keys):
            own, ids, classes = (group[c].to_numpy() for c in ("own", "id", "class"))
            one, two = group["one"].iloc[0], group["two"].iloc[0]
            first, second = np.flatnonzero(own == one), np.flatnonzero(own == two)
            wanted = classes[first][:, None] != classes[second][None, :]
            if one == two:
                wanted = np.triu(wanted)
            if wanted.any():
                content = group["content"].to_numpy()
                left, right = np.nonzero(alike(list(content[first]), list(content[second]), wanted))
                root = local_components(len(ids), first[left], second[right])
                joined = np.flatnonzero(root != np.arange(len(ids)))
                yield pd.DataFrame({"a": ids[joined], "b": ids[root[joined]]})

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a long, b long")


def classes_by_buckets(members: DataFrame, similar: Callable[[DataFrame], DataFrame], contents: DataFrame,
                       alike: Callable[[list, list, np.ndarray], np.ndarray]) -> DataFrame:
    """(id, class_id) of every item that is similar to another; a class is named by its smallest id.

    ``members`` has distinct rows (bucket, id) of buckets with two items or more. ``similar`` keeps those of the given
    pairs (a, b) that pass the exact test. ``alike`` is the same test within a task: it gets two lists of the
    ``content`` that ``contents`` (id, content) holds and a matrix of the pairs to test, and returns the matrix of those
    that pass.
    """
    fullness = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("items"))
    counted = members.join(fullness, "bucket")
    members = stored(counted.drop("items").join(counted.groupBy("id").agg(F.sum("items").alias("met")), "id"), "members")
    centrality = F.struct("met", "id")

    centre = members.groupBy("bucket").agg(F.max(centrality).alias("centre"))
    best = (members.join(centre, "bucket").groupBy(F.col("id").alias("a")).agg(F.max("centre").alias("centre"))
            .select("a", F.col("centre.id").alias("b")).where("a != b"))
    links = stored(similar(best), "similar")

    def apart(links: DataFrame) -> DataFrame:
        """Members of the buckets whose items are in several classes."""
        now = members.join(connected_components(links), "id", "left").withColumn("class", F.coalesce("component", "id"))
        several = now.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
        return stored(now.join(several.select("bucket"), "bucket").select("bucket", "id", "met", "class"), "apart")

    left = apart(links)
    centre = left.groupBy("bucket").agg(F.max_by(F.struct("id", "class"), centrality).alias("centre"))
    second = stored(left.join(centre, "bucket").where(F.col("class") != F.col("centre.class"))
                    .select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct(), "pairs")
    links = stored(links.unionByName(similar(second)), "similar")

    links = links.unionByName(stored(links_in_blocks(apart(links), contents, alike), "similar"))
    return connected_components(links).withColumnRenamed("component", "class_id")

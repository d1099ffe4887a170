"""Near-duplicate embeddings: spherical k-means cells, compared in blocks.

Equal vectors are folded into one with a count. Unit-length centres are
fitted on a bounded sample, and their number grows with the square root of
the number of vectors. Centres that would link with each other form one
cell, so that a dense group stays whole however many centres fall into it.
Each vector joins its nearest cells; two close vectors share one unless the
centres cut between them several times over.
The members of a cell are dealt to blocks of about a thousand, and every
pair of blocks is one task's group: a product of two matrices. A group
returns counts and a spanning star for each of its linked sets, never the
pairs, so large sets of near copies stay cheap to pass on.

Vectors that are null or empty, hold a null or non-finite component or have
length zero link with nothing, not even with equal ones. Vectors of
different dimensions never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogspark.llm.sampling import bounded_sample
from cogspark.llm.stored import connected_components, stored

BLOCK = 1024
MOST_CELLS = 4096


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; large and tiny components are first scaled to avoid overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(units: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of spherical k-means, started from distinct members of ``units``."""
    start = np.random.default_rng(11).permutation(len(units))[:cells]
    centres = units[start]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component, for links between nodes 0 to size-1."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def merge_centres(centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """``centres`` ordered by cell, and where each cell begins; centres linked directly or through others share one."""
    cell = local_components(len(centres), *np.nonzero(centres @ centres.T >= threshold))
    order = np.argsort(cell, kind="stable")
    return centres[order], np.unique(cell[order], return_index=True)[1]


def link_vectors(embeddings: DataFrame, threshold: float = 0.9, probes: int = 4, sample: int = 20_000,
                 cells: int | None = None) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``embeddings`` (vec_id, embedding).

    Vectors link if their cosine is ``threshold`` or more. ``probes`` is the number of cells that each vector joins and
    ``sample`` bounds the number of vectors that the centres are fitted on. ``cells`` is the number of centres, by
    default one that grows with the table.
    """
    spark = embeddings.sparkSession
    doubles = F.col("embedding").cast("array<double>")
    usable = (F.size("embedding") > 0) & F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        doubles, lambda x: x != 0)
    rows = embeddings.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = stored(rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("first_id"),
                                                                     F.count(F.lit(1)).alias("copies")), "vectors")
    total = distinct.count()
    some = bounded_sample(distinct, "first_id", sample).select("embedding").toPandas()["embedding"]
    by_size = {n: np.stack(list(g)).astype(np.float64) for n, g in some.groupby(some.map(len))}
    cells = cells or int(min(MOST_CELLS, max(1, round(total**0.5 / 4))))
    centres = spark.sparkContext.broadcast(
        {n: merge_centres(fit_cells(unit_rows(v), cells), threshold) for n, v in by_size.items()})

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, part in batch.groupby(batch["embedding"].map(len)):
                nearest = np.zeros((len(part), 1), dtype=np.int64)
                if n in centres.value:
                    ordered, begins = centres.value[n]
                    near = unit_rows(np.stack(list(part["embedding"])).astype(np.float64)) @ ordered.T
                    near = np.maximum.reduceat(near, begins, axis=1)
                    nearest = np.argsort(-near, axis=1, kind="stable")[:, :probes]
                yield pd.DataFrame({"first_id": part["first_id"].to_numpy(), "copies": part["copies"].to_numpy(),
                                    "embedding": part["embedding"].to_numpy(), "dimension": n, "cells": list(nearest)})

    assigned = stored(distinct.mapInPandas(
        assign, "first_id long, copies long, embedding array<float>, dimension int, cells array<long>"), "cells")
    members = assigned.select("*", F.explode("cells").alias("cell"))
    blocks = members.groupBy("dimension", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    dealt = (members.join(F.broadcast(blocks), ["dimension", "cell"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("first_id", "copies", "embedding", "cells", "dimension", "cell", "own",
                     F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the group's two blocks (or within its one), each seen in one cell only."""
        units = unit_rows(np.stack(list(group["embedding"])).astype(np.float64))
        ids, copies, own = (group[c].to_numpy() for c in ("first_id", "copies", "own"))
        one, two, cell = group["one"].iloc[0], group["two"].iloc[0], group["cell"].iloc[0]
        first, second = np.flatnonzero(own == one), np.flatnonzero(own == two)
        left, right = np.nonzero(units[first] @ units[second].T >= threshold)
        left, right = first[left], second[right]
        if one == two:
            left, right = left[left < right], right[left < right]
        # Two vectors may share several cells; the smallest shared one counts the link.
        joined = np.stack(list(group["cells"]))
        shared = (joined[left][:, :, None] == joined[right][:, None, :]).any(axis=2)
        here = np.where(shared, joined[left], np.iinfo(np.int64).max).min(axis=1) == cell if len(left) else shared.any(axis=1)
        left, right = left[here], right[here]
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        order = np.argsort(ids, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(ids))
        root = ids[order][local_components(len(ids), rank[left], rank[right])[rank]]
        used = links > 0
        return pd.DataFrame({"first_id": ids[used], "links": links[used].astype(np.int64), "root": root[used]})

    found = stored(dealt.groupBy("dimension", "cell", "one", "two").applyInPandas(
        compare, "first_id long, links long, root long"), "stars")
    components = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.join(found.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
               .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "first_id").alias("component")))
    linked = rows.where("usable").join(classes, "embedding").select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))

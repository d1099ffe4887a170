"""Intermediate tables and connected components, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogspark.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, so that later steps and lost executors
    start from the files instead of the plan behind them."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _towards_minimum(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Points the neighbours of each id (``a``) at the smallest id among them and itself.

    Smallest ids are a partial aggregate, joined back by id, so an id with very many neighbours is spread over tasks.
    """
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = pairs.join(least, "a")
    if larger_only:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a long, b long); a component is named by its smallest id.

    Alternates two steps until nothing changes: every id points its larger neighbours, then its smaller ones, at the
    smallest id in reach. Each round at least halves long chains, and each is written to the shared folder.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_minimum(both, larger_only=True)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        pairs = stored(_towards_minimum(down, larger_only=False), "links")
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

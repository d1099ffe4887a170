"""Item-level scoring: mean response per item, totals over scored items,
and the fixed-column item matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogspark import rules
from cogspark.functions import scored_item
from cogspark.operators.records import by_record

ADM = ["study_id", "recordid", "assessmentid", "id"]


def item_score_means(steps: DataFrame) -> DataFrame:
    """Mean non-null score per administration and item; repeated answers fold
    into their mean.  ``responses`` counts rows, copies included."""
    return (
        by_record(steps.where(F.col("id").isNotNull() & F.col("identifier").isNotNull()))
        .groupBy(*ADM, "identifier")
        .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("responses"))
    )


def scored_item_totals(means: DataFrame, instruments: tuple[str, ...] | None = None) -> DataFrame:
    """Sum of item means over each instrument's scored items.

    An administration counts when any of its items, scored or not, has a
    mean; one answered only on practice items totals 0.
    """
    instruments = instruments or tuple(
        i.assessmentid for i in rules.INSTRUMENTS if i.method in ("item_sum", "calibrated")
    )
    scored = scored_item()
    v = F.col("mean_score")
    return (
        means.where(F.col("assessmentid").isin(list(instruments)))
        .groupBy(*ADM)
        .agg(
            F.count(v).alias("_any"),
            F.sum(F.when(scored, v)).alias("_total"),
            F.count(F.when(scored, v)).alias("scored_items"),
        )
        .where(F.col("_any") > 0)
        .select(*ADM, F.coalesce(F.col("_total"), F.lit(0.0)).alias("total"), "scored_items")
    )


def item_mean_matrix(means: DataFrame, assessmentid: str = "memory-for-sequences") -> DataFrame:
    """One row per administration, one column per listed item.

    The pivot values are the fixed item list, so Spark needs no extra job
    to discover them and the column set never depends on the data.
    """
    items = list(rules.scored_items(assessmentid))
    return (
        means.where(F.col("assessmentid") == assessmentid)
        .groupBy("study_id", "recordid", "id")
        .pivot("identifier", items)
        .agg(F.first("mean_score"))
    )

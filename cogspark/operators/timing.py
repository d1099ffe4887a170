"""Reaction times rebuilt from screen-interaction event sequences.

For one step, let u be the position of the last ``uiEnabled`` event and d
that of the first ``touchDown``.  Any touch before u invalidates the step,
so the first touch after u is always d.  One hash aggregate per step is
therefore enough: no self-join, no sort, no UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogspark import rules
from cogspark.functions import elapsed_ms, parse_instant, scored_item
from cogspark.operators.records import REC, by_record

ADM = ["study_id", "recordid", "assessmentid", "id"]
STEP = ADM + ["stepIdentifier"]
TIMEOUT_MS = 2000


def interaction_events(interactions: DataFrame, control_events: DataFrame) -> DataFrame:
    """Interactions of timed instruments with their event names and instants.

    Both tables are shuffled once, by record, and each interaction takes the
    events of its id from a window. A join on the event id would deal a
    record's rows over all partitions; this way they stay side by side, which
    packs them tightly, and steps and administrations need no other shuffle.
    """
    timed = list(rules.TIMED_INSTRUMENTS)
    ui = interactions.where(
        F.col("assessmentid").isin(timed) & F.col("id").isNotNull() & F.col("stepIdentifier").isNotNull()
    ).select(
        *REC, "controlEvent", "id", "stepIdentifier", F.col("index").alias("interaction_index"),
        parse_instant("timestamp").alias("ts"), F.lit(False).alias("_is_event"),
    )
    # An event without a full key belongs to no interaction.
    ce = control_events.where(
        F.col("assessmentid").isin(timed) & F.col("study_id").isNotNull() & F.col("recordid").isNotNull()
        & F.col("id").isNotNull()
    ).select(
        *REC, F.col("id").alias("controlEvent"), F.col("index").alias("event_index"),
        F.col("event_name").alias("event"), F.lit(True).alias("_is_event"),
    )
    event = F.when(F.col("_is_event"), F.struct("event_index", "event"))
    return (
        by_record(ui.unionByName(ce, allowMissingColumns=True))
        .withColumn("_events", F.collect_list(event).over(Window.partitionBy(*REC, "controlEvent")))
        .where(~F.col("_is_event"))
        .select(*STEP, "interaction_index", "ts", F.inline_outer("_events"))
        .select(*STEP, "interaction_index", "event_index", "event", "ts")
    )


def step_reaction_times(events: DataFrame) -> DataFrame:
    """One row per step with ``rt_status`` and ``rt_ms``.

    Events are ordered by interaction index, then event index, packed into
    one long so the aggregate stays a hash aggregate.
    """
    pos = F.col("interaction_index").cast("long") * F.lit(1 << 32) + F.coalesce(F.col("event_index"), F.lit(0))
    is_u = F.col("event") == "uiEnabled"
    is_d = F.col("event") == "touchDown"
    agg = (
        events.withColumn("_pos", pos)
        .groupBy(*STEP)
        .agg(
            F.max(F.when(is_u, F.col("_pos"))).alias("_u"),
            F.min(F.when(is_d, F.col("_pos"))).alias("_d"),
            F.max_by(F.col("ts"), F.when(is_u, F.col("_pos"))).alias("_tu"),
            F.min_by(F.col("ts"), F.when(is_d, F.col("_pos"))).alias("_td"),
        )
    )
    status = (
        F.when(~scored_item("assessmentid", "stepIdentifier"), "unscored")
        .when(F.col("_u").isNull(), "no_enable")
        .when(F.col("_d").isNotNull() & (F.col("_d") < F.col("_u")), "early_touch")
        .when(F.col("_d").isNull(), "timeout")
        .otherwise("measured")
    )
    rt = (
        F.when(F.col("rt_status") == "timeout", F.lit(TIMEOUT_MS).cast("long"))
        .when(F.col("rt_status") == "measured", elapsed_ms(F.col("_tu"), F.col("_td")))
    )
    return agg.withColumn("rt_status", status).select(*STEP, "rt_status", rt.alias("rt_ms"))


def filled_reaction_times(times: DataFrame) -> DataFrame:
    """Invalid steps (no enable, early touch) take the exact median of the
    administration's valid times; other steps keep their own time.

    The median is a window aggregate partitioned by administration (at
    most a few hundred steps), so no extra join is needed.
    """
    valid = F.col("rt_status").isin("measured", "timeout")
    med = F.median(F.when(valid, F.col("rt_ms"))).over(Window.partitionBy(*ADM))
    fill = F.col("rt_status").isin("no_enable", "early_touch")
    return times.withColumn(
        "rt_final", F.when(fill, med).otherwise(F.col("rt_ms").cast("double"))
    )


def impute_response_times(steps: DataFrame, filled: DataFrame,
                          instruments: tuple[str, ...] = rules.TIMED_INSTRUMENTS) -> DataFrame:
    """Every step's ``responseTime`` replaced by the rebuilt time.

    Times are matched by key: a step without events gets NULL and never
    shifts another step's time.  Only timed instruments have rebuilt times.
    """
    s = by_record(steps.where(
        F.col("assessmentid").isin(list(instruments)) & F.col("id").isNotNull() & F.col("identifier").isNotNull()
    ).select(*ADM, "index", "identifier", "score", F.lit(True).alias("_is_step")))
    time = F.max("responseTime").over(Window.partitionBy(*ADM, "identifier"))
    return (
        s.unionByName(item_times(filled, "responseTime"), allowMissingColumns=True)
        .withColumn("responseTime", time)
        .where(F.col("_is_step"))
        .select(*ADM, "index", "identifier", "score", "responseTime")
    )


def item_times(filled: DataFrame, name: str) -> DataFrame:
    """Rebuilt times as (ADM, identifier, ``name``), at most one for each item.

    Times without a full key belong to no item.
    """
    keyed = filled.where(F.col("study_id").isNotNull() & F.col("recordid").isNotNull())
    return keyed.select(*ADM, F.col("stepIdentifier").alias("identifier"), F.col("rt_final").alias(name))

"""Comparisons that guard the meaning of scores: items that favour a platform, abilities that really changed, and what
rebuilt response times do to the timed scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogspark import rules
from cogspark.functions import parse_instant, scored_item
from cogspark.functions.columns import strip
from cogspark.operators import scoring
from cogspark.operators.items import ADM
from cogspark.operators.records import REC
from cogspark.plans.score_analytics import is_finite

DAY = 86_400_000_000


def operating_system(device_info: Column) -> Column:
    """Second part of a device description; NULL if there is none."""
    return strip(F.get(F.split(device_info, ";", -1), F.lit(1)))


def record_platforms(metadata: DataFrame) -> DataFrame:
    """(REC, apple) of records whose metadata name an Apple or an Android system, but not both."""
    system = F.lower(operating_system(F.col("deviceInfo")))
    apple = F.coalesce(system.startswith("ios") | system.startswith("ipados"), F.lit(False))
    android = F.coalesce(system.startswith("android"), F.lit(False))
    return (metadata.groupBy(*REC).agg(F.bool_or(apple).alias("apple"), F.bool_or(android).alias("android"))
            .where("apple != android").drop("android"))


def item_bias_by_platform(means: DataFrame, totals: DataFrame, metadata: DataFrame) -> DataFrame:
    """(assessmentid, identifier, apple, android, odds_ratio) of every scored item with answers.

    The Mantel-Haenszel odds ratio compares right and wrong answers on both platforms within strata of administrations
    with about the same share of right answers, so that a difference in ability between their users doesn't count.
    Above 1, the item is easier on Apple devices. Repeated answers that differ are left out.
    """
    share = F.round("total", 9) * 10 / F.col("scored_items")
    strata = totals.where("scored_items > 0").select(*ADM, F.floor(share).alias("stratum"))
    answers = means.where(scored_item() & F.col("mean_score").isin(0.0, 1.0)).select(*ADM, "identifier", "mean_score")
    placed = answers.join(strata, ADM).join(record_platforms(metadata), REC)

    def count(apple: bool, score: float) -> Column:
        return F.count_if((F.col("apple") == apple) & (F.col("mean_score") == score))

    tables = placed.groupBy("assessmentid", "identifier", "stratum").agg(
        count(True, 1.0).alias("a"), count(True, 0.0).alias("b"), count(False, 1.0).alias("c"), count(False, 0.0).alias("d"))
    n = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    return tables.groupBy("assessmentid", "identifier").agg(
        F.sum(F.col("a") + F.col("b")).alias("apple"), F.sum(F.col("c") + F.col("d")).alias("android"),
        F.try_divide(F.sum(F.col("a") * F.col("d") / n), F.sum(F.col("b") * F.col("c") / n)).alias("odds_ratio"))


# Ability and its standard error, by instrument.
ABILITY_SCORES = {
    "fnameb": ("fname_theta", "fname_sd"),
    "vocabulary": ("vocab_theta", "vocab_se"),
    "spelling": ("spell_theta", "spell_se"),
    "3DRotationV1": ("3drotation_finalTheta", "3drotation_finalSE"),
    "ProgressiveMatricesV1": ("progressivematrices_finalTheta", "progressivematrices_finalSE"),
}


def ability_change_flags(narrow: DataFrame, tasks: DataFrame, metadata: DataFrame, z_limit: float = 1.96) -> DataFrame:
    """Change from each participant's first to last ability on an instrument, against the error of both.

    ``narrow`` holds the scores of the instruments above. (study_id, healthcode, assessmentid, administrations, days,
    change, z, changed), for two administrations or more. First and last are aggregates, so that no participant's
    history is sorted in one task.
    """
    def score(position: int) -> Column:
        names = [pair[position] for pair in ABILITY_SCORES.values()]
        return F.max(F.when(F.col("scoreId").isin(names), F.col("score")))

    abilities = narrow.groupBy(*ADM).agg(score(0).alias("ability"), score(1).alias("error")).where(
        is_finite(F.col("ability")) & is_finite(F.col("error")) & (F.col("error") > 0))
    starts = tasks.where(F.col("assessmentid").isin(list(ABILITY_SCORES))).groupBy(*REC, F.col("steps").alias("id")).agg(
        F.min(parse_instant("startDate")).alias("start")).where("start IS NOT NULL")
    people = metadata.select(*REC, "healthcode").distinct()
    order, value = F.struct("start", "id"), F.struct("start", "ability", "error")
    ends = abilities.join(starts, [*REC, "id"]).join(people, REC).groupBy("study_id", "healthcode", "assessmentid").agg(
        F.count(F.lit(1)).alias("administrations"), F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"))
    change = F.col("last.ability") - F.col("first.ability")
    z = change / F.sqrt(F.col("first.error") ** 2 + F.col("last.error") ** 2)
    return ends.where("administrations >= 2").select(
        "study_id", "healthcode", "assessmentid", "administrations",
        ((F.unix_micros("last.start") - F.unix_micros("first.start")) / F.lit(float(DAY))).alias("days"),
        change.alias("change"), z.alias("z"), (F.abs(z) > z_limit).alias("changed"))


def rebuilt_time_effect(rebuilt: DataFrame, steps: DataFrame, tasks: DataFrame) -> DataFrame:
    """How the timed scores differ between rebuilt and device-recorded response times, per study and score.

    ``rebuilt`` holds the timed scores; the recorded ones follow from ``steps`` by the same rules. Both are stacked and
    grouped by administration, which takes one shuffle where a full join would take two.
    """
    own = steps.where(F.col("assessmentid").isin(list(rules.TIMED_INSTRUMENTS)) & F.col("id").isNotNull()
                      & F.col("identifier").isNotNull())
    recorded = scoring.timed_scores(own, tasks)
    key = [*ADM, "scoreId"]
    both = rebuilt.select(*key, "score", F.lit(True).alias("new")).unionByName(recorded.select(*key, "score", F.lit(False).alias("new")))
    sides = both.where(is_finite(F.col("score"))).groupBy(*key).agg(
        F.max(F.when(F.col("new"), F.col("score"))).alias("rebuilt"), F.max(F.when(~F.col("new"), F.col("score"))).alias("recorded"))
    difference = F.col("rebuilt") - F.col("recorded")
    return sides.groupBy("study_id", "scoreId").agg(
        F.count(difference).alias("in_both"), F.count_if(F.col("recorded").isNull()).alias("only_rebuilt"),
        F.count_if(F.col("rebuilt").isNull()).alias("only_recorded"), F.avg(difference).alias("mean_difference"),
        F.avg(F.abs(difference)).alias("mean_abs_difference"))

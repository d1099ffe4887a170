"""Speed of thinking, caution and motor time behind the answers of the timed instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogspark.operators.items import ADM

SCALING = 0.1


def decision_process_scores(times: DataFrame, means: DataFrame) -> DataFrame:
    """(ADM, trials, accuracy, drift, boundary, nondecision) of each administration with measured and judged trials.

    The closed-form diffusion model turns the share of right answers, and the mean and variance of their times in seconds,
    into drift (speed of thinking), boundary (caution) and time apart from deciding. It has no solution for an accuracy of
    0 or 0.5, nor without two different times; these three are NULL then.
    """
    measured = times.where((F.col("rt_status") == "measured") & F.col("rt_ms").isNotNull()).select(
        *ADM, F.col("stepIdentifier").alias("identifier"), (F.col("rt_ms") / 1000).alias("seconds"))
    judged = means.where(F.col("mean_score").isin(0.0, 1.0)).select(*ADM, "identifier", "mean_score")
    right = F.when(F.col("mean_score") == 1, F.col("seconds"))
    found = measured.join(judged, [*ADM, "identifier"]).groupBy(*ADM).agg(
        F.count(F.lit(1)).alias("trials"), F.avg("mean_score").alias("accuracy"), F.avg(right).alias("mean"),
        F.when(F.min(right) < F.max(right), F.var_samp(right)).alias("variance"))
    # A perfect score counts as half a wrong answer.
    share = F.when(F.col("accuracy") == 1, 1 - 1 / (2 * F.col("trials"))).otherwise(F.col("accuracy"))
    solvable = F.col("variance").isNotNull() & ~F.col("accuracy").isin(0.0, 0.5)
    p, odds = F.col("p"), F.col("odds")
    drift = F.signum(p - 0.5) * SCALING * F.pow(odds * (odds * p * p - odds * p + p - 0.5) / F.col("variance"), F.lit(0.25))
    decay = F.exp(-odds)
    return (found.withColumn("p", F.when(solvable, share)).withColumn("odds", F.ln(p / (1 - p))).withColumn("drift", drift)
            .withColumn("boundary", SCALING ** 2 * odds / F.col("drift"))
            .withColumn("nondecision", F.col("mean") - F.col("boundary") / (2 * F.col("drift")) * (1 - decay) / (1 + decay))
            .select(*ADM, "trials", "accuracy", "drift", "boundary", "nondecision"))

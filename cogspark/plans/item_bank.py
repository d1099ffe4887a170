"""Review of the item banks behind the ability scores that devices report."""

from __future__ import annotations

from math import factorial, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cogspark.operators.items import ADM
from cogspark.plans.score_analytics import is_finite

# The ability score of each instrument with an item bank.
ABILITIES = {
    "vocabulary": "vocab_theta",
    "spelling": "spell_theta",
    "3DRotationV1": "3drotation_finalTheta",
    "ProgressiveMatricesV1": "progressivematrices_finalTheta",
}
# Abilities are summed up in cells of this many to a unit. The expansion to ORDER leaves an error below 1e-15 an answer.
CELLS = 256
ORDER = 4


def _derivatives(x: np.ndarray) -> list[np.ndarray]:
    """The logistic function at ``x`` and its first five derivatives."""
    p = 0.5 * (1 + np.tanh(x / 2))
    first = p * (1 - p)
    second = first * (1 - 2 * p)
    third = first * (1 - 6 * first)
    return [p, first, second, third, second * (1 - 12 * first), third - 12 * (second ** 2 + first * third)]


def fitted_item(cells: pd.DataFrame) -> tuple[float | None, float | None]:
    """Difficulty at which as many right answers are expected as were given, and the misfit of the answers there.

    ``cells`` hold the answers by cell of ability: ``all_k`` and ``right_k`` are the sums of the k-th power of the distance
    from the cell's middle, over all and over right answers.
    """
    middle = cells["cell"].to_numpy() / CELLS
    every, right = (cells[[f"{name}_{k}" for k in range(ORDER + 1)]].to_numpy(float).T for name in ("all", "right"))
    answers, correct = every[0].sum(), right[0].sum()
    if correct in (0, answers):
        return None, None

    def total(sums: np.ndarray, difficulty: float, derivative: int = 0) -> float:
        values = _derivatives(middle - difficulty)[derivative:]
        return float(sum((v * s).sum() / factorial(k) for k, (v, s) in enumerate(zip(values, sums))))

    low, high = middle.min() - log(answers) - 1, middle.max() + log(answers) + 1
    for _ in range(200):
        difficulty = (low + high) / 2
        if not low < difficulty < high:
            break
        low, high = (difficulty, high) if total(every, difficulty) > correct else (low, difficulty)
    expected = total(every, low, 1)
    squares = correct - 2 * total(right, low) + total(every, low) - expected
    return low, squares / expected


def item_bank_review(means: DataFrame, narrow: DataFrame) -> DataFrame:
    """(assessmentid, identifier, answers, right, exposure, difficulty, misfit) of every answered item.

    ``narrow`` holds the ability scores, ``means`` the item scores of the same instruments. Repeated answers that differ
    are left out. An item's answers are never gathered: what a task gets of them is a few sums for each cell of ability.
    """
    abilities = narrow.where(F.col("scoreId").isin(list(ABILITIES.values())) & is_finite(F.col("score"))).select(
        *ADM, F.col("score").alias("ability")).distinct()
    answers = means.where(F.col("mean_score").isin(0.0, 1.0)).join(abilities, ADM)
    cell = F.rint(F.col("ability") * CELLS)
    first = F.row_number().over(Window.partitionBy(*ADM).orderBy("identifier")) == 1
    placed = answers.select("assessmentid", "identifier", "mean_score", first.alias("first"), cell.alias("cell"),
                            (F.col("ability") - cell / CELLS).alias("distance"))
    powers = [F.lit(1.0), *[F.pow("distance", F.lit(float(k))) for k in range(1, ORDER + 1)]]
    cells = placed.groupBy("assessmentid", "identifier", "cell").agg(
        F.count_if("first").alias("firsts"), *[F.sum(p).alias(f"all_{k}") for k, p in enumerate(powers)],
        *[F.sum(p * F.col("mean_score")).alias(f"right_{k}") for k, p in enumerate(powers)])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(rows["assessmentid"].iloc[0], rows["identifier"].iloc[0], int(rows["all_0"].sum()),
                              int(rows["right_0"].sum()), int(rows["firsts"].sum()), *fitted_item(rows))],
                            columns=["assessmentid", "identifier", "answers", "right", "firsts", "difficulty", "misfit"])

    items = cells.groupBy("assessmentid", "identifier").applyInPandas(
        fit, "assessmentid string, identifier string, answers long, right long, firsts long, difficulty double, misfit double")
    administrations = F.sum("firsts").over(Window.partitionBy("assessmentid"))
    return items.select("assessmentid", "identifier", "answers", "right", (F.col("answers") / administrations).alias("exposure"),
                        "difficulty", "misfit")

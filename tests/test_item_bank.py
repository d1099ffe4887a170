"""Item banks and the decision model against plain Python over the same tables."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest

from cogspark import entrypoints as E
from cogspark.operators.items import ADM
from cogspark.plans.item_bank import ABILITIES


def test_item_bank_equals_plain_python(spark, small):
    ability = {tuple(r[c] for c in ADM): r.score for name in ("final_theta_scores", "adaptive_summary_scores")
               for r in getattr(E, name)(spark, small).collect()
               if r.scoreId in ABILITIES.values() and r.score is not None and math.isfinite(r.score)}
    answers, shown = defaultdict(list), defaultdict(set)
    for r in E.item_score_means(spark, small).collect():
        key = tuple(r[c] for c in ADM)
        if key in ability and r.mean_score in (0.0, 1.0):
            answers[r.assessmentid, r.identifier].append((ability[key], r.mean_score))
            shown[r.assessmentid].add(key)
    rows = E.item_bank_review(spark, small).collect()
    assert {(r.assessmentid, r.identifier) for r in rows} == set(answers) and any(r.misfit for r in rows)
    for r in rows:
        given = answers[r.assessmentid, r.identifier]
        right = sum(x for _, x in given)
        assert (r.answers, r.right, r.exposure) == (len(given), right, pytest.approx(len(given) / len(shown[r.assessmentid])))
        if right in (0, len(given)):
            assert r.difficulty is None and r.misfit is None
            continue
        chances = [(1 / (1 + math.exp(r.difficulty - a)), x) for a, x in given]
        assert sum(p for p, _ in chances) == pytest.approx(right, abs=1e-9)
        assert r.misfit == pytest.approx(sum((x - p) ** 2 for p, x in chances) / sum(p * (1 - p) for p, _ in chances), rel=1e-9)


def test_decision_scores_equal_plain_python(spark, small):
    judged = {(*(r[c] for c in ADM), r.identifier): r.mean_score for r in E.item_score_means(spark, small).collect()}
    trials = defaultdict(list)
    for r in E.step_reaction_times(spark, small).collect():
        key = tuple(r[c] for c in ADM)
        score = judged.get((*key, r.stepIdentifier))
        if r.rt_status == "measured" and r.rt_ms is not None and score in (0.0, 1.0):
            trials[key].append((r.rt_ms / 1000, score))
    rows = {tuple(r[c] for c in ADM): r for r in E.decision_process_scores(spark, small).collect()}
    assert set(rows) == set(trials) and any(r.drift for r in rows.values())
    for key, found in trials.items():
        r, right = rows[key], [t for t, x in found if x]
        accuracy = len(right) / len(found)
        assert (r.trials, r.accuracy) == (len(found), pytest.approx(accuracy))
        if accuracy in (0, 0.5) or len(set(right)) < 2:
            assert (r.drift, r.boundary, r.nondecision) == (None,) * 3
            continue
        p = accuracy if accuracy < 1 else 1 - 1 / (2 * len(found))
        odds = math.log(p / (1 - p))
        drift = math.copysign(0.1 * (odds * (odds * p * p - odds * p + p - 0.5) / statistics.variance(right)) ** 0.25, p - 0.5)
        boundary = 0.01 * odds / drift
        rest = statistics.mean(right) - boundary / (2 * drift) * (1 - math.exp(-odds)) / (1 + math.exp(-odds))
        assert (r.drift, r.boundary, r.nondecision) == pytest.approx((drift, boundary, rest))

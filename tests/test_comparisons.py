"""Comparisons against plain Python over the same tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from cogspark import entrypoints as E
from cogspark.functions import parse_instant, scored_item
from cogspark.operators.items import ADM
from cogspark.plans import comparisons
from cogspark.plans.scoring import ScoringPlan
from cogspark.sources.exports import load_exports
from tests.builders import exports


def about(rows):
    return {key: tuple(round(v, 9) if isinstance(v, float) else v for v in values) for key, values in rows.items()}


def test_item_bias_equals_plain_python(spark, small):
    plan = ScoringPlan(load_exports(spark, small))
    systems = defaultdict(set)
    for r in plan.ctx.metadata.collect():
        parts = (r.deviceInfo or "").split(";")
        name = parts[1].strip().lower() if len(parts) > 1 else ""
        systems[r.study_id, r.assessmentid, r.recordid] |= {p for p, starts in (("apple", ("ios", "ipados")), ("android", ("android",)))
                                                            if name.startswith(starts)}
    strata = {tuple(r[c] for c in ADM): math.floor(10 * round(r.total, 9) / r.scored_items)
              for r in plan.item_totals.collect() if r.scored_items}
    counts = defaultdict(lambda: defaultdict(lambda: [0, 0, 0, 0]))
    means = E.item_score_means(spark, small).where(scored_item())
    for r in means.collect():
        adm, found = tuple(r[c] for c in ADM), systems[r.study_id, r.assessmentid, r.recordid]
        if adm in strata and len(found) == 1 and r.mean_score in (0.0, 1.0):
            counts[r.assessmentid, r.identifier][strata[adm]][2 * ("android" in found) + (r.mean_score == 0)] += 1
    want = {}
    for item, tables in counts.items():
        top = sum(a * d / (a + b + c + d) for a, b, c, d in tables.values())
        low = sum(b * c / (a + b + c + d) for a, b, c, d in tables.values())
        want[item] = (sum(t[0] + t[1] for t in tables.values()), sum(t[2] + t[3] for t in tables.values()), top / low if low else None)
    got = {(r[0], r[1]): tuple(r[2:]) for r in E.item_bias_by_platform(spark, small).collect()}
    assert about(got) == about(want) and len(got) > 20


def test_ability_changes_equal_plain_python(spark, small):
    plan = ScoringPlan(load_exports(spark, small))
    scores = defaultdict(dict)
    for r in plan.narrow_scores(tuple(comparisons.ABILITY_SCORES)).collect():
        scores[tuple(r[c] for c in ADM)][r.scoreId] = r.score
    tasks = plan.ctx.tasks.withColumn("start", parse_instant("startDate")).collect()
    starts = {(r.study_id, r.recordid, r.assessmentid, r.steps): r.start for r in tasks if r.start is not None}
    people = defaultdict(set)
    for r in plan.ctx.metadata.collect():
        people[r.study_id, r.recordid, r.assessmentid].add(r.healthcode)
    history = defaultdict(list)
    for adm, found in scores.items():
        ability, error = (found.get(n) for n in comparisons.ABILITY_SCORES[adm[2]])
        if adm in starts and None not in (ability, error) and math.isfinite(ability) and math.isfinite(error) and error > 0:
            for person in people[adm[:3]]:
                history[adm[0], person, adm[2]].append((starts[adm], adm[3], ability, error))
    want = {}
    for key, rows in history.items():
        if len(rows) > 1:
            first, last = min(rows), max(rows)
            z = (last[2] - first[2]) / math.hypot(first[3], last[3])
            want[key] = (len(rows), (last[0] - first[0]).total_seconds() / 86_400, last[2] - first[2], z, abs(z) > 1.96)
    got = {tuple(r[:3]): tuple(r[3:]) for r in E.ability_change_flags(spark, small).collect()}
    assert about(got) == about(want) and len(got) > 5


def test_ties_and_shared_records_in_ability_changes(spark):
    record = {"study_id": "s", "assessmentid": "vocabulary", "year": 2024, "month": 1, "day": 1}
    task = {**record, "scores_finalSE": 1.0, "startDate": "2024-01-01T00:00:00.000Z"}
    ex = exports(spark, record_metadata=[{**record, "recordid": r, "healthcode": h} for r, h in (("r1", "h1"), ("r1", "h2"), ("r2", "h1"))],
                 task_results=[{**task, "recordid": "r1", "steps": 5, "scores_finalTheta": 0.0},
                               {**task, "recordid": "r2", "steps": 4, "scores_finalTheta": 3.0},
                               {**task, "recordid": "r2", "steps": 6, "scores_finalTheta": 1.0, "scores_finalSE": 0.0}])
    plan = ScoringPlan(ex)
    row, = comparisons.ability_change_flags(plan.narrow_scores(("vocabulary",)), plan.ctx.tasks, plan.ctx.metadata).collect()
    assert (row.healthcode, row.administrations, row.days, row.change, row.changed) == ("h1", 2, 0.0, -3.0, True)
    assert row.z == pytest.approx(-3 / math.sqrt(2))


def test_rebuilt_times_leave_accuracy_alone(spark, small):
    plan = ScoringPlan(load_exports(spark, small))
    rows = {(r.study_id, r.scoreId): r for r in E.rebuilt_time_effect(spark, small).collect()}
    for (_, name), r in rows.items():
        if name in ("dccs_score", "flkr_score"):
            assert r.mean_abs_difference in (None, pytest.approx(0.0))
    assert any(r.mean_abs_difference and r.mean_abs_difference > 0 for r in rows.values())
    present = [r for r in plan.method_scores("timed").collect() if r.score is not None and math.isfinite(r.score)]
    assert sum(r.in_both + r.only_rebuilt for r in rows.values()) == len(present)

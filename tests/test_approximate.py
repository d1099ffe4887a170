"""Approximate aggregates and the review sample against exact brute force
over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from cogspark import entrypoints as E
from cogspark.plans import reports
from cogspark.plans import score_analytics as sa
from cogspark.plans.scoring import ScoringPlan
from cogspark.sources.exports import load_exports


def _rank_ok(values: list[float], got: float, q: float, slack: float = 0.01) -> bool:
    """``got`` is a value of ``values`` whose rank (1-based, ties in its
    favour) lies within slack * n of ceil(q * n)."""
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    return got in values and lo - slack * n <= target <= hi + slack * n


def test_approx_score_quantiles_within_rank_error(spark, small):
    latest = sa.latest_scores_per_participant(sa.record_scores(ScoringPlan(load_exports(spark, small))
                                                               .score_studies()))
    pop = defaultdict(list)
    for r in latest.where(sa.is_finite(latest.score)).collect():
        pop[r.scoreId].append(r.score)
    got = sa.approx_score_quantiles(latest).collect()
    assert {r.scoreId for r in got} == set(pop)
    for r in got:
        values = pop[r.scoreId]
        assert r.n == len(values)
        assert math.isclose(r.mean, sum(values) / len(values), rel_tol=1e-9, abs_tol=1e-12)
        for q, name in zip(sa.QUANTILES, ("p10", "p25", "p50", "p75", "p90")):
            assert _rank_ok(values, r[name], q), (r.scoreId, name)


def test_approx_distinct_participants_within_five_percent(spark, small):
    meta = E.dedup_metadata(spark, small)
    exact = defaultdict(set)
    records = defaultdict(set)
    for r in meta.collect():
        exact[(r.study_id, r.assessmentid)].add(r.healthcode)
        records[(r.study_id, r.assessmentid)].add(r.recordid)
    got = reports.approx_distinct_participants(meta).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (r.study_id, r.assessmentid)
        assert abs(r.participants - len(exact[key])) <= 0.05 * len(exact[key]) + 1e-9
        assert r.records == len(records[key])


def test_approx_item_medians_within_rank_error(spark, small):
    times = ScoringPlan(load_exports(spark, small)).step_times
    groups = defaultdict(list)
    for r in times.where("rt_status = 'measured' AND rt_ms IS NOT NULL").collect():
        groups[(r.assessmentid, r.stepIdentifier)].append(float(r.rt_ms))
    got = reports.approx_item_rt_medians(times).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.assessmentid, r.stepIdentifier)]
        assert r.n == len(values)
        assert _rank_ok(values, r.approx_median_ms, 0.5)


def test_review_sample_sizes_and_repeatability(spark, small):
    meta = E.dedup_metadata(spark, small)
    strata = defaultdict(set)
    for r in meta.collect():
        strata[(r.study_id, r.assessmentid)].add(r.recordid)
    k = 3
    first = reports.sample_records_for_review(meta, k, seed=5).collect()
    again = reports.sample_records_for_review(meta, k, seed=5).collect()
    other = reports.sample_records_for_review(meta, k, seed=6).collect()
    per = defaultdict(list)
    for r in first:
        per[(r.study_id, r.assessmentid)].append(r.recordid)
    assert set(per) == set(strata)
    for key, chosen in per.items():
        assert len(chosen) == len(set(chosen)) == min(k, len(strata[key]))
        assert set(chosen) <= strata[key]
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(other)


def test_administration_duration_against_brute_force(spark, small):
    tasks = E.clean_task_rows(spark, small)
    got = {(r.study_id, r.assessmentid): r for r in reports.administration_duration(tasks).collect()}
    rows = E.clean_task_rows(spark, small).select(
        "study_id", "assessmentid", "startDate", "endDate",
        reports.parse_instant("startDate").alias("s"), reports.parse_instant("endDate").alias("e")).collect()
    groups = defaultdict(list)
    counts = defaultdict(int)
    for r in rows:
        counts[(r.study_id, r.assessmentid)] += 1
        if r.s is not None and r.e is not None:
            groups[(r.study_id, r.assessmentid)].append((r.e - r.s).total_seconds() / 60)
    assert set(got) == set(counts)
    for key, r in got.items():
        values = groups[key]
        assert r.administrations == counts[key]
        assert r.timed == len(values)
        assert r.negative == sum(1 for v in values if v < 0)
        assert r.over_60_min == sum(1 for v in values if v > 60)
        if values:
            assert any(math.isclose(r.median_minutes, v, rel_tol=1e-9, abs_tol=1e-9) for v in values)
            assert _rank_ok(sorted(values), min(values, key=lambda v: abs(v - r.median_minutes)), 0.5)


def test_device_timing_bias_against_brute_force(spark, small):
    plan = ScoringPlan(load_exports(spark, small))
    got = {(r.assessmentid, r.model, r.os): r
           for r in reports.device_timing_bias(plan.step_times, plan.ctx.metadata).collect()}
    device = {}
    for r in plan.ctx.metadata.collect():
        key = (r.study_id, r.assessmentid, r.recordid)
        if r.deviceInfo is not None and (key not in device or r.deviceInfo < device[key]):
            device[key] = r.deviceInfo
        device.setdefault(key, None)
    groups = defaultdict(list)
    records = defaultdict(set)
    for r in plan.step_times.where("rt_status = 'measured' AND rt_ms IS NOT NULL").collect():
        info = device.get((r.study_id, r.assessmentid, r.recordid))
        parts = info.split(";") if info is not None else None
        model = parts[0].strip() if parts else None
        os_ = parts[1].strip() if parts and len(parts) > 1 else None
        groups[(r.assessmentid, model, os_)].append(float(r.rt_ms))
        records[(r.assessmentid, model, os_)].add((r.study_id, r.recordid))
    assert set(got) == set(groups)
    for key, values in groups.items():
        r = got[key]
        assert r.steps == len(values) and r.records == len(records[key])
        assert math.isclose(r.mean_ms, sum(values) / len(values), rel_tol=1e-9)
        assert _rank_ok(values, r.approx_median_ms, 0.5)

"""Age norms, the overall score and yearly change against plain computations over the same rows."""

from __future__ import annotations

import datetime
import math
import random
import statistics
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from cogspark import entrypoints as E

START = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)


def ages(small):
    """Age of a participant at an instant, from the survey answers."""
    best = {}
    for study, person, at, answer, year in duckdb.sql(
            f"SELECT study_id, healthCode, epoch_us(answeredOn), answer, birthYear FROM '{small}/participant_demographics.parquet'").fetchall():
        if year is not None:
            best[study, person] = max(best.get((study, person), (-math.inf, -1, 0)), (-math.inf if at is None else at, answer, year))

    def age(row):
        known = best.get((row.study_id, row.healthcode))
        found = row.start_at.year - known[2] if known and row.start_at else None
        return found if found is not None and 0 <= found <= 120 else None
    return age


def norms(latest, age):
    groups = defaultdict(list)
    for r in latest:
        if age(r) is not None and r.score is not None and math.isfinite(r.score):
            groups[r.scoreId, age(r) // 10].append(r.score)
    return groups


def z_score(score, group):
    if score is None or not math.isfinite(score) or len(set(group)) < 2:
        return None
    return (score - statistics.mean(group)) / statistics.stdev(group)


def test_age_adjusted_scores_equal_plain_python(spark, small):
    age = ages(small)
    groups = norms(E.latest_scores_per_participant(spark, small).collect(), age)
    rows = E.age_adjusted_scores(spark, small).collect()
    assert len(rows) == E.record_scores(spark, small).count() and any(r.z for r in rows)
    for r in rows:
        assert r.age == age(r)
        if r.age is None:
            assert (r.age_group, r.norm_n, r.z, r.percentile) == (None,) * 4
            continue
        group = groups[r.scoreId, r.age // 10]
        assert (r.age_group, r.norm_n) == (r.age // 10 * 10, len(group))
        assert r.z == pytest.approx(z_score(r.score, group), abs=1e-9) if r.z is not None else z_score(r.score, group) is None
        if r.score is None or not math.isfinite(r.score) or not group:
            assert r.percentile is None
        else:
            below = sum(v < r.score for v in group) + sum(v == r.score for v in group) / 2
            assert r.percentile == pytest.approx(100 * below / len(group))


HISTORY = "study_id string, healthcode string, scoreId string, start_at timestamp, score double, attempt int"


def history(name, people, score, seed=3):
    """Made-up attempts: up to ``people[i]`` of participant i, at random days."""
    draw, rows = random.Random(seed), []
    for person, attempts in enumerate(people):
        days, level = sorted(draw.uniform(0, 2000) for _ in range(attempts)), draw.gauss(0, 2)
        rows += [("s", f"p{person}", name, START + datetime.timedelta(day), score(draw, level, (day - days[0]) / 365.25, i > 0), i + 1)
                 for i, day in enumerate(days)]
    return rows


def dense_fit(rows):
    """Effects and errors from whole covariance matrices, at the best of many variance ratios."""
    first = {r[1]: r[3] for r in rows if r[5] == 1}
    kept = [r for r in rows if r[4] is not None and math.isfinite(r[4])]
    x = np.array([[1, (r[3] - first[r[1]]).total_seconds() / 86_400 / 365.25, r[5] > 1] for r in kept], dtype=float)
    y, person = np.array([r[4] for r in kept]), np.array([r[1] for r in kept])
    same = (person[:, None] == person).astype(float)

    def fit(ratio):
        v = np.eye(len(y)) + ratio * same
        inverse = np.linalg.inv(v)
        information = x.T @ inverse @ x
        effects = np.linalg.solve(information, x.T @ inverse @ y)
        variance = (y - x @ effects) @ inverse @ (y - x @ effects) / len(y)
        errors = np.sqrt(variance * np.diag(np.linalg.inv(information)))
        return -len(y) * math.log(variance) - np.linalg.slogdet(v)[1], (effects[1], errors[1], effects[2], errors[2])

    low, high = 0.0, 100.0
    for _ in range(12):
        ratios = np.linspace(low, high, 21)
        best = int(np.argmax([fit(r)[0] for r in ratios]))
        low, high = ratios[max(best - 1, 0)], ratios[min(best + 1, 20)]
    return fit((low + high) / 2)[1]

"""Hand-worked cases: values worked out on paper from the scoring rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cogspark import rules
from cogspark.functions import parse_instant
from cogspark.operators import records
from cogspark.operators.timing import interaction_events
from cogspark.plans import reports
from cogspark.plans.score_analytics import missing_scores_report, session_order_effects
from cogspark.plans.scoring import ScoringPlan
from tests.builders import exports, interactions, table

DCCS = rules.DCCS_ITEMS
REC = {"study_id": "s1", "recordid": "r1", "assessmentid": "dccs", "id": 1}
TASK_DAY = {"year": 2024, "month": 1, "day": 1}
TASK = {"study_id": "s1", "recordid": "r1", "assessmentid": "dccs", "year": 2024, "month": 1, "day": 1, "steps": 1}

# Events per step as (name, ms); U = screen enabled, T = touch down.
ONE_ADMINISTRATION = {
    DCCS[0]: [("uiEnabled", 0), ("touchDown", 500)],
    DCCS[1]: [("uiEnabled", 1000), ("uiEnabled", 1200), ("touchDown", 1900), ("touchDown", 1950)],
    DCCS[2]: [("uiEnabled", 3000)],
    DCCS[3]: [("uiEnabled", 6000), ("touchDown", 6100), ("uiEnabled", 6200), ("touchDown", 6500)],
    DCCS[4]: [("touchDown", 8000)],
    "practice": [("uiEnabled", 9000), ("touchDown", 9100)],
}
SCORES = {DCCS[0]: 1.0, DCCS[1]: 1.0, DCCS[2]: 0.0, DCCS[3]: 1.0, DCCS[4]: 1.0, "practice": 1.0}


def _dccs_plan(spark, events, scores):
    ui, ce = interactions(events, REC)
    steps = [{**REC, "index": k, "identifier": s, "score": v, "responseTime": 99999.0}
             for k, (s, v) in enumerate(scores.items())]
    return ScoringPlan(exports(spark, ui_interactions=ui, control_events=ce, step_responses=steps,
                               task_results=[TASK]))


def _scores(df) -> dict:
    return {r.scoreId: r.score for r in df.collect()}


def test_reaction_time_outcomes(spark):
    plan = _dccs_plan(spark, ONE_ADMINISTRATION, SCORES)
    got = {r.stepIdentifier: (r.rt_status, r.rt_ms, r.rt_final) for r in plan.filled_times.collect()}
    assert got == {
        DCCS[0]: ("measured", 500, 500.0),
        DCCS[1]: ("measured", 700, 700.0),
        DCCS[2]: ("timeout", 2000, 2000.0),
        DCCS[3]: ("early_touch", None, 700.0),
        DCCS[4]: ("no_enable", None, 700.0),
        "practice": ("unscored", None, None),
    }


def test_timed_scores_of_one_administration(spark):
    got = _scores(_dccs_plan(spark, ONE_ADMINISTRATION, SCORES).method_scores("timed"))
    assert got["dccs_time"] == pytest.approx(4.6)
    assert got["dccs_score"] == 4
    assert got["dccs_accuracy"] == pytest.approx(4 / 4.6)


def test_step_without_events_keeps_other_times(spark):
    # A scored step answered but with no screen events at all, listed first.
    scores = {DCCS[5]: 1.0, **SCORES}
    got = _scores(_dccs_plan(spark, ONE_ADMINISTRATION, scores).method_scores("timed"))
    assert got["dccs_time"] == pytest.approx(4.6)
    assert got["dccs_score"] == 5


def test_fill_is_median_of_remaining_valid_times(spark):
    events = {k: v for k, v in ONE_ADMINISTRATION.items() if k != DCCS[2]}
    scores = {k: v for k, v in SCORES.items() if k != DCCS[2]}
    got = _scores(_dccs_plan(spark, events, scores).method_scores("timed"))
    assert got["dccs_time"] == pytest.approx(2.4)
    assert got["dccs_score"] == 4


def test_no_valid_time_gives_no_scores(spark):
    events = {k: ONE_ADMINISTRATION[k] for k in (DCCS[3], DCCS[4])}
    scores = {k: SCORES[k] for k in (DCCS[3], DCCS[4])}
    assert _dccs_plan(spark, events, scores).method_scores("timed").count() == 0


def test_zero_time_gives_infinite_or_null_accuracy(spark):
    # Touch at the same instant as the enable: measured time 0.
    events = {DCCS[0]: [("uiEnabled", 0), ("touchDown", 0)]}
    got = _scores(_dccs_plan(spark, events, {DCCS[0]: 1.0}).method_scores("timed"))
    assert got["dccs_accuracy"] == math.inf
    got = _scores(_dccs_plan(spark, events, {DCCS[0]: 0.0}).method_scores("timed"))
    assert got["dccs_accuracy"] is None


FNAME = rules.FNAMEB_ITEMS


@pytest.mark.parametrize("answers, expected", [
    ([(FNAME[0], 1.0), (FNAME[1], 1.0), (FNAME[2], None)], (-3.102, 0.55)),
    ([(FNAME[0], 1.0), (FNAME[0], 0.0), (FNAME[1], 1.0), ("practice", 1.0)], (None, None)),
    ([("practice", 1.0)], (-3.532, 0.583)),
    ([(FNAME[0], None)], "no row"),
])
def test_calibrated_lookup(spark, answers, expected):
    rec = {"study_id": "s1", "recordid": "r1", "assessmentid": "fnameb", "id": 7}
    steps = [{**rec, "index": k, "identifier": i, "score": v} for k, (i, v) in enumerate(answers)]
    task = {**TASK, "assessmentid": "fnameb", "steps": 7}
    plan = ScoringPlan(exports(spark, step_responses=steps, task_results=[task]))
    got = _scores(plan.method_scores("calibrated"))
    if expected == "no row":
        assert got == {}
    else:
        assert (got["fname_theta"], got["fname_sd"]) == expected


@pytest.mark.parametrize("adj, exact, expected", [
    ((3.0, 4.0), (1.0, 2.0), (7.0, 3.0)),
    ((3.0, 4.0), (None, None), (7.0, 0.0)),
    ((3.0, None), (1.0, 2.0), None),
])
def test_paired_trials(spark, adj, exact, expected):
    task = {**TASK, "assessmentid": "psm", "scores_adjacentPairs1": adj[0], "scores_adjacentPairs2_int": None,
            "scores_adjacentPairs2_double": adj[1], "scores_exactMatch1": exact[0], "scores_exactMatch2": exact[1]}
    got = _scores(ScoringPlan(exports(spark, task_results=[task])).method_scores("paired"))
    assert got == ({} if expected is None else {"psm.adj.sum": expected[0], "psm.exact.sum": expected[1]})


@pytest.mark.parametrize("text, study, participant", [
    ("|s1=p1:s1|", "s1", "p1"),
    ("|s1=p2|", "s1", "p2"),
    ("|s1=|", "s1", ""),
    ("|a=1:a|b=2:b|", "a=1:a|b", "1:a|b=2"),
    ("plain", "plai", "plai"),
    (None, None, None),
])
def test_membership_parsing(spark, text, study, participant):
    people = table(spark, "participant_versions", [
        {"healthCode": "h1", "participantVersion": 1, "studyMemberships": text, "study_id": "s1"}])
    row = records.study_memberships(people).first()
    assert (row.study_reference, row.participant_id) == (study, participant)


def test_variant_columns_fold_to_first_non_null(spark):
    rows = [{**TASK, "steps": k, "assessmentid": "vocabulary", "scores_finalTheta_int": i,
             "scores_finalTheta_double": d} for k, (i, d) in enumerate([(1, None), (None, 2.5), (1, 2.5)])]
    ex = exports(spark, task_results=rows)
    got = {r.steps: r.finalTheta for r in records.clean_task_rows(ex.task_results, ex.adaptive_results).collect()}
    assert got == {0: 1.0, 1: 2.5, 2: 1.0}


def test_statuses_and_changed_memberships_multiply_rows(spark):
    # One vocabulary record with two statuses; its participant has three
    # versions whose data groups are a, a, b.
    meta = {"recordid": "r1", "assessmentid": "vocabulary", "year": 2024, "month": 1, "day": 1,
            "healthcode": "h1", "study_id": "s1", "files": ["f1"]}
    ex = exports(
        spark,
        studies=[{"id": "p1", "studyId": "s1", "name": "Study one"}],
        study_locations=[{"projectId": "p1", "participantVersionsId": "pv", "parquetFolderId": "pq",
                          "scoreFolderId": "out"}],
        participant_versions=[
            {"healthCode": "h1", "participantVersion": v, "studyMemberships": "|s1=x1:s1|", "dataGroups": g,
             "study_id": "s1"} for v, g in ((1, "a"), (2, "a"), (3, "b"))],
        record_metadata=[meta, {**meta, "files": ["f2"]}],
        task_results=[{**TASK, "assessmentid": "vocabulary", "scores_finalTheta": 0.5, "scores_finalSE": 0.3}],
        task_statuses=[{k: TASK[k] for k in ("study_id", "recordid", "year", "month", "day")}
                       | {"assessmentid": "vocabulary", "id": 1, "index": i, "taskStatus_val": s}
                       for i, s in enumerate(("finished", "resumed"))],
    )
    out = ScoringPlan(ex).score_studies()
    assert out.count() == 8
    assert {r.dataGroups for r in out.collect()} == {"a", "b"}
    assert {r.taskStatus for r in out.collect()} == {"finished", "resumed"}


def test_unrouted_instrument_stops_scoring(spark):
    meta = {"recordid": "r1", "assessmentid": "no-such-test", "year": 2024, "month": 1, "day": 1,
            "healthcode": "h1", "study_id": "s1"}
    ex = exports(
        spark,
        studies=[{"id": "p1", "studyId": "s1", "name": "Study one"}],
        study_locations=[{"projectId": "p1", "participantVersionsId": "pv", "parquetFolderId": "pq"}],
        participant_versions=[{"healthCode": "h1", "participantVersion": 1, "studyMemberships": "|s1=x:s1|",
                               "study_id": "s1"}],
        record_metadata=[meta, {**meta, "recordid": "r2", "assessmentid": "vocabulary"}],
    )
    with pytest.raises(records.UnroutedInstrumentError, match="s1/no-such-test"):
        ScoringPlan(ex).score_studies()
    # The same record in a study that is not ready (no location) is ignored.
    ex = exports(spark, studies=[{"id": "p1", "studyId": "s1", "name": "Study one"}],
                 participant_versions=[{"healthCode": "h1", "participantVersion": 1, "study_id": "s1"}],
                 record_metadata=[meta])
    assert ScoringPlan(ex).score_studies().count() == 0


def test_ceiling_and_floor_of_item_sums(spark):
    mfs = rules.MFS_ITEMS
    rec = {"study_id": "s1", "assessmentid": "memory-for-sequences"}
    steps, tasks = [], []
    # r1 answers every listed item right, r2 all wrong, r3 half right,
    # r4 only a practice step (a total of 0).
    answers = {"r1": [1.0] * len(mfs), "r2": [0.0] * len(mfs), "r3": [1.0, 0.0] * (len(mfs) // 2)}
    for k, (rid, xs) in enumerate(answers.items()):
        steps += [{**rec, "recordid": rid, "id": k, "index": j, "identifier": mfs[j], "score": x}
                  for j, x in enumerate(xs)]
        tasks.append({**TASK, **rec, "recordid": rid, "steps": k})
    steps.append({**rec, "recordid": "r4", "id": 9, "index": 0, "identifier": "practice", "score": 1.0})
    tasks.append({**TASK, **rec, "recordid": "r4", "steps": 9})
    plan = ScoringPlan(exports(spark, step_responses=steps, task_results=tasks))
    row = reports.score_ceiling_floor(plan.step_totals).first()
    assert (row.administrations, row.at_floor, row.at_ceiling, row.max_score) == (4, 2, 1, len(mfs))
    assert row.ceiling_share == 0.25


def test_instants_in_all_iso_forms(spark):
    rows = ["2024-01-02T03:04:05.123456Z", "2024-01-02T08:34:05+0530", "2024-01-02T03:04Z", "2024-01-02T03:04:05.1-08",
            "2024-01-02T03:04:05", "soon", None, "2024-01-02T03:04:05Z+0000", "2024-01-02T03:04.5Z", "2024-01-02",
            "2024-02-30T03:04:05Z", "0000-00-00T00:00:00", "2024-01-02T03:04:05+19:00", " 2024-01-02T03:04:05Z"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(F.unix_micros(parse_instant("t"))).collect()]
    base = 1704164645_000_000
    assert got == [base + 123456, base, base - 5_000_000, base + 8 * 3600_000_000 + 100_000] + [None] * 10


def test_positions_in_a_session_follow_start_dates(spark):
    key = "study_id string, assessmentid string, recordid string"
    entries = [("s", "a", "r1", 1), ("s", "b", "r2", 1), ("s", "b", "r2", 1), ("s", "c", "r3", 1), ("s", "a", "r4", None)]
    tasks = [("s", "a", "r1", "2024-01-01T10:00:00Z"), ("s", "b", "r2", "2024-01-01T10:00:00+05:00"), ("s", "c", "r3", None)]
    scores = [("s", "a", "r1", "x", 2.0), ("s", "b", "r2", "y", 5.0), ("s", "b", "r2", "z", float("nan"))]
    got = session_order_effects(spark.createDataFrame(entries, f"{key}, session long"),
                                spark.createDataFrame(tasks, f"{key}, startDate string"),
                                spark.createDataFrame(scores, f"{key}, scoreId string, score double"))
    assert sorted(map(tuple, got.collect())) == [("a", "x", 2, 1, 2.0, None), ("b", "y", 1, 1, 5.0, None)]


def test_app_versions_keep_their_spelling(spark):
    cases = {'{"appVersion": 4.10}': "4.10", '{"appVersion": "4.10"}': "4.10", '{"appVersion": 4.10} rest': None,
             '{"appVersion": 1}, {"appVersion": 2}': None, '[{"appVersion": 1}]': None, '{"of": {"appVersion": 3}}': None,
             '{"of": {"appVersion": 3.0}, "appVersion": 12e0}': "12e0", '{"appVersion": null}': None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "info string")
    assert {r[0]: r[1] for r in df.select("info", reports.app_version(F.col("info"))).collect()} == cases


def test_a_total_without_its_task_row_is_no_missing_value(spark):
    rec = {"study_id": "s1", "recordid": "r1", "assessmentid": "number-match"}
    item = next(i for i in rules.INSTRUMENTS if i.assessmentid == "number-match").items[0]
    ex = exports(spark, studies=[{"id": "p", "studyId": "s1", "name": "n"}],
                 study_locations=[{"projectId": "p", "participantVersionsId": "a", "parquetFolderId": "b"}],
                 participant_versions=[{"study_id": "s1", "healthCode": "h", "studyMemberships": "|s1=x:s1|"}],
                 record_metadata=[{**TASK_DAY, **rec, "healthcode": "h"}], task_results=[{**TASK, **rec, "steps": 1}],
                 step_responses=[{**rec, "id": 2, "index": 0, "identifier": item, "score": 1.0}])
    plan = ScoringPlan(ex)
    got = missing_scores_report(plan.ctx.metadata, plan.ctx.memberships, plan.ctx.tasks, plan.usable_records(), plan.score_studies())
    assert [r.reason for r in got.collect()] == ["other"]


def test_interactions_take_the_events_of_their_id(spark):
    """Copies multiply, an interaction without events stays, and missing keys match nothing."""
    rec = {"study_id": "s", "recordid": "r", "assessmentid": "dccs"}
    ui = [{**rec, "id": 1, "stepIdentifier": "a", "index": i, "controlEvent": e} for i, e in ((0, 7), (0, 7), (1, 8), (2, None))]
    ce = [{**rec, "id": i, "index": n, "event_name": e} for i, n, e in ((7, 0, "x"), (7, 1, None), (9, 0, "y"), (None, 0, "z"))]
    rows = interaction_events(table(spark, "ui_interactions", ui), table(spark, "control_events", ce))
    found = sorted(map(repr, map(tuple, rows.select("interaction_index", "event_index", "event").collect())))
    assert found == ["(0, 0, 'x')"] * 2 + ["(0, 1, None)"] * 2 + ["(1, None, None)", "(2, None, None)"]

"""Physical plans: no Python in the row path, no pairs of rows, no
unpartitioned window, and filters pushed into the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cogspark import entrypoints as E

LAZY_QUERIES = [
    "dedup_metadata", "clean_task_rows", "assemble_records", "study_memberships", "ready_studies",
    "check_instrument_routes", "orphan_records", "item_score_means", "item_mean_matrix", "scored_item_totals",
    "interaction_events", "step_reaction_times", "filled_reaction_times", "impute_response_times", "timed_scores",
    "item_sum_scores", "calibrated_scores", "paired_trial_scores", "final_theta_scores", "adaptive_summary_scores",
    "raw_scores", "score_instrument", "score_studies", "daily_uploads", "upload_lag_distribution",
    "device_breakdown", "app_version_breakdown", "status_breakdown", "monthly_instrument_usage",
    "participant_retention", "participant_version_changes", "duplicate_export_report", "completion_rates",
    "session_battery_completion", "approx_distinct_participants", "sample_records_for_review",
    "unscored_instrument_steps", "reaction_time_status_counts", "item_response_time_stats",
    "approx_item_rt_medians", "clock_skew_events", "item_difficulty", "item_drift_by_month", "device_timing_bias",
    "administration_duration", "score_reliability", "score_ceiling_floor", "record_scores", "score_summary_by_study",
    "study_score_trends", "participant_score_history", "latest_scores_per_participant", "participant_wide_scores",
    "score_norms", "approx_score_quantiles", "score_zscores_within_study", "cross_score_correlation",
    "retest_change", "practice_effect_by_interval", "scores_by_data_group", "score_outliers", "missing_scores_report",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_shape(spark, small, name):
    plan = _plan(getattr(E, name)(spark, small))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    # Every window is partitioned: its arguments never show an empty
    # partition list.
    for args in re.findall(r"\) Window\n(?:.*\n)*?Arguments: (.*)", plan):
        assert ", [], " not in args, f"{name} has an unpartitioned window"


def test_instrument_filters_reach_the_scans(spark, small):
    plan = _plan(E.score_studies(spark, small))
    scans = re.findall(r"Scan parquet[^\n]*\n(?:.*\n)*?Location: [^\n]*/(\w+)\.parquet\]\n"
                       r"(?:PushedFilters: \[([^\n]*)\]\n)?", plan)
    pushed = {}
    for table, filters in scans:
        pushed.setdefault(table, []).append(filters)
    for table in ("step_responses", "ui_interactions", "control_events"):
        assert pushed.get(table) and all("assessmentid" in f for f in pushed[table]), (table, pushed.get(table))
    # Only the ready studies are read from the record-level tables.
    assert all("study_id" in f for f in pushed["record_metadata"]), pushed["record_metadata"]


def test_reaction_times_take_one_shuffle(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(E.filled_reaction_times(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_scores_shuffle_record_rows_by_record_only(spark, small):
    """Items, administrations and upload days lie within a record, so none of them asks for a shuffle of its own."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(E.score_studies(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    keys = re.findall(r"^\(\d+\) Exchange\n(?:.+\n)*?Arguments: hashpartitioning\((.*?), \d+\)", plan, re.M)
    assert any("recordid" in k for k in keys)
    assert not [k for k in keys if "recordid" in k and len(k.split(", ")) != 3], keys


def test_models_read_the_written_table_of_scores(spark, small):
    assert "Exchange" not in _plan(E._wide(spark, small))


def test_joins_of_unions_run_without_broadcasts(spark, small):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "3000")
    try:
        assert E.session_order_effects(spark, small).count() > 0
    finally:
        spark.conf.set(name, before)


def test_missing_scores_are_found_without_broadcasts(spark, small):
    want = sorted(E.missing_scores_report(spark, small).collect())
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "3000")
    try:
        assert sorted(E.missing_scores_report(spark, small).collect()) == want
    finally:
        spark.conf.set(name, before)

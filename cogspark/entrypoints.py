"""Named jobs of the library, each a function of (spark, exports_root).

``exports_root`` is the folder (any Hadoop URI) holding one Parquet
dataset per export table.  Every function returns a lazy DataFrame;
jobs that write output put it under the session's shared folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from cogspark import rules
from cogspark.operators import items, records
from cogspark.plans import ageing, comparisons, decisions, delivery, item_bank, jobs, models, participants, reports
from cogspark.plans import score_analytics as sa
from cogspark.operators.records import RecordContext
from cogspark.plans.scoring import ScoringPlan
from cogspark.session import run_folder, written_once
from cogspark.sinks.study_csv import read_study_csv
from cogspark.sources.exports import STUDY_TABLES, load_exports, read_export


def _plan(spark: SparkSession, root: str) -> ScoringPlan:
    return ScoringPlan(load_exports(spark, root))


# --- record context ---------------------------------------------------------
def dedup_metadata(spark: SparkSession, root: str) -> DataFrame:
    return records.dedup_metadata(load_exports(spark, root).record_metadata)


def clean_task_rows(spark: SparkSession, root: str) -> DataFrame:
    ex = load_exports(spark, root)
    return records.clean_task_rows(ex.task_results, ex.adaptive_results)


def assemble_records(spark: SparkSession, root: str) -> DataFrame:
    return RecordContext(load_exports(spark, root)).records


def study_memberships(spark: SparkSession, root: str) -> DataFrame:
    return records.study_memberships(load_exports(spark, root).participant_versions)


def ready_studies(spark: SparkSession, root: str) -> DataFrame:
    return RecordContext(load_exports(spark, root)).ready


def check_instrument_routes(spark: SparkSession, root: str) -> DataFrame:
    return RecordContext(load_exports(spark, root)).routes


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    ex = load_exports(spark, root)
    return records.orphan_records(ex.record_metadata, ex.participant_versions)


# --- item level -------------------------------------------------------------
def item_score_means(spark: SparkSession, root: str) -> DataFrame:
    return items.item_score_means(load_exports(spark, root).step_responses)


def item_mean_matrix(spark: SparkSession, root: str) -> DataFrame:
    return items.item_mean_matrix(_plan(spark, root).item_means(("memory-for-sequences",)))


def scored_item_totals(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).item_totals


# --- reaction times ---------------------------------------------------------
def interaction_events(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).events


def step_reaction_times(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).step_times


def filled_reaction_times(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).filled_times


def impute_response_times(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).imputed_steps


# --- scorers ----------------------------------------------------------------
def timed_scores(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).method_scores("timed")


def item_sum_scores(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).method_scores("item_sum")


def calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).method_scores("calibrated")


def paired_trial_scores(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).method_scores("paired")


def final_theta_scores(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).method_scores("final_theta")


def adaptive_summary_scores(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).method_scores("adaptive_summary")


def raw_scores(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).method_scores("raw")


def score_instrument(spark: SparkSession, root: str, assessmentid: str = "dccs") -> DataFrame:
    return _plan(spark, root).score_instrument(assessmentid)


def score_studies(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).score_studies()




# --- operational reports ----------------------------------------------------
def _meta(spark: SparkSession, root: str) -> DataFrame:
    return records.dedup_metadata(load_exports(spark, root).record_metadata)


def daily_uploads(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_uploads(_meta(spark, root))


def upload_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.upload_lag_distribution(_meta(spark, root))


def device_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.device_breakdown(_meta(spark, root))


def app_version_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.app_version_breakdown(_meta(spark, root))


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_breakdown(RecordContext(load_exports(spark, root)).records)


def monthly_instrument_usage(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_instrument_usage(_meta(spark, root))


def participant_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.participant_retention(load_exports(spark, root).record_metadata)


def participant_version_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.participant_version_changes(load_exports(spark, root).participant_versions)


def duplicate_export_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_export_report(
        {name: read_export(spark, root, name, raw=True) for name in STUDY_TABLES}
    )


def completion_rates(spark: SparkSession, root: str) -> DataFrame:
    ctx = RecordContext(load_exports(spark, root))
    return reports.completion_rates(ctx.metadata, ctx.records)


def session_battery_completion(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_battery_completion(_meta(spark, root))


def administration_duration(spark: SparkSession, root: str) -> DataFrame:
    return reports.administration_duration(RecordContext(load_exports(spark, root)).tasks)


def item_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return reports.item_drift_by_month(plan.item_means(rules.ITEM_LIST_INSTRUMENTS), plan.ctx.tasks)


def device_timing_bias(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return reports.device_timing_bias(plan.step_times, plan.ctx.metadata)


def score_ceiling_floor(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_ceiling_floor(_plan(spark, root).step_totals)


def approx_distinct_participants(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_participants(load_exports(spark, root).record_metadata)


def sample_records_for_review(spark: SparkSession, root: str, k: int = 20, seed: int = 17) -> DataFrame:
    return reports.sample_records_for_review(_meta(spark, root), k, seed)


def unscored_instrument_steps(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return reports.unscored_instrument_steps(plan.item_means(rules.UNSCORED_ROUTED), plan.ctx.metadata)


def reaction_time_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.reaction_time_status_counts(_plan(spark, root).step_times)


def item_response_time_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_response_time_stats(_plan(spark, root).step_times)


def approx_item_rt_medians(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_item_rt_medians(_plan(spark, root).step_times)


def clock_skew_events(spark: SparkSession, root: str) -> DataFrame:
    return reports.clock_skew_events(load_exports(spark, root).ui_interactions)


def item_difficulty(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_difficulty(_plan(spark, root).item_means(rules.ITEM_LIST_INSTRUMENTS))


# --- score analyses ---------------------------------------------------------
def _record_scores(spark: SparkSession, root: str) -> DataFrame:
    return sa.record_scores(_plan(spark, root).score_studies())


def record_scores(spark: SparkSession, root: str) -> DataFrame:
    return _record_scores(spark, root)


def score_summary_by_study(spark: SparkSession, root: str) -> DataFrame:
    return sa.score_summary_by_study(_record_scores(spark, root))


def participant_score_history(spark: SparkSession, root: str) -> DataFrame:
    return sa.participant_score_history(_record_scores(spark, root))


def latest_scores_per_participant(spark: SparkSession, root: str) -> DataFrame:
    return sa.latest_scores_per_participant(_record_scores(spark, root))


def participant_wide_scores(spark: SparkSession, root: str) -> DataFrame:
    return sa.participant_wide_scores(sa.latest_scores_per_participant(_record_scores(spark, root)))


def score_norms(spark: SparkSession, root: str) -> DataFrame:
    return sa.score_norms(sa.latest_scores_per_participant(_record_scores(spark, root)))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sa.approx_score_quantiles(sa.latest_scores_per_participant(_record_scores(spark, root)))


def study_score_trends(spark: SparkSession, root: str) -> DataFrame:
    return sa.study_score_trends(_record_scores(spark, root))


def score_zscores_within_study(spark: SparkSession, root: str) -> DataFrame:
    # Written, since Spark 4.1 fails to join a plan over unions with itself once it is too large for a broadcast.
    return sa.score_zscores_within_study(written_once(_record_scores(spark, root), "scores"))


def cross_score_correlation(spark: SparkSession, root: str) -> DataFrame:
    return sa.cross_score_correlation(_record_scores(spark, root))


def practice_effect_by_interval(spark: SparkSession, root: str) -> DataFrame:
    return sa.practice_effect_by_interval(sa.participant_score_history(_record_scores(spark, root)))


def retest_change(spark: SparkSession, root: str) -> DataFrame:
    return sa.retest_change(_record_scores(spark, root))


def scores_by_data_group(spark: SparkSession, root: str) -> DataFrame:
    return sa.scores_by_data_group(_plan(spark, root).score_studies())


def score_outliers(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    return sa.score_outliers(_record_scores(spark, root), k)


def missing_scores_report(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    ctx = plan.ctx
    # Written, since Spark 4.1 fails to join several plans over unions once they are too large for a broadcast.
    tasks, usable, scored = (written_once(rows.select(*records.REC).distinct(), name) for rows, name in (
        (ctx.tasks, "task-records"), (plan.usable_records(), "usable-records"),
        (plan.score_studies(check_routes=False), "scored-records")))
    return sa.missing_scores_report(ctx.keep_ready(ctx.metadata), ctx.memberships, tasks, usable, scored)


def session_order_effects(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    sessions = spark.read.parquet(f"{root.rstrip('/')}/session_records.parquet")
    # Written for the same reason as in score_zscores_within_study.
    tasks = written_once(plan.ctx.tasks.select(*records.REC, "startDate"), "task-starts")
    return sa.session_order_effects(sessions, tasks, written_once(sa.record_scores(plan.score_studies()), "scores"))


# --- age and time ------------------------------------------------------------
def _birth_years(spark: SparkSession, root: str) -> DataFrame:
    return ageing.birth_years(spark.read.parquet(f"{root.rstrip('/')}/participant_demographics.parquet"))


def age_adjusted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Writes the norm table below the shared folder."""
    scores = written_once(ageing.with_age(_record_scores(spark, root), _birth_years(spark, root)), "aged-scores")
    latest = ageing.with_age(sa.latest_scores_per_participant(scores), _birth_years(spark, root))
    norms = written_once(ageing.age_norms(latest), "age-norms")
    return ageing.age_adjusted_scores(scores, latest, norms)


def cognition_composite(spark: SparkSession, root: str) -> DataFrame:
    latest = sa.latest_scores_per_participant(_record_scores(spark, root))
    return ageing.cognition_composite(ageing.with_age(latest, _birth_years(spark, root)))


def yearly_score_change(spark: SparkSession, root: str) -> DataFrame:
    return ageing.yearly_score_change(participant_score_history(spark, root))


# --- comparisons ------------------------------------------------------------
def item_bias_by_platform(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return comparisons.item_bias_by_platform(plan.item_means(models.SUM_SCORED), plan.item_totals, plan.ctx.metadata)


def ability_change_flags(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return comparisons.ability_change_flags(plan.narrow_scores(tuple(comparisons.ABILITY_SCORES)), plan.ctx.tasks, plan.ctx.metadata)


def item_bank_review(spark: SparkSession, root: str) -> DataFrame:
    plan, instruments = _plan(spark, root), tuple(item_bank.ABILITIES)
    return item_bank.item_bank_review(plan.item_means(instruments), plan.narrow_scores(instruments))


def decision_process_scores(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return decisions.decision_process_scores(plan.step_times, plan.item_means(rules.TIMED_INSTRUMENTS))


def rebuilt_time_effect(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return comparisons.rebuilt_time_effect(plan.method_scores("timed"), plan.ex.step_responses, plan.ctx.tasks)


# --- jobs that write ----------------------------------------------------------
def ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    return jobs.ingest_exports(spark, root, run_folder(spark, "clean-exports"))


def validate_exports(spark: SparkSession, root: str) -> DataFrame:
    return jobs.validate_exports(load_exports(spark, root), run_folder(spark, "quarantine"))


def refile_misdated_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corrected status table below the shared folder."""
    ex = load_exports(spark, root)
    refiled = written_once(records.refiled_statuses(ex.task_statuses, ex.record_metadata), "refiled-statuses")
    refiled.drop("refiled").write.parquet(f"{run_folder(spark, 'corrected-exports')}/task_statuses.parquet")
    return refiled.select("id", *records.MATCH, "index", "taskStatus_val", "refiled")


def export_study_csv(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "study-scores")
    jobs.run_scoring(spark, root, out)
    return read_study_csv(spark, out)


def deliver_study_scores(spark: SparkSession, root: str) -> DataFrame:
    """Delivers below the shared folder instead of into the studies' own storage; pass a storage root to the job itself."""
    out = run_folder(spark, "deliveries")
    return delivery.deliver_study_scores(load_exports(spark, root), f"{out}/common", f"{out}/storage/")


def withdraw_participants(spark: SparkSession, root: str) -> DataFrame:
    """Withdraws the test users; pass other participants and a folder to the job itself."""
    return participants.withdraw_participants(spark, root, run_folder(spark, "remaining-exports"))


def build_research_release(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Without a ``secret``, a new one is drawn, so that pseudonyms of two releases can't be matched."""
    return participants.build_research_release(spark, root, run_folder(spark, "research-release"),
                                               secret or secrets.token_bytes(32))


# --- models -----------------------------------------------------------------
def rasch_item_calibration(spark: SparkSession, root: str) -> DataFrame:
    return models.rasch_item_calibration(_plan(spark, root).item_means(models.SUM_SCORED))


def theta_from_item_responses(spark: SparkSession, root: str) -> DataFrame:
    return models.theta_from_item_responses(_plan(spark, root).item_means(rules.ITEM_LIST_INSTRUMENTS))


def recalibrate_sum_score_table(spark: SparkSession, root: str) -> DataFrame:
    plan = _plan(spark, root)
    return models.recalibrate_sum_score_table(plan.item_means(("fnameb",)), plan.ctx.tasks)


def score_reliability(spark: SparkSession, root: str) -> DataFrame:
    return models.split_half_reliability(_plan(spark, root).item_means(rules.ITEM_LIST_INSTRUMENTS))


def careless_responding_flags(spark: SparkSession, root: str) -> DataFrame:
    return models.careless_responding_flags(_plan(spark, root).item_list_steps)


def _wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per participant, written below the shared folder, since the models read it several times."""
    return written_once(participant_wide_scores(spark, root), "wide-scores")


def participant_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.participant_profile_clusters(_wide(spark, root))


def impute_missing_scores(spark: SparkSession, root: str) -> DataFrame:
    return models.impute_missing_scores(_wide(spark, root))

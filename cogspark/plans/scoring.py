"""The scoring plan: every instrument of every ready study in one DataFrame.

Scorers emit narrow rows that are unioned once and joined to the record
context and the participant memberships once, instead of once per
instrument.  Studies and instruments are columns, not loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogspark import rules
from cogspark.operators import items, scoring, timing
from cogspark.operators.records import REC, RecordContext, assert_all_routed
from cogspark.sources.exports import Exports

SCORE_COLUMNS = [
    "study_id", "healthcode", "recordid", "assessmentid", "deviceInfo", "startDate", "endDate",
    "participantversion", "clientinfo", "sessionguid", "taskStatus", "sessionstarteventid", "dataGroups",
    "scoreId", "score", "study_reference", "participant_id",
]


class ScoringPlan:
    """Builds (lazily, once) the intermediate tables of the scoring plan."""

    def __init__(self, ex: Exports, ctx: RecordContext | None = None):
        self.ex = ex
        self.ctx = ctx or RecordContext(ex)
        self._cache: dict[str, DataFrame] = {}

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # --- reaction times -------------------------------------------------
    @property
    def events(self) -> DataFrame:
        return self._get("events", lambda: timing.interaction_events(self.ex.ui_interactions, self.ex.control_events))

    @property
    def step_times(self) -> DataFrame:
        return self._get("step_times", lambda: timing.step_reaction_times(self.events))

    @property
    def filled_times(self) -> DataFrame:
        return self._get("filled", lambda: timing.filled_reaction_times(self.step_times))

    @property
    def imputed_steps(self) -> DataFrame:
        return self._get("imputed", lambda: timing.impute_response_times(self.ex.step_responses, self.filled_times))

    @property
    def item_list_steps(self) -> DataFrame:
        """Steps of all item-list instruments, with rebuilt times where the instrument is timed."""
        return self._get("item_list_steps", lambda: timing.impute_response_times(
            self.ex.step_responses, self.filled_times, rules.ITEM_LIST_INSTRUMENTS))

    # --- item means -----------------------------------------------------
    def item_means(self, instruments: tuple[str, ...] | None = None) -> DataFrame:
        steps = self.ex.step_responses
        if instruments is not None:
            steps = steps.where(F.col("assessmentid").isin(list(instruments)))
        return items.item_score_means(steps)

    @property
    def item_totals(self) -> DataFrame:
        ids = tuple(i.assessmentid for i in rules.INSTRUMENTS if i.method in ("item_sum", "calibrated"))
        return self._get("totals", lambda: items.scored_item_totals(self.item_means(ids), ids))

    @property
    def step_totals(self) -> DataFrame:
        """Totals of every step-scored administration (timed and item
        list) from one scan and one aggregation of the item steps."""
        ids = tuple(i.assessmentid for i in rules.INSTRUMENTS if i.method in scoring.STEP_METHODS)
        return self._get("step_totals", lambda: scoring.step_totals(self.item_means(ids), self.filled_times))

    # --- narrow scores ----------------------------------------------------
    def method_scores(self, method: str) -> DataFrame:
        """Narrow scores of one scoring method's instruments."""
        return self._get(f"method:{method}", lambda: self.narrow_scores(
            tuple(i.assessmentid for i in rules.instruments_with(method))))

    def narrow_scores(self, instruments: tuple[str, ...] = rules.SCORED_INSTRUMENTS) -> DataFrame:
        """Narrow scores of ``instruments``: at most one step-scored and
        one task-scored branch, each a single pass over its input."""
        chosen = [i for i in rules.INSTRUMENTS if i.assessmentid in instruments]
        if not chosen:
            raise ValueError(f"no scored instrument among {instruments}")
        frames = []
        step = tuple(i.assessmentid for i in chosen if i.method in scoring.STEP_METHODS)
        if step:
            frames.append(scoring.step_scores(self.step_totals, self.ctx.tasks, scoring.STEP_METHODS, step))
        task = tuple(i.assessmentid for i in chosen if i.method in scoring.TASK_METHODS)
        if task:
            frames.append(scoring.task_scores(self.ctx.tasks, scoring.TASK_METHODS, task))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def usable_records(self) -> DataFrame:
        """Records with a total over their steps or a score in their task row, one row for each of these."""
        return self.step_totals.select(*REC).unionByName(scoring.task_scores(self.ctx.tasks).select(*REC))

    # --- attach record context and memberships -----------------------------
    def attach(self, narrow: DataFrame) -> DataFrame:
        """Join narrow scores to their record context and participant
        memberships.  Inner joins; every match multiplies rows.

        Records meet memberships first, on (study, healthcode): that join
        sees one row per record, so a shared test account that owns many
        records skews a record-level join (which adaptive execution can
        split), not one over every score row.  The scores then join the
        result on the record key, which no single participant dominates.
        """
        recs = self.ctx.records.select(
            *REC, "healthcode", "deviceInfo", "startDate", "endDate", "participantversion", "clientinfo",
            "sessionguid", "taskStatus", "sessionstarteventid",
        )
        mem = self.ctx.memberships.select("study_id", "healthcode", "dataGroups", "study_reference",
                                          "participant_id")
        context = recs.join(mem, ["study_id", "healthcode"], "inner")
        return (
            narrow.select(*REC, "scoreId", "score")
            .join(context, REC, "inner")
            .select(
                *[
                    F.col(c).cast("string").alias(c) if c in ("participant_id", "sessionguid") else F.col(c)
                    for c in SCORE_COLUMNS
                ]
            )
        )

    def score_instrument(self, assessmentid: str) -> DataFrame:
        if assessmentid not in rules.SCORED_INSTRUMENTS:
            raise ValueError(f"{assessmentid} is not a scored instrument")
        return self.attach(self.narrow_scores((assessmentid,)))

    def score_studies(self, check_routes: bool = True) -> DataFrame:
        """All scores of every ready study.

        With ``check_routes`` the instruments of ready studies are checked
        first (a filtered scan that stops at the first offending rows), and
        an unrouted instrument raises before any output is produced.
        """
        if check_routes:
            assert_all_routed(self.ctx.unrouted)
        return self.attach(self.ctx.keep_ready(self.narrow_scores()))

"""Scorers: one narrow row (study_id, recordid, assessmentid, id, scoreId,
score) per administration and score.

There are two kinds of scorer, and each is a single pass whatever the
number of instruments:

* Step scorers (timed, item sum, calibrated) total the item steps per
  administration, tie the totals to their task row with one inner join on
  (study_id, assessmentid, recordid, steps = id), and pick the score
  expressions of the row's instrument.
* Task scorers (paired trials, final theta, adaptive summary, raw) read
  the device-computed columns of the clean task rows in one projection.

The score expressions of each instrument form a literal array of
(scoreId, score) structs, chosen by a CASE on the instrument and turned
into rows with ``inline``; NULL scores stay as rows, and a row whose
instrument has no branch (or fails its condition) yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogspark import rules
from cogspark.functions import correct_per_second, literal_doubles, scored_item
from cogspark.operators.items import ADM
from cogspark.operators.records import REC
from cogspark.operators.timing import item_times

NARROW = ["study_id", "recordid", "assessmentid", "id", "scoreId", "score"]

STEP_METHODS = ("timed", "item_sum", "calibrated")
TASK_METHODS = ("paired", "final_theta", "adaptive_summary", "raw")

# Device-computed task columns behind each precomputed method's scores,
# in the order of the instrument's score names.
TASK_FIELDS = {
    "final_theta": ("finalTheta", "finalSE"),
    "adaptive_summary": tuple(rules.ADAPTIVE_SUMMARY_FIELDS),
    "raw": ("rawScore",),
}


def _score_array(pairs: list[tuple[Column, str]]) -> Column:
    return F.array(*[
        F.struct(F.lit(name).alias("scoreId"), value.cast("double").alias("score")) for value, name in pairs
    ])


def _rows_by_instrument(branches: list[tuple[Column, list[tuple[Column, str]]]]) -> Column:
    """CASE over (condition, score pairs) branches; NULL when none holds."""
    expr = None
    for cond, pairs in branches:
        arr = _score_array(pairs)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def _instruments(methods: tuple[str, ...], instruments: tuple[str, ...] | None) -> list[rules.Instrument]:
    return [i for i in rules.INSTRUMENTS
            if i.method in methods and (instruments is None or i.assessmentid in instruments)]


# --- step scorers -------------------------------------------------------------


def timed_totals(imputed: DataFrame) -> DataFrame:
    """Seconds and correct answers per timed administration, from steps
    whose response times are already rebuilt.

    Repeated answers to an item fold into their mean first.  Only scored
    items count, but an administration is kept only when it has at least
    one time and one score on any item.
    """
    per_item = imputed.groupBy(*ADM, "identifier").agg(
        F.avg("score").alias("mean_score"), F.avg("responseTime").alias("mean_rt")
    )
    return _totals(per_item).where(F.col("seconds").isNotNull()).drop("total")


def step_totals(means: DataFrame, filled: DataFrame) -> DataFrame:
    """Totals of every step-scored administration in one pass:
    (ADM, seconds, correct) for timed instruments, (ADM, total) for the
    item-list ones, NULL where a kind does not apply.

    ``means`` are the item means (repeats folded) of all step-scored
    instruments; a timed item's rebuilt time is put beside its mean.
    Every copy of a step carries the same rebuilt time, so this equals
    averaging rebuilt step rows, but takes one row per item instead of
    every delivered step, and the steps are scanned and shuffled once for
    both kinds of instrument.
    """
    answered = means.select(*ADM, "identifier", "mean_score", F.lit(True).alias("_answered"))
    per_item = answered.unionByName(item_times(filled, "mean_rt"), allowMissingColumns=True).groupBy(*ADM, "identifier").agg(
        *[F.max(c).alias(c) for c in ("mean_score", "mean_rt", "_answered")])
    return _totals(per_item.where(F.col("_answered")))


def _totals(per_item: DataFrame) -> DataFrame:
    scored = scored_item()
    timed = F.col("assessmentid").isin(list(rules.TIMED_INSTRUMENTS))
    agg = per_item.groupBy(*ADM).agg(
        F.count("mean_rt").alias("_n_rt"),
        F.count("mean_score").alias("_n_score"),
        F.sum(F.when(scored, F.col("mean_rt"))).alias("_time_ms"),
        F.sum(F.when(scored, F.col("mean_score"))).alias("_correct"),
    )
    # Timed administrations need a time and a score; item-list ones any
    # answered item (an administration answered only on practice items
    # totals 0).
    keep = F.when(timed, (F.col("_n_rt") > 0) & (F.col("_n_score") > 0)).otherwise(F.col("_n_score") > 0)
    correct = F.coalesce(F.col("_correct"), F.lit(0.0))
    return agg.where(keep).select(
        *ADM,
        F.when(timed, F.coalesce(F.col("_time_ms"), F.lit(0.0)) / 1000.0).alias("seconds"),
        F.when(timed, correct).alias("correct"),
        F.when(~timed, correct).alias("total"),
    )


def _calibration(total: Column) -> tuple[Column, Column]:
    """fnameb theta and sd by exact lookup of the raw sum in the fixed
    table: a literal array indexed by the sum, rounded to 9 places so the
    order of float additions cannot flip a match.  Fractional or
    out-of-range sums give NULLs."""
    r = F.round(total, 9)
    hit = (r == F.floor(r)) & (r >= 0) & (r < len(rules.FNAME_THETA))
    idx = F.floor(r).cast("int") + 1
    theta = F.when(hit, F.element_at(literal_doubles(rules.FNAME_THETA), idx))
    sd = F.when(hit, F.element_at(literal_doubles(rules.FNAME_SD), idx))
    return theta, sd


def _step_pairs(ins: rules.Instrument) -> list[tuple[Column, str]]:
    if ins.method == "timed":
        secs, correct = F.col("seconds"), F.col("correct")
        return list(zip([secs, correct, correct_per_second(correct, secs)], ins.score_ids))
    if ins.method == "item_sum":
        return [(F.col("total"), ins.score_ids[0])]
    if ins.method == "calibrated":
        return list(zip(_calibration(F.col("total")), ins.score_ids))
    raise ValueError(f"{ins.method} is not a step scoring method")


def step_scores(totals: DataFrame, tasks: DataFrame, methods: tuple[str, ...] = STEP_METHODS,
                instruments: tuple[str, ...] | None = None) -> DataFrame:
    """Narrow scores of the step-scored instruments.

    Totals are tied to their shared-schema task row by an inner join; an
    administration without a task row gets no score, and one with several
    identical task rows is counted once per row (copies are already
    removed from the clean task rows)."""
    chosen = _instruments(methods, instruments)
    ids = [i.assessmentid for i in chosen]
    # A record's few administrations are joined as a list, since its totals and task rows already lie together.
    t = tasks.where((F.col("table_name") == rules.SHARED) & F.col("assessmentid").isin(ids)).groupBy(*REC).agg(
        F.collect_list("steps").alias("_steps"))
    joined = totals.where(F.col("assessmentid").isin(ids)).join(t, REC).select(
        *totals.columns, F.explode(F.filter("_steps", lambda s: s == F.col("id"))).alias("_step"))
    rows = _rows_by_instrument([(F.col("assessmentid") == i.assessmentid, _step_pairs(i)) for i in chosen])
    return joined.select(*ADM, F.inline(rows))


# --- task scorers -------------------------------------------------------------


def _task_branch(ins: rules.Instrument) -> tuple[Column, list[tuple[Column, str]]]:
    is_ins = F.col("assessmentid") == ins.assessmentid
    if ins.method == "paired":
        # Totals only for administrations with both adjacent-pair trials.
        both = F.col("adjacentPairs1").isNotNull() & F.col("adjacentPairs2").isNotNull()
        exact = F.coalesce(F.col("exactMatch1"), F.lit(0.0)) + F.coalesce(F.col("exactMatch2"), F.lit(0.0))
        return is_ins & both, list(zip([F.col("adjacentPairs1") + F.col("adjacentPairs2"), exact], ins.score_ids))
    return is_ins, list(zip([F.col(f) for f in TASK_FIELDS[ins.method]], ins.score_ids))


def task_scores(tasks: DataFrame, methods: tuple[str, ...] = TASK_METHODS,
                instruments: tuple[str, ...] | None = None) -> DataFrame:
    """Narrow scores of the instruments whose task row carries them."""
    chosen = _instruments(methods, instruments)
    t = tasks.where(F.col("assessmentid").isin([i.assessmentid for i in chosen]))
    rows = _rows_by_instrument([_task_branch(i) for i in chosen])
    return t.select("study_id", "recordid", "assessmentid", F.col("steps").alias("id"), F.inline(rows))


# --- one method at a time -------------------------------------------------------


def timed_scores(imputed: DataFrame, tasks: DataFrame) -> DataFrame:
    """Total seconds, total correct and correct per second (dccs, flanker)."""
    return step_scores(timed_totals(imputed), tasks, ("timed",))


def item_sum_scores(totals: DataFrame, tasks: DataFrame) -> DataFrame:
    """Sum of scored items (memory-for-sequences, number-match)."""
    return step_scores(totals, tasks, ("item_sum",))


def calibrated_scores(totals: DataFrame, tasks: DataFrame) -> DataFrame:
    """fnameb theta and sd from the raw item sum."""
    return step_scores(totals, tasks, ("calibrated",))


def paired_trial_scores(tasks: DataFrame) -> DataFrame:
    """psm totals for task rows with both adjacent-pair trials present."""
    return task_scores(tasks, ("paired",))


def final_theta_scores(tasks: DataFrame) -> DataFrame:
    """Device-reported final theta and SE (vocabulary, spelling)."""
    return task_scores(tasks, ("final_theta",))


def adaptive_summary_scores(tasks: DataFrame) -> DataFrame:
    """Start/final theta and SE and item count of the adaptive reasoning tests."""
    return task_scores(tasks, ("adaptive_summary",))


def raw_scores(tasks: DataFrame) -> DataFrame:
    """Device-reported raw score of letter-number-series and verbal reasoning."""
    return task_scores(tasks, ("raw",))

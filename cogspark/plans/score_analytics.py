"""Analyses of the delivered scores: per-record scores, participant
histories, latest values, norms, standardisation, correlation, retest
change, group means, outliers and missing-score explanations.

Per-group statistics are aggregates joined back (the statistics side
is one row per study and score, small enough for Spark's adaptive
broadcast), not windows, so a hot study is split across partial
aggregates instead of landing in one task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogspark import rules
from cogspark.functions import parse_instant
from cogspark.functions.columns import strip
from cogspark.functions.time import utc_month
from cogspark.operators.ranks import medians, ranked
from cogspark.operators.records import REC
from cogspark.operators.sequences import day_bucket, sequence_within_groups

INF = float("inf")


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def record_scores(scores: DataFrame) -> DataFrame:
    return (
        scores.select("study_id", "healthcode", "recordid", "assessmentid", "startDate", "scoreId", "score")
        .distinct()
        .select("study_id", "healthcode", "recordid", "assessmentid", "startDate",
                parse_instant("startDate").alias("start_at"), "scoreId", "score")
    )


def score_summary_by_study(rs: DataFrame) -> DataFrame:
    fin = is_finite(F.col("score"))
    v = F.when(fin, F.col("score"))
    return rs.groupBy("study_id", "assessmentid", "scoreId").agg(
        F.countDistinct("recordid").alias("records"),
        F.countDistinct("healthcode").alias("participants"),
        F.count(v).alias("n"),
        F.count(F.when(F.col("score").isNull(), F.lit(1))).alias("n_null"),
        F.count(F.when(F.col("score").isNotNull() & ~fin, F.lit(1))).alias("n_nonfinite"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


_HIST_KEY = ["study_id", "healthcode", "scoreId"]


def _order_cols():
    return [F.col("start_at"), F.col("recordid"), F.col("score").asc_nulls_last()]


def participant_score_history(rs: DataFrame) -> DataFrame:
    """Each participant's attempts per score in time order, with the
    previous attempt's score and the days since it.

    Positions come from ``sequence_within_groups`` with one bucket per
    UTC day of the start instant, so a participant (or shared test
    account) with a very long history is numbered by many tasks, not one.
    """
    seq = sequence_within_groups(
        rs.where(F.col("start_at").isNotNull()),
        _HIST_KEY, _order_cols(), day_bucket(F.col("start_at")), ["score", "start_at"],
        position="attempt", previous_prefix="_prev_",
    )
    return seq.select(
        *_HIST_KEY, "recordid", "start_at", "score", "attempt",
        F.col("_prev_score").alias("previous_score"),
        (F.col("score") - F.col("_prev_score")).alias("change"),
        ((F.unix_micros("start_at") - F.unix_micros("_prev_start_at")) / 86_400_000_000.0)
        .alias("days_since_previous"),
    )


def latest_scores_per_participant(rs: DataFrame) -> DataFrame:
    """The last row of each participant's history, found by an aggregate
    (max over the ordering key) instead of a window: partial aggregation
    keeps a busy account from becoming one oversized partition."""
    order_key = F.struct(
        F.col("start_at"), F.col("recordid"), F.col("score").isNull().alias("_null_last"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("_score"),
    )
    return (
        rs.where(F.col("start_at").isNotNull())
        .groupBy(*_HIST_KEY)
        .agg(
            F.max_by(F.struct("recordid", "start_at", "score"), order_key).alias("_last"),
            F.count(F.lit(1)).cast("int").alias("attempts"),
        )
        .select(*_HIST_KEY, "_last.recordid", "_last.start_at", "_last.score", "attempts")
    )


def participant_wide_scores(latest: DataFrame) -> DataFrame:
    wide = latest.groupBy("study_id", "healthcode").pivot("scoreId", list(rules.ALL_SCORE_IDS)).agg(
        F.first("score")
    )
    return wide.select(
        "study_id", "healthcode",
        *[F.col(f"`{s}`").cast("double").alias(s.replace(".", "_")) for s in rules.ALL_SCORE_IDS],
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
_QNAMES = ("p10", "p25", "p50", "p75", "p90")


def score_norms(latest: DataFrame) -> DataFrame:
    """Nearest-rank percentiles: the smallest value with at least that share of all rows at or below it."""
    values = latest.where(is_finite(F.col("score"))).groupBy("scoreId", "score").agg(F.count(F.lit(1)).alias("n"))
    reached = 100 * (F.col("below") + F.col("n"))
    percentiles = [F.min(F.when(reached >= round(100 * q) * F.col("total"), F.col("score"))).alias(name)
                   for q, name in zip(QUANTILES, _QNAMES)]
    return ranked(values, ["scoreId"], "score").groupBy("scoreId").agg(
        F.max("total").alias("n"), *percentiles, (F.sum(F.col("score") * F.col("n")) / F.max("total")).alias("mean"))


def approx_score_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    pop = latest.where(is_finite(F.col("score")))
    return pop.groupBy("scoreId").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", list(QUANTILES), accuracy).alias("_q"),
        F.mean("score").alias("mean"),
    ).select("scoreId", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(_QNAMES)], "mean")


def study_score_trends(rs: DataFrame) -> DataFrame:
    """Monthly mean and spread of every score per study (UTC month of the
    start date, finite scores only), with the records and participants
    behind each, to watch for shifts after protocol or app changes."""
    fin = is_finite(F.col("score"))
    return (
        rs.where(F.col("start_at").isNotNull() & fin)
        .groupBy("study_id", "scoreId", utc_month(F.col("start_at")).alias("month"))
        .agg(
            F.countDistinct("recordid").alias("records"),
            F.countDistinct("healthcode").alias("participants"),
            F.avg("score").alias("mean"),
            F.stddev_samp("score").alias("sd"),
        )
    )


def score_zscores_within_study(rs: DataFrame) -> DataFrame:
    fin = is_finite(F.col("score"))
    stats = rs.groupBy("study_id", "scoreId").agg(
        F.avg(F.when(fin, F.col("score"))).alias("_mean"),
        F.stddev_samp(F.when(fin, F.col("score"))).alias("_sd"),
    )
    z = F.when(fin & F.col("_sd").isNotNull() & (F.col("_sd") != 0),
               (F.col("score") - F.col("_mean")) / F.col("_sd"))
    return rs.join(stats, ["study_id", "scoreId"], "left").select(
        "study_id", "healthcode", "recordid", "scoreId", "score", z.alias("z")
    )


# A variance at or below this share of the sum of squares is rounding
# noise of a constant score, treated as zero.
ZERO_VARIANCE = 1e-12


def cross_score_correlation(rs: DataFrame) -> DataFrame:
    """Pearson r for every pair of the fixed score names, per study.

    Participants are pivoted to one row with a value per score.  Each row
    then becomes one vector holding, for every pair (a, b), the six sums
    Pearson's r needs over participants with both values: 1, a, b, a*a,
    b*b and a*b (zeros when either is missing).  One ``Summarizer.sum``
    per study adds the vectors with map-side partial aggregation, so a
    hot study is split across tasks and no pairs of rows are formed.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    ids = sorted(rules.ALL_SCORE_IDS)
    pairs = list(combinations(range(len(ids)), 2))
    per = (
        rs.where(is_finite(F.col("score")))
        .groupBy("study_id", "healthcode")
        .pivot("scoreId", ids)
        .agg(F.avg("score"))
    )
    first = ", ".join(str(a) for a, _ in pairs)
    second = ", ".join(str(b) for _, b in pairs)
    sums = F.expr(
        f"flatten(transform(arrays_zip(array({first}), array({second})), q -> "
        "if(v[q['0']] IS NOT NULL AND v[q['1']] IS NOT NULL, "
        "array(1D, v[q['0']], v[q['1']], v[q['0']] * v[q['0']], v[q['1']] * v[q['1']], v[q['0']] * v[q['1']]), "
        "array(0D, 0D, 0D, 0D, 0D, 0D))))"
    )
    vec = per.select("study_id", F.array(*[F.col(f"`{c}`").cast("double") for c in ids]).alias("v")).select(
        "study_id", array_to_vector(sums).alias("sums"))
    totals = vec.groupBy("study_id").agg(vector_to_array(Summarizer.sum(F.col("sums"))).alias("s"))
    names = ", ".join("'" + c.replace("'", "\\'") + "'" for c in ids)
    rows = F.expr(
        f"transform(arrays_zip(array({first}), array({second})), (q, p) -> named_struct("
        f"'score_a', array({names})[q['0']], 'score_b', array({names})[q['1']], "
        "'n', s[6 * p], 'sa', s[6 * p + 1], 'sb', s[6 * p + 2], "
        "'saa', s[6 * p + 3], 'sbb', s[6 * p + 4], 'sab', s[6 * p + 5]))"
    )
    n = F.col("n")
    var_a = n * F.col("saa") - F.col("sa") * F.col("sa")
    var_b = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    ok = (n >= 3) & (var_a > F.lit(ZERO_VARIANCE) * n * F.col("saa")) & (var_b > F.lit(ZERO_VARIANCE) * n * F.col("sbb"))
    return (
        totals.select("study_id", F.inline(rows))
        .where(n > 0)
        .select("study_id", "score_a", "score_b", F.round(n).cast("long").alias("n"),
                F.when(ok, cov / F.sqrt(var_a * var_b)).alias("r"))
    )


def retest_change(rs: DataFrame) -> DataFrame:
    """First-to-second change per participant and score.

    Only the first two rows of each history are needed; ``row_number() <=
    2`` lets Spark cut every group to two rows before the shuffle.
    """
    w = Window.partitionBy(*_HIST_KEY).orderBy(*_order_cols())
    firsts = (
        rs.where(F.col("start_at").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= 2)
    )
    pair = firsts.groupBy(*_HIST_KEY).agg(
        F.max_by(F.struct("score", "start_at"), F.col("_rn")).alias("_b"),
        F.min_by(F.struct("score", "start_at"), F.col("_rn")).alias("_a"),
        F.max("_rn").alias("_n"),
    ).where(F.col("_n") == 2)
    change = F.col("_b.score") - F.col("_a.score")
    days = (F.unix_micros("_b.start_at") - F.unix_micros("_a.start_at")) / 86_400_000_000.0
    key = ["study_id", "scoreId"]
    changes = pair.select(*key, change.alias("change"), days.alias("days")).where(is_finite(F.col("change")))
    intervals = changes.groupBy(*key, "days").agg(F.count(F.lit(1)).alias("n"))
    return changes.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.avg("change").alias("mean_change"), F.stddev_samp("change").alias("sd_change"),
    ).join(medians(intervals, key, "days", "median_days"), key)


# Upper bounds (days, exclusive) and labels of the retest intervals.
INTERVALS = ((1, "same day"), (8, "1-7 days"), (31, "8-30 days"), (91, "31-90 days"), (366, "91-365 days"))


def practice_effect_by_interval(history: DataFrame) -> DataFrame:
    """Mean first-to-second change per score, by the time between the two
    attempts, to see how fast practice effects fade.

    Uses each participant's second attempt (finite change only).  Both
    steps are aggregates over the bucketed history, so no participant or
    score is gathered into one task.
    """
    days = F.col("days_since_previous")
    label = None
    for bound, name in INTERVALS:
        label = F.when(days < bound, name) if label is None else label.when(days < bound, name)
    label = label.otherwise("over a year")
    return (
        history.where((F.col("attempt") == 2) & is_finite(F.col("change")))
        .groupBy("scoreId", label.alias("interval"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("change").alias("mean_change"),
             F.stddev_samp("change").alias("sd_change"))
    )


def scores_by_data_group(scores: DataFrame) -> DataFrame:
    dg = F.col("dataGroups")
    parts = F.filter(F.transform(F.split(dg, ",", -1), strip), lambda x: x != "")
    groups = F.when(dg.isNull() | (dg == ""), F.array(F.lit("(none)"))).otherwise(parts)
    return (
        scores.where(is_finite(F.col("score")))
        .select("study_id", F.explode(groups).alias("data_group"), "recordid", "scoreId", "score")
        .distinct()
        .groupBy("study_id", "data_group", "scoreId")
        .agg(F.countDistinct("recordid").alias("records"), F.avg("score").alias("mean"))
    )


def score_outliers(rs: DataFrame, k: float = 5.0) -> DataFrame:
    """Scores more than k median absolute deviations from the study median.

    Both medians are exact. They are found by ranking distinct values in
    ranges, so no task holds a study's values; the per-study result is
    joined back to the records.
    """
    fin = is_finite(F.col("score"))
    key = ["study_id", "scoreId"]
    values = rs.where(fin).groupBy(*key, "score").agg(F.count(F.lit(1)).alias("n"))
    med = medians(values, key, "score", "_med")
    distances = values.join(med, key).groupBy(*key, F.abs(F.col("score") - F.col("_med")).alias("distance")).agg(
        F.sum("n").alias("n"))
    mad = medians(distances, key, "distance", "_mad")
    x = rs.join(med.join(mad, key), key, "left")
    d = F.abs(F.col("score") - F.col("_med"))
    inf = F.col("score").isNotNull() & (F.abs(F.col("score")) == F.lit(INF))
    flag = inf | (fin & (F.col("_mad") > 0) & (d > F.lit(k) * F.col("_mad")))
    return x.where(flag).select(
        "study_id", "healthcode", "recordid", "scoreId", "score",
        F.when(~inf, d / F.col("_mad")).alias("distance"),
    )


def missing_scores_report(ready_meta: DataFrame, memberships: DataFrame, tasks: DataFrame,
                          usable: DataFrame, scores: DataFrame) -> DataFrame:
    """First reason each record of a ready study (``ready_meta`` holds the
    metadata of ready studies only) has no score row.  ``usable`` names the
    records with a total or value to score, whether or not a task row fits it."""
    recs = ready_meta.select(*REC, "healthcode")
    has_member = (
        recs.join(memberships.select("study_id", "healthcode").distinct(), ["study_id", "healthcode"], "left_semi")
        .select(*REC).distinct().withColumn("_member", F.lit(True))
    )
    has_task = tasks.select(*REC).distinct().withColumn("_task", F.lit(True))
    has_value = usable.select(*REC).distinct().withColumn("_usable", F.lit(True))
    scored = scores.select(*REC).distinct()
    base = recs.select(*REC).distinct().join(scored, REC, "left_anti")
    x = base.join(has_member, REC, "left").join(has_task, REC, "left").join(has_value, REC, "left")
    reason = (
        F.when(~F.col("assessmentid").isin(list(rules.ROUTED_INSTRUMENTS)), "unrouted")
        .when(F.col("assessmentid").isin(list(rules.UNSCORED_ROUTED)), "unscored_instrument")
        .when(F.col("_member").isNull(), "no_participant")
        .when(F.col("_task").isNull(), "no_task_row")
        .when(F.col("_usable").isNull(), "no_usable_values")
        .otherwise("other")
    )
    return x.select("study_id", "assessmentid", "recordid", reason.alias("reason"))


def session_order_effects(session_records: DataFrame, clean_tasks: DataFrame, rs: DataFrame) -> DataFrame:
    """Mean of every score by the instrument's position within its battery session, over all studies.

    Entries without a start date take no position; instruments without scores do take one.
    """
    starts = clean_tasks.groupBy(*REC).agg(F.min(parse_instant("startDate")).alias("start")).where("start is not null")
    entries = session_records.where(F.col("session").isNotNull()).select("session", *REC).distinct().join(starts, REC)
    order = Window.partitionBy("study_id", "session").orderBy("start", "assessmentid", "recordid")
    placed = entries.withColumn("position", F.row_number().over(order).cast("int"))
    scores = rs.where(is_finite(F.col("score"))).select(*REC, "scoreId", "score").distinct()
    return placed.join(scores, REC).groupBy("assessmentid", "scoreId", "position").agg(
        F.count("score").alias("n"), F.avg("score").alias("mean_score"), F.stddev_samp("score").alias("sd_score"))

"""Operational reports over the exports: uploads, devices, statuses,
participants, data quality and reaction-time monitoring.

All are aggregations planned with partial (map-side) aggregation, so a
hot study or test account only adds rows to the partial aggregates, never
a single oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cogspark import rules
from cogspark.functions import parse_instant, scored_item
from cogspark.functions.columns import strip
from cogspark.functions.time import months_index, upload_date, utc_date, utc_iso_millis, utc_month
from cogspark.operators.records import REC


def daily_uploads(meta: DataFrame) -> DataFrame:
    return (
        meta.groupBy("study_id", upload_date().alias("upload_date"))
        .agg(
            F.countDistinct("recordid").alias("records"),
            F.countDistinct("healthcode").alias("participants"),
            F.countDistinct("assessmentid").alias("instruments"),
        )
    )


def upload_lag_distribution(meta: DataFrame) -> DataFrame:
    start = parse_instant("startDate")
    return (
        meta.withColumn("_start", start)
        .where(F.col("_start").isNotNull())
        .withColumn("lag_days", F.datediff(upload_date(), utc_date(F.col("_start"))).cast("int"))
        .groupBy("study_id", "lag_days")
        .agg(F.countDistinct("recordid").alias("records"))
    )


def device_breakdown(meta: DataFrame) -> DataFrame:
    info = F.col("deviceInfo")
    parts = F.split(info, ";", -1)
    model = strip(parts.getItem(0))
    os_ = F.when(F.size(parts) > 1, strip(parts.getItem(1)))
    return (
        meta.groupBy("study_id", model.alias("model"), os_.alias("os"))
        .agg(F.countDistinct("recordid").alias("records"), F.countDistinct("healthcode").alias("participants"))
    )


def app_version(client_info: Column) -> Column:
    """Top-level ``appVersion`` of a JSON object as text, with numbers spelled as delivered; NULL for anything else."""
    # Within brackets, text after the object is an error instead of being ignored.
    parsed = F.from_json(F.concat(F.lit("["), client_info, F.lit("]")), "array<struct<appVersion: string>>")
    version = F.when(F.ltrim(client_info).startswith("{") & (F.size(parsed) == 1), F.get(parsed, F.lit(0))["appVersion"])
    # The parser writes 4.10 as 4.1.
    spelled = F.regexp_extract_all(client_info, F.lit(r'"appVersion"\s*:\s*(-?\d[-+.\deE]*)'), F.lit(1))
    same = F.filter(spelled, lambda x: x.try_cast("double") == version.try_cast("double"))
    return F.when(version.isNotNull(), F.coalesce(F.get(same, F.lit(0)), version))


def app_version_breakdown(meta: DataFrame) -> DataFrame:
    return (
        meta.groupBy("study_id", app_version(F.col("clientinfo")).alias("app_version"))
        .agg(F.countDistinct("recordid").alias("records"), F.countDistinct("healthcode").alias("participants"))
    )


def status_breakdown(records: DataFrame) -> DataFrame:
    pairs = records.select(*REC, "taskStatus").distinct()
    n_status = F.size(F.collect_set("taskStatus").over(Window.partitionBy(*REC)))
    multi = F.when(F.col("taskStatus").isNull(), F.col("_n") >= 1).otherwise(F.col("_n") >= 2)
    return (
        pairs.withColumn("_n", n_status)
        .groupBy("study_id", "assessmentid", "taskStatus")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(multi, F.lit(1))).alias("multi_status_records"),
        )
    )


def monthly_instrument_usage(meta: DataFrame) -> DataFrame:
    start = parse_instant("startDate")
    return (
        meta.withColumn("_start", start)
        .where(F.col("_start").isNotNull())
        .groupBy("study_id", "assessmentid", utc_month(F.col("_start")).alias("month"))
        .agg(F.countDistinct("recordid").alias("records"), F.countDistinct("healthcode").alias("participants"))
    )


def participant_retention(meta: DataFrame) -> DataFrame:
    """Cohort retention, from one set of active months per participant.

    A set holds a few calendar months at most, however busy an account is. Repeated metadata rows change nothing.
    """
    start = parse_instant("startDate")
    months = meta.where(start.isNotNull() & F.col("healthcode").isNotNull()).groupBy("study_id", "healthcode").agg(
        F.collect_set(utc_month(start)).alias("months"))
    active = months.select("study_id", F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    months_after = (months_index(F.col("month")) - months_index(F.col("cohort"))).cast("int")
    counts = active.groupBy("study_id", "cohort", months_after.alias("months_after")).agg(F.count(F.lit(1)).alias("active"))
    # Everyone is active in the month of their own cohort.
    return counts.withColumn("cohort_size", F.max("active").over(Window.partitionBy("study_id", "cohort")))


def participant_version_changes(participants: DataFrame) -> DataFrame:
    return (
        participants.groupBy("study_id", F.col("healthCode").alias("healthcode"))
        .agg(
            F.countDistinct("participantVersion").alias("versions"),
            F.countDistinct("studyMemberships").alias("memberships"),
            F.countDistinct("dataGroups").alias("data_groups"),
        )
        .withColumn("changed", (F.col("memberships") > 1) | (F.col("data_groups") > 1))
    )


def duplicate_export_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated delivery per table and study: one aggregate over all
    columns (the distinct rows with their multiplicity), then a sum."""
    out = None
    for name, df in raw_tables.items():
        cols = [c for c in df.columns if not (name == "record_metadata" and c == "files")]
        per = (
            df.groupBy(*[F.col(f"`{c}`") for c in cols]).count()
            .groupBy("study_id")
            .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "study_id", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("copies"))
        )
        out = per if out is None else out.unionByName(per)
    return out


def completion_rates(meta: DataFrame, records: DataFrame) -> DataFrame:
    per_record = records.groupBy(*REC).agg(
        F.max((F.col("taskStatus") == "finished").cast("int")).alias("_fin"),
        F.count("taskStatus").alias("_n_status"),
    )
    recs = meta.select(*REC).distinct().join(per_record, REC, "left")
    return (
        recs.groupBy("study_id", "assessmentid")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_fin") == 1, F.lit(1))).alias("finished"),
            F.count(F.when(F.coalesce(F.col("_n_status"), F.lit(0)) == 0, F.lit(1))).alias("no_status"),
        )
        .withColumn("finished_share", F.col("finished") / F.col("records"))
    )


def session_battery_completion(meta: DataFrame) -> DataFrame:
    return (
        meta.where(F.col("sessionguid").isNotNull())
        .withColumn("_start", parse_instant("startDate"))
        .groupBy("study_id", "sessionguid")
        .agg(
            F.countDistinct("healthcode").alias("participants"),
            F.countDistinct("recordid").alias("records"),
            F.array_sort(F.collect_set("assessmentid")).alias("instruments"),
            F.min("_start").alias("_first"),
        )
        .select("study_id", "sessionguid", "participants", "records", "instruments",
                utc_iso_millis(F.col("_first")).alias("first_start"))
    )


def approx_distinct_participants(meta: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct participants (relative standard
    deviation ``rsd``), exact distinct records.  Repeated metadata rows
    change neither."""
    return meta.groupBy("study_id", "assessmentid").agg(
        F.approx_count_distinct("healthcode", rsd).alias("participants"),
        F.countDistinct("recordid").alias("records"),
    )


def sample_records_for_review(meta: DataFrame, k: int = 20, seed: int = 17) -> DataFrame:
    """min(k, records) records per (study, instrument), uniformly at random.

    Records are ranked by a seeded hash of their key.  ``row_number() <=
    k`` is planned with a partial group limit before the shuffle, so even
    a stratum holding a third of all records ships at most k rows per map
    task.
    """
    recs = meta.groupBy(*REC).agg(F.min("healthcode").alias("healthcode"))
    key = F.xxhash64(F.lit(seed), "study_id", "assessmentid", "recordid")
    w = Window.partitionBy("study_id", "assessmentid").orderBy(key, "recordid")
    return (
        recs.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .select("study_id", "assessmentid", "recordid", "healthcode")
    )


def unscored_instrument_steps(means: DataFrame, meta: DataFrame) -> DataFrame:
    m = means.where(F.col("assessmentid") == "fnamea")
    md = meta.where(F.col("assessmentid") == "fnamea").select(*REC, "healthcode", "startDate")
    return m.join(md, REC, "inner").select(
        "study_id", "recordid", "id", "identifier", "mean_score", "healthcode", "startDate"
    )


def reaction_time_status_counts(step_times: DataFrame) -> DataFrame:
    counts = step_times.groupBy("study_id", "assessmentid", "rt_status").agg(
        F.count(F.lit(1)).alias("steps"),
        F.countDistinct("recordid", "id").alias("administrations"),
    )
    total = F.sum("steps").over(Window.partitionBy("study_id", "assessmentid"))
    return counts.withColumn("share", F.col("steps") / total)


def item_response_time_stats(step_times: DataFrame) -> DataFrame:
    """Exact median per item; the percentile state holds one entry per
    distinct millisecond value, which is bounded by the time range."""
    m = step_times.where((F.col("rt_status") == "measured") & F.col("rt_ms").isNotNull())
    return m.groupBy("assessmentid", "stepIdentifier").agg(
        F.count(F.lit(1)).alias("n"),
        F.median("rt_ms").cast("double").alias("median_ms"),
        F.avg("rt_ms").alias("mean_ms"),
        F.count(F.when(F.col("rt_ms") < 0, F.lit(1))).alias("negative_n"),
    )


def approx_item_rt_medians(step_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    m = step_times.where((F.col("rt_status") == "measured") & F.col("rt_ms").isNotNull())
    return m.groupBy("assessmentid", "stepIdentifier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rt_ms", 0.5, accuracy).cast("double").alias("approx_median_ms"),
    )


def clock_skew_events(interactions: DataFrame) -> DataFrame:
    """Administrations whose interaction instants step back in index order."""
    adm = ["study_id", "recordid", "assessmentid", "id"]
    rows = (
        interactions.where(F.col("id").isNotNull())
        .select(*adm, "index", "timestamp")
        .distinct()
        .withColumn("_ts", parse_instant("timestamp"))
        .where(F.col("_ts").isNotNull())
    )
    w = Window.partitionBy(*adm).orderBy("index", "_ts")
    back = F.unix_micros(F.lag("_ts").over(w)) - F.unix_micros(F.col("_ts"))
    return (
        rows.withColumn("_back_us", back)
        .where(F.col("_back_us") > 0)
        .groupBy(*adm)
        .agg(F.count(F.lit(1)).alias("backsteps"), F.max("_back_us").alias("_max_us"))
        .select(*adm, "backsteps", ((F.col("_max_us") - F.col("_max_us") % 1000) / 1000).cast("long")
                .alias("max_back_ms"))
    )


def item_difficulty(means: DataFrame) -> DataFrame:
    m = means.where(
        F.col("assessmentid").isin(list(rules.ITEM_LIST_INSTRUMENTS)) & F.col("mean_score").isNotNull()
        & scored_item()
    )
    return m.groupBy("assessmentid", "identifier").agg(
        F.count(F.lit(1)).alias("administrations"),
        F.avg("mean_score").alias("p_correct"),
        F.countDistinct("study_id").alias("studies"),
    )


SHORT_MINUTES = 1.0
LONG_MINUTES = 60.0


def administration_duration(tasks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long administrations take: minutes from the task row's start to
    its end date, per study and instrument.

    Rows with an unparsable date are counted apart.  The median is
    approximate (rank error about 1/accuracy of the rows), so the
    aggregation state stays bounded however large a study is; counts
    and shares are exact.
    """
    start, end = parse_instant("startDate"), parse_instant("endDate")
    minutes = (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000.0
    m = F.col("_minutes")
    return (
        tasks.withColumn("_minutes", minutes)
        .groupBy("study_id", "assessmentid")
        .agg(
            F.count(F.lit(1)).alias("administrations"),
            F.count(m).alias("timed"),
            F.percentile_approx(m, 0.5, accuracy).alias("median_minutes"),
            F.count(F.when(m < 0, F.lit(1))).alias("negative"),
            F.count(F.when((m >= 0) & (m < SHORT_MINUTES), F.lit(1))).alias("under_1_min"),
            F.count(F.when(m > LONG_MINUTES, F.lit(1))).alias("over_60_min"),
        )
        .withColumn("short_share", F.when(F.col("timed") > 0, F.col("under_1_min") / F.col("timed")))
        .withColumn("long_share", F.when(F.col("timed") > 0, F.col("over_60_min") / F.col("timed")))
    )


def item_drift_by_month(means: DataFrame, tasks: DataFrame) -> DataFrame:
    """Share correct per scored item and calendar month of testing, beside
    the item's share over all months, to catch items whose difficulty
    drifts (after an app release, say).

    The month is the UTC month of the task row's start date; an
    administration is counted once per matching task row.  The overall
    share is a second aggregate per item joined back, so no window spans
    an item's rows.
    """
    t = tasks.where(F.col("table_name") == rules.SHARED).select(
        "study_id", "assessmentid", "recordid", F.col("steps").alias("id"),
        utc_month(parse_instant("startDate")).alias("month"),
    ).where(F.col("month").isNotNull())
    m = means.where(
        F.col("assessmentid").isin(list(rules.ITEM_LIST_INSTRUMENTS)) & F.col("mean_score").isNotNull()
        & scored_item()
    )
    joined = m.join(t, ["study_id", "assessmentid", "recordid", "id"])
    per_month = joined.groupBy("assessmentid", "identifier", "month").agg(
        F.count(F.lit(1)).alias("administrations"), F.avg("mean_score").alias("p_correct"))
    overall = joined.groupBy("assessmentid", "identifier").agg(F.avg("mean_score").alias("p_correct_all"))
    return per_month.join(overall, ["assessmentid", "identifier"]).withColumn(
        "drift", F.col("p_correct") - F.col("p_correct_all"))


def device_timing_bias(step_times: DataFrame, meta: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Measured reaction times per timed instrument, device model and
    operating system (as reported on upload).

    A record's device is the smallest of its metadata values, so repeated
    deliveries never multiply its steps.  The median is approximate
    (rank error about 1/accuracy), keeping the state bounded for a popular
    device; counts and means are exact.
    """
    info = meta.groupBy(*REC).agg(F.min("deviceInfo").alias("_device"))
    parts = F.split(F.col("_device"), ";", -1)
    device = info.select(
        *REC, strip(parts.getItem(0)).alias("model"), F.when(F.size(parts) > 1, strip(parts.getItem(1))).alias("os"))
    measured = step_times.where((F.col("rt_status") == "measured") & F.col("rt_ms").isNotNull())
    return measured.join(device, REC, "left").groupBy("assessmentid", "model", "os").agg(
        F.countDistinct("study_id", "recordid").alias("records"),
        F.count(F.lit(1)).alias("steps"),
        F.avg("rt_ms").alias("mean_ms"),
        F.percentile_approx("rt_ms", 0.5, accuracy).cast("double").alias("approx_median_ms"),
    )


def score_ceiling_floor(totals: DataFrame) -> DataFrame:
    """Floor and ceiling effects of the item-list instruments per study:
    the share of administrations that scored no listed item correct, and
    of those that scored every listed item correct.

    ``totals`` are the step totals of the scoring plan (correct answers for
    timed instruments, the item sum for the others).  The maximum is the
    length of the instrument's item list.
    """
    sizes = ", ".join(f"'{i.assessmentid}', {len(i.items)}" for i in rules.INSTRUMENTS if i.items)
    score = F.coalesce(F.col("total"), F.col("correct"))
    top = F.expr(f"map({sizes})")[F.col("assessmentid")]
    return (
        totals.where(F.col("assessmentid").isin(list(rules.ITEM_LIST_INSTRUMENTS)) & score.isNotNull())
        .groupBy("study_id", "assessmentid")
        .agg(
            F.count(F.lit(1)).alias("administrations"),
            F.count(F.when(score <= 0, F.lit(1))).alias("at_floor"),
            F.count(F.when(score >= top, F.lit(1))).alias("at_ceiling"),
            F.first(top).alias("max_score"),
        )
        .withColumn("floor_share", F.col("at_floor") / F.col("administrations"))
        .withColumn("ceiling_share", F.col("at_ceiling") / F.col("administrations"))
    )

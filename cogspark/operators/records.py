"""Record context: deduplicated metadata, clean task rows, statuses,
participant memberships and the registry of studies ready to score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogspark import rules
from cogspark.functions import fold_variants, membership_part
from cogspark.sources.exports import Exports

REC = ["study_id", "assessmentid", "recordid"]
MATCH = REC + ["year", "month", "day"]


def by_record(df: DataFrame) -> DataFrame:
    """``df`` with all rows of a record in one partition.

    Groups and windows whose keys hold ``REC``, joins on just ``REC`` and
    unions of such tables then need no other shuffle. A record's rows stay
    side by side, which packs them tightly.
    """
    return df.repartition(*REC)


METADATA_COLUMNS = [
    "study_id", "recordid", "assessmentid", "year", "month", "day", "healthcode", "deviceInfo",
    "participantversion", "clientinfo", "sessionguid", "sessionstarteventid", "startDate", "endDate", "dataGroups",
]


def dedup_metadata(metadata: DataFrame) -> DataFrame:
    """One row per distinct metadata content, ignoring the delivered file list.

    ``distinct`` compares NULLs as equal.
    """
    return by_record(metadata.select(*METADATA_COLUMNS)).distinct()


TASK_COLUMNS = [
    "table_name", "study_id", "recordid", "assessmentid", "year", "month", "day", "steps", "startDate", "endDate",
    "taskStatus",
] + rules.SCORE_FIELDS


def _clean_one(df: DataFrame, table_name: str) -> DataFrame:
    cols = df.columns
    distinct = by_record(df).distinct()  # judged on the raw columns, before folding
    status = F.col("taskStatus") if "taskStatus" in cols else F.lit(None).cast("string")
    return distinct.select(
        F.lit(table_name).alias("table_name"),
        "study_id", "recordid", "assessmentid", "year", "month", "day", "steps", "startDate", "endDate",
        status.alias("taskStatus"),
        *[fold_variants(cols, f).alias(f) for f in rules.SCORE_FIELDS],
    )


def clean_task_rows(task_results: DataFrame, adaptive_results: DataFrame) -> DataFrame:
    """Distinct task rows of both task tables with drifted scores folded."""
    return _clean_one(task_results, rules.SHARED).unionByName(_clean_one(adaptive_results, rules.ADAPTIVE))


def status_rows(task_statuses: DataFrame, clean_tasks: DataFrame) -> DataFrame:
    """Statuses of every record: the status child table for shared-schema
    instruments, the task row itself for the adaptive ones.  Neither
    deduplicated nor filtered."""
    shared = by_record(task_statuses.select(*MATCH, F.col("taskStatus_val").alias("taskStatus")))
    adaptive = clean_tasks.where(F.col("table_name") == rules.ADAPTIVE).select(*MATCH, "taskStatus")
    return shared.unionByName(adaptive)


def refiled_statuses(task_statuses: DataFrame, metadata: DataFrame) -> DataFrame:
    """``task_statuses`` with ``refiled``, which tells the rows that were moved to an upload day of their record.

    A status filed under a day on which its record wasn't uploaded goes to the last such day before, else to the record's
    first one. Statuses of unknown records stay as they are. A record has few days, however often it was delivered.
    """
    day = F.struct("year", "month", "day")
    days = metadata.select(*MATCH).distinct().groupBy(*REC).agg(F.array_sort(F.collect_list(day)).alias("_days"))
    filed = task_statuses.join(days, REC, "left").withColumn("_filed", day)
    before = F.array_max(F.filter("_days", lambda d: d < F.col("_filed")))
    moved = F.coalesce(~F.array_contains("_days", F.col("_filed")), F.lit(False))
    target = F.when(moved, F.coalesce(before, F.get("_days", F.lit(0)))).otherwise(F.col("_filed"))
    return (filed.withColumn("refiled", moved).withColumn("_target", target)
            .select(*[F.col(f"_target.{c}").alias(c) if c in ("year", "month", "day") else F.col(c) for c in task_statuses.columns],
                    "refiled"))


ASSEMBLED_COLUMNS = [
    "study_id", "recordid", "assessmentid", "year", "month", "day", "healthcode", "deviceInfo", "participantversion",
    "clientinfo", "sessionguid", "sessionstarteventid", "taskStatus", "startDate", "endDate", "startDate_old",
    "endDate_old",
]


def assemble_records(metadata_dedup: DataFrame, task_statuses: DataFrame, clean_tasks: DataFrame) -> DataFrame:
    """Metadata with its statuses and the task row's dates (both left joins
    on MATCH; every match multiplies rows, no match keeps one row).

    A record's few statuses and dates are joined as lists, of which each
    metadata row takes those of its upload day.
    """
    meta = metadata_dedup.drop("dataGroups").withColumnsRenamed(
        {"startDate": "startDate_old", "endDate": "endDate_old"}
    )
    day = ["year", "month", "day"]

    def listed(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
        return rows.groupBy(*REC).agg(F.collect_list(F.struct(*day, F.struct(*columns).alias("row"))).alias(name))

    def of_day(name: str) -> Column:
        same = F.filter(name, lambda r: (r["year"] == F.col("year")) & (r["month"] == F.col("month")) & (r["day"] == F.col("day")))
        return F.inline_outer(F.transform(same, lambda r: r["row"]))

    return (
        meta.join(listed(status_rows(task_statuses, clean_tasks), ["taskStatus"], "_statuses"), REC, "left")
        .join(listed(clean_tasks, ["startDate", "endDate"], "_dates"), REC, "left")
        .select("*", of_day("_statuses"))
        .select("*", of_day("_dates"))
        .select(*ASSEMBLED_COLUMNS)
    )


def study_memberships(participants: DataFrame) -> DataFrame:
    """Distinct membership and data-group combinations, parsed.

    Versions are not reduced to the latest one, so a participant whose
    membership or groups changed appears once per combination.
    """
    x = F.col("studyMemberships")
    return (
        participants.select("study_id", F.col("healthCode").alias("healthcode"), "studyMemberships", "dataGroups")
        .distinct()
        .select(
            "study_id", "healthcode", "dataGroups",
            membership_part(x, "|", "=").alias("study_reference"),
            membership_part(x, "=", ":").alias("participant_id"),
            "studyMemberships",
        )
    )


def ready_studies(studies: DataFrame, locations: DataFrame, participants: DataFrame, metadata: DataFrame) -> DataFrame:
    """Studies that are located and have participants and uploaded records.

    The two existence tests are left-semi joins against the distinct
    study ids of the big tables, so only a study-id projection is shuffled.
    """
    located = locations.where(F.col("participantVersionsId").isNotNull() & F.col("parquetFolderId").isNotNull())
    with_people = participants.select(F.col("study_id").alias("studyId")).distinct()
    with_records = metadata.select(F.col("study_id").alias("studyId")).distinct()
    return (
        studies.join(located, studies["id"] == located["projectId"], "inner")
        .join(with_people, "studyId", "left_semi")
        .join(with_records, "studyId", "left_semi")
        .select(
            F.col("studyId").alias("study_id"), F.col("id").alias("project_id"), "name",
            F.col("scoreFolderId").alias("score_folder"),
        )
    )


def instrument_routes(metadata: DataFrame, ready: DataFrame) -> DataFrame:
    """Instruments seen per ready study and whether each has a task route."""
    return (
        keep_ready(metadata, ready)
        .groupBy("study_id", "assessmentid")
        .agg(F.countDistinct("recordid").alias("records"))
        .select(
            "study_id", "assessmentid", "records",
            F.coalesce(F.col("assessmentid").isin(list(rules.ROUTED_INSTRUMENTS)), F.lit(False)).alias("routed"),
        )
    )


def keep_ready(df: DataFrame, ready: DataFrame) -> DataFrame:
    """Rows of ready studies.

    Catalyst moves the semi join below aggregates and unions that keep the study, towards the scans. The registry has one
    short row for each study, so it is sent to the rows instead of shuffling them by study.
    """
    return df.join(F.broadcast(ready.select("study_id")), "study_id", "left_semi")


class UnroutedInstrumentError(RuntimeError):
    """A ready study names an instrument that has no task dataset."""


def unrouted_records(metadata: DataFrame, ready: DataFrame) -> DataFrame:
    """(study_id, assessmentid) of ready-study records whose instrument has
    no task dataset: a filtered scan, with no aggregation."""
    routed = F.coalesce(F.col("assessmentid").isin(list(rules.ROUTED_INSTRUMENTS)), F.lit(False))
    return keep_ready(metadata.where(~routed), ready).select("study_id", "assessmentid")


def assert_all_routed(unrouted: DataFrame) -> None:
    """Fail before anything is written when an instrument has no route.

    ``unrouted`` holds (study_id, assessmentid) rows, such as those of
    ``unrouted_records`` or the unrouted rows of ``instrument_routes``.
    The error names every such study and instrument.
    """
    bad = unrouted.select("study_id", "assessmentid").distinct().collect()
    if bad:
        names = ", ".join(sorted({f"{r.study_id}/{r.assessmentid}" for r in bad}))
        raise UnroutedInstrumentError(f"instruments without a task dataset: {names}")


def orphan_records(metadata: DataFrame, participants: DataFrame) -> DataFrame:
    """Records whose healthcode is unknown in their study (anti join)."""
    known = participants.select("study_id", F.col("healthCode").alias("healthcode")).distinct()
    return (
        metadata.select("study_id", "recordid", "assessmentid", "healthcode")
        .where(F.col("healthcode").isNotNull())
        .distinct()
        .join(known, ["study_id", "healthcode"], "left_anti")
        .select("study_id", "recordid", "assessmentid", "healthcode")
    )


class RecordContext:
    """The record-level tables every scoring plan shares, built once per
    ``Exports`` so that a plan reuses the same subtrees (Spark then reuses
    the exchanges of identical subplans)."""

    def __init__(self, ex: Exports):
        self.ex = ex
        self._cache: dict[str, DataFrame] = {}

    def use_ready(self, ready: DataFrame) -> None:
        """Take the registry of ready studies from elsewhere (for plans
        that score a subset of records but judge readiness on all rows)."""
        self._cache["ready"] = ready

    def _get(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def metadata(self) -> DataFrame:
        return self._get("metadata", lambda: dedup_metadata(self.ex.record_metadata))

    @property
    def tasks(self) -> DataFrame:
        return self._get("tasks", lambda: clean_task_rows(self.ex.task_results, self.ex.adaptive_results))

    @property
    def records(self) -> DataFrame:
        return self._get("records", lambda: assemble_records(self.metadata, self.ex.task_statuses, self.tasks))

    @property
    def memberships(self) -> DataFrame:
        return self._get("memberships", lambda: study_memberships(self.ex.participant_versions))

    @property
    def ready(self) -> DataFrame:
        return self._get(
            "ready",
            lambda: ready_studies(self.ex.studies, self.ex.study_locations, self.ex.participant_versions,
                                  self.ex.record_metadata),
        )

    def keep_ready(self, df: DataFrame) -> DataFrame:
        return keep_ready(df, self.ready)

    @property
    def unrouted(self) -> DataFrame:
        return self._get("unrouted", lambda: unrouted_records(self.ex.record_metadata, self.ready))

    @property
    def routes(self) -> DataFrame:
        return self._get("routes", lambda: instrument_routes(self.ex.record_metadata, self.ready))

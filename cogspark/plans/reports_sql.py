"""Reference SQL (DuckDB dialect) for the operational reports."""

from cogspark import rules
from cogspark.operators.items_sql import ITEM_SCORE_MEANS_SQL, scored_items_values
from cogspark.operators.records_sql import ASSEMBLE_RECORDS_SQL, CLEAN_TASK_ROWS_SQL, DEDUP_METADATA_SQL, in_list
from cogspark.operators.timing_sql import STEP_REACTION_TIMES_SQL, parse_instant_sql

_M = f"m AS ({DEDUP_METADATA_SQL})"
_START = parse_instant_sql("startDate")


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


DAILY_UPLOADS_SQL = f"""
WITH {_M}
SELECT study_id, make_date(year, month, day) AS upload_date, COUNT(DISTINCT recordid) AS records,
       COUNT(DISTINCT healthcode) AS participants, COUNT(DISTINCT assessmentid) AS instruments
FROM m GROUP BY ALL
"""

UPLOAD_LAG_DISTRIBUTION_SQL = f"""
WITH {_M}, p AS (SELECT *, {_START} AS st FROM m)
SELECT study_id, CAST(make_date(year, month, day) - {_utc_date('st')} AS INTEGER) AS lag_days,
       COUNT(DISTINCT recordid) AS records
FROM p WHERE st IS NOT NULL GROUP BY ALL
"""

DEVICE_BREAKDOWN_SQL = f"""
WITH {_M}
SELECT study_id, trim(split_part(deviceInfo, ';', 1)) AS model,
       CASE WHEN strpos(deviceInfo, ';') > 0 THEN trim(split_part(deviceInfo, ';', 2)) END AS os,
       COUNT(DISTINCT recordid) AS records, COUNT(DISTINCT healthcode) AS participants
FROM m GROUP BY ALL
"""

APP_VERSION_BREAKDOWN_SQL = f"""
WITH {_M}
SELECT study_id,
       CASE WHEN json_valid(clientinfo) AND json_type(clientinfo) = 'OBJECT'
            THEN json_extract_string(clientinfo, '$.appVersion') END AS app_version,
       COUNT(DISTINCT recordid) AS records, COUNT(DISTINCT healthcode) AS participants
FROM m GROUP BY ALL
"""

STATUS_BREAKDOWN_SQL = f"""
WITH r AS ({ASSEMBLE_RECORDS_SQL}),
p AS (SELECT DISTINCT study_id, assessmentid, recordid, taskStatus FROM r),
n AS (SELECT study_id, assessmentid, recordid, COUNT(DISTINCT taskStatus) AS k FROM p GROUP BY ALL)
SELECT p.study_id, p.assessmentid, p.taskStatus, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE (p.taskStatus IS NULL AND n.k >= 1) OR (p.taskStatus IS NOT NULL AND n.k >= 2))
         AS multi_status_records
FROM p JOIN n USING (study_id, assessmentid, recordid)
GROUP BY ALL
"""

MONTHLY_INSTRUMENT_USAGE_SQL = f"""
WITH {_M}, p AS (SELECT *, {_START} AS st FROM m)
SELECT study_id, assessmentid, CAST(date_trunc('month', {_utc_date('st')}) AS DATE) AS month,
       COUNT(DISTINCT recordid) AS records, COUNT(DISTINCT healthcode) AS participants
FROM p WHERE st IS NOT NULL GROUP BY ALL
"""

PARTICIPANT_RETENTION_SQL = f"""
WITH {_M}, p AS (SELECT *, {_START} AS st FROM m),
a AS (SELECT DISTINCT study_id, healthcode, CAST(date_trunc('month', {_utc_date('st')}) AS DATE) AS month
      FROM p WHERE st IS NOT NULL),
c AS (SELECT study_id, healthcode, MIN(month) AS cohort FROM a GROUP BY ALL),
s AS (SELECT study_id, cohort, COUNT(DISTINCT healthcode) AS cohort_size FROM c GROUP BY ALL)
SELECT a.study_id, c.cohort,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort) * 12 + month(c.cohort)) AS INTEGER)
         AS months_after,
       COUNT(DISTINCT a.healthcode) AS active, ANY_VALUE(s.cohort_size) AS cohort_size
FROM a JOIN c USING (study_id, healthcode) JOIN s ON s.study_id = a.study_id AND s.cohort = c.cohort
GROUP BY a.study_id, c.cohort, months_after
"""

PARTICIPANT_VERSION_CHANGES_SQL = """
SELECT study_id, healthCode AS healthcode, COUNT(DISTINCT participantVersion) AS versions,
       COUNT(DISTINCT studyMemberships) AS memberships, COUNT(DISTINCT dataGroups) AS data_groups,
       COUNT(DISTINCT studyMemberships) > 1 OR COUNT(DISTINCT dataGroups) > 1 AS changed
FROM participant_versions GROUP BY ALL
"""

_DUP_TABLES = ["participant_versions", "record_metadata", "task_results", "adaptive_results", "task_statuses",
               "step_responses", "ui_interactions", "control_events"]


def _dup(t: str) -> str:
    sel = "* EXCLUDE (files)" if t == "record_metadata" else "*"
    return (f"SELECT '{t}' AS table_name, study_id, SUM(c) AS rows, COUNT(*) AS distinct_rows, "
            f"SUM(c) - COUNT(*) AS copies FROM (SELECT {sel}, COUNT(*) AS c FROM {t} GROUP BY ALL) "
            f"GROUP BY study_id")


DUPLICATE_EXPORT_REPORT_SQL = " UNION ALL ".join(_dup(t) for t in _DUP_TABLES)

COMPLETION_RATES_SQL = f"""
WITH {_M}, r AS ({ASSEMBLE_RECORDS_SQL}),
pr AS (SELECT study_id, assessmentid, recordid, BOOL_OR(taskStatus = 'finished') AS fin,
              COUNT(taskStatus) AS ns FROM r GROUP BY ALL),
k AS (SELECT DISTINCT study_id, assessmentid, recordid FROM m)
SELECT k.study_id, k.assessmentid, COUNT(*) AS records, COUNT(*) FILTER (WHERE pr.fin) AS finished,
       COUNT(*) FILTER (WHERE COALESCE(pr.ns, 0) = 0) AS no_status,
       COUNT(*) FILTER (WHERE pr.fin) / COUNT(*) AS finished_share
FROM k LEFT JOIN pr USING (study_id, assessmentid, recordid) GROUP BY ALL
"""

SESSION_BATTERY_COMPLETION_SQL = f"""
WITH {_M}, p AS (SELECT *, {_START} AS st FROM m WHERE sessionguid IS NOT NULL)
SELECT study_id, sessionguid, COUNT(DISTINCT healthcode) AS participants, COUNT(DISTINCT recordid) AS records,
       list_sort(list(DISTINCT assessmentid)) AS instruments,
       strftime(timezone('UTC', MIN(st)), '%Y-%m-%dT%H:%M:%S.%gZ') AS first_start
FROM p GROUP BY ALL
"""

UNSCORED_INSTRUMENT_STEPS_SQL = f"""
WITH {_M}, i AS ({ITEM_SCORE_MEANS_SQL})
SELECT i.study_id, i.recordid, i.id, i.identifier, i.mean_score, m.healthcode, m.startDate
FROM i JOIN m ON i.study_id = m.study_id AND i.assessmentid = m.assessmentid AND i.recordid = m.recordid
WHERE i.assessmentid = 'fnamea'
"""

REACTION_TIME_STATUS_COUNTS_SQL = f"""
WITH t AS ({STEP_REACTION_TIMES_SQL}),
g AS (SELECT study_id, assessmentid, rt_status, COUNT(*) AS steps,
             COUNT(DISTINCT (recordid, id)) AS administrations FROM t GROUP BY ALL)
SELECT g.*, steps / SUM(steps) OVER (PARTITION BY study_id, assessmentid) AS share FROM g
"""

ITEM_RESPONSE_TIME_STATS_SQL = f"""
WITH t AS ({STEP_REACTION_TIMES_SQL})
SELECT assessmentid, stepIdentifier, COUNT(*) AS n, CAST(MEDIAN(rt_ms) AS DOUBLE) AS median_ms,
       AVG(rt_ms) AS mean_ms, COUNT(*) FILTER (WHERE rt_ms < 0) AS negative_n
FROM t WHERE rt_status = 'measured' AND rt_ms IS NOT NULL GROUP BY ALL
"""

CLOCK_SKEW_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT study_id, recordid, assessmentid, id, "index",
                  {parse_instant_sql('timestamp')} AS ts
           FROM ui_interactions WHERE id IS NOT NULL),
p AS (SELECT *, LAG(ts) OVER (PARTITION BY study_id, recordid, assessmentid, id ORDER BY "index", ts) AS prev
      FROM d WHERE ts IS NOT NULL)
SELECT study_id, recordid, assessmentid, id, COUNT(*) AS backsteps,
       MAX((epoch_us(prev) - epoch_us(ts)) // 1000) AS max_back_ms
FROM p WHERE ts < prev GROUP BY ALL
"""

ITEM_DIFFICULTY_SQL = f"""
WITH i AS ({ITEM_SCORE_MEANS_SQL}), si AS ({scored_items_values()})
SELECT i.assessmentid, i.identifier, COUNT(*) AS administrations, AVG(i.mean_score) AS p_correct,
       COUNT(DISTINCT i.study_id) AS studies
FROM i JOIN si ON i.assessmentid = si.assessmentid AND i.identifier = si.identifier
WHERE i.mean_score IS NOT NULL AND i.assessmentid IN {in_list(rules.ITEM_LIST_INSTRUMENTS)}
GROUP BY ALL
"""

ITEM_DRIFT_BY_MONTH_SQL = f"""
WITH i AS ({ITEM_SCORE_MEANS_SQL}), si AS ({scored_items_values()}),
t AS (SELECT study_id, assessmentid, recordid, steps AS id,
             CAST(date_trunc('month', {_utc_date(parse_instant_sql("startDate"))}) AS DATE) AS month
      FROM ({CLEAN_TASK_ROWS_SQL}) c WHERE table_name = 'task_results'),
j AS (SELECT i.assessmentid, i.identifier, t.month, i.mean_score
      FROM i JOIN si ON i.assessmentid = si.assessmentid AND i.identifier = si.identifier
      JOIN t ON i.study_id = t.study_id AND i.assessmentid = t.assessmentid AND i.recordid = t.recordid
            AND i.id = t.id
      WHERE i.mean_score IS NOT NULL AND t.month IS NOT NULL
            AND i.assessmentid IN {in_list(rules.ITEM_LIST_INSTRUMENTS)}),
pm AS (SELECT assessmentid, identifier, month, COUNT(*) AS administrations, AVG(mean_score) AS p_correct
       FROM j GROUP BY ALL),
o AS (SELECT assessmentid, identifier, AVG(mean_score) AS p_correct_all FROM j GROUP BY ALL)
SELECT pm.*, o.p_correct_all, pm.p_correct - o.p_correct_all AS drift
FROM pm JOIN o USING (assessmentid, identifier)
"""

"""Reference SQL (DuckDB dialect) for the scorers and the scoring plan."""

from cogspark import rules
from cogspark.operators.items_sql import SCORED_ITEM_TOTALS_SQL, scored_items_values
from cogspark.operators.records_sql import ASSEMBLE_RECORDS_SQL, CLEAN_TASK_ROWS_SQL, READY_STUDIES_SQL, \
    STUDY_MEMBERSHIPS_SQL
from cogspark.operators.timing_sql import IMPUTE_RESPONSE_TIMES_SQL

_TASK_JOIN = """JOIN (SELECT study_id, assessmentid, recordid, steps FROM t WHERE table_name = 'task_results') tr
  ON a.study_id = tr.study_id AND a.assessmentid = tr.assessmentid AND a.recordid = tr.recordid AND a.id = tr.steps"""

TIMED_SCORES_SQL = f"""
WITH t AS ({CLEAN_TASK_ROWS_SQL}),
i AS ({IMPUTE_RESPONSE_TIMES_SQL}),
si AS ({scored_items_values()}),
per_item AS (
  SELECT study_id, recordid, assessmentid, id, identifier, AVG(score) AS ms, AVG(responseTime) AS mrt
  FROM i GROUP BY ALL
),
a AS (
  SELECT p.study_id, p.recordid, p.assessmentid, p.id,
         COALESCE(SUM(CASE WHEN si.identifier IS NOT NULL THEN p.mrt END), 0) / 1000.0 AS secs,
         COALESCE(SUM(CASE WHEN si.identifier IS NOT NULL THEN p.ms END), 0) AS correct
  FROM per_item p LEFT JOIN si ON p.assessmentid = si.assessmentid AND p.identifier = si.identifier
  GROUP BY ALL
  HAVING COUNT(p.mrt) > 0 AND COUNT(p.ms) > 0
),
j AS (SELECT a.*, CASE WHEN a.assessmentid = 'dccs' THEN 'dccs' ELSE 'flkr' END AS p FROM a {_TASK_JOIN})
SELECT study_id, recordid, assessmentid, id, p || '_time' AS scoreId, secs AS score FROM j
UNION ALL SELECT study_id, recordid, assessmentid, id, p || '_score', correct FROM j
UNION ALL SELECT study_id, recordid, assessmentid, id, p || '_accuracy',
  CASE WHEN secs <> 0 THEN correct / secs WHEN correct > 0 THEN 'Infinity'::DOUBLE
       WHEN correct < 0 THEN '-Infinity'::DOUBLE END FROM j
"""

ITEM_SUM_SCORES_SQL = f"""
WITH t AS ({CLEAN_TASK_ROWS_SQL}),
a AS ({SCORED_ITEM_TOTALS_SQL})
SELECT a.study_id, a.recordid, a.assessmentid, a.id,
       CASE a.assessmentid WHEN 'memory-for-sequences' THEN 'mfs_sum' ELSE 'numberMatch_raw' END AS scoreId,
       a.total AS score
FROM a {_TASK_JOIN}
WHERE a.assessmentid IN ('memory-for-sequences', 'number-match')
"""

_CALIBRATION = ", ".join(
    f"({raw}, {th}::DOUBLE, {sd}::DOUBLE)" for raw, (th, sd) in enumerate(zip(rules.FNAME_THETA, rules.FNAME_SD))
)

CALIBRATED_SCORES_SQL = f"""
WITH t AS ({CLEAN_TASK_ROWS_SQL}),
a AS ({SCORED_ITEM_TOTALS_SQL}),
cal AS (SELECT * FROM (VALUES {_CALIBRATION}) AS v(raw, theta, sd)),
j AS (
  SELECT a.study_id, a.recordid, a.assessmentid, a.id, cal.theta, cal.sd
  FROM a {_TASK_JOIN}
  LEFT JOIN cal ON round(a.total, 9) = cal.raw
  WHERE a.assessmentid = 'fnameb'
)
SELECT study_id, recordid, assessmentid, id, 'fname_theta' AS scoreId, theta AS score FROM j
UNION ALL SELECT study_id, recordid, assessmentid, id, 'fname_sd', sd FROM j
"""

PAIRED_TRIAL_SCORES_SQL = f"""
WITH t AS ({CLEAN_TASK_ROWS_SQL}),
p AS (SELECT * FROM t WHERE assessmentid = 'psm' AND adjacentPairs1 IS NOT NULL AND adjacentPairs2 IS NOT NULL)
SELECT study_id, recordid, assessmentid, steps AS id, 'psm.adj.sum' AS scoreId,
       adjacentPairs1 + adjacentPairs2 AS score FROM p
UNION ALL
SELECT study_id, recordid, assessmentid, steps, 'psm.exact.sum',
       COALESCE(exactMatch1, 0) + COALESCE(exactMatch2, 0) FROM p
"""

FINAL_THETA_SCORES_SQL = f"""
WITH t AS ({CLEAN_TASK_ROWS_SQL}),
p AS (SELECT *, CASE assessmentid WHEN 'vocabulary' THEN 'vocab' ELSE 'spell' END AS pre
      FROM t WHERE assessmentid IN ('vocabulary', 'spelling'))
SELECT study_id, recordid, assessmentid, steps AS id, pre || '_theta' AS scoreId, finalTheta AS score FROM p
UNION ALL SELECT study_id, recordid, assessmentid, steps, pre || '_se', finalSE FROM p
"""


def _adaptive_summary_sql() -> str:
    parts = []
    for f in rules.ADAPTIVE_SUMMARY_FIELDS:
        parts.append(f"SELECT study_id, recordid, assessmentid, steps AS id, pre || '{f}' AS scoreId, {f} AS score "
                     f"FROM p")
    return f"""
WITH t AS ({CLEAN_TASK_ROWS_SQL}),
p AS (SELECT *, CASE assessmentid WHEN '3DRotationV1' THEN '3drotation_' ELSE 'progressivematrices_' END AS pre
      FROM t WHERE assessmentid IN ('3DRotationV1', 'ProgressiveMatricesV1'))
{' UNION ALL '.join(parts)}
"""


ADAPTIVE_SUMMARY_SCORES_SQL = _adaptive_summary_sql()

RAW_SCORES_SQL = f"""
WITH t AS ({CLEAN_TASK_ROWS_SQL})
SELECT study_id, recordid, assessmentid, steps AS id,
       CASE assessmentid WHEN 'LetterNumberSeriesV1' THEN 'letternumberseries_raw' ELSE 'verbalreasoning_raw' END
       AS scoreId, rawScore AS score
FROM t WHERE assessmentid IN ('LetterNumberSeriesV1', 'VerbalReasoningV1')
"""

ALL_NARROW_SCORES_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({q})" for q in [
        TIMED_SCORES_SQL, ITEM_SUM_SCORES_SQL, CALIBRATED_SCORES_SQL, PAIRED_TRIAL_SCORES_SQL,
        FINAL_THETA_SCORES_SQL, ADAPTIVE_SUMMARY_SCORES_SQL, RAW_SCORES_SQL,
    ]
)


def _attach(narrow_sql: str, ready_only: bool) -> str:
    ready = f"AND n.study_id IN (SELECT study_id FROM ({READY_STUDIES_SQL}))" if ready_only else ""
    return f"""
WITH n AS ({narrow_sql}),
r AS ({ASSEMBLE_RECORDS_SQL}),
m AS ({STUDY_MEMBERSHIPS_SQL})
SELECT n.study_id, r.healthcode, n.recordid, n.assessmentid, r.deviceInfo, r.startDate, r.endDate,
       r.participantversion, r.clientinfo, CAST(r.sessionguid AS VARCHAR) AS sessionguid, r.taskStatus,
       r.sessionstarteventid, m.dataGroups, n.scoreId, n.score, m.study_reference,
       CAST(m.participant_id AS VARCHAR) AS participant_id
FROM n
JOIN r ON n.study_id = r.study_id AND n.assessmentid = r.assessmentid AND n.recordid = r.recordid
JOIN m ON r.study_id = m.study_id AND r.healthcode = m.healthcode
WHERE true {ready}
"""


SCORE_INSTRUMENT_DCCS_SQL = _attach(f"SELECT * FROM ({TIMED_SCORES_SQL}) WHERE assessmentid = 'dccs'", False)
SCORE_STUDIES_SQL = _attach(ALL_NARROW_SCORES_SQL, True)

"""Reference SQL (DuckDB dialect) for the record-context operators.

Each constant states, over the raw export tables registered as views
under their own names, what the matching operator returns.  The tests
run both and compare the results as multisets.
"""

from cogspark import rules


def nan_null(c: str) -> str:
    """DuckDB keeps NaN; the exports mean NULL by it."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def in_list(values) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


DEDUP_METADATA_SQL = """
SELECT DISTINCT study_id, recordid, assessmentid, year, month, day, healthcode, deviceInfo,
       participantversion, clientinfo, sessionguid, sessionstarteventid, startDate, endDate, dataGroups
FROM record_metadata
"""


def _fold(field: str, cols: list[str]) -> str:
    parts = []
    for name in (f"scores_{field}", f"scores_{field}_int", f"scores_{field}_double"):
        if name in cols:
            parts.append(nan_null(f"CAST({name} AS DOUBLE)"))
    if not parts:
        return f"CAST(NULL AS DOUBLE) AS {field}"
    return f"COALESCE({', '.join(parts)}) AS {field}" if len(parts) > 1 else f"{parts[0]} AS {field}"


_TASK_COLS = [
    "scores_adjacentPairs1", "scores_adjacentPairs1_int", "scores_adjacentPairs2", "scores_adjacentPairs2_int",
    "scores_exactMatch1", "scores_exactMatch1_int", "scores_exactMatch2", "scores_exactMatch2_int",
    "scores_finalTheta", "scores_finalTheta_int", "scores_finalTheta_double", "scores_finalSE",
    "scores_finalSE_int", "scores_finalSE_double",
]
_ADAPTIVE_COLS = [
    "scores_startTheta", "scores_startSE", "scores_finalTheta", "scores_finalTheta_double", "scores_finalSE",
    "scores_itemCount", "scores_itemCount_int", "scores_rawScore", "scores_rawScore_int",
]

CLEAN_TASK_ROWS_SQL = f"""
SELECT 'task_results' AS table_name, study_id, recordid, assessmentid, year, month, day, steps, startDate, endDate,
       CAST(NULL AS VARCHAR) AS taskStatus,
       {', '.join(_fold(f, _TASK_COLS) for f in rules.SCORE_FIELDS)}
FROM (SELECT DISTINCT * FROM task_results)
UNION ALL
SELECT 'adaptive_results' AS table_name, study_id, recordid, assessmentid, year, month, day, steps, startDate,
       endDate, taskStatus,
       {', '.join(_fold(f, _ADAPTIVE_COLS) for f in rules.SCORE_FIELDS)}
FROM (SELECT DISTINCT * FROM adaptive_results)
"""

ASSEMBLE_RECORDS_SQL = f"""
WITH m AS ({DEDUP_METADATA_SQL}),
t AS ({CLEAN_TASK_ROWS_SQL}),
s AS (
  SELECT study_id, assessmentid, recordid, year, month, day, taskStatus_val AS taskStatus FROM task_statuses
  UNION ALL
  SELECT study_id, assessmentid, recordid, year, month, day, taskStatus FROM t WHERE table_name = 'adaptive_results'
)
SELECT m.study_id, m.recordid, m.assessmentid, m.year, m.month, m.day, m.healthcode, m.deviceInfo,
       m.participantversion, m.clientinfo, m.sessionguid, m.sessionstarteventid, s.taskStatus,
       t.startDate, t.endDate, m.startDate AS startDate_old, m.endDate AS endDate_old
FROM m
LEFT JOIN s ON m.study_id = s.study_id AND m.assessmentid = s.assessmentid AND m.recordid = s.recordid
           AND m.year = s.year AND m.month = s.month AND m.day = s.day
LEFT JOIN t ON m.study_id = t.study_id AND m.assessmentid = t.assessmentid AND m.recordid = t.recordid
           AND m.year = t.year AND m.month = t.month AND m.day = t.day
"""


def _part(x: str, open_c: str, close_c: str) -> str:
    lo = f"strpos({x}, '{open_c}')"
    hi = f"(length({x}) - greatest(1, strpos(reverse({x}), '{close_c}')))"
    return f"substring({x}, {lo} + 1, greatest({hi} - {lo}, 0))"


STUDY_MEMBERSHIPS_SQL = f"""
SELECT study_id, healthCode AS healthcode, dataGroups,
       {_part('studyMemberships', '|', '=')} AS study_reference,
       {_part('studyMemberships', '=', ':')} AS participant_id,
       studyMemberships
FROM (SELECT DISTINCT study_id, healthCode, studyMemberships, dataGroups FROM participant_versions)
"""

READY_STUDIES_SQL = """
SELECT s.studyId AS study_id, s.id AS project_id, s.name, l.scoreFolderId AS score_folder
FROM studies s JOIN study_locations l ON s.id = l.projectId
WHERE l.participantVersionsId IS NOT NULL AND l.parquetFolderId IS NOT NULL
  AND s.studyId IN (SELECT study_id FROM participant_versions)
  AND s.studyId IN (SELECT study_id FROM record_metadata)
"""

CHECK_INSTRUMENT_ROUTES_SQL = f"""
SELECT study_id, assessmentid, COUNT(DISTINCT recordid) AS records,
       COALESCE(assessmentid IN {in_list(rules.ROUTED_INSTRUMENTS)}, false) AS routed
FROM record_metadata
WHERE study_id IN (SELECT study_id FROM ({READY_STUDIES_SQL}))
GROUP BY study_id, assessmentid
"""

ORPHAN_RECORDS_SQL = """
SELECT DISTINCT study_id, recordid, assessmentid, healthcode
FROM record_metadata m
WHERE healthcode IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM participant_versions p
                  WHERE p.study_id = m.study_id AND p.healthCode = m.healthcode)
"""

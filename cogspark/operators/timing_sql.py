"""Reference SQL (DuckDB dialect) for the reaction-time operators.

Unlike the Spark plan, which packs event order into one aggregate, this
states the rules with window positions and explicit comparisons.
"""

from cogspark import rules
from cogspark.operators.items_sql import scored_items_values
from cogspark.operators.records_sql import in_list, nan_null


def parse_instant_sql(c: str) -> str:
    return (f"try_strptime(regexp_replace({c}, 'Z$', '+00:00'), "
            f"['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])")


INTERACTION_EVENTS_SQL = f"""
SELECT u.study_id, u.recordid, u.assessmentid, u.id, u.stepIdentifier, u."index" AS interaction_index,
       c."index" AS event_index, c.event_name AS event, {parse_instant_sql('u.timestamp')} AS ts
FROM ui_interactions u
LEFT JOIN control_events c
  ON u.study_id = c.study_id AND u.assessmentid = c.assessmentid AND u.recordid = c.recordid
 AND u.controlEvent = c.id
WHERE u.assessmentid IN {in_list(rules.TIMED_INSTRUMENTS)} AND u.id IS NOT NULL AND u.stepIdentifier IS NOT NULL
"""

STEP_REACTION_TIMES_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({INTERACTION_EVENTS_SQL})),
steps AS (SELECT DISTINCT study_id, recordid, assessmentid, id, stepIdentifier FROM e),
u AS (
  SELECT study_id, recordid, assessmentid, id, stepIdentifier, interaction_index AS ui, event_index AS ue, ts AS tu,
         ROW_NUMBER() OVER (PARTITION BY study_id, recordid, assessmentid, id, stepIdentifier
                            ORDER BY interaction_index DESC, event_index DESC) AS rn
  FROM e WHERE event = 'uiEnabled'
),
d AS (
  SELECT study_id, recordid, assessmentid, id, stepIdentifier, interaction_index AS di, event_index AS de, ts AS td,
         ROW_NUMBER() OVER (PARTITION BY study_id, recordid, assessmentid, id, stepIdentifier
                            ORDER BY interaction_index, event_index) AS rn
  FROM e WHERE event = 'touchDown'
),
si AS ({scored_items_values()})
SELECT s.study_id, s.recordid, s.assessmentid, s.id, s.stepIdentifier,
  CASE WHEN si.identifier IS NULL THEN 'unscored'
       WHEN u.ui IS NULL THEN 'no_enable'
       WHEN d.di IS NOT NULL AND (d.di < u.ui OR (d.di = u.ui AND d.de < u.ue)) THEN 'early_touch'
       WHEN d.di IS NULL THEN 'timeout'
       ELSE 'measured' END AS rt_status,
  CASE WHEN si.identifier IS NULL OR u.ui IS NULL THEN NULL
       WHEN d.di IS NOT NULL AND (d.di < u.ui OR (d.di = u.ui AND d.de < u.ue)) THEN NULL
       WHEN d.di IS NULL THEN 2000
       ELSE (epoch_us(d.td) - epoch_us(u.tu)) // 1000 END AS rt_ms
FROM steps s
LEFT JOIN u ON u.rn = 1 AND s.study_id = u.study_id AND s.recordid = u.recordid AND s.assessmentid = u.assessmentid
           AND s.id = u.id AND s.stepIdentifier = u.stepIdentifier
LEFT JOIN d ON d.rn = 1 AND s.study_id = d.study_id AND s.recordid = d.recordid AND s.assessmentid = d.assessmentid
           AND s.id = d.id AND s.stepIdentifier = d.stepIdentifier
LEFT JOIN si ON s.assessmentid = si.assessmentid AND s.stepIdentifier = si.identifier
"""

FILLED_REACTION_TIMES_SQL = f"""
WITH t AS ({STEP_REACTION_TIMES_SQL}),
med AS (
  SELECT study_id, recordid, assessmentid, id, MEDIAN(rt_ms) AS m
  FROM t WHERE rt_status IN ('measured', 'timeout') AND rt_ms IS NOT NULL
  GROUP BY study_id, recordid, assessmentid, id
)
SELECT t.*, CASE WHEN t.rt_status IN ('no_enable', 'early_touch') THEN med.m ELSE CAST(t.rt_ms AS DOUBLE) END
       AS rt_final
FROM t LEFT JOIN med ON t.study_id = med.study_id AND t.recordid = med.recordid
                    AND t.assessmentid = med.assessmentid AND t.id = med.id
"""

IMPUTE_RESPONSE_TIMES_SQL = f"""
WITH f AS ({FILLED_REACTION_TIMES_SQL})
SELECT s.study_id, s.recordid, s.assessmentid, s.id, s."index", s.identifier, {nan_null('s.score')} AS score,
       f.rt_final AS responseTime
FROM step_responses s
LEFT JOIN f ON s.study_id = f.study_id AND s.recordid = f.recordid AND s.assessmentid = f.assessmentid
           AND s.id = f.id AND s.identifier = f.stepIdentifier
WHERE s.assessmentid IN {in_list(rules.TIMED_INSTRUMENTS)} AND s.id IS NOT NULL AND s.identifier IS NOT NULL
"""

"""Reference SQL (DuckDB dialect) for the score analyses."""

from cogspark import rules
from cogspark.operators.records_sql import DEDUP_METADATA_SQL, READY_STUDIES_SQL, STUDY_MEMBERSHIPS_SQL, \
    CLEAN_TASK_ROWS_SQL, in_list
from cogspark.operators.items_sql import SCORED_ITEM_TOTALS_SQL
from cogspark.operators.timing_sql import IMPUTE_RESPONSE_TIMES_SQL, parse_instant_sql
from cogspark.plans.scoring_sql import ALL_NARROW_SCORES_SQL, SCORE_STUDIES_SQL

_FIN = "(score IS NOT NULL AND NOT isnan(score) AND NOT isinf(score))"

RECORD_SCORES_SQL = f"""
SELECT study_id, healthcode, recordid, assessmentid, startDate, {parse_instant_sql('startDate')} AS start_at,
       scoreId, score
FROM (SELECT DISTINCT study_id, healthcode, recordid, assessmentid, startDate, scoreId, score
      FROM ({SCORE_STUDIES_SQL}))
"""
_RS = f"rs AS ({RECORD_SCORES_SQL})"

SCORE_SUMMARY_BY_STUDY_SQL = f"""
WITH {_RS}
SELECT study_id, assessmentid, scoreId, COUNT(DISTINCT recordid) AS records,
       COUNT(DISTINCT healthcode) AS participants, COUNT(*) FILTER (WHERE {_FIN}) AS n,
       COUNT(*) FILTER (WHERE score IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE score IS NOT NULL AND NOT {_FIN}) AS n_nonfinite,
       AVG(score) FILTER (WHERE {_FIN}) AS mean, STDDEV_SAMP(score) FILTER (WHERE {_FIN}) AS sd,
       MIN(score) FILTER (WHERE {_FIN}) AS min, MAX(score) FILTER (WHERE {_FIN}) AS max
FROM rs GROUP BY ALL
"""

PARTICIPANT_SCORE_HISTORY_SQL = f"""
WITH {_RS},
h AS (
  SELECT study_id, healthcode, scoreId, recordid, start_at, score,
    ROW_NUMBER() OVER w AS attempt, LAG(score) OVER w AS previous_score, LAG(start_at) OVER w AS prev_at
  FROM rs WHERE start_at IS NOT NULL
  WINDOW w AS (PARTITION BY study_id, healthcode, scoreId ORDER BY start_at, recordid, score NULLS LAST)
)
SELECT study_id, healthcode, scoreId, recordid, start_at, score, CAST(attempt AS INTEGER) AS attempt,
       previous_score, score - previous_score AS change,
       (epoch_us(start_at) - epoch_us(prev_at)) / 86400000000.0 AS days_since_previous
FROM h
"""

LATEST_SCORES_PER_PARTICIPANT_SQL = f"""
WITH h AS ({PARTICIPANT_SCORE_HISTORY_SQL}),
mx AS (SELECT study_id, healthcode, scoreId, MAX(attempt) AS attempts FROM h GROUP BY ALL)
SELECT h.study_id, h.healthcode, h.scoreId, h.recordid, h.start_at, h.score, mx.attempts
FROM h JOIN mx ON h.study_id = mx.study_id AND h.healthcode = mx.healthcode AND h.scoreId = mx.scoreId
              AND h.attempt = mx.attempts
"""

_WIDE_COLS = ", ".join(
    f"MAX(score) FILTER (WHERE scoreId = '{s}') AS \"{s.replace('.', '_')}\"" for s in rules.ALL_SCORE_IDS
)
PARTICIPANT_WIDE_SCORES_SQL = f"""
WITH l AS ({LATEST_SCORES_PER_PARTICIPANT_SQL})
SELECT study_id, healthcode, {_WIDE_COLS} FROM l GROUP BY ALL
"""

_PCTS = (10, 25, 50, 75, 90)
SCORE_NORMS_SQL = f"""
WITH l AS ({LATEST_SCORES_PER_PARTICIPANT_SQL}),
pop AS (SELECT scoreId, score FROM l WHERE {_FIN}),
c AS (SELECT scoreId, score,
             COUNT(*) OVER (PARTITION BY scoreId ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS le,
             COUNT(*) OVER (PARTITION BY scoreId) AS n
      FROM pop)
SELECT scoreId, ANY_VALUE(n) AS n,
       {', '.join(f'MIN(score) FILTER (WHERE le * 100 >= {p} * n) AS p{p}' for p in _PCTS)},
       AVG(score) AS mean
FROM c GROUP BY scoreId
"""

SCORE_ZSCORES_WITHIN_STUDY_SQL = f"""
WITH {_RS},
s AS (SELECT study_id, scoreId, AVG(score) FILTER (WHERE {_FIN}) AS mu,
             STDDEV_SAMP(score) FILTER (WHERE {_FIN}) AS sd FROM rs GROUP BY ALL)
SELECT rs.study_id, rs.healthcode, rs.recordid, rs.scoreId, rs.score,
       CASE WHEN {_FIN.replace('score', 'rs.score')} AND s.sd IS NOT NULL AND s.sd <> 0
            THEN (rs.score - s.mu) / s.sd END AS z
FROM rs LEFT JOIN s ON rs.study_id = s.study_id AND rs.scoreId = s.scoreId
"""

CROSS_SCORE_CORRELATION_SQL = f"""
WITH {_RS},
v AS (SELECT study_id, healthcode, scoreId, AVG(score) AS x FROM rs WHERE {_FIN} GROUP BY ALL),
p AS (SELECT a.study_id, a.scoreId AS score_a, b.scoreId AS score_b, a.x AS xa, b.x AS xb
      FROM v a JOIN v b ON a.study_id = b.study_id AND a.healthcode = b.healthcode AND a.scoreId < b.scoreId),
g AS (SELECT study_id, score_a, score_b, COUNT(*) AS n, COVAR_SAMP(xa, xb) AS c,
             STDDEV_SAMP(xa) * STDDEV_SAMP(xb) AS s FROM p GROUP BY ALL)
SELECT study_id, score_a, score_b, n, CASE WHEN n >= 3 AND s > 0 THEN c / s END AS r FROM g
"""

RETEST_CHANGE_SQL = f"""
WITH h AS ({PARTICIPANT_SCORE_HISTORY_SQL})
SELECT study_id, scoreId, COUNT(*) AS n, AVG(change) AS mean_change, STDDEV_SAMP(change) AS sd_change,
       MEDIAN(days_since_previous) AS median_days
FROM h WHERE attempt = 2 AND change IS NOT NULL AND NOT isnan(change) AND NOT isinf(change)
GROUP BY ALL
"""

SCORES_BY_DATA_GROUP_SQL = f"""
WITH s AS ({SCORE_STUDIES_SQL}),
g AS (
  SELECT study_id, UNNEST(CASE WHEN dataGroups IS NULL OR dataGroups = '' THEN ['(none)']
                               ELSE list_filter(list_transform(string_split(dataGroups, ','), lambda x: trim(x)),
                                                lambda x: x <> '') END) AS data_group,
         recordid, scoreId, score
  FROM s WHERE {_FIN}
),
d AS (SELECT DISTINCT * FROM g)
SELECT study_id, data_group, scoreId, COUNT(DISTINCT recordid) AS records, AVG(score) AS mean
FROM d GROUP BY ALL
"""

SCORE_OUTLIERS_SQL = f"""
WITH {_RS},
med AS (SELECT study_id, scoreId, MEDIAN(score) AS md FROM rs WHERE {_FIN} GROUP BY ALL),
mad AS (SELECT rs.study_id, rs.scoreId, MEDIAN(abs(rs.score - med.md)) AS mad
        FROM rs JOIN med USING (study_id, scoreId) WHERE {_FIN.replace('score', 'rs.score')} GROUP BY ALL),
x AS (SELECT rs.*, med.md, mad.mad FROM rs LEFT JOIN med USING (study_id, scoreId)
      LEFT JOIN mad USING (study_id, scoreId))
SELECT study_id, healthcode, recordid, scoreId, score,
       CASE WHEN NOT isinf(score) THEN abs(score - md) / mad END AS distance
FROM x
WHERE (score IS NOT NULL AND isinf(score))
   OR ({_FIN} AND mad > 0 AND abs(score - md) > 5 * mad)
"""

MISSING_SCORES_REPORT_SQL = f"""
WITH m AS ({DEDUP_METADATA_SQL}),
rdy AS ({READY_STUDIES_SQL}),
mem AS ({STUDY_MEMBERSHIPS_SQL}),
t AS ({CLEAN_TASK_ROWS_SQL}),
n AS (SELECT study_id, assessmentid, recordid FROM ({ALL_NARROW_SCORES_SQL})
      UNION ALL SELECT study_id, assessmentid, recordid FROM ({SCORED_ITEM_TOTALS_SQL})
      UNION ALL (SELECT study_id, assessmentid, recordid FROM ({IMPUTE_RESPONSE_TIMES_SQL})
                 GROUP BY study_id, assessmentid, recordid, id HAVING COUNT(responseTime) > 0 AND COUNT(score) > 0)),
s AS ({SCORE_STUDIES_SQL}),
k AS (SELECT DISTINCT study_id, assessmentid, recordid FROM m WHERE study_id IN (SELECT study_id FROM rdy))
SELECT k.study_id, k.assessmentid, k.recordid,
  CASE WHEN k.assessmentid NOT IN {in_list(rules.ROUTED_INSTRUMENTS)} THEN 'unrouted'
       WHEN k.assessmentid = 'fnamea' THEN 'unscored_instrument'
       WHEN NOT EXISTS (SELECT 1 FROM m m2 JOIN mem ON mem.study_id = m2.study_id AND mem.healthcode = m2.healthcode
                        WHERE m2.study_id = k.study_id AND m2.assessmentid = k.assessmentid
                          AND m2.recordid = k.recordid) THEN 'no_participant'
       WHEN NOT EXISTS (SELECT 1 FROM t WHERE t.study_id = k.study_id AND t.assessmentid = k.assessmentid
                          AND t.recordid = k.recordid) THEN 'no_task_row'
       WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.study_id = k.study_id AND n.assessmentid = k.assessmentid
                          AND n.recordid = k.recordid) THEN 'no_usable_values'
       ELSE 'other' END AS reason
FROM k
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.study_id = k.study_id AND s.assessmentid = k.assessmentid
                    AND s.recordid = k.recordid)
"""


STUDY_SCORE_TRENDS_SQL = f"""
WITH {_RS}
SELECT study_id, scoreId, CAST(date_trunc('month', CAST(timezone('UTC', start_at) AS DATE)) AS DATE) AS month,
       COUNT(DISTINCT recordid) AS records, COUNT(DISTINCT healthcode) AS participants, AVG(score) AS mean,
       STDDEV_SAMP(score) AS sd
FROM rs WHERE start_at IS NOT NULL AND {_FIN}
GROUP BY ALL
"""

PRACTICE_EFFECT_BY_INTERVAL_SQL = f"""
WITH h AS ({PARTICIPANT_SCORE_HISTORY_SQL}),
b AS (SELECT scoreId, change,
             CASE WHEN days_since_previous < 1 THEN 'same day'
                  WHEN days_since_previous < 8 THEN '1-7 days'
                  WHEN days_since_previous < 31 THEN '8-30 days'
                  WHEN days_since_previous < 91 THEN '31-90 days'
                  WHEN days_since_previous < 366 THEN '91-365 days'
                  ELSE 'over a year' END AS interval
      FROM h WHERE attempt = 2 AND change IS NOT NULL AND NOT isnan(change) AND NOT isinf(change))
SELECT scoreId, interval, COUNT(*) AS n, AVG(change) AS mean_change, STDDEV_SAMP(change) AS sd_change
FROM b GROUP BY ALL
"""

"""Reference SQL (DuckDB dialect) for the item-level operators."""

from cogspark import rules
from cogspark.operators.records_sql import nan_null


def scored_items_values() -> str:
    """(assessmentid, identifier) rows of every scored-item list."""
    rows = [f"('{i.assessmentid}', '{item}')" for i in rules.INSTRUMENTS for item in i.items]
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS v(assessmentid, identifier)"


ITEM_SCORE_MEANS_SQL = f"""
SELECT study_id, recordid, assessmentid, id, identifier,
       AVG({nan_null('score')}) AS mean_score, COUNT(*) AS responses
FROM step_responses
WHERE id IS NOT NULL AND identifier IS NOT NULL
GROUP BY study_id, recordid, assessmentid, id, identifier
"""

SCORED_ITEM_TOTALS_SQL = f"""
WITH m AS ({ITEM_SCORE_MEANS_SQL}),
si AS ({scored_items_values()})
SELECT m.study_id, m.recordid, m.assessmentid, m.id,
       COALESCE(SUM(CASE WHEN si.identifier IS NOT NULL THEN m.mean_score END), 0.0) AS total,
       COUNT(CASE WHEN si.identifier IS NOT NULL THEN m.mean_score END) AS scored_items
FROM m LEFT JOIN si ON m.assessmentid = si.assessmentid AND m.identifier = si.identifier
WHERE m.assessmentid IN ('memory-for-sequences', 'number-match', 'fnameb')
GROUP BY m.study_id, m.recordid, m.assessmentid, m.id
HAVING COUNT(m.mean_score) > 0
"""


def _matrix_sql() -> str:
    cols = ", ".join(
        f"MAX(CASE WHEN identifier = '{i}' THEN mean_score END) AS \"{i}\"" for i in rules.MFS_ITEMS
    )
    return f"""
WITH m AS ({ITEM_SCORE_MEANS_SQL})
SELECT study_id, recordid, id, {cols}
FROM m WHERE assessmentid = 'memory-for-sequences'
GROUP BY study_id, recordid, id
"""


ITEM_MEAN_MATRIX_SQL = _matrix_sql()

"""Statuses filed under a wrong upload day."""

from __future__ import annotations

from cogspark.operators.records import REC, RecordContext, refiled_statuses
from cogspark.sources.exports import load_exports
from tests.builders import table

RECORD = {"study_id": "s", "assessmentid": "psm", "recordid": "r"}


def day(year, month, number):
    return {"year": year, "month": month, "day": number}


def test_status_moves_to_a_day_of_its_record(spark):
    metadata = table(spark, "record_metadata", [{**RECORD, **d} for d in (day(2023, 12, 9), day(2024, 2, 1), day(2024, 2, 1))])
    filed = [day(2024, 2, 1), day(2024, 1, 31), day(2024, 10, 1), day(2023, 1, 30)]
    rows = [{**RECORD, **d, "id": i, "taskStatus_val": None} for i, d in enumerate(filed)] + [{**RECORD, "recordid": "x", **day(2022, 1, 1), "id": 9}]
    got = {r.id: (r.year, r.month, r.day, r.refiled) for r in refiled_statuses(table(spark, "task_statuses", rows), metadata).collect()}
    assert got == {0: (2024, 2, 1, False), 1: (2023, 12, 9, True), 2: (2024, 2, 1, True), 3: (2023, 12, 9, True), 9: (2022, 1, 1, False)}


def test_refiled_table_shows_every_status(spark, small):
    ex = load_exports(spark, small)
    once = refiled_statuses(ex.task_statuses, ex.record_metadata)
    assert once.count() == ex.task_statuses.count() and once.where("refiled").count()
    corrected = once.drop("refiled")
    assert corrected.columns == ex.task_statuses.columns
    assert not refiled_statuses(corrected, ex.record_metadata).where("refiled").count()
    shown = RecordContext(ex.with_tables(task_statuses=corrected)).records.where("taskStatus IS NOT NULL").select(*REC, "taskStatus").distinct()
    known = corrected.join(ex.record_metadata, REC, "left_semi").where("taskStatus_val IS NOT NULL").select(*REC, "taskStatus_val").distinct()
    assert not known.exceptAll(shown).count()

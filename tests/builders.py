"""Small export tables built row by row for hand-worked test cases."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from cogspark.sources.exports import EXPORT_TABLES, Exports

BASE = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows of one export table with its declared schema; absent keys are NULL."""
    schema = EXPORT_TABLES[name].schema
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"{name} has no columns {unknown}"
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def exports(spark: SparkSession, **tables: list[dict]) -> Exports:
    """Every export table, empty unless given."""
    return Exports(spark, None, {n: table(spark, n, tables.get(n, [])) for n in EXPORT_TABLES})


def at_ms(ms: int) -> str:
    """ISO-8601 instant ``ms`` milliseconds after the base time."""
    t = BASE + datetime.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def interactions(steps: dict[str, list[tuple[str, int]]], rec: dict) -> tuple[list[dict], list[dict]]:
    """ui_interactions and control_events rows of one administration.

    ``steps`` maps a step identifier to its events in order, each a pair
    (event name, milliseconds).  Interaction indexes follow that order.
    """
    ui, ce = [], []
    k = 0
    for step, events in steps.items():
        for name, ms in events:
            k += 1
            ui.append({**rec, "index": k, "stepIdentifier": step, "controlEvent": 1000 + k, "timestamp": at_ms(ms)})
            ce.append({**{c: rec[c] for c in ("recordid", "assessmentid", "study_id")}, "id": 1000 + k,
                       "index": 0, "event_name": name})
    return ui, ce

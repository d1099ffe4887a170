"""Writing jobs: CSV round trip and file layout, ingest, validation with
quarantine, restartable scoring and late-batch merges."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from cogspark.operators.records import REC
from cogspark.plans.scoring import SCORE_COLUMNS, ScoringPlan
from cogspark.sinks.study_csv import read_study_csv, study_files, write_study_csv
from cogspark.sources.exports import EXPORT_TABLES, load_exports, read_export


def _rows(df, cols=SCORE_COLUMNS):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_study_csv_round_trip_and_layout(spark, small, tmp_path):
    scores = ScoringPlan(load_exports(spark, small)).score_studies()
    out = str(tmp_path / "csv")
    write_study_csv(scores, out)
    back = read_study_csv(spark, out)
    assert _rows(back) == _rows(scores)
    files = study_files(spark, out).collect()
    studies = {r.study_id for r in scores.select("study_id").distinct().collect()}
    assert sorted(r.study_id for r in files) == sorted(studies)
    for path in glob.glob(f"{out}/study=*/*.csv"):
        with open(path) as fh:
            assert fh.readline().rstrip("\n") == ",".join(SCORE_COLUMNS)
    # Row order inside each file: start date text (nulls last), record, score name.
    for sid in studies:
        got = [(r.startDate, r.recordid, r.scoreId) for r in
               back.where(F.col("study_id") == sid).orderBy("row_in_file").collect()]
        key = [(s is None, s or "", r, k) for s, r, k in got]
        assert key == sorted(key)


def test_csv_keeps_null_and_empty_text_apart(spark, tmp_path):
    row = {c: None for c in SCORE_COLUMNS}
    rows = [dict(row, study_id="s1", recordid="r1", scoreId="x", dataGroups=""),
            dict(row, study_id="s1", recordid="r2", scoreId="x", dataGroups=None),
            dict(row, study_id="s1", recordid="r3", scoreId="x", dataGroups='a,"b"')]
    schema = ", ".join(f"{c} {'int' if c == 'participantversion' else 'double' if c == 'score' else 'string'}"
                       for c in SCORE_COLUMNS)
    df = spark.createDataFrame([tuple(r[c] for c in SCORE_COLUMNS) for r in rows], schema)
    out = str(tmp_path / "csv")
    write_study_csv(df, out)
    got = {r.recordid: r.dataGroups for r in read_study_csv(spark, out).collect()}
    assert got == {"r1": "", "r2": None, "r3": 'a,"b"'}


def test_missing_required_column_fails(spark, small, tmp_path):
    path = str(tmp_path / "meta.parquet")
    spark.read.parquet(f"{small}/record_metadata.parquet").drop("healthcode").write.parquet(path)
    with pytest.raises(ValueError, match="healthcode"):
        read_export(spark, small, "record_metadata", path=path)


def _meta(rid, day, hc="h1", files=("f",)):
    return {"recordid": rid, "assessmentid": "vocabulary", "year": 2024, "month": 1, "day": day, "healthcode": hc,
            "study_id": "s1", "files": list(files), "startDate": f"2024-01-0{day}T10:00:00.000Z"}


def _task(rid, day, theta):
    return {"recordid": rid, "assessmentid": "vocabulary", "year": 2024, "month": 1, "day": day, "steps": 1,
            "study_id": "s1", "scores_finalTheta": theta, "scores_finalSE": 0.3}


REGISTRY = dict(
    studies=[{"id": "p1", "studyId": "s1", "name": "one"}],
    study_locations=[{"projectId": "p1", "participantVersionsId": "a", "parquetFolderId": "b", "scoreFolderId": "c"}],
)


def _person(version, groups):
    return {"healthCode": "h1", "participantVersion": version, "studyMemberships": "|s1=x:s1|",
            "dataGroups": groups, "study_id": "s1"}


def test_export_tables_declare_required_columns():
    for name, spec in EXPORT_TABLES.items():
        assert set(spec.required) <= set(spec.schema.fieldNames()), name

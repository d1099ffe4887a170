"""Delivery into study folders: shared folders, foreign files, lost scores, and what is left after another run."""

from __future__ import annotations

import glob
from collections import Counter

import pytest

from cogspark.operators.records import UnroutedInstrumentError
from cogspark.plans.delivery import deliver_study_scores
from cogspark.plans.scoring import SCORE_COLUMNS, ScoringPlan
from cogspark.sinks.study_csv import SCORE_SCHEMA, read_study_csv, read_study_files, write_study_csv
from cogspark.sources.exports import load_exports
from tests.builders import exports


def tables(scored=("s1", "s2", "s3"), unrouted=False):
    """Three ready studies with one record each; only those in ``scored`` have a score. s1 and s2 share a folder."""
    folders = {"s1": "s3://shared/scores/", "s2": "s3://shared/scores", "s3": " "}
    record = {"year": 2024, "month": 1, "day": 2, "assessmentid": "vocabulary"}
    rows = [{**record, "study_id": s, "recordid": f"r-{s}", "healthcode": "h"} for s in folders]
    if unrouted:
        rows.append({**rows[0], "assessmentid": "unheard-of"})
    return dict(
        studies=[{"id": f"p-{s}", "studyId": s, "name": s} for s in folders],
        study_locations=[{"projectId": f"p-{s}", "participantVersionsId": "a", "parquetFolderId": "b", "scoreFolderId": f}
                         for s, f in folders.items()],
        participant_versions=[{"healthCode": "h", "participantVersion": 1, "study_id": s, "studyMemberships": f"|{s}=x:{s}|"}
                              for s in folders],
        record_metadata=rows,
        task_results=[{**record, "study_id": s, "recordid": f"r-{s}", "steps": i, "scores_finalTheta": 0.5, "scores_finalSE": 0.1}
                      for i, s in enumerate(scored)])


def test_studies_replace_only_their_own_file(spark, tmp_path):
    common, root = str(tmp_path / "common"), f"{tmp_path}/storage/"
    shared = tmp_path / "storage" / "shared" / "scores"
    shared.mkdir(parents=True)
    (shared / "notes.csv").write_text("kept\n")
    first = deliver_study_scores(exports(spark, **tables()), common, root)
    assert sorted(map(tuple, first.collect())) == [
        ("s1", "s3://shared/scores/", True, 2, 1), ("s2", "s3://shared/scores", True, 2, 1), ("s3", " ", False, 2, 1)]
    # s2 has no score any more.
    second = deliver_study_scores(exports(spark, **tables(scored=("s1", "s3"))), common, root)
    assert {r.study_id: (r.score_rows, r.records) for r in second.collect()} == {"s1": (2, 1), "s2": (0, 0), "s3": (2, 1)}
    assert (shared / "notes.csv").read_text() == "kept\n"
    files = {s: glob.glob(f"{shared}/study={s}/*.csv") for s in ("s1", "s2")}
    assert [len(f) for f in files.values()] == [1, 1] and len(glob.glob(f"{common}/study=s3/*.csv")) == 1
    with open(files["s2"][0]) as fh:
        assert fh.read() == ",".join(SCORE_COLUMNS) + "\n"


def test_nothing_is_written_with_an_unrouted_instrument(spark, tmp_path):
    with pytest.raises(UnroutedInstrumentError, match="s1/unheard-of"):
        deliver_study_scores(exports(spark, **tables(unrouted=True)), f"{tmp_path}/common", f"{tmp_path}/storage/")
    assert not list(tmp_path.iterdir())


def test_delivered_rows_are_the_scores(spark, small, tmp_path):
    report = deliver_study_scores(load_exports(spark, small), f"{tmp_path}/common", f"{tmp_path}/storage/").collect()
    columns = [c for c in SCORE_COLUMNS if c not in ("score", "participantversion")]
    back = read_study_files(spark, [f"{tmp_path}/common/*", f"{tmp_path}/storage/*/scores/*"]).select(columns).collect()
    scores = ScoringPlan(load_exports(spark, small)).score_studies().select(columns).collect()
    assert Counter(map(tuple, back)) == Counter(map(tuple, scores))
    assert sum(r.score_rows for r in report) == len(scores)
    assert {r.own_folder for r in report} <= {True, False} and all(r.records <= r.score_rows for r in report)


def test_a_study_that_is_no_longer_delivered_leaves_no_file(spark, tmp_path):
    row = {c: None for c in SCORE_COLUMNS}
    frame = spark.createDataFrame([tuple({**row, "study_id": s}.values()) for s in ("s1", "s2")], SCORE_SCHEMA)
    out = str(tmp_path / "csv")
    write_study_csv(frame, out)
    write_study_csv(frame.where("study_id = 's1'"), out)
    assert [r.study_id for r in read_study_csv(spark, out).collect()] == ["s1"]
    assert not glob.glob(f"{out}/study=s2*")

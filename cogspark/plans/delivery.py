"""Delivery of every ready study's scores into the study's own score folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cogspark.functions.columns import strip
from cogspark.operators.records import assert_all_routed
from cogspark.plans.scoring import ScoringPlan
from cogspark.session import written_once
from cogspark.sinks.study_csv import read_study_files, study_folder, write_one_study
from cogspark.sources.exports import Exports

AT_ONCE = 8


def has_folder(score_folder: Column) -> Column:
    return F.coalesce(strip(score_folder) != "", F.lit(False))


def deliver_study_scores(ex: Exports, common_folder: str, storage_root: str = "s3://") -> DataFrame:
    """Write each ready study's scores as one CSV file into its score folder, and report what lies there.

    Studies without a score folder go to ``common_folder``. ``storage_root`` takes the place of ``s3://`` in the
    folders' names, for instance ``s3a://`` or a mounted path. A study's file has a subfolder of its own, which is
    replaced whole; a study that has lost its last score keeps a file with nothing but the header. Everything else in the
    folders stays as it is.

    An instrument without a task dataset stops the job before anything is written. Then all scores are computed once, and
    the studies are written a few at a time, each from its own rows. A stopped delivery is simply run again.
    Returns (study_id, score_folder, own_folder, score_rows, records), counted in the delivered files.
    """
    plan = ScoringPlan(ex)
    assert_all_routed(plan.ctx.unrouted)
    ready = written_once(plan.ctx.ready.select("study_id", "score_folder", has_folder(F.col("score_folder")).alias("own_folder")),
                         "ready-studies")
    # Sorted by study, so that each study's write skips the row groups of others.
    scores = plan.score_studies(check_routes=False)
    scores = written_once(scores.repartitionByRange("study_id", F.xxhash64("recordid")).sortWithinPartitions("study_id"), "scores")
    studies = ready.collect()  # one short row for each study

    def folder(study: Row) -> str:
        if not study.own_folder:
            return common_folder
        name = study.score_folder.strip()
        return storage_root + name.removeprefix("s3://") if name.startswith("s3://") else name

    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(lambda study: write_one_study(scores, folder(study), study.study_id), studies))
    if not studies:
        return ready.select("*", F.lit(0).cast("long").alias("score_rows"), F.lit(0).cast("long").alias("records"))
    written = read_study_files(ex.spark, [study_folder(folder(s), s.study_id) for s in studies]).groupBy("study_id").agg(
        F.count(F.lit(1)).alias("score_rows"), F.countDistinct("assessmentid", "recordid").alias("records"))
    return ready.join(written, "study_id", "left").select(
        "study_id", "score_folder", "own_folder", F.coalesce("score_rows", F.lit(0)).alias("score_rows"),
        F.coalesce("records", F.lit(0)).alias("records"))

"""One CSV file per study, ordered by start date, and its read-back.

All studies can go into one output folder, which belongs to the job and is replaced whole, or each study into a folder of
its own, where only the study's own subfolder is replaced. Scores are sorted within one task per study, which writes
exactly one file.

NULL is written as an empty field and an empty string as ``""``; the reader keeps them apart.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cogspark.plans.scoring import SCORE_COLUMNS

PARTITION = "study"
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Never present in the data: lets the reader tell an empty field (NULL)
# from a quoted empty string.
_NULL_SENTINEL = "\u0001"


def file_order():
    """Row order within a study file: start date text, nulls last, then
    record and score name."""
    return [F.col(c).asc_nulls_last() for c in ("startDate", "recordid", "scoreId")]


def write_study_csv(scores: DataFrame, out_dir: str) -> None:
    """Write one CSV per study under ``out_dir/study=<study_id>/``; nothing else stays in ``out_dir``.

    Spark empties the folder when the write starts, so ``scores`` had better be a written table.
    """
    (
        scores.select(*SCORE_COLUMNS)
        .withColumn(PARTITION, F.col("study_id"))
        .repartition(PARTITION)
        .sortWithinPartitions(PARTITION, *file_order())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .options(**CSV_OPTIONS)
        .partitionBy(PARTITION)
        .csv(out_dir)
    )


def study_folder(folder: str, study_id: str) -> str:
    """Where a study's file lies within ``folder``; other studies and other files there are not touched."""
    return f"{folder.rstrip('/')}/{PARTITION}={quote(study_id, safe='')}"


def write_one_study(scores: DataFrame, folder: str, study_id: str) -> None:
    """Replace a study's file in ``folder`` by its rows among ``scores``; without any, only the header is left."""
    (
        scores.where(F.col("study_id") == study_id).select(*SCORE_COLUMNS)
        .repartition(1).sortWithinPartitions(*file_order())
        .write.mode("overwrite").options(**CSV_OPTIONS).csv(study_folder(folder, study_id))
    )


_TYPES = {"participantversion": T.IntegerType(), "score": T.DoubleType()}
SCORE_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in SCORE_COLUMNS])


def _typed(columns: list[str]) -> list[Column]:
    return [F.col(c).cast(_TYPES[c]).alias(c) if c in _TYPES else F.col(c) for c in columns]


def read_study_files(spark: SparkSession, folders: str | list[str]) -> DataFrame:
    """Rows of study files as text. Files are read unsplit, since a field may hold line breaks."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SCORE_COLUMNS])
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("nullValue", _NULL_SENTINEL)
            .schema(schema).csv(folders))


def read_study_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read every study file back with its 1-based line after the header.

    A file's rows are read in order by one task and get consecutive ids; the line number is the id minus the smallest id
    of the file, taken from a one-row-per-file aggregate. No window or sort over a study's rows is needed.
    """
    df = read_study_files(spark, out_dir).select(
        *SCORE_COLUMNS, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_pos"))
    first = df.groupBy("_file").agg(F.min("_pos").alias("_first"))
    return df.join(F.broadcast(first), "_file").select(*_typed(SCORE_COLUMNS), (F.col("_pos") - F.col("_first") + 1).cast("int").alias("row_in_file"))


def study_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """(study_id, file, data lines) of the written files, for checks."""
    return (
        spark.read.text(out_dir)
        .select(F.col("_metadata.file_path").alias("file"))
        .groupBy("file").count()
        .select(F.regexp_extract("file", f"{PARTITION}=([^/]+)/", 1).alias("study_id"), "file",
                (F.col("count") - 1).alias("rows"))
    )

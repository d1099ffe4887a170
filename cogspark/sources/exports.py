"""Declared schemas and readers for the raw export tables.

Each table is read with an explicit schema, so a file that lacks an
optional drifted column reads it as NULL instead of silently changing
the shape of the plan.  Required columns are checked against the file
footer (no data is scanned for the check) and a missing one fails fast.
Doubles are read with NaN turned into NULL, since the exports use NaN
for "no value".

Reading is lazy: filters and projections applied later are pushed into
the Parquet scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_MATCH = [("recordid", S), ("assessmentid", S), ("year", I), ("month", I), ("day", I)]


def _score_variants(fields: list[str]) -> list[tuple[str, T.DataType]]:
    out: list[tuple[str, T.DataType]] = []
    for f in fields:
        out += [(f"scores_{f}", D), (f"scores_{f}_int", L), (f"scores_{f}_double", D)]
    return out


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    # Columns ignored when rows are compared for repeated delivery.
    ignore_for_copies: tuple[str, ...] = field(default=())


EXPORT_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec("studies", _schema([("id", S), ("studyId", S), ("name", S)]), ("id", "studyId", "name")),
        TableSpec(
            "study_locations",
            _schema([("projectId", S), ("participantVersionsId", S), ("parquetFolderId", S), ("scoreFolderId", S)]),
            ("projectId", "participantVersionsId", "parquetFolderId", "scoreFolderId"),
        ),
        TableSpec(
            "participant_versions",
            _schema([("healthCode", S), ("participantVersion", I), ("studyMemberships", S), ("dataGroups", S),
                     ("modifiedOn", T.TimestampType()), ("study_id", S)]),
            ("healthCode", "participantVersion", "studyMemberships", "dataGroups", "study_id"),
        ),
        TableSpec(
            "record_metadata",
            _schema(_MATCH + [("healthcode", S), ("deviceInfo", S), ("participantversion", I), ("clientinfo", S),
                              ("sessionguid", S), ("sessionstarteventid", S), ("startDate", S), ("endDate", S),
                              ("dataGroups", S), ("files", T.ArrayType(S)), ("study_id", S)]),
            ("recordid", "assessmentid", "year", "month", "day", "healthcode", "study_id"),
            ignore_for_copies=("files",),
        ),
        TableSpec(
            "task_results",
            _schema(_MATCH + [("steps", L), ("startDate", S), ("endDate", S)]
                    + _score_variants(["adjacentPairs1", "adjacentPairs2", "exactMatch1", "exactMatch2",
                                       "finalTheta", "finalSE"])
                    + [("study_id", S)]),
            ("recordid", "assessmentid", "year", "month", "day", "steps", "study_id"),
        ),
        TableSpec(
            "adaptive_results",
            _schema(_MATCH + [("steps", L), ("startDate", S), ("endDate", S), ("taskStatus", S)]
                    + _score_variants(["startTheta", "startSE", "finalTheta", "finalSE", "itemCount", "rawScore"])
                    + [("study_id", S)]),
            ("recordid", "assessmentid", "year", "month", "day", "steps", "study_id"),
        ),
        TableSpec(
            "task_statuses",
            _schema(_MATCH + [("id", L), ("index", I), ("taskStatus_val", S), ("study_id", S)]),
            ("recordid", "assessmentid", "year", "month", "day", "taskStatus_val", "study_id"),
        ),
        TableSpec(
            "step_responses",
            _schema([("recordid", S), ("assessmentid", S), ("id", L), ("index", I), ("identifier", S),
                     ("score", D), ("responseTime", D), ("study_id", S)]),
            ("recordid", "assessmentid", "id", "identifier", "score", "study_id"),
        ),
        TableSpec(
            "ui_interactions",
            _schema([("recordid", S), ("assessmentid", S), ("id", L), ("index", I), ("stepIdentifier", S),
                     ("controlEvent", L), ("timestamp", S), ("study_id", S)]),
            ("recordid", "assessmentid", "id", "index", "stepIdentifier", "controlEvent", "timestamp", "study_id"),
        ),
        TableSpec(
            "control_events",
            _schema([("recordid", S), ("assessmentid", S), ("id", L), ("index", I), ("event_name", S),
                     ("study_id", S)]),
            ("recordid", "assessmentid", "id", "event_name", "study_id"),
        ),
    ]
}

# Tables that carry study_id (everything but the study registry).
STUDY_TABLES = tuple(n for n in EXPORT_TABLES if n not in ("studies", "study_locations"))

# Task rows are distinct as delivered, so NaN stays apart from NULL until their scores are folded.
NAN_APART = ("task_results", "adaptive_results")


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def _table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_export(spark: SparkSession, root: str, name: str, path: str | None = None, raw: bool = False,
                nan_as_null: bool = True) -> DataFrame:
    """Read one export table under ``root`` with its declared schema.

    Raises ``ValueError`` when the files lack a required column.  With
    ``raw`` the file schema is kept as delivered (no declared schema, NaN
    kept), for reports about the deliveries themselves.
    """
    spec = EXPORT_TABLES[name]
    path = path or _table_path(root, name)
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in spec.required if c not in present]
    if missing:
        raise ValueError(f"{name} at {path} lacks required columns {missing}")
    if raw:
        return spark.read.parquet(path)
    df = spark.read.schema(spec.schema).parquet(path)
    doubles = [f.name for f in spec.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if doubles and nan_as_null:
        df = df.withColumns({c: nan_to_null(F.col(c)) for c in doubles})
    return df


class Exports:
    """Lazily opened export tables of one storage root.

    ``tables`` may override any table with a ready DataFrame, which is how
    merge and streaming jobs feed the same plans with other rows.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in EXPORT_TABLES:
            raise AttributeError(name)
        if name not in self._tables:
            if self.root is None:
                raise ValueError(f"no rows given for {name}")
            self._tables[name] = read_export(self.spark, self.root, name, nan_as_null=name not in NAN_APART)
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Exports":
        merged = dict(self._tables)
        merged.update(tables)
        return Exports(self.spark, self.root, merged)


def load_exports(spark: SparkSession, root: str) -> Exports:
    return Exports(spark, root)

"""Multiset comparison of a Spark result with rows of a DuckDB query."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["studies", "study_locations", "participant_versions", "record_metadata", "task_results",
          "adaptive_results", "task_statuses", "step_responses", "ui_interactions", "control_events"]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.6g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "is_finite"):  # Decimal
        return float(f"{float(v):.6g}")
    return v


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.sql(sql)
    return res.columns, res.fetchall()


def multiset(rows, cols, order):
    idx = [cols.index(c) for c in order]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def close(a, b) -> bool:
    """Equal values, with floats allowed to differ by one unit in the sixth
    significant digit that ``norm`` keeps, so a sum whose last digit
    rounds the other way still matches."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=2e-5, abs_tol=1e-12)
    return a == b


def pair_leftovers(got: Counter, exp: Counter) -> tuple[Counter, Counter]:
    """Match rows left over after exact matching when they differ only
    within float tolerance; return what is still unmatched."""
    only_got = list((got - exp).elements())
    only_exp = list((exp - got).elements())
    rest = []
    for g in only_got:
        for k, e in enumerate(only_exp):
            if len(g) == len(e) and all(close(a, b) for a, b in zip(g, e)):
                del only_exp[k]
                break
        else:
            rest.append(g)
    return Counter(rest), Counter(only_exp)


def assert_same(df, root: str, sql: str):
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    dcols, rows = duck(root, sql)
    exp = multiset(rows, dcols, cols)
    a, b = pair_leftovers(got, exp)
    assert not a and not b, (
        f"{sum(got.values())} vs {sum(exp.values())} rows; only in Spark: {list(a.items())[:3]}; "
        f"only in DuckDB: {list(b.items())[:3]}"
    )

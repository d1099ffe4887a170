"""Column expressions used across the scoring plans.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cogspark import rules

# ISO-8601 instants with an offset of their own: up to nine fraction digits, or no seconds at all.
WITH_SECONDS = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d(:?\d\d)?)$"
WITHOUT_SECONDS = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d)(Z|[+-]\d\d(:?\d\d)?)$"


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with offset ('Z', '+05:30', '+0530', '-08') to a timestamp.

    Text without an offset, malformed text or NULL gives NULL. The cast reads all these forms several times faster than
    a date pattern does, but other forms too, so the text is checked first.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(WITH_SECONDS), c.try_cast("timestamp")).when(
        c.rlike(WITHOUT_SECONDS), F.regexp_replace(c, WITHOUT_SECONDS, "$1:00$2").try_cast("timestamp"))


def strip(c: Column) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def elapsed_ms(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end``, truncated toward zero."""
    return _micros_div(F.unix_micros(end) - F.unix_micros(start))


def _micros_div(micros: Column) -> Column:
    # Truncate toward zero in integer arithmetic: '%' keeps the dividend's
    # sign, so the numerator is an exact multiple of 1000.
    return ((micros - micros % 1000) / 1000).cast("long")


def fold_variants(columns: list[str], field: str) -> Column:
    """First non-null of scores_X, scores_X_int, scores_X_double as a double.

    Variants absent from ``columns`` are skipped; NULL if none exists.
    NaN is treated as NULL.
    """
    parts = []
    for name in (f"scores_{field}", f"scores_{field}_int", f"scores_{field}_double"):
        if name in columns:
            v = F.col(f"`{name}`").cast("double")
            parts.append(F.nanvl(v, F.lit(None).cast("double")))
    if not parts:
        return F.lit(None).cast("double")
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def _lo(x: Column, c: str) -> Column:
    return F.instr(x, c)


def _hi(x: Column, c: str) -> Column:
    return F.length(x) - F.greatest(F.lit(1), F.instr(F.reverse(x), c))


def membership_part(x: Column, open_char: str, close_char: str) -> Column:
    """Text between the first ``open_char`` and the last ``close_char``.

    Positions are 1-based; a missing opening delimiter starts at the first
    character and a missing closing one drops the last character.  NULL
    input gives NULL.
    """
    lo = _lo(x, open_char)
    length = F.greatest(_hi(x, close_char) - lo, F.lit(0))
    return x.substr(lo + 1, length)


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def scored_item_sql(assessment: str = "assessmentid", item: str = "identifier") -> str:
    """SQL text of the scored-item test: one CASE over the instrument, each
    branch an IN list that Spark plans as a hashed set."""
    branches = " ".join(
        f"WHEN {_sql_text(ins.assessmentid)} THEN {_sql_name(item)} IN ({', '.join(map(_sql_text, ins.items))})"
        for ins in rules.INSTRUMENTS if ins.items
    )
    return f"coalesce(CASE {_sql_name(assessment)} {branches} ELSE false END, false)"


def scored_item(assessment: str = "assessmentid", item: str = "identifier") -> Column:
    """True when ``item`` is on the scored-item list of its instrument.

    Compiles to one CASE over hashed IN sets: no join, no rule table.  It
    is handed to Spark as one SQL expression, so the few hundred item
    names cost one call instead of one per literal.
    """
    return F.expr(scored_item_sql(assessment, item))


def literal_doubles(values: list[float]) -> Column:
    """A literal array<double> built in one expression."""
    return F.expr("array(" + ", ".join(f"CAST({float(v)!r} AS DOUBLE)" for v in values) + ")")


def correct_per_second(correct: Column, seconds: Column) -> Column:
    """Correct answers per second: +/-infinity for zero time, NULL for 0/0."""
    inf = F.lit(float("inf"))
    return (
        F.when(seconds != 0, correct / seconds)
        .when(correct > 0, inf)
        .when(correct < 0, -inf)
        .otherwise(F.lit(None).cast("double"))
    )

"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cogspark.functions.columns import (
    correct_per_second,
    elapsed_ms,
    fold_variants,
    literal_doubles,
    membership_part,
    parse_instant,
    scored_item,
)

__all__ = ["correct_per_second", "elapsed_ms", "fold_variants", "literal_doubles", "membership_part", "parse_instant", "scored_item"]

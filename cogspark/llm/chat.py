"""Chat formatting of logged conversations, without the snapshots that longer logs contain.

Some services log a conversation anew after every turn, so one exchange
appears as many conversations, each a beginning of the next. Every
conversation gets a rolling hash of each of its beginnings (role and text
of the turns so far). A conversation whose whole hash is a shorter
beginning of another one is a snapshot and goes; of equal conversations
the one with the smallest id stays. The others are rendered as one text.

Definitions for odd rows: turns are ordered by number (those without one
come last), then role and text; exact copies of a row count once; a null
role is written as ``unknown`` and a null text as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = 2**63 - 1


def _rolling(turns: Column) -> Column:
    """Hash of every beginning of ``turns``."""
    return F.aggregate(turns, F.array().cast("array<string>"), lambda so_far, turn: F.concat(so_far, F.array(F.md5(
        F.concat(F.coalesce(F.get(so_far, F.size(so_far) - 1), F.lit("")), F.md5(turn["role"]), F.md5(turn["text"]))))))


def _rendered(turns: Column) -> Column:
    """One text: each turn's role in a mark, then its text. Marks inside texts are broken up."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(
        F.lit("<|"), F.replace(turn["role"], F.lit("|"), F.lit(" ")), F.lit("|>\n"),
        F.replace(turn["text"], F.lit("<|"), F.lit("< |")), F.lit("\n<|end|>\n"))), "")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies, text): every conversation that no longer one begins with, rendered.

    ``copies`` counts the equal conversations that the row stands for, itself included.
    """
    turn = F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("turn"),
                    F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
             .withColumn("beginnings", _rolling(F.col("turns"))))
    # Equal conversations meet in a partial aggregate before any join, so a text logged very often is one row there.
    distinct = (whole.withColumn("whole", F.element_at("beginnings", -1)).groupBy("whole")
                .agg(F.min_by(F.struct("conv_id", "turns"), "conv_id").alias("kept"), F.count(F.lit(1)).alias("copies")))
    shorter = whole.select(F.explode(F.slice("beginnings", F.lit(1), F.size("beginnings") - 1)).alias("whole")).distinct()
    return distinct.join(shorter, "whole", "left_anti").select(
        "kept.conv_id", F.size("kept.turns").alias("n_turns"), "copies", _rendered(F.col("kept.turns")).alias("text"))

"""Repairs the structure of conversations with as few changes as possible.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Turns are
told apart by the first letter of their role. Each turn is kept, gets another role or is deleted, and turns without text
may be inserted; the cheapest combination wins. A turn without text, or with the role and text of an earlier one, has to
go. A turn that doesn't end a sentence costs extra unless it is deleted.

Which role comes next depends only on one of four states, so a turn is a 4 x 4 matrix of costs, and a sequence of turns
is the product of their matrices with sums for products and minima for sums. Equal consecutive turns are one run, whose
matrix comes from cached powers. Turns are sorted over all tasks, so a very long conversation is cut into pieces. Each
piece gives its matrix; these give the cost that is left after each piece; from it, each piece chooses its edits for
every state it may start in; and the pieces are chained. No task has to hold a whole conversation's turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogspark.llm.stored import stored

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
NEVER = 10**15  # more than any conversation costs, small enough to add up
# States: nothing yet, after the system turn, after a user turn, after an assistant turn. Each allows one new role.
FOLLOWS = {0: "u", 1: "u", 2: "a", 3: "u"}
REACHED = {"u": 2, "a": 3}
AT_END = np.array([0, 2 * INSERT, INSERT, 0])  # cost of the turns that are still missing
LEGAL = ("su", "ua", "au")
BLANKS = " \t\n\x0b\f\r"


def turn_matrix(symbol: str) -> np.ndarray:
    """Costs from each state to each state over one turn, with turns inserted before it where that helps.

    A symbol is ``x`` for a turn that has to go, or else the initial of its role (``o`` for others), as a capital if the
    text is unfinished.
    """
    inserted = np.full((4, 4), NEVER)
    for state in range(4):
        at, cost = state, 0
        for _ in range(3):
            inserted[state, at] = min(inserted[state, at], cost)
            at, cost = REACHED[FOLLOWS[at]], cost + INSERT
    own = np.full((4, 4), NEVER)
    for state in range(4):
        for _, cost, after, _ in choices(symbol, state):
            own[state, after] = min(own[state, after], cost)
    return combined(inserted, own)


def choices(symbol: str, state: int) -> list[tuple[str, int, int, str]]:
    """Ways to deal with a turn in ``state``: the edit's initial, its cost, the state after it, and the code below."""
    out = [("D", DELETE, state, "D")]
    if symbol != "x":
        extra, role, wanted = UNFINISHED * symbol.isupper(), symbol.lower(), FOLLOWS[state]
        if role == wanted:
            out.append(("K", extra, REACHED[wanted], "K"))
        if role == "s" and state == 0:
            out.append(("K", extra, 1, "K"))
        out.append(("R", REROLE + extra, REACHED[wanted], wanted.upper()))
    return out


def combined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    return np.minimum((first[:, :, None] + then[None]).min(axis=1), NEVER)


@lru_cache(maxsize=1024)
def power(symbol: str, exponent: int) -> np.ndarray:
    """Matrix of 2**exponent turns with the same symbol."""
    if exponent == 0:
        return turn_matrix(symbol)
    half = power(symbol, exponent - 1)
    return combined(half, half)


def run_powers(symbol: str, length: int) -> Iterator[np.ndarray]:
    return (power(symbol, e) for e in range(length.bit_length()) if length >> e & 1)


def runs(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]


def piece_matrix(symbols: str) -> np.ndarray:
    """Costs from each state to each state over all turns of ``symbols``."""
    out = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for symbol, length in runs(symbols):
        for matrix in run_powers(symbol, length):
            out = combined(out, matrix)
    return out


def before(matrix: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Least cost from each state on, where ``left`` is the cost that is left after ``matrix``."""
    return np.minimum((matrix + left).min(axis=1), NEVER)


def first_edit(symbol: str, state: int, at: np.ndarray, after: np.ndarray) -> tuple[str, int, str]:
    """Of the cheapest edits in ``state``, the first by its initial: that, the state after it and its code.

    ``at`` and ``after`` are the costs that are left before and after the turn.
    """
    fits = [(name, then, code) for name, cost, then, code in choices(symbol, state) if cost + after[then] == at[state]]
    role = FOLLOWS[state]
    if INSERT + at[REACHED[role]] == at[state]:
        fits.append(("I", REACHED[role], role))
    return min(fits)


def chosen_edits(symbols: str, state: int, left: np.ndarray) -> tuple[list[str], int]:
    """Codes of the cheapest edits of every turn, and the state after them; of equally cheap ones, the first by initials.

    ``left`` is the cost that is left after these turns. A code names what to do with a turn (K: keep, D: delete, U or A:
    make it a user or assistant turn), after the turns inserted before it (u or a).
    """
    spans, ends = runs(symbols), [left]
    for symbol, length in reversed(spans):
        for matrix in run_powers(symbol, length):
            left = before(matrix, left)
        ends.append(left)
    codes = []
    for (symbol, length), end in zip(spans, reversed(ends[:-1])):
        costs = [end]
        for _ in range(length):
            costs.append(before(power(symbol, 0), costs[-1]))
        for i in range(length, 0, -1):
            code, name = "", "I"
            while name == "I":
                name, state, own = first_edit(symbol, state, costs[i], costs[i - 1])
                code += own
            codes.append(code)
    return codes, state


def sorted_turns(conversations: DataFrame) -> DataFrame:
    """Turns with what decides about them, in order, each with its ``place`` among all turns of the table."""
    trimmed = F.rtrim("text", F.lit(BLANKS))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).where("conv_id IS NOT NULL")
    # A few characters of the text are enough to spread turns that share a number.
    placed = (turns.repartitionByRange(*order, F.left("text", F.lit(16))).sortWithinPartitions(*order, "text")
              .withColumn("place", F.monotonically_increasing_id()))
    return stored(placed.select(
        "*", F.substring("role", 1, 1).alias("initial"), (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("unfinished"),
        F.md5(F.concat_ws("\n", "role", "text")).alias("content")), "turns")


def cut_pieces(turns: DataFrame) -> DataFrame:
    """The part of every conversation that one task of ``sorted_turns`` has written: its symbols, roles and counts."""
    first = turns.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    repeated = ~F.col("blank") & F.col("first").isNull()
    broken = ~F.col("blank") & ~repeated & F.col("unfinished")
    symbol = F.when(F.col("blank") | repeated, "x").when(broken, F.upper(role)).otherwise(role)
    told = (turns.select("conv_id", "place", "initial", "blank", "unfinished").join(first, "place", "left")
            .select("conv_id", F.shiftright("place", 33).alias("piece"), "place", role.alias("role"), symbol.alias("symbol"),
                    "blank", repeated.alias("repeated"), broken.alias("broken")))
    told = told.groupBy("conv_id", "piece").agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "role", "symbol"))).alias("turns"),
        *[F.count_if(c).alias(c) for c in ("blank", "repeated", "broken")])
    told = told.select("conv_id", "piece", "place", "blank", "repeated", "broken",
                       F.array_join("turns.role", "").alias("roles"), F.array_join("turns.symbol", "").alias("symbols"))
    return told.mapInPandas(with_matrices, "conv_id long, piece long, place long, blank long, repeated long, broken long, "
                            "symbols string, illegal long, first string, last string, matrix array<long>")


def with_matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds each piece's matrix, its first and last role, and the number of neighbours that can't follow each other."""
    for batch in batches:
        roles = batch.pop("roles")
        yield batch.assign(illegal=[len(r) - 1 - sum(r.count(pair) for pair in LEGAL) for r in roles], first=roles.str[0],
                           last=roles.str[-1], matrix=[piece_matrix(s).ravel() for s in batch["symbols"]])


def costs_left(matrices: pd.Series) -> pd.Series:
    """For every conversation, given as the matrices of its pieces, the costs that are left before each piece and at last."""
    out = []
    for pieces in matrices:
        left = [AT_END]
        for matrix in reversed(pieces):
            left.append(before(np.reshape(matrix, (4, 4)), left[-1]))
        out.append(left[::-1])
    return pd.Series(out)


def with_options(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of each piece for every state it may start in."""
    for batch in batches:
        found = [[chosen_edits(s, state, np.asarray(left)) for state in range(4 if number else 1)]
                 for s, left, number in zip(batch["symbols"], batch["left"], batch["number"])]
        yield pd.DataFrame({"conv_id": batch["conv_id"], "number": batch["number"], "place": batch["place"],
                            "codes": [[codes for codes, _ in f] for f in found], "ends": [[end for _, end in f] for f in found]})


def chained(ends: pd.Series) -> pd.Series:
    """For every conversation, given as its pieces' states after each possible start, each piece's start and the end."""
    out = []
    for pieces in ends:
        states = [0]
        for piece in pieces:
            states.append(int(piece[states[-1]]))
        out.append(states)
    return pd.Series(out)


def line_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's newline-joined lines, which come in order and are never held together."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, lines in batch.groupby("conv_id", sort=False)["line"]:
            if key == current:
                digest.update(b"\n")
            elif current is not None:
                done.append((current, digest.hexdigest()))
                digest = hashlib.sha256()
            current = key
            digest.update("\n".join(lines).encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if current is not None:
        yield pd.DataFrame({"conv_id": [current], "repaired_sha256": [digest.hexdigest()]})


class Repair:
    """The repair of all ``conversations`` (conv_id, turn, role, text); conv_id and turn are whole numbers.

    A null role or text counts as one space, an empty role as one of no known kind. Turns without a number come first, and rows without a conv_id take no part.
    Turns with the same number are ordered by role and text. Exact copies of one turn stay in one task.
    """

    def __init__(self, conversations: DataFrame):
        self.turns = sorted_turns(conversations)
        self.pieces = stored(cut_pieces(self.turns), "pieces")
        left, states = F.pandas_udf(costs_left, "array<array<long>>"), F.pandas_udf(chained, "array<int>")
        # One row for each conversation; it has no more pieces than the table has partitions.
        matrices = F.array_sort(F.collect_list(F.struct("piece", "matrix")))
        self.costs = stored(self.pieces.groupBy("conv_id").agg(matrices.alias("all")).select(
            "conv_id", F.col("all.piece").alias("pieces"), left("all.matrix").alias("left")), "costs")
        after = self.costs.select("conv_id", "left", F.posexplode("pieces").alias("number", "piece")).select(
            "conv_id", "piece", "number", F.get("left", F.col("number") + 1).alias("left"))
        options = stored(self.pieces.join(after, ["conv_id", "piece"]).select("conv_id", "number", "place", "symbols", "left")
                         .mapInPandas(with_options, "conv_id long, number int, place long, codes array<array<string>>, "
                                      "ends array<int>"), "edits")
        starts = options.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("number", "ends"))).alias("all")).select(
            "conv_id", states("all.ends").alias("states"))
        final = F.when(F.col("number") == F.size("states") - 2, F.element_at("states", -1))
        self.edits = options.join(starts, "conv_id").select(
            "conv_id", "number", "place", F.get("codes", F.get("states", "number")).alias("codes"),
            F.when(final == 1, "ua").when(final == 2, "a").otherwise("").alias("missing"))

    def report(self) -> DataFrame:
        """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of every conversation.

        ``gaps`` counts the missing numbers between its first and last turn. The next three count turns by their first
        fault, and ``illegal`` counts neighbours whose roles can't follow each other. ``audit`` holds the initials of all
        edits in order: Keep, Rerole, Delete, Insert.
        """
        gaps = self.turns.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
        faults = self.pieces.groupBy("conv_id").agg(
            F.sum("blank").alias("blank"), F.sum("repeated").alias("duplicate"), F.sum("broken").alias("truncated"),
            F.sum("illegal").alias("inside"), F.array_sort(F.collect_list(F.struct("piece", "first", "last"))).alias("ends"))
        joints = F.transform(F.sequence(F.lit(1), F.size("ends")), lambda i: F.concat(
            F.element_at("ends", i)["last"], F.get("ends", i)["first"]))
        across = F.size(F.filter(joints, lambda pair: ~pair.isin(*LEGAL)))
        initials = F.translate(F.concat(F.array_join("codes", ""), "missing"), "uaUA", "IIRR")
        audits = self.edits.groupBy("conv_id").agg(F.array_sort(F.collect_list(
            F.struct("number", initials.alias("initials")))).alias("audits"))
        return gaps.join(faults, "conv_id").join(self.costs, "conv_id").join(audits, "conv_id").select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("inside") + across).alias("illegal"),
            F.get(F.get("left", F.lit(0)), F.lit(0)).alias("cost"), F.array_join("audits.initials", "").alias("audit"))

    def repaired(self) -> DataFrame:
        """(conv_id, place, step, role, text) of all turns after the repair, ordered within a conversation by place and step."""
        last = F.when(F.col("at") == F.size("codes") - 1, F.col("missing")).otherwise("")
        codes = self.edits.select("*", F.posexplode("codes").alias("at", "code")).select(
            (F.col("place") + F.col("at")).alias("place"), F.concat("code", last).alias("code"))
        single = self.turns.join(codes, "place").select("conv_id", "place", "role", "text", F.posexplode(
            F.transform(F.sequence(F.lit(1), F.length("code")), lambda i: F.substring("code", i, 1))).alias("step", "code"))
        named = F.when(F.lower("code") == "u", "user").when(F.lower("code") == "a", "assistant").otherwise(F.col("role"))
        return single.where("code != 'D'").select(
            "conv_id", "place", "step", named.alias("role"), F.when(F.col("code").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))

    def digests(self) -> DataFrame:
        """(conv_id, repaired_sha256): digest of each repaired conversation's ``role:text`` lines; emptied ones have none.

        Such a digest is defined over one text, so one task reads all of a conversation's lines, one after the other.
        """
        lines = self.repaired().select("conv_id", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
        return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
                .mapInPandas(line_digests, "conv_id long, repaired_sha256 string"))

"""Conversation repair against a search over all edits, on made-up turns with odd rows among them."""

import hashlib
import heapq
import itertools
import random
import re

import numpy as np
import pytest

from cogspark.llm import conversation_repair as repair

CONVERSATIONS = "conv_id long, turn long, role string, text string, place string"


def cheapest(turns):
    """(cost, audit, repaired turns) by a search over edits in order of cost and audit; ``turns`` holds (role, text, fault)."""
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, at, out = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if len(out) <= len(turns) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, (*out, (new, text))))


def expected(rows):
    """The whole report for one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, out = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest() if out else None
    return (gaps, *faults, illegal, cost, audit, digest)


@pytest.fixture
def many_tasks(spark):
    """Keeps small tables in as many tasks as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


def test_repairs_equal_a_search_over_all_edits(spark, many_tasks):
    r, conversations = random.Random(2), {}
    for i in range(150):
        conversations[i] = [
            (r.choice([None, *range(8)]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             r.choice(["Yes.", "No!", "cut off", " \n", "", None, f"Made up {r.random()}? \n"])) for _ in range(r.randint(1, 7))]
    conversations[200] = [(7, "tool", None)]
    rows = [(i, *row, "extra") for i, turns in conversations.items() for row in turns] + [(None, 1, "user", "No id.", "extra")]
    r.shuffle(rows)
    found = repair.Repair(spark.createDataFrame(rows, CONVERSATIONS))
    report = found.report().join(found.digests(), "conv_id", "left").collect()
    assert found.pieces.count() > len(conversations)
    assert {row[0]: tuple(row[1:]) for row in report} == {i: expected(turns) for i, turns in conversations.items()}


def test_pieces_of_a_conversation_give_the_repair_of_the_whole():
    r = random.Random(1)
    for _ in range(300):
        whole = "".join(r.choice("suaoSUAx") * r.choice([1, 1, 1, 2, 9]) for _ in range(r.randint(1, 8)))
        cuts = sorted(r.randint(0, len(whole)) for _ in range(2))
        pieces = [p for p in (whole[:cuts[0]], whole[cuts[0]:cuts[1]], whole[cuts[1]:]) if p]
        left = repair.costs_left([[repair.piece_matrix(p).ravel() for p in pieces]])[0]
        codes, state = [], 0
        for piece, after in zip(pieces, left[1:]):
            own, state = repair.chosen_edits(piece, state, np.asarray(after))
            codes += own
        assert (codes, state) == repair.chosen_edits(whole, 0, repair.AT_END)
        assert left[0][0] == repair.before(repair.piece_matrix(whole), repair.AT_END)[0]


def test_one_conversation_may_span_many_tasks(spark, many_tasks):
    turns = spark.range(20_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "if(id = 9000, '', concat('Made up ', id, '.')) AS text")
    found = repair.Repair(turns)
    assert found.pieces.count() > 1
    row = found.report().first()
    # The turn without text is replaced by an inserted one.
    assert row["cost"] == 7 and row["audit"] == "K" * 9000 + "DI" + "K" * 10_999 and row["illegal"] == 0
    text = "\n".join(("user:" if i % 2 == 0 else "assistant:") + ("" if i == 9000 else f"Made up {i}.") for i in range(20_000))
    assert found.digests().first()["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_no_conversations(spark):
    found = repair.Repair(spark.createDataFrame([], CONVERSATIONS))
    assert found.report().count() == found.digests().count() == 0

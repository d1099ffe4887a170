"""Near-duplicate lines across documents, by a segment-partition edit join.

Two lines are near duplicates if at most two characters have to be
inserted, deleted or replaced to turn one into the other, or if they are
long and differ in one passage of up to a tenth of their length, such as a
replaced word.

For the two characters, cut one of the lines
into three segments, and at least one segment appears unchanged in the
other, at a place that their lengths narrow down to a few positions. So
every line is entered under its own segments and under the substrings that
could match a segment of a line of its length or up to two shorter. Lines
that meet under an entry are compared by a banded bit-parallel edit
distance. Long lines that differ in one passage have the same beginning or
the same end, of nearly half their length, and are entered under both.

Equal lines are one line from the start. Lines under 16 characters only
match equal ones, since two edits can make another word of them. Blank
lines are never duplicates. Lines end at a line feed; a null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogspark.llm import arrays
from cogspark.llm.grouping import classes_by_buckets
from cogspark.llm.stored import stored

MOST_EDITS = 2
SHORTEST = 16
LONG = 80
PASSAGE = 10
# Lengths of the beginnings and ends that long lines are entered under.
LADDER = np.unique((16 * 1.25 ** np.arange(90)).astype(np.int64))
# For each code point, whether it leaves a line blank.
BLANK = np.isin(np.arange(0x110000), [9, 10, 11, 12, 13, 32, 160, 8239, 12288])


def edits_within(one: str, other: str, most: int = MOST_EDITS) -> bool:
    """Whether the edit distance is at most ``most``.

    Bits hold the vertical differences of the distance table in a band around its diagonal, which moves down a row with
    every column.
    """
    if one == other:
        return True
    if len(one) < len(other):
        one, other = other, one
    if len(one) - len(other) > most:
        return False
    begin = 0
    while begin < len(other) and one[begin] == other[begin]:
        begin += 1
    tail = 0
    while tail < len(other) - begin and one[-1 - tail] == other[-1 - tail]:
        tail += 1
    one, other = one[begin:len(one) - tail], other[begin:len(other) - tail]
    if not other or len(one) <= most:
        return max(len(one), len(other)) <= most
    width = 2 * most + 1
    full, low_edge = (1 << width) - 1, 1 << (width - 1)
    up, down = full & (full << most), 0
    distance, rows = most, len(one)
    for column, letter in enumerate(other, 1):
        top = column - most
        match = sum(1 << b for b in range(width) if 0 < top + b <= rows and one[top + b - 1] == letter)
        diagonal = ((((match & up) + up) ^ up) | match | down) & full
        right_up, right_down = (down | ~(diagonal | up)) & full, diagonal & up
        if column + most <= rows:
            distance += not diagonal & low_edge
        else:
            last = 1 << (rows - top)
            distance += bool(right_up & last) - bool(right_down & last)
        if distance > 2 * most:
            return False
        up = (right_down | ~((diagonal >> 1) | right_up)) & full
        down = (diagonal >> 1) & right_up
    return distance <= most


def _common_start(one: str, other: str) -> int:
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def passage_differs(one: str, other: str) -> bool:
    """Whether both lines are long and one passage, up to a tenth of the longer line, makes all their difference."""
    most = max(len(one), len(other)) // PASSAGE
    if min(len(one), len(other)) < LONG or abs(len(one) - len(other)) > most:
        return False
    begin = _common_start(one, other)
    one, other = one[begin:], other[begin:]
    return max(len(one), len(other)) - _common_start(one[::-1], other[::-1]) <= most


def near_equal(one: str, other: str) -> bool:
    return passage_differs(one, other) or edits_within(one, other)


def _lines(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts; begin, end and text of each line that is not blank, and its number there."""
    points, offsets = arrays.code_points(texts)
    ends = np.flatnonzero(points == ord("\n"))
    begins = np.concatenate([[0], ends + 1])[:len(ends)]
    first = np.searchsorted(begins, offsets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    number = np.arange(len(begins)) - first[text_of]
    dark = np.concatenate([[0], np.cumsum(~BLANK[points])])
    seen = dark[ends] > dark[begins]
    return points, begins[seen], ends[seen], text_of[seen], number[seen]


def _digests(texts: list[str], text_of: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Digest of each of the given lines."""
    lines = [t.split("\n") for t in texts]
    return arrays.digests(lines[t][n].encode("utf-8", "surrogatepass") for t, n in zip(text_of.tolist(), number.tolist()))


def entries(hashes: arrays.SubstringHashes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Entries of each line, a row per line: its segments, and substrings that may equal one of a line as long or
    shorter."""
    length, found = end - begin, []
    for shorter in range(MOST_EDITS + 1):
        other = length - shorter
        for segment in range(MOST_EDITS + 1):
            at = segment * other // (MOST_EDITS + 1)
            size = (segment + 1) * other // (MOST_EDITS + 1) - at
            for shift in range(-segment, segment + 1):
                if abs(shift - shorter) <= MOST_EDITS - segment:
                    start = begin + at + shift
                    place = (other * 4 + segment).astype(np.uint64)
                    found.append(arrays.mix(hashes.of(start, start + size) + place * np.uint64(0x9E3779B97F4A7C15)))
    return np.column_stack(found)


def passage_entries(hashes: arrays.SubstringHashes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Entries of each long line, a row per line: its beginning and its end, each at the length for the line itself and
    at that for the shortest line it may match."""
    length, found = end - begin, []
    for shortest in (length, length - length // PASSAGE):
        size = LADDER[np.searchsorted(LADDER, (shortest - shortest // PASSAGE) // 2, side="right") - 1]
        found += [arrays.mix(hashes.of(begin, begin + size) + np.uint64(1)), arrays.mix(hashes.of(end - size, end) + np.uint64(2))]
    return np.column_stack(found)


PAIRS = ["bucket", "id"]


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in arrays.text_parts(batches):
        points, begin, end, text_of, number = _lines(texts)
        long = end - begin >= SHORTEST
        ids, once = np.unique(_digests(texts, text_of[long], number[long])[:, 0], return_index=True)
        begin, end = begin[long][once], end[long][once]
        hashes, longer = arrays.SubstringHashes(points), end - begin >= LONG
        by_segment, by_passage = entries(hashes, begin, end), passage_entries(hashes, begin[longer], end[longer])
        # A line and the shortest one it may match often have entries of the same length.
        new = np.ones(by_passage.shape, dtype=bool)
        new[:, 2:] = by_passage[:, 2:] != by_passage[:, :2]
        for some, entered, kept in ((ids, by_segment, slice(None)), (ids[longer], by_passage, new.ravel())):
            yield pa.RecordBatch.from_arrays([pa.array(entered.ravel().astype(np.int64)[kept]),
                                              pa.array(np.repeat(some, entered.shape[1])[kept])], PAIRS)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket and id, the distinct ones of buckets with several ids."""
    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in rows.T.copy()], PAIRS)

    held = np.zeros((0, 2), dtype=np.int64)
    met = False
    for batch in batches:
        rows = np.concatenate([held, np.column_stack([batch.column(name).to_numpy() for name in PAIRS])])
        rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])[:len(rows)]]
        if not len(rows):
            continue
        same = rows[1:, 0] == rows[:-1, 0]
        kept = np.concatenate([[met], same]) | np.concatenate([same, [False]])
        met = bool(kept[-1])
        held = rows[-1:]
        yield pairs(rows[:-1][kept[:-1]])
    if met:
        yield pairs(held)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs, texts in arrays.text_parts(batches):
        _, _, _, text_of, number = _lines(texts)
        ids, checks = _digests(texts, text_of, number).T
        columns = docs[text_of], number.astype(np.int32), ids.copy(), checks.copy()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "line", "id", "check"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, first_doc, first_line): every line that a line before it, by doc_id and number, equals or nearly
    equals, with the first line of its class.

    A line is known by a 128-bit digest. Only half of it, its id, takes part in the search for near duplicates; should
    different lines share an id, the first one stands for it there, and the others match nothing but their equals.
    """
    texts = docs.select("doc_id", "text")
    lines = stored(texts.mapInArrow(_number, "doc_id long, line int, id long, check long"), "lines")
    members = stored(texts.mapInArrow(_enter, "bucket long, id long").repartition("bucket")
                     .sortWithinPartitions("bucket", "id").mapInArrow(_shared, "bucket long, id long"), "entries")
    place = F.struct("doc_id", "line")
    firsts = stored(lines.groupBy("id", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")), "first-lines")
    known = stored(firsts.join(members.select("id").distinct(), "id").groupBy("id").agg(
        F.min(F.struct("first", "check", "times")).alias("line")).select("id", "line.*"), "known-lines")
    wanted = known.select("id", "first.*")
    by_doc = stored(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line", "id")).alias("wanted")), "wanted")
    # Few documents hold such lines; their ids alone are small enough for a broadcast far longer than the table is.
    holders = stored(by_doc.select("doc_id"), "holders")
    split = texts.join(holders, "doc_id", "left_semi").join(by_doc, "doc_id").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    held = stored(split.select("w.id", F.get("lines", F.col("w.line")).alias("words")), "line-texts")

    @F.pandas_udf("boolean")
    def near(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([near_equal(a, b) for a, b in zip(one, other)], dtype="bool")

    def similar(pairs: DataFrame) -> DataFrame:
        one, other = (held.select(F.col("id").alias(n), F.col("words").alias(f"of_{n}")) for n in "ab")
        return pairs.join(one, "a").join(other, "b").where(near("of_a", "of_b")).select("a", "b")

    def alike(one: list[str], other: list[str], wanted: np.ndarray) -> np.ndarray:
        sizes = [np.array([len(line) for line in lines]) for lines in (one, other)]
        longer = np.maximum(sizes[0][:, None], sizes[1])
        found = wanted & (np.abs(sizes[0][:, None] - sizes[1]) <= np.maximum(MOST_EDITS, longer // PASSAGE))
        for i, j in np.argwhere(found):
            found[i, j] = near_equal(one[i], other[j])
        return found

    contents = held.select("id", F.col("words").alias("content"))
    classes = stored(classes_by_buckets(members, similar, contents, alike), "line-classes")
    linked = known.join(classes, "id")
    of_class = linked.groupBy("class_id").agg(F.min("first").alias("first"), F.sum("times").alias("times"))
    near_firsts = linked.select("id", "check", "class_id").join(of_class, "class_id").drop("class_id")
    heads = firsts.join(near_firsts, ["id", "check"], "left_anti").unionByName(near_firsts).where("times > 1")
    return lines.join(heads, ["id", "check"]).where(place != F.col("first")).select(
        "doc_id", "line", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line"))


def without_repeated_lines(docs: DataFrame, name: str = "repeats") -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and where they were in a column ``name``, which replaces
    one of that name."""
    repeats = repeated_lines(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("line", "first_doc", "first_line"))).alias(name))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        out = []
        for text, lines in zip(texts, dropped):
            gone = set(lines)
            out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
        return pd.Series(out, dtype="object")

    joined = docs.drop(name).join(repeats, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col(name).isNotNull(), cut(
        F.coalesce("text", F.lit("")), F.coalesce(F.col(name)["line"], F.array().cast("array<int>")))).otherwise(F.col("text")))

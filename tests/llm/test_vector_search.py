"""Vector searches against all products, with odd rows among them."""

import numpy as np
import pytest

from cogspark.llm import hard_negatives, integer_products, top_products

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def vector_rows(dimension=16, spread=1.0):
    """Vectors in groups with copies, ties, lengths that differ, and odd ones at the end."""
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, dimension))
    rows = []
    for i in range(500):
        vector = (centres[i % 12] + r.normal(size=dimension) * 0.3) * np.exp(spread * r.normal())
        rows.append((i, [float(x) for x in np.float32(vector)], int(r.integers(4)), "an extra column"))
    rows += [(500 + i, rows[7][1], 1, None) for i in range(40)]
    return rows + [(600, None, 1, None), (601, [None] + [1.0] * (dimension - 1), 1, None), (602, [float("nan")] * dimension, 2, None),
                   (603, [0.0] * dimension, 2, None), (604, [], 3, None), (605, [1.0, 2.0], 3, None), (606, [2.0, 1.0], 3, None),
                   (607, [float("inf")] * dimension, 1, None), (None, [1.0, 1.0], 1, None), (608, [1.0] * dimension, None, None)]


def usable(rows, scale, labelled):
    return [(i, np.floor(scale * np.float32(v).astype(float)).astype(int).tolist(), label) for i, v, label, _ in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
            and (label is not None or not labelled)]


def product(one, other):
    return sum(a * b for a, b in zip(one, other))


def best(query, rows, k, fits=lambda row, score: True):
    scored = [(-product(query[1], row[1]), row[0]) for row in rows
              if row[0] != query[0] and len(row[1]) == len(query[1]) and fits(row, product(query[1], row[1]))]
    return [(i, -score) for score, i in sorted(scored)[:k]]


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_top_products_equal_all_products(spark, spread):
    rows = vector_rows(spread=spread)
    frame = spark.createDataFrame(rows, VECTORS)
    found = top_products.top_products(frame.where("vec_id % 10 in (0, 4, 5, 7)"), frame, k=7, batch=60, first=50)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = usable(rows, 1024, labelled=False)
    want = {q[0]: best(q, whole, 7) for q in whole if q[0] % 10 in (0, 4, 5, 7)}
    assert got == {i: w for i, w in want.items() if w}


def test_hard_negatives_equal_all_products(spark):
    rows = vector_rows(dimension=70, spread=0.2)
    frame = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.hard_negatives(frame.where("vec_id % 5 = 0"), frame, batch=40)
    whole, want = usable(rows, 256, labelled=True), set()
    for a in (a for a in whole if a[0] % 5 == 0):
        for p, high in best(a, whole, 5, lambda row, score: row[2] == a[2]):
            near = best(a, whole, 5, lambda row, score: row[2] != a[2] and 80 * high <= 100 * score <= 100 * high)
            want |= {(a[0], p, rank, n, high, score) for rank, (n, score) in enumerate(near, 1)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 500


def test_intervals_hold_every_score():
    r = np.random.default_rng(5)
    for dimension in (1, 3, 64, 100):
        rows = np.floor(r.normal(size=(80, dimension)) * 10.0 ** r.integers(0, 6, size=(80, 1)))
        rows[0] = 0
        codes = hard_negatives.AnchorCodes(rows)
        least, most = codes.intervals(slice(0, 80), *hard_negatives.sign_codes(rows))
        scores = integer_products.integer_products(rows, rows)
        assert (least <= scores).all() and (scores <= most).all()


def test_products_stay_exact_beyond_doubles():
    one = np.array([[2.0**30 + 1, 3.0]])
    assert integer_products.integer_products(one, one)[0, 0] == (2**30 + 1) ** 2 + 9
    with pytest.raises(OverflowError):
        integer_products.integer_products(one * 2**10, one * 2**10)


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    some = spark.createDataFrame(vector_rows()[:5], VECTORS)
    assert top_products.top_products(none, some).count() == top_products.top_products(some, none).count() == 0
    assert hard_negatives.hard_negatives(none, some).count() == hard_negatives.hard_negatives(some, none).count() == 0

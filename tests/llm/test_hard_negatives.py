"""Hard negatives against a search that scores every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from stablewatch.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, key string, id int, score int"


def expected(rows, is_anchor):
    usable = []
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((i, [math.floor(256 * float(np.float32(x))) for x in vector], label))
    out = []
    for i, anchor, label in {(i, tuple(v), label) for i, v, label in usable if is_anchor(i)}:
        ranked = sorted((-sum(x * y for x, y in zip(anchor, v, strict=False)), j, other) for j, v, other in usable if j != i)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            close = [r for r in ranked if r[2] != label and 50 * -minus <= 100 * -r[0] <= 95 * -minus]
            out += [(i, positive, n, j, -minus, -score) for n, (score, j, _) in enumerate(close[:3], 1)]
    return sorted(out)


def mined(df):
    return sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))


def test_table_lookups_give_exact_inner_products():
    random = np.random.default_rng(3)
    a, b = random.integers(-300, 300, (7, 13)), random.integers(-5000, 5000, (9, 13))
    assert (scores(bit_planes(b), subset_sums(a)) == b @ a.T).all()


def test_same_result_as_scoring_every_pair(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(3, 12))
    rows = []
    for i in range(400):
        label = int(random.choice(3, p=[0.6, 0.3, 0.1]))
        rows.append((i, [float(np.float32(x)) for x in (centres[label] + centres.sum(0) + random.normal(size=12)) / 4], label))
    rows += [(400 + i, rows[0][1], rows[0][2]) for i in range(30)]  # ties
    found = mined(spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3))
    assert len(found) > 300
    assert found == expected(rows, lambda i: i % 10 == 0)


def test_odd_rows_take_no_part(spark):
    good = [(i, [1.0 + i / 64, 0.5], i % 2) for i in range(20)]
    odd = [(None, [1.0, 1.0], 1), (30, None, 1), (40, [1.0, None], 1), (50, [float("nan"), 1.0], 0), (60, [float("inf"), 1.0], 0), (70, [1.0, 1.0], None)]
    more = [(80, [], 0), (90, [1.0], 1), (10, good[10][1], 0)]  # no components, fewer components, a repeated row
    rows = good + odd + more
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    assert mined(df) == expected(rows, lambda i: i % 10 == 0)
    assert mined(df.limit(0)) == []

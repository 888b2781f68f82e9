"""The bucketed as-of join against a brute-force search."""

import datetime as dt
import random

from stablewatch.operators.asof import asof_join


def brute(left, right):
    out = []
    for k, t, lid in left:
        best = None
        for rk, rt, tb, v in right:
            if k is not None and rk == k and t is not None and rt <= t:
                cand = (rt, tb)
                if best is None or cand > best[0]:
                    best = (cand, v)
        out.append((lid, None if best is None else best[1]))
    return sorted(out)


def test_matches_brute_force_with_ties_gaps_and_nulls(spark):
    rnd = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    right = []
    for i in range(300):
        k = rnd.choice(["a", "b", "c"])
        t = base + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        right.append((k, t, i, f"v{i}"))
    right.append(("a", base + dt.timedelta(days=3), 10_000, None))
    left = []
    for i in range(500):
        k = rnd.choice(["a", "b", "c", "d", None])
        t = None if i % 50 == 0 else base + dt.timedelta(hours=rnd.randint(-48, 24 * 60))
        left.append((k, t, i))
    for _, t, _, _ in right[:20]:
        left.append(("a", t, len(left)))
    ldf = spark.createDataFrame(left, "k string, t timestamp, id int")
    rdf = spark.createDataFrame(right, "k string, t timestamp, tb int, v string")
    got = asof_join(ldf, rdf, "k", "t", "k", "t", ["tb"], {"v": "v"}).collect()
    assert len(got) == len(left)
    assert sorted((r.id, r.v) for r in got) == brute(left, right)


def test_keyless_numeric_time(spark):
    right = [(None, 10, 0, "x"), (None, 20, 0, "y"), (None, 20, 1, "z")]
    left = [(None, 5, 0), (None, 10, 1), (None, 19, 2), (None, 25, 3), (None, 10**6, 4)]
    ldf = spark.createDataFrame(left, "k string, t bigint, id int")
    rdf = spark.createDataFrame(right, "k string, t bigint, tb int, v string")
    got = sorted((r.id, r.v) for r in asof_join(ldf, rdf, None, "t", None, "t", ["tb"], {"v": "v"}, 7).collect())
    assert got == [(0, None), (1, "x"), (2, "x"), (3, "z"), (4, "z")]


def test_too_many_intervals_are_never_broadcast(spark):
    left = spark.createDataFrame([("a", 5, 0), ("a", 15, 1), ("b", 99, 2), (None, 9, 3)], "k string, t bigint, id int")
    right = spark.createDataFrame([("a", 10, 0, "x"), ("b", 20, 0, "y")], "k string, t bigint, tb int, v string")
    joined = asof_join(left, right, "k", "t", "k", "t", ["tb"], {"v": "v"}, 7, broadcast_rows=2)
    assert sorted((r.id, r.v) for r in joined.collect()) == [(0, None), (1, "x"), (2, "y"), (3, None)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()

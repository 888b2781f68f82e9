"""Interval changes and liquidity risk against plain loops."""

import datetime as dt
import random

from stablewatch.operators.intervals import interval_changes
from stablewatch.plans.liquidity import token_depth, transfer_liquidity_risk


def test_changes_match_a_look_at_every_moment(spark):
    pick = random.Random(2)
    rows = [(pick.choice("ab"), s := pick.randrange(60), s + pick.randrange(-2, 25), pick.randrange(4), f"v{n}") for n in range(120)]
    rows += [("c", 5, 9, 1, "x"), ("c", 5, 9, 1, "x"), ("d", 3, 3, 1, "never"), (None, 1, 9, 1, "no key")]
    df = spark.createDataFrame(rows, "k string, s int, e int, p int, v string")
    got = {(r.k, r.s): r.v for r in interval_changes(df, "k", "s", "e", ["p", "v"], "v").collect()}
    assert {k for k, _ in got} == {"a", "b", "c"}
    for key in "abc":
        value = None
        for now in range(90):
            value = got.get((key, now), value)
            held = [(p, v) for k, s, e, p, v in rows if k == key and s <= now < e]
            assert value == (min(held)[1] if held else None), (key, now)
    assert interval_changes(df.limit(0), "k", "s", "e", ["p"], "v").count() == 0


def test_changes_are_joined_without_a_broadcast(spark):
    """A broadcast passes through the driver, and a history has no upper size."""
    df = spark.range(200).selectExpr("id % 50 AS k", "id AS s", "id + 90 AS e", "id % 3 AS p", "id AS v")
    changes = interval_changes(df, "k", "s", "e", ["p"], "v")
    assert len(changes.collect()) == 400
    assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()


def test_risk_uses_earlier_pool_states_and_falls_with_depth(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 12, minute)
    pools = spark.createDataFrame(
        [("p", "1", "t", "u", 0, 0), ("q", "2", "t", "w", 0, 0), ("q", "3", "w", "t", 0, 0)],
        "pool string, source_key string, token0 string, token1 string, decimals0 long, decimals1 long",
    )
    one = str(2**96)
    swaps = [("p", at(1), 1, one, 100), ("p", at(2), 2, one, 300), ("q", at(15), 3, one, 700), ("p", at(25), 4, one, 100), ("p", at(26), 5, None, 9)]
    decoded = spark.createDataFrame(swaps, "pool string, block_timestamp_utc timestamp, block_number long, price string, liquidity long")
    decoded = decoded.selectExpr("*", "1L as log_index", "cast(price as decimal(38,0)) as sqrt_price_x96")
    moves = [(at(5), "t", 100.0), (at(10), "t", 100.0), (at(22), "t", 100.0), (at(59), "t", 100.0), (at(59), "t", None), (at(59), "none", 1.0), (at(58), "t", 0.0)]
    transfers = spark.createDataFrame(moves, "ts timestamp, token_address string, amount_norm double")
    scored = transfer_liquidity_risk(transfers, token_depth(decoded, pools))
    got = [(r.pool_depth, r.pools, r.liquidity_risk_score) for r in sorted(scored.collect(), key=lambda r: moves.index((r.ts, r.token_address, r.amount_norm)))]
    assert got == [
        (None, None, None),
        (300.0, 1, 0.25),
        (1000.0, 2, 100 / 1100),
        (800.0, 2, 100 / 900),
        (800.0, 2, None),
        (None, None, None),
        (800.0, 2, 0.0),
    ]

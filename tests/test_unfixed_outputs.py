"""Jobs whose output is approximate, random or not fixed, checked against
brute-force versions, held-out accuracy or their stated bounds."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from stablewatch.plans import features as FT
from stablewatch.plans import models as M
from stablewatch.plans import quality as Q
from stablewatch.plans import reports as R
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs


def test_amount_quantiles_within_rank_tolerance(spark, sf001):
    classified = TR.classified_chain(Inputs(spark, sf001))
    got = {r.token: r for r in R.amount_quantiles(classified).collect()}
    values = {}
    for r in classified.where("amount_norm is not null").select("token", "amount_norm").collect():
        values.setdefault(r.token, []).append(r.amount_norm)
    for token, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[token].rows == n
        for q, v in ((0.5, got[token].p50), (0.9, got[token].p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v in vals[lo - 1 : hi]


def test_active_addresses_within_five_percent(spark, sf001):
    classified = TR.classified_chain(Inputs(spark, sf001))
    got = {(r.date, r.token): r for r in R.daily_active_addresses_approx(classified).collect()}
    exact = classified.groupBy(F.to_date("ts").alias("date"), "token").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("from_addr").alias("s"), F.countDistinct("to_addr").alias("r")
    )
    for e in exact.collect():
        g = got[(e.date, e.token)]
        assert g.rows == e.rows
        assert abs(g.senders - e.s) <= 0.05 * e.s and abs(g.receivers - e.r) <= 0.05 * e.r


def test_sample_is_reproducible_and_drawn_from_input(spark, sf001):
    classified = TR.classified_chain(Inputs(spark, sf001))
    a = R.sample_rows(classified, 3, 7).collect()
    b = R.sample_rows(classified, 3, 7).collect()
    assert a == b and len(a) == 3
    rows = classified.collect()
    assert all(r in rows for r in a)
    small = classified.limit(2)
    assert R.sample_rows(small, 3, 7).count() == 2


def test_weighted_score_matches_formula(spark):
    rows = [
        ("0x1", 1, 1, dt.datetime(2024, 1, 1), "usdc", True, False, None),
        ("0x2", 1, 1, dt.datetime(2024, 1, 1), "usdc", False, True, "50.00000"),
        ("0x3", 1, 1, dt.datetime(2024, 1, 1), "usdc", False, False, "250.00000"),
    ]
    feats = spark.createDataFrame(
        rows,
        "tx_hash string, log_index bigint, block_number bigint, block_timestamp_utc timestamp, token string, "
        "direct_sanctions_risk boolean, freeze_event_risk boolean, dev string",
    ).select("*", F.col("dev").cast("decimal(38,5)").alias("oracle_deviation_bps"), F.lit(None).cast("double").alias("liquidity_risk_score"))
    got = {r.tx_hash: r.risk_score for r in FT.weighted_risk_score(feats).collect()}
    w = FT.RISK_WEIGHTS
    assert math.isclose(got["0x1"], w["sanctions"])
    assert math.isclose(got["0x2"], w["freeze"] + w["peg"] * 0.5)
    assert math.isclose(got["0x3"], w["peg"])


def test_risk_model_held_out_accuracy(spark):
    # Made-up feature rows where large amounts carry the label.
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        amount = 10 ** rnd.uniform(0, 6)
        rows.append((f"0x{i}", i, dt.datetime(2025, 6, 1) + dt.timedelta(hours=i), "usdc", amount, "DEX_SWAP", "DEX_IN", amount > 1000))
    df = spark.createDataFrame(
        rows, "tx_hash string, log_index bigint, block_timestamp_utc timestamp, token string, amount_norm double, category string, direction string, y boolean"
    )
    train, test = df.where("log_index % 4 != 0"), df.where("log_index % 4 = 0")
    scored = M.train_and_score(train, test, F.col("y"), "test_model").collect()
    correct = sum((r.risk_probability > 0.5) == r.observed for r in scored)
    assert correct / len(scored) > 0.9


def test_file_inventory_lists_written_stages(spark, sf0001):
    out = {r.stage: r for r in Q.file_inventory_job(spark, sf0001).collect()}
    assert set(out) == {"raw", "std", "labeled", "classified", "daily_flows"}
    assert all(r.files > 0 and r.bytes > 0 for r in out.values())


def test_column_profile_reports_missing_columns(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "log_index bigint, token string")
    got = {r.column_name: r for r in Q.column_profile(df, ["log_index", "token", "chain"]).collect()}
    assert got["token"].null_ratio == 0.5 and got["log_index"].null_ratio == 0.0
    assert got["chain"].present is False and got["chain"].null_ratio is None and got["chain"].rows == 2

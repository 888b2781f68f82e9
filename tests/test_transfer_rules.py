"""Golden rows for standardization, labeling, classification and flows."""

import datetime as dt

import pytest
from pyspark.sql import Row

from stablewatch.plans import transfers as TR

ZERO = "0x" + "0" * 40
USDC = "0x00000000000000000000000000000000000000c1"
DAI = "0x00000000000000000000000000000000000000d1"

RAW_SCHEMA = (
    "block_timestamp timestamp, transaction_hash string, log_index bigint, token_address string, "
    "from_address string, to_address string, value string, block_number bigint"
)


@pytest.fixture()
def tokens(spark):
    return spark.createDataFrame(
        [("usdc", USDC.upper().replace("0X", "0x"), 6, "usdc_usd"), ("dai", DAI, 18, "dai_usd")],
        "token string, address string, decimals bigint, feed string",
    )


LABELED_SCHEMA = (
    "ts timestamp, chain string, tx_hash string, log_index bigint, token string, token_address string, "
    "from_addr string, to_addr string, amount_raw string, decimals bigint, amount_norm double, block_number bigint, "
    "from_type string, to_type string"
)


def labeled_df(spark, rows):
    return spark.createDataFrame([tuple(r) for r in rows], LABELED_SCHEMA)


def labeled_row(frm, to, ft=None, tt=None):
    return Row(
        ts=dt.datetime(2024, 1, 1), chain="eth", tx_hash="0xt", log_index=1, token="usdc", token_address=USDC,
        from_addr=frm, to_addr=to, amount_raw="1", decimals=6, amount_norm=1e-6, block_number=1,
        from_type=ft, to_type=tt,
    )


CASES = [
    (ZERO, "0xpool", None, "DEX_POOL", "MINT", "ISSUER_OUT"),
    ("0xcex", ZERO, "CEX", None, "BURN", "ISSUER_IN"),
    (ZERO, None, None, None, "MINT", "ISSUER_OUT"),
    (ZERO, ZERO, None, None, "DIRECT_TRANSFER", "P2P"),
    ("0xiss", "0xnone", "ISSUER", None, "DIRECT_TRANSFER", "P2P"),
    ("0xpool", "0xrouter", "DEX_POOL", "DEX_ROUTER", "DEX_SWAP", "DEX_IN"),
    ("0xpool", "0xcex", "DEX_POOL", "CEX", "DEX_SWAP", "DEX_OUT"),
    ("0xcex", "0xcex2", "CEX", "CEX", "DIRECT_TRANSFER", "CEX_IN"),
    ("0xcex", "0xnone", "CEX", None, "DIRECT_TRANSFER", "CEX_OUT"),
    ("0xa", "0xb", "cex", "dex_pool", "DIRECT_TRANSFER", "P2P"),
]


def test_classification_rules(spark):
    rows = [labeled_row(f, t, ft, tt) for f, t, ft, tt, _, _ in CASES]
    df = labeled_df(spark, rows)
    got = [(r.category, r.direction) for r in TR.classify(df).collect()]
    assert got == [(c, d) for *_, c, d in CASES]


def test_classify_empty_input(spark):
    df = labeled_df(spark, [labeled_row("0xa", "0xb")]).limit(0)
    assert TR.classify(df).count() == 0


def test_standardize_amounts_case_and_rejects(spark, tokens):
    ts = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame(
        [
            (ts, "0x1", 0, USDC, "0xAB", "0xCD", "1500000", 1),
            (ts, "0x2", 1, DAI.upper().replace("0X", "0x"), "0xab", None, "2500000000000000000", 1),
            (ts, "0x3", 2, USDC, "0xab", "0xcd", "0x12", 1),
            (ts, "0x4", 3, USDC, "0xab", "0xcd", "", 1),
            (None, "0x5", 4, USDC, None, "0xcd", None, 1),
            (ts, "0x6", 5, "0xunknown", "0xab", "0xcd", "5", 1),
            (ts, "0x7", 6, USDC, "0xab", "0xcd", "-1.5e6", 1),
        ],
        RAW_SCHEMA,
    )
    std = {r.tx_hash: r for r in TR.standardize(raw, tokens).collect()}
    assert std["0x1"].amount_norm == 1.5 and std["0x1"].from_addr == "0xab" and std["0x1"].token == "usdc"
    assert std["0x2"].amount_norm == 2.5 and std["0x2"].token_address == DAI and std["0x2"].to_addr is None
    assert std["0x3"].amount_norm is None and std["0x4"].amount_norm is None
    assert std["0x5"].ts is None and std["0x5"].from_addr is None and std["0x5"].amount_norm is None
    assert std["0x7"].amount_norm == -1.5
    assert "0x6" not in std
    rej = TR.rejects(raw, tokens).collect()
    assert [r.transaction_hash for r in rej] == ["0x6"] and rej[0].reject_reason == "unknown_decimals"
    assert len(std) + len(rej) == raw.count()


def test_standardize_requires_columns(spark, tokens):
    raw = spark.createDataFrame([("0x1", 1)], "transaction_hash string, block_number bigint")
    with pytest.raises(ValueError):
        TR.standardize(raw, tokens)


def test_extract_keeps_tracked_from_start(spark, tokens):
    raw = spark.createDataFrame(
        [
            (dt.datetime(2022, 12, 31, 23, 59), "0x1", 0, USDC, "0xa", "0xb", "1", 1),
            (dt.datetime(2023, 1, 1), "0x2", 0, USDC.upper().replace("0X", "0x"), "0xa", "0xb", "1", 1),
            (None, "0x3", 0, USDC, "0xa", "0xb", "1", 1),
            (dt.datetime(2024, 1, 1), "0x4", 0, "0xother", "0xa", "0xb", "1", 1),
            (dt.datetime(2024, 1, 1), "0x2", 0, USDC, "0xa", "0xb", "1", 1),
        ],
        RAW_SCHEMA,
    )
    out = TR.extract_transfers(raw, tokens).collect()
    assert sorted(r.tx_hash for r in out) == ["0x2", "0x2"]
    assert out[0].ts == dt.datetime(2023, 1, 1) or out[1].ts == dt.datetime(2023, 1, 1)


def test_label_dimension_one_row_per_address(spark):
    # Made-up labels: one address twice in two letter cases with conflicting types.
    labels = spark.createDataFrame(
        [
            ("0xAA", "HOT_1", "manual", "DEX_POOL"),
            ("0xaa", "HOT_2", "community", "CEX"),
            ("0xbb ", "X", "manual", None),
            ("0xcc", "CEX", "manual", None),
            ("0xcc", "CEX", "manual", None),
        ],
        "address string, label string, source string, type string",
    )
    dim = {r.address_key: r for r in TR.address_label_dimension(labels).collect()}
    assert dim["0xaa"].entity_type == "CEX" and dim["0xaa"].label_rows == 2
    assert "0xbb " in dim and dim["0xcc"].entity_type == "CEX" and dim["0xcc"].label_rows == 2
    std = labeled_df(spark, [labeled_row("0xaa", "0xbb")]).drop("from_type", "to_type")
    out = TR.label_transfers(std, TR.address_label_dimension(labels)).collect()
    assert len(out) == 1 and out[0].from_type == "CEX" and out[0].to_type is None


def test_daily_flows_count_transactions_once_and_merge_adds(spark):
    a = labeled_row("0xa", "0xb").asDict()
    rows = [dict(a, log_index=1, amount_norm=1.0, block_number=2), dict(a, log_index=2, amount_norm=2.0, block_number=3)]
    classified = TR.classify(labeled_df(spark, [Row(**r) for r in rows]))
    flows = TR.daily_flows(classified).collect()
    assert len(flows) == 1 and flows[0].tx_count == 1 and flows[0].total_amount == 3.0
    prev = TR.daily_flows(classified.where("block_number % 2 = 0"))
    part = TR.daily_flows(classified.where("block_number % 2 = 1"))
    merged = TR.merge_daily_flows(prev, part).collect()
    assert merged[0].tx_count == 2 and merged[0].total_amount == 3.0


def test_daily_flows_all_null_amounts_sum_to_zero(spark):
    a = labeled_row("0xa", "0xb").asDict()
    df = labeled_df(spark, [Row(**dict(a, amount_norm=None))])
    out = TR.daily_flows(TR.classify(df)).collect()
    assert out[0].total_amount == 0.0

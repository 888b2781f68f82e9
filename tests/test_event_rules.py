"""Golden rows for freeze timelines, oracle prices, swap decoding and block lookups."""

import datetime as dt
from decimal import Decimal

import pytest

from stablewatch.plans import blocks as B
from stablewatch.plans import features as FT
from stablewatch.plans import freeze as FZ
from stablewatch.plans import oracle as O
from stablewatch.plans import swaps as SW

EV_SCHEMA = (
    "token string, event_sig string, subject string, block_number bigint, block_timestamp_utc timestamp, "
    "tx_hash string, log_index bigint, action string"
)
T0 = dt.datetime(2024, 1, 1)


def events(spark, rows):
    return spark.createDataFrame(
        [("0xusdc", "0xsig", subj, b, T0 + dt.timedelta(seconds=12 * b), f"0x{b}{li}", li, act) for subj, b, li, act in rows],
        EV_SCHEMA,
    )


def test_freeze_timeline_and_snapshot(spark):
    ev = events(spark, [("0xs", 100, 1, "blacklist_on"), ("0xs", 200, 1, "blacklist_off"), ("0xs", 300, 1, "blacklist_on"), ("0xs", 150, 1, "other")])
    tl = sorted((r.from_block, r.to_block_excl, r.is_blacklisted) for r in FZ.freeze_timeline(ev).collect())
    assert tl == [(100, 200, True), (200, 300, False), (300, None, True)]
    pol = ev.withColumnRenamed("event_sig", "topic0")
    ptl = sorted((r.from_block, r.to_block_excl, r.is_on) for r in FZ.freeze_policy_timeline(pol).collect())
    assert ptl == [(100, 300, True), (200, None, False), (300, None, True)]
    snap = FZ.freeze_snapshot(ev).collect()
    assert [(r.is_blacklisted, r.last_update_block) for r in snap] == [(True, 300)]


def test_same_block_on_off_is_zero_length_and_off(spark):
    ev = events(spark, [("0xs", 100, 1, "blacklist_on"), ("0xs", 100, 2, "blacklist_off"), (None, 5, 1, "blacklist_on")])
    tl = sorted(((r.subject or ""), r.from_block, r.log_index, r.to_block_excl) for r in FZ.freeze_timeline(ev).collect())
    assert tl == [("", 5, 1, None), ("0xs", 100, 1, 100), ("0xs", 100, 2, None)]
    snap = {r.subject: r.is_blacklisted for r in FZ.freeze_snapshot(ev).collect()}
    assert snap == {"0xs": False, None: True}


def test_frozen_state_and_event_flags(spark):
    ev = events(spark, [("0xs", 100, 1, "blacklist_on"), ("0xs", 200, 1, "blacklist_off")])
    tl = FZ.freeze_timeline(ev)
    tr = spark.createDataFrame(
        [(f"0x{b}", 1, b, "usdc", "0xusdc", "0xs", "0xo") for b in (99, 100, 150, 200, 250)]
        + [("0xn", 1, 150, "usdc", "0xusdc", None, "0xs")],
        "tx_hash string, log_index bigint, block_number bigint, token string, token_address string, from_addr string, to_addr string",
    )
    st = {(r.tx_hash, r.block_number): (r.from_frozen, r.to_frozen) for r in FZ.transfer_frozen_state(tr, tl).collect()}
    assert st[("0x99", 99)] == (False, False) and st[("0x100", 100)] == (True, False)
    assert st[("0x150", 150)] == (True, False) and st[("0x200", 200)] == (False, False)
    assert st[("0xn", 150)] == (False, True)
    extract = ev.select(
        "block_number", "log_index", "tx_hash", "block_timestamp_utc",
        ev.token.alias("token_contract"), ev.event_sig, ev.subject.alias("subject_address"),
    )
    flags = {r.block_number: r.freeze_event_risk for r in FT.freeze_event_flags(tr.where("from_addr is not null"), extract).collect()}
    assert flags == {99: False, 100: True, 150: True, 200: True, 250: True}


RAW_ALL = (
    "feed_address string, block_number bigint, block_timestamp_utc timestamp, tx_hash string, log_index bigint, "
    "topic0 string, data string, data_bytes binary"
)


def word(v):
    return format(v % (1 << 256), "064x")


def test_oracle_price_scaling(spark):
    feeds = spark.createDataFrame([("0xAGG", "usdc_usd", "0xp", 8)], "aggregator string, symbol string, proxy string, decimals bigint")
    data = ["0x" + word(88_000_000), "0x" + word(-5) + word(1700000000), "0x" + "00" * 31, "0x"]
    raw = spark.createDataFrame(
        [("0xagg" if i < 3 else "0xother", i, T0, f"0x{i}", 1, "0xt", d, bytes.fromhex(d[2:])) for i, d in enumerate(data)]
        + [("0xother", 9, T0, "0x9", 1, "0xt", "0x" + word(123_456_789_012), bytes.fromhex(word(123_456_789_012)))],
        RAW_ALL,
    )
    out = {r.tx_hash: r for r in O.oracle_prices(raw, feeds).collect()}
    assert out["0x0"].price_scaled == Decimal("0.88") and out["0x0"].updated_at_raw is None
    assert out["0x1"].answer_raw == Decimal(-5) and out["0x1"].updated_at_raw == Decimal(1700000000)
    assert "0x2" not in out and "0x3" not in out
    assert out["0x9"].symbol is None and out["0x9"].price_scaled == Decimal("1234.56789012")


def test_peg_deviation_point_in_time(spark):
    prices = spark.createDataFrame(
        [("usdc_usd", T0 + dt.timedelta(hours=10), 10, 1, Decimal("1.000000000")), ("usdc_usd", T0 + dt.timedelta(hours=11), 11, 1, Decimal("0.880000000"))],
        "symbol string, block_timestamp_utc timestamp, block_number bigint, log_index bigint, price_scaled decimal(38,9)",
    )
    tokens = spark.createDataFrame([("usdc", "0xUSDC", 6, "usdc_usd")], "token string, address string, decimals bigint, feed string")
    tr = spark.createDataFrame(
        [(f"0x{m}", T0 + dt.timedelta(minutes=m), "0xusdc") for m in (599, 630, 660)], "tx_hash string, ts timestamp, token_address string"
    )
    out = {r.tx_hash: r.oracle_deviation_bps for r in FT.transfer_peg_deviation(tr, tokens, prices).collect()}
    assert out == {"0x599": None, "0x630": Decimal("0"), "0x660": Decimal("1200")}


SWAP_SCHEMA = "pool_address string, block_number bigint, block_timestamp_utc timestamp, tx_hash string, log_index bigint, topics array<string>, data string"


def test_decode_swaps_and_usd(spark):
    data = "0x" + word(-2_500_000_000) + word(10**18) + word(20_000 * 2**96) + word(5) + word(-7)
    short = "0x" + word(1) + word(2)
    big = "0x" + word(10**38) + word(1) + word(1) + word(1) + word(1)
    sw = spark.createDataFrame(
        [("0xpool", 1, T0, "0xs1", 1, None, data), ("0xpool", 2, T0, "0xs2", 1, None, short), ("0xpool", 3, T0, "0xs3", 1, None, big)],
        SWAP_SCHEMA,
    )
    dec = {r.tx_hash: r for r in SW.decode_swaps(sw).collect()}
    r = dec["0xs1"]
    assert (r.amount0, r.amount1, r.tick, r.overflow) == (Decimal(-2_500_000_000), Decimal(10**18), Decimal(-7), False)
    assert r.price_token1_per_token0 == pytest.approx(4e8)
    assert dec["0xs2"].sqrt_price_x96 is None and dec["0xs2"].overflow is False and dec["0xs2"].price_token1_per_token0 is None
    assert dec["0xs3"].amount0 is None and dec["0xs3"].overflow is True
    tokens = spark.createDataFrame(
        [("usdc", "0xUSDC", 6, "usdc_usd"), ("weth", "0xWETH", 18, "eth_usd")], "token string, address string, decimals bigint, feed string"
    )
    pools = spark.createDataFrame([("usdc_eth", "0xPOOL", 500, "USDC", 6, "ETH", 18)], "source_key string, address string, fee bigint, token0 string, decimals0 bigint, token1 string, decimals1 bigint")
    wl = SW.pool_whitelist(pools, tokens)
    adj = SW.swap_prices_adjusted(SW.decode_swaps(sw), wl).where("tx_hash = '0xs1'").first()
    assert adj.price_t1_over_t0 == pytest.approx(0.0004)
    prices = spark.createDataFrame(
        [("usdc_usd", T0, 0, 0, Decimal("0.88")), ("eth_usd", T0 - dt.timedelta(days=1), 0, 0, Decimal("2500"))],
        "symbol string, block_timestamp_utc timestamp, block_number bigint, log_index bigint, price_scaled decimal(38,9)",
    )
    usd = SW.swaps_usd(SW.decode_swaps(sw).where("tx_hash = '0xs1'"), wl, tokens, prices).first()
    assert usd.amount0_usd == pytest.approx(-2200) and usd.amount1_usd == pytest.approx(2500)
    assert usd.notional_usd == pytest.approx(4700)
    no_eth = SW.swaps_usd(SW.decode_swaps(sw).where("tx_hash = '0xs1'"), wl, tokens, prices.where("symbol = 'usdc_usd'")).first()
    assert no_eth.notional_usd is None


def test_empty_whitelist_is_an_error(spark):
    tokens = spark.createDataFrame([("usdc", "0xUSDC", 6, "usdc_usd")], "token string, address string, decimals bigint, feed string")
    pools = spark.createDataFrame([("x", None, 1, "USDC", 6, "ZZZ", 18)], "source_key string, address string, fee bigint, token0 string, decimals0 bigint, token1 string, decimals1 bigint")
    with pytest.raises(SW.EmptyWhitelistError):
        SW.require_nonempty(SW.pool_whitelist(pools, tokens))


def test_block_lookups(spark):
    blocks = spark.createDataFrame([(1, T0), (2, T0 + dt.timedelta(seconds=12))], "number bigint, timestamp timestamp")
    probes = spark.createDataFrame([(T0 + dt.timedelta(seconds=s),) for s in (-1, 6, 11, 12)], "probe_ts timestamp")
    dim = blocks.select(blocks.number.alias("block_number"), blocks.timestamp.alias("block_timestamp_utc"))
    before = sorted((r.probe_ts, r.block_number) for r in B.block_at_or_before(probes, dim).collect())
    assert [b for _, b in before] == [None, 1, 1, 2]
    near = sorted((r.probe_ts, r.block_number, r.distance_seconds) for r in B.nearest_block(probes, blocks).collect())
    assert [(b, d) for _, b, d in near] == [(1, 1), (1, 6), (2, 1), (2, 0)]

"""256-bit word decoding against Python integers."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stablewatch.functions import hexwords as hw
from stablewatch.plans import logs as L

LIMIT = 10**38


def to_word(v: int) -> str:
    return format(v % (1 << 256), "064x")


def expected(v: int):
    return Decimal(v) if abs(v) < LIMIT else None


def decode(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    out = df.select(
        hw.signed_word(F.col("w")).alias("s"),
        hw.unsigned_word(F.col("w")).alias("u"),
        hw.unsigned_word_double(F.col("w")).alias("d"),
    ).collect()
    return out


BOUNDARIES = [0, 1, -1, LIMIT - 1, -(LIMIT - 1), LIMIT, -LIMIT, (1 << 255) - 1, -(1 << 255), 2**127, -(2**127)]


def test_boundaries(spark):
    rows = decode(spark, [to_word(v) for v in BOUNDARIES])
    for v, r in zip(BOUNDARIES, rows):
        assert r.s == expected(v), v
        u = v % (1 << 256)
        assert r.u == (Decimal(u) if u < LIMIT else None), v


def test_all_f_word(spark):
    r = decode(spark, ["f" * 64])[0]
    assert r.s == Decimal(-1) and r.u is None
    assert abs(r.d - float(2**256 - 1)) / 2**256 < 1e-12


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(1 << 255), max_value=(1 << 255) - 1), min_size=1, max_size=40))
def test_signed_matches_python(spark, values):
    rows = decode(spark, [to_word(v) for v in values])
    assert [r.s for r in rows] == [expected(v) for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=(1 << 256) - 1), min_size=1, max_size=40))
def test_unsigned_matches_python(spark, values):
    rows = decode(spark, [to_word(v) for v in values])
    assert [r.u for r in rows] == [Decimal(v) if v < LIMIT else None for v in values]
    for v, r in zip(values, rows):
        assert abs(r.d - float(v)) <= max(1.0, float(v) * 1e-12)


def test_payload_words_and_invalid_payloads(spark):
    df = spark.createDataFrame(
        [("0x" + "00" * 32 + "ff" * 32 + "abc",), ("0x",), (None,), ("0xzz",), ("0X" + "0" * 64,), ("0x" + "A" * 64,)],
        "data string",
    )
    out = df.select(hw.word(hw.payload_hex(F.col("data")), 0).alias("w0"), hw.word(hw.payload_hex(F.col("data")), 1).alias("w1")).collect()
    assert out[0].w0 == "0" * 64 and out[0].w1 == "f" * 64
    assert all(r.w0 is None for r in out[1:5])
    assert out[5].w0 == "a" * 64


def test_log_words_exact_text(spark):
    # Made-up payloads: two complete words plus a partial third, and junk.
    words = [(1 << 256) - 1, 10**50]
    data = "0x" + "".join(to_word(w) for w in words) + "1234"
    logs = spark.createDataFrame(
        [
            ("0xa", 1, None, "0xt1", 1, ["0x1"], data),
            ("0xa", 1, None, "0xt1", 1, ["0x1"], data),
            ("0xa", 1, None, "0xt2", 2, None, "0xnothex"),
            ("0xa", 1, None, "0xt3", 3, None, None),
        ],
        "address string, block_number bigint, block_timestamp timestamp, transaction_hash string, log_index bigint, topics array<string>, data string",
    )
    out = sorted(L.log_words(logs).collect(), key=lambda r: r.word_index)
    assert [(r.tx_hash, r.word_index) for r in out] == [("0xt1", 0), ("0xt1", 1)]
    assert out[0].unsigned_value == str((1 << 256) - 1) and out[0].signed_value == "-1"
    assert out[1].unsigned_value == str(10**50) and out[1].signed_value == str(10**50)


def test_decode_fields_reads_topics_and_words(spark):
    # Made-up log: the subject address in topic 1, an amount in topic 2, two payload words.
    subject = "0x" + "ab" * 20
    topics = ["0x" + "11" * 32, "0x" + "0" * 24 + subject[2:].upper(), "0x" + to_word(-3)]
    df = spark.createDataFrame(
        [(topics, "0x" + to_word(7) + to_word(10**38)), (topics[:1], None)], "topics array<string>, data string"
    )
    layout = {
        "subject": ("topic", 1, "address"),
        "delta": ("topic", 2, "signed"),
        "first": ("word", 0, "unsigned"),
        "second": ("word", 1, "unsigned"),
    }
    a, b = hw.decode_fields(df, layout).collect()
    assert (a.subject, a.delta, a.first, a.second, a.overflow) == (subject, Decimal(-3), Decimal(7), None, True)
    assert (b.subject, b.delta, b.first, b.overflow) == (None, None, None, False)


def test_long_decimals_keep_every_digit(spark):
    from stablewatch.plans.oracle import deviation_bps

    prices = ["12000000000000000000000000000.123456789", "0.999999999", "1", None, "-3.5"]
    df = spark.createDataFrame([(p,) for p in prices], "p string").select(deviation_bps(F.col("p").cast("decimal(38,9)")).alias("d"))
    expected = ["119999999999999999999999999991234.56789", "0.00001", "0", None, "45000"]
    assert [r.d for r in df.collect()] == [e if e is None else Decimal(e) for e in expected]

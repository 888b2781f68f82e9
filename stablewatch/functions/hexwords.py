"""Decoding of 32-byte words out of ``0x``-prefixed hex payloads.

Word ``n`` of a payload is hex digits ``[64n, 64n+64)`` after the ``0x``.
Spark decimals stop at 38 digits, so a word decodes to ``decimal(38,0)`` when
its magnitude is below 10^38 and to NULL otherwise, with an overflow flag.
The recipe splits a word into 16-digit halves that ``conv`` can read as
unsigned 64-bit values and combines them with overflow-checked arithmetic;
negative two's-complement words are decoded through their bitwise inverse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_64 = 18446744073709551616
TWO_POW_96 = float(2**96)
_HEX_DIGITS = "0123456789abcdef"
_INVERTED = "fedcba9876543210"
HEX_PAYLOAD = r"^0x[0-9a-fA-F]*$"


def payload_hex(data: Column) -> Column:
    """Lower-cased hex digits after '0x'; NULL when data is NULL or not '0x' + hex."""
    return F.when(data.rlike(HEX_PAYLOAD), F.lower(F.substring(data, 3, 1 << 30)))


def word(hex_digits: Column, n: int) -> Column:
    """The n-th 64-digit word; NULL when the payload is too short for it."""
    start = 64 * n + 1
    return F.when(F.length(hex_digits) >= start + 63, F.substring(hex_digits, start, 64))


def _u128_low(w: Column) -> Column:
    """Unsigned value of the low 32 digits of a word as decimal(38,0); NULL when
    it does not fit."""
    hi = F.conv(F.substring(w, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(w, 49, 16), 16, 10).cast("decimal(20,0)")
    prod = F.try_multiply(hi, F.lit(str(TWO_POW_64)).cast("decimal(20,0)"))
    return F.try_add(prod, lo).try_cast("decimal(38,0)")


def unsigned_word(w: Column) -> Column:
    """A word read as an unsigned integer, as decimal(38,0); NULL when the word
    is NULL or the value is 10^38 or more."""
    fits = F.substring(w, 1, 32) == F.lit("0" * 32)
    return F.when(w.isNotNull() & fits, _u128_low(w))


def signed_word(w: Column) -> Column:
    """A word read as a two's-complement signed integer, as decimal(38,0); NULL
    when the word is NULL or the magnitude is 10^38 or more."""
    negative = F.substring(w, 1, 1).isin(*list("89abcdef"))
    inverted = F.translate(w, _HEX_DIGITS, _INVERTED)
    neg_value = F.try_subtract(F.lit(-1).cast("decimal(38,0)"), unsigned_word(inverted))
    return F.when(w.isNull(), F.lit(None).cast("decimal(38,0)")).when(negative, neg_value.try_cast("decimal(38,0)")).otherwise(unsigned_word(w))


def word_overflows(w: Column, decoded: Column) -> Column:
    """True when a present word did not fit decimal(38,0)."""
    return w.isNotNull() & decoded.isNull()


def unsigned_word_double(w: Column) -> Column:
    """A full 256-bit unsigned word as a double (about 15 significant digits),
    from its four 64-bit parts; survives values past 10^38."""
    parts = [F.conv(F.substring(w, 1 + 16 * i, 16), 16, 10).cast("double") for i in range(4)]
    scale = [2.0**192, 2.0**128, 2.0**64, 1.0]
    total = parts[0] * F.lit(scale[0])
    for p, s in zip(parts[1:], scale[1:]):
        total = total + p * F.lit(s)
    return F.when(w.isNotNull(), total)


def sqrt_price_ratio(w: Column) -> Column:
    """(sqrtPriceX96 / 2^96)^2 in doubles from the full unsigned word."""
    root = unsigned_word_double(w) / F.lit(TWO_POW_96)
    return root * root


def complete_words(hex_digits: Column) -> Column:
    """Array of the payload's complete 64-digit words (a trailing partial word
    is ignored); empty for an empty payload."""
    n = F.floor(F.length(hex_digits) / 64).cast("int")
    return F.when(
        n > 0,
        F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.substring(hex_digits, i * 64 + 1, 64)),
    ).otherwise(F.array().cast("array<string>"))


def decode_fields(df: DataFrame, layout: dict[str, tuple[str, int, str]], data_col: str = "data", topics_col: str = "topics") -> DataFrame:
    """Add one column per ``layout`` entry and an ``overflow`` flag.

    Entries are ``name -> (source, index, kind)``: source ``"word"`` reads
    payload word ``index`` as ``"signed"`` or ``"unsigned"`` decimal(38,0);
    source ``"topic"`` reads topic ``index`` as an ``"address"`` (last 20
    bytes) or as a ``"signed"``/``"unsigned"`` word.  A NULL, non-hex or
    short payload gives NULL fields; ``overflow`` is true when a present word
    did not fit decimal(38,0).
    """
    from stablewatch.functions.text import address_from_topic

    hexd = payload_hex(F.col(data_col))
    over = F.lit(False)
    out = df
    for name, (source, index, kind) in layout.items():
        if source == "word":
            w = word(hexd, index)
        elif source == "topic":
            t = F.get(F.col(topics_col), index)
            if kind == "address":
                out = out.withColumn(name, address_from_topic(t))
                continue
            w = F.when(t.rlike(r"^0x[0-9a-fA-F]{64}$"), F.lower(F.substring(t, 3, 64)))
        else:
            raise ValueError(f"unknown field source {source!r}")
        value = signed_word(w) if kind == "signed" else unsigned_word(w)
        out = out.withColumn(name, value)
        over = over | word_overflows(w, F.col(name))
    return out.withColumn("overflow", over)

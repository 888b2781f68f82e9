"""Exchange-pool swaps: pool whitelist, payload decoding, prices, USD values
and pool state.

Swaps are the second-largest fact (millions of rows) and one pool can carry
40 % of them; nothing here groups by pool before a map-side combine, and the
pool and token lookups are tiny broadcasts.  USD valuation uses the bucketed
as-of join, so swaps are never paired with every earlier price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions import hexwords as hw
from stablewatch.functions.text import ascii_lower
from stablewatch.operators.asof import asof_join
from stablewatch.operators.lookup import bounded_broadcast, materialize
from stablewatch.operators.windows import top_k
from stablewatch.plans import logs as L
from stablewatch.plans import oracle as O
from stablewatch.plans.inputs import Inputs
from stablewatch.plans.transfers import token_dimension
from stablewatch.sources import sinks

DECODED_COLUMNS = [
    "pool",
    "block_number",
    "block_timestamp_utc",
    "tx_hash",
    "log_index",
    "amount0",
    "amount1",
    "sqrt_price_x96",
    "liquidity",
    "tick",
    "overflow",
    "price_token1_per_token0",
]


# Payload layout of a Swap log: word index and signedness of each field.
SWAP_LAYOUT = {
    "amount0": ("word", 0, "signed"),
    "amount1": ("word", 1, "signed"),
    "sqrt_price_x96": ("word", 2, "unsigned"),
    "liquidity": ("word", 3, "unsigned"),
    "tick": ("word", 4, "signed"),
}


class EmptyWhitelistError(ValueError):
    """No configured pool could be resolved."""


def pool_whitelist(pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Resolve the hand-written pool list: symbols case-insensitively against
    the token registry (ETH means weth), ``0x`` values as addresses; drop pools
    without an address or with an unresolved token."""
    dim = token_dimension(tokens)
    by_symbol = dim.select(F.upper("token").alias("_sym"), F.col("token_address").alias("_addr"), F.col("token").alias("_tok"))
    by_address = dim.select(F.col("token_address").alias("_a2"), F.col("token").alias("_tok2"))

    def resolve(df: DataFrame, leg: str) -> DataFrame:
        sym = F.upper(F.col(leg))
        key = F.when(sym == "ETH", F.lit("WETH")).otherwise(sym)
        s = by_symbol.select(*[F.col(c).alias(f"{c}_{leg}") for c in by_symbol.columns])
        a = by_address.select(*[F.col(c).alias(f"{c}_{leg}") for c in by_address.columns])
        df = df.join(F.broadcast(s), key == F.col(f"_sym_{leg}"), "left")
        is_addr = F.col(leg).startswith("0x")
        df = df.withColumn(f"{leg}_addr", F.when(is_addr, ascii_lower(leg)).otherwise(F.col(f"_addr_{leg}")))
        df = df.join(F.broadcast(a), F.col(f"{leg}_addr") == F.col(f"_a2_{leg}"), "left")
        return df.withColumn(f"{leg}_symbol", F.coalesce(F.col(f"_tok2_{leg}"), F.col(f"_tok_{leg}")))

    p = pools.where(F.col("address").isNotNull() & (F.trim("address") != ""))
    p = resolve(resolve(p, "token0"), "token1")
    p = p.where(F.col("token0_addr").isNotNull() & F.col("token1_addr").isNotNull())
    stable = F.coalesce(
        F.col("token0_symbol").isin(*config.TRACKED_TOKENS) & F.col("token1_symbol").isin(*config.TRACKED_TOKENS),
        F.lit(False),
    )
    return p.select(
        ascii_lower("address").alias("pool"),
        "source_key",
        F.col("token0_addr").alias("token0"),
        F.col("token1_addr").alias("token1"),
        F.coalesce(F.col("fee"), F.lit(0)).cast("bigint").alias("fee_tier"),
        F.coalesce(F.col("decimals0"), F.lit(18)).cast("bigint").alias("decimals0"),
        F.coalesce(F.col("decimals1"), F.lit(18)).cast("bigint").alias("decimals1"),
        stable.alias("is_stable_pool"),
    )


def one_per_pool(whitelist: DataFrame) -> DataFrame:
    """The hand-written list may name a pool twice; the row with the smallest
    source key counts, so a join never repeats a swap."""
    others = [c for c in whitelist.columns if c not in ("pool", "source_key")]
    first = whitelist.groupBy("pool").agg(F.min_by(F.struct(*others), "source_key").alias("_row"))
    return first.select("pool", "_row.*")


def require_nonempty(whitelist: DataFrame) -> DataFrame:
    if whitelist.limit(1).count() == 0:
        raise EmptyWhitelistError("no configured pool resolved to a pool and two token addresses")
    return whitelist


def decode_swaps(swap_logs: DataFrame) -> DataFrame:
    """Words 0-4 of the payload: amount0, amount1 (signed), sqrtPriceX96,
    liquidity (unsigned), tick (signed).  Fields of 10^38 or more are NULL and
    set ``overflow``; short payloads keep NULL fields.  The price ratio is
    computed in doubles from the full square-root price word."""
    df = hw.decode_fields(swap_logs, SWAP_LAYOUT)
    price = hw.sqrt_price_ratio(hw.word(hw.payload_hex(F.col("data")), 2))
    df = df.withColumn("price_token1_per_token0", price)
    return df.withColumnRenamed("pool_address", "pool").select(*DECODED_COLUMNS)


def swap_prices_adjusted(decoded: DataFrame, whitelist: DataFrame) -> DataFrame:
    wl = bounded_broadcast(one_per_pool(whitelist).select("pool", "decimals0", "decimals1"))
    return decoded.join(wl, "pool", "inner").select(
        "pool",
        "tx_hash",
        "log_index",
        "block_timestamp_utc",
        "price_token1_per_token0",
        (F.col("price_token1_per_token0") * F.pow(F.lit(10.0), F.col("decimals0") - F.col("decimals1"))).alias(
            "price_t1_over_t0"
        ),
    )


def stable_pool_swaps(decoded: DataFrame, whitelist: DataFrame) -> DataFrame:
    stable = whitelist.where(F.col("is_stable_pool")).select("pool")
    return decoded.join(bounded_broadcast(stable), "pool", "left_semi").select(*DECODED_COLUMNS)


def swaps_usd(decoded: DataFrame, whitelist: DataFrame, tokens: DataFrame, prices: DataFrame) -> DataFrame:
    """Dollar value of both legs of each whitelisted-pool swap with the latest
    oracle price at or before the swap; the notional adds both legs."""
    dim = token_dimension(tokens)
    legs = one_per_pool(whitelist).select("pool", "token0", "token1")
    for leg in ("0", "1"):
        d = dim.select(
            F.col("token_address").alias(f"_ta{leg}"),
            F.col("feed").alias(f"feed{leg}"),
            F.col("decimals").alias(f"tdec{leg}"),
        )
        legs = legs.join(F.broadcast(d), F.col(f"token{leg}") == F.col(f"_ta{leg}"), "left")
    legs = legs.select(
        "pool", "feed0", "feed1", F.coalesce("tdec0", F.lit(18)).alias("dec0"), F.coalesce("tdec1", F.lit(18)).alias("dec1")
    )
    swaps = decoded.join(bounded_broadcast(legs), "pool", "inner")
    p = prices.select("symbol", "block_timestamp_utc", "block_number", "log_index", "price_scaled")
    p = materialize(p)
    for leg in ("0", "1"):
        swaps = asof_join(
            swaps,
            p,
            f"feed{leg}",
            "block_timestamp_utc",
            "symbol",
            "block_timestamp_utc",
            ["block_number", "log_index"],
            {f"token{leg}_price_usd": "price_scaled"},
        )
    out = swaps
    for leg in ("0", "1"):
        norm = F.col(f"amount{leg}").cast("double") / F.pow(F.lit(10.0), F.col(f"dec{leg}"))
        out = out.withColumn(f"amount{leg}_norm", norm).withColumn(
            f"amount{leg}_usd", F.col(f"amount{leg}_norm") * F.col(f"token{leg}_price_usd").cast("double")
        )
    notional = F.abs("amount0_norm") * F.col("token0_price_usd").cast("double") + F.abs("amount1_norm") * F.col(
        "token1_price_usd"
    ).cast("double")
    return out.select(
        "pool",
        "block_timestamp_utc",
        "tx_hash",
        "log_index",
        "amount0",
        "amount1",
        "price_token1_per_token0",
        "token0_price_usd",
        "token1_price_usd",
        "amount0_norm",
        "amount1_norm",
        "amount0_usd",
        "amount1_usd",
        notional.alias("notional_usd"),
    )


def dex_oracle_spread(decoded: DataFrame, whitelist: DataFrame, tokens: DataFrame, rounds: DataFrame) -> DataFrame:
    """How far each swap's pool price lies from the oracle price at its time, in
    basis points: ``pool_price, oracle_price, spread_bps``.

    Both prices say how much of token1 one token0 is worth. The oracle price is
    the ratio of the newest known dollar prices at or before the swap; it is
    NULL if one is missing or the divisor is 0."""
    feeds = F.broadcast(token_dimension(tokens).select("token_address", "feed"))
    pools = one_per_pool(whitelist)
    for leg in ("0", "1"):
        feed = feeds.select(F.col("token_address").alias(f"token{leg}"), F.col("feed").alias(f"feed{leg}"))
        pools = pools.join(feed, f"token{leg}", "left")
    pools = pools.select("pool", "feed0", "feed1", F.pow(F.lit(10.0), F.col("decimals0") - F.col("decimals1")).alias("unit"))
    swaps = decoded.join(bounded_broadcast(pools), "pool")
    known = materialize(rounds.where(F.col("price_scaled").isNotNull()).select("symbol", "block_timestamp_utc", "block_number", "log_index", "price_scaled"))
    for leg in ("0", "1"):
        newest = {f"usd{leg}": "price_scaled"}
        swaps = asof_join(swaps, known, f"feed{leg}", "block_timestamp_utc", "symbol", "block_timestamp_utc", ["block_number", "log_index"], newest)
    oracle_price = F.col("usd0").cast("double") / F.nullif(F.col("usd1").cast("double"), F.lit(0.0))
    return swaps.select(
        "tx_hash",
        "log_index",
        "pool",
        "block_timestamp_utc",
        (F.col("price_token1_per_token0") * F.col("unit")).alias("pool_price"),
        oracle_price.alias("oracle_price"),
    ).withColumn("spread_bps", (F.col("pool_price") / F.nullif("oracle_price", F.lit(0.0)) - 1) * 10000)


def top_pools(logs: DataFrame, event_topics: DataFrame, k: int = 10, start=config.PERIOD_START, end=config.PERIOD_END) -> DataFrame:
    """Pools (any address) by number of Swap logs in the period."""
    topics = L.topic_lookup(event_topics, (config.SWAP_EVENT,)).select("topic0")
    sel = logs.where(L.in_period(F.col("block_timestamp"), start, end)).withColumn("topic0", F.get(F.col("topics"), 0))
    sel = sel.join(bounded_broadcast(topics, bound=event_topics), "topic0", "left_semi")
    counts = sel.groupBy(ascii_lower("address").alias("pool")).agg(F.count(F.lit(1)).alias("swap_count"))
    return top_k(counts, k, [F.col("swap_count").desc(), F.col("pool").asc()]).select(
        "pool", "swap_count", F.col("rank").cast("int")
    )


def latest_swaps(swap_logs: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("block_timestamp_utc").desc(), F.col("block_number").desc(), F.col("log_index").desc()]
    return top_k(swap_logs, k, order).withColumn("rank", F.col("rank").cast("int"))


def pool_state_daily(decoded: DataFrame) -> DataFrame:
    """Per pool and UTC date: swaps and the last observed price, liquidity and tick."""
    d = decoded.withColumn("date", F.to_date("block_timestamp_utc"))
    # One aggregate: the count and the last row (max over (block, log index))
    # combine map-side together, so a hot pool is never gathered in one task.
    last = F.max(F.struct("block_number", "log_index", "sqrt_price_x96", "liquidity", "tick", "price_token1_per_token0"))
    agg = d.groupBy("pool", "date").agg(F.count(F.lit(1)).alias("swaps"), last.alias("_l"))
    return agg.select(
        "pool",
        "date",
        "swaps",
        F.col("_l.sqrt_price_x96").alias("last_sqrt_price_x96"),
        F.col("_l.liquidity").alias("last_liquidity"),
        F.col("_l.tick").alias("last_tick"),
        F.col("_l.price_token1_per_token0").alias("last_price_token1_per_token0"),
    )


def pool_liquidity_percentile(state: DataFrame) -> DataFrame:
    """Percentile of each day's closing liquidity within the pool's own
    history: days with smaller liquidity over (n - 1); 0.0 for a single day."""
    from pyspark.sql import Window

    kept = state.where(F.col("last_liquidity").isNotNull())
    w = Window.partitionBy("pool").orderBy("last_liquidity")
    return kept.select("pool", "date", "last_liquidity", F.percent_rank().over(w).alias("liquidity_pct"))


def decoded_chain(inp: Inputs) -> DataFrame:
    return decode_swaps(L.swap_log_extract(inp.logs, inp.blocks, inp.pools, inp.event_topics))


def whitelist_chain(inp: Inputs) -> DataFrame:
    return pool_whitelist(inp.pools, inp.tokens)


# --- jobs -------------------------------------------------------------------


def pool_whitelist_job(spark: SparkSession, base: str) -> DataFrame:
    """Resolve the pool list, refuse an empty result and write univ3_pool_whitelist."""
    wl = whitelist_chain(Inputs(spark, base))
    stored = sinks.write_and_reload(wl, config.table_path(spark, "univ3_pool_whitelist"))
    return require_nonempty(stored)


def decode_swaps_job(spark: SparkSession, base: str) -> DataFrame:
    return decoded_chain(Inputs(spark, base))


def swap_prices_adjusted_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return swap_prices_adjusted(decoded_chain(inp), require_nonempty(whitelist_chain(inp)))


def stable_pool_swaps_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return stable_pool_swaps(decoded_chain(inp), whitelist_chain(inp))


def swaps_usd_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return swaps_usd(decoded_chain(inp), whitelist_chain(inp), inp.tokens, O.prices_chain(inp))


def dex_oracle_spread_job(spark: SparkSession, base: str) -> DataFrame:
    """Distance of every swap's pool price from the oracle price."""
    inp = Inputs(spark, base)
    return dex_oracle_spread(decoded_chain(inp), whitelist_chain(inp), inp.tokens, O.round_prices_chain(inp))


def top_pools_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return top_pools(inp.logs, inp.event_topics)


def latest_swaps_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return latest_swaps(L.swap_log_extract(inp.logs, inp.blocks, inp.pools, inp.event_topics))


def pool_state_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return pool_state_daily(decoded_chain(Inputs(spark, base)))


def pool_liquidity_percentile_job(spark: SparkSession, base: str) -> DataFrame:
    return pool_liquidity_percentile(pool_state_daily(decoded_chain(Inputs(spark, base))))

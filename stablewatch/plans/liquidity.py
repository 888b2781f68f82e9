"""Liquidity of the exchange pools that trade a token: reserves, depth and the
risk of moving an amount against it.

A pool's state only changes with a swap. Its closing states per step of time
are an aggregate that combines map-side, however busy the pool is; all windows
below run over those, so their size follows the calendar and not the swaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions.hexwords import TWO_POW_96
from stablewatch.operators.asof import asof_join
from stablewatch.plans import swaps as SW
from stablewatch.plans.inputs import Inputs
from stablewatch.plans.transfers import classified_chain
from stablewatch.sources import sinks

STEP_SECONDS = 600


def virtual_reserves(sqrt_price_x96: Column, liquidity: Column, decimals0: Column, decimals1: Column) -> tuple[Column, Column]:
    """Both reserves of a pool at its current price, in whole tokens. NULL when
    price or liquidity is unknown or the price is 0."""
    root = F.nullif(sqrt_price_x96.cast("double") / F.lit(TWO_POW_96), F.lit(0.0))
    depth = F.when(root.isNotNull(), liquidity.cast("double"))
    return depth / root / F.pow(F.lit(10.0), decimals0), depth * root / F.pow(F.lit(10.0), decimals1)


def pool_reserves_daily(state: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Reserves of each whitelisted pool at the close of each day with a swap."""
    pools = F.broadcast(SW.one_per_pool(whitelist).select("pool", "token0", "token1", "decimals0", "decimals1"))
    reserve0, reserve1 = virtual_reserves(F.col("last_sqrt_price_x96"), F.col("last_liquidity"), F.col("decimals0"), F.col("decimals1"))
    return state.join(pools, "pool").select("pool", "date", "token0", "token1", reserve0.alias("reserve0"), reserve1.alias("reserve1"))


def token_depth(decoded: DataFrame, whitelist: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """How much of each token its pools hold together, from ``at`` on:
    ``token_address, at, pool_depth, pools``.

    Each pool counts with its last known reserves. States are closed every
    ``step_seconds`` and count from the end of the step, never earlier.
    """
    step = F.timestamp_seconds((F.floor(F.unix_timestamp("block_timestamp_utc") / step_seconds) + 1) * step_seconds)
    known = decoded.where(F.col("sqrt_price_x96").isNotNull() & (F.col("sqrt_price_x96") > 0) & F.col("liquidity").isNotNull())
    closing = F.max(F.struct("block_timestamp_utc", "block_number", "log_index", "sqrt_price_x96", "liquidity")).alias("last")
    states = known.groupBy("pool", step.alias("at")).agg(closing)
    pools = F.broadcast(SW.one_per_pool(whitelist).select("pool", "token0", "token1", "decimals0", "decimals1"))
    reserves = virtual_reserves(F.col("last.sqrt_price_x96"), F.col("last.liquidity"), F.col("decimals0"), F.col("decimals1"))
    sides = F.array(*[F.struct(F.col(f"token{i}").alias("token_address"), reserves[i].alias("reserve")) for i in (0, 1)])
    held = states.join(pools, "pool").select("pool", "at", F.inline(sides))

    # The sum of all latest states is the running sum of their changes.
    before = F.lag("reserve").over(Window.partitionBy("pool", "token_address").orderBy("at"))
    changes = held.select("token_address", "at", (F.col("reserve") - F.coalesce(before, F.lit(0.0))).alias("change"), before.isNull().cast("int").alias("new"))
    changes = changes.groupBy("token_address", "at").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    so_far = Window.partitionBy("token_address").orderBy("at")
    return changes.select("token_address", "at", F.greatest(F.sum("change").over(so_far), F.lit(0.0)).alias("pool_depth"), F.sum("new").over(so_far).alias("pools"))


def transfer_liquidity_risk(transfers: DataFrame, depth: DataFrame) -> DataFrame:
    """Add ``pool_depth``, ``pools`` and ``liquidity_risk_score``: the share that
    the amount would make up in the token's pools if it were sold into them.

    The score lies between 0 and 1, falls as the pools get deeper, and rests on
    pool states before the transfer alone. It is NULL without an amount, and
    before any pool of the token has been seen.
    """
    priced = asof_join(transfers, depth, "token_address", "ts", "token_address", "at", [], {"pool_depth": "pool_depth", "pools": "pools"})
    amount = F.abs("amount_norm")
    score = F.when(amount == 0, F.when(F.col("pool_depth").isNotNull(), F.lit(0.0))).otherwise(amount / (amount + F.col("pool_depth")))
    return priced.withColumn("liquidity_risk_score", score)


# --- jobs -------------------------------------------------------------------


def pool_reserves_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Closing reserves of each whitelisted pool per day."""
    inp = Inputs(spark, base)
    return pool_reserves_daily(SW.pool_state_daily(SW.decoded_chain(inp)), SW.whitelist_chain(inp))


def transfer_liquidity_risk_job(spark: SparkSession, base: str) -> DataFrame:
    """Liquidity risk of every classified transfer."""
    inp = Inputs(spark, base)
    scored = transfer_liquidity_risk(classified_chain(inp), token_depth(SW.decoded_chain(inp), SW.whitelist_chain(inp)))
    out = scored.select("tx_hash", "log_index", "ts", "token", "amount_norm", "pool_depth", "pools", "liquidity_risk_score")
    return sinks.write_and_reload(out, config.table_path(spark, "transfer_liquidity_risk"))

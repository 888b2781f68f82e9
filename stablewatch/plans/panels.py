"""Complete calendars: one row for each hour or day, quiet ones included.

Facts are first reduced to the panel's step, so the windows that carry values
forward or count quiet days see as many rows as the calendar has steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions.text import ascii_lower
from stablewatch.functions.times import utc
from stablewatch.plans import logs as L
from stablewatch.plans import oracle as O
from stablewatch.plans.inputs import Inputs
from stablewatch.plans.transfers import classified_chain


def peg_stress_hourly(
    classified: DataFrame,
    prices: DataFrame,
    tokens: DataFrame,
    start: dt.date = config.PERIOD_START,
    end: dt.date = config.PERIOD_END,
    symbols: tuple[str, ...] = config.TRACKED_TOKENS,
) -> DataFrame:
    """Per token and UTC hour: the oracle price at the hour's end, its deviation
    from one dollar, its range over 24 hours, and what moved into and out of
    exchange pools, was minted and was burned."""
    first, last = utc(start), utc(end + dt.timedelta(days=1)) - F.expr("interval 1 hour")
    hours = F.explode(F.sequence(first, last, F.expr("interval 1 hour"))).alias("hour")
    coins = tokens.where(F.col("token").isin(*symbols)).groupBy("token").agg(F.min("feed").alias("symbol"))

    known = prices.where(F.col("price_scaled").isNotNull()).withColumn("hour", F.greatest(F.date_trunc("hour", "block_timestamp_utc"), first))
    newest = F.max(F.struct("block_timestamp_utc", "block_number", "log_index", "price_scaled"))["price_scaled"].alias("closing")
    closing = known.groupBy("symbol", "hour").agg(newest)
    amount = lambda column, value: F.coalesce(F.sum(F.when(F.col(column) == value, F.col("amount_norm"))), F.lit(0.0))
    flows = (
        classified.where(L.in_period(F.col("ts"), start, end))
        .groupBy("token", F.date_trunc("hour", "ts").alias("hour"))
        .agg(
            amount("direction", "DEX_IN").alias("dex_in"),
            amount("direction", "DEX_OUT").alias("dex_out"),
            amount("category", "MINT").alias("minted"),
            amount("category", "BURN").alias("burned"),
        )
    )
    by_hour = Window.partitionBy("token").orderBy("hour")
    day = by_hour.rowsBetween(-23, 0)
    panel = coins.select("token", "symbol", hours).join(closing, ["symbol", "hour"], "left").join(flows, ["token", "hour"], "left")
    panel = panel.withColumn("price", F.last("closing", ignorenulls=True).over(by_hour))
    # In billionths, as whole numbers: a difference of fractions would lose a digit.
    billionths = lambda price: O.scale_by_power_of_ten(price, F.lit(-9), "decimal(38,0)")
    spread = F.try_subtract(billionths(F.max("price").over(day)), billionths(F.min("price").over(day)))
    return panel.select(
        "token",
        "hour",
        "price",
        O.deviation_bps(F.col("price")).alias("deviation_bps"),
        O.scale_by_power_of_ten(spread, F.lit(9)).alias("price_range_24h"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("dex_in", "dex_out", "minted", "burned")],
    )


def source_coverage_daily(sources: DataFrame, events: DataFrame, start: dt.date = config.PERIOD_START, end: dt.date = config.PERIOD_END) -> DataFrame:
    """Rows per source and UTC date, and for how many days each has been silent.

    ``sources`` has ``kind, source``; ``events`` has these and ``ts``. A source
    that never appears has a row for every date too.
    """
    counts = events.groupBy("kind", "source", F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("rows"))
    dates = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    grid = sources.distinct().select("kind", "source", dates).join(counts, ["kind", "source", "date"], "left")
    active = F.last(F.when(F.col("rows") > 0, F.col("date")), ignorenulls=True).over(Window.partitionBy("kind", "source").orderBy("date"))
    silent = F.date_diff("date", F.coalesce(active, F.date_sub(F.lit(start), 1))).cast("bigint")
    return grid.select("kind", "source", "date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), silent.alias("quiet_days"))


# --- jobs -------------------------------------------------------------------


def peg_stress_hourly_job(spark: SparkSession, base: str) -> DataFrame:
    """Hourly peg stress of the tracked stablecoins."""
    inp = Inputs(spark, base)
    return peg_stress_hourly(classified_chain(inp), O.round_prices_chain(inp), inp.tokens)


def source_coverage_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily row counts of every price feed, pool and freeze contract."""
    inp = Inputs(spark, base)
    contracts = inp.tokens.where(F.col("token").isin(*config.FREEZE_TOKENS))
    swaps = L.swap_log_extract(inp.logs, inp.blocks, inp.pools, inp.event_topics)
    freezes = L.freeze_event_extract(inp.logs, inp.blocks, inp.tokens, inp.event_topics)
    of = lambda df, kind, source, *more: df.select(F.lit(kind).alias("kind"), source.alias("source"), *more)
    ts = F.col("block_timestamp_utc").alias("ts")
    sources = (
        of(inp.oracle_feeds, "feed", F.col("symbol"))
        .unionByName(of(inp.pools.where("address is not null"), "pool", ascii_lower("address")))
        .unionByName(of(contracts, "freeze", ascii_lower("address")))
    )
    events = (
        of(O.round_prices_chain(inp), "feed", F.col("symbol"), ts)
        .unionByName(of(swaps, "pool", F.col("pool_address"), ts))
        .unionByName(of(freezes, "freeze", F.col("token_contract"), ts))
    )
    return source_coverage_daily(sources, events)

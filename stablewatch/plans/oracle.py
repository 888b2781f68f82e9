"""Oracle prices: decoding, feed attribution, proxy timelines and peg health.

Oracle facts are small next to transfers (a few thousand updates per feed
per year), but they are kept as DataFrames end to end: decoding is one
projection of built-in expressions, and the per-symbol "latest" and
timeline steps aggregate by key so no feed is ever handled whole by one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions import hexwords as hw
from stablewatch.functions.text import address_from_topic, ascii_lower
from stablewatch.operators.lookup import bounded_broadcast, computed_lookup, materialize
from stablewatch.operators.windows import latest_per_key, top_k, with_next
from stablewatch.plans import logs as L
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks

PRICE_COLUMNS = [
    "aggregator",
    "block_number",
    "block_timestamp_utc",
    "tx_hash",
    "log_index",
    "topic0",
    "symbol",
    "decimals",
    "answer_raw",
    "updated_at_raw",
    "price_scaled",
]


def feed_dimension(feeds: DataFrame) -> DataFrame:
    """Lower-cased aggregator -> symbol, decimals (one row per aggregator)."""
    return (
        feeds.groupBy(ascii_lower("aggregator").alias("aggregator"))
        .agg(F.min(F.struct("symbol", "decimals")).alias("f"))
        .select("aggregator", F.col("f.symbol").alias("symbol"), F.col("f.decimals").alias("decimals"))
    )


def scale_by_power_of_ten(raw: Column, decimals: Column, type_: str = "decimal(38,9)") -> Column:
    """``raw / 10^decimals`` computed exactly and rounded once (half away from
    zero) to the target scale; NULL when it does not fit.  Written as a cast of
    the text ``<raw>E-<decimals>`` because decimal division in Spark cuts the
    scale."""
    return F.concat(raw.cast("string"), F.lit("E"), (-decimals).cast("string")).try_cast(type_)


def deviation_bps(price: Column) -> Column:
    """``abs(price - 1) x 10000`` as decimal(38,5), exact for every price of nine
    decimals. The point is moved in the text and the sign settled by two
    differences, since Spark's product and ``abs`` drop digits of long decimals."""
    scaled = scale_by_power_of_ten(price, F.lit(-4), "decimal(38,5)")
    par = F.lit(10000).cast("decimal(38,5)")
    return F.greatest(F.try_subtract(scaled, par), F.try_subtract(par, scaled)).cast("decimal(38,5)")


def decode_answers(raw_all: DataFrame) -> DataFrame:
    """Word 0 signed as ``answer_raw``, word 1 unsigned as ``updated_at_raw``
    (NULL on a 32-byte payload); payloads under 32 bytes are dropped."""
    hexd = hw.payload_hex(F.col("data"))
    return (
        raw_all.where(F.length("data_bytes") >= 32)
        .withColumn("_hex", hexd)
        .withColumn("answer_raw", hw.signed_word(hw.word(F.col("_hex"), 0)))
        .withColumn("updated_at_raw", hw.unsigned_word(hw.word(F.col("_hex"), 1)))
        .drop("_hex")
    )


def oracle_prices(raw_all: DataFrame, feeds: DataFrame) -> DataFrame:
    """Decoded answers with feed symbol and decimals (unknown aggregators and
    proxies keep NULLs) and ``price_scaled = answer / 10^coalesce(decimals, 8)``."""
    dec = decode_answers(raw_all).withColumnRenamed("feed_address", "aggregator")
    out = dec.join(bounded_broadcast(feed_dimension(feeds), bound=feeds), "aggregator", "left")
    out = out.withColumn(
        "price_scaled", scale_by_power_of_ten(F.col("answer_raw"), F.coalesce(F.col("decimals"), F.lit(8)))
    )
    return out.select(*PRICE_COLUMNS)


def oracle_round_prices(
    logs: DataFrame, feeds: DataFrame, topics: DataFrame, start: dt.date = config.PERIOD_START, end: dt.date = config.PERIOD_END
) -> DataFrame:
    """Prices of answer events alone, with answer and round read from the
    indexed topics; payloads are never read. One row for each log whose first
    topic is one of ``topics``; fields that are missing, malformed or of 10^38
    or more are NULL."""
    sel = L.logs_of(logs.where(L.in_period(F.col("block_timestamp"), start, end)), L.address_set(feeds, "aggregator", "proxy"), topics, [feeds])
    rows = L.drop_repeated(
        sel.select(
            F.col("address_l").alias("aggregator"),
            "block_number",
            F.col("block_timestamp").alias("block_timestamp_utc"),
            F.col("transaction_hash").alias("tx_hash"),
            "log_index",
            "topics",
            "data",
        )
    )
    rows = hw.decode_fields(rows, {"answer_raw": ("topic", 1, "signed"), "round_id": ("topic", 2, "unsigned")})
    rows = rows.join(bounded_broadcast(feed_dimension(feeds), bound=feeds), "aggregator", "left")
    price = scale_by_power_of_ten(F.col("answer_raw"), F.coalesce(F.col("decimals"), F.lit(8)))
    return rows.withColumn("price_scaled", price).select(
        "tx_hash", "log_index", "aggregator", "symbol", "block_number", "block_timestamp_utc", "round_id", "answer_raw", "price_scaled"
    )


def oracle_answers_legacy(answer_logs: DataFrame) -> DataFrame:
    """The earlier decode: word 0 unsigned as ``answer_uint``, no scaled price."""
    w0 = hw.word(hw.payload_hex(F.col("data")), 0)
    return answer_logs.select(
        "feed_address",
        "block_number",
        "block_timestamp_utc",
        "tx_hash",
        "log_index",
        hw.unsigned_word(w0).alias("answer_uint"),
        F.lit(None).cast("decimal(38,9)").alias("price_scaled"),
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Newest row per symbol (NULL symbol is its own group), price kept even
    when NULL."""
    return latest_per_key(
        prices,
        ["symbol"],
        ["block_timestamp_utc", "block_number", "log_index"],
        ["price_scaled"],
    ).select("symbol", "price_scaled", "block_timestamp_utc", "block_number", "log_index")


def oracle_symbol_coverage(prices: DataFrame, day: dt.date) -> DataFrame:
    d = prices.where(F.to_date("block_timestamp_utc") == F.lit(day))
    return d.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("symbol").isNull()).alias("null_symbol_rows"),
        F.sort_array(F.collect_set("symbol")).alias("symbols"),
    )


def topic_distribution(
    logs: DataFrame,
    feeds: DataFrame,
    k: int = 50,
    start: dt.date = config.PERIOD_START,
    end: dt.date = config.PERIOD_END,
) -> DataFrame:
    """Most frequent first topics among logs of the feed contracts; NULL or
    empty topics form one NULL group."""
    sel = L.logs_of(logs.where(L.in_period(F.col("block_timestamp"), start, end)), L.address_set(feeds, "aggregator", "proxy"), bound=[feeds])
    counts = sel.groupBy("topic0").agg(F.count(F.lit(1)).alias("log_count"))
    return top_k(counts, k, [F.col("log_count").desc(), F.col("topic0").asc_nulls_first()]).select(
        "topic0", "log_count", F.col("rank").cast("int")
    )


def proxy_updates(logs: DataFrame, feeds: DataFrame, event_topics: DataFrame) -> DataFrame:
    """AggregatorUpdated logs of the feed proxies: the new aggregator sits in
    topic 2 (NULL when topics has fewer than three entries)."""
    topics = L.topic_lookup(event_topics, (config.AGGREGATOR_UPDATED_EVENT,))
    sel = L.logs_of(logs, L.address_set(feeds, "proxy"), topics, [feeds, event_topics])
    return L.drop_repeated(
        sel.select(
            F.col("address_l").alias("proxy"),
            F.when(F.size("topics") >= 3, address_from_topic(F.get(F.col("topics"), 2))).alias("aggregator"),
            "block_number",
            "block_timestamp",
            F.col("transaction_hash").alias("tx_hash"),
            "log_index",
        )
    )


def proxy_aggregator_timeline(updates: DataFrame) -> DataFrame:
    """Each proxy update valid until the proxy's next update; the last one is
    open (``to_block_excl`` = max bigint, ``to_ts_excl`` NULL)."""
    nxt = with_next(updates, ["proxy"], ["block_number", "log_index"], {"_nb": "block_number", "_nt": "block_timestamp"})
    return nxt.select(
        "proxy",
        "aggregator",
        F.col("block_number").alias("from_block"),
        F.coalesce(F.col("_nb"), F.lit(config.OPEN_BLOCK)).alias("to_block_excl"),
        F.col("block_timestamp").alias("from_ts"),
        F.col("_nt").alias("to_ts_excl"),
        "log_index",
    )


def feed_prices_by_proxy(
    logs: DataFrame,
    feeds: DataFrame,
    event_topics: DataFrame,
    start: dt.date = config.PERIOD_START,
    end: dt.date = config.PERIOD_END,
) -> DataFrame:
    """Attribute each decoded answer to the proxy whose aggregator was active
    at its block, so answers of aggregators missing from the feed list still
    get a symbol."""
    timeline = proxy_aggregator_timeline(proxy_updates(logs, feeds, event_topics))
    addrs = L.address_set(feeds, "aggregator").unionByName(
        timeline.select(F.col("aggregator").alias("address")).where(F.col("address").isNotNull())
    ).distinct()
    sel = L.logs_of(logs.where(L.in_period(F.col("block_timestamp"), start, end)), addrs)
    raw_all = L.drop_repeated(
        sel.select(
            F.col("address_l").alias("feed_address"),
            "block_number",
            F.col("block_timestamp").alias("block_timestamp_utc"),
            F.col("transaction_hash").alias("tx_hash"),
            "log_index",
            "topic0",
            "data",
            L.hex_bytes(F.col("data")).alias("data_bytes"),
        )
    )
    prices = oracle_prices(raw_all, feeds).where(F.col("price_scaled").isNotNull())
    proxy_symbol = feeds.groupBy(ascii_lower("proxy").alias("proxy")).agg(F.min("symbol").alias("proxy_symbol"))
    tl = computed_lookup(
        timeline.where(F.col("aggregator").isNotNull()).select(
            F.col("aggregator").alias("_agg"), "proxy", "from_block", "to_block_excl", F.col("log_index").alias("_tli")
        )
    )
    cond = (
        (F.col("aggregator") == F.col("_agg"))
        & (F.col("from_block") <= F.col("block_number"))
        & (F.col("block_number") < F.col("to_block_excl"))
    )
    matched = prices.join(tl, cond, "left")
    best = matched.groupBy("tx_hash", "log_index", "aggregator", "block_number", "block_timestamp_utc", "price_scaled").agg(
        F.max(F.when(F.col("proxy").isNotNull(), F.struct("from_block", "_tli", "proxy"))).alias("m")
    )
    out = best.select(
        "tx_hash",
        "log_index",
        "aggregator",
        "block_number",
        "block_timestamp_utc",
        F.col("m.proxy").alias("proxy"),
        "price_scaled",
    )
    out = out.join(bounded_broadcast(proxy_symbol, bound=feeds), "proxy", "left")
    return out.select(
        "tx_hash", "log_index", "aggregator", "block_number", "block_timestamp_utc", "proxy", "proxy_symbol", "price_scaled"
    )


def peg_deviation_daily(prices: DataFrame, feeds: tuple[str, ...] = config.PEGGED_FEEDS) -> DataFrame:
    p = prices.where(F.col("symbol").isin(*feeds) & F.col("price_scaled").isNotNull())
    return p.groupBy("symbol", F.to_date("block_timestamp_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.min("price_scaled").alias("min_price"),
        F.max("price_scaled").alias("max_price"),
        F.max(deviation_bps(F.col("price_scaled"))).alias("max_deviation_bps"),
    )


def prices_chain(inp: Inputs, start: dt.date = config.PERIOD_START, end: dt.date = config.PERIOD_END) -> DataFrame:
    return oracle_prices(L.oracle_log_extract(inp.logs, inp.oracle_feeds, start=start, end=end), inp.oracle_feeds)


def round_prices_chain(inp: Inputs) -> DataFrame:
    return oracle_round_prices(inp.logs, inp.oracle_feeds, L.topic_lookup(inp.event_topics, (config.ANSWER_UPDATED_EVENT,)))


# --- jobs -------------------------------------------------------------------


def oracle_prices_job(spark: SparkSession, base: str) -> DataFrame:
    """Decode feed logs into prices; write fact_oracle_prices partitioned by date."""
    prices = materialize(prices_chain(Inputs(spark, base)))
    path = config.table_path(spark, "fact_oracle_prices")
    sinks.publish(prices, path, "date", ["symbol", "block_number"], date_from="block_timestamp_utc")
    return prices


def oracle_round_prices_job(spark: SparkSession, base: str) -> DataFrame:
    """Price history per feed and round, from answer events only."""
    return round_prices_chain(Inputs(spark, base))


def oracle_answers_legacy_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return oracle_answers_legacy(L.oracle_answer_logs(inp.logs, inp.blocks, inp.oracle_feeds, inp.event_topics))


def latest_prices_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_prices(prices_chain(Inputs(spark, base)))


def oracle_symbol_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    day = dt.date(2023, 3, 11)
    return oracle_symbol_coverage(prices_chain(Inputs(spark, base), day, day), day)


def oracle_topic_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return topic_distribution(inp.logs, inp.oracle_feeds)


def proxy_aggregator_timeline_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    logs = inp.logs.where(L.in_period(F.col("block_timestamp"), config.PERIOD_START, config.PERIOD_END))
    return proxy_aggregator_timeline(proxy_updates(logs, inp.oracle_feeds, inp.event_topics))


def feed_prices_by_proxy_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return feed_prices_by_proxy(inp.logs, inp.oracle_feeds, inp.event_topics)


def peg_deviation_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return peg_deviation_daily(prices_chain(Inputs(spark, base)))

"""Extracts of raw event logs: oracle answers, all feed logs, exchange-pool
swaps and blacklist events.

Every extract is the same shape of plan: a pruned scan of ``logs``, a
semi-join against a small address lookup and a topic-0 test, an optional
inner join to ``blocks`` for the block time, the period test and removal of
repeated ``(transaction_hash, log_index)`` keys.  Address sets and topic
lookups are tiny and broadcast; ``blocks`` grows with the chain, so that join
is left to the planner (it ships whichever side is small at run time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions import bigwords, hexwords
from stablewatch.functions.text import address_from_topic, ascii_lower
from stablewatch.functions.times import utc
from stablewatch.operators.lookup import bounded_broadcast
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks

LOG_KEY = ["tx_hash", "log_index"]


def period_bounds(start: dt.date, end: dt.date) -> tuple[Column, Column]:
    return utc(start), utc(end + dt.timedelta(days=1))


def in_period(col: Column, start: dt.date, end: dt.date) -> Column:
    """The UTC date of ``col`` lies in ``[start, end]``; written as a range on
    the timestamp so Parquet statistics can skip row groups."""
    lo, hi = period_bounds(start, end)
    return (col >= lo) & (col < hi)


def topic_lookup(event_topics: DataFrame, events: tuple[str, ...]) -> DataFrame:
    """``topic0, event`` for the named events (one row per topic)."""
    return (
        event_topics.where(F.col("event").isin(*events))
        .groupBy("topic0")
        .agg(F.min("event").alias("event"))
    )


def address_set(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct non-NULL lower-cased addresses drawn from ``cols``."""
    parts = [df.select(ascii_lower(c).alias("address")) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("address").isNotNull()).distinct()


def logs_of(
    logs: DataFrame,
    addresses: DataFrame,
    topics: DataFrame | None = None,
    bound: list[DataFrame] | None = None,
) -> DataFrame:
    """Logs whose lower-cased address is in ``addresses`` and, when given,
    whose first topic is one of ``topics.topic0`` (exact match).  Adds
    ``address_l`` and ``topic0``; with ``topics`` also ``event``.  ``bound``
    lists the configuration tables both lookups come from (each source row
    gives at most two addresses)."""
    out = logs.withColumn("address_l", ascii_lower("address")).withColumn("topic0", F.get(F.col("topics"), 0))
    addr = addresses.select(F.col("address").alias("address_l"))
    out = out.join(bounded_broadcast(addr, bound=bound, factor=2), "address_l", "left_semi")
    if topics is not None:
        out = out.join(bounded_broadcast(topics, bound=bound), "topic0", "inner")
    return out


def attach_block_time(logs: DataFrame, blocks: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Inner join to ``blocks`` on the block number, keeping logs whose block
    time is in the period; logs of missing blocks are dropped."""
    b = blocks.where(in_period(F.col("timestamp"), start, end)).select(
        F.col("number").alias("block_number"), F.col("timestamp").alias("block_timestamp_utc")
    )
    return logs.join(b, "block_number", "inner")


def drop_repeated(df: DataFrame) -> DataFrame:
    """Repeated ``(tx_hash, log_index)`` keys are exact copies; keep one."""
    return df.dropDuplicates(LOG_KEY)


def _renamed(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"transaction_hash": "tx_hash"})


def oracle_answer_logs(
    logs: DataFrame,
    blocks: DataFrame,
    feeds: DataFrame,
    event_topics: DataFrame,
    start: dt.date = config.PERIOD_START,
    end: dt.date = config.PERIOD_END,
) -> DataFrame:
    """AnswerUpdated logs of the configured aggregators, timed by ``blocks``."""
    topics = topic_lookup(event_topics, (config.ANSWER_UPDATED_EVENT,))
    sel = logs_of(logs.drop("block_timestamp"), address_set(feeds, "aggregator"), topics, [feeds, event_topics])
    timed = attach_block_time(sel, blocks, start, end)
    return drop_repeated(
        _renamed(timed).select(
            F.col("address_l").alias("feed_address"),
            "block_number",
            "block_timestamp_utc",
            "tx_hash",
            "log_index",
            "data",
        )
    )


def hex_bytes(data: Column) -> Column:
    """The bytes after '0x' when data is '0x' + an even number of hex digits
    (so '0x' gives empty bytes); NULL otherwise."""
    return F.when(data.rlike(r"^0x([0-9a-fA-F]{2})*$"), F.unhex(F.substring(data, 3, 1 << 30)))


def oracle_log_extract(
    logs: DataFrame,
    feeds: DataFrame,
    start: dt.date = config.PERIOD_START,
    end: dt.date = config.PERIOD_END,
    topics: DataFrame | None = None,
) -> DataFrame:
    """Every log of the feed aggregators and proxies in the period, with the
    payload also as bytes. Any topic counts, unless ``topics`` (from
    ``topic_lookup``) names those to take: other events of the contracts may
    carry payloads that would pass for prices."""
    in_time = logs.where(in_period(F.col("block_timestamp"), start, end))
    sel = logs_of(in_time, address_set(feeds, "aggregator", "proxy"), topics, [feeds])
    return drop_repeated(
        _renamed(sel).select(
            F.col("address_l").alias("feed_address"),
            "block_number",
            F.col("block_timestamp").alias("block_timestamp_utc"),
            "tx_hash",
            "log_index",
            "topic0",
            "data",
            hex_bytes(F.col("data")).alias("data_bytes"),
        )
    )


def swap_log_extract(
    logs: DataFrame,
    blocks: DataFrame,
    pools: DataFrame,
    event_topics: DataFrame,
    start: dt.date = config.PERIOD_START,
    end: dt.date = config.PERIOD_END,
) -> DataFrame:
    """Swap logs of the configured pools, timed by ``blocks``, topics and
    payload kept."""
    topics = topic_lookup(event_topics, (config.SWAP_EVENT,))
    sel = logs_of(logs.drop("block_timestamp"), address_set(pools, "address"), topics, [pools, event_topics])
    timed = attach_block_time(sel, blocks, start, end)
    return drop_repeated(
        _renamed(timed).select(
            F.col("address_l").alias("pool_address"),
            "block_number",
            "block_timestamp_utc",
            "tx_hash",
            "log_index",
            "topics",
            "data",
        )
    )


def freeze_event_extract(
    logs: DataFrame,
    blocks: DataFrame,
    tokens: DataFrame,
    event_topics: DataFrame,
    start: dt.date = config.PERIOD_START,
    end: dt.date = config.PERIOD_END,
    symbols: tuple[str, ...] = config.FREEZE_TOKENS,
    payload_subjects: bool = False,
) -> DataFrame:
    """Blacklist events of the usdc and usdt contracts, timed by ``blocks``.
    The subject is the address in topic 1. Without a topic 1 it is NULL, or with
    ``payload_subjects`` the address in the first word of the payload."""
    subject = address_from_topic(F.get(F.col("topics"), 1))
    if payload_subjects:
        first_word = hexwords.word(hexwords.payload_hex(F.col("data")), 0)
        subject = F.coalesce(subject, F.concat(F.lit("0x"), F.right(first_word, F.lit(40))))
    topics = topic_lookup(event_topics, config.FREEZE_EVENTS)
    contracts = address_set(tokens.where(F.col("token").isin(*symbols)), "address")
    sel = logs_of(logs.drop("block_timestamp"), contracts, topics, [tokens, event_topics])
    timed = attach_block_time(sel, blocks, start, end)
    return drop_repeated(
        _renamed(timed).select(
            F.col("address_l").alias("token_contract"),
            F.col("topic0").alias("event_sig"),
            subject.alias("subject_address"),
            "block_number",
            "block_timestamp_utc",
            "tx_hash",
            "log_index",
        )
    )


def log_words(logs: DataFrame) -> DataFrame:
    """Every complete 32-byte word of every valid payload, as exact unsigned and
    signed integers in decimal text; one row per (log, word index)."""
    src = drop_repeated(_renamed(logs).select("tx_hash", "log_index", "data"))
    hexd = F.when(F.col("data").rlike(r"^0x[0-9a-fA-F]*$"), F.lower(F.substring("data", 3, 1 << 30)))
    words = src.select("tx_hash", "log_index", F.posexplode(hexwords.complete_words(hexd)).alias("word_index", "word"))
    return words.select(
        "tx_hash",
        "log_index",
        F.col("word_index").cast("int"),
        bigwords.word_unsigned_text(F.col("word")).alias("unsigned_value"),
        bigwords.word_signed_text(F.col("word")).alias("signed_value"),
    )


# --- jobs -------------------------------------------------------------------


def oracle_answer_logs_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    out = oracle_answer_logs(inp.logs, inp.blocks, inp.oracle_feeds, inp.event_topics)
    return sinks.write_and_reload(out, config.table_path(spark, "fact_oracle_prices_raw"))


def oracle_log_extract_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    out = oracle_log_extract(inp.logs, inp.oracle_feeds)
    return sinks.write_and_reload(out, config.table_path(spark, "fact_oracle_prices_raw_all"))


def swap_log_extract_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    out = swap_log_extract(inp.logs, inp.blocks, inp.pools, inp.event_topics)
    return sinks.write_and_reload(out, config.table_path(spark, "fact_univ3_swaps_raw"))


def freeze_event_extract_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    out = freeze_event_extract(inp.logs, inp.blocks, inp.tokens, inp.event_topics)
    return sinks.write_and_reload(out, config.table_path(spark, "fact_freeze_events"))


def log_words_job(spark: SparkSession, base: str) -> DataFrame:
    return log_words(Inputs(spark, base).logs)

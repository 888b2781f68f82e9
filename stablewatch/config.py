"""Defaults shared by the jobs and helpers that read settings from the session.

Event names, token symbols and the period are parameters of every job; the
values here are the defaults a run uses when the caller passes none.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import SparkSession

# The all-zero address marks mints (sender) and burns (receiver).
ZERO_ADDRESS = "0x" + "0" * 40

# Token symbols whose transfers are tracked; weth is used for pricing only.
TRACKED_TOKENS = ("usdc", "usdt", "dai")

# Contracts whose blacklist events are extracted.
FREEZE_TOKENS = ("usdc", "usdt")

# Oracle feed symbols of the dollar-pegged tokens.
PEGGED_FEEDS = ("usdc_usd", "usdt_usd", "dai_usd")

# Event names, looked up in the event_topics table to get each topic 0.
BLACKLIST_ON_EVENTS = ("Blacklisted", "AddedBlackList")
BLACKLIST_OFF_EVENTS = ("UnBlacklisted", "RemovedBlackList")
FREEZE_EVENTS = (
    "Blacklisted",
    "UnBlacklisted",
    "AddedBlackList",
    "RemovedBlackList",
    "DestroyedBlackFunds",
)
ANSWER_UPDATED_EVENT = "AnswerUpdated"
SWAP_EVENT = "Swap"
AGGREGATOR_UPDATED_EVENT = "AggregatorUpdated"

# Categories and directions the classifier can emit (DEFI_OTHER is declared
# for completeness but no rule yields it).
CATEGORIES = ("MINT", "BURN", "DEX_SWAP", "DIRECT_TRANSFER", "DEFI_OTHER")
DIRECTIONS = ("ISSUER_OUT", "ISSUER_IN", "DEX_IN", "DEX_OUT", "CEX_IN", "CEX_OUT", "P2P")
CATEGORY_DIRECTION_PAIRS = (
    ("MINT", "ISSUER_OUT"),
    ("BURN", "ISSUER_IN"),
    ("DEX_SWAP", "DEX_IN"),
    ("DEX_SWAP", "DEX_OUT"),
    ("DIRECT_TRANSFER", "CEX_IN"),
    ("DIRECT_TRANSFER", "CEX_OUT"),
    ("DIRECT_TRANSFER", "P2P"),
)

DEX_TYPES = ("DEX_POOL", "DEX_ROUTER")

# Default analysis period, inclusive UTC dates.
PERIOD_START = dt.date(2023, 1, 1)
PERIOD_END = dt.date(2025, 12, 31)

# Open end of a proxy's aggregator interval.
OPEN_BLOCK = 9223372036854775807

# Row bound under which a lookup table is shipped to every task instead of
# shuffling the fact table.  Lookups over the bound fall back to a shuffle
# join, where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000

CHAIN = "eth"


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings every job relies on: UTC dates and adaptive execution
    (which re-plans joins from runtime sizes and splits skewed partitions)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def output_root(spark: SparkSession) -> str:
    """Shared folder for the tables the jobs write.

    ``stablewatch.warehouse`` wins; otherwise a folder under the cluster's
    ``spark.checkpoint.dir``; otherwise, on a single machine only, the SQL
    warehouse directory.
    """
    root = spark.conf.get("stablewatch.warehouse", None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/stablewatch"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set stablewatch.warehouse or spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def source_tag(*parts: str) -> str:
    """Short stable tag for a set of input paths, used to keep the state of
    streams over different inputs apart."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]

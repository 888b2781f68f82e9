"""Approvals: what spenders may take from token owners.

An owner's latest approval of a spender replaces the earlier ones. How many
approvals are open is the running sum of changes: +1 on a day that opens one,
-1 on a day that ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions import hexwords as hw
from stablewatch.functions.text import address_from_topic
from stablewatch.operators.lookup import bounded_broadcast
from stablewatch.plans import logs as L
from stablewatch.plans.inputs import Inputs
from stablewatch.plans.transfers import token_dimension

APPROVAL_EVENT = "Approval"


def approvals(logs: DataFrame, tokens: DataFrame, event_topics: DataFrame, symbols: tuple[str, ...] = config.TRACKED_TOKENS) -> DataFrame:
    """Approval logs of the tracked tokens: ``token, owner, spender, date,
    block_number, log_index, allowance, is_open``. Logs without owner, spender
    or a readable amount are left out."""
    tracked = tokens.where(F.col("token").isin(*symbols))
    sel = L.logs_of(logs, L.address_set(tracked, "address"), L.topic_lookup(event_topics, (APPROVAL_EVENT,)), [tokens, event_topics])
    rows = L.drop_repeated(sel.withColumnsRenamed({"transaction_hash": "tx_hash"}))
    dim = token_dimension(tokens).select(F.col("token_address").alias("address_l"), "token", "decimals")
    amount = hw.word(hw.payload_hex(F.col("data")), 0)
    owner, spender = F.get("topics", F.lit(1)), F.get("topics", F.lit(2))
    return (
        rows.join(bounded_broadcast(dim, bound=tokens), "address_l")
        .where(owner.isNotNull() & spender.isNotNull() & amount.isNotNull())
        .select(
            "token",
            address_from_topic(owner).alias("owner"),
            address_from_topic(spender).alias("spender"),
            F.to_date("block_timestamp").alias("date"),
            "block_number",
            "log_index",
            (hw.unsigned_word_double(amount) / F.pow(F.lit(10.0), "decimals")).alias("allowance"),
            (amount != "0" * 64).alias("is_open"),
        )
    )


def spender_allowances_daily(approved: DataFrame) -> DataFrame:
    """Per token, spender and day with an approval: approvals, distinct owners,
    the amount granted, and how many owners have an open approval at its end."""
    pair = ["token", "spender"]
    latest = F.max(F.struct("block_number", "log_index", "is_open")).alias("latest")
    by_owner = approved.groupBy(*pair, "owner", "date").agg(F.count(F.lit(1)).alias("approvals"), F.sum("allowance").alias("granted"), latest)
    days = Window.partitionBy(*pair, "owner").orderBy("date")
    # A late log may have a lower block than the day before: the latest by block stays in force.
    by_owner = by_owner.withColumn("open", F.max("latest").over(days)["is_open"].cast("int"))
    by_owner = by_owner.withColumn("change", F.col("open") - F.lag("open", 1, 0).over(days))
    daily = by_owner.groupBy(*pair, "date").agg(
        F.sum("approvals").alias("approvals"), F.count(F.lit(1)).alias("owners"), F.sum("granted").alias("granted"), F.sum("change").alias("change")
    )
    so_far = Window.partitionBy(*pair).orderBy("date")
    return daily.select(*pair, "date", "approvals", "owners", "granted", F.sum("change").over(so_far).alias("open_owners"))


def spender_allowances_daily_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily approvals per stablecoin and spender."""
    inp = Inputs(spark, base)
    return spender_allowances_daily(approvals(inp.logs, inp.tokens, inp.event_topics))

"""Flow summaries that merge without double counting.

Sums of daily distinct counts count whoever is active on several days more than
once. A summary therefore stores sketches of the transactions, senders and
receivers of each day and group. Sketches unite without loss: months and years,
and summaries of several loads, come from the stored sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.plans.inputs import Inputs
from stablewatch.plans.transfers import classified_chain
from stablewatch.sources import sinks

GROUP = ["token", "category", "direction"]
# Distinct counts and the columns they count.
COUNTED = {"tx_count": "tx_hash", "senders": "from_addr", "receivers": "to_addr"}
# 2^14 registers: a standard error of 0.8 percent.
SKETCH_BITS = 14


def daily_summaries(classified: DataFrame) -> DataFrame:
    """One row per date and group: ``rows``, ``total_amount`` and a sketch for
    each of ``COUNTED``."""
    sketches = [F.hll_sketch_agg(column, SKETCH_BITS).alias(name) for name, column in COUNTED.items()]
    return classified.groupBy(F.to_date("ts").alias("date"), *GROUP).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("amount_norm"), F.lit(0.0)).alias("total_amount"), *sketches
    )


def _united(summaries: DataFrame, *keys: str) -> DataFrame:
    sketches = [F.hll_union_agg(name).alias(name) for name in COUNTED]
    return summaries.groupBy(*keys, *GROUP).agg(F.sum("rows").alias("rows"), F.sum("total_amount").alias("total_amount"), *sketches)


def merge_summaries(stored: DataFrame, later: DataFrame) -> DataFrame:
    """Daily summaries of two loads as one table."""
    return _united(stored.unionByName(later), "date")


def period_summaries(daily: DataFrame, periods: tuple[str, ...] = ("month", "year")) -> DataFrame:
    """Flows per period and group, from daily summaries. Transactions, senders and
    receivers are estimates of how many different ones the period has."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in periods])
    united = _united(daily.select("*", F.inline(starts)), "period", "period_start")
    return united.select("period", "period_start", *GROUP, "rows", "total_amount", *[F.hll_sketch_estimate(name).alias(name) for name in COUNTED])


def flow_period_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Write daily summaries, and build months and years from them."""
    daily = daily_summaries(classified_chain(Inputs(spark, base)))
    return period_summaries(sinks.write_and_reload(daily, config.table_path(spark, "daily_flow_summaries")))

"""Block dimension and wall-clock-to-block lookups.

``blocks`` grows with the chain (tens of millions of rows), while probe
sets -- hours of a period, timestamps of a report -- are small.  The
lookups therefore turn around: each block is assigned to its neighbouring
probe by a bucketed as-of join into the (broadcast) probe table, blocks
are reduced per probe with a map-side combined aggregate, and the
per-probe results are carried forward over the probe set only.  No window
ever runs over the whole block table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions.times import utc
from stablewatch.operators.asof import DAY_MICROS, asof_join
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks


def dim_blocks(blocks: DataFrame, start: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    return blocks.where(F.col("timestamp") >= utc(start)).select(
        F.col("number").alias("block_number"),
        F.col("timestamp").alias("block_timestamp_utc"),
        F.to_date("timestamp").alias("block_date"),
        F.hour("timestamp").cast("bigint").alias("block_hour"),
    )


def _assign_blocks(blocks: DataFrame, probes: DataFrame, forward: bool) -> DataFrame:
    """Attach to each block the probe it can serve: the first probe at or
    after it (``forward``), or the last probe at or before it."""
    p = probes.select(F.col("probe_ts").alias("_pts"))
    if forward:
        # A block at t serves the smallest probe >= t: negate time so the
        # backward as-of join finds it.
        b = blocks.withColumn("_neg", -F.unix_micros("block_timestamp_utc"))
        pp = p.withColumn("_pneg", -F.unix_micros("_pts"))
        out = asof_join(b, pp, None, "_neg", None, "_pneg", [], {"probe_ts": "_pts"}, DAY_MICROS)
        return out.drop("_neg")
    b = blocks
    return asof_join(b, p, None, "block_timestamp_utc", None, "_pts", [], {"probe_ts": "_pts"})


def block_at_or_before(probes: DataFrame, dim: DataFrame) -> DataFrame:
    """For each ``probe_ts``: the block with the greatest timestamp at or before
    it (ties to the greater number); NULL when no block is that early."""
    assigned = _assign_blocks(dim.select("block_number", "block_timestamp_utc"), probes, forward=True)
    best = assigned.where(F.col("probe_ts").isNotNull()).groupBy("probe_ts").agg(
        F.max(F.struct("block_timestamp_utc", "block_number")).alias("_b")
    )
    # Carry the latest block forward over the probe set (one row per probe).
    w = Window.orderBy("probe_ts").rowsBetween(Window.unboundedPreceding, 0)
    out = probes.select("probe_ts").join(best, "probe_ts", "left")
    out = out.withColumn("_c", F.max("_b").over(w))
    return out.select("probe_ts", F.col("_c.block_number").alias("block_number"))


def nearest_block(probes: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each ``probe_ts``: the block closest in time in either direction; on
    equal distance the smaller number wins."""
    b = blocks.select(F.col("number").alias("block_number"), F.col("timestamp").alias("block_timestamp_utc"))
    back = _assign_blocks(b, probes, forward=True)
    back = back.where(F.col("probe_ts").isNotNull()).groupBy("probe_ts").agg(
        F.max(F.struct(F.col("block_timestamp_utc"), (-F.col("block_number")).alias("neg_number"))).alias("_bb")
    )
    fwd = _assign_blocks(b, probes, forward=False)
    fwd = fwd.where(F.col("probe_ts").isNotNull()).groupBy("probe_ts").agg(
        F.min(F.struct("block_timestamp_utc", "block_number")).alias("_fb")
    )
    out = probes.select("probe_ts").join(back, "probe_ts", "left").join(fwd, "probe_ts", "left")
    up = Window.orderBy("probe_ts").rowsBetween(Window.unboundedPreceding, 0)
    # A running frame in descending order: Spark updates it row by row, where
    # an unbounded-following frame would be re-evaluated for every row.
    down = Window.orderBy(F.col("probe_ts").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("_b", F.max("_bb").over(up)).withColumn("_f", F.min("_fb").over(down))
    pt = F.unix_seconds("probe_ts")
    db = pt - F.unix_seconds(F.col("_b.block_timestamp_utc"))
    df_ = F.unix_seconds(F.col("_f.block_timestamp_utc")) - pt
    bnum = -F.col("_b.neg_number")
    fnum = F.col("_f.block_number")
    pick_back = F.col("_f").isNull() | (
        F.col("_b").isNotNull() & ((db < df_) | ((db == df_) & (bnum <= fnum)))
    )
    return out.select(
        "probe_ts",
        F.when(pick_back, bnum).otherwise(fnum).alias("block_number"),
        F.when(pick_back, db).otherwise(df_).cast("bigint").alias("distance_seconds"),
    )


def hourly_probes(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every whole UTC hour from ``start`` to ``end`` inclusive, as ``probe_ts``."""
    return spark.range(1).select(
        F.explode(F.sequence(utc(start), utc(end), F.expr("INTERVAL 1 HOUR"))).alias(
            "probe_ts"
        )
    )


# --- jobs -------------------------------------------------------------------


def dim_blocks_job(spark: SparkSession, base: str) -> DataFrame:
    out = dim_blocks(Inputs(spark, base).blocks)
    return sinks.write_and_reload(out, config.table_path(spark, "dim_blocks"))

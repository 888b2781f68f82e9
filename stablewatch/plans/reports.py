"""Reports over classified transfers and daily flows.

Aggregations combine map-side before their shuffle; distinct counts are
two-level aggregates keyed by (group, value); ranked top-k per group is a
``row_number`` filter that Spark turns into a per-task group limit before the
shuffle, so a token with millions of receivers moves only k rows per task.
Calendar grids are generated with ``sequence``/``explode`` from the observed
date range rather than by cross joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.operators.quantiles import exact_quantile
from stablewatch.operators.lookup import bounded_broadcast
from stablewatch.operators.windows import top_k
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs


def hourly_flows(classified: DataFrame) -> DataFrame:
    return classified.groupBy(
        F.date_trunc("hour", "ts").alias("hour"), "token", "category", "direction", "from_type", "to_type"
    ).agg(
        F.countDistinct("tx_hash").alias("tx_count"),
        F.coalesce(F.sum("amount_norm"), F.lit(0.0)).alias("total_amount"),
        F.countDistinct("from_addr").alias("senders"),
        F.countDistinct("to_addr").alias("receivers"),
    )


def zero_filled_flow_grid(flows: DataFrame, tokens: tuple[str, ...] = config.TRACKED_TOKENS) -> DataFrame:
    """Every calendar date of the flows' range x tracked token x the seven
    classifier (category, direction) pairs, with zero-filled measures."""
    span = flows.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    pairs = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(d).alias("direction")) for c, d in config.CATEGORY_DIRECTION_PAIRS])
    grid = (
        span.where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi")).alias("date"))
        .select("date", F.explode(F.array(*[F.lit(t) for t in tokens])).alias("token"))
        .select("date", "token", F.inline(pairs))
    )
    keys = ["date", "token", "category", "direction"]
    measures = flows.groupBy(*keys).agg(F.sum("tx_count").alias("tx_count"), F.sum("total_amount").alias("total_amount"))
    out = grid.join(measures, keys, "left")
    return out.select(
        *keys,
        F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )


def amount_outlier_tags(classified: DataFrame, dust_cutoff: float = 1.0, q: float = 0.999) -> DataFrame:
    """Dust (below ``dust_cutoff``) and outlier (above the token's exact
    ``q`` quantile) tags on every row; no row is dropped."""
    thr = exact_quantile(classified, ["token"], "amount_norm", q).withColumnRenamed("quantile", "outlier_threshold")
    out = classified.join(bounded_broadcast(thr), "token", "left")
    amt = F.col("amount_norm")
    return out.select(
        "tx_hash",
        "log_index",
        "token",
        "amount_norm",
        "outlier_threshold",
        F.coalesce(amt < F.lit(dust_cutoff), F.lit(False)).alias("is_dust"),
        F.coalesce(amt > F.col("outlier_threshold"), F.lit(False)).alias("is_outlier"),
    )


def address_outflow_velocity(classified: DataFrame, days: int = 7) -> DataFrame:
    daily = (
        classified.where(F.col("from_addr").isNotNull() & (F.col("from_addr") != config.ZERO_ADDRESS))
        .groupBy(F.col("from_addr").alias("address"), "token", F.to_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("transfers"), F.coalesce(F.sum("amount_norm"), F.lit(0.0)).alias("outflow"))
    )
    # Windows run per (address, token) over at most one row per day.
    w = Window.partitionBy("address", "token").orderBy("date")
    daynum = F.datediff(F.col("date"), F.lit(dt.date(1970, 1, 1)))
    wr = Window.partitionBy("address", "token").orderBy(daynum).rangeBetween(-(days - 1), 0)
    return daily.select(
        "address",
        "token",
        "date",
        "transfers",
        "outflow",
        F.lag("outflow").over(w).alias("prev_outflow"),
        F.sum("outflow").over(wr).alias("outflow_7d"),
    )


def daily_active_addresses_approx(classified: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct senders and receivers per UTC date and token.

    DataSketches HLL sketches are merged map-side, so no address list is ever
    gathered.  Small cardinalities stay in the sketch's exact coupon-list
    mode; at large ones ``lg_config_k`` = 16 gives about 0.4 % relative
    standard error, far inside a 5 % bound.
    """
    return classified.groupBy(F.to_date("ts").alias("date"), "token").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("from_addr", lg_config_k)).alias("senders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("to_addr", lg_config_k)).alias("receivers"),
    )


def top_counterparties(classified: DataFrame, k: int = 10, label_dim: DataFrame | None = None) -> DataFrame:
    """Per token, the ``k`` addresses receiving the most volume (ties by
    address), with their entity type.

    With ``label_dim`` the per-receiver aggregate keeps only fixed-width
    measures (a hash aggregate) and the type is attached to the ``k``
    winners from the label lookup, the same source the receiver type came
    from; without it the type is carried through the aggregate.
    """
    kept = classified.where(F.col("to_addr").isNotNull())
    measures = [F.sum("amount_norm").alias("received"), F.count(F.lit(1)).alias("transfers")]
    if label_dim is None:
        measures.append(F.min("to_type").alias("entity_type"))
    per = kept.groupBy("token", F.col("to_addr").alias("address")).agg(*measures)
    ranked = top_k(per, k, [F.col("received").desc_nulls_last(), F.col("address").asc()], partition=["token"])
    if label_dim is not None:
        types = label_dim.select(F.col("address_key").alias("address"), "entity_type")
        ranked = ranked.join(types, "address", "left")
    return ranked.select("token", F.col("rank").cast("int"), "address", "entity_type", "received", "transfers")


def amount_quantiles(classified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return (
        classified.where(F.col("amount_norm").isNotNull())
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("rows"), F.percentile_approx("amount_norm", [0.5, 0.9], accuracy).alias("_p"))
        .select("token", "rows", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))
    )


def mint_burn_counts(classified: DataFrame) -> DataFrame:
    z = F.lit(config.ZERO_ADDRESS)
    return classified.groupBy("token").agg(
        F.count_if(F.col("from_addr") == z).alias("mints"), F.count_if(F.col("to_addr") == z).alias("burns")
    )


def flow_day_counts(flows: DataFrame) -> DataFrame:
    counts = flows.groupBy("token", "category", "direction").agg(F.count(F.lit(1)).alias("days"))
    # At most tokens x categories x directions rows: one ranking window.
    w = Window.orderBy(F.col("days").desc(), "token", "category", "direction")
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def top_values(classified: DataFrame, k: int = 5, columns: tuple[str, ...] = ("category", "direction")) -> DataFrame:
    parts = []
    for c in columns:
        counts = classified.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        ranked = top_k(counts, k, [F.col("row_count").desc(), F.col("value").asc()])
        parts.append(ranked.select(F.lit(c).alias("column_name"), "value", "row_count", F.col("rank").cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_rows(df: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """``k`` rows drawn at random but reproducibly: rows are ordered by a
    seeded hash of all their columns, a distributed top-k."""
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])
    return df.withColumn("_h", h).orderBy("_h", *df.columns).limit(k).drop("_h")


def event_replay(flows: DataFrame, start: dt.date = dt.date(2023, 3, 8), end: dt.date = dt.date(2023, 3, 16)) -> DataFrame:
    return flows.where(F.col("date").between(F.lit(start), F.lit(end))).orderBy("date", "token", "category", "direction")


def retag_mint_burn(classified: DataFrame) -> DataFrame:
    z = F.lit(config.ZERO_ADDRESS)
    cat2 = F.when(F.col("from_addr") == z, F.lit("MINT")).when(F.col("to_addr") == z, F.lit("BURN")).otherwise(F.col("category"))
    return classified.select("tx_hash", "log_index", "from_addr", "to_addr", "category", cat2.alias("category2"))


def _classified(spark, base):
    return TR.classified_chain(Inputs(spark, base))


def _flows(spark, base):
    return TR.daily_flows(_classified(spark, base))


# --- jobs -------------------------------------------------------------------


def hourly_flows_job(spark: SparkSession, base: str) -> DataFrame:
    return hourly_flows(_classified(spark, base))


def zero_filled_flow_grid_job(spark: SparkSession, base: str) -> DataFrame:
    return zero_filled_flow_grid(_flows(spark, base))


def amount_outlier_tags_job(spark: SparkSession, base: str) -> DataFrame:
    return amount_outlier_tags(_classified(spark, base))


def address_outflow_velocity_job(spark: SparkSession, base: str) -> DataFrame:
    return address_outflow_velocity(_classified(spark, base))


def daily_active_addresses_approx_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_active_addresses_approx(_classified(spark, base))


def top_counterparties_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    labels = inp.address_labels
    return top_counterparties(TR.classified_chain(inp), 10, bounded_broadcast(TR.address_label_dimension(labels), bound=labels))


def amount_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return amount_quantiles(_classified(spark, base))


def mint_burn_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return mint_burn_counts(_classified(spark, base))


def flow_day_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return flow_day_counts(_flows(spark, base))


def top_values_job(spark: SparkSession, base: str) -> DataFrame:
    return top_values(_classified(spark, base))


def sample_transfers_job(spark: SparkSession, base: str) -> DataFrame:
    return sample_rows(_classified(spark, base), 3, 42)


def event_replay_job(spark: SparkSession, base: str) -> DataFrame:
    return event_replay(_flows(spark, base))


def retag_mint_burn_job(spark: SparkSession, base: str) -> DataFrame:
    return retag_mint_burn(_classified(spark, base))

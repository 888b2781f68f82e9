"""Point-in-time peg-risk and censorship-risk features for every transfer.

Each feature is a lookup of a small side into the transfer fact:
sanctions (distinct addresses), first freeze block per subject, and the
latest oracle price at or before the transfer (a bucketed as-of join).  All
three are broadcast after a size check, so the transfer table is streamed
once without a shuffle and keeps exactly one row per input row.  Features
look only backwards in time, so later prices or freeze events never change
an earlier row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.operators.asof import asof_join
from stablewatch.functions.times import utc
from stablewatch.operators.lookup import bounded_broadcast, computed_lookup
from stablewatch.plans import freeze as FZ
from stablewatch.plans import logs as L
from stablewatch.plans import oracle as O
from stablewatch.plans import sanctions as S
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks

FEATURE_COLUMNS = [
    "block_number",
    "block_timestamp_utc",
    "tx_hash",
    "log_index",
    "token",
    "amount_norm",
    "from_addr",
    "to_addr",
    "category",
    "direction",
    "direct_sanctions_risk",
    "freeze_event_risk",
    "oracle_deviation_bps",
    "liquidity_risk_score",
]


def freeze_event_flags(transfers: DataFrame, freeze_extract: DataFrame) -> DataFrame:
    """``freeze_event_risk``: sender or receiver had any freeze event (any kind,
    either contract) at or before the transfer's block.  Only each subject's
    first event block matters, so the lookup has one row per subject."""
    first = computed_lookup(
        freeze_extract.where(F.col("subject_address").isNotNull())
        .groupBy(F.col("subject_address").alias("_subj"))
        .agg(F.min("block_number").alias("_first"))
    )
    f = first.select(F.col("_subj").alias("_fs"), F.col("_first").alias("_ff"))
    t = first.select(F.col("_subj").alias("_ts"), F.col("_first").alias("_tf"))
    j = transfers.join(f, F.col("from_addr") == F.col("_fs"), "left").join(t, F.col("to_addr") == F.col("_ts"), "left")
    flag = F.coalesce(F.col("_ff") <= F.col("block_number"), F.lit(False)) | F.coalesce(
        F.col("_tf") <= F.col("block_number"), F.lit(False)
    )
    return j.withColumn("freeze_event_risk", flag).drop("_fs", "_ff", "_ts", "_tf")


def transfer_peg_deviation(transfers: DataFrame, tokens: DataFrame, prices: DataFrame) -> DataFrame:
    """The token's latest oracle price at or before the transfer, and its
    deviation from one dollar in basis points for the pegged feeds."""
    feed = bounded_broadcast(
        TR.token_dimension(tokens).select(F.col("token_address").alias("_fta"), F.col("feed").alias("symbol")), bound=tokens
    )
    t = transfers.join(feed, F.col("token_address") == F.col("_fta"), "left").drop("_fta")
    p = prices.select("symbol", "block_timestamp_utc", "block_number", "log_index", "price_scaled")
    priced = asof_join(t, p, "symbol", "ts", "symbol", "block_timestamp_utc", ["block_number", "log_index"], {"price": "price_scaled"})
    dev = F.when(F.col("symbol").isin(*config.PEGGED_FEEDS) & F.col("price").isNotNull(), O.deviation_bps(F.col("price")))
    return priced.withColumn("oracle_deviation_bps", dev.cast("decimal(38,5)"))


def risk_features(
    classified: DataFrame,
    sanctions: DataFrame,
    freeze_extract: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    start: dt.date = config.PERIOD_START,
    end: dt.date = config.PERIOD_END,
) -> DataFrame:
    """Sanctions flag, freeze-event flag and oracle deviation for every
    classified transfer in the period; the liquidity score is a typed NULL
    until pool-depth data exists."""
    t = classified.where(L.in_period(F.col("ts"), start, end))
    t = S.sanction_flags(t, sanctions)
    t = freeze_event_flags(t, freeze_extract)
    t = transfer_peg_deviation(t, tokens, prices)
    return t.select(
        "block_number",
        F.col("ts").alias("block_timestamp_utc"),
        "tx_hash",
        "log_index",
        "token",
        "amount_norm",
        "from_addr",
        "to_addr",
        "category",
        "direction",
        "direct_sanctions_risk",
        "freeze_event_risk",
        "oracle_deviation_bps",
        F.lit(None).cast("double").alias("liquidity_risk_score"),
    )


def training_slice(
    features: DataFrame,
    as_of: dt.datetime = dt.datetime(2025, 12, 31, 23, 59, 59, 999999),
    token: str = "usdc",
    category: str | None = "DEX_SWAP",
    months: int = 12,
) -> DataFrame:
    """Feature rows of one token (and category) over the trailing months up to ``as_of``."""
    ts = utc(as_of)
    cond = (F.col("token") == token) & (F.col("block_timestamp_utc") <= ts)
    cond = cond & (F.col("block_timestamp_utc") >= (ts - F.expr(f"INTERVAL {months} MONTHS")))
    if category is not None:
        cond = cond & (F.col("category") == category)
    return features.where(cond)


def daily_price_match_rate(features: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return features.groupBy(F.to_date("block_timestamp_utc").alias("date"), "token").agg(
        n.alias("rows"),
        (F.count_if(F.col("oracle_deviation_bps").isNotNull()) / n).alias("priced_share"),
        (F.count_if(F.col("direct_sanctions_risk")) / n).alias("sanctioned_share"),
        (F.count_if(F.col("freeze_event_risk")) / n).alias("freeze_share"),
    )


def address_risk_status(snapshot: DataFrame, sanctions: DataFrame, label_dim: DataFrame) -> DataFrame:
    """One status per address: on-chain freeze over off-chain sanctions over labels."""
    frozen = (
        snapshot.where(F.col("subject").isNotNull())
        .groupBy(F.col("subject").alias("address"))
        .agg(F.count_if(F.col("is_blacklisted")).alias("frozen_tokens"))
    )
    listed = sanctions.select("address").distinct().withColumn("is_sanctioned", F.lit(True))
    labels = label_dim.select(F.col("address_key").alias("address"), "entity_type")
    addrs = frozen.select("address").unionByName(listed.select("address")).unionByName(labels.select("address")).distinct()
    out = addrs.join(frozen, "address", "left").join(listed, "address", "left").join(labels, "address", "left")
    ft = F.coalesce(F.col("frozen_tokens"), F.lit(0)).cast("bigint")
    sanctioned = F.coalesce(F.col("is_sanctioned"), F.lit(False))
    status = F.when(ft > 0, F.lit("frozen")).when(sanctioned, F.lit("sanctioned")).otherwise(F.lit("labeled"))
    return out.select("address", status.alias("status"), ft.alias("frozen_tokens"), sanctioned.alias("is_sanctioned"), "entity_type")


# Weights of the combined score: censorship signals first, then peg stress.
RISK_WEIGHTS = {"sanctions": 0.5, "freeze": 0.3, "peg": 0.2}
PEG_STRESS_BPS = 100.0


def weighted_risk_score(features: DataFrame, weights: dict[str, float] = RISK_WEIGHTS) -> DataFrame:
    """A 0-1 score per transfer: weighted sanctions and freeze flags plus peg
    stress (deviation over ``PEG_STRESS_BPS``, capped at 1; 0 when unpriced).
    The liquidity score joins the sum once it is populated."""
    peg = F.least(F.coalesce(F.col("oracle_deviation_bps").cast("double"), F.lit(0.0)) / PEG_STRESS_BPS, F.lit(1.0))
    liq = F.coalesce(F.col("liquidity_risk_score"), F.lit(0.0))
    score = (
        F.col("direct_sanctions_risk").cast("double") * weights["sanctions"]
        + F.col("freeze_event_risk").cast("double") * weights["freeze"]
        + peg * weights["peg"]
        + liq * weights.get("liquidity", 0.0)
    )
    return features.select(
        "tx_hash",
        "log_index",
        "block_number",
        "block_timestamp_utc",
        "token",
        "direct_sanctions_risk",
        "freeze_event_risk",
        "oracle_deviation_bps",
        peg.alias("peg_stress"),
        score.alias("risk_score"),
    )


def address_exposure_daily(
    classified: DataFrame,
    sanctions: DataFrame,
    freeze_extract: DataFrame,
    start: dt.date = config.PERIOD_START,
    end: dt.date = config.PERIOD_END,
) -> DataFrame:
    """Per UTC date, token and address: how much it sent to and received from
    flagged counterparties -- listed in the sanctions lists, or with a freeze
    event at or before the transfer's block -- for screening reports.

    Each transfer is flagged on both ends with the same lookups as the risk
    features, then split into a sender row and a receiver row and summed per
    address, so a hot wallet is aggregated map-side like any other key.
    """
    t = classified.where(L.in_period(F.col("ts"), start, end))
    listed = computed_lookup(sanctions.select("address").distinct())
    first = computed_lookup(
        freeze_extract.where(F.col("subject_address").isNotNull())
        .groupBy(F.col("subject_address").alias("address"))
        .agg(F.min("block_number").alias("first_block"))
    )
    for side in ("from", "to"):
        col = f"{side}_addr"
        t = t.join(listed.select(F.col("address").alias(f"_l_{side}")), F.col(col) == F.col(f"_l_{side}"), "left")
        t = t.join(
            first.select(F.col("address").alias(f"_f_{side}"), F.col("first_block").alias(f"_fb_{side}")),
            F.col(col) == F.col(f"_f_{side}"),
            "left",
        )
        flagged = F.col(f"_l_{side}").isNotNull() | F.coalesce(F.col(f"_fb_{side}") <= F.col("block_number"), F.lit(False))
        t = t.withColumn(f"{side}_flagged", flagged)
    amount = F.coalesce(F.col("amount_norm"), F.lit(0.0))
    sides = F.array(
        F.struct(F.col("from_addr").alias("address"), F.when(F.col("to_flagged"), amount).otherwise(0.0).alias("sent"),
                 F.lit(0.0).alias("received"), F.col("to_flagged").alias("hit"), F.lit(1).alias("n")),
        F.struct(F.col("to_addr").alias("address"), F.lit(0.0).alias("sent"),
                 F.when(F.col("from_flagged"), amount).otherwise(0.0).alias("received"), F.col("from_flagged").alias("hit"),
                 # A transfer to oneself is one transfer.
                 F.when(F.col("from_addr") == F.col("to_addr"), 0).otherwise(1).alias("n")),
    )
    rows = t.select(F.to_date("ts").alias("date"), "token", F.inline(sides)).where(F.col("hit") & F.col("address").isNotNull())
    return rows.groupBy("date", "token", "address").agg(
        F.sum("n").alias("flagged_transfers"),
        F.sum("sent").alias("sent_to_flagged"),
        F.sum("received").alias("received_from_flagged"),
    )


def features_chain(inp: Inputs) -> DataFrame:
    return risk_features(
        TR.classified_chain(inp),
        S.sanctions_chain(inp),
        FZ.extract_chain(inp),
        inp.tokens,
        O.prices_chain(inp),
    )


# --- jobs -------------------------------------------------------------------


def freeze_event_flags_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    out = freeze_event_flags(TR.classified_chain(inp), FZ.extract_chain(inp))
    return out.select("tx_hash", "log_index", "block_number", "token", "from_addr", "to_addr", "freeze_event_risk")


def transfer_peg_deviation_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    out = transfer_peg_deviation(TR.classified_chain(inp), inp.tokens, O.prices_chain(inp))
    return out.select("tx_hash", "log_index", "ts", "token", "symbol", "price", "oracle_deviation_bps")


def risk_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the feature rows and register them as ``v_prs_crs_features``."""
    feats = features_chain(Inputs(spark, base))
    return sinks.register(feats, "v_prs_crs_features", config.table_path(spark, "v_prs_crs_features"))


def training_slice_job(spark: SparkSession, base: str) -> DataFrame:
    """Training rows of usdc exchange-pool swaps over the trailing twelve
    months, written as the named table ``train_usdc_12m_dex``."""
    sl = training_slice(features_chain(Inputs(spark, base)))
    path = config.table_path(spark, "train_usdc_12m_dex")
    return sinks.save_named_table(sl, "train_usdc_12m_dex", path)


def daily_price_match_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_price_match_rate(features_chain(Inputs(spark, base)))


def address_risk_status_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return address_risk_status(
        FZ.freeze_snapshot(FZ.enriched_chain(inp)),
        S.sanctions_chain(inp),
        TR.address_label_dimension(inp.address_labels),
    )


def weighted_risk_score_job(spark: SparkSession, base: str) -> DataFrame:
    return weighted_risk_score(features_chain(Inputs(spark, base)))


def address_exposure_daily_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return address_exposure_daily(TR.classified_chain(inp), S.sanctions_chain(inp), FZ.extract_chain(inp))

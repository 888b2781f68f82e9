"""Blacklist (freeze) events: actions, validity timelines, snapshots and their
effect on transfers.

Freeze events are few, but the transfer side they are matched against is
the largest fact, and a frozen address can be a hot wallet.  Matching is
therefore always a lookup of the small event side -- broadcast when its size
allows -- or an as-of join keyed by (contract, address), never a pairing of
transfers with transfers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions.text import ascii_lower
from stablewatch.operators.asof import DAY_MICROS, asof_join
from stablewatch.operators.lookup import bounded_broadcast, materialize
from stablewatch.operators.windows import latest_per_key, with_next
from stablewatch.plans import logs as L
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs

ON, OFF, OTHER = "blacklist_on", "blacklist_off", "other"
EVENT_COLUMNS = ["block_number", "block_timestamp_utc", "tx_hash", "log_index"]


def enrich_freeze_events(extract: DataFrame, event_topics: DataFrame) -> DataFrame:
    """blacklist_on for Blacklisted / AddedBlackList, blacklist_off for
    UnBlacklisted / RemovedBlackList, other for anything else."""
    names = L.topic_lookup(event_topics, config.BLACKLIST_ON_EVENTS + config.BLACKLIST_OFF_EVENTS)
    names = names.select(F.col("topic0").alias("_t0"), F.col("event").alias("_event"))
    action = (
        F.when(F.col("_event").isin(*config.BLACKLIST_ON_EVENTS), F.lit(ON))
        .when(F.col("_event").isin(*config.BLACKLIST_OFF_EVENTS), F.lit(OFF))
        .otherwise(F.lit(OTHER))
    )
    j = extract.join(bounded_broadcast(names, bound=event_topics), F.col("event_sig") == F.col("_t0"), "left")
    return j.select(
        ascii_lower("token_contract").alias("token"),
        "event_sig",
        ascii_lower("subject_address").alias("subject"),
        *EVENT_COLUMNS,
        action.alias("action"),
    )


def freeze_policy_events(extract: DataFrame, event_topics: DataFrame) -> DataFrame:
    """Action from the topic policy table; unmapped topics get NULL."""
    policy = event_topics.groupBy(F.col("topic0").alias("_t0")).agg(F.min("action").alias("action"))
    j = extract.join(bounded_broadcast(policy, bound=event_topics), F.col("event_sig") == F.col("_t0"), "left")
    return j.select(
        ascii_lower("token_contract").alias("token"),
        ascii_lower("subject_address").alias("subject"),
        F.col("event_sig").alias("topic0"),
        "action",
        *EVENT_COLUMNS,
    )


def _state_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("action").isin(ON, OFF))


def freeze_timeline(enriched: DataFrame) -> DataFrame:
    """Each on/off event holds until the pair's next on/off event (NULL for the
    last); repeated states are not merged."""
    ev = with_next(
        _state_events(enriched),
        ["token", "subject"],
        ["block_number", "log_index"],
        {"to_block_excl": "block_number", "to_ts_excl": "block_timestamp_utc"},
    )
    return ev.select(
        "token",
        "subject",
        F.col("block_number").alias("from_block"),
        "to_block_excl",
        F.col("block_timestamp_utc").alias("from_ts"),
        "to_ts_excl",
        (F.col("action") == ON).alias("is_blacklisted"),
        "log_index",
    )


def freeze_policy_timeline(policy_events: DataFrame) -> DataFrame:
    """As the timeline but per action too, so an on interval lasts until the
    next on and on/off intervals overlap."""
    ev = with_next(
        _state_events(policy_events),
        ["token", "subject", "action"],
        ["block_number", "log_index"],
        {"to_block_excl": "block_number", "to_ts_excl": "block_timestamp_utc"},
    )
    return ev.select(
        "token",
        "subject",
        (F.col("action") == ON).alias("is_on"),
        F.col("block_number").alias("from_block"),
        "to_block_excl",
        F.col("block_timestamp_utc").alias("from_ts"),
        "to_ts_excl",
        "log_index",
    )


def freeze_snapshot(events: DataFrame) -> DataFrame:
    """Latest on/off state per (token, subject) and the block it was set in."""
    ev = _state_events(events).withColumn("_on", F.col("action") == ON)
    latest = latest_per_key(ev, ["token", "subject"], ["block_number", "log_index"], ["_on"])
    return latest.select(
        "token", "subject", F.col("_on").alias("is_blacklisted"), F.col("block_number").alias("last_update_block")
    )


def freeze_counts(extract: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    counts = extract.groupBy("token_contract").agg(F.count(F.lit(1)).alias("events"))
    # One row per contract: the ranking window runs over that small table.
    w = Window.orderBy(F.col("events").desc(), F.col("token_contract").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def freeze_event_activity(enriched: DataFrame, classified: DataFrame, days: int = 7) -> DataFrame:
    """Activity of each newly blacklisted subject in the ``days`` before and
    after the event, all tokens together.

    Each transfer is taken as two sides, sender and receiver, and matched to
    events by an equi-join on the subject with the time window as a residual,
    so it only meets the events of its own addresses; a self-transfer counts
    once in the row counts and in both sums.
    """
    switched_on = enriched.where((F.col("action") == ON) & F.col("subject").isNotNull())
    ev = materialize(
        switched_on.select(
            F.col("tx_hash").alias("e_tx"),
            F.col("log_index").alias("e_li"),
            F.col("token").alias("e_token"),
            F.col("subject").alias("e_subject"),
            F.col("block_timestamp_utc").alias("e_ts"),
        )
    )
    sides = [F.struct(F.lit(side).alias("_side"), F.col(f"{side}_addr").alias("_addr")) for side in ("from", "to")]
    t = classified.select("ts", "from_addr", "amount_norm", F.inline(F.array(*sides)))
    span = F.expr(f"INTERVAL {days} DAYS")
    window = (F.col("ts") >= F.col("e_ts") - span) & (F.col("ts") < F.col("e_ts") + span)
    m = t.join(bounded_broadcast(ev), (F.col("_addr") == F.col("e_subject")) & window)
    before = F.col("ts") < F.col("e_ts")
    counted = (F.col("_side") == "from") | ~F.col("from_addr").eqNullSafe(F.col("e_subject"))
    is_from = F.col("_side") == "from"
    is_to = F.col("_side") == "to"

    def agg(period):
        return [
            F.count_if(period & counted),
            F.sum(F.when(period & is_from, F.col("amount_norm"))),
            F.sum(F.when(period & is_to, F.col("amount_norm"))),
        ]

    b, a = agg(before), agg(~before)
    stats = m.groupBy("e_tx", "e_li").agg(
        b[0].alias("before_count"),
        b[1].alias("before_sent"),
        b[2].alias("before_received"),
        a[0].alias("after_count"),
        a[1].alias("after_sent"),
        a[2].alias("after_received"),
    )
    out = ev.join(stats, ["e_tx", "e_li"], "left")
    zero = F.lit(0.0)
    return out.select(
        F.col("e_tx").alias("tx_hash"),
        F.col("e_li").alias("log_index"),
        F.col("e_token").alias("token"),
        F.col("e_subject").alias("subject"),
        F.col("e_ts").alias("event_ts"),
        F.coalesce("before_count", F.lit(0)).cast("bigint").alias("before_count"),
        F.coalesce("before_sent", zero).alias("before_sent"),
        F.coalesce("before_received", zero).alias("before_received"),
        F.coalesce("after_count", F.lit(0)).cast("bigint").alias("after_count"),
        F.coalesce("after_sent", zero).alias("after_sent"),
        F.coalesce("after_received", zero).alias("after_received"),
    )


def freeze_exposure_windows(enriched: DataFrame, classified: DataFrame, days: int = 7, symbols: tuple[str, ...] = config.TRACKED_TOKENS) -> DataFrame:
    """What each subject sent and received, per token, in the ``days`` before and
    after every blacklisting and un-blacklisting; one row per event and token,
    also when nothing moved.

    A transfer counts for every event whose window it lies in, and a
    self-transfer as both sent and received.
    """
    events = enriched.where(F.col("action").isin(ON, OFF) & F.col("subject").isNotNull())
    events = materialize(events.select("tx_hash", "log_index", "subject", "action", F.col("block_timestamp_utc").alias("event_ts")))
    sides = [F.struct(F.lit(name).alias("side"), F.col(f"{end}_addr").alias("subject")) for name, end in (("sent", "from"), ("received", "to"))]
    moved = classified.select("ts", F.col("token").alias("transfer_token"), "amount_norm", F.inline(F.array(*sides)))
    met = moved.join(bounded_broadcast(events), "subject").where(F.abs(F.unix_micros("ts") - F.unix_micros("event_ts")) <= days * DAY_MICROS)
    period = {"before": F.col("ts") < F.col("event_ts"), "after": (F.col("ts") >= F.col("event_ts")) & (F.col("ts") < F.col("event_ts") + F.make_dt_interval(F.lit(days)))}
    sums = {}
    for when, inside in period.items():
        for side in ("sent", "received"):
            chosen = inside & (F.col("side") == side)
            sums[f"{when}_{side}_count"] = F.count_if(chosen)
            sums[f"{when}_{side}_amount"] = F.sum(F.when(chosen, F.col("amount_norm")))
    key = ["tx_hash", "log_index", "transfer_token"]
    found = met.groupBy(*key).agg(*[total.alias(name) for name, total in sums.items()])
    every = events.withColumn("transfer_token", F.explode(F.array(*map(F.lit, symbols))))
    totals = [F.coalesce(name, F.lit(0.0 if name.endswith("amount") else 0)).alias(name) for name in sums]
    return every.join(found, key, "left").select(*key, "subject", "action", "event_ts", *totals)


def transfer_frozen_state(classified: DataFrame, timeline: DataFrame) -> DataFrame:
    """Whether sender and receiver were blacklisted on the transfer's contract
    at its block: the state of the latest timeline interval of that
    (contract, address) starting at or before the block."""
    tl = timeline.withColumn("_key", F.concat_ws("|", "token", "subject")).select(
        "_key", "from_block", "log_index", "is_blacklisted"
    ).withColumnRenamed("log_index", "_tl_li")
    # Both sides look up the same intervals: the logs behind them are read once.
    tl = materialize(tl)
    out = classified.withColumn("_fk", F.concat_ws("|", "token_address", "from_addr")).withColumn(
        "_tk", F.concat_ws("|", "token_address", "to_addr")
    )
    out = out.withColumn("_fk", F.when(F.col("from_addr").isNotNull(), F.col("_fk"))).withColumn(
        "_tk", F.when(F.col("to_addr").isNotNull(), F.col("_tk"))
    )
    for side, key in (("from", "_fk"), ("to", "_tk")):
        # Coarse block buckets (about five months): each key has few intervals,
        # so a wide bucket keeps the copied interval table small.
        out = asof_join(
            out, tl, key, "block_number", "_key", "from_block", ["_tl_li"], {f"_{side}_on": "is_blacklisted"}, 1 << 20
        )
    return out.select(
        "tx_hash",
        "log_index",
        "block_number",
        "token",
        "from_addr",
        "to_addr",
        F.coalesce("_from_on", F.lit(False)).alias("from_frozen"),
        F.coalesce("_to_on", F.lit(False)).alias("to_frozen"),
    )


def extract_chain(inp: Inputs) -> DataFrame:
    return L.freeze_event_extract(inp.logs, inp.blocks, inp.tokens, inp.event_topics)


def enriched_chain(inp: Inputs) -> DataFrame:
    return enrich_freeze_events(extract_chain(inp), inp.event_topics)


def policy_chain(inp: Inputs) -> DataFrame:
    return freeze_policy_events(extract_chain(inp), inp.event_topics)


# --- jobs -------------------------------------------------------------------


def freeze_events_enriched_job(spark: SparkSession, base: str) -> DataFrame:
    return enriched_chain(Inputs(spark, base))


def freeze_policy_events_job(spark: SparkSession, base: str) -> DataFrame:
    return policy_chain(Inputs(spark, base))


def freeze_timeline_job(spark: SparkSession, base: str) -> DataFrame:
    return freeze_timeline(enriched_chain(Inputs(spark, base)))


def freeze_policy_timeline_job(spark: SparkSession, base: str) -> DataFrame:
    return freeze_policy_timeline(policy_chain(Inputs(spark, base)))


def freeze_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    return freeze_snapshot(enriched_chain(Inputs(spark, base)))


def freeze_policy_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    return freeze_snapshot(policy_chain(Inputs(spark, base)))


def freeze_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return freeze_counts(extract_chain(Inputs(spark, base)))


def freeze_event_activity_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return freeze_event_activity(enriched_chain(inp), TR.classified_chain(inp))


def transfer_freeze_exposure_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Transfers around every on and off event, with subjects from topic or payload."""
    inp = Inputs(spark, base)
    extract = L.freeze_event_extract(inp.logs, inp.blocks, inp.tokens, inp.event_topics, payload_subjects=True)
    return freeze_exposure_windows(enrich_freeze_events(extract, inp.event_topics), TR.classified_chain(inp))


def transfer_frozen_state_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    classified = TR.classified_chain(inp).where(L.in_period(F.col("ts"), config.PERIOD_START, config.PERIOD_END))
    return transfer_frozen_state(classified, freeze_timeline(enriched_chain(inp)))

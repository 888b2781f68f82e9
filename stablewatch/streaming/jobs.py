"""The streaming jobs.

* ``incremental_daily_flows``: classified rows are written per (date, batch),
  then the flows of the dates the batch touched are recomputed from the
  stored rows and only those date partitions are replaced.  Exact distinct
  transaction counts survive any file split, order, replay or restart, and no
  watermark is used because late rows must still update their date.
* ``freeze_state_stream`` / ``oracle_latest_price_stream``: a streaming
  ``max(struct(order..., state...))`` per key (Spark keeps it in the state
  store), emitted in update mode and written as changes to a
  state table.
* ``hourly_swap_activity_stream``: repeated logs are dropped by key in the
  state store, then per (pool, hour) counts and sums are kept likewise.
* ``sanctioned_transfer_alerts_stream``: a stateless stream-static join
  written with the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions import hexwords as hw
from stablewatch.functions.text import address_from_topic, ascii_lower
from stablewatch.operators.lookup import bounded_broadcast, computed_lookup
from stablewatch.plans import freeze as FZ
from stablewatch.plans import logs as L
from stablewatch.plans import oracle as O
from stablewatch.plans import sanctions as S
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks
from stablewatch.streaming.state import MAX_FILES, current_rows, read_if_written, read_stream, run_to_end, stream_home, write_changes


# --- incremental daily flows ---------------------------------------------------


def flows_batch_writer(tokens: DataFrame, labels: DataFrame, home: str):
    """foreachBatch function: classify a batch of raw transfer rows, store them
    under (date, batch id), then rewrite the flows of the touched dates."""
    label_dim = TR.address_label_dimension(labels)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = TR.classify(TR.label_transfers(TR.standardize(TR.extract_transfers(batch, tokens), tokens), label_dim, labels))
        stored = classified.withColumn("date", F.to_date("ts")).withColumn("batch_id", F.lit(batch_id)).persist()
        # Rows are range-partitioned by date (and tokens, addresses inside a
        # date), so each writer task covers a few dates or a slice of a big one.
        sinks.replace_partitions(stored, f"{home}/classified", ["date", "batch_id"], ["token", "from_addr", "to_addr"])
        touched = [r[0] for r in stored.select("date").distinct().collect()]
        stored.unpersist()
        if not touched:
            return
        rows = spark.read.parquet(f"{home}/classified").where(F.col("date").isin(touched))
        flows = TR.daily_flows(rows.drop("date", "batch_id"))
        sinks.replace_partitions(flows, f"{home}/daily_flows", ["date"], ["token", "category", "direction"])

    return write


def incremental_daily_flows(
    spark: SparkSession, folder: str, tokens: DataFrame, labels: DataFrame, home: str, glob: str | None = None, max_files: int = MAX_FILES
) -> DataFrame:
    """Drain the transfer files landed in ``folder`` into the flow tables under
    ``home`` (checkpoint, classified rows per date, daily flows) and return the
    daily flows.  A fresh ``home`` rebuilds from scratch."""
    src = read_stream(spark, folder, "token_transfers", glob, max_files)
    q = (
        src.writeStream.foreachBatch(flows_batch_writer(tokens, labels, home))
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    flows = read_if_written(spark, f"{home}/daily_flows")
    if flows is not None:
        return flows.select(*TR.FLOW_COLUMNS)
    return spark.createDataFrame([], "date date, chain string, token string, category string, direction string, tx_count bigint, total_amount double")


# --- keyed latest-state streams -------------------------------------------------


def _upsert_writer(path: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, path, keys)

    return write


def _run_upsert_stream(state: DataFrame, home: str, keys: list[str]) -> None:
    q = (
        state.writeStream.outputMode("update")
        .foreachBatch(_upsert_writer(f"{home}/table", keys))
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


def freeze_state(logs_stream: DataFrame, tokens: DataFrame, event_topics: DataFrame) -> DataFrame:
    """Streaming latest on/off state per (token, subject) by (block, log index);
    arrival order does not matter and repeated logs change nothing."""
    topics = L.topic_lookup(event_topics, config.FREEZE_EVENTS)
    contracts = L.address_set(tokens.where(F.col("token").isin(*config.FREEZE_TOKENS)), "address")
    sel = L.logs_of(logs_stream, contracts, topics, [tokens, event_topics])
    ev = sel.select(
        F.col("address_l").alias("token_contract"),
        F.col("topic0").alias("event_sig"),
        address_from_topic(F.get(F.col("topics"), 1)).alias("subject_address"),
        "block_number",
        F.col("block_timestamp").alias("block_timestamp_utc"),
        F.col("transaction_hash").alias("tx_hash"),
        "log_index",
    )
    enriched = FZ.enrich_freeze_events(ev, event_topics).where(F.col("action").isin(FZ.ON, FZ.OFF))
    latest = enriched.groupBy("token", "subject").agg(
        F.max(F.struct("block_number", "log_index", (F.col("action") == FZ.ON).alias("on"))).alias("_m")
    )
    return latest.select(
        "token", "subject", F.col("_m.on").alias("is_blacklisted"), F.col("_m.block_number").alias("last_update_block")
    )


def latest_price_state(logs_stream: DataFrame, feeds: DataFrame) -> DataFrame:
    """Streaming newest decoded price per symbol by (time, block, log index)."""
    sel = L.logs_of(logs_stream, L.address_set(feeds, "aggregator", "proxy"), bound=[feeds])
    raw_all = sel.select(
        F.col("address_l").alias("feed_address"),
        "block_number",
        F.col("block_timestamp").alias("block_timestamp_utc"),
        F.col("transaction_hash").alias("tx_hash"),
        "log_index",
        "topic0",
        "data",
        L.hex_bytes(F.col("data")).alias("data_bytes"),
    )
    prices = O.oracle_prices(raw_all, feeds)
    latest = prices.groupBy("symbol").agg(
        F.max(F.struct("block_timestamp_utc", "block_number", "log_index", "price_scaled")).alias("_m")
    )
    return latest.select(
        "symbol",
        F.col("_m.price_scaled").alias("price_scaled"),
        F.col("_m.block_timestamp_utc").alias("block_timestamp_utc"),
        F.col("_m.block_number").alias("block_number"),
        F.col("_m.log_index").alias("log_index"),
    )


def hourly_swap_activity(logs_stream: DataFrame, pools: DataFrame, event_topics: DataFrame) -> DataFrame:
    """Streaming per (pool, hour): swap count, summed |amount0| (NULL once it
    reaches 10^38) and rows with fewer than five complete payload words."""
    topics = L.topic_lookup(event_topics, (config.SWAP_EVENT,))
    sel = L.logs_of(logs_stream, L.address_set(pools, "address"), topics, [pools, event_topics])
    # Repeated logs are exact copies; the key set lives in the state store.
    sel = sel.dropDuplicates(["transaction_hash", "log_index"])
    hexd = hw.payload_hex(F.col("data"))
    amount0 = hw.signed_word(hw.word(hexd, 0))
    words = F.coalesce(F.floor(F.length(hexd) / 64), F.lit(0))
    rows = sel.select(
        F.col("address_l").alias("pool"),
        F.date_trunc("hour", "block_timestamp").alias("hour"),
        # Spark's abs rounds long negative decimals.
        F.when(amount0 < 0, F.try_subtract(F.lit(0).cast("decimal(38,0)"), amount0)).otherwise(amount0).alias("_abs0"),
        (words < 5).alias("_short"),
    )
    agg = rows.groupBy("pool", "hour").agg(
        F.count(F.lit(1)).alias("swaps"),
        F.count("_abs0").alias("_n0"),
        F.try_sum("_abs0").alias("_s0"),
        F.count_if("_short").alias("short"),
    )
    return agg.select(
        "pool",
        "hour",
        "swaps",
        F.when(F.col("_n0") == 0, F.lit(0).cast("decimal(38,0)")).otherwise(F.col("_s0")).cast("decimal(38,0)").alias("abs_amount0"),
        "short",
    )


def sanctioned_alerts(transfers_stream: DataFrame, tokens: DataFrame, sanctions: DataFrame) -> DataFrame:
    """Tracked-token transfers touching a listed address, with the side."""
    tracked = TR.token_dimension(tokens).where(F.col("is_tracked")).select(F.col("token_address").alias("_ta"), F.col("token").alias("token"))
    t = transfers_stream.join(bounded_broadcast(tracked, bound=tokens), ascii_lower("token_address") == F.col("_ta"), "inner")
    t = t.select(
        F.col("transaction_hash").alias("tx_hash"),
        "log_index",
        "block_number",
        F.col("block_timestamp").alias("ts"),
        "token",
        ascii_lower("from_address").alias("from_addr"),
        ascii_lower("to_address").alias("to_addr"),
        F.col("value").alias("amount_raw"),
    )
    listed = computed_lookup(sanctions.select("address").distinct())
    f = listed.select(F.col("address").alias("_lf"))
    g = listed.select(F.col("address").alias("_lt"))
    flagged = t.join(f, F.col("from_addr") == F.col("_lf"), "left").join(g, F.col("to_addr") == F.col("_lt"), "left")
    hit_from, hit_to = F.col("_lf").isNotNull(), F.col("_lt").isNotNull()
    side = F.when(hit_from & hit_to, F.lit("both")).when(hit_from, F.lit("from")).otherwise(F.lit("to"))
    return flagged.where(hit_from | hit_to).select(
        "tx_hash", "log_index", "block_number", "ts", "token", "from_addr", "to_addr", "amount_raw", side.alias("side")
    )


# --- jobs -------------------------------------------------------------------


def incremental_daily_flows_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    glob = "token_transfers*.parquet"
    home = stream_home(spark, "incremental_daily_flows", inp.base, glob)
    return incremental_daily_flows(spark, inp.base, inp.tokens, inp.address_labels, home, glob)


def _state_table(spark: SparkSession, home: str, keys: list[str], columns: list[str], empty_schema: str) -> DataFrame:
    tbl = current_rows(spark, f"{home}/table", keys)
    if tbl is None:
        return spark.createDataFrame([], empty_schema)
    return tbl.select(*columns)


def freeze_state_stream_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    glob = "logs*.parquet"
    home = stream_home(spark, "freeze_state_stream", inp.base, glob)
    _run_upsert_stream(freeze_state(read_stream(spark, inp.base, "logs", glob), inp.tokens, inp.event_topics), home, ["token", "subject"])
    return _state_table(
        spark,
        home,
        ["token", "subject"],
        ["token", "subject", "is_blacklisted", "last_update_block"],
        "token string, subject string, is_blacklisted boolean, last_update_block bigint",
    )


def oracle_latest_price_stream_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    glob = "logs*.parquet"
    home = stream_home(spark, "oracle_latest_price_stream", inp.base, glob)
    _run_upsert_stream(latest_price_state(read_stream(spark, inp.base, "logs", glob), inp.oracle_feeds), home, ["symbol"])
    return _state_table(
        spark,
        home,
        ["symbol"],
        ["symbol", "price_scaled", "block_timestamp_utc", "block_number", "log_index"],
        "symbol string, price_scaled decimal(38,9), block_timestamp_utc timestamp, block_number bigint, log_index bigint",
    )


def hourly_swap_activity_stream_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    glob = "logs*.parquet"
    home = stream_home(spark, "hourly_swap_activity_stream", inp.base, glob)
    state = hourly_swap_activity(read_stream(spark, inp.base, "logs", glob), inp.pools, inp.event_topics)
    _run_upsert_stream(state, home, ["pool", "hour"])
    return _state_table(
        spark,
        home,
        ["pool", "hour"],
        ["pool", "hour", "swaps", "abs_amount0", "short"],
        "pool string, hour timestamp, swaps bigint, abs_amount0 decimal(38,0), short bigint",
    )


def sanctioned_transfer_alerts_stream_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    glob = "token_transfers*.parquet"
    home = stream_home(spark, "sanctioned_transfer_alerts_stream", inp.base, glob)
    sanctions = S.sanctions_chain(inp)
    alerts = sanctioned_alerts(read_stream(spark, inp.base, "token_transfers", glob), inp.tokens, sanctions)
    q = (
        alerts.writeStream.format("parquet")
        .option("path", f"{home}/alerts")
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.parquet(f"{home}/alerts")

"""Streams equal their batch jobs for any file split and order, restarts and
replays change nothing, and published tables hold one copy of each row."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from stablewatch.plans import freeze as FZ
from stablewatch.plans import oracle as O
from stablewatch.plans import publish as P
from stablewatch.plans import sanctions as S
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks
from stablewatch.streaming import jobs as J
from stablewatch.streaming.state import current_rows, read_stream


def split_into_files(df, folder, table, parts):
    """Write ``df`` as ``parts`` files named so that their path order differs
    from their content order."""
    os.makedirs(folder, exist_ok=True)
    shards = df.withColumn("_part", (F.xxhash64(*df.columns) % parts + parts) % parts)
    for i in range(parts):
        shards.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{i}")
        (name,) = [f for f in os.listdir(f"{folder}/_tmp{i}") if f.endswith(".parquet")]
        os.replace(f"{folder}/_tmp{i}/{name}", f"{folder}/{table}-{parts - i:02d}.parquet")


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    inp = Inputs(spark, sf0001)
    split_into_files(inp.token_transfers, folder, "token_transfers", 4)
    split_into_files(inp.logs, folder, "logs", 3)
    return folder


def test_incremental_flows_equal_batch_and_survive_restart(spark, sf0001, landed, scratch_dir):
    inp = Inputs(spark, sf0001)
    expected = rows_of_spark(TR.daily_flows(TR.classified_chain(inp)))
    home = f"{scratch_dir}/flows"
    first = J.incremental_daily_flows(spark, landed, inp.tokens, inp.address_labels, home, "token_transfers-*.parquet")
    assert_same_rows(rows_of_spark(first), expected)
    again = J.incremental_daily_flows(spark, landed, inp.tokens, inp.address_labels, home, "token_transfers-*.parquet")
    assert_same_rows(rows_of_spark(again), expected)


def test_replayed_flow_batch_changes_nothing(spark, sf0001, landed, scratch_dir):
    inp = Inputs(spark, sf0001)
    home = f"{scratch_dir}/replay"
    write = J.flows_batch_writer(inp.tokens, inp.address_labels, home)
    files = sorted(f for f in os.listdir(landed) if f.startswith("token_transfers-"))
    batches = [spark.read.schema(inp.token_transfers.schema).parquet(f"{landed}/{f}") for f in files]
    for i, b in enumerate(batches):
        write(b, i)
    write(batches[1], 1)
    got = spark.read.parquet(f"{home}/daily_flows")
    expected = rows_of_spark(TR.daily_flows(TR.classified_chain(inp)))
    assert_same_rows(rows_of_spark(got, TR.FLOW_COLUMNS), expected)


def test_freeze_state_stream_equals_batch_snapshot(spark, sf0001, landed, scratch_dir):
    inp = Inputs(spark, sf0001)
    home = f"{scratch_dir}/freeze"
    stream = J.freeze_state(read_stream(spark, landed, "logs", "logs-*.parquet"), inp.tokens, inp.event_topics)
    J._run_upsert_stream(stream, home, ["token", "subject"])
    got = current_rows(spark, f"{home}/table", ["token", "subject"])
    sel = J.L.logs_of(inp.logs, J.L.address_set(inp.tokens.where(F.col("token").isin("usdc", "usdt")), "address"), J.L.topic_lookup(inp.event_topics, J.config.FREEZE_EVENTS))
    extract = sel.select(
        F.col("address_l").alias("token_contract"), F.col("topic0").alias("event_sig"),
        J.address_from_topic(F.get(F.col("topics"), 1)).alias("subject_address"), "block_number",
        F.col("block_timestamp").alias("block_timestamp_utc"), F.col("transaction_hash").alias("tx_hash"), "log_index",
    )
    expected = FZ.freeze_snapshot(FZ.enrich_freeze_events(extract, inp.event_topics))
    cols = ["token", "subject", "is_blacklisted", "last_update_block"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(expected, cols))


def test_latest_price_stream_equals_batch(spark, sf0001, landed, scratch_dir):
    inp = Inputs(spark, sf0001)
    home = f"{scratch_dir}/price"
    J._run_upsert_stream(J.latest_price_state(read_stream(spark, landed, "logs", "logs-*.parquet"), inp.oracle_feeds), home, ["symbol"])
    got = current_rows(spark, f"{home}/table", ["symbol"])
    from stablewatch.plans import logs as L

    raw_all = L.oracle_log_extract(inp.logs, inp.oracle_feeds, start=dt.date(1970, 1, 1), end=dt.date(2100, 1, 1))
    expected = O.latest_prices(O.oracle_prices(raw_all, inp.oracle_feeds))
    cols = ["symbol", "price_scaled", "block_timestamp_utc", "block_number", "log_index"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(expected, cols))


def test_alert_stream_emits_each_row_once(spark, sf0001, landed, scratch_dir):
    inp = Inputs(spark, sf0001)
    # A made-up sanctions list holding the busiest receiver, so alerts exist.
    top = TR.classified_chain(inp).groupBy("to_addr").count().orderBy(F.desc("count"), "to_addr").first().to_addr
    sanctions = spark.createDataFrame([(top,)], "address string")
    home = f"{scratch_dir}/alerts"

    def run():
        alerts = J.sanctioned_alerts(read_stream(spark, landed, "token_transfers", "token_transfers-*.parquet"), inp.tokens, sanctions)
        q = alerts.writeStream.format("parquet").option("path", f"{home}/out").option("checkpointLocation", f"{home}/ck").trigger(availableNow=True).start()
        q.awaitTermination()

    run()
    run()
    got = spark.read.parquet(f"{home}/out")
    tracked = TR.token_dimension(inp.tokens).where("is_tracked").select("token_address")
    expected = (
        inp.token_transfers.withColumn("token_address_l", F.lower("token_address"))
        .join(tracked.withColumnRenamed("token_address", "token_address_l"), "token_address_l", "left_semi")
        .where((F.lower("from_address") == top) | (F.lower("to_address") == top))
        .count()
    )
    assert got.count() == expected and expected > 0
    assert set(r.side for r in got.select("side").distinct().collect()) <= {"from", "to", "both"}


def test_publish_is_idempotent_and_reads_need_a_range(spark, sf0001, scratch_dir):
    classified = TR.classified_chain(Inputs(spark, sf0001))
    path = f"{scratch_dir}/published"
    P.publish_classified(classified, path)
    P.publish_classified(classified, path)
    P.publish_classified(classified.where(F.to_date("ts") == "2023-03-10"), path)
    back = sinks.read_published(spark, path, "date", "2000-01-01", "2100-01-01")
    assert_same_rows(rows_of_spark(back, TR.CLASSIFIED_COLUMNS), rows_of_spark(classified, TR.CLASSIFIED_COLUMNS))
    with pytest.raises(ValueError):
        sinks.read_published(spark, path, "date", None, None)
    flows = TR.daily_flows(classified)
    fpath = f"{scratch_dir}/flows_published"
    P.publish_flows(flows, fpath)
    moved = f"{scratch_dir}/flows_relayout"
    sinks.relayout(spark, fpath, moved, "date", P.FLOW_CLUSTER)
    back = sinks.read_published(spark, moved, "date", "2000-01-01", "2100-01-01")
    assert_same_rows(rows_of_spark(back, TR.FLOW_COLUMNS), rows_of_spark(flows, TR.FLOW_COLUMNS))


def test_sanctions_extract_rules(spark):
    # Made-up list lines: one address in two letter cases and a 64-digit hash.
    addr = "0x" + "ab" * 20
    tx = "0x" + "cd" * 32
    lines = spark.createDataFrame(
        [("sdn.csv", 1, f'1,"X",entity,"[A]",-0-,"ETH {addr}; ETH {addr.upper().replace("0X", "0x")}; ref {tx}"'), ("b.csv", 1, "")],
        "source_file string, line_no bigint, value string",
    )
    loose = S.sanctions_extract(lines, dt.datetime(2024, 1, 1)).collect()
    assert sorted(r.address for r in loose) == sorted([addr, tx[:42]])
    strict = S.sanctions_extract(lines, dt.datetime(2024, 1, 1), strict=True).collect()
    assert [r.address for r in strict] == [addr]


def test_new_generation_rebuilds_from_scratch(spark, sf0001, scratch_dir):
    from stablewatch.streaming.state import stream_home

    spark.conf.set("stablewatch.stream.generation", "g1")
    first = stream_home(spark, "incremental_daily_flows", sf0001)
    assert stream_home(spark, "incremental_daily_flows", sf0001) == first
    spark.conf.set("stablewatch.stream.generation", "g2")
    try:
        assert stream_home(spark, "incremental_daily_flows", sf0001) != first
        rebuilt = J.incremental_daily_flows_job(spark, sf0001)
        expected = rows_of_spark(TR.daily_flows(TR.classified_chain(Inputs(spark, sf0001))))
        assert_same_rows(rows_of_spark(rebuilt, TR.FLOW_COLUMNS), expected)
    finally:
        spark.conf.unset("stablewatch.stream.generation")

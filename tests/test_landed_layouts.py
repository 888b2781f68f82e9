"""Jobs give the same rows however tables are laid out, whatever was published
before, and in any time zone; damaged state and missing columns are errors."""

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from stablewatch import config
from stablewatch.operators.quantiles import exact_quantile
from stablewatch.plans import logs as L
from stablewatch.plans import network as N
from stablewatch.plans import oracle as O
from stablewatch.plans import publish as P
from stablewatch.plans import quality as Q
from stablewatch.plans import swaps as SW
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs
from stablewatch.sources.tables import SCHEMAS, read_table, scan_files
from stablewatch.streaming import jobs as J
from stablewatch.streaming.state import CHANGES, current_rows, write_changes


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory) -> str:
    """The landed tables, each as a folder of several files."""
    base = str(tmp_path_factory.mktemp("folders"))
    for name in SCHEMAS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize(
    "job",
    [J.incremental_daily_flows_job, J.freeze_state_stream_job, J.oracle_latest_price_stream_job, J.hourly_swap_activity_stream_job, J.sanctioned_transfer_alerts_stream_job],
)
def test_streams_read_tables_stored_as_folders(job, spark, sf0001, folders):
    expected = rows_of_spark(job(spark, sf0001))
    # The smallest tables may hold no transfer of a sanctioned address.
    assert expected or job is J.sanctioned_transfer_alerts_stream_job
    assert_same_rows(rows_of_spark(job(spark, folders)), expected)


def test_stream_takes_files_added_between_runs(spark, folders, sf0001, scratch_dir):
    inp = Inputs(spark, sf0001)
    odd = F.col("block_number") % 2 == 1
    run = lambda: J.incremental_daily_flows(spark, f"{scratch_dir}/landed", inp.tokens, inp.address_labels, f"{scratch_dir}/home")
    inp.token_transfers.where(odd).write.parquet(f"{scratch_dir}/landed/token_transfers.parquet")
    run()
    inp.token_transfers.where(~odd).write.mode("append").parquet(f"{scratch_dir}/landed/token_transfers.parquet")
    assert_same_rows(rows_of_spark(run()), rows_of_spark(TR.daily_flows(TR.classified_chain(inp))))


def test_unreadable_state_is_an_error_and_stays(spark, scratch_dir):
    table = f"{scratch_dir}/state"
    write_changes(spark.createDataFrame([("a", 1)], "k string, n int").coalesce(1), 0, table, ["k"])
    (file,) = [p for p in Path(table, "changes/slot=0").iterdir() if p.name.startswith("part-")]
    whole = file.read_bytes()
    Path(table, "changes/slot=0", f".{file.name}.crc").unlink()
    file.write_bytes(b"not a table any more")  # damaged for this test
    with pytest.raises(Exception):
        current_rows(spark, table, ["k"]).collect()
    # Far enough on for the first changes to be merged into a base.
    with pytest.raises(Exception):
        write_changes(spark.createDataFrame([("b", 2)], "k string, n int"), CHANGES, table, ["k"])
    file.write_bytes(whole)
    write_changes(spark.createDataFrame([("b", 2)], "k string, n int"), CHANGES, table, ["k"])
    assert sorted(map(tuple, current_rows(spark, table, ["k"]).collect())) == [("a", 1), ("b", 2)]


def test_period_is_utc_in_any_time_zone():
    code = (
        "from pyspark.sql import SparkSession\n"
        "from stablewatch.plans.logs import period_bounds\n"
        "import datetime as dt\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').config('spark.sql.session.timeZone', 'UTC').getOrCreate()\n"
        "lo, hi = period_bounds(dt.date(2023, 1, 1), dt.date(2025, 12, 31))\n"
        "print(*s.range(1).select(lo.cast('string'), hi.cast('string')).first(), sep='|')"
    )
    root = str(Path(__file__).resolve().parents[1])
    env = os.environ | {"TZ": "Asia/Seoul", "PYTHONPATH": root}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "2023-01-01 00:00:00|2026-01-01 00:00:00" in out.stdout


def test_missing_input_column_is_an_error(spark, folders, scratch_dir):
    for name in ("tokens", "address_labels"):
        spark.read.parquet(f"{folders}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    spark.read.parquet(f"{folders}/token_transfers.parquet").drop("value").write.parquet(f"{scratch_dir}/token_transfers.parquet")
    with pytest.raises(ValueError, match="value"):
        TR.standardize_transfers_job(spark, scratch_dir)


def test_publishing_returns_the_rows_of_this_input_only(spark, sf0001, odd_dir):
    P.publish_daily_flows_job(spark, odd_dir)
    expected = TR.daily_flows(TR.classified_chain(Inputs(spark, sf0001)))
    assert_same_rows(rows_of_spark(P.publish_daily_flows_job(spark, sf0001)), rows_of_spark(expected, TR.FLOW_COLUMNS))


def test_pool_listed_twice_keeps_one_row_per_swap(spark, sf0001):
    inp = Inputs(spark, sf0001)
    whitelist = SW.pool_whitelist(inp.pools, inp.tokens)
    twice = whitelist.union(whitelist.withColumn("source_key", F.concat(F.lit("~"), "source_key")))
    swaps = spark.createDataFrame([(whitelist.first().pool, "0x1", 1, dt.datetime(2024, 1, 1), 2.0)], "pool string, tx_hash string, log_index bigint, block_timestamp_utc timestamp, price_token1_per_token0 double")
    assert SW.swap_prices_adjusted(swaps, twice).count() == 1


def test_deviation_of_very_large_and_exact_prices(spark):
    prices = spark.sql("select cast(x as decimal(38,9)) p from values ('1000000000000000000000.123456789'), ('0.999999999'), ('1') t(x)")
    got = [str(r[0]) for r in prices.select(O.deviation_bps(F.col("p"))).collect()]
    assert got == ["9999999999999999999991234.56789", "0.00001", "0.00000"]


def test_unfinished_scores_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    with pytest.raises(RuntimeError):
        N.pagerank(edges, max_iter=1)


def test_quantile_of_a_value_that_most_rows_share(spark):
    rows = spark.createDataFrame([("t", float(v)) for v in [1, *[5] * 500, 9]], "token string, v double")
    assert exact_quantile(rows, ["token"], "v", 0.5).collect()[0]["quantile"] == 5.0


def test_csv_with_decimal_columns(spark, scratch_dir):
    spark.sql("select '1.5' price, 'x' name").write.option("header", True).csv(f"{scratch_dir}/t.csv")
    row = read_table(spark, f"{scratch_dir}/t.csv", "name string, price decimal(38,9)").first()
    assert str(row.price) == "1.500000000" and row.name == "x"


def test_flows_of_chosen_files(spark, sf0001, scratch_dir):
    inp = Inputs(spark, sf0001)
    flows = lambda raw: rows_of_spark(TR.daily_flows_of_files(raw, inp.tokens, inp.address_labels))
    schema = SCHEMAS["token_transfers"]
    parts = [inp.token_transfers.where(F.col("block_number") % 2 == k) for k in (0, 1)]
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{scratch_dir}/files/token_transfers-{k}.parquet")
    inp.token_transfers.coalesce(1).write.option("header", True).csv(f"{scratch_dir}/t.csv")
    pattern = f"{scratch_dir}/files/token_transfers-*.parquet"
    assert_same_rows(flows(scan_files(spark, pattern, schema=schema)), flows(inp.token_transfers))
    assert_same_rows(flows(scan_files(spark, f"{pattern}/part-*", count=1, schema=schema)), flows(parts[0]))
    assert_same_rows(flows(read_table(spark, f"{scratch_dir}/t.csv", schema)), flows(inp.token_transfers))


def test_flow_checks_name_the_groups_that_disagree(spark, sf0001):
    classified = TR.classified_chain(Inputs(spark, sf0001))
    day = classified.agg(F.to_date(F.min("ts"))).first()[0]
    period = {"start": day, "end": day + dt.timedelta(days=90)}
    flows = TR.daily_flows(classified).where(F.col("date").between(period["start"], period["end"])).orderBy(*TR.FLOW_KEYS)
    first, second, third, *others = flows.collect()
    changed = [second.asDict() | {"tx_count": second.tx_count - 1}, third.asDict() | {"tx_count": third.tx_count + 1}]
    published = spark.createDataFrame([*changed, *(r.asDict() for r in others)], flows.schema)
    found = Q.flow_group_checks(classified, published, **period)
    key = lambda r: tuple(r[k] for k in TR.FLOW_KEYS)
    got = {key(r): r.outcome for r in found.where("outcome != 'equal'").collect()}
    assert got == {key(first): "missing", key(second): "violation", key(third): "differs"}
    assert Q.reconcile_flows(classified, published, **period).first()[1:] == (1, 2, 1)


def test_flow_checks_cover_all_dates_and_groups_that_were_only_published(spark, sf0001):
    classified = TR.classified_chain(Inputs(spark, sf0001))
    flows = TR.daily_flows(classified)
    published = flows.unionByName(flows.limit(1).withColumn("chain", F.lit("other")))
    outcomes = {r.outcome: r["count"] for r in Q.flow_group_checks(classified, published).groupBy("outcome").count().collect()}
    assert outcomes == {"equal": flows.count(), "extra": 1}


def test_oracle_extract_takes_only_named_topics(spark, sf0001):
    inp = Inputs(spark, sf0001)
    topics = L.topic_lookup(inp.event_topics, (config.ANSWER_UPDATED_EVENT,))
    wanted = [r.topic0 for r in topics.collect()]
    every = L.oracle_log_extract(inp.logs, inp.oracle_feeds)
    named = L.oracle_log_extract(inp.logs, inp.oracle_feeds, topics=topics)
    assert_same_rows(rows_of_spark(named), rows_of_spark(every.where(F.col("topic0").isin(wanted))))

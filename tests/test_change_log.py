"""The change log of state tables, the flow feed and mergeable summaries."""

from pathlib import Path

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from stablewatch.plans import summaries as SM
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs
from stablewatch.streaming.flow_changes import apply_flow_batch
from stablewatch.streaming.state import CHANGES, current_rows, write_changes


def size(path):
    return sum(f.stat().st_size for f in Path(path).rglob("part-*"))


def test_state_stays_right_while_old_changes_go(spark, scratch_dir):
    path, expected = f"{scratch_dir}/state", {}
    frame = lambda rows: spark.createDataFrame(list(rows), "k string, n int, t string").coalesce(1)
    write_changes(frame((f"k{i}", 0, "x" * 20) for i in range(5000)), 0, path, ["k"])
    expected = {f"k{i}": 0 for i in range(5000)}
    first = size(path)
    for batch in range(1, 2 * CHANGES + 5):
        changed = {f"k{batch}": batch, "k1": batch, None: batch}
        for _ in range(1 + batch % 2):  # every other batch comes twice
            write_changes(frame((k, n, None) for k, n in changed.items()), batch, path, ["k"])
        expected |= changed
        # A batch writes what it changes, not the whole state.
        assert size(f"{path}/changes/slot={batch % CHANGES}") < first / 10
    rows = current_rows(spark, path, ["k"]).collect()
    assert len(rows) == len(expected) and {r.k: r.n for r in rows} == expected
    assert len(list(Path(path, "changes").glob("slot=*"))) == CHANGES
    assert size(path) < 4 * first


def test_flow_feed_leads_to_the_batch_flows(spark, sf0001, scratch_dir):
    classified = TR.classified_chain(Inputs(spark, sf0001))
    # Single transactions are split between batches.
    of = lambda n: classified.where(F.col("log_index") % 3 == n)
    for batch in (0, 1, 1, 2, 2):
        apply_flow_batch(of(batch), batch, scratch_dir)
    flows = current_rows(spark, f"{scratch_dir}/flows", TR.FLOW_KEYS)
    assert_same_rows(rows_of_spark(flows, TR.FLOW_COLUMNS), rows_of_spark(TR.daily_flows(classified)))


def test_summaries_of_split_loads_count_everyone_once(spark, sf001):
    classified = TR.classified_chain(Inputs(spark, sf001)).persist()
    loads = [SM.daily_summaries(classified.where(F.col("log_index") % 2 == n)) for n in (0, 1)]
    found = SM.period_summaries(SM.merge_summaries(*loads))
    month = lambda p: F.trunc("ts", p).alias("period_start")
    keys = ["period_start", *SM.GROUP]
    for period in ("month", "year"):
        exact = classified.groupBy(month(period), *SM.GROUP).agg(
            F.count(F.lit(1)).alias("rows"), *[F.countDistinct(c).alias(name) for name, c in SM.COUNTED.items()]
        )
        exact = {tuple(r[k] for k in keys): r for r in exact.collect()}
        rows = found.where(F.col("period") == period).collect()
        assert len(rows) == len(exact) > 0
        for r in rows:
            e = exact[tuple(r[k] for k in keys)]
            assert r.rows == e.rows
            assert all(abs(r[name] - e[name]) <= 0.05 * e[name] for name in SM.COUNTED)
    classified.unpersist()

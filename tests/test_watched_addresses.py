"""Sanctions history, address statements and the layout for address lookups."""

import datetime as dt
import random

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from stablewatch.plans.ledger import address_ledger
from stablewatch.plans.sanctions import sanctions_history, transfer_sanctions_as_of
from stablewatch.sources.sinks import publish_for_lookups

A, B, C = ("0x" + c * 40 for c in "abc")


def day(n):
    return dt.datetime(2024, 1, n)


def test_addresses_leave_the_lists_and_return(spark):
    lines = [(day(1), f"x {A.upper().replace('X', 'x')}; {B}"), (day(2), A), (day(2), A), (day(3), "nobody"), (day(4), A), (day(4), None)]
    history = sanctions_history(spark.createDataFrame(lines, "collected_at timestamp, value string"))
    assert sorted(map(tuple, history.collect()), key=str) == [
        (A, day(1), day(2), day(3)),
        (A, day(4), day(4), None),
        (B, day(1), day(1), day(2)),
    ]
    moves = [(0, dt.datetime(2023, 12, 31), A, B), (1, day(1), A, B), (2, day(2), B, A), (3, day(3), A, B), (4, day(9), A, None)]
    flagged = transfer_sanctions_as_of(spark.createDataFrame(moves, "n int, ts timestamp, from_addr string, to_addr string"), history)
    assert {r.n: (r.from_listed_since, r.to_listed_since, r.is_sanctioned) for r in flagged.collect()} == {
        0: (None, None, False),
        1: (day(1), day(1), True),
        2: (None, day(1), True),
        3: (None, None, False),
        4: (day(4), None, True),
    }


def test_statement_totals_run_over_stretches_of_blocks(spark):
    rng = random.Random(4)
    rows = [(f"t{i}", i % 3, "usdc", day(1), rng.randrange(40_000), *rng.choices([A, B, C, None], k=2), "x", rng.choice([None, 1.0, 2.0, 8.0])) for i in range(300)]
    schema = "tx_hash string, log_index long, token string, ts timestamp, block_number long, from_addr string, to_addr string, category string, amount_norm double"
    watched = spark.createDataFrame([(A,), (B,)], "address string")
    got = {(r.address, r.tx_hash, r.side): (r.received_total, r.sent_total) for r in address_ledger(spark.createDataFrame(rows + rows[:50], schema), watched).collect()}
    expected = {}
    for address in (A, B):
        received = sent = 0.0
        for r in sorted(rows, key=lambda r: (r[4], r[1], r[0])):
            received += (r[8] or 0.0) * (r[6] == address)
            sent += (r[8] or 0.0) * (r[5] == address)
            expected |= {(address, r[0], side): (received, sent) for side, end in (("in", 6), ("out", 5)) if r[end] == address}
    assert got == expected


def test_lookups_by_either_address_read_few_files(spark, scratch_dir):
    # A hot receiver gets a third of all rows.
    address = lambda c: F.concat(F.lit("0x"), F.substring(F.sha1(F.concat(F.lit(c), F.col("id").cast("string")).cast("binary")), 1, 40))
    rows = spark.range(30_000).select("id", address("from").alias("from_addr"), F.when(F.col("id") % 3 == 0, F.lit(A)).when(F.col("id") % 100 > 1, address("to")).alias("to_addr"))
    publish_for_lookups(rows, f"{scratch_dir}/t", "from_addr", "to_addr", ["id"])
    assert spark.read.parquet(f"{scratch_dir}/t").exceptAll(rows).count() == 0 == rows.exceptAll(spark.read.parquet(f"{scratch_dir}/t")).count()
    files = list(ds.dataset(f"{scratch_dir}/t", format="parquet").get_fragments())
    some = rows.where("id % 1000 = 5").collect()
    for column in ("from_addr", "to_addr"):
        held = [f.row_groups[0].statistics[column] for f in files]
        read = [sum(h["min"] <= r[column] <= h["max"] for h in held) for r in some]
        assert sum(read) / len(read) < len(files) / 4

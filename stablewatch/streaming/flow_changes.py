"""Daily flows kept current batch by batch, with a feed of what each one changed.

Besides the flows, which transactions a group has had is stored, so that one
whose logs land in several batches counts once. A batch reads the stored
transactions of its own dates only, and writes its new ones and the flows of
the groups that it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablewatch.operators.lookup import materialize
from stablewatch.plans.transfers import FLOW_KEYS
from stablewatch.streaming.state import current_rows, read_if_written, write_changes

FEED_COLUMNS = ["batch", *FLOW_KEYS, "tx_count", "total_amount", "prev_tx_count", "prev_total_amount"]


def apply_flow_batch(classified: DataFrame, batch_id: int, home: str) -> None:
    """Add a batch of classified transfers to the flows under ``home``.

    Batches come in order. Taking the last one again changes nothing.
    """
    spark = classified.sparkSession
    rows = classified.withColumn("date", F.to_date("ts"))
    per_tx = materialize(rows.groupBy(*FLOW_KEYS, "tx_hash").agg(F.sum("amount_norm").alias("amount")))
    first, last = per_tx.agg(F.min("date"), F.max("date")).first()
    known = read_if_written(spark, f"{home}/transactions")
    pairs = per_tx.where(F.col("tx_hash").isNotNull()).select(*FLOW_KEYS, "tx_hash")
    if known is not None:
        # Rows are sorted by date, so Parquet statistics skip all other dates.
        known = known.where((F.col("batch") < batch_id) & F.col("date").between(F.lit(first), F.lit(last))).drop("batch")
        pairs = pairs.join(known, [*FLOW_KEYS, "tx_hash"], "left_anti")
    pairs = materialize(pairs)
    pairs.repartitionByRange("date", "tx_hash").sortWithinPartitions("date").write.mode("overwrite").parquet(f"{home}/transactions/batch={batch_id}")

    touched = per_tx.groupBy(*FLOW_KEYS).agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("more_amount"))
    added = pairs.groupBy(*FLOW_KEYS).agg(F.count(F.lit(1)).alias("more_tx"))
    flows = touched.join(added, FLOW_KEYS, "left")
    before = current_rows(spark, f"{home}/flows", FLOW_KEYS, below=batch_id)
    if before is None:
        flows = flows.withColumn("prev_tx_count", F.lit(None).cast("bigint")).withColumn("prev_total_amount", F.lit(None).cast("double"))
    else:
        before = before.select(*FLOW_KEYS, F.col("tx_count").alias("prev_tx_count"), F.col("total_amount").alias("prev_total_amount"))
        flows = flows.join(before, FLOW_KEYS, "left")
    total = lambda old, more: F.coalesce(old, F.lit(0)) + F.coalesce(more, F.lit(0))
    flows = flows.select(
        *FLOW_KEYS,
        total("prev_tx_count", "more_tx").cast("bigint").alias("tx_count"),
        total("prev_total_amount", "more_amount").alias("total_amount"),
        "prev_tx_count",
        "prev_total_amount",
    )
    write_changes(flows, batch_id, f"{home}/flows", FLOW_KEYS)

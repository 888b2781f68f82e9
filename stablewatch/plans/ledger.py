"""Account statements of watched addresses.

A watched address may be an exchange wallet with a third of all transfers. Its
running totals are therefore summed per stretch of blocks first; a window runs
over the few stretches, and others over the transfers inside each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.operators.lookup import computed_lookup, materialize
from stablewatch.plans import freeze as FZ
from stablewatch.plans import sanctions as S
from stablewatch.plans.inputs import Inputs
from stablewatch.plans.transfers import CLASSIFIED_COLUMNS, classified_chain
from stablewatch.sources import sinks

STRETCH_BLOCKS = 7200  # about a day


def watched_addresses(sanctions: DataFrame, enriched: DataFrame) -> DataFrame:
    """Sanctioned addresses and all that were ever blacklisted."""
    frozen = enriched.where((F.col("action") == FZ.ON) & F.col("subject").isNotNull())
    return sanctions.select("address").union(frozen.select("subject")).distinct()


def address_ledger(transfers: DataFrame, watched: DataFrame) -> DataFrame:
    """All transfers of each watched address, with what it had received and sent
    of the token up to and including each.

    One row per address, transfer and side (``in``, ``out``); a self-transfer has
    both, and a repeated transfer counts once. Unknown amounts add nothing.
    """
    ends = F.array_distinct(F.array_compact(F.array("from_addr", "to_addr")))
    mine = transfers.withColumn("address", F.explode(ends)).join(computed_lookup(watched), "address", "left_semi")
    moved = lambda end: F.when(F.col(end) == F.col("address"), F.coalesce("amount_norm", F.lit(0.0))).otherwise(0.0)
    mine = materialize(
        mine.dropDuplicates(["address", "tx_hash", "log_index"])
        .withColumn("stretch", F.floor(F.col("block_number") / STRETCH_BLOCKS))
        .withColumns({"received": moved("to_addr"), "sent": moved("from_addr")})
    )
    account, both = ["address", "token"], ["received", "sent"]
    earlier = Window.partitionBy(*account).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = mine.groupBy(*account, "stretch").agg(*[F.sum(c).alias(f"{c}_here") for c in both])
    before = sums.select(*account, "stretch", *[F.coalesce(F.sum(f"{c}_here").over(earlier), F.lit(0.0)).alias(f"{c}_before") for c in both])
    inside = Window.partitionBy(*account, "stretch").orderBy("block_number", "log_index", "tx_hash")
    totals = {f"{c}_total": F.col(f"{c}_before") + F.sum(c).over(inside) for c in both}
    side = lambda name, own, other: F.when(F.col(own) == F.col("address"), F.struct(F.lit(name).alias("side"), F.col(other).alias("counterparty")))
    sides = F.array_compact(F.array(side("in", "to_addr", "from_addr"), side("out", "from_addr", "to_addr")))
    return (
        mine.join(before, [*account, "stretch"])
        .withColumns(totals)
        .select("*", F.inline(sides))
        .select("address", "tx_hash", "log_index", "side", "token", "ts", "block_number", "counterparty", "category", "amount_norm", *totals)
    )


def watched_address_ledger_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish all classified transfers for lookups by sender or receiver, and
    return the statements of all watched addresses."""
    inp = Inputs(spark, base)
    path = config.table_path(spark, "published/transfers_by_address")
    sinks.publish_for_lookups(materialize(classified_chain(inp)), path, "from_addr", "to_addr", ["block_number", "log_index"])
    published = spark.read.parquet(path).select(*CLASSIFIED_COLUMNS)
    return address_ledger(published, watched_addresses(S.sanctions_chain(inp), FZ.enriched_chain(inp)))

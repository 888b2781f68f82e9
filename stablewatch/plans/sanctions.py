"""Off-chain sanctions lists: address extraction and transfer flags.

The landed list files are read as plain text lines; an address cannot span
two CSV cells, so no CSV parsing is needed and quoted remarks cannot break
the read.  The distinct address set is a small lookup next to the transfers
and is broadcast after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions.times import utc
from stablewatch.operators.asof import DAY_MICROS, asof_join
from stablewatch.operators.lookup import computed_lookup
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks

# '0x' and 40 hex digits; no boundary after the 40th digit, so a 64-digit
# transaction hash yields its first 40 digits (as the lists are read).
ADDRESS_IN_TEXT = r"0x[0-9a-fA-F]{40}"
STRICT_ADDRESS_IN_TEXT = r"0x[0-9a-fA-F]{40}(?![0-9a-fA-F])"


def sanctions_extract(lines: DataFrame, collected_at: dt.datetime, strict: bool = False) -> DataFrame:
    """Every address in any line of the list files, lower-cased and distinct,
    with the list metadata (source 'OFAC', other fields empty)."""
    pattern = STRICT_ADDRESS_IN_TEXT if strict else ADDRESS_IN_TEXT
    found = lines.select(F.explode(F.regexp_extract_all(F.col("value"), F.lit(pattern), 0)).alias("address"))
    addrs = found.select(F.lower("address").alias("address")).distinct()
    return addrs.select(
        "address",
        F.lit("OFAC").alias("source"),
        F.lit(None).cast("timestamp").alias("first_seen_ts"),
        F.lit(None).cast("timestamp").alias("last_seen_ts"),
        F.lit(None).cast("string").alias("program"),
        utc(collected_at).alias("collected_at"),
    )


def sanction_flags(classified: DataFrame, sanctions: DataFrame) -> DataFrame:
    """``direct_sanctions_risk``: sender or receiver is listed, at any time.
    Two lookups of the distinct list (one per side) replace an OR join, so
    every transfer keeps exactly one row."""
    listed = computed_lookup(sanctions.select("address").distinct())
    f = listed.select(F.col("address").alias("_sf"))
    t = listed.select(F.col("address").alias("_st"))
    j = classified.join(f, F.col("from_addr") == F.col("_sf"), "left").join(t, F.col("to_addr") == F.col("_st"), "left")
    return j.withColumn("direct_sanctions_risk", F.col("_sf").isNotNull() | F.col("_st").isNotNull()).drop("_sf", "_st")


def sanctions_history(lines: DataFrame) -> DataFrame:
    """How long each address was listed, from repeated collections of the lists:
    ``address, first_seen_ts, last_seen_ts, listed_until``.

    ``lines`` holds the ``value`` lines of all collections, each with the time
    ``collected_at``. One row per unbroken run of collections that hold the
    address; ``listed_until`` is the time of the first collection without it,
    NULL if the newest one has it. An address may leave the lists and return.
    """
    # One row per collection, however long the lists are.
    times = lines.select("collected_at").distinct()
    by_time = Window.orderBy("collected_at")
    times = times.select("collected_at", F.row_number().over(by_time).alias("_no"), F.lead("collected_at").over(by_time).alias("_next"))
    found = lines.select("collected_at", F.explode(F.regexp_extract_all("value", F.lit(ADDRESS_IN_TEXT), 0)).alias("address"))
    seen = found.select("collected_at", F.lower("address").alias("address")).distinct().join(F.broadcast(times), "collected_at")
    run = F.col("_no") - F.row_number().over(Window.partitionBy("address").orderBy("_no"))
    return (
        seen.withColumn("_run", run)
        .groupBy("address", "_run")
        .agg(
            F.min("collected_at").alias("first_seen_ts"),
            F.max("collected_at").alias("last_seen_ts"),
            F.max_by("_next", "_no").alias("listed_until"),
        )
        .drop("_run")
    )


def transfer_sanctions_as_of(transfers: DataFrame, history: DataFrame) -> DataFrame:
    """Add since when sender and receiver had been listed at the time of each
    transfer (``from_listed_since``, ``to_listed_since``; NULL when not listed
    then), and ``is_sanctioned``. Later collections never change a row."""
    out = transfers
    for side in ("from", "to"):
        values = {"_since": "first_seen_ts", "_until": "listed_until"}
        out = asof_join(out, history, f"{side}_addr", "ts", "address", "first_seen_ts", [], values, 30 * DAY_MICROS)
        listed = F.col("_until").isNull() | (F.col("ts") < F.col("_until"))
        out = out.withColumn(f"{side}_listed_since", F.when(listed, F.col("_since"))).drop("_since", "_until")
    return out.withColumn("is_sanctioned", F.col("from_listed_since").isNotNull() | F.col("to_listed_since").isNotNull())


def sanctions_chain(inp: Inputs, collected_at: dt.datetime | None = None) -> DataFrame:
    return sanctions_extract(inp.sanctions_text, collected_at or dt.datetime.now(dt.timezone.utc))


# --- jobs -------------------------------------------------------------------


def sanctions_extract_job(spark: SparkSession, base: str) -> DataFrame:
    """Extract the list addresses and write dim_sanctions_offchain in address order."""
    out = sanctions_chain(Inputs(spark, base)).orderBy("address")
    path = config.table_path(spark, "dim_sanctions_offchain")
    sinks.write_table(out, path)
    return spark.read.parquet(path).orderBy("address")


def sanction_flags_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    flagged = sanction_flags(TR.classified_chain(inp), sanctions_chain(inp))
    return flagged.select("tx_hash", "log_index", "block_number", "token", "from_addr", "to_addr", "direct_sanctions_risk")


def transfer_sanctions_as_of_job(inp: Inputs, lines: DataFrame) -> DataFrame:
    """Write the sanctions history of all collected ``lines`` and flag every
    transfer by the lists of its own time."""
    history = sinks.write_and_reload(sanctions_history(lines), config.table_path(inp.spark, "dim_sanctions_history"))
    flagged = transfer_sanctions_as_of(TR.standardized_chain(inp), history)
    return flagged.select("tx_hash", "log_index", "ts", "token", "from_addr", "to_addr", "from_listed_since", "to_listed_since", "is_sanctioned")

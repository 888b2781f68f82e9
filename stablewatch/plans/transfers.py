"""Transfer flows: extract, standardize, label, classify and aggregate.

Scale notes.  The transfer table is the large fact; everything it meets here
(token registry, address labels) is a lookup joined by a size-checked
broadcast, so the fact table is scanned once with column pruning and is only
shuffled by the final aggregation.  The exact distinct transaction count is
planned by Spark as a two-level aggregation keyed by (group, tx_hash), so
a group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions.text import ascii_lower, parse_decimal_double
from stablewatch.functions.times import utc
from stablewatch.operators.asof import DAY_MICROS, asof_join
from stablewatch.operators.intervals import interval_changes
from stablewatch.operators.lookup import bounded_broadcast, materialize
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks
from stablewatch.sources.intake import take_in_files
from stablewatch.sources.tables import RAW_TRANSFER_COLUMNS, SCHEMAS, scan_files

STANDARD_COLUMNS = [
    "ts",
    "chain",
    "tx_hash",
    "log_index",
    "token",
    "token_address",
    "from_addr",
    "to_addr",
    "amount_raw",
    "decimals",
    "amount_norm",
    "block_number",
]
LABELED_COLUMNS = STANDARD_COLUMNS + ["from_type", "to_type"]
CLASSIFIED_COLUMNS = LABELED_COLUMNS + ["category", "direction"]
FLOW_KEYS = ["date", "chain", "token", "category", "direction"]
FLOW_COLUMNS = FLOW_KEYS + ["tx_count", "total_amount"]

# Label intervals shipped to every task; with their addresses this is about 50 MB.
HISTORY_BROADCAST_ROWS = 200_000

# Input column names accepted for the raw transfer schema.
RAW_ALIASES = {
    "block_timestamp": "ts",
    "transaction_hash": "tx_hash",
    "from_address": "from_addr",
    "to_address": "to_addr",
    "from": "from_addr",
    "to": "to_addr",
    "value": "amount_raw",
    "block": "block_number",
}
RAW_SCHEMA = (
    "ts timestamp, tx_hash string, log_index bigint, token_address string, from_addr string, to_addr string, amount_raw string, block_number bigint"
)
REQUIRED_RAW = ["ts", "tx_hash", "from_addr", "to_addr", "amount_raw", "block_number"]


def token_dimension(tokens: DataFrame) -> DataFrame:
    """Lower-cased contract address -> symbol, decimals, feed; one row per
    address (the smallest symbol wins should two rows share an address)."""
    packed = F.struct("token", "decimals", "feed")
    return (
        tokens.where(F.col("address").isNotNull())
        .groupBy(ascii_lower("address").alias("token_address"))
        .agg(F.min(packed).alias("t"))
        .select(
            "token_address",
            F.col("t.token").alias("token"),
            F.col("t.decimals").alias("decimals"),
            F.col("t.feed").alias("feed"),
            F.col("t.token").isin(*config.TRACKED_TOKENS).alias("is_tracked"),
        )
    )


def extract_transfers(
    token_transfers: DataFrame,
    tokens: DataFrame,
    start: dt.datetime | dt.date = config.PERIOD_START,
    symbols: tuple[str, ...] = config.TRACKED_TOKENS,
    keep_token: bool = False,
) -> DataFrame:
    """Rows of the tracked contracts (case-insensitive address match) from
    ``start`` on, renamed to the raw transfer schema; nothing else changes."""
    dim = token_dimension(tokens).where(F.col("token").isin(*symbols)).select(
        F.col("token_address").alias("_tracked"), F.col("token").alias("_symbol")
    )
    src = token_transfers.where(F.col("block_timestamp") >= utc(start))
    joined = src.join(bounded_broadcast(dim, bound=tokens), ascii_lower("token_address") == F.col("_tracked"), "inner")
    cols = [
        F.col("block_timestamp").alias("ts"),
        F.col("transaction_hash").alias("tx_hash"),
        F.col("log_index"),
        F.col("token_address"),
        F.col("from_address").alias("from_addr"),
        F.col("to_address").alias("to_addr"),
        F.col("value").alias("amount_raw"),
        F.col("block_number"),
    ]
    if keep_token:
        cols.append(F.col("_symbol").alias("token"))
    return joined.select(*cols)


def _to_raw_names(raw: DataFrame) -> DataFrame:
    renames = {k: v for k, v in RAW_ALIASES.items() if k in raw.columns and v not in raw.columns}
    if renames:
        raw = raw.withColumnsRenamed(renames)
    missing = [c for c in REQUIRED_RAW if c not in raw.columns]
    if missing:
        raise ValueError(f"transfer input lacks required columns: {missing}")
    if "log_index" not in raw.columns:
        raw = raw.withColumn("log_index", F.lit(None).cast("bigint"))
    if "token_address" not in raw.columns:
        raw = raw.withColumn("token_address", F.lit(None).cast("string"))
    return raw


def _with_token_match(raw: DataFrame, tokens: DataFrame) -> DataFrame:
    raw = _to_raw_names(raw)
    ts = F.col("ts")
    if raw.schema["ts"].dataType.simpleString() == "string":
        ts = F.try_to_timestamp(F.col("ts"))
    dim = token_dimension(tokens).select(
        F.col("token_address").alias("_dim_address"),
        F.col("token").alias("_dim_token"),
        F.col("decimals").alias("_dim_decimals"),
    )
    return raw.withColumn("ts", ts.cast("timestamp")).join(
        bounded_broadcast(dim, bound=tokens), ascii_lower("token_address") == F.col("_dim_address"), "left"
    )


def normalized_amount(amount_raw: str = "amount_raw", decimals: str = "decimals"):
    """``amount_raw`` read as a decimal number, converted to double, then
    divided by ``10^decimals``; unreadable text gives NULL."""
    return parse_decimal_double(amount_raw) / F.pow(F.lit(10.0), F.col(decimals))


def normalize_amounts(df: DataFrame) -> DataFrame:
    """Add ``amount_norm`` from ``amount_raw`` and ``decimals``."""
    return df.withColumn("amount_norm", normalized_amount())


def standardize(raw: DataFrame, tokens: DataFrame, chain: str = config.CHAIN) -> DataFrame:
    """Raw transfer rows -> the twelve standard columns.

    Accepts the chain export names or the raw extract names.  Addresses are
    lower-cased (ASCII), token and decimals come from the registry and
    ``amount_norm`` is the decimal text as a double over ``10^decimals``.
    Rows whose token is not in the registry are left out; see ``rejects``.
    """
    m = _with_token_match(raw, tokens).where(F.col("_dim_address").isNotNull())
    return m.select(
        F.col("ts"),
        F.lit(chain).alias("chain"),
        F.col("tx_hash"),
        F.col("log_index").cast("bigint").alias("log_index"),
        F.col("_dim_token").alias("token"),
        ascii_lower("token_address").alias("token_address"),
        ascii_lower("from_addr").alias("from_addr"),
        ascii_lower("to_addr").alias("to_addr"),
        F.col("amount_raw"),
        F.col("_dim_decimals").alias("decimals"),
        normalized_amount("amount_raw", "_dim_decimals").alias("amount_norm"),
        F.col("block_number").cast("bigint").alias("block_number"),
    )


def rejects(raw: DataFrame, tokens: DataFrame) -> DataFrame:
    """Raw rows standardization cannot take, unchanged, with ``reject_reason``.

    The only reason is ``unknown_decimals``: the token address is not in the
    registry.  Together with ``standardize`` every input row appears once.
    """
    dim = token_dimension(tokens).select(F.col("token_address").alias("_dim_address"))
    return raw.join(bounded_broadcast(dim, bound=tokens), ascii_lower("token_address") == F.col("_dim_address"), "left_anti").withColumn(
        "reject_reason", F.lit("unknown_decimals")
    )


def address_label_dimension(labels: DataFrame) -> DataFrame:
    """One entity type per lower-cased (untrimmed) address: ``type`` when set,
    else ``label``; the smallest value wins when an address has several rows."""
    return labels.groupBy(ascii_lower("address").alias("address_key")).agg(
        F.min(F.coalesce(F.col("type"), F.col("label"))).alias("entity_type"),
        F.count(F.lit(1)).alias("label_rows"),
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """The distinct label rows of addresses whose rows disagree on the entity
    type, for manual review. ``is_used`` marks the rows whose type the address
    gets in ``address_label_dimension``."""
    entity_type = F.coalesce(F.col("type"), F.col("label"))
    keyed = labels.select(ascii_lower("address").alias("address_key"), "address", "label", "source", "type", entity_type.alias("entity_type"))
    spans = keyed.groupBy("address_key").agg(F.min("entity_type").alias("_used"), F.max("entity_type").alias("_last"))
    rows = keyed.distinct().join(spans.where(F.col("_used") != F.col("_last")), "address_key")
    return rows.withColumn("is_used", F.col("entity_type") == F.col("_used")).drop("_used", "_last")


def label_transfers(std: DataFrame, label_dim: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Attach sender and receiver entity types; exactly one row per input row.
    ``labels`` is the raw label table, which bounds the lookup's size."""
    dim = bounded_broadcast(label_dim.select("address_key", "entity_type"), bound=labels)
    f = dim.select(F.col("address_key").alias("_fk"), F.col("entity_type").alias("from_type"))
    t = dim.select(F.col("address_key").alias("_tk"), F.col("entity_type").alias("to_type"))
    return (
        std.join(f, std["from_addr"] == f["_fk"], "left")
        .join(t, F.col("to_addr") == t["_tk"], "left")
        .select(*STANDARD_COLUMNS, "from_type", "to_type")
    )


def _category_direction():
    zero = F.lit(config.ZERO_ADDRESS)
    from_zero = F.col("from_addr").eqNullSafe(zero)
    to_zero = F.col("to_addr").eqNullSafe(zero)
    to_dex = F.col("to_type").isin(*config.DEX_TYPES)
    from_dex = F.col("from_type").isin(*config.DEX_TYPES)
    to_cex = F.col("to_type") == "CEX"
    from_cex = F.col("from_type") == "CEX"
    rules = [
        (from_zero & ~to_zero, "MINT", "ISSUER_OUT"),
        (to_zero & ~from_zero, "BURN", "ISSUER_IN"),
        (to_dex, "DEX_SWAP", "DEX_IN"),
        (from_dex, "DEX_SWAP", "DEX_OUT"),
        (to_cex, "DIRECT_TRANSFER", "CEX_IN"),
        (from_cex, "DIRECT_TRANSFER", "CEX_OUT"),
    ]
    cat = F.when(F.coalesce(rules[0][0], F.lit(False)), F.lit(rules[0][1]))
    dirn = F.when(F.coalesce(rules[0][0], F.lit(False)), F.lit(rules[0][2]))
    for cond, c, d in rules[1:]:
        cond = F.coalesce(cond, F.lit(False))
        cat = cat.when(cond, F.lit(c))
        dirn = dirn.when(cond, F.lit(d))
    return cat.otherwise(F.lit("DIRECT_TRANSFER")), dirn.otherwise(F.lit("P2P"))


def classify(labeled: DataFrame) -> DataFrame:
    """Category and direction by the first matching rule: mint, burn,
    exchange-pool swap in/out, exchange deposit/withdrawal, person to person."""
    cat, dirn = _category_direction()
    return labeled.select(*LABELED_COLUMNS, cat.alias("category"), dirn.alias("direction"))


def daily_flows(classified: DataFrame) -> DataFrame:
    """Per UTC date, chain, token, category and direction: distinct transactions
    and the summed normalized amount (0.0 when no amount is known)."""
    return (
        classified.withColumn("date", F.to_date("ts"))
        .groupBy(*FLOW_KEYS)
        .agg(
            F.countDistinct("tx_hash").alias("tx_count"),
            F.coalesce(F.sum("amount_norm"), F.lit(0.0)).alias("total_amount"),
        )
    )


def merge_daily_flows(prev: DataFrame, partial: DataFrame) -> DataFrame:
    """Add two flow tables key by key.  Additive: exact for amounts, and for
    transaction counts only when no transaction has logs on both sides."""
    both = prev.select(*FLOW_COLUMNS).unionByName(partial.select(*FLOW_COLUMNS))
    return both.groupBy(*FLOW_KEYS).agg(
        F.sum("tx_count").cast("bigint").alias("tx_count"),
        F.sum("total_amount").alias("total_amount"),
    )


# --- job chains -------------------------------------------------------------


def transfer_context_as_of(std: DataFrame, history: DataFrame, start: dt.date = config.PERIOD_START) -> DataFrame:
    """Label and classify standardized transfers with the labels that held at
    their own time, one row for each. No transfer may be older than ``start``.

    Rows of ``history`` hold from ``effective_from`` up to but not including
    ``effective_to`` (NULL: no limit). Of those that hold, the latest start
    counts, then the smallest entity type.
    """
    since = F.coalesce("effective_from", F.lit("0001-01-01 00:00:00").cast("timestamp"))
    rows = history.select(
        ascii_lower("address").alias("address"),
        since.alias("at"),
        F.coalesce("effective_to", F.lit("9999-12-31 00:00:00").cast("timestamp")).alias("until"),
        (-F.unix_micros(since)).alias("latest_first"),
        F.coalesce(F.col("type"), F.col("label")).alias("entity_type"),
    )
    changes = interval_changes(rows, "address", "at", "until", ["latest_first", "entity_type"], "entity_type")
    # What was decided before the first transfer holds from then on; what comes after the last never matters.
    last = std.agg(F.max("ts")).first()[0]
    changes = changes.where(F.unix_micros("at") <= F.unix_micros(utc(last or start)))
    changes = materialize(changes.withColumn("changed_at", F.col("at")).withColumn("at", F.greatest("at", utc(start))))
    labeled = std
    for side in ("from", "to"):
        types = {f"{side}_type": "entity_type"}
        labeled = asof_join(labeled, changes, f"{side}_addr", "ts", "address", "at", ["changed_at"], types, 30 * DAY_MICROS, HISTORY_BROADCAST_ROWS)
    return classify(labeled)


def standardized_chain(inp: Inputs, start=config.PERIOD_START) -> DataFrame:
    raw = extract_transfers(inp.token_transfers, inp.tokens, start)
    return standardize(raw, inp.tokens)


def labeled_chain(inp: Inputs, start=config.PERIOD_START) -> DataFrame:
    labels = inp.address_labels
    return label_transfers(standardized_chain(inp, start), address_label_dimension(labels), labels)


def classified_chain(inp: Inputs, start=config.PERIOD_START) -> DataFrame:
    """extract -> standardize -> label -> classify over the whole extract."""
    return classify(labeled_chain(inp, start))


def daily_flows_of_landed(spark: SparkSession, folder: str, tokens: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily flows of all landed transfer files that can be used, Parquet and CSV,
    and the manifest that says which were and why others were not."""
    raw, manifest = take_in_files(spark, folder, RAW_SCHEMA, [*REQUIRED_RAW, "token_address"], RAW_ALIASES)
    std = standardize(raw.drop("source_file"), tokens)
    std = std.where(F.col("token").isin(*config.TRACKED_TOKENS) & (F.col("ts") >= utc(config.PERIOD_START)))
    return daily_flows(classify(label_transfers(std, address_label_dimension(labels), labels))), manifest


def daily_flows_of_files(raw: DataFrame, tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Daily flows of chosen transfer files, for trial runs and reruns.

    ``raw`` comes from ``scan_files`` (a path pattern, or its first N files) or
    ``read_table`` (one Parquet or CSV file)."""
    std = standardize(extract_transfers(raw, tokens), tokens)
    return daily_flows(classify(label_transfers(std, address_label_dimension(labels), labels)))


# --- jobs -------------------------------------------------------------------


def token_dimension_job(spark: SparkSession, base: str) -> DataFrame:
    return token_dimension(Inputs(spark, base).tokens)


def stable_transfer_extract_job(spark: SparkSession, base: str) -> DataFrame:
    """Extract tracked-stablecoin transfers and replace the sharded raw extract
    (``chain=eth/token=/date=`` folders)."""
    inp = Inputs(spark, base)
    extract = extract_transfers(inp.token_transfers, inp.tokens, keep_token=True)
    path = config.table_path(spark, "eth_stable_transfers")
    sinks.export_raw(extract, path)
    schema = f"{RAW_SCHEMA}, chain string, token string, date date"
    return spark.read.schema(schema).parquet(path).select(*RAW_TRANSFER_COLUMNS)


def standardize_transfers_job(spark: SparkSession, base: str) -> DataFrame:
    """Standardize every chain transfer row; write the standardized and the
    rejects tables (rejects carry their source file)."""
    inp = Inputs(spark, base)
    raw = inp.token_transfers
    std = standardize(raw, inp.tokens)
    rej = rejects(raw.withColumn("source", F.col("_metadata.file_path")), inp.tokens)
    sinks.write_table(rej, config.table_path(spark, "transfer_rejects"))
    return sinks.write_and_reload(std, config.table_path(spark, "std_token_transfers")).select(*STANDARD_COLUMNS)


def transfer_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    rej = rejects(inp.token_transfers, inp.tokens)
    return sinks.write_and_reload(rej, config.table_path(spark, "transfer_rejects_only"))


def address_label_dimension_job(spark: SparkSession, base: str) -> DataFrame:
    return address_label_dimension(Inputs(spark, base).address_labels)


def label_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return label_conflicts(Inputs(spark, base).address_labels)


def label_transfers_job(spark: SparkSession, base: str) -> DataFrame:
    labeled = labeled_chain(Inputs(spark, base))
    return sinks.write_and_reload(labeled, config.table_path(spark, "labeled_transfers")).select(*LABELED_COLUMNS)


def classify_transfers_job(spark: SparkSession, base: str) -> DataFrame:
    classified = classified_chain(Inputs(spark, base))
    path = config.table_path(spark, "classified_transfers")
    return sinks.write_and_reload(classified, path).select(*CLASSIFIED_COLUMNS)


def batch_daily_flows_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole batch job: classified transfers are written (by date), then
    daily flows are aggregated from them and replace the previous table."""
    classified = classified_chain(Inputs(spark, base))
    stored = sinks.write_and_reload(classified, config.table_path(spark, "batch_classified_transfers"))
    flows = daily_flows(stored)
    return sinks.write_and_reload(flows, config.table_path(spark, "daily_flows")).select(*FLOW_COLUMNS)


def landed_files_daily_flows(spark: SparkSession, folder: str, tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Run the flow job over a folder of landed files; write the manifest and the
    flows, named after the folder, and return the flows."""
    flows, manifest = daily_flows_of_landed(spark, folder, tokens, labels)
    tag = config.source_tag(folder)
    sinks.write_table(manifest, config.table_path(spark, f"landed_files/{tag}/manifest"))
    return sinks.write_and_reload(flows, config.table_path(spark, f"landed_files/{tag}/daily_flows")).select(*FLOW_COLUMNS)


def transfer_context_as_of_job(spark: SparkSession, base: str) -> DataFrame:
    """Label and classify every transfer as of its own time."""
    inp = Inputs(spark, base)
    context = transfer_context_as_of(standardized_chain(inp), inp.address_label_history)
    return context.select(
        "tx_hash", "log_index", "ts", "token", "from_addr", "to_addr", "amount_norm", "from_type", "to_type", "category", "direction"
    )


def daily_flows_of_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily flows of every transfer file that has landed in the folder, whatever
    follows ``token_transfers`` in its name."""
    inp = Inputs(spark, base)
    raw = scan_files(spark, f"{inp.base}/token_transfers*.parquet", schema=SCHEMAS["token_transfers"])
    return daily_flows_of_files(raw, inp.tokens, inp.address_labels)

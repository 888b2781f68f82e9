"""Data-quality checks.  Each returns a DataFrame over the whole table (not a
sample of files), computed as one aggregate pass where possible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.functions.text import ADDRESS_PATTERN
from stablewatch.operators.lookup import materialize
from stablewatch.operators.windows import union_all
from stablewatch.plans import freeze as FZ
from stablewatch.plans import logs as L
from stablewatch.plans import oracle as O
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs
from stablewatch.sources import sinks


def stage_counts(stages: dict[str, DataFrame], compare_to: str = "raw") -> DataFrame:
    """Row count per stage and whether it equals the ``compare_to`` stage's count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count") for name, df in stages.items()]
    out = union_all(*parts)
    # One row per stage: the comparison window spans only those rows.
    w = Window.partitionBy(F.lit(1))
    ref = F.max(F.when(F.col("stage") == compare_to, F.col("row_count"))).over(w)
    return out.withColumn("matches_raw", F.col("row_count") == ref)


def duplicate_events(tables: dict[str, DataFrame], keys: tuple[str, ...] = ("transaction_hash", "log_index")) -> DataFrame:
    """Rows, distinct event keys (NULL equal to NULL) and the excess."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.countDistinct(F.struct(*keys)).alias("distinct_keys"),
        )
        parts.append(agg.select(F.lit(name).alias("table_name"), "total_rows", "distinct_keys", (F.col("total_rows") - F.col("distinct_keys")).alias("excess_rows")))
    out = union_all(*parts)
    return out


def label_coverage(labeled: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    f, t = F.col("from_type").isNotNull(), F.col("to_type").isNotNull()
    return labeled.agg(
        n.alias("rows"),
        F.try_divide(F.count_if(f), n).alias("from_share"),
        F.try_divide(F.count_if(t), n).alias("to_share"),
        F.try_divide(F.count_if(f | t), n).alias("either_share"),
    ).select("rows", *[F.col(c).cast("double") for c in ("from_share", "to_share", "either_share")])


def validity_checks(classified: DataFrame) -> DataFrame:
    bad = F.col("token_address").isNull() | ~F.col("token_address").rlike(ADDRESS_PATTERN)
    return classified.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("amount_norm") < 0).alias("negative_amounts"),
        F.count_if(bad).alias("bad_token_addresses"),
    )


def time_coverage(df: DataFrame, ts_col: str = "block_timestamp") -> DataFrame:
    n = F.count(F.lit(1))
    return df.agg(
        n.alias("rows"),
        F.min(ts_col).alias("min_ts"),
        F.max(ts_col).alias("max_ts"),
        F.try_divide(F.count_if(F.col(ts_col).isNull()), n).cast("double").alias("null_ts_share"),
    )


def column_profile(df: DataFrame, expected: list[str]) -> DataFrame:
    """One row per expected column: present, table rows and NULL share (NULL
    when the column is missing or the table is empty).  NaN is not NULL."""
    present = [c for c in expected if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(present)]
    one = df.agg(*aggs)
    entries = []
    idx = {c: i for i, c in enumerate(present)}
    for c in expected:
        if c in idx:
            ratio = F.try_divide(F.col(f"_n{idx[c]}"), F.col("_rows")).cast("double")
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"), ratio.alias("null_ratio")))
        else:
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"), F.lit(None).cast("double").alias("null_ratio")))
    return one.select("_rows", F.inline(F.array(*entries))).select(
        "column_name", "present", F.col("_rows").alias("rows"), "null_ratio"
    )


def flow_group_checks(
    classified: DataFrame,
    flows: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    tol: float = 1e-6,
) -> DataFrame:
    """Re-aggregate all transfers, or those from ``start`` to ``end``, and set
    each group beside its flow in a table that was published earlier.

    ``outcome`` is ``missing`` (not published), ``extra`` (only published),
    ``violation`` (the transfers have more than was published), ``differs``
    (they have less) or ``equal``."""
    for first, op in ((start, "__ge__"), (end, "__le__")):
        if first is not None:
            classified = classified.where(getattr(F.to_date("ts"), op)(F.lit(first)))
            flows = flows.where(getattr(F.col("date"), op)(F.lit(first)))
    s = TR.daily_flows(classified).select(*[F.col(k).alias(f"s_{k}") for k in TR.FLOW_KEYS], F.col("tx_count").alias("s_tx"), F.col("total_amount").alias("s_amt"), F.lit(True).alias("_own"))
    f = flows.select(*[F.col(k).alias(f"f_{k}") for k in TR.FLOW_KEYS], F.col("tx_count").alias("f_tx"), F.col("total_amount").alias("f_amt"), F.lit(True).alias("_hit"))
    cond = None
    for k in TR.FLOW_KEYS:
        c = F.col(f"s_{k}").eqNullSafe(F.col(f"f_{k}"))
        cond = c if cond is None else cond & c
    matched = F.col("_hit").isNotNull() & F.col("_own").isNotNull()
    allowed = F.lit(tol) * F.greatest(F.lit(1.0), F.abs(F.col("f_amt")))
    differ = matched & ((F.col("s_tx") != F.col("f_tx")) | (F.abs(F.col("s_amt") - F.col("f_amt")) > allowed))
    violate = matched & ((F.col("s_tx") > F.col("f_tx")) | (F.col("s_amt") - F.col("f_amt") > allowed))
    outcome = F.when(F.col("_hit").isNull(), "missing").when(F.col("_own").isNull(), "extra").when(violate, "violation").when(differ, "differs").otherwise("equal")
    return s.join(f, cond, "full").select(
        *[F.coalesce(f"s_{k}", f"f_{k}").alias(k) for k in TR.FLOW_KEYS],
        F.col("s_tx").alias("tx_count"),
        F.col("s_amt").alias("total_amount"),
        F.col("f_tx").alias("published_tx_count"),
        F.col("f_amt").alias("published_total_amount"),
        outcome.alias("outcome"),
    )


def reconcile_flows(
    classified: DataFrame,
    flows: DataFrame,
    start: dt.date = dt.date(2023, 3, 10),
    end: dt.date = dt.date(2023, 3, 14),
    tol: float = 1e-6,
) -> DataFrame:
    """How many groups of a date slice agree with the published flows; see
    ``flow_group_checks`` for the groups themselves."""
    return flow_group_checks(classified, flows, start, end, tol).where("outcome != 'extra'").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("outcome") == "missing").alias("missing_keys"),
        F.count_if(F.col("outcome").isin("violation", "differs")).alias("differing_groups"),
        F.count_if(F.col("outcome") == "violation").alias("violations"),
    )


def missing_flow_combinations(flows: DataFrame, limit: int = 100, tokens: tuple[str, ...] = config.TRACKED_TOKENS) -> DataFrame:
    """Observed dates x tokens x categories x directions with no flow row,
    first ``limit`` in key order.  The grid is built by exploding literal
    arrays over the distinct dates."""
    grid = (
        flows.select("date").distinct()
        .select("date", F.explode(F.array(*[F.lit(t) for t in tokens])).alias("token"))
        .select("date", "token", F.explode(F.array(*[F.lit(c) for c in config.CATEGORIES])).alias("category"))
        .select("date", "token", "category", F.explode(F.array(*[F.lit(d) for d in config.DIRECTIONS])).alias("direction"))
    )
    keys = ["date", "token", "category", "direction"]
    missing = grid.join(flows.select(*keys), keys, "left_anti")
    return missing.orderBy(*keys).limit(limit)


def file_inventory(spark: SparkSession, stages: dict[str, str]) -> DataFrame:
    """Files and bytes under each stage folder.  The listing reads file
    metadata only (``binaryFile`` skips content that is not selected)."""
    parts = []
    for name, path in stages.items():
        listing = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("length")
        )
        parts.append(listing.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).select(F.lit(name).alias("stage"), "files", "bytes"))
    out = union_all(*parts)
    return out


def period_summary(facts: dict[str, DataFrame], ts_col: str = "block_timestamp_utc") -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts")).select(
            F.lit(name).alias("table_name"), "rows", "first_ts", "last_ts"
        )
        for name, df in facts.items()
    ]
    out = union_all(*parts)
    return out


# --- jobs -------------------------------------------------------------------


def stage_counts_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    raw = TR.extract_transfers(inp.token_transfers, inp.tokens)
    std = TR.standardize(raw, inp.tokens)
    labeled = TR.label_transfers(std, TR.address_label_dimension(inp.address_labels))
    classified = TR.classify(labeled)
    return stage_counts({"raw": raw, "std": std, "labeled": labeled, "classified": classified})


def duplicate_events_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    return duplicate_events({"token_transfers": inp.token_transfers, "logs": inp.logs})


def label_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return label_coverage(TR.labeled_chain(Inputs(spark, base)))


def validity_checks_job(spark: SparkSession, base: str) -> DataFrame:
    return validity_checks(TR.classified_chain(Inputs(spark, base)))


def time_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return time_coverage(Inputs(spark, base).token_transfers)


def column_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return column_profile(TR.classified_chain(Inputs(spark, base)), TR.CLASSIFIED_COLUMNS)


def reconcile_flows_job(spark: SparkSession, base: str) -> DataFrame:
    classified = TR.classified_chain(Inputs(spark, base))
    return reconcile_flows(classified, TR.daily_flows(classified))


def missing_flow_combinations_job(spark: SparkSession, base: str) -> DataFrame:
    return missing_flow_combinations(TR.daily_flows(TR.classified_chain(Inputs(spark, base))))


def file_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the flow job stage by stage into the output folder, then list what
    each stage wrote."""
    inp = Inputs(spark, base)
    root = config.table_path(spark, "flow_stages")
    stages = {}
    raw = TR.extract_transfers(inp.token_transfers, inp.tokens)
    stages["raw"] = f"{root}/raw"
    raw = sinks.write_and_reload(raw, stages["raw"])
    stages["std"] = f"{root}/std"
    std = sinks.write_and_reload(TR.standardize(raw, inp.tokens), stages["std"])
    stages["labeled"] = f"{root}/labeled"
    labeled = sinks.write_and_reload(TR.label_transfers(std, TR.address_label_dimension(inp.address_labels)), stages["labeled"])
    stages["classified"] = f"{root}/classified"
    classified = sinks.write_and_reload(TR.classify(labeled), stages["classified"])
    stages["daily_flows"] = f"{root}/daily_flows"
    sinks.write_table(TR.daily_flows(classified), stages["daily_flows"])
    return file_inventory(spark, stages)


def period_summary_job(spark: SparkSession, base: str) -> DataFrame:
    inp = Inputs(spark, base)
    raw_all = materialize(L.oracle_log_extract(inp.logs, inp.oracle_feeds))
    return period_summary(
        {
            "swaps": L.swap_log_extract(inp.logs, inp.blocks, inp.pools, inp.event_topics),
            "freezes": FZ.extract_chain(inp),
            "oracle_raw": raw_all,
            "oracle_prices": O.oracle_prices(raw_all, inp.oracle_feeds),
        }
    )

"""Declared schemas of the raw inputs and readers that apply them.

Inputs are never schema-inferred: a fixed ``StructType`` per table keeps a
77-digit ``value`` as text and makes a missing column an error at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "token_transfers": (
        "block_timestamp timestamp, transaction_hash string, log_index bigint, "
        "token_address string, from_address string, to_address string, value string, "
        "block_number bigint"
    ),
    "logs": (
        "address string, block_number bigint, block_timestamp timestamp, "
        "transaction_hash string, log_index bigint, topics array<string>, data string"
    ),
    "blocks": "number bigint, timestamp timestamp",
    "tokens": "token string, address string, decimals bigint, feed string",
    "oracle_feeds": "aggregator string, symbol string, proxy string, decimals bigint",
    "pools": (
        "source_key string, address string, fee bigint, token0 string, decimals0 bigint, "
        "token1 string, decimals1 bigint"
    ),
    "event_topics": "event string, topic0 string, action string",
    "address_labels": "address string, label string, source string, type string",
    "address_label_history": (
        "address string, label string, source string, type string, effective_from timestamp, effective_to timestamp"
    ),
    "sanctions_text": "source_file string, line_no bigint, value string",
}

RAW_TRANSFER_COLUMNS = (
    "ts",
    "tx_hash",
    "log_index",
    "token_address",
    "from_addr",
    "to_addr",
    "amount_raw",
    "block_number",
)


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table ``<base>/<name>.parquet`` with its declared schema.

    A column that the files lack would silently read as NULL, so it is an error."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    missing = set(table.columns) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return table


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Parquet when the path ends in ``.parquet`` (or is a folder), CSV with a
    header otherwise.  CSV columns are read as text and cast by name, since
    an explicit CSV schema binds by position."""
    if not path.endswith(".csv"):
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if schema:
        fields = spark.createDataFrame([], schema).schema
        df = df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields if f.name in df.columns])
    return df


def scan_files(spark: SparkSession, pattern: str, count: int = 0, schema: str | None = None) -> DataFrame:
    """Read every Parquet file matching a glob as one table, or only the first
    ``count`` files in path order (0 means all).  The file of each row is kept
    in ``source_file``."""
    paths = None
    if count:
        listing = (
            spark.read.format("binaryFile").load(pattern).select("path").orderBy("path").limit(count)
        )
        paths = [r.path for r in listing.collect()]
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(*paths) if paths else reader.parquet(pattern)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of landed text files (such as sanctions list CSVs) as
    ``source_file, value``; no CSV parsing, so quoted fields cannot break it."""
    return spark.read.text(paths).select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        F.col("value"),
    )

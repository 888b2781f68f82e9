"""Where streams keep their checkpoints and tables, and the change log behind
the state tables.

A batch writes only the rows that it changes, as one of a ring of ``CHANGES``
change tables. Readers put the changes on top of the newest base, a full copy
of the state; the latest row of a key counts. When the ring is full, base and
changes are merged into a new base first, and the batch then takes the place of
changes that this base holds. Two bases take turns, so storage stays bounded
and one of them is always whole. A replayed batch writes the same again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch import config

# Bumped whenever a stream's output layout or rules change, so old state is
# never resumed by new code.
STATE_LAYOUT_VERSION = "4"


def stream_home(spark: SparkSession, name: str, *sources: str) -> str:
    """Folder of a stream's checkpoint and tables, keyed by its inputs.

    Setting ``stablewatch.stream.generation`` to a new value rebuilds every
    stream from scratch in a fresh folder; earlier generations stay as they
    are, so nothing is deleted."""
    generation = spark.conf.get("stablewatch.stream.generation", None) or ""
    tag = config.source_tag(*sources, STATE_LAYOUT_VERSION, generation)
    return config.table_path(spark, f"streams/{name}/{tag}")


# Files in one micro-batch; each batch rewrites the tables that it touches.
MAX_FILES = 1000

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder`` (matching
    ``glob``, default ``<table>*.parquet``) with the table's declared schema.
    What matches may be files or folders of files.

    Keyed state (latest rows, seen log keys) lives in RocksDB on local disk
    rather than on the JVM heap, unless the session already picked a store."""
    from stablewatch.sources.tables import SCHEMAS

    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{folder}/{glob or f'{table}*.parquet'}")
    )


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet. Any
    other trouble is an error: taking it for an empty table would lose state."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


CHANGES = 16


def changes(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """The stored changes with their ``batch``, those of earlier batches than
    ``below`` only; None if there are none at all."""
    table = read_if_written(spark, f"{path}/changes")
    if table is not None and below is not None:
        table = table.where(F.col("batch") < below)
    return None if table is None else table.drop("slot")


def _newest_base(spark: SparkSession, path: str, below: int | None) -> tuple[DataFrame | None, int, int]:
    """The newest base, its last batch (-1: no base) and its slot."""
    bases = read_if_written(spark, f"{path}/base")
    if bases is None:
        return None, -1, 1
    if below is not None:
        bases = bases.where(F.col("upto") < below)
    top = bases.agg(F.max(F.struct("upto", "slot")).alias("top")).first()["top"]
    if top is None:
        return None, -1, 1
    return bases.where(F.col("slot") == top["slot"]).drop("slot", "upto"), top["upto"], top["slot"]


def current_rows(spark: SparkSession, path: str, keys: list[str], below: int | None = None) -> DataFrame | None:
    """The latest row of each key (NULL is a key value too), optionally as it was
    before batch ``below``; None if nothing has been written."""
    base, upto, _ = _newest_base(spark, path, below)
    log = changes(spark, path, below)
    if log is None:
        return base
    log = log.where(F.col("batch") > upto)
    rows = log if base is None else log.unionByName(base.withColumn("batch", F.lit(upto).cast("bigint")))
    columns = [c for c in log.columns if c != "batch"]
    others = F.struct(*[F.col(c) for c in columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(others, "batch").alias("_row")).select(*keys, "_row.*").select(*columns)


def write_changes(changed: DataFrame, batch_id: int, path: str, keys: list[str]) -> None:
    """Store the rows that batch ``batch_id`` changes, one for each key. Batches
    come in order, and only the last one may come again."""
    spark = changed.sparkSession
    _, upto, slot = _newest_base(spark, path, batch_id)
    if batch_id - upto > CHANGES:
        merged = current_rows(spark, path, keys, below=batch_id)
        if merged is not None:
            merged.withColumn("upto", F.lit(batch_id - 1).cast("bigint")).write.mode("overwrite").parquet(f"{path}/base/slot={1 - slot}")
    changed.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{path}/changes/slot={batch_id % CHANGES}")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc

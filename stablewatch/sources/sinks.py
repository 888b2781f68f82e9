"""Writers: plain tables, raw-extract shards and date-partitioned published tables.

Published tables are partitioned by a date column, sorted within each
partition by their clustering keys (so Parquet min/max statistics prune
lookups), and replaced one date partition at a time, which makes a rerun or a
republished day leave exactly one copy of every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def clustered(df: DataFrame, partition_cols: list[str], cluster_cols: list[str]) -> DataFrame:
    """Bring the rows of a partition together and sort each task's rows by the
    clustering keys, so Parquet min/max statistics prune lookups by them.
    Adaptive execution sizes the tasks by the data: it splits a large day
    across many writers and folds small days together.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_cols]).sortWithinPartitions(*partition_cols, *cluster_cols)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what is there: CSV with a header when
    the path ends in ``.csv``, Parquet otherwise."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path.endswith(".csv"):
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a stage and return a reader of it.  The returned DataFrame starts
    from the files, which cuts the lineage of long job chains."""
    write_table(df, path, partition_by)
    spark = df.sparkSession
    return spark.read.parquet(path)


def export_raw(df: DataFrame, root: str, chain: str = "eth", max_records_per_file: int = 200_000) -> None:
    """Replace a raw extract and shard it in ``chain=/token=/date=`` folders.

    ``df`` needs ``ts`` and a ``token`` symbol column; the folders hold the
    raw columns only.
    """
    out = df.withColumn("chain", F.lit(chain)).withColumn("date", F.to_date("ts"))
    (
        clustered(out, ["token", "date"], ["block_number", "log_index"])
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("chain", "token", "date")
        .parquet(root)
    )


def publish(
    df: DataFrame,
    path: str,
    date_col: str,
    cluster_by: list[str],
    date_from: str | None = None,
) -> None:
    """Write ``df`` as a table partitioned by ``date_col``, sorted within each
    partition by ``cluster_by``.  Only the dates present in ``df`` are replaced
    (dynamic partition overwrite); other dates stay as they are.

    When ``date_from`` names a timestamp column the date column is derived
    from it as its UTC date.
    """
    if date_from is not None:
        df = df.withColumn(date_col, F.to_date(F.col(date_from)))
    replace_partitions(df, path, [date_col], cluster_by)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], cluster_cols: list[str]) -> None:
    """Write ``df`` clustered into ``partition_cols`` folders, replacing only
    the partitions present in ``df`` (dynamic overwrite set on this write,
    not on the session)."""
    (
        clustered(df, partition_cols, cluster_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _leading_digits(address: str) -> Column:
    """The first twelve digits of a hex address as a number; 0 without any."""
    return F.coalesce(F.conv(F.substring(address, 3, 12), 16, 10).cast("long"), F.lit(0))


def publish_for_lookups(df: DataFrame, path: str, first: str, second: str, order: list[str], rows_per_file: int = 1_000_000, least_files: int = 64) -> None:
    """Replace the table at ``path`` by all rows of ``df``, laid out for lookups by
    either of two address columns.

    Sorting by one address scatters the other over all files. Here the rows are
    cut into strips of the ``first`` address, and run through these along the
    ``second``, up one strip and down the next. The files that may hold an
    address, by their Parquet statistics, are then about the square root of all
    files, whichever column it is looked up in. Rows of one busy pair of
    addresses are split by ``order``. ``df`` is read several times.
    """
    files = max(least_files, -(-df.count() // rows_per_file))
    strips = round(files**0.5)
    cuts = df.select(F.percentile_approx(_leading_digits(first), [i / strips for i in range(1, strips)], 100 * strips)).first()[0] or []
    strip = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < _leading_digits(first)))
    along = F.when(F.col("_strip") % 2 == 0, _leading_digits(second)).otherwise(-_leading_digits(second))
    placed = df.withColumn("_strip", strip).withColumn("_along", along)
    laid_out = placed.repartitionByRange(files, "_strip", "_along", *order).sortWithinPartitions("_strip", "_along", *order)
    write_table(laid_out.drop("_strip", "_along"), path)


def read_published(
    spark: SparkSession,
    path: str,
    date_col: str,
    start: dt.date | str | None,
    end: dt.date | str | None,
) -> DataFrame:
    """Read a published table over an inclusive date range.  A read without a
    date range is refused, so every reader prunes partitions."""
    if start is None or end is None:
        raise ValueError(f"reading {path} requires a {date_col} range")
    return spark.read.parquet(path).where(F.col(date_col).between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))


def read_dates_of(df: DataFrame, path: str, date_col: str) -> DataFrame:
    """The rows of a published table on the dates that ``df`` has, and on no
    other, whatever else was published there. ``df`` should be cheap to read."""
    dates = df.select(date_col).distinct()
    first, last = dates.agg(F.min(date_col), F.max(date_col)).first()
    return read_published(df.sparkSession, path, date_col, first, last).join(F.broadcast(dates), date_col, "left_semi")


def relayout(spark: SparkSession, source: str, target: str, date_col: str, cluster_by: list[str]) -> DataFrame:
    """Rewrite an existing table into the published layout at a new path and
    return it."""
    publish(spark.read.parquet(source), target, date_col, cluster_by)
    return spark.read.parquet(target)


def save_named_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or replace a catalog table ``name`` whose files live at ``path``
    (an external table, so dropping it never deletes data elsewhere)."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def register(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace a named view; with ``path`` the rows are first written
    there as a table, so the name reads stored rows rather than a plan."""
    if path is not None:
        write_table(df, path, partition_by)
        df = df.sparkSession.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df

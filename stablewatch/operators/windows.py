"""Latest row per key, validity intervals and ranked top-k.

Latest-per-key is an aggregate of ``max(struct(order..., payload...))``: it
combines map-side, so a key holding a third of the rows never lands whole in
one task.  Intervals use ``lead`` over the key; the ordering always ends in
a unique tie-breaker so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys`` (NULL keys form their own group) carrying the
    ``payload`` of the row with the greatest ``order`` tuple."""
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c) for c in payload])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_latest.o{i}").alias(c) for i, c in enumerate(order) if c not in payload and c not in keys]
    cols += [F.col(f"_latest.{c}").alias(c) for c in payload]
    return out.select(*cols)


def with_next(df: DataFrame, partition: list[str], order: list[str], cols: dict[str, str]) -> DataFrame:
    """Add, for each row, values of the next row in ``order`` within
    ``partition``: ``cols`` maps new column name to source column."""
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).asc() for c in order])
    for new, src in cols.items():
        df = df.withColumn(new, F.lead(src).over(w))
    return df


def top_k(df: DataFrame, k: int, order: list[Column], partition: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``partition`` when given), with a
    1-based ``rank``.  ``order`` must be a total order for a stable result."""
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    # A global top-k: Spark plans this as TakeOrderedAndProject, a per-task
    # top-k merged on one task, so only k rows per task move.
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name; columns missing from one side are NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

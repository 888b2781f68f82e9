"""Whole rows of a table, picked by what an operator found for them.

Operators return ids with findings. Rows are matched by a hash of id and text
instead, so that rows without an id, or with one that others share, each get
what was found for their own text. Rows stay packed meanwhile, so their
columns may have any names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablewatch.operators.lookup import bounded_broadcast


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key, id, text, row`` of each row."""
    return docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.struct("*").alias("row"),
    )


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in ``keys``. ``keys`` is read
    more than once, so it should be stored."""
    return keyed(docs).select("key", "row").join(bounded_broadcast(keys.select("key")), "key", "left_anti").select("row.*")


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest id of each group, NULL ids last. ``groups`` has
    ``key``, ``id`` and ``component``; rows without a component all stay."""
    best = F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("best")
    chosen = groups.where("component is not null").groupBy("component").agg(best, F.count(F.lit(1)).alias("size"))
    # Only groups of several rows decide anything, repeated rows included.
    chosen = chosen.where("size > 1").select("component", "best.key")
    others = groups.select("component", F.col("key").alias("other")).join(chosen, "component")
    gone = others.where("other != key").select(F.col("other").alias("key")).distinct()
    twice = others.where("other = key").groupBy("key").count().where("count > 1").select("key")
    rows = keyed(docs).select("key", "row").join(bounded_broadcast(gone), "key", "left_anti")
    twice = bounded_broadcast(twice)
    return (
        rows.join(twice, "key", "left_anti")
        .unionByName(rows.join(twice, "key", "left_semi").dropDuplicates(["key"]))
        .select("row.*")
    )

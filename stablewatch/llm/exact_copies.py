"""Exact duplicates, with frequent texts split off before the shuffle.

A page that was copied a million times would send a million rows to one task.
A Misra-Gries summary (Spark's ``freqItems``) therefore names the digests that
may be frequent; there are at most ``1 / support`` of them, whatever the size
of the corpus. One map-side combined aggregate counts them exactly and picks
the row that stays, and that small table of winners is broadcast, so copies of
frequent texts are settled where they are read. Only the other digests, each
of them rare, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text whose white-space runs count as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001) -> DataFrame:
    """One row for each row of ``docs``: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of ASCII white
    space becomes one space; NULL counts as an empty text. The row with the
    smallest id of its group stays. NULL ids come after all others, and of
    rows that share the smallest id exactly one stays. Other columns are
    ignored, and an empty table gives an empty result.
    """
    digests = stored(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.monotonically_increasing_id().alias("row_no"),
        ),
        "digests",
    )
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_no")
    frequent = digests.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    winners = stored(
        digests.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1),
        "frequent-digests",
    )
    frequent_rows = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    other_rows = (
        digests.join(F.broadcast(winners), "digest", "left_anti")
        .withColumn("best", F.min(order).over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    return frequent_rows.unionByName(other_rows).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("best.row_no")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )

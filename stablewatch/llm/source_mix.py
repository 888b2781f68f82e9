"""Mixing sources to target weights.

Each source gets a budget of words. Its documents are put in an order given by
a hash of their ids and taken from the front until the budget is used up; a
source whose budget exceeds its size is first taken whole, once or more.

The running word count inside a source is a distributed prefix sum: the hash
range is cut into slices of bounded size, the slices are summed, and the sum
of all earlier slices is added to the running count within each slice. So a
source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablewatch.llm.rows import keyed
from stablewatch.llm.storage import stored
from stablewatch.operators.lookup import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, as runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """Word budget of each source: ``source, source_no, source_size, target``.

    ``sizes`` has ``source`` and ``source_size``. Sources in code point order
    (NULL last) get the weights in turn, and share the total size of all
    sources by weight. No target exceeds ``most_epochs`` times the source's
    size; what is above is shared again among the others.

    With the sources sorted by the level at which they reach their limit, the
    final words per weight are the largest value that any split into limited
    and unlimited sources yields, so no repeated resharing is needed.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    limited = (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", turn)
        .withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
    )
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / F.sum("weight").over(onward))
    share = F.max("level").over(everything) * F.col("weight")
    return levels.select("source", "source_no", "source_size", F.least("limit", share).alias("target"))


def source_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 1,
    slice_rows: int = 100_000,
) -> DataFrame:
    """How many words of each document the mix takes.

    One row for each row of ``docs``: ``id_col, size, source_size, target,
    taken``. ``taken`` is at most ``most_epochs`` times ``size`` and adds up to
    the source's rounded target; the document at the cut gives only its first
    words. NULL texts have size 0, NULL is a source of its own, and rows with
    equal ids are taken one after the other. The order depends on ids and
    ``seed`` alone, so runs agree. Other columns are ignored.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 1).alias("key"),
        ),
        "document-sizes",
    )
    # A table of few rows is spread over all tasks too, whatever its sources hold.
    slices = max(rows.count() // slice_rows + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, most_epochs), "source-targets").alias("t")
    placed = (
        rows.alias("r")
        .join(bounded_broadcast(targets), F.col("r.source").eqNullSafe(F.col("t.source")))
        .drop("source")
        .withColumn("slice", F.floor(F.col("key") / F.lit(2.0**63) * slices))
    )
    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source_no", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select("source_no", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("source_no", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size")
    return placed.join(offsets, ["source_no", "slice"]).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it begins it.
    The document at the cut of a source is kept whole."""
    rows = keyed(docs)
    mix = source_mix(rows.select("key", "text", F.col("row.source").alias("source")), "key", weights=weights)
    begun = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0)
    taken = mix.groupBy("key").agg(F.max(begun).cast("int").alias("copies")).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return rows.select("key", "row").join(taken, "key").select("row", copies).select("row.*")

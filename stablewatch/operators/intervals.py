"""Overlapping validity intervals with priorities, as a history of changes.

Hand-kept facts overlap, leave gaps and expire. What counts at a moment is the
best of the intervals that hold then. Comparing every interval with every
moment of its key would grow with the square of a key's rows. Here the moments
of a key are numbered, and each interval is cut into aligned blocks whose
lengths are powers of two: at most two for each length. A moment lies in one
block of each length, so it meets the best interval of a handful of blocks.

All joins shuffle both sides. Their sizes are guessed far too low after so many
steps, and a broadcast planned on such a guess would fill the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interval_changes(intervals: DataFrame, key: str, start: str, end: str, order: list[str], value: str) -> DataFrame:
    """When the ``value`` of each key changes: ``key, start, value``.

    A row of ``intervals`` holds from ``start`` up to but not including ``end``;
    neither may be NULL, and rows that end before they start never hold. Of
    rows that hold at a time, the smallest by ``order`` counts. ``value`` is
    NULL from where no row holds. Rows with a NULL key are left out.
    """
    rows = intervals.where(F.col(key).isNotNull() & (F.col(start) < F.col(end))).select(
        F.col(key).alias("_key"), F.col(start).alias("_start"), F.col(end).alias("_end"), F.struct(*order, F.col(value).alias("_value")).alias("_best")
    )
    moments = rows.select("_key", F.explode(F.array("_start", "_end")).alias("_at")).distinct()
    by_time = Window.partitionBy("_key").orderBy("_at")
    moments = moments.withColumn("_no", F.row_number().over(by_time) - 1)
    number = lambda at, no: moments.select("_key", F.col("_at").alias(at), F.col("_no").alias(no)).hint("merge")
    numbered = rows.join(number("_start", "_from"), ["_key", "_start"]).join(number("_end", "_to"), ["_key", "_end"])

    def blocks(level):
        size = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        first, last = F.ceil(F.col("_from") / size), F.floor(F.col("_to") / size)
        block = lambda odd, no: F.when((first < last) & (odd % 2 == 1), F.struct(level.alias("level"), no.cast("long").alias("block")))
        return F.array(block(first, first), block(last, last - 1))

    levels = lambda most: F.sequence(F.lit(0), F.floor(F.log2(most + 1)).cast("int"))
    covered = numbered.select("_key", "_best", F.explode(F.array_compact(F.flatten(F.transform(levels(F.col("_to")), blocks)))).alias("_in"))
    best = covered.groupBy("_key", "_in").agg(F.min("_best").alias("_best"))
    last = F.max("_no").over(Window.partitionBy("_key"))
    around = F.transform(levels(last), lambda k: F.struct(k.alias("level"), F.call_function("shiftright", F.col("_no").cast("long"), k).alias("block")))
    held = moments.withColumn("_around", around).select("_key", "_at", F.explode("_around").alias("_in")).join(best.hint("merge"), ["_key", "_in"], "left")
    values = held.groupBy("_key", "_at").agg(F.min("_best").alias("_best"))
    return values.select(F.col("_key").alias(key), F.col("_at").alias(start), F.col("_best._value").alias(value))

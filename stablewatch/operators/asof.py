"""Point-in-time (as-of) joins.

Spark SQL has no ``ASOF JOIN``, and the textbook rewrite -- pair each probe
with every earlier row, then rank -- grows with probes x history.  Here the
right side is first reduced to one row per key and time, turned into
half-open validity intervals with ``lead``, and each interval is copied into
the fixed-width time buckets it covers.  Probes then equi-join on
``(key, bucket)`` with the interval bounds as a residual condition, so each
probe meets only the few intervals of its own bucket.  The open last
interval of every key is copied up to the last bucket any key reaches and
probes later than that are clamped to it.

The interval table is shipped to every task when it is small (size-checked);
otherwise both sides shuffle on ``(key, bucket)`` and adaptive execution
splits hot buckets.  The fact side is never reordered or collapsed, so the
output has exactly one row per probe row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stablewatch.config import BROADCAST_ROW_LIMIT
from stablewatch.operators.lookup import materialize

DAY_MICROS = 86_400_000_000


def _numeric_time(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    return col.cast("long")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str | None,
    left_time: str,
    right_key: str | None,
    right_time: str,
    tiebreak: list[str],
    values: dict[str, str],
    bucket_width: int | None = None,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Attach to every ``left`` row the ``values`` of the ``right`` row with the
    same key and the greatest ``(right_time, *tiebreak)`` whose ``right_time``
    is at or before the left row's ``left_time``.

    ``values`` maps output column name to right column name.  Without a
    match (no earlier row, NULL time or NULL key) the values are NULL.  A
    ``None`` key means a keyless join.  ``bucket_width`` is in the unit of
    the time column (microseconds for timestamps; defaults to one day).
    Up to ``broadcast_rows`` copied intervals are shipped to every task; they
    all pass through the driver first, so long rows need a lower bound.
    """
    rtype = right.schema[right_time].dataType
    width = bucket_width or (DAY_MICROS if isinstance(rtype, (T.TimestampType, T.TimestampNTZType)) else 7200)

    rk = F.col(right_key) if right_key else F.lit(0)
    packed = F.struct(*[F.col(c).alias(f"t{i}") for i, c in enumerate(tiebreak)], *[F.col(src).alias(f"v_{dst}") for dst, src in values.items()])
    reduced = (
        right.where(F.col(right_time).isNotNull())
        .select(rk.alias("_k"), _numeric_time(F.col(right_time), rtype).alias("_t"), packed.alias("_p"))
        .groupBy("_k", "_t")
        .agg(F.max("_p").alias("_p"))
    )
    # Sized and joined from the same copy, so the right side is computed once.
    reduced = materialize(reduced)
    # One pass over the reduced lookup gives the last bucket any key reaches
    # and the size of the copied interval table: per key, its intervals
    # cover buckets first..last without gaps, so the copies number
    # (last bucket - first bucket of the key) + rows of the key.
    per_key = reduced.groupBy("_k").agg(
        F.min(F.floor(F.col("_t") / width)).cast("long").alias("_lo"),
        F.max(F.floor(F.col("_t") / width)).cast("long").alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    stats = per_key.agg(
        F.max("_hi").alias("blast"), F.sum("_n").alias("rows"), F.sum("_lo").alias("lo"), F.count(F.lit(1)).alias("keys")
    ).first()
    blast = stats["blast"] if stats["blast"] is not None else 0
    copies = (stats["rows"] or 0) + blast * (stats["keys"] or 0) - (stats["lo"] or 0)
    w = Window.partitionBy("_k").orderBy("_t")
    intervals = reduced.withColumn("_next", F.lead("_t").over(w)).withColumn(
        "_b0", F.floor(F.col("_t") / width).cast("long")
    )
    b1 = F.coalesce(F.floor(F.col("_next") / width).cast("long"), F.lit(blast))
    exploded = intervals.select(
        "_k",
        "_t",
        "_next",
        "_p",
        F.explode(F.sequence(F.col("_b0"), F.greatest(b1, F.col("_b0")))).alias("_b"),
    )

    lk = F.col(left_key) if left_key else F.lit(0)
    ltype = left.schema[left_time].dataType
    probe_t = _numeric_time(F.col(left_time), ltype)
    # Probes past the last bucket are clamped onto it, where every key's open
    # interval has a copy.
    probes = (
        left.withColumn("_lk", lk)
        .withColumn("_lt", probe_t)
        .withColumn("_lb", F.least(F.floor(F.col("_lt") / width).cast("long"), F.lit(blast)))
    )
    side = F.broadcast(exploded) if copies <= broadcast_rows else exploded.hint("merge")
    cond = (
        (F.col("_lk") == F.col("_k"))
        & (F.col("_lb") == F.col("_b"))
        & (F.col("_t") <= F.col("_lt"))
        & (F.col("_next").isNull() | (F.col("_lt") < F.col("_next")))
    )
    joined = probes.join(side, cond, "left")
    out_cols = [F.col(f"`{c}`") for c in left.columns] + [F.col(f"_p.v_{dst}").alias(dst) for dst in values]
    return joined.select(*out_cols)

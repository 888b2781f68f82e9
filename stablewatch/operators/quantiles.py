"""Exact order statistics without sorting a whole group in one task.

``percentile_disc`` or a ``row_number`` window would gather every value of a
group into one task, and one token can hold half of all transfers.  Here an
approximate quantile sketch (merged map-side) first brackets the target
rank inside a narrow value band; counting the values below the band gives
the rank offset, and only the band -- a few per hundred thousand of the
group's rows -- is ranked exactly.  Should the sketch's rank bound ever be
missed, the band widens to the whole side it missed, so the answer stays
exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stablewatch.operators.lookup import bounded_broadcast, materialize


def exact_quantile(df: DataFrame, groups: list[str], value: str, q: float, accuracy: int = 100_000) -> DataFrame:
    """Per group: the value at 1-based rank ``ceil(q x n)`` of its ``n`` non-NULL
    values in ascending order (clamped to 1..n), as ``quantile``."""
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v"))
    vals = materialize(vals)
    margin = 3.0 / accuracy
    lo_q, hi_q = max(q - margin, 0.0), min(q + margin, 1.0)
    sketch = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"),
    )
    sketch = sketch.select(
        *groups,
        "_n",
        F.greatest(F.least(F.ceil(F.lit(q) * F.col("_n")), F.col("_n")), F.lit(1)).cast("long").alias("_r"),
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[1].alias("_hi"),
    )
    sketch = materialize(sketch)
    bounds = bounded_broadcast(sketch)
    tagged = vals.join(bounds, groups, "inner")
    checks = tagged.groupBy(*groups).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"),
    )
    bounds = sketch.join(checks, groups, "inner").select(
        *groups,
        "_r",
        # Keep a bound only when the exact counts confirm it brackets the rank.
        F.when(F.col("_below") < F.col("_r"), F.col("_lo")).alias("_lo"),
        F.when(F.col("_upto") >= F.col("_r"), F.col("_hi")).alias("_hi"),
        F.when(F.col("_below") < F.col("_r"), F.col("_below")).otherwise(F.lit(0)).alias("_offset"),
    )
    bounds = materialize(bounds)
    band = vals.join(bounded_broadcast(bounds), groups, "inner").where(
        (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))) & (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    )
    # Equal values are counted before they are ranked: a popular round amount is one row.
    counted = band.groupBy(*groups, "_v", "_r", "_offset").agg(F.count(F.lit(1)).alias("_k"))
    upto = F.sum("_k").over(Window.partitionBy(*groups).orderBy("_v")) + F.col("_offset")
    ranked = counted.withColumn("_upto", upto).where((F.col("_upto") >= F.col("_r")) & (F.col("_upto") - F.col("_k") < F.col("_r")))
    return ranked.select(*groups, F.col("_v").alias("quantile"))

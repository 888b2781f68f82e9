"""Size-checked lookups.

A lookup side is shipped to every task (a broadcast hash join, no shuffle of
the fact table) only after counting it against a bound.  Past the bound the
join is left to the planner, which shuffles both sides and, with adaptive
execution, splits skewed keys such as a hot exchange wallet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablewatch import config
from stablewatch.config import BROADCAST_ROW_LIMIT


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_ROW_LIMIT,
    bound: DataFrame | list[DataFrame] | None = None,
    factor: int = 1,
) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    ``bound`` names the raw tables a lookup was derived from; ``df`` has at
    most ``factor`` times their total rows (one row per source row and
    column, say).  Counting a raw Parquet table reads only file metadata, so
    the check costs no pass over the lookup itself.
    """
    if bound is None:
        rows = df.limit(max_rows + 1).count()
    else:
        tables = bound if isinstance(bound, list) else [bound]
        rows = factor * sum(t.limit(max_rows + 1).count() for t in tables)
    if rows <= max_rows:
        return F.broadcast(df)
    return df


def computed_lookup(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``bounded_broadcast`` for a lookup that takes work to compute, such as
    one reduced from logs: it is computed once, kept, and counted there."""
    return bounded_broadcast(materialize(df), max_rows)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and continue from the
    written copy: later passes reuse it, and a lost executor costs only the
    rerun of this step.  Uses ``spark.checkpoint.dir`` when the session has
    one, else a folder under the job output root."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(config.table_path(df.sparkSession, "_checkpoints"))
    return df.checkpoint(eager=True)

"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stablewatch.config import table_path


def shared_folder(spark: SparkSession, label: str) -> str:
    """A folder of its own for one run, under the root that all executors share."""
    return table_path(spark, f"corpus/{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared root and go on from the written copy.

    Later passes read the copy instead of repeating the work, and an executor
    that is lost afterwards costs none of it.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

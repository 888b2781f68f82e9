"""Lazy access to the landed input tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stablewatch.config import prepare_session
from stablewatch.sources.tables import read_input


class Inputs:
    """The input tables under ``base``; each is read with its declared schema
    when first asked for, and the same DataFrame is handed out afterwards (so
    its files are listed once per job)."""

    def __init__(self, spark: SparkSession, base: str):
        prepare_session(spark)
        self.spark = spark
        self.base = base.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_input(self.spark, self.base, name)
        return self._tables[name]

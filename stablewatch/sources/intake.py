"""Intake of landed files of mixed format, with a manifest.

Files land in a folder as Parquet or CSV, written by different tools: columns
come in any order and under several names, and now and then a file is broken.
Each file is judged by itself. One that cannot be read, or that lacks a
required column, is left out whole and recorded with the reason; all others
are read together, by column name.

Only headers and footers are read file by file. Whether the rows can be read is
found by reading all files with the same columns at once, which also counts and
hashes them; only if that fails are the files halved until the broken ones are
singled out.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "file string, format string, status string, reason string, row_count bigint, rows_hash string"
PROCESSED, SKIPPED = "processed", "skipped"
FAILURES = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class _File:
    path: str
    format: str


def _read(spark: SparkSession, files: list[_File]) -> DataFrame:
    paths = [f.path for f in files]
    if files[0].format == "csv":
        # An empty field is NULL, a quoted one is empty text; by default both would be NULL.
        return spark.read.option("header", True).option("nullValue", "\0").csv(paths)
    return spark.read.option("ignoreCorruptFiles", False).parquet(*paths)


def _short(error: Exception) -> str:
    text = str(getattr(error, "java_exception", None) or error)
    return next((line.strip() for line in text.splitlines() if line.strip()), type(error).__name__)[:300]


def _named(df: DataFrame, schema: str, aliases: dict[str, str]) -> DataFrame:
    """The columns of ``schema``, found under their own name or an alias and
    with its types; text is never rounded, and missing columns are NULL."""
    known = {c.lower(): c for c in df.columns}
    names = {field: known.get(field) for field in df.sparkSession.createDataFrame([], schema).columns}
    for alias, field in aliases.items():
        if field in names and names[field] is None:
            names[field] = known.get(alias)
    fields = df.sparkSession.createDataFrame([], schema).schema
    column = lambda f: F.col(f"`{names[f.name]}`").try_cast(f.dataType) if names[f.name] else F.lit(None).cast(f.dataType)
    return df.select(*[column(f).alias(f.name) for f in fields], F.col("_metadata.file_path").alias("source_file"))


def _missing(columns: list[str], required: list[str], aliases: dict[str, str]) -> list[str]:
    known = {c.lower() for c in columns}
    known |= {field for alias, field in aliases.items() if alias in known}
    return [c for c in required if c not in known]


def take_in_files(
    spark: SparkSession, folder: str, schema: str, required: list[str], aliases: dict[str, str] | None = None, pattern: str = "*.{parquet,csv}"
) -> tuple[DataFrame, DataFrame]:
    """Read all files under ``folder`` whose name matches ``pattern``.

    Returns their rows, with the columns of ``schema`` and ``source_file``, and
    the manifest: one row for each file with ``status`` (processed or skipped),
    ``reason``, ``row_count`` and ``rows_hash``, which is the same for the same
    rows in any order and format. ``aliases`` maps other names of a column to
    the one in ``schema``. Values that do not fit their type are NULL.
    """
    aliases = aliases or {}
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    found = listing.select("path", F.col("_metadata.file_path").alias("uri")).orderBy("path").collect()
    files = {r.uri: _File(r.path, "csv" if r.path.endswith(".csv") else "parquet") for r in found}
    manifest: dict[str, tuple] = {}

    def skip(uri: str, reason: str) -> None:
        manifest[uri] = (uri, files[uri].format, SKIPPED, reason, None, None)

    def columns(uri: str):
        try:
            return _read(spark, [files[uri]]).schema
        except FAILURES as e:
            return e

    alike = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for uri, header in zip(files, pool.map(columns, files)):
            if isinstance(header, Exception):
                skip(uri, f"unreadable: {_short(header)}")
            elif missing := _missing(header.names, required, aliases):
                skip(uri, f"lacks required columns: {', '.join(missing)}")
            else:
                alike[files[uri].format, header.simpleString()].append(uri)

    def readable(uris: list[str]) -> list[str]:
        """The files of ``uris`` whose rows can all be read."""
        rows = _named(_read(spark, [files[u] for u in uris]), schema, aliases)
        row_hash = F.xxhash64(*[c for c in rows.columns if c != "source_file"]).cast("decimal(38,0)")
        try:
            counts = {r.source_file: r for r in rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash).alias("h")).collect()}
        except FAILURES as e:
            if len(uris) == 1:
                skip(uris[0], f"unreadable: {_short(e)}")
                return []
            half = len(uris) // 2
            return readable(uris[:half]) + readable(uris[half:])
        for uri in uris:
            r = counts.get(uri)
            manifest[uri] = (uri, files[uri].format, PROCESSED, None, r.n if r else 0, str(r.h) if r else "0")
        return uris

    taken = spark.createDataFrame([], f"{schema}, source_file string")
    for uris in alike.values():
        if good := readable(uris):
            taken = taken.unionByName(_named(_read(spark, [files[u] for u in good]), schema, aliases))
    return taken, spark.createDataFrame([manifest[u] for u in files], MANIFEST)

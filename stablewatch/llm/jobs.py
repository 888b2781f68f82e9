"""The corpus operators applied to the tables of one landed folder.

Each job takes the session and the folder that holds ``documents``, ``pages``,
``labels`` and ``benchmark`` as ``<name>.parquet``, and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch.config import prepare_session
from stablewatch.llm.chat_windows import chat_windows, window_turns
from stablewatch.llm.collocations import collocations
from stablewatch.llm.exact_copies import exact_copies
from stablewatch.llm.near_copies import near_copies
from stablewatch.llm.personal_data import KINDS, personal_data, span_list
from stablewatch.llm.repeated_passages import repeated_passages
from stablewatch.llm.source_mix import source_mix
from stablewatch.llm.storage import shared_folder
from stablewatch.llm.template_leaks import template_leaks
from stablewatch.llm.token_files import read_token_files, tokenizer_file, write_token_files
from stablewatch.llm.toxicity import fit_toxicity, held_out
from stablewatch.llm.url_rules import judge_urls
from stablewatch.llm.zip_archives import read_archives, write_archives

# Verdict, host (with its subdomains) and start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address; mined rules learn from the
    pages whose label says low quality or toxic."""
    pages = read_corpus(spark, folder, "pages")
    labels = read_corpus(spark, folder, "labels")
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    return judge_urls(pages, labelled, URL_RULES)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_copies(read_corpus(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 1, 2, 3 takes of each document."""
    return source_mix(read_corpus(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and list what these hold."""
    target = shared_folder(spark, "tokens")
    write_token_files(read_corpus(spark, folder, "documents"), tokenizer_file(), target, most_words=600_000)
    return read_token_files(spark, target)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of plain identifiers by kind, their digest, and the spans of all
    identifiers, disguised ones included."""
    found = personal_data(read_corpus(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(span_list(F.col("plain")), 256).alias("base_sha256"),
        span_list(F.concat("plain", "disguised")).alias("spans"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and list the records that these hold."""
    return read_archives(write_archives(read_corpus(spark, folder, "pages"), shared_folder(spark, "archives")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that a fifth of them is held out from."""
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return model.score(docs).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold questions of the benchmark, as they are or filled in anew."""
    return template_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_copies(read_corpus(spark, folder, "documents"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations(read_corpus(spark, folder, "documents"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that repeat."""
    found = repeated_passages(read_corpus(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def conversation_windows(turns: DataFrame) -> DataFrame:
    """Format conversations and report what their windows hold, read back: the
    number and digest of the turns, and the size and digest of all targets.

    A digest covers a whole conversation, so its texts meet in one row here.
    """
    windows = window_turns(chat_windows(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = windows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.char_length("text").cast("long").alias("formatted_chars"),
        F.struct("first_token", lines.alias("lines"), F.array_join("answers", "").alias("answers")).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts"))
    answers = F.array_join("parts.answers", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.char_length(answers).cast("long").alias("loss_chars"),
        F.sha2(answers, 256).alias("loss_sha256"),
        "formatted_chars",
    )

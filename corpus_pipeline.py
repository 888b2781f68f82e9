"""From raw documents to token files, in five stages.

Each stage takes what the one before has kept, as a table of its own:
``run`` writes every result to the shared folder and reads it again, so a lost
executor never costs more than the stage at work.

All stages but the last return rows of ``documents`` with all their columns.
Rows without an id or with one that others share are judged by their own text;
NULL and empty texts are clean and stay, and so do repeated rows until one of
each group of near copies is chosen. Empty tables stay empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablewatch.llm.jobs import read_corpus
from stablewatch.llm.near_copies import near_copies
from stablewatch.llm.rows import keyed, one_of_each, without
from stablewatch.llm.source_mix import mixed_documents
from stablewatch.llm.storage import shared_folder, stored
from stablewatch.llm.template_leaks import template_leaks
from stablewatch.llm.token_files import read_token_files, tokenizer_file, write_token_files
from stablewatch.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones calls toxic."""
    model = fit_toxicity(docs, read_corpus(spark, folder, "labels"))
    toxic = model.score(keyed(docs), "key").where("score >= 0.5")
    return without(docs, stored(toxic.select("key").distinct(), "toxic"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = keyed(docs)
    groups = near_copies(rows, "key").select("key", F.col("component_id").alias("component")).distinct()
    return one_of_each(docs, stored(rows.select("key", "id").join(groups, "key"), "copy-groups"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark."""
    found = template_leaks(keyed(docs), read_corpus(spark, folder, "benchmark"), "key")
    return without(docs, stored(found.select("key").distinct(), "leaks"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take of each source what its weight asks for, repeating documents if needed."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files, and list their documents."""
    target = shared_folder(spark, "tokens")
    write_token_files(docs, tokenizer_file(), target)
    return read_token_files(spark, target)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

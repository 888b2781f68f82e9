"""The stages from raw documents to token files, each on rows that have NULLs,
repeats, empty and very long texts, and extra columns with clashing names. All
texts are made up for this test."""

from collections import Counter

import pytest

import corpus_pipeline

LONG = "so it goes on and on " * 20_000
QUESTION = "How many copper kettles did the harbour master sell before the third bell rang on Friday?"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, row string, component int"
TEXTS = [
    (1, "one two three four five six seven"),
    (1, "one two three four five six seven"),
    (2, "one two three four five six seven"),
    (None, "nobody numbered this text so far"),
    (None, None),
    (3, None),
    (4, ""),
    (5, " \n"),
    (6, LONG),
    (7, f"Notes. {QUESTION} More notes follow here."),
    (8, "an ordinary text about gardens and rain"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, None if i == 2 else "web", None, 1, "x", 2) for i, t in TEXTS]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(1, 9)] + [(3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, folder, docs, name):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, folder)


def test_each_stage_keeps_clean_rows_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = Counter(TEXTS)
    rows = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    toxic = kept(spark, folder, docs, "toxicity")
    assert toxic.columns == docs.columns and rows(toxic) == every

    single = kept(spark, folder, docs, "near duplicates")
    assert single.columns == docs.columns
    copies = every - rows(single)
    assert copies == Counter([TEXTS[0], TEXTS[2]])

    clean = kept(spark, folder, docs, "benchmark decontamination")
    assert clean.columns == docs.columns and every - rows(clean) == Counter([TEXTS[9]])

    mixed = kept(spark, folder, docs, "source mix")
    assert mixed.columns == docs.columns and set(rows(mixed)) <= set(every)

    tokens = kept(spark, folder, docs, "token files").collect()
    assert len(tokens) == len(TEXTS)
    assert {r.n_tokens for r in tokens if r.doc_id in (3, 4)} == {1}


def test_empty_tables_stay_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name

"""Every corpus operator on rows that have NULLs, repeats, clashing column
names and very short or long texts, and on empty tables."""

import pytest

from stablewatch.llm.exact_copies import exact_copies
from stablewatch.llm.near_copies import near_copies
from stablewatch.llm.personal_data import personal_data
from stablewatch.llm.repeated_passages import repeated_passages
from stablewatch.llm.source_mix import mixed_documents, source_mix
from stablewatch.llm.template_leaks import template_leaks
from stablewatch.llm.token_files import read_token_files, tokenizer_file, write_token_files
from stablewatch.llm.toxicity import fit_toxicity
from stablewatch.llm.url_rules import judge_urls
from stablewatch.llm.zip_archives import read_archives, write_archives

LONG = "so it goes on " * 30_000
SCHEMA = "doc_id long, text string, source string, id long, key long, row string, n int, digest string, size int"


@pytest.fixture(scope="module")
def odd(spark):
    """Texts and clashing columns made up for these tests."""
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None), (3, ""), (4, " \n"), (5, LONG), (6, LONG), (None, None)]
    return spark.createDataFrame([(i, t, None if i == 2 else "s", 7, 7, "x", 7, "x", 7) for i, t in rows], SCHEMA)


def run_all(spark, docs, folder):
    labels = docs.selectExpr("doc_id", "1 as toxic", "1 as quality")
    questions = docs.selectExpr("doc_id as item_id", "text")
    pages = docs.selectExpr("doc_id as page_id", "concat('http://a.org/', text) as url", "text as html", "id", "digest")
    write_token_files(docs, tokenizer_file(), f"{folder}/tokens")
    return {
        "exact copies": exact_copies(docs),
        "near copies": near_copies(docs),
        "personal data": personal_data(docs),
        "passages": repeated_passages(docs),
        "mix": source_mix(docs),
        "tokens": read_token_files(spark, f"{folder}/tokens"),
        "toxicity": fit_toxicity(docs, labels).score(docs),
        "urls": judge_urls(pages, pages.selectExpr("url", "true as bad"), [("block", "a.org", "/")]),
        "archives": read_archives(write_archives(pages, f"{folder}/archives")),
        "leaks": template_leaks(docs, questions),
    }


def test_odd_rows_each_get_a_result(spark, odd, scratch_dir):
    results = {name: df.collect() for name, df in run_all(spark, odd, scratch_dir).items()}
    leaks = results.pop("leaks")
    assert {(r.doc_id, r.item_id) for r in leaks} >= {(1, 1), (5, 5), (6, 5)}
    assert {name: len(rows) for name, rows in results.items()} == dict.fromkeys(results, 9)
    assert sorted((r.doc_id, r.group_size) for r in results["exact copies"] if r.kept) == [(1, 3), (2, 3), (4, 1), (5, 2)]
    component = {r.doc_id: r.component_id for r in results["near copies"] if r.doc_id}
    assert component == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}
    assert all(r.kept == b"" for r in results["passages"] if r.doc_id in (5, 6))
    assert {r.verdict for r in results["urls"]} == {"block", "allow"}


def test_empty_tables_give_empty_results(spark, odd, scratch_dir):
    for name, df in run_all(spark, odd.limit(0), scratch_dir).items():
        assert df.count() == 0, name


def test_mixed_rows_keep_their_columns(odd):
    assert mixed_documents(odd).columns == odd.columns

"""Phrases against a count of every run of words."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from stablewatch.llm import collocations as module
from stablewatch.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n int, words string, a int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(rows, least, most):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    out = {}
    for (lang, words), a in found.items():
        n = len(words)
        if any(o == lang and len(w) > n and b >= a and any(w[i : i + n] == words for i in range(len(w))) for (o, w), b in found.items()):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, n)]
        score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right, totals[lang]))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, n, -score)
        for lang, rows in out.items()
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:most], 1)
    )


@pytest.mark.parametrize("most", [2000, 7])
def test_same_phrases_as_counting_everything(spark, most):
    pick = random.Random(4)
    vocabulary = ["New", "york", "CITY", "é", "the", "of", "Ünder", "𝄞", "a-b"]
    rows = []
    for i in range(300):
        words = pick.choices(vocabulary, k=pick.randrange(60))
        text = "".join(w + pick.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for w in words)
        rows.append((i, text + " once upon a time there" * (i % 3), pick.choice(["en", "fr", None])))
    # Made-up odd rows: no text, one word, a very long text, and repeats.
    rows += [(None, None, None), (1, "", "en"), (2, "york", "en"), (3, "of the new york city " * 20_000, "fr"), (3, rows[0][1], "en"), (3, rows[0][1], "en")]
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3)
    found = sorted(map(tuple, collocations(df, least=30, most=most).collect()))
    assert len({r[0] for r in found}) == 3
    assert found == expected(rows, 30, most)


def test_no_words_give_no_phrases(spark):
    df = spark.createDataFrame([(1, None, "en", 1, "x", 2), (2, " ., ", None, 1, "x", 2)], SCHEMA)
    assert collocations(df).count() == 0
    assert collocations(df.limit(0)).count() == 0


def test_long_texts_reach_python_a_few_megabytes_at_a_time(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = {}

    def stored(df, label, write=module.stored):
        out = write(df, label)
        found[label] = [row["size"] for row in out.mapInArrow(sizes, "size long").collect()]
        return out

    monkeypatch.setattr(module, "stored", stored)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(0, 1500, 1, 1).selectExpr("id as doc_id", "repeat('one two three four ', 500) as text", "'en' as lang")
    assert collocations(docs).count() > 0
    assert sum(found["occurrences-1"]) > 30_000_000
    assert max(max(x, default=0) for x in found.values()) < 5_000_000
    assert spark.conf.get(setting) == before

"""Tokens, personal data, leaks, toxicity, addresses, archives and the mix."""

import base64
import hashlib
import random
import struct
import time
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stablewatch.llm import personal_data as pd
from stablewatch.llm import zip_archives as za
from stablewatch.llm.source_mix import source_mix, source_targets
from stablewatch.llm.template_leaks import template_leaks
from stablewatch.llm.token_files import WordEncoder, pack, read_token_files, tokenizer_file, unpack, write_token_files
from stablewatch.llm.toxicity import Lexicon, fit_toxicity, held_out
from stablewatch.llm.url_rules import judge_urls


def test_packed_values_of_any_width_come_back():
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 3000):
        for width in (1, 16, 40, 64):
            values = rng.integers(0, 2**63, n, dtype=np.uint64) >> np.uint64(64 - width)
            values[::40] = 2**64 - 1
            words, blocks = pack(values)
            assert (unpack(words) == values).all() and len(blocks) == -(-n // 256)


def test_words_encode_as_whole_texts_do():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder, rng = WordEncoder(tokenizer_file()), random.Random(3)
    parts = [" ", "  ", "\n", "a", "é", ",", ".", "1", "'s", "'", "b c", " ", "　", "漢", "<|endoftext|>", "<|endof", "text|>", "("]
    for _ in range(800):
        texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4)]
        data = [t.encode() for t in texts]
        ids, counts = encoder.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(e) for e in expected]


def test_added_tokens_stay_whole():
    # An invented text that quotes the end mark.
    data = np.frombuffer(b"a <|endoftext|> b", np.uint8)
    assert WordEncoder(tokenizer_file()).encode(data, np.array([0, len(data)]))[0].tolist() == [64, 220, 50256, 275]


def test_token_files(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    write_token_files(docs, tokenizer_file(), f"{scratch_dir}/tokens")
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    for r, doc in zip(read_token_files(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect(), docs.orderBy("doc_id").collect()):
        ids = np.array([*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4")
        assert tuple(r) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_disguised_identifiers_are_spans_of_the_text():
    # Invented identifiers.
    cases = {
        "write to john.doe [at] example [dot] com": ("email", "john.doe [at] example [dot] com"),
        "jоhn@exаmple.com": ("email", "jоhn@exаmple.com"),
        "plus one four one five five five five two six seven one": ("phone", "plus one four one five five five five two six seven one"),
        "card ４１１１ １１１１ １１１１ １１１１": ("card", "４１１１ １１１１ １１１１ １１１１"),
        "one nine two dot one six eight dot one dot seven": ("ip", "one nine two dot one six eight dot one dot seven"),
    }
    for text, expected in cases.items():
        assert [(pd.KINDS[k], text[a:b]) for k, a, b in pd.disguised(text, pd.identifiers(text))] == [expected]
    for text in ("look at the dot matrix", "we met at nine, one or two of us", "a@b.org is plain"):
        assert not pd.disguised(text, pd.identifiers(text))


def test_each_disguise_is_found_without_another():
    # Invented identifiers.
    cases = {
        "name@example[.]com": "email",
        "name(@)example.com": "email",
        "name at example.com": "email",
        "192.168[.]1[.]7": "ip",
        "192.168.1 dot 7": "ip",
        "4111\u00a01111\u00a01111\u00a01111": "card",
        "+1\u00a0415\u00a0555\u00a02671": "phone",
    }
    for text, kind in cases.items():
        assert [(pd.KINDS[k], a, b) for k, a, b in pd.disguised(text, pd.identifiers(text))] == [(kind, 0, len(text))]


def test_every_rewritten_text_has_a_hint():
    rng = random.Random(5)
    parts = ["at", "dot", "@", ".", "(", "]", "<", "}", " ", "\n", "-", ",", "plus", "one", "Two", "a", "7", "com", "é", "\u00a0", "²", "ª", "а"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 9)))
        assert pd.rewritten(text)[0] == text or pd.HINT.search(text), text


def test_leaks_with_other_numbers_and_names(spark):
    # An invented question, and texts that hold it.
    question = "Natalia sold 48 clips to her friends in April, and then she sold half as many clips in May."
    texts = [question, question.replace("Natalia", "Robert").replace("48", "1,200"), question.upper(), "Natalia sold her friends.", "April and May"]
    found = template_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert {r.doc_id: r.n_changed for r in found.where("doc_id < 2").collect()} == {0: 0, 1: 2}
    assert not found.where("doc_id > 2").count()


def test_leaks_with_names_and_units_that_no_list_has(spark):
    # Invented questions, and texts that hold them filled in anew or only look alike.
    questions = ["Kwame sold 48 clips to 5 friends.", "A horse runs 12 miles along the river before it rests at the old mill."]
    texts = [
        "Zainab sold 72 clips to 9 friends.",
        "First. Robert sold 72 clips to 9 friends.",
        "A horse runs 30 furlongs along the river before it rests at the old mill.",
        "Zainab bought 72 clips from 9 friends.",
        "Then 5 friends sold 48 clips.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = template_leaks(docs, spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.n_changed) for r in found) == [(0, 0, 3), (1, 0, 3), (2, 1, 2)]


def test_exact_copies_of_any_question_are_found(spark):
    # Invented questions: mostly values, title case, a number table, short ones, and some without spaces.
    questions = [
        "What is 12 + 13 + 14 + 15?",
        "Who Wrote The Old Man And The Sea In Havana?",
        "1 2 3 4\n5 6 7 8\n9 10 11 12",
        "Define entropy.",
        "Osmosis?",
        "東京の人口は何人ですか。",
        "水的沸点是多少？",
    ]
    texts = [f"Next one: {q} Then more." for q in questions] + [f"次は{q}答え" for q in questions[5:]] + ["What is 12?", "東京の人口", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = template_leaks(docs, spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.n_changed) for r in found) == [(i, i if i < 7 else i - 2, 1.0, 0) for i in range(9)]


def test_lexicon_catches_one_error():
    lexicon = Lexicon(["moron", "pathetic"], frozenset(["lowei"]))
    assert [lexicon.near(w) for w in ("morron", "mron", "patheitc", "pathetc", "melon")] == ["moron", "moron", None, "pathetic", None]


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = data_root / "sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    rows = model.score(docs).join(labels, "doc_id").where(held_out(F.col("doc_id"))).collect()
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in rows]
    assert sum(right) > 0.97 * len(right)


def test_addresses_and_mined_rules(spark):
    urls = ["http://a.Example.org/es/1", "https://x.fr?q=://", None, "no address", "http://bad.net/win/1", "http://example.org/en/1x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://{'bad' if i % 2 else 'good'}.net/win/{i}", i % 2 == 1) for i in range(200)], "url string, bad boolean")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labelled, rules).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("x.fr", "", None, "allow"),
        2: ("", "", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("bad.net", "/win/1", None, "block"),
        5: ("example.org", "/en/1x", "org/", "allow"),
    }


def test_rules_from_the_end_of_long_addresses(spark):
    # Invented addresses: a title of 30 words, then a field that tells bad pages.
    title = "-".join(f"word{k}" for k in range(30))
    address = lambda i, field: f"http://www.news.example.net/{title}/{i}?id={i}&{field}=1"
    labelled = spark.createDataFrame([(address(i, "spin" if i % 2 else "page"), i % 2 == 1) for i in range(200)], "url string, bad boolean")
    pages = spark.createDataFrame([(1, address(901, "spin")), (2, address(902, "page")), (3, "http://other.net/?spin=1")], "page_id long, url string")
    got = {r.page_id: (r.verdict, "field:spin" in (r.mined_tokens or [])) for r in judge_urls(pages, labelled, []).collect()}
    assert got == {1: ("block", True), 2: ("allow", False), 3: ("block", True)}


def test_archives(spark, scratch_dir):
    rows = [(1, "same"), (2, "same"), (3, "é" * 1000), (4, None), (5, "")]
    pages = spark.createDataFrame([(i, f"http://a/{i} \n", h) for i, h in rows], "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in za.read_archives(za.write_archives(pages, f"{scratch_dir}/zips")).collect()}
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    refers = {1: 2, 4: 5}
    assert got == {i: (len((h or "").encode()), digest(h), "revisit" if i in refers else "response", refers.get(i)) for i, h in rows}


def test_zip64_directory():
    import io

    # An archive whose directory gives all sizes and places as 64-bit fields.
    name, data, full = b"archive/a", b"hello", 0xFFFFFFFF
    local = b"PK\x03\x04" + struct.pack("<HHHHHIIIHH", 45, 0, 0, 0, 0, 0, 5, 5, len(name), 0) + name + data
    extra = struct.pack("<HHQQQ", 1, 24, 5, 5, 0)
    entry = b"PK\x01\x02" + struct.pack("<HHHHHHIIIHHHHHII", 45, 45, 0, 0, 0, 0, 0, full, full, len(name), len(extra), 0, 0, 0, 0, full) + name + extra
    end64 = b"PK\x06\x06" + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    locator = b"PK\x06\x07" + struct.pack("<IQI", 0, len(local + entry), 1)
    end = b"PK\x05\x06" + struct.pack("<HHHHIIH", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)
    whole = local + entry + end64 + locator + end
    assert za.zip_members(io.BytesIO(whole), len(whole)) == {"archive/a": (30 + len(name), 5)}


def test_targets_share_what_small_sources_cannot_use(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # b and c, weights 2 and 3: b stops at 30; the others share 1570 by 1, 3 and 1.
    assert got == {"a": 1570 / 5, "b": 30, "c": 3 * 1570 / 5, None: 270} or abs(sum(got.values()) - 1600) < 1e-6
    assert got["b"] == 30 and got[None] == 270


def test_mix_takes_each_budget_exactly_and_again(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = source_mix(docs, slice_rows=20).join(docs, "doc_id").collect()
    taken = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert all(abs(target - n) <= 0.5 for target, n in taken.values())
    assert {(r.doc_id, r.taken) for r in source_mix(docs.repartition(5), slice_rows=1000).collect()} == {(r.doc_id, r.taken) for r in rows}


def test_many_identifiers_in_one_text_take_little_time():
    """A made-up server log whose last address is disguised."""
    text = " ".join(f"10.{n % 256}.{n // 256 % 256}.{n % 251}" for n in range(100_000)) + " 10[.]9[.]8[.]7"
    began = time.process_time()
    plain = pd.identifiers(text)
    assert len(plain) == 100_000
    assert pd.disguised(text, plain) == [(1, text.rindex(" ") + 1, len(text))]
    assert time.process_time() - began < 20

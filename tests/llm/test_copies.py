"""Copies, near copies and repeated passages against plain Python."""

import hashlib
import random
import re
from collections import Counter

from stablewatch.llm import repeated_passages as rp
from stablewatch.llm.components import components
from stablewatch.llm.exact_copies import exact_copies
from stablewatch.llm.near_copies import near_copies

SPACE = "[\x20\x09-\x0d]+"


def texts_of(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs, {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_copies(spark, sf0001):
    docs, texts = texts_of(spark, sf0001)
    plain = {i: re.sub(SPACE, " ", t) for i, t in texts.items()}
    first, sizes = {}, Counter(plain.values())
    for i in sorted(plain):
        first.setdefault(plain[i], i)
    for r in exact_copies(docs, support=0.01).collect():
        t = plain[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (first[t], sizes[t], first[t] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def versions(rng):
    """Invented texts: several originals, each with many edited versions."""
    texts = []
    for _ in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 30, 80, 200]))]
        for _ in range(25):
            own = list(words)
            for _ in range(rng.randrange(6)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    return texts + ["", " ", "one"]


def test_near_copies_link_what_pairwise_comparison_links(spark):
    texts = versions(random.Random(4))
    sets = []
    for t in texts:
        w = t.split()
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    component = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    got = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def removed(texts, length=400):
    starts = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        keep = bytearray(b"\1" * len(t))
        for k in range(len(t) - length + 1):
            if starts[t[k : k + length]] > 1:
                keep[k : k + length] = bytes(length)
        out.append(bytes(b for b, k in zip(t, keep) if k))
    return out


def test_passages_however_many_share_them(spark, monkeypatch):
    rng = random.Random(5)
    parts = ["".join(rng.choices("abcdefgh ", k=n)) for n in (390, 420, 500, 900)]
    texts = ["a" * 1500, "ab" * 700, "a" * 399, ""]
    for _ in range(120):
        cut = [p[rng.randrange(60) : len(p) - rng.randrange(60)] for p in rng.choices(parts, k=rng.randrange(3))]
        texts.append("".join("".join(rng.choices("xyz é", k=rng.randrange(50))) + p for p in cut))
    expected = removed([t.encode() for t in texts])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Few groups are sorted in the second run, where most are counted instead.
    for most_sorted in (rp.MOST_SORTED, 3):
        monkeypatch.setattr(rp, "MOST_SORTED", most_sorted)
        assert {r.doc_id: bytes(r.kept) for r in rp.repeated_passages(docs).collect()} == dict(enumerate(expected))

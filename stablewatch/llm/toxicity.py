"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms and word stems that occur almost only in toxic texts are learned from
labelled documents and put into a trie. A Levenshtein automaton walks the trie
along with each word, so one walk compares the word with all terms at once.
Around every hit a window of words tells whether the term is quoted or talked
about, or aimed at someone. A logistic regression weighs these counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored
from stablewatch.llm.text_arrays import text_slices, word_bounds

LETTER_OR_DIGIT = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
STEM = 5
WINDOW = 6

# Words that introduce or discuss what others say.
REPORTING = frozenset("said says say called calls wrote writes quoted quote word term phrase sagte nannte schrieb dit appelle dijo llama".split())

NONE, EXACT, STEMMED, MISSPELLED = range(4)


@dataclass
class Lexicon:
    """Terms as a trie, and stems that any ending may follow."""

    terms: list[str]
    stems: frozenset[str]
    trie: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term in self.terms:
            node = self.trie
            for c in term:
                node = node.setdefault(c, {})
            node[""] = term
        # With one error at most, either half of a term stays as it is.
        long = [t for t in self.terms if len(t) >= STEM]
        self.heads = {t[: len(t) // 2] for t in long}
        self.tails = {t[len(t) // 2 :] for t in long}
        self.head_lengths = {len(h) for h in self.heads}
        self.tail_lengths = {len(t) for t in self.tails}
        self.known = frozenset(self.terms)
        self.longest = max(map(len, long), default=0)

    def near(self, word: str, most: int = 1) -> str | None:
        """A term of at least ``STEM`` letters within ``most`` insertions,
        deletions or replacements of ``word``. The automaton's states are
        letters read and errors made; they walk the trie together with it."""
        end, stack = len(word), [(self.trie, 0, 0, 0)]
        while stack:
            node, read, depth, errors = stack.pop()
            if read == end and depth >= STEM and "" in node:
                return node[""]
            if errors < most:
                if read < end:
                    stack.append((node, read + 1, depth, errors + 1))
                for c, child in node.items():
                    if c:
                        stack.append((child, read, depth + 1, errors + 1))
                        if read < end:
                            stack.append((child, read + 1, depth + 1, errors + 1))
            if read < end and word[read] in node:
                stack.append((node[word[read]], read + 1, depth + 1, errors))
        return None

    def kind(self, word: str) -> int:
        if word in self.known:
            return EXACT
        if len(word) > STEM and word[:STEM] in self.stems:
            return STEMMED
        if any(word[:n] in self.heads for n in self.head_lengths) or any(word[-n:] in self.tails for n in self.tail_lengths):
            # A longer word has more than one letter too many.
            if len(word) <= self.longest + 1 and self.near(word):
                return MISSPELLED
        return NONE


def learn_lexicon(texts: DataFrame, least_docs: int = 4, least_share: float = 0.005, precision: float = 0.85) -> Lexicon:
    """Terms and stems that occur in ``least_docs`` toxic texts (and in the share
    ``least_share`` of them) and are toxic with ``precision``. ``texts`` has
    ``text`` and ``toxic``; equal texts count once. All that qualify stay: at
    most 1 / ``least_share`` times the distinct words of an average toxic text,
    however many texts there are."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(LETTER_OR_DIGIT), F.lit(0)))
    docs = stored(texts.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).select("toxic", words.alias("words")), "toxic-words")
    n_toxic = docs.agg(F.sum("toxic")).first()[0] or 0
    stems = F.array_distinct(F.transform(F.filter("words", lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*"))))
    counts = (
        docs.select("toxic", F.explode(F.concat("words", stems)).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
        .where((F.col("bad") >= max(least_docs, least_share * n_toxic)) & (F.col("bad") >= precision * F.col("n")) & (F.length("term") > 2))
    )
    found = [r.term for r in counts.orderBy("term").collect()]
    return Lexicon([t for t in found if t[-1] != "*"], frozenset(t[:-1] for t in found if t[-1] == "*"))


N_FEATURES = 7


def hit_features(kinds: np.ndarray, word_at, gaps_at, n_words: int) -> list[float]:
    """Counts of hits by kind and context. ``kinds`` has the kind of each word
    of a text, ``word_at(i)`` its spelling, ``gaps_at(i)`` what stands before it."""
    counts = [0.0] * 5
    hits = np.flatnonzero(kinds)
    for i in hits.tolist():
        before = range(max(0, i - WINDOW), i + 1)
        after = range(i + 1, min(n_words, i + WINDOW))
        opened = sum(gaps_at(k).count('"') for k in before) % 2 == 1 and any('"' in gaps_at(k) for k in after)
        quoted = opened or any(word_at(k) in REPORTING for k in before)
        kind = int(kinds[i])
        counts[{EXACT: 0, STEMMED: 1, MISSPELLED: 2}[kind] if not quoted else 4 if kind == MISSPELLED else 3] += 1
    return [float(bool(counts[0] or counts[1])), *(math.log1p(c) for c in counts), math.log1p(n_words) / 10]


def with_features(docs: DataFrame, lexicon: Lexicon, id_col: str, text_col: str, most_known: int = 200_000) -> DataFrame:
    """``id_col`` and ``features`` of each row."""
    separator = np.array([not re.match(LETTER_OR_DIGIT, chr(b)) for b in range(128)] + [False] * 128)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            features = []
            texts = pc.replace_substring_regex(pc.utf8_lower(batch.column(1).fill_null("")), "[“”„«»]", ' " ')
            for _, _, data, bounds in text_slices(texts, 4 << 20):
                starts, ends = word_bounds(data, bounds, separator)
                # Words and what stands between them take turns.
                cuts = np.zeros(2 * len(starts) + 2, np.int64)
                cuts[1:-1:2], cuts[2:-1:2], cuts[-1] = starts, ends, len(data)
                pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
                coded = pieces.dictionary_encode()
                words = coded.dictionary.to_pylist()
                if len(known) > most_known:
                    known = {}
                codes = []
                for w in words:
                    kind = known.get(w)
                    if kind is None:
                        kind = known[w] = lexicon.kind(w)
                    codes.append(kind)
                index = coded.indices.to_numpy()
                kinds = np.array(codes, np.int8)[index[1::2]]
                first = np.searchsorted(starts, bounds)
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    own = kinds[a:b]
                    features.append(
                        hit_features(own, lambda i: words[index[2 * (a + i) + 1]], lambda i: words[index[2 * (a + i)]], b - a)
                        if own.any()
                        else [0.0] * (N_FEATURES - 1) + [math.log1p(b - a) / 10]
                    )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.float64()))], names=[id_col, "features"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(counted, f"`{id_col}` {kind}, features array<double>")


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: list[float]
    intercept: float

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col`` and ``score`` (0 to 1) of each row; NULL and empty texts
        have no hits, and so a low score. Other columns are ignored."""
        terms = F.zip_with("features", F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        logit = F.aggregate(terms, F.lit(self.intercept), lambda a, x: a + x)
        return with_features(docs, self.lexicon, id_col, text_col).select(id_col, (1 / (1 + F.exp(-logit))).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = 20_000) -> ToxicityModel:
    """Learn from the ``toxic`` labels (0 or 1) of documents.

    The model is fitted on at most ``training_rows`` labelled documents, those
    with the smallest hashes of their ids; rows with NULL labels or ids are
    left out. Without toxic examples every score is near 0.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(training_rows))
    examples = stored(
        docs.join(chosen, F.col(id_col) == F.col("labelled_id")).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), "toxic"), "toxicity-examples"
    )
    classes = examples.select("toxic").distinct().count()
    lexicon = learn_lexicon(examples)
    if classes < 2:
        return ToxicityModel(lexicon, [0.0] * N_FEATURES, -5.0)
    rows = stored(with_features(examples, lexicon, "id", "text").join(examples.select("id", "toxic"), "id"), "toxicity-features")
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-3).fit(rows.select("toxic", array_to_vector("features").alias("features")))
    return ToxicityModel(lexicon, [float(w) for w in fitted.coefficients], float(fitted.intercept))


def held_out(id_column: Column) -> Column:
    """A fixed fifth of all ids that no model learns from."""
    return F.crc32(id_column.cast("string").cast("binary")) % 5 == 0

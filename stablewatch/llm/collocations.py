"""Phrases whose words occur together more often than chance has it.

Phrases grow by relational mining. The occurrences of all frequent words are
kept as a relation, sorted by document and position. Each step counts the
phrases of one length, keeps the occurrences of the frequent ones, and joins
those that lie at adjacent positions into phrases of one word more.

A document's occurrences are one row with its positions and words as sorted
lists, so joining neighbours is a merge within the row, and only counts are
shuffled. The frequent phrases of a step reach all tasks as a bit table of
fixed size. A phrase that shares its bit with a frequent one passes too, which
costs time but no exactness: the next step counts in full and drops it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored
from stablewatch.llm.text_arrays import LOWER, mixed, text_slices, word_bounds

# Marks that end a piece of text; blanks and tabs only end a word.
PIECE_END = np.zeros(256, bool)
PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
SEPARATOR = PIECE_END.copy()
SEPARATOR[[9, 32]] = True

# A table has 2^27 bits, or 16 MB, whatever the size of the corpus.
TABLE_BITS = 27
# Occurrences that are counted at a time.
MOST = 1 << 17
# Bytes of whole rows that a task hands to Python at a time.
BATCH_BYTES = 4 << 20
OCCURRENCES = "lang string, at array<int>, words array<long>"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, rows reach Python some megabytes at a time. By default a batch
    has 10,000 rows, and its memory grows with the length of the texts."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def word_arrays(texts: pa.Array) -> Iterator[tuple[int, int, pa.DictionaryArray, np.ndarray, np.ndarray]]:
    """Slices of a column of texts: first row, row after the last, all words in
    lower case, their positions, and the bounds of each text in the words.
    Positions skip a number wherever a piece or a text ends."""
    for first, last, data, bounds in text_slices(texts):
        starts, ends = word_bounds(data, bounds, SEPARATOR)
        letters = LOWER[data[~SEPARATOR[data]]]
        offsets = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(ends - starts, out=offsets[1:])
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
        of_text = np.searchsorted(starts, bounds)
        pieces = np.zeros(len(data) + 1, np.int32)
        np.cumsum(PIECE_END[data], out=pieces[1:])
        breaks = np.diff(pieces[starts], prepend=0) > 0
        breaks[of_text[of_text < len(starts)]] = True
        yield first, last, words.dictionary_encode(), np.arange(len(starts), dtype=np.int32) + np.cumsum(breaks, dtype=np.int32), of_text


def _hashes(words: pa.Array, seed: int) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words.to_pylist()], np.uint64).view(np.int64)


def _word_counts(docs: DataFrame, seed: int) -> DataFrame:
    """``lang, word, id, n`` of all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            of_row, many = langs.indices.to_numpy(), len(langs.dictionary)
            for first, last, words, _, of_text in word_arrays(batch["text"]):
                of_word = np.repeat(of_row[first:last], np.diff(of_text))
                pairs, n = np.unique(words.indices.to_numpy().astype(np.int64) * many + of_word, return_counts=True)
                word, lang = np.divmod(pairs, many)
                found = {"lang": langs.dictionary.take(lang), "word": words.dictionary.take(word).cast(pa.string())}
                yield pa.RecordBatch.from_pydict(found | {"id": _hashes(words.dictionary, seed)[word], "n": n})

    return docs.mapInArrow(counted, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _numbered_words(docs: DataFrame) -> tuple[DataFrame, int]:
    """All words with counts and ids, and the seed with which no two words of
    the corpus share an id."""
    seed = 0
    while True:
        words = stored(_word_counts(docs, seed), "word-counts")
        shared = words.groupBy("id").agg(F.min("word").alias("one"), F.max("word").alias("other")).where("one != other")
        if shared.isEmpty():
            return words, seed
        seed += 1


def _slots(langs: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """The bits of phrases, given the hashes of their languages and the ids of
    their first, second and further words."""
    total = langs.view(np.uint64)
    for column in words:
        total = mixed(total + column.view(np.uint64))
    return (total >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    langs = langs.dictionary_encode()
    return _hashes(langs.dictionary, 0)[langs.indices.to_numpy()]


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """A table with the bit of each phrase (``lang, words``) set. Bits are
    gathered in parts of 4 KB before they reach the driver."""

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_pydict({"slot": _slots(_lang_hashes(batch["lang"]), [np.ascontiguousarray(w) for w in words.T])})

    slots = phrases.select("lang", "words").mapInArrow(located, "slot long")
    parts = slots.groupBy(F.floor(F.col("slot") / 32768).alias("part")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for row in parts.toLocalIterator():
        table[row["part"] * 4096 : (row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def _holds(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _rows(langs: pa.Array, of_text: np.ndarray, at: np.ndarray, words: np.ndarray, keep: np.ndarray) -> pa.RecordBatch:
    """The occurrences to keep, one row for each text."""
    kept = np.zeros(len(keep) + 1, np.int32)
    np.cumsum(keep, out=kept[1:])
    lists = lambda values: pa.ListArray.from_arrays(pa.array(kept[of_text]), pa.array(values[keep]))
    return pa.RecordBatch.from_pydict({"lang": langs, "at": lists(at), "words": lists(words)})


def _word_occurrences(docs: DataFrame, frequent: DataFrame, seed: int) -> DataFrame:
    """The occurrences of frequent words."""
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(frequent))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, at, of_text in word_arrays(batch["text"]):
                ids = _hashes(words.dictionary, seed)[words.indices.to_numpy()]
                langs = batch["lang"].slice(first, last - first)
                keep = _holds(table.value, _slots(np.repeat(_lang_hashes(langs), np.diff(of_text)), [ids]))
                yield _rows(langs, of_text, at, ids, keep)

    return docs.mapInArrow(found, OCCURRENCES)


class _Occurrences:
    """The rows of a batch of occurrences, end to end."""

    def __init__(self, batch: pa.RecordBatch):
        self.langs, self.at = batch["lang"], batch["at"].flatten().to_numpy()
        self.words = batch["words"].flatten().to_numpy()
        sizes = batch["at"].value_lengths().to_numpy()
        self.of_text = np.concatenate([[0], np.cumsum(sizes)])
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        # Rows keep apart, so that no phrase reaches from one text into the next.
        self.place = self.at + (self.row << 32)

    def phrases(self, length: int) -> np.ndarray:
        """Where ``length`` words lie at adjacent positions."""
        last = len(self.place) - length + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.place[length - 1 :] - self.place[:last] == length - 1)

    def columns(self, starts: np.ndarray, length: int) -> list[np.ndarray]:
        return [self.words[starts + k] for k in range(length)]


def _slices(batch: pa.RecordBatch) -> Iterator[_Occurrences]:
    """Whole rows with about ``MOST`` occurrences at a time."""
    ends, first = np.cumsum(batch["at"].value_lengths().to_numpy()), 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + MOST, "right")))
        yield _Occurrences(batch.slice(first, last - first))
        first = last


def _phrase_counts(occurrences: DataFrame, length: int) -> DataFrame:
    """``lang, words, n`` of the phrases of ``length`` words."""
    names = [f"w{k}" for k in range(length)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                langs = part.langs.dictionary_encode()
                starts = part.phrases(length)
                lang = langs.indices.to_numpy()[part.row[starts]]
                columns = [lang, *part.columns(starts, length)]
                total = lang.astype(np.uint64)
                for column in columns[1:]:
                    total = mixed(total + column.view(np.uint64))
                order = np.argsort(total)
                columns = [c[order] for c in columns]
                # Equal hashes of different phrases stay apart: whole phrases are compared.
                new = np.ones(len(order), bool)
                new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
                firsts = np.flatnonzero(new)
                found = {"lang": langs.dictionary.take(columns[0][firsts])} | {w: c[firsts] for w, c in zip(names, columns[1:], strict=True)}
                yield pa.RecordBatch.from_pydict(found | {"n": np.diff(firsts, append=len(order))})

    schema = "lang string, " + "".join(f"{w} long, " for w in names) + "n long"
    counts = occurrences.mapInArrow(counted, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    return counts.select("lang", F.array(*names).alias("words"), "n")


def _joined(occurrences: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """The occurrences that lie in two frequent phrases of ``length`` words which
    start at adjacent positions, and so form one of a word more."""
    table = occurrences.sparkSession.sparkContext.broadcast(_bit_table(frequent))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                starts = part.phrases(length)
                langs = _lang_hashes(part.langs)[part.row[starts]]
                starts = starts[_holds(table.value, _slots(langs, part.columns(starts, length)))]
                pairs = starts[:-1][np.diff(part.place[starts]) == 1]
                keep = np.zeros(len(part.at), bool)
                for k in range(length + 1):
                    keep[pairs + k] = True
                yield _rows(part.langs, part.of_text, part.at, part.words, keep)

    return occurrences.mapInArrow(found, OCCURRENCES).where(F.size("at") > length)


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``l, r, score`` of each phrase's weakest cut."""
    part = lambda name: counts.select("lang", F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("l_words", F.slice("words", F.lit(1), F.col("k"))).withColumn("r_words", F.slice("words", F.col("k") + 1, F.size("words")))
    cuts = cuts.join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"]).join(totals, "lang")
    wide = lambda c: f"cast({c} as decimal(38, 0))"
    score = F.expr(f"({wide(1000)} * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "words", "a", "n").agg(weakest).select("lang", "words", "a", "n", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5, most: int = 2000
) -> DataFrame:
    """The ``most`` strongest phrases of each language:
    ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words and occurs at least ``least`` times
    (``a``). ASCII capitals count as small letters, and no phrase reaches across
    punctuation, a line break or the end of a text. Cut in two, its parts occur
    ``l`` and ``r`` times among the ``n`` words of the language; the score is
    ``1000 a n / (l r)``, rounded down, of the cut that scores lowest, the first
    one of equals. Phrases that only occur inside a longer one are left out.
    Equal scores rank by count, then by phrase.

    NULL texts count as empty and a NULL language as ``und``. Repeated rows all
    count. Other columns are ignored, and no words give no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with _small_batches(docs.sparkSession):
        words, seed = _numbered_words(docs)
        frequent = words.where(F.col("n") >= least).select("lang", F.array("id").alias("words"), "n")
        occurrences = stored(_word_occurrences(docs, frequent, seed), "occurrences-1")
        levels = [frequent]
        for length in range(2, longest + 1):
            levels.append(stored(_phrase_counts(occurrences, length).where(F.col("n") >= least), f"phrases-{length}"))
            if length < longest:
                occurrences = stored(_joined(occurrences, levels[-1], length), f"occurrences-{length}")

    phrases = levels[1]
    for level in levels[2:]:
        phrases = phrases.unionByName(level)
    # A phrase inside a longer one that is as frequent is also inside one of a single word more.
    shorter = F.size("words") - 1
    inner = F.explode(F.array(F.slice("words", F.lit(1), shorter), F.slice("words", F.lit(2), shorter)))
    covered = phrases.where(F.size("words") > 2).select("lang", inner.alias("words"), "n").distinct()
    own = phrases.join(covered, ["lang", "words", "n"], "left_anti").withColumnRenamed("n", "a")
    scored = _scored(own, frequent.unionByName(phrases), words.groupBy("lang").agg(F.sum("n").alias("n")))

    spelled = scored.select("*", F.posexplode("words").alias("place", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "words", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    spelled = spelled.withColumn("phrase", F.array_join("spelled.word", " "))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

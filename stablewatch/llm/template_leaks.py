"""Benchmark questions in training texts, also with other numbers and names.

Numbers, names and units are replaced by typed placeholders. What is left of a
question is its template, and a text that holds most of its windows holds the
question. The replaced words are compared too: in a question that was filled
in anew, each value has been exchanged for one other value throughout, whereas
texts that only share a form don't agree on such an exchange.

No list holds all names and units. So the word that opens a sentence and the
one after a number are also read as if they were: each window that has such
words is looked up with and without placeholders for them.

Questions that are short or mostly values have no template to speak of. Exact
copies are therefore also looked up by the words as they are, all in a row.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored
from stablewatch.llm.text_arrays import PrefixHashes, mixed, run_hashes, text_slices, word_bounds, word_hashes
from stablewatch.operators.lookup import bounded_broadcast

NUMBER_WORDS = "zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons ml l liter liters litre litres "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars "
    "euro euros usd eur percent degrees"
).split()
FIRST_NAMES = (
    "alice anna ben bob carl carol charlie chris daniel david emma eva frank george grace henry jack james jane john julia karen kate "
    "laura lisa lucy maria mark mary michael mike natalia paul peter robert sam sarah sophie susan thomas tim tom william"
).split()

# Words made of letters and digits; every byte over 127 counts as a letter.
SEPARATOR = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127) for b in range(256)])
SENTENCE_END = np.isin(np.arange(256), [*b".!?:\n\""])
FILTER_BITS = 22

COPIES = "text_id long, n_words int, opening long, whole long, n_slots int"
WINDOWS = "text_id long, reading int, n_words int, place int, length int, template long, slot_values array<long>"

NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))
# Words that may be names or units, though no list has them.
OPENING, COUNTED = 1, 2


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return word_hashes(data, *word_bounds(data, np.array([0, len(data)])))


def templates(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words: the code (a word's hash, or its placeholder), the hash,
    whether it fills a slot, and whether it may do so as the ``OPENING`` word of
    a sentence or one ``COUNTED`` by a number; and for each text the index of its
    first word."""
    data = data.copy()
    # A point or comma between digits belongs to the number.
    digit = (data >= 48) & (data <= 57)
    if len(data) > 2:
        data[1:-1][np.isin(data[1:-1], [44, 46]) & digit[:-2] & digit[2:]] = 48
        # Latin letters with accents, in UTF-8: capitals to small ones.
        data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    starts, ends = word_bounds(data, bounds, SEPARATOR)
    hashes = word_hashes(data, starts, ends)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return hashes, hashes, np.zeros(0, bool), np.zeros(0, np.uint8), first
    number = digit[starts] | np.isin(hashes, _hashes_of(NUMBER_WORDS))
    unit = np.isin(hashes, _hashes_of(UNITS))
    unit[1:] &= number[:-1]
    unit[0] = False
    stops = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])
    opening = np.ones(len(starts), bool)
    opening[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opening[first[:-1][first[:-1] < len(starts)]] = True
    # Words in capitals throughout are shouted, not named.
    upper = np.append((data >= 65) & (data <= 90), False)
    capital = upper[starts] & ~upper[starts + 1] & (ends - starts > 1)
    name = (capital & ~opening) | np.isin(hashes, _hashes_of(FIRST_NAMES))
    codes = np.select([number, unit, name], [NUMBER, UNIT, NAME], hashes)
    slot = number | unit | name
    counted = np.zeros(len(starts), bool)
    counted[1:] = number[:-1]
    maybe = np.select([slot, opening, counted], [0, OPENING, COUNTED], 0).astype(np.uint8)
    return codes, hashes, slot, maybe, first


def template_windows(
    texts: DataFrame, id_col: str, text_col: str, length: int, short: list[int], wanted: np.ndarray | None = None
) -> DataFrame:
    """Windows of ``length`` words of all texts with their templates and slot
    values, and the windows of the lengths in ``short``. At least half of a
    window's words must be literal. ``reading`` 0 has placeholders for what is
    known to fill a slot; the others also have them for ``OPENING`` words (1),
    ``COUNTED`` words (2) or both (3), where a window has such words. With
    ``wanted``, a set of bits by the first bits of templates, only windows whose
    bit is set are returned."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, data, bounds in text_slices(batch.column(1)):
                known, hashes, sure, maybe, first = templates(data, bounds)
                guesses = {kind: np.concatenate([[0], np.cumsum(maybe == kind)]) for kind in (OPENING, COUNTED)}
                for reading, n in itertools.product(range(4), [length, *short]):
                    guessed = (maybe & reading) > 0
                    slot = sure | guessed
                    codes = np.where(guessed, np.where(maybe == OPENING, NAME, UNIT), known)
                    slots = np.concatenate([[0], np.cumsum(slot)])
                    values = hashes[slot].astype(np.int64)
                    found, at = run_hashes(codes, first, n)
                    keep = 2 * (slots[at + n] - slots[at]) <= n
                    for kind, count in guesses.items():
                        if reading & kind:
                            keep &= count[at + n] > count[at]
                    if wanted is not None:
                        keep &= wanted[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                    found, at = found[keep], at[keep]
                    text = np.searchsorted(first, at, "right") - 1
                    own = [values[slots[a] : slots[a + n]] for a in at.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[row + text].astype(np.int64)),
                            pa.array(np.full(len(at), reading, np.int32)),
                            pa.array(np.diff(first)[text].astype(np.int32)),
                            pa.array((at - first[text]).astype(np.int32)),
                            pa.array(np.full(len(at), n, np.int32)),
                            pa.array(found.astype(np.int64)),
                            pa.array(own, pa.list_(pa.int64())),
                        ],
                        names=["text_id", "reading", "n_words", "place", "length", "template", "slot_values"],
                    )

    return texts.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col).mapInArrow(windows, WINDOWS)


def without_repeats(asked: DataFrame) -> DataFrame:
    """The first of equal windows in each question. Words that only the others
    cover no longer count towards ``n_words``: a question that says one thing a
    thousand times is found where it is said once, and a text that does so too
    is not compared copy by copy."""
    text = Window.partitionBy("text_id")
    following = F.lead("place").over(text.orderBy("place")) - F.col("place")
    reach = F.least("length", F.coalesce(following, "length"))
    order = F.row_number().over(Window.partitionBy("text_id", "template").orderBy("place"))
    every = asked.withColumn("order", order).withColumn("reach", reach).withColumn("all", F.sum("reach").over(text))
    first = every.where("order = 1").withColumn("reach", reach)
    return first.withColumn("n_words", F.col("n_words") - F.col("all") + F.sum("reach").over(text)).drop("order", "reach", "all")


def literal_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first one.

    Characters from U+0800 on are words of their own, as many of their scripts
    put no spaces between words. General and CJK punctuation is left out."""
    lead = data >= 0xE0
    wide, dropped = lead.copy(), np.zeros(len(data), bool)
    dropped[:-1] = np.isin(data[:-1], [0xE2, 0xE3]) & (data[1:] == 0x80)
    mark = dropped.copy()
    for k in (1, 2):
        wide[k:] |= lead[:-k]
        dropped[k:] |= mark[:-k]
    wide[3:] |= data[:-3] >= 0xF0
    inner = np.zeros(len(data) + 2, bool)
    inner[1:-1] = ~SEPARATOR[data] & ~dropped
    edge = np.zeros(len(data) + 1, bool)
    edge[:-1] = lead
    edge[1:-1] |= wide[1:] != wide[:-1]
    edge[bounds] = True
    starts = np.flatnonzero(inner[1:] & (~inner[:-1] | edge))
    ends = np.flatnonzero(inner[:-1] & (~inner[1:] | edge))
    return word_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def first_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes.astype(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def question_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Of each question with words: how many, the hash of all of them, that of
    its opening (the largest power of two of words), and how many distinct
    values it has."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, last, data, bounds in text_slices(batch.column(1)):
                if not len(data):
                    continue
                words, first = literal_words(data, bounds)
                n = np.diff(first)
                asked = np.flatnonzero(n)
                n, at, runs = n[asked], first[asked], PrefixHashes(words)
                opening = 1 << np.floor(np.log2(n)).astype(np.int64)
                _, values, slot, _, bound = templates(data, bounds)
                n_slots = [len(np.unique(values[bound[t] : bound[t + 1]][slot[bound[t] : bound[t + 1]]])) for t in asked.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[row:last][asked].astype(np.int64)),
                        pa.array(n.astype(np.int32)),
                        pa.array(mixed(runs.of(at, at + opening)).astype(np.int64)),
                        pa.array(mixed(runs.of(at, at + n)).astype(np.int64)),
                        pa.array(n_slots, pa.int32()),
                    ],
                    names=["text_id", "n_words", "opening", "whole", "n_slots"],
                )

    return items.select(F.col(id_col).cast("long"), text_col).mapInArrow(hashed, COPIES)


def exact_questions(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_col: str) -> DataFrame:
    """Texts that hold all words of a question in a row, whatever these are:
    ``text_id, item_id, n_slots``.

    Only where a text has the opening of a question are runs of the questions'
    lengths compared, and a text names each question once."""
    questions = stored(question_words(items, item_col, text_col), "question-words")
    lengths = np.array(sorted(r.n_words for r in questions.select("n_words").distinct().collect()), np.int64)
    bits = [F.shiftrightunsigned(c, 64 - FILTER_BITS).cast("int") for c in ("opening", "whole")]
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[questions.select(F.explode(F.array(*bits)).alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)] = True

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, data, bounds in text_slices(batch.column(1)):
                if not len(data):
                    continue
                words, first = literal_words(data, bounds)
                runs, every = PrefixHashes(words), np.arange(len(words))
                text = np.searchsorted(first, every, "right") - 1
                left = first[text + 1] - every
                for opening in np.unique(1 << np.floor(np.log2(lengths)).astype(np.int64)).tolist():
                    at = every[left >= opening]
                    at = at[wanted[first_bits(mixed(runs.of(at, at + opening)))]]
                    for n in lengths[(lengths >= opening) & (lengths < 2 * opening)].tolist():
                        here = at[left[at] >= n]
                        whole = mixed(runs.of(here, here + n))
                        keep = wanted[first_bits(whole)]
                        found = np.unique(np.stack([text[here[keep]].astype(np.uint64), whole[keep]]), axis=1)
                        if found.shape[1]:
                            yield pa.RecordBatch.from_arrays(
                                [
                                    pa.array(ids[row + found[0].astype(np.int64)].astype(np.int64)),
                                    pa.array(np.full(found.shape[1], n, np.int32)),
                                    pa.array(found[1].astype(np.int64)),
                                ],
                                names=["text_id", "n_words", "whole"],
                            )

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
    found = rows.mapInArrow(copies, "text_id long, n_words int, whole long")
    asked = questions.select(F.col("text_id").alias("item_id"), "n_words", "whole", "n_slots")
    return found.join(bounded_broadcast(asked), ["n_words", "whole"]).select("text_id", "item_id", "n_slots")


def template_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    length: int = 8,
    share: float = 0.5,
) -> DataFrame:
    """Documents that hold a benchmark question: ``id_col, item_id, share,
    n_slots, n_changed``, one row for each document and question.

    A question is found when windows of ``length`` words cover ``share`` of
    its words; shorter questions, of four words at least, are one window. Exact
    copies are found whatever the question's length and words. ``n_changed`` of its ``n_slots`` distinct values differ in the document.
    Passages that a question repeats count once, and questions with equal texts
    as the one with the smallest id. Rows with
    a NULL id can't be reported and are left out, as are empty and NULL texts;
    rows that share an id count as one document.
    """
    items = benchmark.where(F.col(item_col).isNotNull()).groupBy(text_col).agg(F.min(item_col).alias(item_col))
    asked = stored(template_windows(items, item_col, text_col, length, list(range(4, length))), "question-templates")
    # Shorter windows serve only questions that are no longer than they.
    asked = asked.where((F.col("length") == length) | (F.col("length") == F.col("n_words")))
    once = without_repeats(asked.where("reading = 0"))
    others = asked.where("reading > 0").drop("n_words").join(once.select("text_id", "place", "length", "n_words"), ["text_id", "place", "length"])
    asked = stored(once.unionByName(others), "question-readings")
    short = [r.length for r in asked.where(F.col("length") < length).select("length").distinct().collect()]
    bit = F.shiftrightunsigned("template", 64 - FILTER_BITS).cast("int").alias("bit")
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[asked.select(bit).distinct().toPandas()["bit"].to_numpy(np.int64)] = True

    questions = asked.select(
        F.col("text_id").alias("item_id"), F.col("reading").alias("item_reading"), "n_words", "length", "template", F.col("place").alias("item_place"), F.col("slot_values").alias("asked")
    )
    found = template_windows(docs, id_col, text_col, length, short, wanted).select("text_id", "reading", "place", "length", "template", "slot_values")
    matches = found.join(bounded_broadcast(questions), ["template", "length"])
    covered = F.sequence("item_place", F.col("item_place") + F.col("length") - 1)
    exchanged = F.arrays_zip("asked", F.col("slot_values").alias("found"))
    # Each pair of readings must agree in itself: a wrong guess never hides a match without it.
    aligned = (
        matches.groupBy("text_id", "item_id", "reading", "item_reading", "n_words", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(F.array_distinct(F.flatten(F.collect_set(covered))).alias("covered"), F.array_distinct(F.flatten(F.collect_set(exchanged))).alias("slots"))
        .withColumn("n_slots", F.size(F.array_distinct("slots.asked")))
        # One value in five may have been exchanged for two.
        .where(F.size("slots") <= 1.2 * F.col("n_slots"))
    )
    changed = F.size(F.filter("slots", lambda s: s["asked"] != s["found"]))
    filled_in = (
        aligned.groupBy("text_id", "item_id", "n_words")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias("n_covered"),
            F.max("n_slots").alias("n_slots"),
            F.max(changed).alias("n_changed"),
        )
        .where(F.col("n_covered") >= share * F.col("n_words"))
        .select("text_id", "item_id", (F.col("n_covered") / F.col("n_words")).alias("share"), "n_slots", "n_changed")
    )
    copied = exact_questions(docs, items, id_col, text_col, item_col).select(
        "text_id", "item_id", F.lit(1.0).alias("share"), "n_slots", F.lit(0).alias("n_changed")
    )
    return (
        filled_in.unionByName(copied)
        .groupBy(F.col("text_id").alias(id_col), "item_id")
        .agg(*[F.max(c).alias(c) for c in ("share", "n_slots", "n_changed")])
    )

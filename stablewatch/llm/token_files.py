"""Token ids of whole corpora in a compact, seekable binary form.

Texts are encoded in the order of their ids and stored in rows of many
documents each. Ids are packed word-aligned, as in Simple-8b: every 64-bit
word starts with a 4-bit selector that says how many ids of which width fill
the other 60 bits. Values wider than 60 bits follow an escape word as they
are. Ids are packed in blocks whose first words are listed, so a reader can
start at any block and unpack all of them at once with array operations.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored
from stablewatch.operators.lookup import bounded_broadcast

# Values in a word and bits of each value, by selector; 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 0])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 0])
ESCAPE = 15
BLOCK = 256
ROW_BYTES = 4 << 20

FILE_SCHEMA = (
    "part int, row_no int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, block_words array<int>, words binary"
)


def pack(values: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned values: the words, and the index of each block's first word.

    All blocks advance together, one word at a time, and each takes the
    selector that packs the most of its next values.
    """
    values = np.asarray(values, np.uint64)
    n = len(values)
    starts = np.arange(0, n, block)
    ends = np.minimum(starts + block, n)
    # Bits of each value; what lies behind the last one fits any width.
    bits = np.zeros(n + 60, np.int8)
    bits[:n] = np.searchsorted(np.uint64(1) << np.arange(64, dtype=np.uint64), values, "right")
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    fits, wide = np.full(n, ESCAPE, np.int8), np.zeros(n + 61, np.int32)
    for selector in range(13, -1, -1):
        count, width = COUNTS[selector], WIDTHS[selector]
        wide[1:] = np.cumsum(bits > width, dtype=np.int32)
        fits[wide[count : count + n] == wide[:n]] = selector
    out, owner, at, live = [], [], starts.copy(), np.arange(len(starts))
    while len(live):
        here = at[live]
        # A selector may not reach into the next block: the next narrower count that ends in it is taken.
        left = ends[live] - here
        selector = np.maximum(fits[here], np.searchsorted(-COUNTS[:14], -left)).astype(np.int64)
        word = selector.astype(np.uint64)
        for s in np.unique(selector):
            rows = np.flatnonzero(selector == s)
            for k in range(COUNTS[s]):
                word[rows] |= padded[here[rows] + k] << np.uint64(4 + k * WIDTHS[s])
        out.append(word)
        owner.append(live)
        escaped = selector == ESCAPE
        if escaped.any():
            out.append(values[here[escaped]])
            owner.append(live[escaped])
        at[live] += np.where(escaped, 1, COUNTS[selector])
        live = live[at[live] < ends[live]]
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(out)[order], np.searchsorted(owners[order], np.arange(len(starts))).astype(np.int32)


def unpack(words: np.ndarray) -> np.ndarray:
    """The values that ``pack`` stored in ``words`` (any whole number of blocks)."""
    words = np.asarray(words, np.uint64)
    selectors = (words & np.uint64(15)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (selectors == ESCAPE).any():
        # A word behind an escape is a value, whatever its own low bits say.
        for i in np.flatnonzero(selectors == ESCAPE):
            if not raw[i]:
                raw[i + 1] = True
    counts = np.where(raw, 1, COUNTS[selectors])
    first = np.cumsum(counts) - counts
    which = np.repeat(np.arange(len(words)), counts)
    width = WIDTHS[selectors[which]].astype(np.uint64)
    place = (np.arange(len(which)) - first[which]).astype(np.uint64)
    values = (words[which] >> (np.uint64(4) + place * width)) & ((np.uint64(1) << width) - np.uint64(1))
    values[first[raw]] = words[raw]
    return values


# ASCII letters are 1, other visible ASCII characters but digits and apostrophes 2.
KINDS = np.array([1 if chr(b).isalpha() else 2 if 32 < b < 127 and not chr(b).isdigit() and b != 39 else 0 for b in range(128)] + [0] * 128, np.int8)


class WordEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, each
    distinct word once.

    A byte-level tokenizer splits texts before it encodes them: never between
    a single space and the word behind it, always between letters and
    punctuation. Texts may therefore be cut there without a change of their
    ids. Tokens added to the vocabulary, such as ``<|endoftext|>``, are taken
    out of a text before that and stay whole. Ids of words seen before are
    remembered: when they pass ``most_words``, only those of the texts at hand
    stay.
    """

    def __init__(self, path: str, most_words: int = 200_000):
        # Spark's tasks already keep all cores busy; more threads only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        # Of tokens that start at one place the longest counts.
        contents = sorted((t.content.encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, contents))) if contents else None
        self.known: dict[str, bytes] = {}
        self.most_words = most_words

    @staticmethod
    def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where texts may be cut: at their bounds, before single spaces, and
        between letters and punctuation."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 4:
            kinds = KINDS[data]
            cut[1:-1] = kinds[1:] * kinds[:-1] == 2
            blank = np.zeros(256, bool)
            blank[[*range(9, 14), *range(28, 33)]] = True
            # These bytes start all other white space in UTF-8, among much else.
            lead = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
            at = np.flatnonzero(data[3:-1] == 32) + 3
            good = ~(blank | lead)[data[at + 1]] & ~blank[data[at - 1]] & ~lead[data[at - 2]] & ~lead[data[at - 3]]
            cut[at[good]] = True
        cut[bounds] = True
        return np.flatnonzero(cut)

    def around_added(self, cuts: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """``cuts`` with one before and one behind each added token, and none inside."""
        raw = data.tobytes()
        if self.added is None or not self.added.search(raw):
            return cuts
        # Text by text, as what two texts form together is no token.
        spans = [m.span() for a, b in zip(bounds.tolist(), bounds[1:].tolist()) for m in self.added.finditer(raw, a, b)]
        if not spans:
            return cuts
        starts, ends = np.array(spans).T
        inside = np.searchsorted(starts, cuts, "left") > np.searchsorted(ends, cuts, "right")
        return np.union1d(cuts[~inside], np.concatenate([starts, ends]))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        cuts = self.around_added(self.cuts(data, bounds), data, bounds)
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.most_words:
            self.known = {w: self.known[w] for w in words if w in self.known}
        for word, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = array("I", got.ids).tobytes()
        ids = [self.known[w] for w in words]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, first = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(lengths) - lengths
        index = coded.indices.to_numpy()
        counts = lengths[index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.arange(ends[-1]) + np.repeat(first[index] - ends[:-1], counts)
        return flat[places], np.diff(ends[np.searchsorted(cuts, bounds)])


@cache
def word_encoder(path: str, most_words: int) -> WordEncoder:
    """One encoder for each worker process, so its tasks share the known words."""
    return WordEncoder(path, most_words)


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    target: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    most_words: int = 200_000,
) -> None:
    """Encode all texts (NULL: empty), each followed by ``end_id``, and write
    them to ``target`` in ascending order of ids (NULL first).

    ``target`` is a table with one row for some million bytes of text, or
    for one document if that is longer: its number in its part, its documents
    and their token counts, the first word of each block, and the packed words.
    Rows with equal ids are all written. ``tokenizer_path`` must lie where
    every executor can read it. ``most_words`` is how many words a worker
    process remembers, at some 200 bytes each: more of them take less time.
    """
    from stablewatch.llm.text_arrays import text_slices

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, row_no = word_encoder(tokenizer_path, most_words), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, data, bounds in text_slices(batch.column(1), ROW_BYTES):
                ids, counts = encoder.encode(data, bounds)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                words, blocks = pack(ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([row_no], pa.int32()),
                        pa.array([len(ids)], pa.int64()),
                        pa.array([batch.column(0).slice(first, last - first).to_pylist()], pa.list_(pa.int64())),
                        pa.array([counts + 1], pa.list_(pa.int64())),
                        pa.array([blocks], pa.list_(pa.int32())),
                        pa.array([words.astype("<u8").tobytes()], pa.binary()),
                    ],
                    names=["part", "row_no", "n_tokens", "doc_ids", "doc_tokens", "block_words", "words"],
                )
                row_no += 1
        # The process lives on; what this task's texts took is for others to use.
        pa.default_memory_pool().release_unused()

    ordered = docs.select(F.col(id_col).cast("long"), F.col(text_col)).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    ordered.mapInArrow(encoded, FILE_SCHEMA).write.option("compression", "none").parquet(target)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before; the check sum covers the
    ids, end id included, as little-endian 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    rows = files.select("part", "row_no", "n_tokens")
    earlier = Window.partitionBy("part").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        rows.join(parts, "part").select(
            "part", "row_no", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start")
        ),
        "token-starts",
    )

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row_no, doc_ids, counts, words in zip(*(c.to_pylist() for c in batch.columns)):
                ids = unpack(np.frombuffer(words, "<u8")).astype("<u4")
                ends = np.cumsum(counts)
                crcs = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * len(ends), pa.int32()),
                        pa.array([row_no] * len(ends), pa.int32()),
                        pa.array(doc_ids, pa.int64()),
                        pa.array(ends - counts, pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(crcs, pa.int64()),
                    ],
                    names=["part", "row_no", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    docs = files.select("part", "row_no", "doc_ids", "doc_tokens", "words").mapInArrow(
        decoded, "part int, row_no int, doc_id long, place long, n_tokens long, ids_crc32 long"
    )
    return docs.join(bounded_broadcast(starts), ["part", "row_no"]).select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

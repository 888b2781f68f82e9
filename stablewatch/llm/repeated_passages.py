"""Removal of long passages that occur more than once, byte by byte.

A byte goes if a string of ``length`` bytes that covers it also starts
somewhere else. Sorting all suffixes of a corpus would find these strings, but
also move every byte many times. So each string is filed under its anchor, the
64 bytes inside it with the smallest hash, which are the same wherever the
string occurs. Neighbouring strings mostly share their anchor, and one digest
of all of them tells when they repeat as a whole.

Strings that share an anchor but not its surroundings are compared exactly:
their suffixes from the anchor on are merge sorted, where two suffixes are
compared by the hashes of their beginnings, with a binary search for the first
difference. Extensions to both sides then give the common strings. Anchors
with too many different surroundings for one task, as in a notice that half of
all pages carry, are settled by counting digests of single strings instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored
from stablewatch.llm.text_arrays import PrefixHashes, mixed, text_slices
from stablewatch.operators.lookup import bounded_broadcast

GRAM = 64
PLACE_BITS = 28
MOST_SORTED = 64
# Rows of one document each that may be sent to every task.
MOST_BROADCAST = 300_000


def anchors(data: np.ndarray, bounds: np.ndarray, length: int, prefixes: PrefixHashes) -> tuple[np.ndarray, ...]:
    """Place of each anchor, and the first and last of the neighbouring strings
    that it stands for. No string reaches across texts."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(len(data) - GRAM + 1)
    low = np.uint64((1 << PLACE_BITS) - 1)
    grams = (mixed(prefixes.of(at, at + GRAM)) & ~low) | at.astype(np.uint64)
    # The smallest of each run of grams, from minima towards both ends of fixed blocks.
    wide = length - GRAM + 1
    blocks = np.full(-(-len(grams) // wide) * wide, ~np.uint64(0))
    blocks[: len(grams)] = grams
    blocks = blocks.reshape(-1, wide)
    to_here = np.minimum.accumulate(blocks, 1).reshape(-1)
    from_here = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    place = (np.minimum(from_here[:n], to_here[wide - 1 : wide - 1 + n]) & low).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:n] == text[length - 1 :]
    change = np.ones(n + 1, bool)
    change[1:-1] = (place[1:] != place[:-1]) | (text[1:n] != text[: n - 1]) | (inside[1:] != inside[:-1])
    first, last = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside)
    return place[first], first, last


class Suffixes:
    """Suffixes of many short strings, compared by hashes. ``at`` is where each
    suffix starts; its string spans ``low`` to ``high`` in ``data``."""

    def __init__(self, data: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.data, self.at, self.low, self.high = data, at, low, high
        self.prefixes = PrefixHashes(data)

    def common(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many bytes from ``at`` on (``back``: before it) suffixes ``i`` and
        ``j`` have in common, by a binary search over their hashes."""
        room = self.at - self.low if back else self.high - self.at
        limit = np.minimum(room[i], room[j])
        a, b, found = self.at[i], self.at[j], np.zeros(len(i), np.int64)
        for bit in range(int(limit.max(initial=0)).bit_length() - 1, -1, -1):
            step = 1 << bit
            rows = np.flatnonzero(found + step <= limit)
            x, y = (a[rows] - found[rows] - step, b[rows] - found[rows] - step) if back else (a[rows] + found[rows], b[rows] + found[rows])
            found[rows[self.prefixes.of(x, x + step) == self.prefixes.of(y, y + step)]] += step
        return self.verified(a - found if back else a, b - found if back else b, found, back)

    def verified(self, a: np.ndarray, b: np.ndarray, size: np.ndarray, back: bool) -> np.ndarray:
        """``size``, where equal hashes had equal bytes, else the true size."""
        ends = np.cumsum(size)
        offset = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
        wrong = np.flatnonzero(self.data[np.repeat(a, size) + offset] != self.data[np.repeat(b, size) + offset])
        if len(wrong):
            for pair in np.unique(np.searchsorted(ends, wrong, "right")):
                same = self.data[a[pair] : a[pair] + size[pair]] == self.data[b[pair] : b[pair] + size[pair]]
                size[pair] = np.argmin(same[::-1] if back else same)
        return size

    def before(self, i: np.ndarray, j: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``i`` sorts before ``j``; equal ones if ``or_equal``."""
        same = self.common(i, j)
        x, y = self.at[i] + same, self.at[j] + same
        byte = lambda p, k: np.where(p < self.high[k], self.data[np.minimum(p, len(self.data) - 1)].astype(np.int64), -1)
        u, v = byte(x, i), byte(y, j)
        return (u < v) | ((u == v) & or_equal)

    def sorted_within(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Order of all suffixes in which each group (suffix ``k`` belongs to the
        group from ``start[k]`` to ``stop[k]``) is sorted. All groups are merge
        sorted together: each suffix finds its place in the run beside its own."""
        order, width = np.arange(len(start)), 1
        while width < (stop - start).max(initial=0):
            k = np.arange(len(start))
            run = (k - start) // width
            beside = start + (run ^ 1) * width
            low, high = np.zeros(len(k), np.int64), np.clip(stop - beside, 0, width)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                # Equal suffixes keep their order: those of the left run come first.
                less = self.before(order[beside[open_] + middle], order[open_], run[open_] % 2 == 1)
                low[open_[less]] = middle[less] + 1
                high[open_[~less]] = middle[~less]
            merged = np.empty_like(order)
            merged[start + (run // 2) * 2 * width + (k - start - run * width) + low] = order
            order, width = merged, width * 2
        return order


def common_strings(suffixes: Suffixes, group: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Strings of ``length`` bytes around the suffixes' starts that suffixes of
    one group share: the suffix, and the first and last start of such strings,
    counted from ``at``."""
    start, stop = np.searchsorted(group, group), np.searchsorted(group, group, "right")
    order = suffixes.sorted_within(start, stop)
    k = np.flatnonzero(np.arange(len(order)) + 1 < stop)
    beside = np.zeros(len(order), np.int64)
    beside[k] = suffixes.common(order[k], order[k + 1])
    after, found, distance = beside[k], [], 1
    while len(k):
        i, j = order[k], order[k + distance]
        before = suffixes.common(i, j, back=True)
        good = before + after >= length
        for x in (i[good], j[good]):
            found.append((x, -before[good], after[good] - length))
        distance += 1
        further = k + distance < stop[k]
        k, after = k[further], after[further]
        after = np.minimum(after, beside[k + distance - 1])
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _anchor_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, _, data, bounds in text_slices(batch.column(1)):
                prefixes = PrefixHashes(data)
                place, first, last = anchors(data, bounds, length, prefixes)
                text = np.searchsorted(bounds, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[row + text]),
                        pa.array(mixed(prefixes.of(place, place + GRAM)).astype(np.int64)),
                        pa.array(mixed(prefixes.of(first, last + length)).astype(np.int64)),
                        *(pa.array((x - bounds[text]).astype(np.int32)) for x in (place, first, last)),
                    ],
                    names=["doc", "anchor", "around", "place", "first", "last"],
                )

    return rows


def _surroundings(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(*batch.columns):
                data, places = text.as_py().encode(), places.as_py()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([p["anchor"] for p in places], pa.int64()),
                        pa.array([doc.as_py()] * len(places), pa.int64()),
                        pa.array([p["first"] for p in places], pa.int32()),
                        pa.array([p["place"] - p["first"] for p in places], pa.int32()),
                        pa.array([data[p["first"] : p["last"] + length] for p in places], pa.binary()),
                    ],
                    names=["anchor", "doc", "first", "inner", "bytes"],
                )

    return rows


def _sorted_strings(length: int, most_bytes: int = 8 << 20):
    """Compare rows that arrive sorted by anchor, some megabytes at a time."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        strings = rows.column("bytes").to_pylist()
        high = np.cumsum([len(s) for s in strings])
        low = np.concatenate([[0], high[:-1]])
        inner = rows.column("inner").to_numpy()
        suffixes = Suffixes(np.frombuffer(b"".join(strings), np.uint8), low + inner, low, high)
        _, group = np.unique(rows.column("anchor").to_numpy(), return_inverse=True)
        which, a, b = common_strings(suffixes, group, length)
        start = rows.column("first").to_numpy()[which] + inner[which]
        found = np.unique(np.stack([rows.column("doc").to_numpy()[which], start + a, start + b]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["doc", "first", "last"])

    def all_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) >= most_bytes:
                rows = pa.Table.from_batches(waiting)
                keys = rows.column("anchor").to_numpy()
                # The last anchor may go on in the next batch.
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield compared(rows.slice(0, whole))
                waiting = rows.slice(whole).combine_chunks().to_batches()
        if sum(len(b) for b in waiting):
            yield compared(pa.Table.from_batches(waiting))

    return all_rows


def _single_strings(length: int):
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, first, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "first", "bytes"))):
                data = np.frombuffer(text, np.uint8)
                at = np.arange(len(data) - length + 1)
                whole, half = PrefixHashes(data), at + length // 2
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(at), doc)),
                        pa.array((at + first).astype(np.int64)),
                        pa.array(mixed(whole.of(at, at + length)).astype(np.int64)),
                        pa.array(mixed(whole.of(at, half)).astype(np.int64)),
                    ],
                    names=["doc", "first", "whole", "half"],
                )

    return digests


def _merged(length: int):
    """Per document, the bytes that strings from ``first`` to ``last`` cover."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for runs in batch.column(1).to_pylist():
                own: list[dict] = []
                for first, last in sorted((r["first"], r["last"]) for r in runs):
                    if own and first <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], last + length)
                    else:
                        own.append({"start": first, "end": last + length})
                out.append(own)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], names=["doc", "spans"])

    return spans


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """One row for each row of ``docs``: ``id_col, n_bytes, spans, kept``.

    ``spans`` are the removed runs of bytes (UTF-8, end exclusive) and ``kept``
    the other bytes in one piece. Every place of a repeated string is removed,
    the first one too, also within one text; strings never cross texts. NULL
    is an empty text. Repeated rows repeat each other; other columns are
    ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages must have at least {2 * GRAM} bytes")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("doc"))
    places = stored(
        texts.select("doc", "text").mapInArrow(_anchor_rows(length), "doc long, anchor long, around long, place int, first int, last int"), "anchors"
    )
    kinds = places.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("uses"), F.min(F.struct("doc", "place", "first", "last")).alias("one"))
    kinds = stored(kinds, "anchor-kinds")
    whole = places.join(kinds.where("uses > 1").select("anchor", "around"), ["anchor", "around"], "left_semi").select("doc", "first", "last")

    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    apart = kinds.join(several, "anchor").select("anchor", "kinds", "one.*")
    wanted = apart.groupBy("doc").agg(F.collect_list(F.struct("anchor", "place", "first", "last")).alias("places"))
    found = texts.join(bounded_broadcast(stored(wanted, "wanted-places"), MOST_BROADCAST), "doc").select("doc", "text", "places")
    around = stored(found.mapInArrow(_surroundings(length), "anchor long, doc long, first int, inner int, bytes binary"), "surroundings")

    frequent = several.where(F.col("kinds") > MOST_SORTED).select("anchor")
    few = around.join(frequent, "anchor", "left_anti")
    by_sort = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_strings(length), "doc long, first long, last long")
    single = around.join(frequent, "anchor", "left_semi").mapInArrow(_single_strings(length), "doc long, first long, whole long, half long")
    single = stored(single, "single-strings")
    repeated = single.groupBy("whole", "half").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    by_digest = single.join(repeated, ["whole", "half"], "left_semi").select("doc", "first", F.col("first").alias("last"))

    runs = whole.union(by_sort).union(by_digest).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    spans = stored(runs.mapInArrow(_merged(length), "doc long, spans array<struct<start:long,end:long>>"), "passages")
    data = F.col("text").cast("binary")
    size = F.octet_length("text").cast("long")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    gaps = F.arrays_zip(starts.alias("start"), F.concat(F.col("spans.start"), F.array(size)).alias("end"))
    piece = lambda kept, gap: F.concat(kept, F.substring(data, (gap["start"] + 1).cast("int"), (gap["end"] - gap["start"]).cast("int")))
    joined = texts.join(bounded_broadcast(spans, MOST_BROADCAST), "doc", "left")
    return joined.select(
        F.col("id").alias(id_col),
        size.alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"),
        F.when(F.col("spans").isNull(), data).otherwise(F.aggregate(gaps, F.lit(b""), piece)).alias("kept"),
    )

"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two texts can only be similar enough if they share one of their rarest
shingles, so only a prefix of each set, rarest first, is used to find pairs.
Sizes, the places of the shared shingle and counts by hash range rule out most
pairs; texts are compared only for the others, once each.

Thousands of versions of one text would still make millions of pairs. What is
asked for is which documents hang together, so versions are first compared
with the version of each group that has the fewest shingles of its own. Only
pairs between groups that are still apart are then looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stablewatch.llm.components import components
from stablewatch.llm.storage import stored
from stablewatch.llm.text_arrays import mixed, run_hashes, text_slices, word_bounds, word_hashes
from stablewatch.operators.lookup import bounded_broadcast

COUNTER_BITS = 20
SLICE_BITS = 10
RANGE_BITS = 6


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct hashes of each text's runs of ``words`` words, A-Z as
    a-z. A text with fewer words is one run; one without words has none."""
    for _, _, data, bounds in text_slices(texts):
        starts, ends = word_bounds(data, bounds)
        hashes = word_hashes(data, starts, ends)
        first = np.searchsorted(starts, bounds)
        runs, at = run_hashes(hashes, first, words)
        places = np.searchsorted(at, first)
        for t, n in enumerate(np.diff(first)):
            if n >= words:
                yield np.unique(runs[places[t] : places[t + 1]])
            elif n:
                yield run_hashes(hashes[first[t] : first[t + 1]], np.array([0, n]), int(n))[0]
            else:
                yield runs[:0]


def shingle_rarity(texts: DataFrame, words: int) -> np.ndarray:
    """How common shingles are, by the first bits of their hashes, in steps of a
    quarter of a doubling. Counts cover all texts; their table has a fixed size,
    so unrelated rare shingles share a counter, but frequent ones stand out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            waiting, size = [], 0
            for hashes in shingle_sets(batch.column(0), words):
                waiting.append(hashes >> np.uint64(64 - COUNTER_BITS))
                size += len(hashes)
                if size > 1 << 20:
                    counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(counts))
                    waiting, size = [], 0
            if waiting:
                counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=len(counts))
        yield from slices(dict(enumerate(counts.reshape(1 << SLICE_BITS, -1))))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts, np.int64)
        yield from slices(sums)

    def slices(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([c.tobytes() for c in parts.values()], pa.binary())], names=["slice", "counts"])

    schema = "slice int, counts binary"
    sums = texts.mapInArrow(counted, schema).repartition("slice").mapInArrow(added, schema)
    table = np.zeros((1 << SLICE_BITS, 1 << (COUNTER_BITS - SLICE_BITS)), np.int64)
    for row in sums.collect():
        table[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return (4 * np.log2(table.reshape(-1) + 1)).astype(np.uint8)


def set_prefixes(docs: DataFrame, rarity: np.ndarray, words: int, percent: int) -> DataFrame:
    """For each row ``id, text``: ``id``, the size of its shingle set, a
    signature of the set, its rarest shingles, and its counts by hash range."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures, keys, ranges = [], [], [], []
            for hashes in shingle_sets(batch.column(1), words):
                n = len(hashes)
                sizes.append(n)
                signatures.append(int((mixed(hashes).sum(dtype=np.uint64) + np.uint64(n)).astype(np.int64)))
                order = np.argsort(rarity[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)], kind="stable")
                keys.append(hashes[order[: n + 1 + (-percent * n) // 100] if n else order].astype(np.int64))
                # The last bits: the first ones decide what is rare.
                ranges.append(np.bincount((hashes & np.uint64((1 << RANGE_BITS) - 1)).astype(np.int64), minlength=1 << RANGE_BITS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(ranges, pa.list_(pa.int32()))],
                names=["id", "n", "signature", "keys", "ranges"],
            )

    return docs.mapInArrow(prefixes, "id long, n long, signature long, keys array<long>, ranges array<int>")


def similar(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (ids ``a``, ``b``) whose texts are similar enough."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                (100 + percent) * len(np.intersect1d(x, y, assume_unique=True)) >= percent * (len(x) + len(y))
                for x, y in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = stored(docs.join(bounded_broadcast(ids), "id", "left_semi"), "candidate-texts")
    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compared, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: ``id_col, n_shingles, component_id``.

    Two documents are linked when the shingles they share are at least
    ``percent`` of all that either has; a component is named by its smallest
    id. Documents without words are linked with nothing. A row with a NULL id
    belongs to the component of equal texts, NULL if there are none. Ids should
    be unique; rows that share one are told apart only by their texts. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rarity = shingle_rarity(texts.select("text"), words)
    rows = stored(set_prefixes(texts, rarity, words, percent), "shingle-prefixes")
    # Texts with equal sets are one node from here on.
    nodes = rows.where("n > 0").groupBy("signature").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys")).where("id is not null")
    nodes = stored(nodes, "distinct-sets")
    listed = nodes.select("id", "n", F.posexplode("keys").alias("place", "key"))
    shared = listed.groupBy("key").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("key")
    listed = stored(listed.join(shared, "key"), "shared-shingles")
    ranges = rows.where("n > 0").select("id", "ranges").join(bounded_broadcast(listed.select("id").distinct()), "id", "left_semi")
    ranges = stored(ranges.dropDuplicates(["id"]), "range-counts")

    def passing(x: Column, y: Column) -> Column:
        """Sizes, and what can still be shared from the common shingle on."""
        fits = (100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"]))
        most = F.least(x["n"] - x["place"], y["n"] - y["place"])
        return fits & ((100 + percent) * most >= percent * (x["n"] + y["n"]))

    def linked(pairs: DataFrame) -> DataFrame:
        """Verified links among candidate pairs, after the counts by range."""
        pairs = pairs.join(ranges.toDF("a", "ranges_a"), "a").join(ranges.toDF("b", "ranges_b"), "b")
        total = lambda r: F.aggregate(r, F.lit(0), lambda s, v: s + v)
        most = total(F.zip_with("ranges_a", "ranges_b", lambda v, w: F.least(v, w)))
        near = pairs.where((100 + percent) * most >= percent * (total("ranges_a") + total("ranges_b")))
        return similar(texts, stored(near.select("a", "b"), "candidate-pairs"), words, percent)

    member = F.struct((F.col("place") / F.col("n")).alias("own"), "component", "id", "n", "place")
    links = None
    labelled = listed.withColumn("component", F.col("id"))
    for last in (False, False, True):
        # One member speaks for each component under a shingle.
        speakers = labelled.groupBy("key", "component").agg(F.min(member).alias("x"))
        centres = speakers.groupBy("key").agg(F.min("x").alias("y"), F.count(F.lit(1)).alias("apart")).where("apart > 1")
        apart = F.col("x.component") != F.col("y.component")
        if last:
            # All pairs across components that still meet; those of the centre's component are on one side only.
            x = labelled.join(centres, "key").select("key", member.alias("x"), "y").where(apart).select("key", "x")
            y = labelled.select("key", member.alias("y"))
            pairs = x.join(y, "key").where(apart & passing(F.col("x"), F.col("y")))
            pairs = pairs.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()
        else:
            pairs = speakers.join(centres, "key").where(apart & passing(F.col("x"), F.col("y")))
            met = pairs.groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(F.count(F.lit(1)).alias("times"))
            pairs = met.groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b"))
        new = stored(linked(pairs), "links")
        links = new if links is None else links.union(new)
        found = components(links)
        labelled = listed.join(found, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node")
        labelled = stored(labelled, "labelled-shingles")

    named = nodes.select("signature", "id").join(found, F.col("id") == F.col("node"), "left").select("signature", F.coalesce("component", "id").alias("component"))
    return (
        rows.join(named, (rows["signature"] == named["signature"]) & (rows["n"] > 0), "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
    )

"""Hard negatives for contrastive training, found by exact scores.

Each anchor vector has its nearest neighbours of the same label as positives.
A hard negative has another label and still scores close to a positive.

Scores are inner products of whole-number vectors, computed from tables
instead of multiplications. For every eight dimensions, a table holds the sum
of an anchor's components for each of the 256 subsets of these dimensions.
Candidates keep their components as bit planes, eight dimensions to a byte, so
each byte of a plane picks one sum. Adding the sums of a plane and doubling
from plane to plane gives the full score, exactly.

Anchors and candidates are packed into blocks of bounded size. Candidate
blocks are spread over slots, and every slot meets all anchor blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored

CANDIDATES = 4096
ANCHORS = 1024
# Anchors whose tables are in use at a time, so that they stay in the CPU's cache.
TABLES = 128
LEAST = np.iinfo(np.int64).min

CANDIDATE_BLOCKS = "ids binary, labels binary, planes binary, bits int, bytes int"
ANCHOR_BLOCKS = "keys binary, anchor_ids binary, anchor_labels binary, anchors binary, limits binary, dims int"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per eight dimensions and subset of them, the sum of each anchor's
    components: shape (groups, 256, anchors)."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    padded[: anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + padded[bit::8, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The vectors' two's complement bits, highest first, eight dimensions to a
    byte: shape (bits, vectors, groups)."""
    largest = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0)))
    shifts = np.arange(largest.bit_length(), -1, -1)
    return np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in shifts])


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with all anchors, from lookups alone:
    shape (candidates, anchors)."""
    groups = min(planes.shape[2], len(sums))
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for k, plane in enumerate(planes):
        total += total
        for g in range(groups):
            np.take(sums[g], plane[:, g], axis=0, out=found, mode="clip")
            if k:
                total += found
            else:  # the sign bit counts negative
                total -= found
    return total


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    dims = int(sizes.max(initial=0))
    rows = np.zeros((len(column), dims), np.int64)
    rows[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _sorted_blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """All rows in tables of ``most`` rows or fewer, by label; within one, the
    larger id comes first."""
    waiting: list[pa.RecordBatch] = []

    def block() -> pa.Table:
        return pa.Table.from_batches(waiting).sort_by([("label", "ascending"), ("id", "descending")]).combine_chunks()

    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, most - sum(b.num_rows for b in waiting))
            waiting.append(part)
            batch = batch.slice(part.num_rows)
            if sum(b.num_rows for b in waiting) == most:
                yield block()
                waiting = []
    if waiting:
        yield block()


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64)


def _candidate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _sorted_blocks(batches, CANDIDATES):
        planes = bit_planes(_matrix(table["vector"].combine_chunks()))
        yield pa.RecordBatch.from_pydict(
            {
                "ids": [_numbers(table, "id").tobytes()],
                "labels": [_numbers(table, "label").tobytes()],
                "planes": [planes.tobytes()],
                "bits": pa.array([planes.shape[0]], pa.int32()),
                "bytes": pa.array([planes.shape[2]], pa.int32()),
            }
        )


def _anchor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _sorted_blocks(batches, ANCHORS):
        anchors = _matrix(table["vector"].combine_chunks())
        yield pa.RecordBatch.from_pydict(
            {
                "keys": [_numbers(table, "key").tobytes()],
                "anchor_ids": [_numbers(table, "id").tobytes()],
                "anchor_labels": [_numbers(table, "label").tobytes()],
                "anchors": [anchors.tobytes()],
                "limits": [_matrix(table["limits"].combine_chunks()).tobytes()],
                "dims": pa.array([anchors.shape[1]], pa.int32()),
            }
        )


class _Pair:
    """One block of anchors and one of candidates."""

    def __init__(self, row: dict):
        numbers = lambda name: np.frombuffer(row[name], np.int64)
        self.ids, self.labels = numbers("ids"), numbers("labels")
        self.planes = np.frombuffer(row["planes"], np.uint8).reshape(row["bits"], len(self.ids), row["bytes"])
        self.keys, self.anchor_ids, self.anchor_labels = numbers("keys"), numbers("anchor_ids"), numbers("anchor_labels")
        self.anchors = numbers("anchors").reshape(len(self.keys), row["dims"])
        self.limits = numbers("limits").reshape(len(self.keys), -1)
        largest = int(np.abs(self.anchors).sum(axis=1).max(initial=0)) << row["bits"]
        if largest * CANDIDATES >= 2**63:
            raise ValueError("the vectors' components are too large for exact 64-bit scores")
        if largest < 2**31:
            self.anchors = self.anchors.astype(np.int32)

    def ranked(self, anchors: slice, candidates: slice) -> np.ndarray:
        """Per anchor, its ranking keys of all candidates: score first, then the
        place in the block, where smaller ids come later."""
        found = scores(self.planes[:, candidates], subset_sums(self.anchors[anchors]))
        places = np.arange(candidates.start, candidates.stop)
        return np.ascontiguousarray((found.astype(np.int64) * CANDIDATES + places[:, None]).T)

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def result(self, anchor: np.ndarray, limit: np.ndarray, keys: np.ndarray) -> dict[str, np.ndarray]:
        return {"key": self.keys[anchor], "place": limit, "score": keys // CANDIDATES, "id": self.ids[keys % CANDIDATES]}


def _positives(pair: _Pair, most: int, low: int, high: int) -> Iterator[dict[str, np.ndarray]]:
    """The best ``most`` candidates that share the anchor's label but not its id."""
    for label in np.unique(pair.anchor_labels):
        first, last = np.searchsorted(pair.anchor_labels, [label, label + 1])
        others = pair.same_label(label)
        if others.start == others.stop:
            continue
        for start in range(first, last, TABLES):
            anchors = slice(start, min(last, start + TABLES))
            keys = pair.ranked(anchors, others)
            keys[pair.anchor_ids[anchors, None] == pair.ids[others]] = LEAST
            keys = np.sort(keys, axis=1)[:, -most:]
            anchor, place = np.nonzero(keys != LEAST)
            yield pair.result(anchor + start, np.zeros(len(anchor), np.int64), keys[anchor, place])


def _negatives(pair: _Pair, most: int, low: int, high: int) -> Iterator[dict[str, np.ndarray]]:
    """Per positive score of an anchor, the best ``most`` candidates of another
    label whose score lies between ``low`` and ``high`` percent of it."""
    for start in range(0, len(pair.keys), TABLES):
        anchors = slice(start, min(len(pair.keys), start + TABLES))
        keys = pair.ranked(anchors, slice(0, len(pair.ids)))
        keys[pair.anchor_labels[anchors, None] == pair.labels] = LEAST
        keys.sort(axis=1)
        for anchor, own in enumerate(keys, start):
            limits = pair.limits[anchor, 1 : pair.limits[anchor, 0] + 1]
            ends = np.searchsorted(own, (limits * high // 100 + 1) * CANDIDATES)
            places = ends[:, None] - np.arange(1, most + 1)
            found = own[np.maximum(places, 0)]
            limit, n = np.nonzero((places >= 0) & (found != LEAST) & (found // CANDIDATES * 100 >= low * limits[:, None]))
            if len(limit):
                yield pair.result(np.full(len(limit), anchor), limit, found[limit, n])


def _found(anchors: DataFrame, candidates: DataFrame, search, *limits: int) -> DataFrame:
    """``key, place, score, id`` of what ``search`` finds for each pair of blocks."""
    slots = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                for found in search(_Pair(batch.slice(n, 1).to_pylist()[0]), *limits):
                    yield pa.RecordBatch.from_pydict(found)

    everywhere = anchors.mapInArrow(_anchor_blocks, ANCHOR_BLOCKS).withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    spread = candidates.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    # A fixed count of partitions: few bytes here are much work, so they must not be merged.
    pairs = everywhere.repartition(slots, "slot").join(spread.repartition(slots, "slot").hint("merge"), "slot")
    return pairs.drop("slot").mapInArrow(searched, "key long, place long, score long, id long")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """Hard negatives of every row for which ``is_anchor`` holds, against all rows:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)``, and scores are their exact inner
    products; higher scores come first, then smaller ids. An anchor's positives
    are the first ``positives`` rows of its label with another id. For each of
    them the first ``negatives`` rows of other labels are returned that score
    between ``low`` and ``high`` percent of it; without any there is no row.

    Rows with a NULL id or label, a NULL vector, or a NULL or non-finite
    component take no part. Shorter vectors count as filled up with zeros.
    Repeated rows are candidates each, but anchors once. Components so large
    that scores could pass 64 bits raise an error. Other columns are ignored.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & finite)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = usable.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = stored(rows.withColumn("key", F.xxhash64("id", "label", "vector")), "vectors")
    candidates = stored(rows.select("id", "label", "vector").mapInArrow(_candidate_blocks, CANDIDATE_BLOCKS), "candidates")
    anchors = rows.where("is_anchor").drop("is_anchor").dropDuplicates(["key"])

    first = lambda keys, most: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id")) <= most
    near = _found(anchors.withColumn("limits", F.array().cast("array<long>")), candidates, _positives, positives, 0, 0)
    near = near.withColumn("first", first(["key"], positives)).where("first")
    near = near.groupBy("key").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "score"))).alias("near"))
    near = stored(near, "positives")

    limits = F.concat(F.array(F.size("near").cast("long")), F.col("near.score"))
    hard = _found(anchors.join(near, "key").withColumn("limits", limits).drop("near"), candidates, _negatives, negatives, low, high)
    best = Window.partitionBy("key", "place").orderBy(F.desc("score"), "id")
    hard = hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    positive = F.col("near")[F.col("place").cast("int")]
    return (
        hard.join(near, "key")
        .join(anchors.select("key", F.col("id").alias("anchor_id")), "key")
        .select(
            "anchor_id",
            positive["id"].alias("positive_id"),
            "rank",
            F.col("id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            F.col("score").alias("negative_score"),
        )
    )

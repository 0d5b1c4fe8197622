"""Hard negatives for contrastive training, by a vertical scan of the vectors (BOND).

An anchor's positives are the rows of its own label most like it. Its hard negatives are
rows of other labels that are nearly as alike: their inner product with the anchor lies
within a window set by the positive's.

Tasks hold blocks of rows as columns, one per dimension, and read them in each anchor's
own order: dimensions where it is largest first. After some dimensions, the least and the
greatest value that a block has in each remaining one bound what can still be added. Rows
that can't reach the best ones found so far, or must miss every window, leave the set of
candidates. The last candidates get their exact score. The positives come from one scan and
set the windows of a second one.

Anchors are taken in groups of bounded size, each broadcast to the tasks; rows are never
moved, and a task returns a few rows per anchor.

Defined results: `whole_vectors` says which vectors take no part; nor do rows with a NULL key
or label. Rows repeated with one key count as one, that with the least label, then the least
vector. Ties go to the smaller key. Without rows of other labels, or none in the window,
a positive has no negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galphot.llm.components import stored
from galphot.llm.vectors import LARGEST, matrix, whole_vectors
from galphot.session import fresh_dir, ship_package

#: Anchors broadcast at a time (16 MB at 1,000 dimensions).
GROUP = 4096
#: Rows that one task scans at least; tasks are no more than this needs.
TASK_ROWS = 4096
#: Parts of the dimensions after which candidates are thinned out.
STAGES = (0.5, 0.75, 0.875)


@dataclass
class Anchors:
    """Anchors with their dimensions in order of falling magnitude."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, rows: list, largest: int) -> Anchors:
        x = np.array([r["x"] for r in rows], dtype=exact_type(largest, len(rows[0]["x"])))
        return cls(np.array([r["id"] for r in rows]), np.array([r["label"] for r in rows]), x, np.argsort(-np.abs(x), axis=1, kind="stable"))


def exact_type(largest: int, size: int) -> type:
    """The fastest type that holds every sum of `size` products exactly."""
    bound = size * max(largest, 1) ** 2
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


class Block:
    """Rows of one block as columns, with the bounds that each dimension adds for an anchor."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, anchors: Anchors, places: np.ndarray):
        self.ids, self.columns = ids, np.ascontiguousarray(x.T.astype(anchors.x.dtype))
        order = anchors.order[places]
        a = np.take_along_axis(anchors.x[places], order, 1)
        one, two = a * self.columns.min(1)[order], a * self.columns.max(1)[order]
        # What dimensions from each place of the order on can add, at least and at most.
        self.least, self.most = (np.append(np.cumsum(b[:, ::-1], 1)[:, ::-1], np.zeros((len(b), 1), b.dtype), 1) for b in (np.minimum(one, two), np.maximum(one, two)))

    def scan(self, place: int, x: np.ndarray, order: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """(rows, exact scores) of the candidates that `keep` leaves; it gets the least and the greatest possible scores."""
        cuts = [0, *sorted({int(len(x) * s) for s in STAGES} - {0}), len(x)]
        rows, scores = None, 0
        for a, b in zip(cuts, cuts[1:]):
            part = self.columns[order[a:b]] if rows is None else self.columns[np.ix_(order[a:b], rows)]
            scores = scores + x[order[a:b]] @ part
            if b < len(x):
                left = np.flatnonzero(keep(scores + self.least[place, b], scores + self.most[place, b]))
                rows, scores = left if rows is None else rows[left], scores[left]
        return (np.arange(len(self.ids)) if rows is None else rows), scores


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id, in order."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def nearest_of_label(vectors: DataFrame, size: int, anchors, k: int) -> DataFrame:
    """(anchor, score, id) of each task's k best rows with each anchor's label."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = anchors.value
        found = [(np.zeros(0, np.int64), np.zeros(0, at.x.dtype))] * len(at.ids)
        for batch in batches:
            ids, labels, x = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), size)
            for label in np.intersect1d(labels, at.labels):
                places, own = np.flatnonzero(at.labels == label), labels == label
                block = Block(ids[own], x[own], at, places)
                for i, p in enumerate(places):
                    known, scores = found[p]
                    floor = scores[-1] if len(scores) == k else -np.inf

                    def keep(low, high):
                        # One of the best may be the anchor itself.
                        reach = np.partition(low, len(low) - k - 1)[len(low) - k - 1] if len(low) > k else -np.inf
                        return high >= max(floor, reach)

                    rows, new = block.scan(i, at.x[p], at.order[p], keep)
                    other = block.ids[rows] != at.ids[p]
                    known, scores = np.append(known, block.ids[rows][other]), np.append(scores, new[other])
                    top = best(known, scores, k)
                    found[p] = known[top], scores[top]
        sizes = [len(ids) for ids, _ in found]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(at.ids, sizes)), pa.array(np.concatenate([s for _, s in found]).astype(np.int64)), pa.array(np.concatenate([i for i, _ in found]))],
                ["anchor", "score", "id"])

    return vectors.mapInArrow(scan, "anchor long, score long, id long")


def within_windows(vectors: DataFrame, size: int, anchors, windows, k: int) -> DataFrame:
    """(anchor, positive_score, score, id) of each task's k best rows of other labels in each window.

    `windows` has per anchor its windows: (positive_score, low, high), ends included.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = anchors.value
        found = {(p, w): (np.zeros(0, np.int64), np.zeros(0, at.x.dtype)) for p, own in enumerate(windows.value) for w in range(len(own))}
        wanted = np.array([p for p, own in enumerate(windows.value) if len(own)], int)
        for batch in batches:
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(ids) or not len(wanted):
                continue
            block = Block(ids, matrix(batch.column(2), size), at, wanted)
            for i, p in enumerate(wanted):
                own = windows.value[p]
                floors = [max(low, found[p, w][1][-1]) if len(found[p, w][1]) == k else low for w, (_, low, _) in enumerate(own)]

                def keep(low, high):
                    left = np.zeros(len(low), bool)
                    for floor, (_, _, top) in zip(floors, own):
                        left |= (high >= floor) & (low <= top)
                    return left

                rows, scores = block.scan(i, at.x[p], at.order[p], keep)
                other = labels[rows] != at.labels[p]
                rows, scores = rows[other], scores[other]
                for w, (floor, (_, _, top)) in enumerate(zip(floors, own)):
                    fits = (scores >= floor) & (scores <= top)
                    if fits.any():
                        known, had = found[p, w]
                        known, had = np.append(known, ids[rows[fits]]), np.append(had, scores[fits])
                        first = best(known, had, k)
                        found[p, w] = known[first], had[first]
        rows = [(at.ids[p], windows.value[p][w][0], int(s), i) for (p, w), (ids, scores) in found.items() for i, s in zip(ids, scores)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["anchor", "positive_score", "score", "id"])

    return vectors.mapInArrow(scan, "anchor long, positive_score long, score long, id long")


def first_ranks(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    """The k best rows of each group of `keys`, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256,
                   key: str = "vec_id", label: Column | str = "label", vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `is_anchor` is a condition on the column `id`. A negative's score is between the two
    `percent` of the positive's score. Scores are inner products in units of 1/scale per component.
    """
    spark = rows.sparkSession
    ship_package(spark)
    label = F.col(f"`{label}`") if isinstance(label, str) else label
    found, size = whole_vectors(rows, vector, scale, F.col(f"`{key}`").cast("bigint").alias("id"), label.cast("bigint").alias("label"))
    found = found.filter("id IS NOT NULL AND label IS NOT NULL")
    tasks = max(1, min(found.count() // TASK_ROWS, 100 * spark.sparkContext.defaultParallelism))
    vectors = stored(found.repartition(tasks, "id").groupBy("id").agg(F.min(F.struct("label", "x")).alias("v")).select("id", "v.*"), "vectors-by-id")
    largest = vectors.agg(F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()[0] or 0
    chosen = vectors.filter(is_anchor)
    groups = -(-chosen.count() // GROUP)
    path = fresh_dir(spark, "hard-negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    for g in range(groups):
        # A hash deals the anchors evenly, so a group stays close to its size.
        anchors = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == g).collect()
        if not anchors:
            spark.createDataFrame([], schema).write.parquet(f"{path}/group={g}")
            continue
        shared = spark.sparkContext.broadcast(Anchors.of(anchors, min(largest, LARGEST)))
        near = first_ranks(nearest_of_label(vectors, size, shared, positives), positives, "anchor").collect()
        low, high = percent
        own: dict[int, set] = {}
        for r in near:
            first, last = -(-low * r["score"] // 100), high * r["score"] // 100
            if first <= last:
                own.setdefault(r["anchor"], set()).add((r["score"], first, last))
        windows = spark.sparkContext.broadcast([sorted(own.get(i, ())) for i in shared.value.ids.tolist()])
        hits = first_ranks(within_windows(vectors, size, shared, windows, negatives), negatives, "anchor", "positive_score")
        positive = spark.createDataFrame([(r["anchor"], r["id"], r["score"]) for r in near], "anchor long, positive_id long, positive_score long")
        hits.join(F.broadcast(positive), ["anchor", "positive_score"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{path}/group={g}")
        shared.unpersist()
        windows.unpersist()
    return spark.read.schema(schema).parquet(f"{path}/group=*") if groups else spark.createDataFrame([], schema)

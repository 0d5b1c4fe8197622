"""Text quality classifier: logistic regression over hashed word n-grams, trained
with follow-the-regularised-leader (FTRL-proximal) updates.

Features are single words and word pairs, in two spellings: as written, and as a
shape (letters folded to one capital or small letter, runs shortened), so that
shouting, symbol noise and tables are recognised with words never seen before. A
pair of equal words is one feature of its own. Each feature is hashed to one of
2**BITS weights; a document is the sparse vector of its feature frequencies.

Training uses a sample of the labelled documents, bounded by `max_rows` and chosen by their
keys alone, so only the texts chosen are moved. The sample is dealt to `shards` learners,
each a task of its own that runs FTRL over its rows; their weights are averaged. What
reaches the driver is one weight vector per shard.

A text without words is scored by the bias alone. NULL texts count as empty,
rows with a NULL label or key are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galphot.llm import texthash as H
from galphot.session import ship_package

BITS = 18
MAX_TRAINING_ROWS, SHARDS, PASSES = 40_000, 8, 3
ALPHA, BETA, L1, L2 = 5.0, 1.0, 1e-4, 1e-4

#: Byte classes of a word's shape: capitals, small letters (with all non-ASCII), digits, others as they are.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[ord("A"):ord("Z") + 1] = ord("A")
SHAPE[ord("a"):ord("z") + 1] = ord("a")
SHAPE[128:] = ord("a")
SHAPE[ord("0"):ord("9") + 1] = ord("0")


def _shapes(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    shape = SHAPE[joined]
    keep = np.ones(len(shape), bool)
    keep[1:] = shape[1:] != shape[:-1]
    at = np.concatenate([[0], np.cumsum(keep)])
    return H.span_hashes(H.BYTE_CODES[shape[keep]], at[starts], at[ends])


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: the distinct feature slots and their values (unit length in all)."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    drop = np.uint64(64 - BITS)
    for a, b in H.chunks(raw):
        joined, starts, ends, first = H.word_spans(raw[a:b])
        words = H.span_hashes(H.BYTE_CODES[joined], starts, ends)
        shapes = _shapes(joined, starts, ends)
        slots = []
        for seed, units in ((1, words), (2, shapes)):
            slots.append(H.mix64(units + np.uint64(seed)) >> drop)
            pair = H.mix64(units[:-1] * H.BASE + units[1:] + np.uint64(seed))
            if seed == 1:
                pair[units[:-1] == units[1:]] = 3
            slots.append(H.mix64(pair) >> drop)
        for i in range(b - a):
            lo, hi = first[i], first[i + 1]
            if lo == hi:
                yield np.zeros(0, np.int64), np.zeros(0)
                continue
            own = np.concatenate([slots[0][lo:hi], slots[1][lo:hi - 1], slots[2][lo:hi], slots[3][lo:hi - 1]]).astype(np.int64)
            slot, count = np.unique(own, return_counts=True)
            yield slot, count / np.sqrt((count * count).sum())


def ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int) -> np.ndarray:
    """Weights (the bias last) after `passes` rounds of FTRL-proximal updates."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - L1, 0) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    rows = [(np.append(i, 1 << BITS), np.append(x, 1.0)) for i, x in rows]
    for _ in range(passes):
        for (i, x), y in zip(rows, labels):
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, shards: int = SHARDS, passes: int = PASSES,
          text: str = "text", label: str = "label", key: str = "doc_id") -> np.ndarray:
    """Fit the weights on at most `max_rows` of the documents that `labels` has, chosen by a hash of the key."""

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "label", "text"])
        w = ftrl(list(features(rows["text"].tolist())), rows["label"].to_numpy(float), passes)
        return pd.DataFrame({"n": [len(rows)], "weights": [w.astype(np.float32).tobytes()]})

    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).filter("key IS NOT NULL AND label IS NOT NULL")
    order = F.xxhash64("key", F.lit(7))
    sample = known.join(texts.select("key"), "key", "left_semi").select("key", "label", order.alias("order")).orderBy("order", "label").limit(max_rows)
    # The sample's keys are few by its bound, so the texts are found where they lie.
    chosen = texts.join(F.broadcast(sample), "key").withColumn("shard", F.pmod("order", F.lit(shards)))
    got = chosen.repartitionByRange(shards, "shard").groupBy("shard").applyInPandas(learn, "n long, weights binary").collect()
    if not got:
        return np.zeros((1 << BITS) + 1, np.float32)
    vectors = np.stack([np.frombuffer(r["weights"], np.float32) for r in got])
    return np.average(vectors, axis=0, weights=[r["n"] for r in got]).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """`docs` without its text column, plus `score` (0 to 1; higher: label 1 likelier)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)
    kept = [c for c in docs.columns if c not in (text, "score")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for batch in batches:
            margin = np.array([w[i] @ x for i, x in features(batch.column("_text").to_pylist())], float) + float(w[-1])
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(1 / (1 + np.exp(-margin)))], kept + ["score"])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("string").alias("_text"))
    return rows.mapInArrow(apply, rows.drop("_text").withColumn("score", F.lit(0.0).cast("double")).schema)

"""Near-duplicate documents by MinHash.

1. Sketch. Each text becomes a set of word shingles; universal hash functions give
   its signature (the minimum of each function over the set), and the signature is
   cut into bands.
2. Texts with the same set are one class from here on, whatever their number.
3. Classes that share a band are candidates. Connected components of "shares a
   band" split the candidates into families.
4. Inside a family, signatures are compared first; pairs whose estimated
   similarity could reach the threshold are confirmed on the full sets. A large
   family is cut into blocks, and each pair of blocks is one bounded piece of work.
   Where that would copy more texts, as in long chains of texts that only resemble
   their neighbours, it is compared band by band instead: the texts that share a
   band are a family of their own. A piece returns only the links that join
   something new, never all pairs.
5. Connected components of the confirmed links are the near-duplicate groups.

With 40 bands of 7, two sets at a similarity of 0.85 share no band with a
probability of 2e-7; at 0.8 it is 7e-5, at 0.9 below 1e-11. A signature estimate
misses the margin below the threshold about as rarely.

Defined results: a text without words has an empty set, links with nothing and is
kept. A text with fewer words than a shingle is one shingle. Repeated rows and
equal texts fall in one group. Rows with a NULL key take no part in links and
have no group. Other columns are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galphot.llm import texthash as H
from galphot.llm.components import connected_components, stored
from galphot.session import ship_package

BANDS, ROWS = 40, 7
#: Bounds of one block of a large family: documents, and shingles over all of them.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_000_000
#: So few texts are compared on their full sets at once, without signatures.
FEW = 6
#: Standard errors of the signature estimate below the threshold that are still confirmed.
MARGIN = 5.5

_rng = np.random.default_rng(20240521)
FACTORS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
OFFSETS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a non-empty set."""
    low = np.full(len(FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(x), 1024):
        values = np.multiply.outer(FACTORS, x[a:a + 1024])
        values += OFFSETS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
    return low


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    rows = sig.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for j in range(ROWS):
        key = H.mix64(key * H.BASE + rows[:, j])
    return key.view(np.int64)


def sketches(docs: DataFrame, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, n_shingles, two hashes of its whole set (NULL if empty), band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, bands = [], [], [], []
            for s in H.shingle_sets(batch.column(1).to_pylist(), words):
                sizes.append(len(s))
                if len(s):
                    one.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                    two.append(int(np.bitwise_xor.reduce(H.mix64(s + H.BASE)).view(np.int64)))
                    bands.append(band_keys(signature(s)))
                else:
                    one.append(None)
                    two.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_a", "set_b", "bands"])

    ship_package(docs.sparkSession)
    return docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        sketch, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def _blocks(n: str, shingles: str) -> Column:
    """Into how many blocks a family of `n` texts with so many shingles is cut."""
    return F.greatest(F.ceil(F.expr(n) / BLOCK_DOCS), F.ceil(F.expr(shingles) / BLOCK_SHINGLES))


def _dealt(members: DataFrame) -> DataFrame:
    return members.select("id", "family", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), "blocks")


def families(classes: DataFrame) -> DataFrame:
    """(id, family, block, blocks) of every class that shares a band with another.

    A class is in one family, or in several where a large family is compared band by band.
    """
    rows = classes.select("id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    links = rows.join(shared, "band").filter("id != first").select("id", "first").distinct()
    members = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("family")).join(
        classes.select("id", "n_shingles"), "id")
    size = members.groupBy("family").agg(F.count("*").alias("n"), _blocks("count(*)", "sum(n_shingles)").alias("blocks"))
    members = stored(members.join(size, "family"), "near-dup")
    large = members.filter("blocks > 1")
    if large.isEmpty():
        return _dealt(members)
    by_band = stored(band_families(large.join(classes.select("id", "bands"), "id")), "near-dup")
    cheaper = by_band.groupBy("family").agg(F.sum("blocks").alias("copies")).join(
        large.select("family", (F.col("n") * F.col("blocks")).alias("in_blocks")).distinct(), "family").filter("copies < in_blocks").select("family")
    return _dealt(members.join(cheaper, "family", "left_anti")).unionByName(
        _dealt(by_band.join(cheaper, "family", "left_semi").drop("family").withColumnRenamed("band", "family")))


def band_families(members: DataFrame) -> DataFrame:
    """(id, family, band, blocks): the texts of each family that share a band, once for bands shared by the same texts."""
    rows = members.select("id", "family", "n_shingles", F.explode("bands").alias("band"))
    shared = rows.groupBy("family", "band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"), F.sum("id").alias("ids"), _blocks("count(*)", "sum(n_shingles)").alias("blocks")).filter("n > 1")
    once = shared.groupBy("family", "n", "who", "ids").agg(F.min("band").alias("band"), F.first("blocks").alias("blocks"))
    return rows.select("id", "family", "band").join(once.select("family", "band", "blocks"), ["family", "band"])


def new_links(ids: list[int], sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the given documents into their groups, each confirmed on full sets.

    `sides` is 0 or 1: with both present, only pairs across are compared. A
    document is not compared with those it is already joined to.
    """
    n = len(ids)
    sigs = np.stack([signature(s) for s in sets]) if n > FEW else np.zeros((n, BANDS * ROWS), np.uint32)
    sizes = np.array([len(s) for s in sets])
    t = percent / 100
    least = t - MARGIN * np.sqrt(t * (1 - t) / sigs.shape[1])
    group = np.arange(n)
    across = len(set(sides.tolist())) == 2
    links = []
    for i in range(n - 1):
        other = np.arange(i + 1, n)
        fits = (group[other] != group[i]) & (np.minimum(sizes[other], sizes[i]) * 100 >= percent * np.maximum(sizes[other], sizes[i]))
        if across:
            fits &= sides[other] != sides[i]
        other = other[fits]
        if len(other):
            other = other[(sigs[other] == sigs[i]).mean(axis=1) >= least]
        if not len(other):
            continue
        every = np.concatenate([sets[j] for j in other])
        at = np.minimum(np.searchsorted(sets[i], every), sizes[i] - 1)
        common = np.add.reduceat(sets[i][at] == every, np.cumsum([0] + [sizes[j] for j in other[:-1]]), dtype=np.int64)
        for j in other[100 * common >= percent * (sizes[i] + sizes[other] - common)]:
            if group[i] != group[j]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return links


def confirmed_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (u, v) within families. `texts`: id, text, family, block, blocks."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The rows of a piece follow each other, so one piece is held at a time."""
        held: list[tuple[int, str, int]] = []
        last = None
        links: list[tuple[int, int]] = []
        for batch in batches:
            keys = batch[["family", "low", "high"]].to_numpy()
            rows = list(zip(batch["id"].tolist(), batch["text"].tolist(), (batch["block"] != batch["low"]).tolist()))
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                if tuple(keys[a]) != last:
                    links += piece_links(held)
                    held, last = [], tuple(keys[a])
                held += rows[a:b]
            yield pd.DataFrame(links, columns=["u", "v"], dtype="int64")
            links = []
        yield pd.DataFrame(piece_links(held), columns=["u", "v"], dtype="int64")

    def piece_links(rows: list[tuple[int, str, int]]) -> list[tuple[int, int]]:
        if len(rows) < 2:
            return []
        ids, texts, sides = zip(*rows)
        return new_links(list(ids), list(H.shingle_sets(list(texts), words)), np.array(sides, dtype=int), percent)

    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    pieces = texts.withColumn("other", other).select(
        "id", "text", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    keys = ["family", "low", "high"]
    return pieces.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of `docs`.

    Two documents are linked if 100 * shared shingles >= percent * shingles of
    either. `component_id` is the smallest id reachable over links; `kept` marks
    the document with that id.
    """
    sketch = stored(sketches(docs, words, key, text), "near-dup")
    classes = stored(
        sketch.filter("set_a IS NOT NULL AND id IS NOT NULL").groupBy("set_a", "set_b")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "near-dup")
    family = families(classes)
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text")).join(family, "id").dropDuplicates(["id", "family"])
    groups = connected_components(confirmed_links(texts, words, percent))
    named = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set_a", "set_b", F.coalesce("component", "id").alias("component"))
    return sketch.drop("bands").join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))

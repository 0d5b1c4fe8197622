"""Exact duplicates, hard negatives and whitening against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from galphot.llm import exact_dedup, hard_negatives, queries, whitening
from galphot.session import fresh_dir

VECTORS = "vec_id bigint, embedding array<float>, label int, score bigint, x int"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_duplicates(texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[lower_ascii(t)].append(i)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


# ------------------------------------------------------------ exact duplicates

def test_exact_duplicates_match_brute_force(spark, sf001):
    texts = {r[0]: r[1] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    got = {r[0]: tuple(r[1:]) for r in queries.exact_duplicates(spark, sf001).collect()}
    assert got == brute_duplicates(texts)


def test_later_deliveries_meet_what_the_index_has(spark, odd_docs, no_docs):
    path = fresh_dir(spark, "index")
    first = spark.createDataFrame([(1, "Same"), (2, "sAME"), (3, None), (4, "É"), (5, "é")], "doc_id bigint, text string")
    later = spark.createDataFrame([(9, "same"), (8, ""), (7, "new"), (6, "NEW"), (None, "new"), (7, "new")], "doc_id bigint, text string")

    def kept(docs):
        return sorted(exact_dedup.find_duplicates(docs, path).select("doc_id", "keep_id", "kept").collect(), key=lambda r: (r[0] is None, r[0]))

    assert [tuple(r) for r in kept(first)] == [(1, 2, False), (2, 2, True), (3, 3, True), (4, 4, True), (5, 5, True)]
    want = [(6, 7, False), (7, 7, True), (7, 7, True), (8, 3, False), (9, 2, False), (None, 7, False)]
    assert [tuple(r) for r in kept(later)] == want
    assert [tuple(r) for r in kept(later)] == want, "a repeated delivery gives the same answer"
    assert exact_dedup.find_duplicates(no_docs, path).count() == 0
    index = exact_dedup.DigestIndex.open(spark, path)
    assert index.read().count() == 5 == index.read().select("digest").distinct().count()
    kept_docs = exact_dedup.new_documents(odd_docs, fresh_dir(spark, "index"))
    assert kept_docs.columns == odd_docs.columns and kept_docs.count() == odd_docs.select("text").na.fill("").distinct().count()


def test_the_index_is_joined_in_its_buckets(spark):
    index = exact_dedup.DigestIndex.open(spark, fresh_dir(spark, "index"))
    groups = exact_dedup.digests(spark.range(500).selectExpr("id AS doc_id", "string(id) AS text")).withColumnRenamed("id", "keep_id")
    index.add(groups)
    plan = index.read().groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan


def test_a_text_shared_by_a_third_of_all_rows(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'common', string(id)) AS text")
    found = exact_dedup.find_duplicates(docs, fresh_dir(spark, "index"))
    assert found.count() == 3000 and found.filter("kept").count() == 2001
    assert found.filter("group_size = 1000 AND keep_id = 2997").count() == 1000


# -------------------------------------------------------------- hard negatives

def brute_negatives(rows):
    """`rows`: id, vector, label."""
    usable = {}
    for i, v, label in rows:
        if label is None or v is None or any(c is None or not np.isfinite(c) for c in v):
            continue
        usable[i] = (np.floor(256 * np.array(v, dtype=np.float64)).astype(int), (label + 1) % 10 if i % 7 == 0 else label)
    out = set()
    ids = np.array(sorted(usable))
    x, labels = np.stack([usable[i][0] for i in ids]), np.array([usable[i][1] for i in ids])
    for a in ids[ids % 50 == 0]:
        scores = x @ usable[a][0]
        order = np.lexsort((ids, -scores))
        own = labels == usable[a][1]
        for p in [j for j in order if own[j] and ids[j] != a][:5]:
            fits = [j for j in order if not own[j] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            out |= {(a, ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(fits)}
    return {tuple(int(v) for v in r) for r in out}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_hard_negatives_match_brute_force(spark, request, folder, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP", 4)
    monkeypatch.setattr(hard_negatives, "TASK_ROWS", 100)
    path = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    got = queries.mined_negatives(spark, path).collect()
    assert {tuple(r) for r in got} == brute_negatives(rows) and len(got) == len({tuple(r) for r in got}) > 0


def odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(c) for c in rng.normal(size=6)], i % 3, 0, 0) for i in range(200)]
    rows += [(200 + i, [1.0, 2.0, 0.0, 0.0, 1.0, 0.5], i % 2, 0, 0) for i in range(60)]  # ties
    rows += [(300, None, 1, 0, 0), (301, [], 1, 0, 0), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, 0, 0), (303, [float("nan")] * 6, 1, 0, 0),
             (304, [float("inf")] * 6, 1, 0, 0), (305, [1.0, 1.0], 1, 0, 0)]
    return spark.createDataFrame(rows, VECTORS)


def test_hard_negatives_of_ties_and_unusable_vectors(spark):
    rows = odd_vectors(spark)
    got = hard_negatives.hard_negatives(rows.unionByName(rows.filter("vec_id < 100")), F_id_fifty(), label="label").collect()
    usable = [(r["vec_id"], r["embedding"], r["label"]) for r in rows.filter("vec_id < 300").collect()]
    want = brute_negatives([(i, v, (label - 1) % 10 if i % 7 == 0 else label) for i, v, label in usable])
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert hard_negatives.hard_negatives(rows.filter("false"), F_id_fifty()).count() == 0
    assert hard_negatives.hard_negatives(rows.filter("label = 1"), F_id_fifty()).count() == 0


def F_id_fifty():
    from pyspark.sql import functions as F

    return F.col("id") % 50 == 0


def test_large_components_stay_exact(spark):
    rows = spark.createDataFrame([(i, [float(3_000_000 + i), float(i % 7)], i % 2, 0, 0) for i in range(120)], VECTORS)
    got = hard_negatives.hard_negatives(rows, F_id_fifty(), scale=1, percent=(50, 100)).collect()
    x = {i: (3_000_000 + i, i % 7) for i in range(120)}
    assert got and all(r["negative_score"] == sum(a * b for a, b in zip(x[r["anchor_id"]], x[r["negative_id"]])) for r in got)


# ------------------------------------------------------------------- whitening

def check_whitening(rows, vectors):
    """Query results against NumPy over the usable vectors, by id."""
    ids = sorted(vectors)
    x = np.floor(1024 * np.array([vectors[i] for i in ids], dtype=np.float64)).astype(np.int64) + 100000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    white = centred @ basis[:, :8] / np.sqrt(values[:8])
    got = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(got) == len(rows) == n * min(8, x.shape[1])
    for c in range(min(8, x.shape[1])):
        mine = np.array([got[i, c + 1]["whitened"] for i in ids])
        np.testing.assert_allclose(mine * np.sign(mine @ white[:, c]), white[:, c], atol=1e-8)
        assert got[ids[0], c + 1]["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-10)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in zip(ids, x)}
    assert all(r["n"] == n and r["deviation"] == exact[r["vec_id"]] and r["identity_error"] < 1e-6 for r in rows)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_whitening_matches_numpy(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{path}/embeddings.parquet").collect()
    usable = {r["vec_id"]: r["embedding"] for r in rows if r["embedding"] is not None and all(c is not None and np.isfinite(c) for c in r["embedding"])}
    check_whitening(queries.whitened_embeddings(spark, path).collect(), usable)


def test_whitening_of_unusable_and_equal_vectors(spark):
    rows = odd_vectors(spark)
    got = whitening.whitened_vectors(rows).withColumnRenamed("id", "vec_id").collect()
    check_whitening(got, {r["vec_id"]: r["embedding"] for r in rows.filter("vec_id < 300").collect()})
    assert whitening.whitened_vectors(rows.filter("false")).count() == 0
    flat = whitening.whitened_vectors(rows.filter("vec_id BETWEEN 200 AND 259")).collect()
    assert len(flat) == 360 and all(r["whitened"] is None and r["deviation"] == 0 for r in flat)


def test_rank_one_updates_follow_the_scatter():
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(400, 9)) * 100)
    rows[::3], rows[:, 4] = rows[0], 7  # equal rows, and a direction without variance
    for step in (1, 37, 400):
        s = whitening.Spectrum.empty(9)
        for a in range(0, 400, step):
            part = whitening.Spectrum.empty(9)
            part.add_rows(rows[a:a + step])
            s.add_spectrum(part)
        centred = rows - rows.mean(0)
        np.testing.assert_allclose((s.vectors * s.values) @ s.vectors.T, centred.T @ centred, atol=1e-6)
        np.testing.assert_allclose(s.vectors.T @ s.vectors, np.eye(9), atol=1e-12)
        assert s.n == 400 and (np.diff(s.values) >= 0).all()

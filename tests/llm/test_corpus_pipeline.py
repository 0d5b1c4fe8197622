"""The whole pipeline over a table that the test builds."""

from __future__ import annotations

import corpus_pipeline
from .test_text_operators import edited_copies


def test_one_of_many_copies_reaches_the_mix(spark, tmp_path):
    body = "\n".join(" ".join(f"copied{k}x{j}" for j in range(9)) for k in range(8))
    own = lambda i: " ".join(f"own{i}x{j}" for j in range(40))
    header = "\n".join(f"standing header line {k}" for k in range(30))
    rows = [(i, f"title {i}\n{body}", "a") for i in range(40)]
    rows += edited_copies(100, 40)
    rows += [(200 + i, f"{header}\n{own(i)}", "b") for i in range(40)]
    rows += [(300, own(300), "b")] * 2 + [(301, None, None), (302, "", "b")]
    docs = spark.createDataFrame([(*r, "en", len(r[1] or "")) for r in rows], "doc_id bigint, text string, source string, lang string, n_chars bigint")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    work = docs
    for name, stage in corpus_pipeline.STAGES[:2]:
        work = stage(spark, work, str(tmp_path)).cache()
        assert work.columns == docs.columns
    kept = [r["doc_id"] for r in work.collect()]
    assert len(kept) == len(set(kept))
    assert sum(i < 40 for i in kept) == 1 == sum(100 <= i < 140 for i in kept)
    assert {i for i in kept if i >= 200} == {*range(200, 240), 300}
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in tokens.collect()} <= set(kept)
    assert tokens.filter("n_tokens = 0 OR size(token_ids) != n_tokens").count() == 0

"""Stages of the corpus pipeline, on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import words


def test_each_group_of_near_copies_keeps_one_row(spark):
    a, b, c, d, e = (" ".join(words(seed, 60)) for seed in range(700, 705))
    rows = [(None, a), (None, b), (None, a), (1, c), (1, d), (2, c), (2, e), (None, e), (1, c), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], "doc_id long, text string, lang string")
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted([(None, a), (None, b), (1, c), (1, d), (2, e), (3, None)], key=repr)


def test_own_columns_survive_every_stage(spark, medium_dir, tmp_path):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    own = {"text_hash": F.concat(F.lit("h"), "doc_id"), "score": F.col("doc_id") * 2, "n_words": F.lit("many")}
    docs.withColumns(own).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{medium_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    rows = found.collect()
    assert set(docs.columns) | set(own) <= set(found.columns) and 100 < len(rows) < docs.count()
    assert all((r.text_hash, r.score, r.n_words) == (f"h{r.doc_id}", 2 * r.doc_id, "many") and r.rate >= 0 for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)

"""The pipeline from raw documents to packed sequences, on the smallest tables."""

import os

import corpus_pipeline
import pytest


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_columns_and_take_effect(spark, data_root, tmp_path, name):
    base = os.path.join(data_root, name)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = [{r["doc_id"] for r in docs.select("doc_id").collect()}]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, base)
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert kept[-1] <= kept[-2]
    assert len(kept[0]) > len(kept[2]) > 0.5 * len(kept[0])
    assert docs.where("text like '%[EMAIL]%' or text like '%[PHONE]%'").count() > 0
    packed = corpus_pipeline.run(spark, base)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == kept[-1]

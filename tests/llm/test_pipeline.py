from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_pass_documents_on(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        assert docs.columns == columns
        assert before * 0.8 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0

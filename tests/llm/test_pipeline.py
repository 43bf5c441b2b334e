"""The corpus pipeline over the given tables: each stage keeps what it should."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf0001, scratch):
    docs = corpus_pipeline.table(spark, sf0001, "documents")
    columns, count = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept = docs.count()
        assert 0.5 * count < kept <= count, name
        count = kept
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
    assert docs.where("samples is null").count() <= 0.1 * count


def test_empty_documents_pass_through(spark, sf0001):
    docs = corpus_pipeline.table(spark, sf0001, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0, name


def test_repeated_rows_and_columns_with_any_name(spark, sf0001, scratch):
    """Made-up copies, nulls, and columns that have names of the stages' own."""
    docs = corpus_pipeline.table(spark, sf0001, "documents")
    for name in ("score", "spans", "n_removed", "carried", "frequent", "component_id", "n_hit", "keys", "samples"):
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")))
    odd = docs.where("doc_id < 2").withColumns({"doc_id": F.col("doc_id") + 10**6, "text": F.lit(None).cast("string")})
    docs = docs.union(docs.where("doc_id < 9")).union(odd).union(odd)
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf0001).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns, name
        assert docs.where("score != concat('score of ', doc_id % 1000000) or carried != concat('carried of ', doc_id % 1000000)").count() == 0, name
    kept = [r.doc_id for r in docs.select("doc_id").collect()]
    assert len(kept) == len(set(kept)) and set(kept) <= ids and {10**6, 10**6 + 1} <= set(kept)

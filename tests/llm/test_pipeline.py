"""The chain from raw documents to packed sequences."""

import corpus_pipeline
from gridflow.llm import contamination


def test_all_stages(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, ids = docs, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, folder), "test")
        left = {r["doc_id"] for r in kept.select("doc_id").collect()}
        assert kept.columns == docs.columns and left <= ids and left, name
        ids = left
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == ids
    full = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in full) <= 2048


def test_no_documents(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name


def test_batches_without_a_sampled_text(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    item = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(i, item if i == 7 else f"other text {i}") for i in range(40)], "doc_id long, text string")
    found = contamination.contaminated_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r["doc_id"] for r in found.where("size(matches) > 0").collect()] == [7]

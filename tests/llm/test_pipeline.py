import corpus_pipeline
from tests.conftest import scale_dir
from tests.llm.conftest import SCHEMA


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, odd_documents):
    root = scale_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.columns == docs.columns and 0 < kept.count() <= before, name
        docs, before = kept, kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == before


def test_odd_rows_and_empty_tables_pass_every_stage(spark, odd_documents):
    root = scale_dir("sf0.001")
    for rows in (odd_documents, spark.createDataFrame([], SCHEMA)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows, root).write.format("noop").mode("overwrite").save()

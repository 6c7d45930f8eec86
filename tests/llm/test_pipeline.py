"""The corpus pipeline, stage by stage, on small tables."""

import corpus_pipeline
from tests.llm.rows import documents, odd_documents, with_clashes


def test_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= 3 * rows, name


def test_pipeline_packs_the_corpus(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    assert found.count() > 0 and found.where("size(input_ids) > 1024").count() == 0


def test_stages_take_odd_and_empty_tables(spark, small_dir):
    for docs in (with_clashes(odd_documents(spark)), documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, small_dir).count() >= 0

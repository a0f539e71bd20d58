import corpus_pipeline

from sylvan.llm.rows import stored


def test_stages_keep_columns_and_act(spark, sf0001, folder):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.count(), stored(stage(spark, docs, sf0001), folder, name)
        assert docs.columns[:len(columns)] == columns
        assert 0 < docs.count() <= before
        assert docs.select("doc_id").distinct().count() == docs.count()
    assert docs.columns == [*columns, "taken", "finish"]


def test_stages_take_empty_and_odd_tables(spark, docs, sf0001, folder):
    odd = docs((1, None, "en", None), (None, "the same words are here now", "en", "a"), (None, "the same words are here now", "en", "a"), (3, "", None, "b"))
    for name, stage in corpus_pipeline.STAGES:
        assert stored(stage(spark, docs(), sf0001), folder, f"{name}-empty").count() == 0
        assert stored(stage(spark, odd, sf0001), folder, f"{name}-odd").count() > 0

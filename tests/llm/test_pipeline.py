"""The stages from documents to sequences on a small table."""

import corpus_pipeline


def test_stages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "pipeline")
        assert docs.columns == columns
        after = docs.count()
        assert 0.5 * before < after <= before, name
        before = after
    assert not docs.where(r"text rlike '[a-z0-9]@[a-z0-9]+\\.[a-z]'").count()
    packed = corpus_pipeline.pack_tokens(spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == after


def test_empty(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
    assert docs.count() == 0


def test_columns_named_like_results_stay(spark, small_dir):
    names = ("score", "n_words", "counts", "repeats", "kept")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("*", *(f"'own' as {n}" for n in names))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_passing):
        docs = stage(spark, docs, small_dir)
        assert docs.select(*names).distinct().collect() == [("own",) * 5]

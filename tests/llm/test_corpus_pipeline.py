import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    copy = docs.where("doc_id = 1").selectExpr("doc_id + 1000000 as doc_id", "text", "lang", "source", "n_chars")
    empty = docs.limit(2).selectExpr("doc_id + 2000000 as doc_id", "cast(null as string) text", "lang", "source", "n_chars")
    docs = docs.union(copy).union(empty)
    before = {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    after = {r[0] for r in docs.select("doc_id").collect()}
    assert after < before and 1 in after and not any(i >= 1_000_000 for i in after)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == after


def test_a_table_without_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

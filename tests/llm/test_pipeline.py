import corpus_pipeline


def test_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
    found = corpus_pipeline.run(spark, folder)
    assert 0 < found.count() < docs.count() and found.filter("not intact").isEmpty()


def test_short_benchmark_items_drop_only_what_they_make_up(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    items = [(1, "Paris"), (2, "the river runs north"), (3, f"{passage} eleven")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["We went to Paris in spring.", "Paris!", "Here the river runs north.", "They say that the river runs north of here.",
             f"Before it {passage} and much more after it, " + "word " * 50, "Paris " + "word " * 50, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5, 6, 7]

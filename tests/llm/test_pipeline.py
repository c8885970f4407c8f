"""The stages over whole sample documents."""

import corpus_pipeline


def test_copies_from_a_similarity_of_four_fifths_go(spark):
    """Runs of numbers that share 82 of 100 windows (made up for the test)."""
    texts = [" ".join(map(str, range(k, k + 95))) for k in (0, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [0]


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.5 * kept[0]
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == kept[-1]

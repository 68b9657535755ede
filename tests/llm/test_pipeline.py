"""The corpus pipeline from documents to tokens."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_tokens(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
    done = corpus_pipeline.run(spark, sf0001)
    assert done.columns == ["doc_id", "source", "tokens"] and done.where("size(tokens) > 0").count() == done.count() > 0


def test_stages_take_odd_and_empty_tables(spark, sf0001):
    """Null columns and ids, empty and long texts, repeated rows, and columns named like those that the stages add."""
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    text = docs.where("n_chars > 2000").first()["text"]
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, ""), (5, text * 50), (6, " \n\n ")]
    odd = spark.createDataFrame([(i, t, None, None, None, 7, "own") for i, t in rows],
                                ", ".join(f"{n} {t}" for n, t in docs.dtypes) + ", size int, component_id string")
    for name, stage in corpus_pipeline.STAGES:
        for given in (odd, odd.limit(0)):
            done = stage(spark, given, sf0001)
            assert name == "tokens" or done.columns == odd.columns
            found = done.collect()
            assert given is odd or not found
            assert given is not odd or found

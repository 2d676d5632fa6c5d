"""Stages of the corpus pipeline on small rows that the tests make up."""

import corpus_pipeline


def test_one_row_stays_of_every_family(spark):
    copied, unique, again, unnamed = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, copied), (2, copied), (2, unique), (3, again), (3, again),
            (None, unnamed), (None, unnamed), (None, copied), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_family(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, copied), (2, unique), (3, again), (None, unnamed), (4, None), (5, "")], key=str)

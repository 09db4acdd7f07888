"""Stages of the corpus pipeline on rows with missing and repeated ids."""

import corpus_pipeline


def test_one_row_of_each_group_stays_also_without_ids(spark):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    rows = [(None, text(0)), (None, text(1)), (None, text(1) + " more"), (None, text(2)), (7, text(2)), (5, text(2)), (8, text(3)), (8, text(4)), (8, text(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.split()[0]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, "w0x0"), (None, "w1x0"), (5, "w2x0"), (8, "w3x0"), (8, "w4x0")]

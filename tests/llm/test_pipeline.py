"""The whole pipeline over a small table with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert tokens.count() == sizes[4]


def test_missing_and_repeated_ids(spark, odd_dir):
    """Each document stays once, whatever its id."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("row_key", F.lit("x"))
    known = [s(spark, docs, odd_dir) for _, s in corpus_pipeline.STAGES[:2]]
    texts = [r.text for r in known[0].intersect(known[1]).orderBy("doc_id").limit(6).collect()]
    # made up: two rows without an id, two different ones with the same, and a repeated row
    ids = [None, None, 5, 5, 7, 8]
    odd = [(i, t, "en", "web", len(t), "y") for i, t in zip(ids, texts)]
    docs = spark.createDataFrame([*odd, odd[4], odd[0]], "doc_id long, text string, lang string, source string, n_chars long, row_key string")
    good = corpus_pipeline.drop_near_duplicates(spark, docs, odd_dir)
    assert sorted(map(str, good.collect())) == sorted(map(str, docs.distinct().collect()))
    left = corpus_pipeline.drop_repeated_text(spark, good, odd_dir)
    assert left.columns == docs.columns and sorted(str(r.doc_id) for r in left.collect()) == sorted(map(str, ids))
    judged = corpus_pipeline.drop_low_quality(spark, docs, odd_dir)
    assert judged.count() in range(docs.count() + 1) and judged.exceptAll(docs).count() == 0


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

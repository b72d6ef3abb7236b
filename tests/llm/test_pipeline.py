"""The corpus pipeline on the smallest tables and on tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_keeps_columns_and_clean_documents(spark, data_root, folder, tmp_path):
    source = str(data_root / folder)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, source).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        assert i == 4 or docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[0] / 2 and counts[4] == counts[5] > 0


def test_rows_without_an_id_and_texts_that_share_one_stay(spark, sf0001, tmp_path):
    """The added rows are made up for the test."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rng, words = random.Random(5), "river stone garden window morning letter silver market winter bridge candle forest".split()
    texts = [" ".join(w + rng.choice("aeiou") for w in rng.choices(words, k=80)) + "." for _ in range(6)]
    added = spark.createDataFrame([(i, t) for i, t in zip([None, None, None, 10 ** 9, 10 ** 9, 10 ** 9], texts)], "doc_id long, text string")
    rows = docs.limit(0).unionByName(added, allowMissingColumns=True)
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[1:3]):
        stage(spark, rows, sf0001).write.parquet(str(tmp_path / str(i)))
        rows = spark.read.parquet(str(tmp_path / str(i)))
    assert sorted(r.text for r in rows.collect()) == sorted(texts)
    corpus_pipeline.select_quality(spark, docs.unionByName(added, allowMissingColumns=True), sf0001).write.parquet(str(tmp_path / "all"))
    kept = spark.read.parquet(str(tmp_path / "all"))
    assert kept.where("doc_id is null").count() > 0
    mixed = corpus_pipeline.mix_by_weight(spark, rows.withColumn("source", F.lit("web")), sf0001)
    assert {r.text for r in mixed.collect()} == set(texts)

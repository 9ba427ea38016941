"""Held-out accuracy of the trained models, and odd rows; all texts are made up, as are the insults."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.llm import common, languages, quality, toxicity
from tessera.session import read_table

ODD = [(1, None), (2, ""), (3, " \n\n "), (4, "12 34 !!"), (5, "word " * 20000), (5, "word " * 20000)]


def _tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def _accuracy(scored, labels, name):
    return scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(name)).cast("int"))).first()[0]


def test_toxicity(spark, data_root):
    docs, labels = _tables(spark, data_root)
    assert _accuracy(toxicity.score_documents(docs, labels), labels, "toxic") > 0.97
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_documents(odd, labels.limit(0)).collect()] == [0] * len(ODD)


def test_segments_are_the_best_ones():
    import numpy as np

    rng = np.random.default_rng(1)
    for _ in range(200):
        scores = rng.integers(-4, 5, 12).astype(float)
        best = max((scores[i:j].sum() for i in range(12) for j in range(i + 1, 13)), default=0)
        assert max((s.score for s in toxicity.best_segments(scores)), default=0) == max(best, 0)


def test_quality(spark, data_root):
    docs, labels = _tables(spark, data_root)
    assert _accuracy(quality.score_documents(docs, labels), labels, "quality") > 0.97
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    assert odd.select(quality.quality(F.col("text"), quality.train(docs, labels)).alias("s")).where("s between 0 and 1").count() == len(ODD)
    assert quality.score_documents(odd, labels.limit(0)).count() == len(ODD)


def test_language(spark, data_root):
    docs, _ = _tables(spark, data_root)
    found = languages.identify_documents(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    judged = odd.select("doc_id", languages.language(F.col("text"), languages.train(docs)).alias("found")).select("doc_id", "found.*").collect()
    assert [r.lang == "und" for r in judged] == [True] * 4 + [False] * 2


def test_samples_of_very_large_tables_are_not_empty(spark):
    ids = spark.range(20_000_000)
    assert 2 <= ids.where(common.sampled(F.col("id"), 5e-7)).count() <= 30
    assert ids.limit(1000).where(common.sampled(F.col("id"), 1.0)).count() == 1000

"""Every pipeline stage on odd rows, and the whole pipeline on delivered documents; odd texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.session import read_table

TEXT = "The old mill by the river was closed for the winter, and nobody in the village had the key to it."
ODD = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \n ", None, None), (4, "12 34 !!", "en", "a"),
    (5, TEXT, "en", "a"), (5, TEXT, "en", "a"), (6, TEXT.upper(), "en", "b"), (7, "word " * 200_000, "en", "b"),
    (None, TEXT, "en", "a"), (None, None, None, None),
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Documents whose extra columns have names that stages use for their own."""
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string")
    extra = ["score", "toxic", "fp", "node", "component_id", "item_id", "shingles", "token_ids", "size", "start", "found"]
    return docs.withColumns({name: F.lit("extra") for name in extra})


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_a_stage_takes_odd_rows_and_empty_tables(spark, data_root, odd_documents, name, stage):
    tables = os.path.join(data_root, "sf0.001")
    found = stage(spark, odd_documents, tables)
    ids = sorted(r.doc_id for r in found.select("doc_id").collect() if r.doc_id is not None)
    expected = {
        "toxicity": [1, 2, 3, 4, 5, 5, 6, 7],
        "language": [5, 5, 6, 7],
        "near_duplicates": [1, 4, 5, 7],
        "decontamination": [1, 2, 3, 4, 5, 5, 6, 7],
        "encoding": [1, 2, 3, 4, 5, 5, 6, 7],
    }
    assert ids == expected[name]
    if name != "encoding":
        assert found.columns == odd_documents.columns
    assert stage(spark, odd_documents.limit(0), tables).count() == 0


def test_documents_stay_where_no_language_can_be_learnt(spark, data_root, odd_documents):
    unmarked = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.drop_unclear_language(spark, unmarked, data_root).count() == len(ODD)


def test_the_pipeline_rejects_toxic_documents_and_keeps_clean_ones(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    share = lambda rows, toxic: rows.join(labels.where(F.col("toxic") == toxic), "doc_id").count() / labels.where(F.col("toxic") == toxic).count()
    judged = corpus_pipeline.drop_toxic(spark, documents, tables)
    assert share(judged, 0) >= 0.99 * share(documents, 0)
    kept = corpus_pipeline.run(spark, tables)
    assert 0 < kept.count() == kept.select("doc_id").distinct().count()
    # A few documents are marked toxic without holding an insult.
    assert share(kept, 1) <= 0.1
    assert kept.where("not restored").count() == 0

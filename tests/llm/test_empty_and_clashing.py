"""Empty tables give empty results, and columns named like an operator's own change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.llm import embeddings, languages, pieces, quality, token_counts, toxicity, url_rules

GOOD, BAD = "A calm and even line of plain prose.\n" * 4, "BUY!!! $$$ 1111 <<<>>>\n" * 4


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(i, GOOD if i % 2 else BAD, "en" if i % 2 else "de") for i in range(60)], "doc_id long, text string, lang string")


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(60)], "doc_id long, quality int, toxic int")


def _same(operator, table, clashing: list[str]) -> None:
    """``operator`` gives no rows for an empty table, and the same with columns it uses itself."""
    plain = operator(table)
    assert plain.count() and operator(table.limit(0)).count() == 0
    extra = operator(table.withColumns({name: F.lit("x") for name in clashing}))
    assert sorted(map(str, extra.select(plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_models(documents, labels):
    own = ["score", "held_out", "predicted", "quality", "toxic", "features", "label", "n"]
    _same(lambda d: quality.score_documents(d, labels), documents, own)
    _same(lambda d: toxicity.score_documents(d, labels).select("doc_id", "held_out", "score", "predicted"), documents, own)
    _same(languages.identify_documents, documents, [*own, "lang_pred", "found"])


def test_vectors(spark):
    rows = [(i, "a", [1.0, 0.001 * i]) for i in range(9)] + [(9, "b", [1.0, 0.0]), (10, None, [1.0, 0.0]), (11, "a", None)]
    table = spark.createDataFrame(rows, "vec_id long, label string, embedding array<float>")
    _same(embeddings.near_duplicate_vectors, table, ["n_links", "component_id", "kept", "shard", "copies", "ids", "node"])


def test_urls_and_token_counts(spark, documents):
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, None)], "page_id long, url string")
    _same(lambda p: url_rules.judge_urls(p, rules), pages, ["host", "path", "rule", "verdict", "key", "stack"])
    vocabulary = pieces.load_vocabulary()
    _same(lambda d: token_counts.count_tokens(d, vocabulary), documents, ["n_bytes", "n_tokens", "over_limit"])

"""Tokens against the model's own library, and exact round trips; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm import piece_encoding, pieces, token_counts

ODD_TEXTS = [None, "", " ", "  two  spaces ", "line\nbreaks\n\n\ttabs", "ﬁ ½ 漢字 😀 \u0000 é", "▁mark▁", "<s> </s> <unk>", "a" * 5000, "the " * 3000, "the " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _random_texts(n: int) -> list[str]:
    letters = random.Random(5)
    return ["".join(letters.choice(" ▁\n\tabcdethe  éßñ漢😀<s>.,") for _ in range(letters.randint(0, 40))) for _ in range(n)]


def test_ids_and_counts_equal_the_library(vocabulary, library):
    texts = _random_texts(3000) + [t or "" for t in ODD_TEXTS]
    expected = library.encode(texts)
    encoder = piece_encoding.WordEncoder(piece_encoding.PieceTables(vocabulary))
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    counts = token_counts.WordCounts(vocabulary.ranks)
    assert [sum(counts[w] for w in pieces.words_of(t)) for t in texts] == [len(ids) for ids in expected]


def test_encoding_and_counting_keep_every_row(spark, vocabulary):
    rows = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, token_ids string")
    encoded = piece_encoding.encode_documents(rows, vocabulary)
    assert encoded.count() == len(ODD_TEXTS) and encoded.where("not restored").count() == 0
    decoded = encoded.select(piece_encoding.decode(F.col("token_ids"), vocabulary).alias("text"))
    assert sorted(r.text for r in decoded.collect()) == sorted((t or "").replace("▁", " ") for t in ODD_TEXTS)
    counts = token_counts.count_tokens(rows, vocabulary, limit=2000).collect()
    assert sorted(r.n_tokens for r in counts) == sorted(r.n_tokens for r in encoded.collect())
    assert [r.over_limit for r in counts] == [r.n_tokens > 2000 for r in counts]
    assert piece_encoding.encode_documents(rows.limit(0), vocabulary).count() == 0

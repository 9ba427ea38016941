"""Token counts of whole texts by byte-pair merging, without making any token."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.pieces import Vocabulary, load_vocabulary, words_of
from tessera.session import read_table

TOKEN_LIMIT = 4096
#: Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
POSITION = (1 << 40) - 1


def count_word(word: str, ranks: dict[str, int]) -> int:
    """Tokens of one word: its first symbols less one for each merge.

    The symbols form a linked list.  A heap holds the adjacent pairs whose union is a piece, by
    rank and then position; the lowest merges first.  ``pair`` has the rank that each symbol
    would merge at with the next one, so heap entries that a merge made stale are skipped.  A
    character without a piece counts as its UTF-8 bytes.
    """
    rank_of = ranks.get
    end = len(word)
    count = end if all(map(ranks.__contains__, word)) else sum(1 if c in ranks else len(c.encode()) for c in word)
    parts = list(word)
    pair = [rank_of(word[i : i + 2], -1) for i in range(end - 1)]
    pair.append(-1)
    heap = [rank << 40 | i for i, rank in enumerate(pair) if rank >= 0]
    heapify(heap)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    while heap:
        lowest = heappop(heap)
        left = lowest & POSITION
        if pair[left] != lowest >> 40:
            continue
        right = after[left]
        parts[left] = union = parts[left] + parts[right]
        pair[left] = pair[right] = -1
        count -= 1
        after[left] = following = after[right]
        if following < end:
            before[following] = left
            pair[left] = rank = rank_of(union + parts[following], -1)
            if rank >= 0:
                heappush(heap, rank << 40 | left)
        previous = before[left]
        if previous >= 0:
            pair[previous] = rank = rank_of(parts[previous] + union, -1)
            if rank >= 0:
                heappush(heap, rank << 40 | previous)
    return count


class WordCounts(dict):
    """Token counts by word, filled as words are asked for."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = count_word(word, self.ranks)
        return count


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """The number of tokens of a text column; 0 for null and empty texts."""
    ranks = vocabulary.ranks

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(ranks)
        for texts in batches:
            yield pd.Series([sum(map(counts.__getitem__, words_of(t))) if t else 0 for t in texts], dtype="int64")

    return counted(text)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the UTF-8 bytes and tokens of every document.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than ``limit`` tokens),
    one row per input row.  Null and empty texts have no bytes and no tokens.
    """
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, to size training batches and find texts over the context limit."""
    return count_tokens(read_table(spark, tables_dir, "documents"), load_vocabulary())

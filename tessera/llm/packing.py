"""Documents packed into few sequences by vector best-fit."""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, read_table

END_OF_DOCUMENT = bytes(4)  # token id 0, as the 32-bit number that ends each document
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
STOPS = ".,;:!?"
LAST_LATIN = "ÿ"
#: Byte-level models write bytes as characters: printable ones as they are, the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {b: 0x100 + n for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class Capacity(NamedTuple):
    """What one sequence may hold: tokens, document pieces, and attention cost (the sum of squared piece lengths)."""

    tokens: int
    documents: int
    attention: int


#: Sequences of 2048 tokens; the other two limits are those that such a sequence cannot exceed.
SEQUENCE = Capacity(2048, 2048, 2048**2)


class WordIds(dict):
    """Token ids of words, as bytes, filled as words are asked for.

    The tokenizer drops white space and never merges across it, so a text's ids are those of its
    words.  It also parts letters from the stops after them and ignores case, so fewer words need
    the library, and words of Latin letters can go to its model without being normalised first.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        library = Tokenizer.from_str(tokenizer)
        self.encode, self.merge = library.encode, library.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        stem = word.rstrip(STOPS)
        if stem != word and stem and stem[-1].isalpha() and stem[-1] <= LAST_LATIN:
            ids = self[stem] + self[word[len(stem) :]]
        elif word.isalpha() and max(word) <= LAST_LATIN:
            lower = word.lower()
            if lower != word:
                ids = self[lower]
            else:
                characters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                ids = array("I", [token.id for token in self.merge(characters)]).tobytes()
        else:
            ids = array("I", self.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The word ids of a Python worker, kept from task to task."""
    return WordIds(tokenizer)


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, read on Spark's driver; by default the word BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def cut_documents(documents: DataFrame, tokenizer: str, longest: int) -> DataFrame:
    """Tokens of all documents in pieces of ``longest`` tokens, of which a document's last may be shorter.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and the piece's place among
    those of its length (``nth``) within its partition (``part``).
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer)
        part = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = memoryview(words.of_text(text) + END_OF_DOCUMENT)
                for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                    held = ids[at : at + 4 * longest]
                    length = len(held) // 4
                    rows.append((doc_id, piece, at // 4, length, crc32(held), part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]).astype({"doc_id": batch["doc_id"].dtype})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long")


def best_fit(counts: dict[int, int], capacity: Capacity) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length, longest first, into as few sequences as best-fit finds.

    A piece goes to the open sequence that has room for it in every respect and for which the
    norm of what is then left, as shares of the capacity, is smallest; a new one opens where none
    has room.  That sequence stays the best for further pieces of the same length until it
    cannot take another, so pieces of one length and sequences of equal content are placed
    together, and the work depends on the number of lengths and not of pieces.

    Returns runs in order of length and rank: length, first rank, pieces a sequence, first
    sequence, offset of the first piece.  The next ranks follow in the same and the next sequences.
    """
    whole = np.array(capacity, np.int64)
    room, first, number = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    opened, runs = 0, []
    for length in sorted(counts, reverse=True):
        piece, rank, left = np.array([length, 1, length * length], np.int64), 0, counts[length]
        while left:
            fits = np.flatnonzero((room >= piece).all(axis=1))
            if len(fits):
                at = fits[np.argmin((((room[fits] - piece) / whole) ** 2).sum(axis=1))]
            else:
                at, needed = len(room), -(-left // int((whole // piece).min()))
                room, first, number = np.vstack([room, whole]), np.append(first, opened), np.append(number, needed)
                opened += needed
            each = min(left, int((room[at] // piece).min()))
            filled = min(int(number[at]), left // each)
            runs.append((length, rank, each, first[at], capacity.tokens - room[at, 0]))
            if filled < number[at]:
                room, first, number = np.vstack([room, room[at]]), np.append(first, first[at] + filled), np.append(number, number[at] - filled)
            room[at] -= each * piece
            number[at] = filled
            rank, left = rank + filled * each, left - filled * each
        open_ones = (room > 0).all(axis=1)
        room, first, number = room[open_ones], first[open_ones], number[open_ones]
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: Capacity = SEQUENCE) -> DataFrame:
    """Pack all documents into few sequences within ``capacity``.

    Each document is its tokens and an end token; null and empty texts are the end token alone.
    Only documents too long for a sequence are cut.  Spark's driver sees the number of pieces of
    each length and decides for ranks within a length, so it holds no more for more documents.
    Repeated rows and rows without ``doc_id`` are packed like any others; an empty table gives no rows.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset``, one row per piece.
    """
    checkpoint_root(documents.sparkSession)
    pieces = cut_documents(documents, tokenizer, min(capacity.tokens, isqrt(capacity.attention))).checkpoint()
    held = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    runs = best_fit({r.length: r.pieces for r in held.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}, capacity)
    keys = runs[:, 0] << 40 | runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        run = runs[np.searchsorted(keys, length << 40 | rank, side="right") - 1]
        sequence, nth = np.divmod(rank - run[:, 1], run[:, 2])
        return pd.DataFrame({"sequence_id": run[:, 3] + sequence, "offset": run[:, 4] + nth * length})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence and offset of every piece of all documents, for training on full sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())

"""Packed sequences against the tokenizer's library and the laws of packing; all texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing

ODD_TEXTS = [None, "", " ", "Hello, WORLD!  it's\tfine...\n\nÉté: déjà. vu", "<|endoftext|>. x <|ENDOFTEXT|>", "é İ ΟΔΟΣ. ß!", "a.b,c ''s 12.5.", "漢字。 😀!? \u001c x", "go " * 700, "go " * 700, "word, " * 1500]


@pytest.fixture(scope="module")
def tokenizer():
    return packing.tokenizer_file()


def _check(rows, texts, tokenizer, capacity):
    library = Tokenizer.from_str(tokenizer)
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert {i: sum(n for _, _, n in p) for i, p in pieces.items()} == {i: len(v) for i, v in ids.items()}
    for held in pieces.values():
        held.sort()
        assert [p for p, _, _ in held] == list(range(len(held))) and all(a + n == b for (_, a, n), (_, b, _) in zip(held, held[1:]))
    for held in sequences.values():
        held.sort()
        assert held[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(held, held[1:]))
        assert sum(n for _, n in held) <= capacity.tokens and len(held) <= capacity.documents and sum(n * n for _, n in held) <= capacity.attention
    return len(sequences), sum(len(v) for v in ids.values())


def test_pieces_fill_sequences_within_every_limit(spark, tokenizer):
    letters = random.Random(3)
    texts = ODD_TEXTS + [" ".join(letters.choice(["Tea", "is", "hot.", "née,", "(so)", "7th"]) for _ in range(letters.randint(0, 900))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    sequences, tokens = _check(packing.pack_documents(docs, tokenizer).collect(), texts, tokenizer, packing.SEQUENCE)
    assert sequences <= ceil(tokens / 2048 * 1.02)
    tight = packing.Capacity(1000, 3, 400_000)
    _check(packing.pack_documents(docs, tokenizer, tight).collect(), texts, tokenizer, tight)


def test_missing_ids_and_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([(None, "one"), (None, None), (4, "one"), (4, "one")], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer).collect()
    assert sorted((r.doc_id is None, r.length) for r in rows) == [(False, 2), (False, 2), (True, 1), (True, 2)]
    assert {r.sequence_id for r in rows} == {0} and sorted(r.offset for r in rows)[0] == 0
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def test_equal_lengths_are_placed_as_one_by_one():
    counts = {n: random.Random(n).randint(1, 9) for n in range(1, 60)}
    capacity = packing.Capacity(100, 6, 5000)
    runs = packing.best_fit(counts, capacity)
    rooms: list[np.ndarray] = []
    for length in sorted(counts, reverse=True):
        piece = np.array([length, 1, length * length])
        for _ in range(counts[length]):
            fits = [i for i, room in enumerate(rooms) if (room >= piece).all()]
            if not fits:
                rooms.append(np.array(capacity))
                fits = [len(rooms) - 1]
            best = min(fits, key=lambda i: (((rooms[i] - piece) / np.array(capacity)) ** 2).sum())
            rooms[best] = rooms[best] - piece
    used = defaultdict(int)
    for i, (length, rank, each, first, _) in enumerate(runs):
        end = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        for r in range(end - rank):
            used[first + r // each] += length
    assert sorted(used.values()) == sorted(100 - room[0] for room in rooms)


def test_word_ids_equal_the_library(tokenizer):
    library, words = Tokenizer.from_str(tokenizer), packing.WordIds(tokenizer)
    letters = random.Random(9)
    texts = ["".join(letters.choice("abcTHEing éßÀñªµÿĀ.,'!s\n\t 7<|>́") for _ in range(letters.randint(0, 40))) for _ in range(4000)]
    for text in texts:
        assert np.frombuffer(words.of_text(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids, text

"""Mined phrases against brute force; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tessera.llm import phrases


def brute_force(rows, least, best):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in f.items() if a >= least and len(key[1]) > 1}
    covered = set()
    for (lang, words), a in candidates.items():
        inner = [(lang, words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1) if j - i < len(words)]
        covered |= {key for key in inner if 100 * a >= 80 * f[key]}
    found = {}
    for (lang, words), a in candidates.items():
        if (lang, words) not in covered:
            cuts = [(2_000_000 * a // (f[lang, words[:k]] + f[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    return sorted((lang, i, p.decode(), -a, left, right, n[lang], -s) for lang, rows in found.items() for i, (s, a, p, left, right) in enumerate(sorted(rows)[:best], 1))


def _rows():
    chance = random.Random(4)
    words = ["New", "york", "CITY", "of", "the", "Über", "é", "a", "b\u001cc", " ", "漢字"]
    def text():
        return "".join(chance.choice(words) + chance.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]) for _ in range(chance.randint(0, 60)))
    rows = [(chance.choice(["en", "de", None, "und"]), text()) for _ in range(400)]
    return rows + [("en", None), ("en", ""), (None, None), ("en", " . , ")] + [("en", "the same line again")] * 40 + [("fr", "seul")]


def test_phrases_equal_brute_force(spark, monkeypatch):
    rows = _rows()
    table = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(3)
    found = phrases.mine_phrases(table, least=12, best=70)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 12, 70)
    assert phrases.mine_phrases(table.limit(0)).count() == 0


def test_long_texts_are_cut_at_stops():
    text = b"one two.three\n" * 1_000_000
    assert b"".join(phrases._slices(text)) == text and all(s.endswith(b"\n") for s in phrases._slices(text))


def test_summaries_keep_every_frequent_key():
    draws = np.random.default_rng(2).zipf(1.3, 60_000).astype(np.uint32) % 5000
    keys, numbers = np.unique(draws, return_counts=True)
    least = 40
    summary = phrases.Summary(len(draws) // least + 1)
    for part in np.array_split(draws, 50):
        k, n = np.unique(part, return_counts=True)
        summary.merge([k], [n])
        assert len(summary.keys) <= summary.capacity
    assert summary.lost < least and set(keys[numbers >= least]) <= set(summary.reaching(least))


def _rows_from_python(frame):
    """The rows that the last Python step of a query gave to Spark, once for each task that made them."""
    frame.collect()
    nodes = [frame._jdf.queryExecution().executedPlan()]
    while nodes[0].nodeName() != "MapInPandas":
        children = nodes.pop(0).children()
        nodes += [children.apply(i) for i in range(children.size())]
    return nodes[0].metrics().apply("pythonNumRowsReceived").value()


def test_each_phrase_is_spelled_out_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PARTITION_MASS", 300)
    rows = [("en", "one two three four five")] * 40 + [("de", "one two")] * 40
    table = spark.createDataFrame(rows, "lang string, text string").repartition(8)
    blocks = table.mapInPandas(phrases._blocks, phrases.BLOCK_SCHEMA).localCheckpoint()
    assert blocks.count() == 16
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = phrases.frequent_phrases(blocks, 30)
        assert _rows_from_python(found) == 5 + 4 + 3 + 2 + 3
        assert {tuple(r) for r in found.collect()} >= {("en", "two three four five", 40), ("de", "two", 40)}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")

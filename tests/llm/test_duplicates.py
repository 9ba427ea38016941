"""Near-duplicates and benchmark passages against brute force; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from tessera.llm import decontamination, embeddings, simhash
from tessera.operators import components


def _components(n: int, links: list[tuple[int, int]]) -> list[int]:
    low = list(range(n))
    while True:
        before = list(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_components_of_random_links_and_a_long_chain(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(300, 380)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: c for i, c in enumerate(_components(381, links)) if c != i}
    assert {r.node: r.component for r in found.collect()} == expected


def test_fingerprints_link_within_the_distance_even_where_crowded(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 8)
    rng = random.Random(3)
    centre = [rng.getrandbits(64) for _ in range(4)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centre for _ in range(60)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for distance in (2, 3):
        pairs = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= distance]
        links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), distance).collect()
        place = {v: i for i, v in enumerate(signed)}
        assert _components(len(values), [(place[r.a], place[r.b]) for r in links]) == _components(len(values), pairs)


def test_odd_documents_get_defined_groups(spark):
    rows = [(5, None, 1), (3, "", 2), (4, " \n ", 3), (8, "Some Words here now", 4), (7, "some words here NOW", 5), (7, "some words here NOW", 5), (9, "word " * 30000, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 3), (3, 3), (4, 3), (8, 7), (7, 7), (9, 9)}
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_unique_texts_stay_where_ids_are_missing_or_reused(spark):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(50)) for _ in range(6)]
    ids = [None, None, None, 4, 4, 5]
    rows = [*zip(ids, texts), (None, texts[0]), (4, texts[3]), (None, texts[5]), (9, texts[4])]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(zip(ids, texts))


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [words(rng.randrange(6, 60)) for _ in range(30)] + [["too", "short"]]
    docs = []
    for _ in range(80):
        passage = list(rng.choice(items))
        for _ in range(rng.randrange(3)):
            passage[rng.choice([0, -1, rng.randrange(len(passage))])] = "changed"
        docs.append(words(rng.randrange(30)) + passage + words(rng.randrange(30)))
    shingles = lambda ws: [tuple(ws[i : i + 5]) for i in range(len(ws) - 4)]
    expected = set()
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            own, all_ = Counter(shingles(item)), shingles(doc)
            for start in range(len(all_)) if own else ():
                window = Counter(all_[start : start + own.total()])
                if (window & own).total() >= 0.8 * (window | own).total():
                    expected.add((d, i))
    table = spark.createDataFrame([(i, ", ".join(d).upper(), 0) for i, d in enumerate(docs)] + [(900, None, 0), (901, "", 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(table, benchmark).collect()}
    assert found == expected and len(expected) > 20
    clean = decontamination.without_benchmark(table, benchmark)
    assert clean.columns == table.columns and clean.count() == 82 - len({d for d, _ in expected})
    assert decontamination.benchmark_passages(table, benchmark.limit(0)).count() == 0


def test_passages_whose_parts_changed_order_are_found(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(n) for n in (45, 59, 120, 300) for _ in range(3)]
    swapped = [item[len(item) // 2 :] + item[: len(item) // 2] for item in items]
    # With text on both sides, at the start and at the end of a document.
    docs = [before + passage + after for passage in swapped for before, after in ((words(40), words(40)), ([], words(40)), (words(40), []))]
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(table, benchmark).collect()}
    assert found == {(i, i // 3) for i in range(len(docs))}
    assert decontamination.without_benchmark(table, benchmark).count() == 0


def test_texts_and_items_with_missing_or_reused_ids_are_judged_apart(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(50) for _ in range(12)]
    # They share much with an item, but are not similar enough.
    close = [item[:36] + words(14) for item in items]
    text = " ".join
    docs = [(i % 3 or None, text(d)) for i, d in enumerate(items + close)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i % 2 or None, text(d)) for i, d in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(table, benchmark).collect()}
    assert found == {(i % 3 or None, i % 2 or None) for i in range(12)}
    kept = decontamination.without_benchmark(table, benchmark)
    assert sorted(r.text for r in kept.collect()) == sorted(map(text, close))


def test_vector_links_equal_brute_force_over_several_shards(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * rng.choice([0.05, 0.3])).tolist() for i in range(600)]
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v, i % 40 % 3) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf")] * 16, []]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, vectors[7], None)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), shard_vectors=80).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:600]])
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    low = _components(600, list(zip(*map(np.ndarray.tolist, np.nonzero(links)))))
    assert sum(found[i].n_links for i in range(600)) >= 0.99 * links.sum()
    assert [found[i].component_id for i in range(600)] == low
    assert all(found[r[0]].n_links == 0 and found[r[0]].kept for r in rows[600:])
    assert len(found) == len(rows)


def test_a_dense_group_of_thousands_equals_brute_force():
    rng = np.random.default_rng(3)
    middle = rng.normal(size=32)
    vectors = np.vstack([middle + 0.14 * rng.normal(size=(3000, 32)), rng.normal(size=(500, 32))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = vectors @ vectors.T >= 0.98
    found = embeddings.linked(vectors, vectors, embeddings.Graph(vectors), 0.98)
    assert expected[:3000].mean() > 0.2 and not (found & ~expected).any()
    assert (found | found.T)[expected].mean() >= 0.99

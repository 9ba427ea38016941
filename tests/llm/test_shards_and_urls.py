"""Even shards and URL rules against brute force."""

from __future__ import annotations

from collections import Counter

from tessera.llm import sharding, url_rules


def test_shards_are_even_gapless_and_stable(spark):
    rows = [(i, "same" if i % 3 else None, 7) for i in range(1000)] + [(4, "x", 1)] * 20 + [(None, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = sharding.assign_shards(docs).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(rows) and len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(s, i) for s in range(16) for i in range(sizes[s])]
    grown = {r.doc_id: r.shard for r in sharding.assign_shards(docs, shards=17).collect()}
    assert sum(grown[r.doc_id] != r.shard for r in found) < len(rows) / 2
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_the_longest_fitting_rule_wins(spark):
    rules = [("net", "/", "block"), ("b.net", "/", "allow"), ("a.b.net", "/x", "block"), ("b-c.net", "/", "block"), ("a.b.net", "", "allow"), ("com", "/q", "block"), ("com", "/q", "allow")]
    hosts = ["net", "b.net", "a.b.net", "x.a.b.net", "b-c.net", "bb.net", "b.nets", "com", "", ".com", "a..net", "é.net", "b.net.", "a-b.net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x/1", "/q?a", "/z#", "/q/z")] + [None, "no url", "HTTP://A.Net?x://y"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        fits = [(-len(h), -len(p), v != "block", h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (min(fits)[3:] if fits else (None, "allow"))

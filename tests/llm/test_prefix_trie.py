"""The prefix trie against a brute-force trie; all chat turns are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from tessera.llm import ordered, prefix_trie


def brute_force(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(v)] for c, v in own.items()}
    members, ending = defaultdict(list), defaultdict(list)
    for c in own:
        h = crc32(str(c).encode()) % 4
        turns = tuple(own.get(c - c % 20, [])[:h] + own[c][h:])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ending[turns].append(c)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in below)
        children = sum(len(n) == len(node) + 1 for n in below)
        ids = ",".join(map(str, sorted(ending[node])))
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, leaves, saved, sha256(ids.encode()).hexdigest()))
    return sorted(found, key=repr)


def _rows():
    chance = random.Random(8)
    rows = [(c, t, chance.choice(["user", "bot", None]), chance.choice(["hi", "hi there", "", None, "a\tb  c"])) for c in range(0, 130) if c % 7 for t in range(chance.randint(1, 6))]
    rows += [(c, 0, "user", "hello  you") for c in range(200, 330)]
    return rows + [(None, 1, "user", "lost")] + [(333, t, "user", f"turn {t % 3}") for t in range(40)]


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie.rank, "__defaults__", (300,))
    monkeypatch.setattr(prefix_trie, "IDS_PER_TEXT", 3)
    rows = _rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, depth int").repartition(6)
    found = prefix_trie.conversation_trie(table).collect()
    assert sorted((tuple(r)[:8] for r in found), key=repr) == brute_force(rows)
    assert sorted([r.enters for r in found] + [r.leaves for r in found]) == list(range(2 * len(found)))


def test_tied_turns_and_empty_tables(spark):
    rows = [(40, None, "user", "first"), (40, 1, "user", "hi"), (40, 1, "user", "hi"), (40, 1, "bot", "hi")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = prefix_trie.conversation_trie(table).collect()
    assert sorted(r.depth for r in found) == [0, 1, 2, 3, 4] and {r.n_leaves for r in found} == {1}
    assert prefix_trie.conversation_trie(table.limit(0)).count() == 0


def test_totals_reach_over_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(3000).select(F.when(F.col("id") < 2500, 1).otherwise(F.col("id")).alias("g"), "id")
    laid = ordered.lay_out(rows, "g", "id")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert laid.where("g = 1").select("part").distinct().count() > 1
    found = ordered.totals_before(laid, "g", ["id"], {"n": ("sum", F.lit(1)), "x": ("xor", F.col("id"))})
    found = ordered.totals_before(found, "g", ["id"], {"following": ("min", F.col("id"))}, backwards=True)
    xor = 0
    for r in found.where("g = 1").orderBy("id").collect():
        assert (r.n, r.x, r.following) == (r.id, xor, r.id + 1 if r.id < 2499 else None)
        xor ^= r.id
    assert found.where("g > 1 and (n > 0 or following is not null)").count() == 0

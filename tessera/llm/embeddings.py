"""Near-duplicate embeddings: small-world graphs per shard, verified cosines, united components."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.session import checkpoint_root, read_table

SIMILARITY = 0.98
#: Vectors of a shard, about.  What a task holds grows with the square of it: a byte for each pair of two shards.
SHARD_VECTORS = 4096
#: Neighbours of a node on the upper levels; the lowest level has twice as many.
NEIGHBOURS = 12
BUILD_BEAM = 48
FIRST_BEAM = 32
WIDEST_BEAM = 256
#: Vectors of a shard whose links are checked against all others, and the share that must be found.
AUDITED = 100
RECALL = 0.99
BLOCK = 256
SLACK = 1e-4  # single precision may miss a cosine by less


class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    Vectors go in and queries run in blocks, every row of a block taking its steps at the same time.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        heights = np.minimum(-np.log(1 - np.random.default_rng(n).random(n)) / np.log(NEIGHBOURS), 6).astype(int)
        order = np.argsort(-heights, kind="stable")  # upper levels first, so every search can start at the top
        self.top = order[0]
        self.levels = []
        for level in range(int(heights.max()), -1, -1):
            members = order[: int((heights >= level).sum())]
            width = NEIGHBOURS * (1 if level else 2)
            self.levels.append(np.full((n, width), -1, np.int32))
            done = 1
            while done < len(members):
                block = members[done : done + min(BLOCK, done)]
                self._insert(block, width)
                done += len(block)

    def _insert(self, block: np.ndarray, width: int) -> None:
        """Link a block of new nodes with what is on the newest level, and with each other."""
        queries = self.vectors[block]
        found, near = self.search(queries, BUILD_BEAM)
        within = queries @ queries.T
        np.fill_diagonal(within, -2)
        most = min(width, len(block))
        peers = np.argpartition(-within, most - 1, axis=1)[:, :most]
        ids = np.hstack([found, block[peers]])
        chosen = self._diverse(ids, np.hstack([near, np.take_along_axis(within, peers, 1)]), width)
        links = self.levels[-1]
        links[block] = chosen
        source, target = np.repeat(block, width), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
        for at in range(0, len(nodes), BLOCK):
            some, size = nodes[at : at + BLOCK], counts[at : at + BLOCK]
            back = np.full((len(some), int(size.max())), -1, np.int64)
            for row, (start, count) in enumerate(zip(starts[at : at + BLOCK], size)):
                back[row, :count] = source[start : start + count]
            ids = np.hstack([links[some], back])
            near = np.einsum("ijk,ik->ij", self.vectors[ids], self.vectors[some])
            links[some] = self._diverse(ids, np.where((ids >= 0) & (ids != some[:, None]), near, -2), width)

    def _diverse(self, ids: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` neighbours, nearest first, none nearer to one chosen before than to the node.

        Links into different directions keep dense groups connected with the rest.  Places left
        over go to the nearest of the others.
        """
        order = np.argsort(-near, axis=1, kind="stable")[:, : 3 * width]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        points = self.vectors[ids]
        rows = np.arange(len(ids))
        chosen = np.full((len(ids), width), -1, np.int64)
        closest = np.full(near.shape, -2.0, np.float32)  # to any neighbour chosen so far
        open_ = near > -2
        for slot in range(width):
            preferred = open_ & (closest < near)
            pick = np.where(preferred.any(1), preferred.argmax(1), open_.argmax(1))
            valid = open_[rows, pick]
            chosen[valid, slot] = ids[rows, pick][valid]
            open_ &= ids != ids[rows, pick][:, None]
            closest = np.maximum(closest, np.einsum("ijk,ik->ij", points, points[rows, pick]))
        return chosen

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes that each query reaches from the top, and their cosines (-2: none)."""
        ids = np.full((len(queries), 1), self.top)
        near = queries @ self.vectors[self.top][:, None]
        for links in self.levels[:-1]:
            ids, near = self._walk(queries, links, ids, near, 1)
        return self._walk(queries, self.levels[-1], ids, near, beam)

    def _walk(self, queries: np.ndarray, links: np.ndarray, ids: np.ndarray, near: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Open the nearest unopened nodes of every beam until none is left; wide beams open several at a time."""
        size = len(queries)
        seen = np.zeros((size, len(self.vectors) + 1), bool)  # the last column is for missing neighbours
        seen[:, -1] = True
        seen[np.arange(size)[:, None], ids] = True
        ids = np.hstack([ids, np.full((size, beam - 1), -1)])
        near = np.hstack([near, np.full((size, beam - 1), -2, np.float32)])
        opened = ids < 0
        going = np.arange(size)
        at_once = 1 + beam // 64
        while len(going):
            waiting = np.where(opened[going], -3, near[going])
            pick = np.argpartition(-waiting, at_once - 1, axis=1)[:, :at_once]
            valid = np.take_along_axis(waiting, pick, 1) > -3
            more = valid.any(1)
            going, pick, valid = going[more], pick[more], valid[more]
            if not len(going):
                break
            opened[going[:, None], pick] = True
            around = np.where(valid[:, :, None], links[ids[going[:, None], pick]], -1).reshape(len(going), -1).astype(np.int64)
            if at_once > 1:
                around.sort(1)
                around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            new = ~seen[going[:, None], around]
            seen[going[:, None], around] = True
            cosines = np.where(new, np.einsum("ijk,ik->ij", self.vectors[around], queries[going]), -2)
            joined = np.hstack([near[going], cosines])
            keep = np.argpartition(-joined, beam - 1, axis=1)[:, :beam]
            near[going] = np.take_along_axis(joined, keep, 1)
            ids[going] = np.take_along_axis(np.hstack([ids[going], np.where(new, around, -1)]), keep, 1)
            opened[going] = np.take_along_axis(np.hstack([opened[going], ~new]), keep, 1)
        return ids, near


def linked(queries: np.ndarray, vectors: np.ndarray, graph: Graph, similarity: float) -> np.ndarray:
    """Which queries (rows) and vectors (columns) have a cosine of ``similarity`` or more.

    A query's beam doubles while everything in it is similar enough, for there may be more.  One that
    is still full at WIDEST_BEAM lies in a dense group, where comparing all vectors costs less than
    walking on.  Then a sample of queries is compared with all vectors; unless they found nearly all
    of their links, each counted by its own share, all beams double.
    """
    links = np.zeros((len(queries), len(vectors)), bool)
    audit = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = queries[audit] @ vectors.T >= similarity
    beam = FIRST_BEAM
    while True:
        for start in range(0, len(queries), BLOCK):
            left, width = np.arange(start, min(start + BLOCK, len(queries))), min(beam, len(vectors))
            while len(left):
                ids, near = graph.search(queries[left].astype(np.float32), width)
                row, column = np.nonzero(near >= similarity - SLACK)
                a, b = left[row], ids[row, column]
                exact = np.concatenate([np.einsum("ij,ij->i", queries[a[i : i + 100_000]], vectors[b[i : i + 100_000]]) for i in range(0, len(a), 100_000)] or [np.zeros(0)])
                links[a[exact >= similarity], b[exact >= similarity]] = True
                left = left[near.min(1) >= similarity - SLACK] if width < len(vectors) else left[:0]
                if width >= WIDEST_BEAM:
                    links[left] = queries[left] @ vectors.T >= similarity
                    break
                width = min(2 * width, len(vectors))
        found, wanted = (truth & links[audit]).sum(1), truth.sum(1)
        if beam >= len(vectors) or (found >= RECALL * wanted).mean() >= RECALL:
            return links
        beam *= 2


def _roots(links: np.ndarray) -> np.ndarray:
    """The first node of each node's component, for a symmetric matrix of links."""
    root = np.full(len(links), -1)
    for first in range(len(links)):
        edge = np.array([first]) if root[first] < 0 else np.zeros(0, int)
        while len(edge):
            root[edge] = first
            edge = np.flatnonzero(links[edge].any(0) & (root < 0))
    return root


def _unit_vectors(blob: bytes, rows: int) -> np.ndarray:
    vectors = np.frombuffer(blob, np.float64).reshape(rows, -1)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # else squares of tiny or huge numbers get lost
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search_pair(shards: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links within one shard, or between two: for each linked vector how many, and one it connects to."""
    ids = [np.frombuffer(x, np.int64) for x in shards["ids"]]
    copies = np.concatenate([np.frombuffer(x, np.int64) for x in shards["copies"]])
    vectors = [_unit_vectors(x, len(i)) for x, i in zip(shards["vectors"], ids)]
    if len(ids) == 1:
        links = linked(vectors[0], vectors[0], Graph(vectors[0]), similarity)
        links |= links.T
        np.fill_diagonal(links, False)
    else:
        cut = len(ids[0])
        links = np.zeros((len(copies), len(copies)), bool)
        links[:cut, cut:] = linked(vectors[0], vectors[1], Graph(vectors[1]), similarity)
        links[cut:, :cut] = links[:cut, cut:].T
    names = np.concatenate(ids)
    some = links.any(1)
    return pd.DataFrame({"vec_id": names[some], "n_links": links[some] @ copies, "root": names[_roots(links)[some]]})


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = SIMILARITY, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is ``similarity`` or more.

    Equal vectors are searched as one and counted as many.  Each label's vectors are hashed to
    shards of bounded size; every shard gets a graph, which its own vectors and those of each
    other shard of the label query.  The sums and connections that come out are united over
    all shards.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` (whether that is the vector itself), a row per input row.
    Vectors that are null, empty, zero or hold null or non-finite components, and those without a
    label, link with nothing; nor do vectors of different lengths.
    """
    checkpoint_root(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    sound = F.coalesce(F.col("label").isNotNull() & finite, F.lit(False))
    rows = embeddings.select("vec_id", "label", F.when(sound, vector).alias("vector")).checkpoint()
    distinct = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()

    family = ["label", "length"]
    sized = distinct.withColumn("length", F.size("vector"))
    shards = sized.groupBy(family).agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    placed = sized.join(shards, family).withColumn("shard", F.pmod(F.xxhash64("first"), "shards"))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first")
        blobs = [group[c].to_numpy(np.int64).tobytes() for c in ("first", "copies")]
        return pd.DataFrame([[*group.iloc[0][["label", "length", "shard", "shards"]], *blobs, np.stack(group["vector"]).astype(np.float64).tobytes()]])

    label_type = embeddings.schema["label"].dataType.simpleString()
    schema = f"label {label_type}, length int, shard long, shards long, ids binary, copies binary, vectors binary"
    packs = placed.groupBy(*family, "shard").applyInPandas(packed, schema)
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1), lambda s: F.struct(F.least(s, "shard").alias("low"), F.greatest(s, "shard").alias("high")))
    pairs = packs.select("*", F.inline(others)).repartition(*family, "low", "high")
    found = pairs.groupBy(*family, "low", "high").applyInPandas(lambda g: _search_pair(g.sort_values("shard"), similarity), "vec_id long, n_links long, root long").checkpoint()

    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(counts, distinct["first"] == counts["vec_id"], "left").join(components, F.col("first") == F.col("node"), "left")
    classes = classes.select("label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    joined = rows.join(classes, ["label", "vector"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))

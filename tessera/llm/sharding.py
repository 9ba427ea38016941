"""Even shards from a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import pandas as pd
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.session import read_table

SHARDS = 16
#: Points of each shard on the ring.  More points mean smaller arcs, which are sorted apart.
VIRTUAL_NODES = 256


def ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """The points of all shards in clockwise order, and the shard of each."""
    points = sorted((xxh64_intdigest(f"{shard}/{node}") - (1 << 63), shard) for shard in range(shards) for node in range(virtual_nodes))
    return np.array([p for p, _ in points], np.int64), np.array([s for _, s in points])


def arc(doc_id: Column, points: np.ndarray) -> Column:
    """The place of the first ring point clockwise from a document."""

    @F.pandas_udf("int")
    def found(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, hashes.to_numpy(np.int64)) % len(points)).astype("int32")

    return found(F.xxhash64(doc_id))


def place_arcs(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Fill shards up to their bounds; what a full shard cannot take goes on to the next ring point.

    The bounds are the mean load rounded up or down, so that they add up to all rows.  Returns
    for each run of an arc's rows: arc, first rank, rank past the last, shard, first slot.
    """
    total = int(counts.sum())
    room = np.array([total // shards + (s < total % shards) for s in range(shards)])
    used = np.zeros(shards, np.int64)
    placed = np.zeros(len(counts), np.int64)
    runs = []
    waiting = np.flatnonzero(counts)
    for hop in range(len(counts)):
        for i in waiting:
            shard = owners[(i + hop) % len(counts)]
            size = min(counts[i] - placed[i], room[shard] - used[shard])
            if size > 0:
                runs.append((int(i), int(placed[i]), int(placed[i] + size), int(shard), int(used[shard])))
                placed[i] += size
                used[shard] += size
        waiting = waiting[placed[waiting] < counts[waiting]]
        if not len(waiting):
            break
    return runs


def assign_shards(documents: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Deal documents to shards whose row counts differ by one at most.

    A document belongs to the first ring point clockwise from the hash of its id.  Points lie so
    densely that the rows of one arc are a small share of all; rows with the same id, or none,
    lie on one arc.  The counts of the arcs, one number for each ring point, decide on the driver
    which ranks of an arc overflow to which shard.  With another number of shards most rows stay
    on their points.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, plus 1), ``text_crc32``, ``law``,
    ``shard``, ``slot`` (from 0 within the shard) and ``grown_shard`` (null: shards depend on
    all rows, not on the id alone), a row per input row.
    """
    points, owners = ring(shards, virtual_nodes)
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    counts = np.zeros(len(points), np.int64)
    for r in documents.select(arc(F.col("doc_id"), points).alias("arc")).groupBy("arc").count().collect():
        counts[r.arc] = r["count"]
    runs = documents.sparkSession.createDataFrame(place_arcs(counts, owners, shards), "arc int, first long, past long, shard int, start long")
    order = Window.partitionBy("arc").orderBy(F.xxhash64("doc_id"), "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("arc", arc(F.col("doc_id"), points)).withColumn("rank", F.row_number().over(order) - 1)
    # At most as many runs as ring points and shards: an arc or a shard ends with each of them.
    placed = ranked.join(F.broadcast(runs), "arc").where("rank >= first and rank < past")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        (F.col("start") + F.col("rank") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, for workers that each read one shard."""
    return assign_shards(read_table(spark, tables_dir, "documents"))

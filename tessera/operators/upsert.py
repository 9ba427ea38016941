"""Keyed upserts expressed as joins, for tables stored as plain Parquet.

An upsert replaces a matched key's whole row and inserts new keys; nothing
is deleted.  ``affected_partitions`` finds the partitions an upsert into a
partitioned table must rewrite: those that receive rows and those that lose
a row whose key moves to another partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.enrich import fits_broadcast


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Every source row plus every target row whose key is not in the source.

    ``source`` must hold one row per key.  NULL keys never match, and rows with
    a NULL key in either input are left out.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    source = source.where(not_null)
    kept = target.where(not_null).join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_newest(target: DataFrame, source: DataFrame, keys: list[str], newer) -> DataFrame:
    """Upsert where a stored row survives when ``newer(stored, incoming)`` prefers it.

    ``newer`` takes the two column prefixes ``"t."`` and ``"s."`` and returns a
    boolean Column that is TRUE when the stored row must be kept, which lets
    a backfill skip keys already holding a row from a later batch.
    """
    t, s = target.alias("t"), source.alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    stale = (
        s.join(t, cond, "inner").where(newer("t.", "s.")).select(*[F.col(f"s.{k}") for k in keys])
    )
    accepted = source.join(stale, keys, "left_anti")
    return upsert(target, accepted, keys)


def affected_partitions(
    target: DataFrame, source: DataFrame, key: str, partition: str
) -> DataFrame:
    """Partitions an upsert of ``source`` into ``target`` must rewrite.

    One row per partition value that holds a source row or a target row whose
    key is in the source; ``incoming`` counts source rows there and
    ``leaving`` counts target rows there whose key arrives in another
    partition.  Only the key and partition columns of the target are read,
    and the source side is broadcast when its row count allows, so the large
    target is scanned without a shuffle.
    """
    src = source.select(F.col(key), F.col(partition).alias("__new_part"))
    if fits_broadcast(src):
        src = F.broadcast(src)
    moved = (
        target.select(key, partition)
        .join(src, key, "inner")
        .groupBy(partition)
        .agg(
            F.count_if(~F.col(partition).eqNullSafe(F.col("__new_part"))).alias("leaving"),
        )
    )
    incoming = source.groupBy(partition).agg(F.count(F.lit(1)).alias("incoming"))
    return (
        incoming.join(moved, partition, "full_outer")
        .select(
            partition,
            F.coalesce("incoming", F.lit(0)).cast("long").alias("incoming"),
            F.coalesce("leaving", F.lit(0)).cast("long").alias("leaving"),
        )
    )

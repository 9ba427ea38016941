"""Net row changes between two versions of a keyed table.

Two snapshots are compared with one full outer join on the key; columns
compare NULL-safe.  The result has the change-type vocabulary of a change
data feed: ``insert``, ``delete``, ``update_preimage`` and ``update_postimage``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
DELETE = "delete"
UPDATE_PRE = "update_preimage"
UPDATE_POST = "update_postimage"
APPLY_TYPES = [INSERT, UPDATE_POST]


def change_feed(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows ``_change_type``, ``key``, ``columns`` describing how ``old`` became ``new``.

    A key only in ``new`` is an insert, only in ``old`` a delete; a key in both
    with any differing column gives a pre-image and a post-image.  Columns
    outside ``columns`` (lineage, audit) are not compared.
    """
    o = old.select(key, *columns).alias("o")
    n = new.select(key, *columns).alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    in_old = F.col(f"o.{key}").isNotNull()
    in_new = F.col(f"n.{key}").isNotNull()
    same = reduce(
        lambda a, b: a & b,
        [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in columns],
        F.lit(True),
    )
    old_image = F.struct(*[F.col(f"o.{c}").alias(c) for c in [key, *columns]])
    new_image = F.struct(*[F.col(f"n.{c}").alias(c) for c in [key, *columns]])

    def image(kind: str, values):
        return F.struct(F.lit(kind).alias("_change_type"), values.alias("v"))

    images = (
        F.when(in_new & ~in_old, F.array(image(INSERT, new_image)))
        .when(in_old & ~in_new, F.array(image(DELETE, old_image)))
        .when(~same, F.array(image(UPDATE_PRE, old_image), image(UPDATE_POST, new_image)))
    )
    exploded = joined.where(~(in_old & in_new & same)).select(F.explode(images).alias("c"))
    return exploded.select("c._change_type", *[F.col(f"c.v.{c}").alias(c) for c in [key, *columns]])


def rows_to_apply(changes: DataFrame) -> DataFrame:
    """Changes a downstream copy applies: inserts and update post-images."""
    return changes.where(F.col("_change_type").isin(APPLY_TYPES))

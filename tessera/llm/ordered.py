"""Running totals over ordered groups that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: How each kind of total is taken over rows, and how two of them add up; null counts as nothing.
TOTALS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "xor": (F.bit_xor, lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0)))),
    "min": (F.min, F.least),
}


def lay_out(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` sorted into ranges of ``group`` and ``order``, with their range as column ``part``.

    A group with many rows lies in several ranges.  The result is checkpointed, so that a retry
    finds the same ranges.
    """
    checkpoint_root(rows.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    return rows.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()).checkpoint()


def totals_before(laid: DataFrame, group: str, order: list[str], totals: dict[str, tuple[str, Column]], backwards: bool = False) -> DataFrame:
    """Add totals over the rows of the same group that come earlier, or later if ``backwards``.

    ``totals`` gives the kind (see TOTALS) and the value of each new column.  ``laid`` comes from
    ``lay_out`` with the same ``group`` and ``order``, which must tell rows apart unless equal
    ones may change places.  Each range adds up its own rows; what a group holds in other ranges
    comes from a table with a row per group and range.
    """
    def direction(name: str) -> Column:
        return F.col(name).desc_nulls_last() if backwards else F.col(name).asc_nulls_first()

    laid = laid.withColumns({f"{name}_value": value for name, (_, value) in totals.items()})
    here = Window.partitionBy("part", group).orderBy(*map(direction, order)).rowsBetween(Window.unboundedPreceding, -1)
    elsewhere = Window.partitionBy(group).orderBy(direction("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = laid.groupBy("part", group).agg(*[TOTALS[kind][0](f"{name}_value").alias(name) for name, (kind, _) in totals.items()])
    carried = parts.select(
        "part", group, F.count("*").over(elsewhere).alias("ranges"), *[TOTALS[kind][0](name).over(elsewhere).alias(f"{name}_carried") for name, (kind, _) in totals.items()]
    ).where("ranges > 0")
    # A range shares at most its first and its last group with others, so ``carried`` has at most a row per range.
    joined = laid.join(F.broadcast(carried.drop("ranges")), ["part", group], "left")
    added = {name: TOTALS[kind][1](TOTALS[kind][0](f"{name}_value").over(here), F.col(f"{name}_carried")) for name, (kind, _) in totals.items()}
    return joined.withColumns(added).drop(*[f"{name}_{end}" for name in totals for end in ("value", "carried")])

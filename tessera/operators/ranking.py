"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """For each distinct value of ``column``, how many rows of ``df`` hold a smaller one, as ``below``.

    Values are counted first and then cut into ranges, so a value that many rows share is one row
    here.  Each range sums up its own values; what lies in the ranges before it is added from a
    table of one row per range.
    """
    checkpoint_root(df.sparkSession)
    held = df.groupBy(column).agg(F.count(F.lit(1)).alias("held"))
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The checkpoint fixes the ranges, which are drawn from a sample.
    cut = held.repartitionByRange(ranges, column).withColumn("slice", F.spark_partition_id()).checkpoint()

    def earlier(amount: str, order: WindowSpec) -> Column:
        return F.coalesce(F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    slices = cut.groupBy("slice").agg(F.sum("held").alias("total"))
    before = slices.select("slice", earlier("total", Window.orderBy("slice")).alias("before"))
    inside = earlier("held", Window.partitionBy("slice").orderBy(column))
    return cut.join(F.broadcast(before), "slice").select(column, (F.col("before") + inside).alias("below"))


def with_score(df: DataFrame, column: str, name: str, classes: int = 5) -> DataFrame:
    """Add ``name``: 1 to ``classes`` by the share of rows that hold a smaller value of ``column``.

    Equal values get equal scores.  ``df`` should be checkpointed, since it is read three times, and
    must not hold NULL in ``column``.
    """
    score = F.expr(f"below * {classes} div {max(df.count(), 1)} + 1").cast("int")
    return df.join(rows_below(df, column), column).withColumn(name, score).drop("below")

"""File layout of partitioned tables: compaction and Z-order clustering.

Both rewrite only the partitions they are given and keep every row.  The
number of files of a partition follows its row count, so a partition that
holds a third of all rows is split over many tasks instead of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.enrich import fits_broadcast
from tessera.session import checkpoint_root

# Largest output file, in rows and in bytes of raw values (Parquet encoding
# and compression make the file itself several times smaller).
DEFAULT_ROWS_PER_FILE = 1_000_000
DEFAULT_VALUE_BYTES_PER_FILE = 512 * 1024 * 1024
# Ranges that the values of each clustering column are sorted into.
ZORDER_RANGES = 256


def value_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values as text, a size measure independent of file encoding."""
    return sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0))
                for c in df.columns), F.lit(0))


def _with_file_slots(df: DataFrame, partitions: list[str], key: str, rows_per_file: int,
                     bytes_per_file: int = DEFAULT_VALUE_BYTES_PER_FILE) -> tuple[DataFrame, int]:
    """Add ``__files`` (files its partition needs) and ``__slot`` (the row's file) columns.

    A partition gets enough files that none exceeds ``rows_per_file`` rows or
    ``bytes_per_file`` bytes of values.  The per-partition counts are one
    small aggregate (a row per partition), broadcast back; the total file
    count is the one number brought to the driver.
    """
    counts = df.groupBy(*partitions).agg(
        F.greatest(
            F.lit(1),
            F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)),
            F.ceil(F.sum(value_bytes(df)) / F.lit(bytes_per_file)),
        ).cast("int").alias("__files"))
    total = counts.agg(F.sum("__files")).first()[0] or 0
    slotted = df.join(F.broadcast(counts), partitions, "inner").withColumn(
        "__slot", F.pmod(F.xxhash64(F.col(key)), F.col("__files")))
    return slotted, int(total)


def compacted(df: DataFrame, partitions: list[str], key: str,
              rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """``df`` laid out so each partition is written as few files near the target size."""
    slotted, total = _with_file_slots(df, partitions, key, rows_per_file)
    if not total:
        return df
    cols = [F.col(c) for c in partitions]
    return slotted.repartition(total, *cols, F.col("__slot")).select(*df.columns)


def with_ranges(df: DataFrame, columns: list[str], ranges: int = ZORDER_RANGES) -> DataFrame:
    """Add ``__range_<column>``: the place of each value among ``ranges`` ranges of the column's values.

    The distinct values are sorted into ranges by their whole text, so values that begin
    alike are told apart.  They are checkpointed, so a retry numbers them the same way.
    """
    checkpoint_root(df.sparkSession)
    for c in columns:
        numbered = (df.select(F.col(c).alias("__value")).distinct().repartitionByRange(ranges, "__value")
                    .withColumn(f"__range_{c}", F.spark_partition_id()).checkpoint())
        if fits_broadcast(numbered):  # a shuffle would bring all rows of a frequent value to one task
            numbered = F.broadcast(numbered)
        df = df.join(numbered, F.col(c).eqNullSafe(F.col("__value")), "left").drop("__value")
    return df


def zorder_value(columns: list[str]) -> Column:
    """Interleave the bits of the columns' range numbers into one LONG.

    Rows close in this value are close in every column, so files cut from a
    sorted range keep narrow minimum/maximum statistics for all of them.
    """
    n = len(columns)
    terms = []
    for bit in range((ZORDER_RANGES - 1).bit_length()):
        for j, c in enumerate(columns):
            source = F.shiftright(F.col(f"__range_{c}").cast("long"), bit).bitwiseAND(F.lit(1))
            terms.append(F.shiftleft(source, bit * n + (n - 1 - j)))
    return reduce(lambda a, b: a.bitwiseOR(b), terms)


def zordered(df: DataFrame, partitions: list[str], key: str, columns: list[str],
             rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """``df`` range-partitioned and sorted by partition values, then Z-order value.

    A hash of the key comes last, so rows of one frequent value can go to several files.
    """
    _, total = _with_file_slots(df, partitions, key, rows_per_file)
    order = [*[F.col(c) for c in partitions], zorder_value(columns), F.xxhash64(F.col(key))]
    clustered = with_ranges(df, columns).repartitionByRange(max(1, total), *order).sortWithinPartitions(*order)
    return clustered.select(*df.columns)

"""Keep one row per key by an explicit preference order.

``row_number() == 1`` over a key window is planned by Spark with a partial
``WindowGroupLimit`` before the shuffle, so every map task already keeps at
most one row per key: a key holding a third of all rows shrinks to one row
per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order``; ``order`` should break all ties."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def newest_then_greatest(df: DataFrame, batch: str, columns: list[str]) -> list[Column]:
    """Newest batch first, then the greatest row comparing ``columns`` left to right as text.

    NULL counts as the lowest value.  Timestamps compare by time, which is
    the order of their ISO text.  Used to choose the current row of a
    dimension key when a delivery repeats it with differing values.
    """
    types = dict(df.dtypes)

    def as_text(c: str) -> Column:
        return F.col(c) if types[c] in ("string", "timestamp") else F.col(c).cast("string")

    return [F.col(batch).desc()] + [as_text(c).desc_nulls_last() for c in columns]

"""Joins of fact rows to dimension tables.

A dimension is broadcast only after its row count and byte size have been
measured against limits; above them the join is a shuffle join, where adaptive query
execution splits a hot fact key (one customer can hold a large share of all
order lines) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.schemas import UNKNOWN_MEMBERS

# A side is broadcast only when it has at most this many rows and its values
# take at most this many bytes, both measured before the join.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024
# Bytes counted per value on top of its text, for row and field overhead.
_VALUE_OVERHEAD = 8


def fits_broadcast(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                   byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``dim`` has at most ``row_limit`` rows and ``byte_limit`` bytes of values.

    One aggregate measures both; each task sends one small row.
    """
    width = sum(
        (F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + _VALUE_OVERHEAD
         for c in dim.columns),
        F.lit(0),
    )
    rows, size = dim.agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= row_limit and (size or 0) <= byte_limit


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    columns: list[str],
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join ``columns`` of a dimension with unique keys onto ``fact`` by ``key``.

    Keys compare as exact text; a NULL key matches nothing.  Rows of ``fact``
    are never multiplied, because ``dim`` has one row per key.
    """
    side = dim.select(key, *columns)
    if fits_broadcast(side, row_limit):
        side = F.broadcast(side)
    return fact.join(side, on=key, how="left")


def fill_unknown_members(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Replace NULL dimension attributes with their ``Unknown`` member."""
    defaults = UNKNOWN_MEMBERS if defaults is None else defaults
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})

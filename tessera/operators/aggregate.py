"""Profit sums at the gold grain and the reports above it.

Sums stay exact decimals and run as partial aggregates before the shuffle,
so a group holding a large share of the rows is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.schemas import GOLD_GRAIN, TOTAL


def sum_profit(
    df: DataFrame, grain: list[str], measure: str = "profit", name: str = "total_profit"
) -> DataFrame:
    """Sum ``measure`` per ``grain`` as DECIMAL(20,2); NULLs are ignored, all-NULL gives NULL."""
    return df.groupBy(*grain).agg(F.sum(measure).cast(TOTAL).alias(name))


def sales_performance(silver_orders: DataFrame) -> DataFrame:
    """Total profit by order year, category, sub-category and customer name."""
    return sum_profit(silver_orders, GOLD_GRAIN)


def profit_report(gold: DataFrame, grain: list[str]) -> DataFrame:
    """A gold report: ``total_profit`` summed per ``grain`` into ``profit_by_year``."""
    return sum_profit(gold, grain, measure="total_profit", name="profit_by_year")


def column_total(df: DataFrame, measure: str) -> DataFrame:
    """One row holding the exact sum of ``measure``."""
    return df.agg(F.sum(measure).cast(TOTAL).alias("total_profit"))

"""Data-quality rules for order lines, quarantine and required-column checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRITICAL = "CRITICAL"
WARNING = "WARNING"
# Reason given to a line whose critical flag is NULL (a date did not parse).
MISSING_DATES = "Missing Dates"


@dataclass(frozen=True)
class Rule:
    """A predicate that flags a row, its severity and an optional reason label."""

    predicate: Column
    severity: str
    label: str | None = None


def order_rules() -> list[Rule]:
    """The order-line rules, in the order their labels are reported."""
    return [
        Rule(F.col("order_id").isNull(), CRITICAL, "Missing Order ID"),
        Rule(F.col("product_id").isNull(), CRITICAL, "Missing Product ID"),
        Rule(F.col("customer_id").isNull(), CRITICAL, "Missing Customer ID"),
        Rule(F.col("ship_date") < F.col("order_date"), CRITICAL, "Invalid Dates"),
        Rule((F.col("discount") < 0) | (F.col("discount") > 1), WARNING),
    ]


def quality_flags(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``is_critical``, ``is_warning`` and ``quarantine_reason``; drop no row.

    Flags use three-valued logic, so a critical flag is NULL when no rule is
    TRUE and one is unknown.  The reason joins the labels of the TRUE rules
    with ``", "``, or is ``""``.
    """
    rules = order_rules() if rules is None else rules

    def any_of(severity: str) -> Column:
        preds = [r.predicate for r in rules if r.severity == severity]
        return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)

    labels = [F.when(r.predicate, F.lit(r.label)) for r in rules if r.label]
    return df.withColumns({
        "is_critical": any_of(CRITICAL),
        "is_warning": any_of(WARNING),
        "quarantine_reason": F.concat_ws(", ", *labels),
    })


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows whose critical flag is FALSE; warnings pass, a NULL flag does not."""
    return df.where(F.col("is_critical") == F.lit(False))


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Flagged rows with a severity: critical, undecidable (NULL) or warned.

    A NULL critical flag is reported as critical with reason ``Missing Dates``,
    so that every input row is either valid or quarantined as critical.
    """
    critical = F.col("is_critical")
    flagged = df.where(critical.isNull() | critical | (F.col("is_warning") == F.lit(True)))
    return flagged.withColumns({
        "severity_level": F.when(critical == F.lit(False), F.lit(WARNING)).otherwise(F.lit(CRITICAL)),
        "quarantine_reason": F.when(critical.isNull(), F.lit(MISSING_DATES))
        .otherwise(F.col("quarantine_reason")),
    })


def null_counts(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Rows and NULL counts per required column, optionally per group, in long form."""
    by = by or []
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in columns
    ]
    wide = df.groupBy(*by).agg(*aggs)
    pairs = ", ".join(f"'{c}', `null__{c}`" for c in columns)
    return wide.select(
        *by, "rows", F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")
    )


def require_not_null(df: DataFrame, columns: list[str], table: str) -> None:
    """Raise before a write when a required column holds NULL in ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: counts[c] for c in columns if counts[c]}
    if bad:
        raise ValueError(f"refusing to write {table}: NULL in required columns {bad}")


def conform_to_schema(df: DataFrame, schema, generated: dict[str, Column] | None = None) -> DataFrame:
    """Exactly the target's columns, in its order and types; generated columns computed.

    ``schema`` is a ``StructType``; ``generated`` maps column names to the
    expressions that compute them (e.g. a month from a date), replacing any
    delivered value.  Columns outside the schema are dropped.
    """
    generated = generated or {}
    return df.select(*[
        (generated[f.name] if f.name in generated else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])

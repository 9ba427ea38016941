"""Row-level cleaning and typing of bronze rows.

Each operator is a ``DataFrame -> DataFrame`` function made of one
projection, so Catalyst collapses a chain of them into a single pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import parse, text

Clock = Column | dt.datetime | None


def clock_column(clock: Clock = None) -> Column:
    """The run's clock: ``current_timestamp()`` unless a fixed time is given."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, dt.datetime):
        return F.lit(clock).cast("timestamp")
    return clock


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns: spaces and hyphens become ``_``, then lower case.

    Values, types and order stay.  Two names that become equal are an error,
    since one column would silently shadow the other.
    """
    names = [text.column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    if names == df.columns:
        return df
    return df.select([F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)])


def clean_names(df: DataFrame, source: str = "customer_name") -> DataFrame:
    """Standardise person names into ``customer_name``, ``first_name`` and ``last_name``.

    Only ASCII letters and white space survive, runs of white space become
    one space, the first two words become the parts (``""`` when missing) and
    ``customer_name`` is the two parts title-cased, NULL when both are empty.
    """
    cleaned = text.letters_and_spaces(F.col(source))
    first = text.name_part(cleaned, 1)
    last = text.name_part(cleaned, 2)
    return df.withColumns({
        "first_name": first,
        "last_name": last,
        "customer_name": text.display_name(first, last),
    })


def clean_phones(df: DataFrame, column: str = "phone") -> DataFrame:
    """Reduce phone numbers to their digits, kept only with 10 to 15 digits."""
    return df.withColumn(column, text.phone_digits(column))


def clean_product_names(df: DataFrame, column: str = "product_name") -> DataFrame:
    """Delete encoding debris (U+00C2, U+00A0) from product names."""
    return df.withColumn(column, text.strip_encoding_debris(column))


def type_products(df: DataFrame, clock: Clock = None) -> DataFrame:
    """Type ``price_per_product`` as DECIMAL(10,2) and stamp ``processing_timestamp``."""
    return df.withColumns({
        "price_per_product": parse.decimal_text("price_per_product", 10, 2),
        "processing_timestamp": clock_column(clock),
    })


def type_orders(df: DataFrame, clock: Clock = None) -> DataFrame:
    """Type order lines: day-first dates, INT counts, decimal amounts.

    Text that does not parse becomes NULL; other columns stay as delivered.
    """
    return df.withColumns({
        "row_id": parse.integer_text("row_id"),
        "order_date": parse.day_first_timestamp("order_date"),
        "ship_date": parse.day_first_timestamp("ship_date"),
        "quantity": parse.integer_text("quantity"),
        "price": parse.decimal_text("price", 10, 2),
        "discount": parse.decimal_text("discount", 5, 2),
        "profit": parse.decimal_text("profit", 10, 2),
        "processing_timestamp": clock_column(clock),
    })


def day_first_dates(df: DataFrame, columns: list[str], date_format: str) -> DataFrame:
    """Write dates day-first that only ``date_format`` can read; ``respelled`` tells the rows that have one."""
    other = {c: F.when(parse.day_first_date(c).isNull(), parse.date_in_format(c, date_format)) for c in columns}
    dates = {c: F.coalesce(F.date_format(day, "dd/MM/yyyy"), F.col(c)) for c, day in other.items()}
    return df.withColumns({**dates, "respelled": F.coalesce(*other.values()).isNotNull()})


def order_periods(df: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Add ``year_month`` (``yyyy-MM``) and INT ``order_year`` from the UTC order date."""
    day = parse.utc_day(date_column)
    return df.withColumns({
        "year_month": F.date_format(day, "yyyy-MM"),
        "order_year": F.year(day).cast("int"),
    })


TYPED_ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
    "quantity", "price", "discount", "profit", "sales_channel", "file_path",
    "ingestion_timestamp", "batch_id", "processing_timestamp",
]


def with_columns_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add any missing columns as NULL text, e.g. a source column added in a later batch."""
    missing = [c for c in columns if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})

"""The sales model: how bronze orders, products and customers become silver and gold.

Every function here is a lazy ``DataFrame -> DataFrame`` composition of the
generic operators; the jobs in ``tessera.plans.jobs`` add the reads, writes
and watermarks around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import aggregate, cleanse, dedupe, enrich, quality
from tessera.operators.cleanse import Clock
from tessera.schemas import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    QUARANTINE_COLUMNS,
    SILVER_ORDERS,
    UNKNOWN_MEMBERS,
)
from tessera.session import checkpoint_root

VALID_ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
    "quantity", "price", "discount", "profit", "sales_channel", "file_path",
    "ingestion_timestamp", "batch_id", "order_year", "year_month", "is_warning",
]

CUSTOMER_OUTPUT = CUSTOMER_DIMENSION + [
    "file_path", "ingestion_timestamp", "processing_timestamp", "source_batch_id",
]
PRODUCT_OUTPUT = PRODUCT_DIMENSION + [
    "file_path", "ingestion_timestamp", "processing_timestamp", "source_batch_id",
]


# ---------------------------------------------------------------- orders


def typed_orders(raw_orders: DataFrame, clock: Clock = None) -> DataFrame:
    """Bronze order lines with normalised names and typed values."""
    df = cleanse.normalize_columns(raw_orders)
    df = cleanse.with_columns_present(df, ["sales_channel"])
    return cleanse.type_orders(df, clock).select(*cleanse.TYPED_ORDER_COLUMNS)


def flagged_orders(raw_orders: DataFrame, clock: Clock = None) -> DataFrame:
    """Typed order lines with periods and quality flags; no line is dropped."""
    return quality.quality_flags(cleanse.order_periods(typed_orders(raw_orders, clock)))


def valid_orders(raw_orders: DataFrame, clock: Clock = None) -> DataFrame:
    """Typed order lines whose critical flag is FALSE."""
    return quality.valid_rows(flagged_orders(raw_orders, clock)).select(*VALID_ORDER_COLUMNS)


def quarantined_orders(raw_orders: DataFrame, clock: Clock = None) -> DataFrame:
    """Order lines that are critical, undecidable or warned, with reason and severity."""
    return quality.quarantine_rows(flagged_orders(raw_orders, clock)).select(*QUARANTINE_COLUMNS)


def order_line_preference() -> list[Column]:
    """Which line represents an order: newest batch, then lowest row ID (NULL last).

    The remaining columns only break ties between copies of one line.
    """
    return [
        F.col("batch_id").desc(),
        F.col("row_id").asc_nulls_last(),
        F.col("order_date").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("profit").asc_nulls_last(),
        F.col("file_path").asc_nulls_last(),
    ]


def latest_order_lines(valid: DataFrame) -> DataFrame:
    """One valid line per order ID (``""`` and IDs with trailing spaces are their own)."""
    return dedupe.first_per_key(valid, ["order_id"], order_line_preference())


def enrich_lines(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach category, sub-category, customer name and country, with Unknown defaults."""
    df = enrich.join_dimension(lines, products, "product_id", ["category", "sub_category"])
    df = enrich.join_dimension(df, customers, "customer_id", ["customer_name", "country"])
    return enrich.fill_unknown_members(df, UNKNOWN_MEMBERS)


def silver_order_rows(lines: DataFrame) -> DataFrame:
    """Enriched, deduplicated lines projected to the silver order table."""
    return lines.withColumn("source_batch_id", F.col("batch_id")).select(*SILVER_ORDERS)


def build_silver_orders(valid: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver orders from valid lines: deduplicate first, then join the dimensions.

    Dimension keys are unique, so joining after deduplication gives the same
    rows as joining first while moving far fewer rows through the joins.
    """
    return silver_order_rows(enrich_lines(latest_order_lines(valid), products, customers))


# ------------------------------------------------------------ dimensions


def customer_rows(raw_customers: DataFrame, clock: Clock = None) -> DataFrame:
    """Cleaned customer rows with the batch they came from, before choosing one per key."""
    df = cleanse.normalize_columns(raw_customers)
    df = cleanse.clean_phones(cleanse.clean_names(df))
    return df.withColumns({
        "processing_timestamp": cleanse.clock_column(clock),
        "source_batch_id": F.col("batch_id"),
    }).select(*CUSTOMER_OUTPUT)


def product_rows(raw_products: DataFrame, clock: Clock = None) -> DataFrame:
    """Cleaned and typed product rows with the batch they came from."""
    df = cleanse.normalize_columns(raw_products)
    df = cleanse.type_products(cleanse.clean_product_names(df), clock)
    return df.withColumn("source_batch_id", F.col("batch_id")).select(*PRODUCT_OUTPUT)


def current_per_key(rows: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """One row per non-NULL key: newest batch, then greatest ``compared`` as text."""
    order = dedupe.newest_then_greatest(rows, "source_batch_id", compared)
    return dedupe.first_per_key(rows.where(F.col(key).isNotNull()), [key], order)


def build_customers(raw_customers: DataFrame, clock: Clock = None) -> DataFrame:
    """The customer dimension: one current cleaned row per customer ID."""
    compared = CUSTOMER_DIMENSION[1:] + ["file_path", "ingestion_timestamp"]
    return current_per_key(customer_rows(raw_customers, clock), "customer_id", compared)


def build_products(raw_products: DataFrame, clock: Clock = None) -> DataFrame:
    """The product dimension: one current cleaned row per product ID."""
    compared = PRODUCT_DIMENSION[1:] + ["file_path", "ingestion_timestamp"]
    return current_per_key(product_rows(raw_products, clock), "product_id", compared)


# ------------------------------------------------------ as of load time


def dimension_versions(rows: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Each key's value after every batch that delivered it, with the batch range it held.

    One row per key and delivering batch (chosen within the batch like the
    current row), valid from that batch up to, not including, the key's next
    delivering batch (``valid_to`` NULL for the current version).
    """
    per_batch = dedupe.first_per_key(
        rows.where(F.col(key).isNotNull()), [key, "source_batch_id"],
        dedupe.newest_then_greatest(rows, "source_batch_id", compared))
    nxt = F.lead("source_batch_id").over(Window.partitionBy(key).orderBy("source_batch_id"))
    return per_batch.withColumns({"valid_from": F.col("source_batch_id"), "valid_to": nxt})


def join_as_of(lines: DataFrame, versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left-join the dimension version each line's batch saw, by key and batch range.

    Version ranges of one key do not overlap, so no line is multiplied; the
    equi-join on the key keeps the work per line bounded by that key's
    number of versions.
    """
    checkpoint_root(lines.sparkSession)
    side = versions.select(key, "valid_from", "valid_to", *columns).checkpoint().alias("d")
    if enrich.fits_broadcast(side):
        side = F.broadcast(side)
    line = lines.alias("l")
    cond = (
        (F.col(f"l.{key}") == F.col(f"d.{key}"))
        & (F.col("l.batch_id") >= F.col("d.valid_from"))
        & (F.col("d.valid_to").isNull() | (F.col("l.batch_id") < F.col("d.valid_to")))
    )
    return line.join(side, cond, "left").select("l.*", *[F.col(f"d.{c}") for c in columns])


def lines_as_loaded(valid: DataFrame, raw_products: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Orders as batch-by-batch runs leave them: each order's newest valid line, enriched
    with the dimensions as they stood after that line's batch."""
    products = dimension_versions(
        product_rows(raw_products), "product_id",
        PRODUCT_DIMENSION[1:] + ["file_path", "ingestion_timestamp"])
    customers = dimension_versions(
        customer_rows(raw_customers), "customer_id",
        CUSTOMER_DIMENSION[1:] + ["file_path", "ingestion_timestamp"])
    lines = latest_order_lines(valid)
    lines = join_as_of(lines, products, "product_id", ["category", "sub_category"])
    lines = join_as_of(lines, customers, "customer_id", ["customer_name", "country"])
    return enrich.fill_unknown_members(lines, UNKNOWN_MEMBERS)


def build_gold_as_loaded(valid: DataFrame, raw_products: DataFrame,
                         raw_customers: DataFrame) -> DataFrame:
    """Gold as batch-by-batch runs leave it."""
    return build_gold(silver_order_rows(lines_as_loaded(valid, raw_products, raw_customers)))


# ------------------------------------------------------------------ gold


def build_gold(silver_orders: DataFrame) -> DataFrame:
    """The gold table: profit summed at year, category, sub-category, customer name."""
    return aggregate.sales_performance(silver_orders)

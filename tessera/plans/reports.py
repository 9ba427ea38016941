"""Queries over the bronze tables that derive silver, gold and report rows.

Each public function takes a session and the folder holding the tables
(``raw_orders``, ``raw_products``, ``raw_customers``, ``pipeline_versions``)
and returns a lazy DataFrame.  Only dimensions that are joined are computed at once, into
the checkpoint folder, since they are measured first and used several times.  The jobs that
maintain stored tables are in ``tessera.plans.jobs``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse
from tessera.operators import aggregate, changes, cleanse, dedupe, incremental, quality, upsert
from tessera.operators.enrich import join_dimension
from tessera.plans import sales
from tessera.schemas import (
    BRONZE_SCHEMA,
    BRONZE_TABLES,
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    PRODUCTION_CATALOG,
    SILVER_ORDERS,
    TOTAL,
)
from tessera.session import checkpoint_root, read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_orders")


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_products")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_customers")


def _control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pipeline_versions")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ cleaning


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze order rows with normalised column names and untouched values."""
    return cleanse.normalize_columns(_orders(spark, tables_dir))


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer row's raw name beside its cleaned name and name parts."""
    raw = cleanse.normalize_columns(_customers(spark, tables_dir))
    df = cleanse.clean_names(raw.withColumn("raw_name", F.col("customer_name")), source="raw_name")
    return df.select("customer_id", "raw_name", "customer_name", "first_name", "last_name")


def clean_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer row's raw phone beside its digits-only form."""
    raw = cleanse.normalize_columns(_customers(spark, tables_dir))
    df = cleanse.clean_phones(raw.withColumn("raw_phone", F.col("phone")))
    return df.select("customer_id", "raw_phone", "phone")


def clean_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product row's raw name beside its name without encoding debris."""
    raw = cleanse.normalize_columns(_products(spark, tables_dir))
    df = cleanse.clean_product_names(raw.withColumn("raw_name", F.col("product_name")))
    return df.select("product_id", "raw_name", "product_name")


def type_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product row's raw price beside its DECIMAL(10,2) value."""
    raw = cleanse.normalize_columns(_products(spark, tables_dir))
    df = cleanse.type_products(raw.withColumn("raw_price", F.col("price_per_product")))
    return df.select("product_id", "raw_price", "price_per_product", "processing_timestamp")


def type_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze order lines with typed dates, counts and amounts."""
    return sales.typed_orders(_orders(spark, tables_dir))


def order_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed order line's month text and year."""
    df = cleanse.order_periods(sales.typed_orders(_orders(spark, tables_dir)))
    return df.select("row_id", "order_id", "batch_id", "order_date", "year_month", "order_year")


# ------------------------------------------------------------- quality


def quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines with their critical and warning flags and reason."""
    return sales.flagged_orders(_orders(spark, tables_dir)).select(
        "row_id", "order_id", "product_id", "customer_id", "order_date", "ship_date",
        "discount", "batch_id", "is_critical", "is_warning", "quarantine_reason",
    )


def valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines that pass every critical rule."""
    return sales.valid_orders(_orders(spark, tables_dir))


def orders_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that fail a critical rule, cannot be decided or carry a warning."""
    return sales.quarantined_orders(_orders(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines counted by batch, severity and reason."""
    return (
        orders_quarantine(spark, tables_dir)
        .groupBy("batch_id", "severity_level", "quarantine_reason")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("row_id").alias("distinct_row_ids"),
        )
    )


def quality_report_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch: all, valid, critical, undecidable and warned order lines."""
    crit, warn = F.col("is_critical"), F.col("is_warning")
    return sales.flagged_orders(_orders(spark, tables_dir)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(crit == F.lit(False)).alias("valid_rows"),
        F.count_if(crit).alias("critical_rows"),
        F.count_if(crit.isNull()).alias("null_critical_rows"),
        F.count_if(warn).alias("warning_rows"),
        F.count_if((crit == F.lit(False)) & warn).alias("valid_warning_rows"),
    )


TYPED_FROM_TEXT = ["row_id", "order_date", "ship_date", "quantity", "price", "discount", "profit"]


def typing_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and typed column: delivered values that did not parse."""
    raw = cleanse.normalize_columns(_orders(spark, tables_dir))
    parsed = {
        "row_id": parse.integer_text(raw["row_id"]),
        "order_date": parse.day_first_timestamp(raw["order_date"]),
        "ship_date": parse.day_first_timestamp(raw["ship_date"]),
        "quantity": parse.integer_text(raw["quantity"]),
        "price": parse.decimal_text(raw["price"], 10, 2),
        "discount": parse.decimal_text(raw["discount"], 5, 2),
        "profit": parse.decimal_text(raw["profit"], 10, 2),
    }
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNotNull() & parsed[c].isNull()).alias(f"f__{c}") for c in TYPED_FROM_TEXT
    ]
    wide = raw.groupBy("batch_id").agg(*aggs)
    pairs = ", ".join(f"'{c}', `f__{c}`" for c in TYPED_FROM_TEXT)
    return wide.select(
        "batch_id", F.expr(f"stack({len(TYPED_FROM_TEXT)}, {pairs}) as (column_name, failures)"),
        "rows",
    ).select("batch_id", "column_name", "rows", "failures")


REQUIRED_COLUMNS = {
    "raw_orders": ["order_id", "product_id", "customer_id", "order_date", "ship_date"],
    "raw_products": ["product_id"],
    "raw_customers": ["customer_id"],
}


def required_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per bronze table, batch and column that silver requires."""
    frames = []
    for table, columns in REQUIRED_COLUMNS.items():
        df = read_table(spark, tables_dir, table)
        counts = quality.null_counts(df, columns, by=["batch_id"])
        frames.append(counts.select(
            F.lit(table).alias("table_name"), "column_name", "batch_id", "rows",
            F.col("null_rows").cast("long").alias("null_rows"),
        ))
    return _union_all(frames)


# --------------------------------------------------------- dimensions


def customers_dimension(spark: SparkSession, tables_dir: str, up_to: int | None = None) -> DataFrame:
    """The customer dimension built from bronze batches up to ``up_to`` (all when None)."""
    raw = _customers(spark, tables_dir)
    if up_to is not None:
        raw = raw.where(F.col("batch_id") <= up_to)
    return sales.build_customers(raw)


def products_dimension(spark: SparkSession, tables_dir: str, up_to: int | None = None) -> DataFrame:
    """The product dimension built from bronze batches up to ``up_to`` (all when None)."""
    raw = _products(spark, tables_dir)
    if up_to is not None:
        raw = raw.where(F.col("batch_id") <= up_to)
    return sales.build_products(raw)


def snapshot_as_of(spark: SparkSession, tables_dir: str, version: int = 10) -> DataFrame:
    """The product dimension as it stood after load batch ``version``."""
    return products_dimension(spark, tables_dir, up_to=version)


def change_feed(spark: SparkSession, tables_dir: str, old_version: int = 8,
                new_version: int = 16) -> DataFrame:
    """Net customer-dimension changes between two load batches."""
    old = customers_dimension(spark, tables_dir, up_to=old_version)
    new = customers_dimension(spark, tables_dir, up_to=new_version)
    return changes.change_feed(old, new, "customer_id", CUSTOMER_DIMENSION[1:])


def changed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer changes to apply downstream: inserts and update post-images."""
    return changes.rows_to_apply(change_feed(spark, tables_dir))


def upsert_scd1(spark: SparkSession, tables_dir: str, version: int = 12) -> DataFrame:
    """The product dimension after batch ``version`` upserted with every later batch."""
    target = snapshot_as_of(spark, tables_dir, version)
    later = _products(spark, tables_dir).where(F.col("batch_id") > version)
    return upsert.upsert(target, sales.build_products(later), ["product_id"])


def shared_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer names held by more than one customer ID."""
    return (
        customers_dimension(spark, tables_dir)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(F.countDistinct("customer_id").alias("customers"))
        .where(F.col("customers") >= 2)
    )


def dimension_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys delivered more than once in one batch with differing values."""
    frames = []
    for table, key in (("raw_products", "product_id"), ("raw_customers", "customer_id")):
        df = read_table(spark, tables_dir, table)
        business = df.columns[: df.columns.index("file_path")]
        versions = df.where(F.col(key).isNotNull()).groupBy("batch_id", *business).count()
        frames.append(
            versions.groupBy(key, "batch_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("count").alias("rows"))
            .where(F.col("versions") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                    "batch_id", "versions", "rows")
        )
    return _union_all(frames)


# -------------------------------------------------------------- orders


def dedupe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid line per order: newest batch first, then lowest row ID."""
    lines = sales.latest_order_lines(valid_orders(spark, tables_dir))
    return lines.select("order_id", "row_id", "batch_id", "order_date", "product_id",
                        "customer_id", "profit")


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line with its dimension attributes or the Unknown defaults."""
    lines = sales.enrich_lines(
        valid_orders(spark, tables_dir),
        products_dimension(spark, tables_dir),
        customers_dimension(spark, tables_dir),
    )
    return lines.select("row_id", "order_id", "batch_id", "product_id", "customer_id",
                        "category", "sub_category", "customer_name", "country", "profit")


def silver_orders_from(spark: SparkSession, tables_dir: str, lo: int | None = None,
                       hi: int | None = None) -> DataFrame:
    """Silver orders built from the valid lines of batches ``lo`` to ``hi`` (open when None)."""
    valid = valid_orders(spark, tables_dir)
    if lo is not None:
        valid = valid.where(F.col("batch_id") >= lo)
    if hi is not None:
        valid = valid.where(F.col("batch_id") <= hi)
    return sales.build_silver_orders(valid, *_joined_dimensions(spark, tables_dir))


def _joined_dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The keys and joined values of both dimensions, each built once."""
    checkpoint_root(spark)
    products = products_dimension(spark, tables_dir).select("product_id", "category", "sub_category")
    customers = customers_dimension(spark, tables_dir).select("customer_id", "customer_name", "country")
    return products.checkpoint(), customers.checkpoint()


def _order_months(spark: SparkSession, tables_dir: str, where: str = "true") -> DataFrame:
    """The month of each order's current line among the valid lines that ``where`` keeps."""
    return sales.latest_order_lines(valid_orders(spark, tables_dir).where(where)).select("order_id", "year_month")


def silver_orders_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders rebuilt from every batch."""
    return silver_orders_from(spark, tables_dir)


def orders_changed_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose valid lines fall in more than one month, with their current month."""
    per_order = (
        valid_orders(spark, tables_dir)
        .groupBy("order_id")
        .agg(
            F.countDistinct("year_month").alias("months"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .where(F.col("months") >= 2)
    )
    current = _order_months(spark, tables_dir).withColumnRenamed("year_month", "current_year_month")
    return per_order.join(current, "order_id", "left")


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: valid lines whose product or customer is missing from the dimensions."""
    products, customers = _joined_dimensions(spark, tables_dir)
    products = products.select("product_id", F.lit(True).alias("__product"))
    customers = customers.select(
        "customer_id", F.lit(True).alias("__customer"),
        F.col("customer_name").isNull().alias("__unnamed"))
    lines = valid_orders(spark, tables_dir).select("batch_id", "product_id", "customer_id")
    lines = join_dimension(lines, products, "product_id", ["__product"])
    lines = join_dimension(lines, customers, "customer_id", ["__customer", "__unnamed"])
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("__product").isNull()).alias("missing_product"),
        F.count_if(F.col("__customer").isNull()).alias("missing_customer"),
        F.count_if(F.col("__unnamed") == F.lit(True)).alias("unnamed_customer"),
    )


def affected_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months an upsert of the batches after the order watermark must rewrite."""
    wm = incremental.watermark(_control(spark, tables_dir), "raw_orders")
    source = _order_months(spark, tables_dir, f"batch_id > {wm}")
    target = _order_months(spark, tables_dir, f"batch_id <= {wm}")
    return upsert.affected_partitions(target, source, "order_id", "year_month")


def upsert_partition_pruned(spark: SparkSession, tables_dir: str, split: int = 17) -> DataFrame:
    """Silver orders of batches up to ``split`` upserted with those of later batches."""
    target = silver_orders_from(spark, tables_dir, hi=split)
    source = silver_orders_from(spark, tables_dir, lo=split + 1)
    return upsert.upsert(target, source, ["order_id"]).select(*SILVER_ORDERS)


# ---------------------------------------------------------------- gold


def sales_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit summed by year, category, sub-category and customer name."""
    return sales.build_gold(silver_orders_rebuild(spark, tables_dir))


def profit_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold profit per order year."""
    return aggregate.profit_report(sales_performance(spark, tables_dir), ["order_year"])


def profit_by_year_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold profit per order year and category."""
    return aggregate.profit_report(sales_performance(spark, tables_dir), ["order_year", "category"])


def profit_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold profit per customer name over all years (the measure keeps its name)."""
    return aggregate.profit_report(sales_performance(spark, tables_dir), ["customer_name"])


def profit_by_year_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold profit per order year and customer name."""
    return aggregate.profit_report(
        sales_performance(spark, tables_dir), ["order_year", "customer_name"])


def profit_by_year_line_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per order year keeping every order line, not one line per order."""
    lines = dedupe.first_per_key(
        valid_orders(spark, tables_dir), ["order_id", "row_id"],
        [F.col("batch_id").desc(), F.col("profit").asc_nulls_last(),
         F.col("order_date").asc_nulls_last(), F.col("file_path").asc_nulls_last()],
    )
    return lines.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("profit").cast(TOTAL).alias("profit_by_year"))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total profit of silver orders, gold and each report; all six must agree."""
    silver = silver_orders_rebuild(spark, tables_dir)
    gold = sales.build_gold(silver).checkpoint()  # five totals are taken from it
    reports = {
        "profit_by_year": ["order_year"],
        "profit_by_year_category": ["order_year", "category"],
        "profit_by_customer": ["customer_name"],
        "profit_by_year_customer": ["order_year", "customer_name"],
    }
    frames = [
        aggregate.column_total(silver, "profit").select(F.lit("silver_orders").alias("source"), "total_profit"),
        aggregate.column_total(gold, "total_profit").select(F.lit("sales_performance").alias("source"), "total_profit"),
    ]
    for name, grain in reports.items():
        frames.append(
            aggregate.column_total(aggregate.profit_report(gold, grain), "profit_by_year")
            .select(F.lit(name).alias("source"), "total_profit"))
    return _union_all(frames)


def replay_batches_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as batch-by-batch runs leave it, orders keeping dimension values of their load."""
    return sales.build_gold_as_loaded(
        valid_orders(spark, tables_dir), _products(spark, tables_dir), _customers(spark, tables_dir))


# Lateness bands of an order line: days from its order date to its load.
LATENESS_BANDS = [(30, "0-30 days"), (90, "31-90 days"), (365, "91-365 days")]
LATEST_BAND = "over 365 days"
# An order dated after its load is not late but misdated.
FUTURE_BAND = "dated after load"


def late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load batch and lateness band: valid lines and their profit.

    Lateness is the number of whole days from a line's order date to the
    time its file was loaded; late lines land in old month partitions.
    """
    lines = valid_orders(spark, tables_dir)
    days = F.datediff(parse.utc_day("ingestion_timestamp"), parse.utc_day("order_date"))
    band = F.lit(LATEST_BAND)
    for limit, name in reversed(LATENESS_BANDS):
        band = F.when(days <= limit, F.lit(name)).otherwise(band)
    band = F.when(days < 0, F.lit(FUTURE_BAND)).otherwise(band)
    return lines.withColumn("lateness_band", band).groupBy("batch_id", "lateness_band").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("profit").cast(TOTAL).alias("profit"),
    )


def customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each customer key held, with the load batches it was current for."""
    versions = sales.dimension_versions(
        sales.customer_rows(_customers(spark, tables_dir)), "customer_id",
        CUSTOMER_DIMENSION[1:] + ["file_path", "ingestion_timestamp"])
    return versions.select("customer_id", "valid_from", "valid_to", *CUSTOMER_DIMENSION[1:])


def product_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each product key held, with the load batches it was current for."""
    versions = sales.dimension_versions(
        sales.product_rows(_products(spark, tables_dir)), "product_id",
        PRODUCT_DIMENSION[1:] + ["file_path", "ingestion_timestamp"])
    return versions.select("product_id", "valid_from", "valid_to", *PRODUCT_DIMENSION[1:])


# ------------------------------------------------------- incremental


def latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest load batch and row count of each bronze table."""
    return _union_all([
        read_table(spark, tables_dir, t).agg(
            F.max("batch_id").alias("latest_batch_id"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "latest_batch_id", "rows")
        for t in BRONZE_TABLES
    ])


def _production_watermarks(control: DataFrame) -> DataFrame:
    return (
        control.where((F.col("catalog_name") == PRODUCTION_CATALOG)
                      & (F.col("schema_name") == BRONZE_SCHEMA))
        .groupBy("table_name")
        .agg(F.max("last_processed_ver_num").cast("long").alias("last_processed"))
    )


def ingestion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze table: watermark, newest batch, and the batches and rows still pending."""
    per_batch = _union_all([
        read_table(spark, tables_dir, t).groupBy("batch_id").count()
        .select(F.lit(t).alias("table_name"), "batch_id", "count")
        for t in BRONZE_TABLES
    ])
    marks = _production_watermarks(_control(spark, tables_dir))
    joined = per_batch.join(F.broadcast(marks), "table_name", "left").withColumn(
        "last_processed", F.coalesce("last_processed", F.lit(incremental.NEVER_PROCESSED).cast("long")))
    pending = F.col("batch_id") > F.col("last_processed")
    return joined.groupBy("table_name", "last_processed").agg(
        F.max("batch_id").alias("latest_batch_id"),
        F.count_if(pending).alias("pending_batches"),
        F.coalesce(F.sum(F.when(pending, F.col("count"))), F.lit(0)).cast("long").alias("pending_rows"),
    ).select("table_name", "last_processed", "latest_batch_id", "pending_batches", "pending_rows")


def incremental_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze order rows of the batches after the order watermark through the newest."""
    raw = _orders(spark, tables_dir)
    lo, hi, _ = incremental.resolve_range(
        None, None, incremental.watermark(_control(spark, tables_dir), "raw_orders"),
        incremental.latest_batch(raw))
    return incremental.batch_range(raw, lo, hi)


def backfill_range_read(spark: SparkSession, tables_dir: str, start: str = " 3 ",
                        end: str = "") -> DataFrame:
    """Bronze order rows of an explicit batch range; blank bounds fall back to the defaults."""
    raw = _orders(spark, tables_dir)
    lo, hi, _ = incremental.resolve_range(
        start, end, incremental.watermark(_control(spark, tables_dir), "raw_orders"),
        incremental.latest_batch(raw))
    return incremental.batch_range(raw, lo, hi)


# -------------------------------------------------------------- audits


def _row_copies(df: DataFrame) -> DataFrame:
    """Each distinct row with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))


def bronze_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze table, file and batch: rows and extra exact copies, where any exist."""
    frames = []
    for t in BRONZE_TABLES:
        grouped = _row_copies(read_table(spark, tables_dir, t)).groupBy("file_path", "batch_id").agg(
            F.sum("__copies").alias("rows"),
            F.sum(F.col("__copies") - 1).alias("extra_copies"),
        )
        frames.append(grouped.where(F.col("extra_copies") > 0).select(
            F.lit(t).alias("table_name"), "file_path", "batch_id",
            F.col("rows").cast("long"), F.col("extra_copies").cast("long")))
    return _union_all(frames)


def file_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze table and loaded file: rows, distinct rows, load batch and first load time."""
    frames = []
    for t in BRONZE_TABLES:
        grouped = _row_copies(read_table(spark, tables_dir, t)).groupBy(
            "file_path", "file_modification_time", "batch_id").agg(
            F.sum("__copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("ingestion_timestamp").alias("first_ingested"),
        )
        frames.append(grouped.select(F.lit(t).alias("table_name"), "file_path",
                                     "file_modification_time", "batch_id", "rows",
                                     "distinct_rows", "first_ingested"))
    return _union_all(frames)

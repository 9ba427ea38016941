"""Job runs over a fresh warehouse, returning the tables they leave behind.

Each function takes a session and the folder of delivered tables, creates a
new warehouse below the cluster's checkpoint folder, runs the jobs in the
order a deployment runs them, and returns a stored table read back.  The
state before the run (what earlier runs would have left) is rebuilt first,
from the batches the control table says are already processed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import aggregate, incremental, layout
from tessera.plans import corrections, ingest, jobs, reports, sales
from tessera.plans.warehouse import Warehouse
from tessera.schemas import BRONZE_TABLES, CONTROL_COLUMNS, SILVER_ORDERS
from tessera.session import read_table, work_dir
from tessera.streaming.orders import stream_orders_to_silver


def new_warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A warehouse whose bronze tables and control table start as the delivered ones."""
    return Warehouse(spark, work_dir(spark, label), seed_dir=tables_dir)


def bootstrap_dimensions(wh: Warehouse) -> None:
    """Build both dimensions as the earlier runs left them, then run them incrementally."""
    for table, run in (("raw_customers", jobs.run_silver_customers),
                       ("raw_products", jobs.run_silver_products)):
        done = wh.watermark(table)
        if done >= 0:
            run(wh, start=0, end=done)
        run(wh)


def bootstrap_orders(wh: Warehouse) -> int:
    """Build silver orders from the batches already processed; returns their watermark."""
    done = wh.watermark("raw_orders")
    if done >= 0:
        jobs.run_silver_orders(wh, start=0, end=done)
    return done


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after an incremental run on top of the earlier state."""
    wh = new_warehouse(spark, tables_dir, "silver-customers")
    done = wh.watermark("raw_customers")
    if done >= 0:
        jobs.run_silver_customers(wh, start=0, end=done)
    jobs.run_silver_customers(wh)
    return jobs.silver_customers(wh).select(*sales.CUSTOMER_OUTPUT)


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension after an incremental run on top of the earlier state."""
    wh = new_warehouse(spark, tables_dir, "silver-products")
    done = wh.watermark("raw_products")
    if done >= 0:
        jobs.run_silver_products(wh, start=0, end=done)
    jobs.run_silver_products(wh)
    return jobs.silver_products(wh).select(*sales.PRODUCT_OUTPUT)


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders after an incremental run on top of the earlier state."""
    wh = new_warehouse(spark, tables_dir, "silver-orders")
    bootstrap_dimensions(wh)
    bootstrap_orders(wh)
    jobs.run_silver_orders(wh)
    return jobs.silver_orders(wh).select(*SILVER_ORDERS)


def upsert_partition_pruned(spark: SparkSession, tables_dir: str, split: int = 17) -> DataFrame:
    """A month-partitioned order table of the batches up to ``split`` after the later batches came in."""
    wh = new_warehouse(spark, tables_dir, "order-months")
    earlier = reports.silver_orders_from(spark, tables_dir, hi=split)
    later = reports.silver_orders_from(spark, tables_dir, lo=split + 1)
    for source in (earlier, later):
        jobs.upsert_months(wh, "order_months", source)
    return wh.read_partitioned("order_months", later.schema).select(*SILVER_ORDERS)


def advance_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The control table after incremental runs of the three silver jobs."""
    wh = new_warehouse(spark, tables_dir, "watermarks")
    bootstrap_dimensions(wh)
    bootstrap_orders(wh)
    jobs.run_silver_orders(wh)
    return wh.control().select(*CONTROL_COLUMNS)


def orders_backfill(spark: SparkSession, tables_dir: str, start: str = "5",
                    end: str = "9") -> DataFrame:
    """The silver rows a backfill of an explicit batch range computes.

    The warehouse is first brought up to date, so the backfill runs against
    a table holding newer rows, which it must not overwrite.
    """
    wh = new_warehouse(spark, tables_dir, "orders-backfill")
    bootstrap_dimensions(wh)
    bootstrap_orders(wh)
    jobs.run_silver_orders(wh)
    _, computed = jobs.run_silver_orders(wh, start=start, end=end)
    return computed


def gold_sales_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after a first full run and one incremental refresh from silver changes."""
    wh = new_warehouse(spark, tables_dir, "gold")
    bootstrap_dimensions(wh)
    bootstrap_orders(wh)
    jobs.run_gold(wh)
    jobs.run_silver_orders(wh)
    jobs.run_gold(wh)
    return jobs.gold(wh)


def _after_increment(spark: SparkSession, tables_dir: str, label: str):
    """A warehouse after silver orders absorbed the batches past the order watermark,
    with the months that increment touched."""
    wh = new_warehouse(spark, tables_dir, label)
    bootstrap_dimensions(wh)
    bootstrap_orders(wh)
    result, _ = jobs.run_silver_orders(wh)
    return wh, sorted(result.partitions)


def compact_partitions(spark: SparkSession, tables_dir: str,
                       rows_per_file: int = layout.DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """Rows of the months an increment touched, after compacting those months' files."""
    wh, months = _after_increment(spark, tables_dir, "compact")
    jobs.compact_orders(wh, months, rows_per_file)
    return jobs.silver_orders(wh).where(F.col("year_month").isin(months)).select(*SILVER_ORDERS)


def zorder_partitions(spark: SparkSession, tables_dir: str,
                      rows_per_file: int = layout.DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """Rows of the months an increment touched, after Z-order clustering those months."""
    wh, months = _after_increment(spark, tables_dir, "zorder")
    jobs.zorder_orders(wh, months, rows_per_file)
    return jobs.silver_orders(wh).where(F.col("year_month").isin(months)).select(*SILVER_ORDERS)


def orders_stream_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders after a file stream over bronze orders has consumed every row."""
    wh = new_warehouse(spark, tables_dir, "orders-stream")
    jobs.run_silver_customers(wh, refresh=True)
    jobs.run_silver_products(wh, refresh=True)
    # A stream reads folders: that of the part files, or the one that holds the table's only file.
    folder, name = tables_dir.rstrip("/"), "raw_orders.parquet"
    one_file = any(f.endswith(f"/{name}") for f in read_table(spark, tables_dir, "raw_orders").inputFiles())
    source, pattern = (folder, name) if one_file else (f"{folder}/{name}", None)
    stream_orders_to_silver(spark, wh, source, wh.path("_streams", "orders_to_silver"), file_pattern=pattern)
    return jobs.silver_orders(wh).select(*SILVER_ORDERS)


def filled_warehouse(spark: SparkSession, tables_dir: str, label: str,
                     owned: Sequence[str] = tuple(BRONZE_TABLES)) -> Warehouse:
    """A warehouse with silver and gold built from all batches, which owns the bronze tables ``owned``.

    Only those can be corrected; the others are read as delivered, without a copy.
    """
    wh = Warehouse(spark, work_dir(spark, label), seed_dir=tables_dir, seed_control=False, owned=tuple(owned))
    for table in owned:
        wh.adopt_bronze(table, read_table(spark, tables_dir, table))
    build_all(wh)
    return wh


def build_all(wh: Warehouse) -> None:
    """Build silver and gold from every batch."""
    jobs.run_silver_customers(wh, refresh=True)
    jobs.run_silver_products(wh, refresh=True)
    jobs.run_silver_orders(wh, refresh=True)
    jobs.run_gold(wh)


def withdraw_batch(spark: SparkSession, tables_dir: str, batch: int = 15) -> DataFrame:
    """What taking order batch ``batch`` back does to the orders whose stored row came from it."""
    return corrections.withdraw_batch(filled_warehouse(spark, tables_dir, "withdraw"), batch)


def erase_customers(spark: SparkSession, tables_dir: str,
                    customer_ids: tuple[str, ...] = ("CU-00000001", "CU-00000002")) -> DataFrame:
    """Gold after the personal data of some customers was erased from all tables."""
    wh = filled_warehouse(spark, tables_dir, "erase", owned=["raw_customers"])
    corrections.erase_customers(wh, list(customer_ids))
    return jobs.gold(wh)


def repair_quarantine(spark: SparkSession, tables_dir: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Orders that stand for a line once its dates are also read in ``date_format``."""
    wh = new_warehouse(spark, tables_dir, "repair-quarantine")
    build_all(wh)
    return corrections.repair_quarantine(wh, date_format)


def promote_rescued_fields(spark: SparkSession, tables_dir: str,
                           fields: tuple[str, ...] = ("Gift Note", "Coupon Code")) -> DataFrame:
    """Bronze orders after fields that were only rescued got columns of their own."""
    wh = Warehouse(spark, work_dir(spark, "promote-fields"))
    wh.adopt_bronze("raw_orders", read_table(spark, tables_dir, "raw_orders"))
    corrections.promote_rescued_fields(wh, "raw_orders", list(fields))
    rows = wh.bronze("raw_orders")
    lineage = ["file_path", "file_modification_time", "ingestion_timestamp", "rescued_data", "batch_id"]
    return rows.select(*[c for c in rows.columns if c not in lineage], *lineage)


def refresh_order_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose product or customer values changed since the orders were loaded, brought up to date.

    The orders start with the values that were known when their batch came.
    """
    wh = new_warehouse(spark, tables_dir, "refresh-dimensions")
    jobs.run_silver_customers(wh, refresh=True)
    jobs.run_silver_products(wh, refresh=True)
    tables = [read_table(spark, tables_dir, t) for t in BRONZE_TABLES]
    lines = sales.lines_as_loaded(sales.valid_orders(tables[0]), *tables[1:])
    jobs.upsert_orders(wh, jobs.stored_order_rows(lines).checkpoint())
    jobs.run_gold(wh)
    return corrections.refresh_order_dimensions(wh)


def refresh_all(wh: Warehouse, listing: DataFrame, clock=None) -> None:
    """Load waiting landing files, then bring silver and gold up to date, in order.

    A silver table that was never written is rebuilt from every batch;
    afterwards each job only reads the batches after its watermark.  The
    first failing job raises, and later jobs do not run.
    """
    for table in ("raw_customers", "raw_products", "raw_orders"):
        ingest.load_files(wh, table, listing, clock)
    fresh = {name: not wh.exists(name) for name in
             (jobs.CUSTOMERS_TABLE, jobs.PRODUCTS_TABLE, jobs.ORDERS_TABLE)}
    jobs.run_silver_customers(wh, refresh=fresh[jobs.CUSTOMERS_TABLE], clock=clock)
    jobs.run_silver_products(wh, refresh=fresh[jobs.PRODUCTS_TABLE], clock=clock)
    jobs.run_silver_orders(wh, refresh=fresh[jobs.ORDERS_TABLE], clock=clock)
    jobs.run_gold(wh)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit by year after loading the landing files and refreshing silver and gold."""
    wh = new_warehouse(spark, tables_dir, "full-refresh")
    refresh_all(wh, read_table(spark, tables_dir, "landing_files"))
    return aggregate.profit_report(jobs.gold(wh), ["order_year"])


def replay_batches(wh: Warehouse) -> None:
    """Run the dimension, order and gold jobs batch after batch, oldest first.

    Each run reads one more batch and moves its watermark, so orders are
    enriched with the dimensions as they stood when their batch was loaded.
    """
    newest = max(incremental.latest_batch(wh.bronze(t)) or 0
                 for t in ("raw_orders", "raw_products", "raw_customers"))
    for b in range(0, newest + 1):
        jobs.run_silver_customers(wh, end=str(b))
        jobs.run_silver_products(wh, end=str(b))
        jobs.run_silver_orders(wh, end=str(b))
        jobs.run_gold(wh)


def replay_batches_incremental_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after replaying every batch through the jobs from an empty warehouse."""
    wh = Warehouse(spark, work_dir(spark, "replay"), seed_dir=tables_dir, seed_control=False)
    replay_batches(wh)
    return jobs.gold(wh)

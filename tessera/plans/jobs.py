"""Silver and gold jobs that maintain stored tables incrementally.

Each job reads the bronze batches after its watermark (or an explicit
backfill range), writes its tables, and only then moves the watermark, so a
failed run is simply run again.  Rerunning the same batches changes
nothing, and a run with no new batch is a no-op.

* ``run_silver_customers`` / ``run_silver_products``: clean the batches,
  keep one row per key, upsert into the dimension.
* ``run_silver_orders``: type and flag the lines, replace the batches'
  quarantine rows, enrich and deduplicate the valid lines, upsert them into
  the month-partitioned order table, and log which gold groups changed.
* ``run_gold``: aggregate the whole silver table on the first run, then add
  the logged differences, without reading the orders again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import incremental, layout, quality, upsert
from tessera.operators.cleanse import Clock
from tessera.operators.enrich import fits_broadcast
from tessera.plans import sales
from tessera.plans.warehouse import Warehouse
from tessera.schemas import (
    CUSTOMER_DIMENSION,
    GOLD_GRAIN,
    PRODUCT_DIMENSION,
    QUARANTINE_COLUMNS,
    SILVER_ORDER_REQUIRED,
    SILVER_ORDERS,
    SILVER_SCHEMA,
    TOTAL,
    struct_type,
)
from tessera.session import checkpoint_root

CUSTOMERS_TABLE = "silver/customers_enriched"
PRODUCTS_TABLE = "silver/products_enriched"
ORDERS_TABLE = "silver/orders_enriched"
QUARANTINE_TABLE = "silver/orders_quarantine"
CHANGES_TABLE = "silver/orders_changes"
# Versions of the change log whose orders are all in place.
APPLIED_TABLE = "silver/orders_changes_done"
GOLD_TABLE = "gold/agg_sales_performance"
BUCKET = "key_bucket"

CUSTOMERS_SCHEMA = struct_type(
    "customer_id string, customer_name string, first_name string, last_name string, "
    "email string, phone string, address string, segment string, country string, city string, "
    "state string, postal_code string, region string, file_path string, "
    "ingestion_timestamp timestamp, processing_timestamp timestamp, source_batch_id bigint, "
    "key_bucket int")
PRODUCTS_SCHEMA = struct_type(
    "product_id string, category string, sub_category string, product_name string, "
    "state string, price_per_product decimal(10,2), file_path string, "
    "ingestion_timestamp timestamp, processing_timestamp timestamp, source_batch_id bigint, "
    "key_bucket int")
# Silver orders also store the row ID of the line they came from, which
# decides between two lines of one order in the same batch, and the keys of
# its product and customer, by which later changes of those find the order.
# They are partitioned by month and then by a hash bucket of the order ID.
ORDER_BUCKET = "order_bucket"
ORDER_PARTITIONS = ["year_month", ORDER_BUCKET]
ORDERS_SCHEMA = struct_type(
    "order_id string, order_date timestamp, order_year int, year_month string, "
    "category string, sub_category string, customer_name string, country string, "
    "profit decimal(10,2), source_batch_id bigint, source_row_id int, product_id string, "
    "customer_id string, order_bucket int")
ORDER_ROWS_SCHEMA = StructType([f for f in ORDERS_SCHEMA.fields if f.name != ORDER_BUCKET])
QUARANTINE_SCHEMA = struct_type(
    "row_id int, quarantine_reason string, severity_level string, file_path string, "
    "ingestion_timestamp timestamp, processing_timestamp timestamp, batch_id bigint")
# By how much each version of the change log moves a gold group: the profit, the orders with a
# profit, and all orders.
CHANGES_SCHEMA = struct_type(
    "order_year int, category string, sub_category string, customer_name string, "
    "profit decimal(20,2), profits bigint, orders bigint, version int")
# Gold also stores how many orders a group has, so that differences can be added and emptied
# groups go, and the newest change that its year has taken in, so that none is added twice.
GOLD_SCHEMA = struct_type(
    "order_year int, category string, sub_category string, customer_name string, "
    "total_profit decimal(20,2), profits bigint, orders bigint, applied int")

# The control-table row recording which silver-order changes gold has absorbed.
GOLD_SOURCE = "orders_enriched"


@dataclass
class RunResult:
    """What one job run did: its batch range, whether it was a backfill, and whether it wrote."""

    table: str
    lo: int | None
    hi: int | None
    backfill: bool
    wrote: bool
    partitions: tuple = ()


# ------------------------------------------------------------- tables


def silver_customers(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned(CUSTOMERS_TABLE, CUSTOMERS_SCHEMA).drop(BUCKET)


def silver_products(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned(PRODUCTS_TABLE, PRODUCTS_SCHEMA).drop(BUCKET)


def silver_orders(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned(ORDERS_TABLE, ORDERS_SCHEMA)


def quarantine(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned(QUARANTINE_TABLE, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def gold(wh: Warehouse) -> DataFrame:
    return wh.read_partitioned(GOLD_TABLE, GOLD_SCHEMA).select(*GOLD_GRAIN, "total_profit")


# ------------------------------------------------------------ helpers


def _bounds(wh: Warehouse, table: str, start, end, refresh: bool):
    raw = wh.bronze(table)
    newest = incremental.latest_batch(raw)
    if refresh:
        return raw, 0, newest, False
    mark = wh.watermark(table)
    lo, hi, backfill = incremental.resolve_range(start, end, mark, newest)
    return raw, lo, hi, backfill


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _distinct_values(df: DataFrame, column: str) -> list:
    return [r[0] for r in df.select(column).distinct().collect()]


def _keys_side(df: DataFrame, keys: list[str]) -> DataFrame:
    side = df.select(*keys).distinct()
    return F.broadcast(side) if fits_broadcast(side) else side


def _upsert_dimension(wh: Warehouse, name: str, schema: StructType, source: DataFrame,
                      key: str) -> None:
    """Upsert one row per key into a bucketed dimension, rewriting touched buckets only.

    A stored row from a later batch than the incoming one is kept, so a
    backfill never overwrites newer values.
    """
    source = source.withColumn(BUCKET, _bucket(key, wh.key_buckets)).checkpoint()
    touched = _distinct_values(source, BUCKET)
    target = wh.read_partitioned(name, schema).where(F.col(BUCKET).isin(touched))

    def stored_wins(t: str, s: str) -> Column:
        return F.col(f"{t}source_batch_id") > F.col(f"{s}source_batch_id")

    merged = upsert.upsert_newest(target, source.select(*schema.fieldNames()), [key], stored_wins)
    wh.replace_partitions(name, merged, BUCKET, touched)


# --------------------------------------------------------- dimensions


def run_silver_customers(wh: Warehouse, start=None, end=None, refresh: bool = False,
                         clock: Clock = None) -> RunResult:
    """Clean new bronze customer batches and upsert them into the customer dimension."""
    raw, lo, hi, backfill = _bounds(wh, "raw_customers", start, end, refresh)
    if hi is None or lo > hi:
        return RunResult("raw_customers", lo, hi, backfill, False)
    rows = sales.customer_rows(incremental.batch_range(raw, lo, hi), clock)
    source = sales.current_per_key(
        rows, "customer_id", CUSTOMER_DIMENSION[1:] + ["file_path", "ingestion_timestamp"])
    _upsert_dimension(wh, CUSTOMERS_TABLE, CUSTOMERS_SCHEMA, source, "customer_id")
    if not backfill:
        wh.advance("raw_customers", hi)
    return RunResult("raw_customers", lo, hi, backfill, True)


def run_silver_products(wh: Warehouse, start=None, end=None, refresh: bool = False,
                        clock: Clock = None) -> RunResult:
    """Clean and type new bronze product batches and upsert them into the product dimension."""
    raw, lo, hi, backfill = _bounds(wh, "raw_products", start, end, refresh)
    if hi is None or lo > hi:
        return RunResult("raw_products", lo, hi, backfill, False)
    rows = sales.product_rows(incremental.batch_range(raw, lo, hi), clock)
    source = sales.current_per_key(
        rows, "product_id", PRODUCT_DIMENSION[1:] + ["file_path", "ingestion_timestamp"])
    _upsert_dimension(wh, PRODUCTS_TABLE, PRODUCTS_SCHEMA, source, "product_id")
    if not backfill:
        wh.advance("raw_products", hi)
    return RunResult("raw_products", lo, hi, backfill, True)


# -------------------------------------------------------------- orders


# What silver orders take from a line or need to choose between lines, and what quarantine takes besides.
ORDER_LINE_COLUMNS = ["row_id", "order_id", "order_date", "customer_id", "product_id", "profit", "file_path",
                      "batch_id", "order_year", "year_month"]
FLAGGED_COLUMNS = [*ORDER_LINE_COLUMNS, "ingestion_timestamp", "processing_timestamp",
                   "is_critical", "is_warning", "quarantine_reason"]


def lines_of_batches(raw: DataFrame, lo: int, hi: int) -> DataFrame:
    """Bronze order lines of the batches ``lo`` to ``hi``, spread so that all tasks share in typing them.

    A load lies in few files, so only a few tasks would read lines of a later range.  Lines of one
    order are dealt to one task, which then passes on only the best of them.
    """
    lines = incremental.batch_range(raw, lo, hi)
    return lines.repartition(F.coalesce("order_id", "row_id")) if lo > 0 else lines


def flagged_lines(lines: DataFrame, clock: Clock = None) -> DataFrame:
    """Flagged bronze lines, checkpointed with only the columns that quarantine and silver orders read."""
    return sales.flagged_orders(lines, clock).select(*FLAGGED_COLUMNS).checkpoint(eager=True)


def order_rows_for_batches(flagged: DataFrame, products: DataFrame,
                           customers: DataFrame) -> DataFrame:
    """Silver order rows (with ``source_row_id``) from flagged lines of some batches."""
    valid = quality.valid_rows(flagged).select(*ORDER_LINE_COLUMNS)
    return stored_order_rows(sales.enrich_lines(sales.latest_order_lines(valid), products, customers))


def stored_order_rows(lines: DataFrame) -> DataFrame:
    """Enriched lines, one per order, as rows of the silver order table."""
    return quality.conform_to_schema(lines, ORDER_ROWS_SCHEMA, {
        "source_batch_id": F.col("batch_id"), "source_row_id": F.col("row_id"),
    })


def outranks(t: str, s: str) -> Column:
    """An order row stands over another one from an older batch, or from the same batch with
    a higher row ID.  The arguments are the aliases of both, with a dot."""
    tb, sb = F.col(f"{t}source_batch_id"), F.col(f"{s}source_batch_id")
    tr, sr = F.col(f"{t}source_row_id"), F.col(f"{s}source_row_id")
    lower_row = (tr < sr) | (tr.isNotNull() & sr.isNull())
    return (tb > sb) | ((tb == sb) & lower_row)


def _partition_key(columns: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def upsert_orders(wh: Warehouse, source: DataFrame) -> list[str]:
    """Upsert one row per order into silver orders, rewriting only touched partitions.

    Silver orders are partitioned by month, then by a hash bucket of the order
    ID.  A (month, bucket) partition is touched when it receives a row or
    loses one whose order moves to another month; one left without rows is
    emptied.  A late order therefore rewrites one bucket of its month, not
    the month.  Orders that are stored just as they come in are left alone, so
    a repeated batch rewrites nothing.  What the others add to and take from
    gold groups is logged for ``run_gold``.  ``source`` must be checkpointed.
    Returns the touched months.
    """
    source = source.withColumn(ORDER_BUCKET, _bucket("order_id", wh.order_buckets)).select(*ORDERS_SCHEMA.fieldNames())
    if not wh.exists(ORDERS_TABLE):
        touched = sorted(tuple(r) for r in source.select(*ORDER_PARTITIONS).distinct().collect())
        if touched:
            _rewrite_orders(wh, source.limit(0), source, source, touched, reads_target=False)
        return sorted({m for m, _ in touched})
    buckets = _distinct_values(source, ORDER_BUCKET)
    target = silver_orders(wh)
    stored = target.where(F.col(ORDER_BUCKET).isin(buckets)).join(
        _keys_side(source, ["order_id"]), "order_id", "left_semi").select(*source.columns).checkpoint()
    t, s = stored.alias("t"), source.alias("s")
    same = reduce(and_, [F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in source.columns])
    settled = t.join(s, F.col("t.order_id") == F.col("s.order_id")).where(outranks("t.", "s.") | same) \
        .select(F.col("s.order_id").alias("order_id"))
    accepted = source.join(settled, "order_id", "left_anti").checkpoint(eager=True)
    accepted_keys = _keys_side(accepted, ["order_id"])
    before = stored.join(accepted_keys, "order_id", "left_semi")
    pairs = accepted.select(*ORDER_PARTITIONS).union(before.select(*ORDER_PARTITIONS)).distinct()
    touched = sorted(tuple(r) for r in pairs.collect())
    if not touched:
        return []
    in_touched = target.where(_partition_key(ORDER_PARTITIONS).isin(
        [f"{m}|{b}" for m, b in touched]))
    kept = in_touched.join(accepted_keys, "order_id", "left_anti")
    _rewrite_orders(wh, before, accepted, kept.unionByName(accepted), touched)
    return sorted({m for m, _ in touched})


def _rewrite_orders(wh: Warehouse, before: DataFrame, after: DataFrame, rows: DataFrame, touched: list[tuple],
                    reads_target: bool = True) -> None:
    """Replace the touched partitions by ``rows``, in which ``after`` stands for ``before``, and log the difference.

    The log is written first, since it reads the rows about to be replaced.  Only a version
    marked as done afterwards is exact; after a stop in between, gold computes its groups anew.
    """
    def signed(orders: DataFrame, sign: int) -> DataFrame:
        return orders.select(*GOLD_GRAIN, (F.col("profit") * sign).alias("profit"),
                             (F.col("profit").isNotNull().cast("long") * sign).alias("profits"),
                             F.lit(sign).cast("long").alias("orders"))

    version = wh.latest_version(CHANGES_TABLE) + 1
    moved = signed(before, -1).union(signed(after, 1)).groupBy(*GOLD_GRAIN).agg(
        F.coalesce(F.sum("profit"), F.lit(0)).cast(TOTAL).alias("profit"), F.sum("profits").alias("profits"), F.sum("orders").alias("orders"))
    wh.append_version(CHANGES_TABLE, moved, version)
    wh.replace_partitions(ORDERS_TABLE, rows, ORDER_PARTITIONS, touched, reads_target=reads_target)
    wh.append_version(APPLIED_TABLE, wh.spark.range(1), version)


def replace_orders(wh: Warehouse, before: DataFrame, after: DataFrame) -> list[str]:
    """Put the rows ``after`` in place of the stored orders ``before``; orders without a new row go.

    Both are checkpointed rows of silver orders.  Every order of ``after`` that is stored is in ``before``.
    Only the partitions that hold a row of either are rewritten, and the difference is logged for
    ``run_gold``.  Returns the touched months.
    """
    after = after.withColumn(ORDER_BUCKET, _bucket("order_id", wh.order_buckets)).select(*ORDERS_SCHEMA.fieldNames())
    touched = sorted(tuple(r) for r in before.select(*ORDER_PARTITIONS).union(after.select(*ORDER_PARTITIONS)).distinct().collect())
    if not touched:
        return []
    stored = silver_orders(wh).where(_partition_key(ORDER_PARTITIONS).isin([f"{m}|{b}" for m, b in touched]))
    kept = stored.join(_keys_side(before, ["order_id"]), "order_id", "left_anti")
    _rewrite_orders(wh, before, after, kept.unionByName(after), touched)
    return sorted({m for m, _ in touched})


def upsert_months(wh: Warehouse, name: str, source: DataFrame, key: str = "order_id",
                  month: str = "year_month") -> list[str]:
    """Upsert ``source`` into table ``name``, partitioned by month, whatever its other columns are.

    Only months that receive a row, or hold one that ``source`` replaces, are rewritten.  The
    table takes its columns from ``source`` when it is first written.  Returns those months.
    """
    checkpoint_root(wh.spark)
    source = source.checkpoint(eager=True)
    stored = wh.read_partitioned(name, source.schema)
    touched = sorted(r[0] for r in upsert.affected_partitions(stored, source, key, month).collect())
    merged = upsert.upsert(stored.where(F.col(month).isin(touched)), source, [key])
    wh.replace_partitions(name, merged, month, touched)
    return touched


def run_silver_orders(wh: Warehouse, start=None, end=None, refresh: bool = False,
                      clock: Clock = None) -> tuple[RunResult, DataFrame | None]:
    """Type, validate, enrich and deduplicate bronze order batches into silver orders.

    Returns the run and the silver rows it computed for its batches.
    """
    raw, lo, hi, backfill = _bounds(wh, "raw_orders", start, end, refresh)
    if hi is None or lo > hi:
        return RunResult("raw_orders", lo, hi, backfill, False), None
    flagged = flagged_lines(lines_of_batches(raw, lo, hi), clock)
    batches = _distinct_values(flagged, "batch_id")
    quarantined = quality.quarantine_rows(flagged).select(*QUARANTINE_COLUMNS)
    wh.replace_partitions(QUARANTINE_TABLE, quarantined, "batch_id", batches, reads_target=False)
    computed = order_rows_for_batches(flagged, silver_products(wh), silver_customers(wh))
    computed = computed.checkpoint(eager=True)
    quality.require_not_null(computed, SILVER_ORDER_REQUIRED, "silver orders")
    months = upsert_orders(wh, computed)
    if not backfill:
        wh.advance("raw_orders", hi)
    result = RunResult("raw_orders", lo, hi, backfill, True, tuple(months))
    return result, computed.select(*SILVER_ORDERS)


# ---------------------------------------------------------------- gold


def _gold_rows(orders: DataFrame, version: int) -> DataFrame:
    return orders.groupBy(*GOLD_GRAIN).agg(
        F.sum("profit").cast(TOTAL).alias("total_profit"), F.count("profit").alias("profits"),
        F.count("*").alias("orders")).withColumn("applied", F.lit(version))


def _gold_with_differences(stored: DataFrame, changes: DataFrame, latest: int) -> DataFrame:
    """Stored groups plus the changes that their year has not taken in yet, without emptied groups."""
    years = stored.groupBy("order_year").agg(F.max("applied").alias("applied"))
    fresh = changes.join(years, "order_year", "left").where("applied is null or version > applied")
    both = stored.select(*GOLD_GRAIN, F.col("total_profit").alias("profit"), "profits", "orders").union(
        fresh.select(*GOLD_GRAIN, "profit", "profits", "orders"))
    summed = both.groupBy(*GOLD_GRAIN).agg(*[F.sum(c).alias(c) for c in ("profit", "profits", "orders")]).where("orders > 0")
    total = F.when(F.col("profits") > 0, F.col("profit")).cast(TOTAL)
    return summed.select(*GOLD_GRAIN, total.alias("total_profit"), "profits", "orders", F.lit(latest).alias("applied"))


def run_gold(wh: Warehouse) -> RunResult:
    """Bring gold up to date with the logged silver-order changes.

    The first run aggregates the whole silver table.  Later runs add the
    logged differences to the stored groups of the years they concern, and
    drop groups left without orders.  Only where a run was stopped between
    its log entry and its orders are the logged groups computed from the
    current silver rows.  The watermark moves last; a repeated run adds no
    difference twice.
    """
    mark = wh.watermark(GOLD_SOURCE, SILVER_SCHEMA)
    latest = wh.latest_version(CHANGES_TABLE)
    if mark >= latest and mark != incremental.NEVER_PROCESSED:
        return RunResult(GOLD_SOURCE, mark, latest, False, False)
    stored = wh.read_partitioned(GOLD_TABLE, GOLD_SCHEMA)
    if mark == incremental.NEVER_PROCESSED:
        fresh = _gold_rows(silver_orders(wh), latest).checkpoint()
        years = sorted(set(_distinct_values(fresh, "order_year")) | set(_distinct_values(stored, "order_year")))
        wh.replace_partitions(GOLD_TABLE, fresh, "order_year", years, reads_target=False)
    else:
        changes = wh.read_versions(CHANGES_TABLE, CHANGES_SCHEMA, after=mark).checkpoint()
        years = sorted(_distinct_values(changes, "order_year"))
        stored = stored.where(F.col("order_year").isin(years))
        if wh.count_versions(APPLIED_TABLE, after=mark) == latest - mark:
            rows = _gold_with_differences(stored, changes, latest)
        else:
            groups = _keys_side(changes, GOLD_GRAIN)
            # Month partitions of other years are pruned before the scan.
            orders = silver_orders(wh).where(F.substring("year_month", 1, 4).isin([f"{y:04d}" for y in years]))
            kept = stored.join(groups, GOLD_GRAIN, "left_anti").withColumn("applied", F.lit(latest))
            rows = kept.unionByName(_gold_rows(orders.join(groups, GOLD_GRAIN, "left_semi"), latest))
        wh.replace_partitions(GOLD_TABLE, rows, "order_year", years)
    wh.advance(GOLD_SOURCE, latest, SILVER_SCHEMA)
    return RunResult(GOLD_SOURCE, mark, latest, False, True)


# -------------------------------------------------------------- layout

# Columns silver orders are clustered on, for skipping files by them.
CLUSTER_COLUMNS = ["category", "sub_category", "customer_name"]


def _order_partitions_of(wh: Warehouse, months: list[str]) -> tuple[DataFrame, list[tuple]]:
    rows = silver_orders(wh).where(F.col("year_month").isin(months))
    pairs = sorted(tuple(r) for r in rows.select(*ORDER_PARTITIONS).distinct().collect())
    return rows, pairs


def compact_orders(wh: Warehouse, months: list[str],
                   rows_per_file: int = layout.DEFAULT_ROWS_PER_FILE) -> None:
    """Rewrite the partitions of the given months that lie in many small files as few near the target size.

    Partitions in one file, or in files at least half full on average, keep them.
    """
    files = wh.file_rows(ORDERS_TABLE, ORDER_PARTITIONS)
    if not months or files is None:
        return
    small = files.where(F.col("year_month").isin(months)).groupBy(*ORDER_PARTITIONS).agg(
        F.count("*").alias("files"), F.sum("rows").alias("rows")).where(f"files > 1 and rows < files * {rows_per_file / 2}")
    pairs = sorted(tuple(r) for r in small.select(*ORDER_PARTITIONS).collect())
    if not pairs:
        return
    rows = silver_orders(wh).where(_partition_key(ORDER_PARTITIONS).isin([f"{m}|{b}" for m, b in pairs]))
    laid_out = layout.compacted(rows, ORDER_PARTITIONS, "order_id", rows_per_file)
    wh.replace_partitions(ORDERS_TABLE, laid_out, ORDER_PARTITIONS, pairs,
                          max_records_per_file=rows_per_file)


def zorder_orders(wh: Warehouse, months: list[str],
                  rows_per_file: int = layout.DEFAULT_ROWS_PER_FILE) -> None:
    """Cluster the given months of silver orders on category, sub-category and customer."""
    if not months:
        return
    rows, pairs = _order_partitions_of(wh, months)
    laid_out = layout.zordered(rows, ORDER_PARTITIONS, "order_id", CLUSTER_COLUMNS, rows_per_file)
    wh.replace_partitions(ORDERS_TABLE, laid_out, ORDER_PARTITIONS, pairs,
                          max_records_per_file=rows_per_file)

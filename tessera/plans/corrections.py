"""Corrections of stored tables: late dimension values, wrong deliveries, misread dates and erased customers.

Each one finds the stored orders it concerns, rewrites only the partitions that hold them, and
brings gold up to date through the log of changed groups.  All can be run again, also after a
stop half way: what is done already is found to need no change.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import json_fields, text
from tessera.operators import cleanse, quality
from tessera.plans import jobs, sales
from tessera.plans.warehouse import Warehouse
from tessera.schemas import QUARANTINE_COLUMNS, UNKNOWN_MEMBERS
from tessera.session import checkpoint_root

# The values that silver orders take from the product and the customer dimension.
DIMENSION_VALUES = ["category", "sub_category", "customer_name", "country"]


def refresh_order_dimensions(wh: Warehouse) -> DataFrame:
    """Give stored orders the values that their products and customers have now.

    Orders keep the keys of both, so one scan of a few columns finds those that differ.  Returns
    one row per changed order: ``order_id``, ``year_month``, ``source_batch_id``, and each value
    before (``old_...``) and after.
    """
    checkpoint_root(wh.spark)
    stored = jobs.silver_orders(wh).withColumnsRenamed({c: f"old_{c}" for c in DIMENSION_VALUES})
    current = sales.enrich_lines(stored, jobs.silver_products(wh), jobs.silver_customers(wh))
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in DIMENSION_VALUES])
    changed = current.where(differs).checkpoint()
    before = changed.drop(*DIMENSION_VALUES).withColumnsRenamed({f"old_{c}": c for c in DIMENSION_VALUES})
    jobs.replace_orders(wh, before, changed)
    jobs.run_gold(wh)
    values = [name for c in DIMENSION_VALUES for name in (f"old_{c}", c)]
    return changed.select("order_id", "year_month", "source_batch_id", *values)


def withdraw_batch(wh: Warehouse, batch: int) -> DataFrame:
    """Take a load batch of orders back out of bronze, quarantine, silver and gold.

    An order whose stored row came from the batch gets the best valid line of the other batches,
    or goes if there is none.  Returns one row per such order: ``order_id``, ``outcome``
    (``restored`` or ``removed``), month and profit before (``old_...``) and after, and the
    batch of the new row.
    """
    checkpoint_root(wh.spark)
    wh.keep_bronze("raw_orders", F.lit(False), [batch])
    none = wh.spark.createDataFrame([], jobs.QUARANTINE_SCHEMA)
    wh.replace_partitions(jobs.QUARANTINE_TABLE, none, "batch_id", [batch], reads_target=False)

    lost = jobs.silver_orders(wh).where(F.col("source_batch_id") == batch).checkpoint()
    others = wh.bronze("raw_orders").join(jobs._keys_side(lost, ["order_id"]), "order_id", "left_semi")
    found = jobs.order_rows_for_batches(sales.flagged_orders(others), jobs.silver_products(wh), jobs.silver_customers(wh))
    found = found.checkpoint()
    jobs.replace_orders(wh, lost, found)
    jobs.run_gold(wh)
    before = lost.select("order_id", F.col("year_month").alias("old_year_month"), F.col("profit").alias("old_profit"))
    after = found.select("order_id", "year_month", "profit", "source_batch_id")
    outcome = F.when(F.col("source_batch_id").isNull(), "removed").otherwise("restored")
    return before.join(after, "order_id", "left").select(
        "order_id", outcome.alias("outcome"), "old_year_month", "old_profit", "year_month", "profit", "source_batch_id")


def erase_customers(wh: Warehouse, customer_ids: list[str]) -> None:
    """Erase the personal data of customers from bronze, silver and gold; orders and profits stay.

    Their orders then belong to the unknown customer.  Only months, key buckets and loads that
    hold one of the customers are rewritten, and versions of the log of changed gold groups that
    hold one of their names.  Bronze comes last, since it tells a repeated run what to look for.
    """
    checkpoint_root(wh.spark)
    theirs = F.coalesce(F.col("customer_id").isin(customer_ids), F.lit(False))
    delivered = wh.bronze("raw_customers").where(theirs)
    unknown = {c: F.lit(UNKNOWN_MEMBERS[c]) for c in ("customer_name", "country")}
    known = reduce(or_, [~F.col(c).eqNullSafe(v) for c, v in unknown.items()])
    before = jobs.silver_orders(wh).where(theirs & known).checkpoint()
    jobs.replace_orders(wh, before, before.withColumns(unknown))
    jobs.run_gold(wh)
    # A few names for each given customer, one for each way they were ever delivered.
    names = [r[0] for r in sales.customer_rows(delivered).select("customer_name").distinct().collect() if r[0]]
    named = F.col("customer_name").isin(names)
    wh.rewrite_versions(jobs.CHANGES_TABLE, named, {"customer_name": F.when(named, unknown["customer_name"]).otherwise(F.col("customer_name"))})

    stored = wh.read_partitioned(jobs.CUSTOMERS_TABLE, jobs.CUSTOMERS_SCHEMA)
    buckets = [r[0] for r in stored.where(theirs).select(jobs.BUCKET).distinct().collect()]
    wh.replace_partitions(jobs.CUSTOMERS_TABLE, stored.where(F.col(jobs.BUCKET).isin(buckets) & ~theirs), jobs.BUCKET, buckets)
    wh.keep_bronze("raw_customers", ~theirs, [r[0] for r in delivered.select("batch_id").distinct().collect()])


def repair_quarantine(wh: Warehouse, date_format: str) -> DataFrame:
    """Bring quarantined order lines into silver and gold whose dates were delivered in ``date_format``.

    Lines that are valid with those dates compete for their order with the stored row as if they
    had been read right at first, and leave quarantine; with a warning they stay there as one.
    Bronze keeps the dates as delivered, and watermarks stay.  Returns one row per order that a
    repaired line now stands for: ``order_id``, ``outcome`` (``added`` or ``replaced``), month and
    profit before (``old_...``) and after, and the batch of the line.
    """
    checkpoint_root(wh.spark)
    raw = cleanse.normalize_columns(wh.bronze("raw_orders"))
    lines = cleanse.day_first_dates(raw, ["order_date", "ship_date"], date_format)
    flagged = sales.flagged_orders(lines.where("respelled")).checkpoint()
    found = jobs.order_rows_for_batches(flagged, jobs.silver_products(wh), jobs.silver_customers(wh)).checkpoint()
    stored = jobs.silver_orders(wh).join(found.select("order_id"), "order_id", "left_semi").checkpoint()
    pairs = found.alias("s").join(stored.alias("t"), F.col("s.order_id") == F.col("t.order_id"), "left")
    after = pairs.where(F.col("t.order_id").isNull() | jobs.outranks("s.", "t.")).select("s.*").checkpoint()
    before = stored.join(after.select("order_id"), "order_id", "left_semi").checkpoint()
    jobs.replace_orders(wh, before, after)
    jobs.run_gold(wh)
    repaired = quality.valid_rows(flagged).select("batch_id").distinct()
    _judge_again(wh, lines, [r[0] for r in repaired.collect()])

    old = before.select("order_id", F.col("year_month").alias("old_year_month"), F.col("profit").alias("old_profit"))
    outcome = F.when(F.col("old_year_month").isNull(), "added").otherwise("replaced")
    return after.join(old, "order_id", "left").select(
        "order_id", outcome.alias("outcome"), "old_year_month", "old_profit", "year_month", "profit", "source_batch_id")


def _judge_again(wh: Warehouse, lines: DataFrame, batches: list[int]) -> None:
    """Quarantine the lines of ``batches`` anew, where fewer of them are critical than are stored."""
    def critical(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("severity_level") == quality.CRITICAL).groupBy("batch_id").count()

    flagged = sales.flagged_orders(lines.where(F.col("batch_id").isin(batches)))
    judged = quality.quarantine_rows(flagged).select(*QUARANTINE_COLUMNS).checkpoint()
    stored = critical(jobs.quarantine(wh).where(F.col("batch_id").isin(batches)))
    stale = [r[0] for r in stored.join(critical(judged), ["batch_id", "count"], "left_anti").collect()]
    rows = judged.where(F.col("batch_id").isin(stale))
    wh.replace_partitions(jobs.QUARANTINE_TABLE, rows, "batch_id", stale, reads_target=False)


def promote_rescued_fields(wh: Warehouse, table: str, fields: list[str]) -> None:
    """Make columns of ``fields`` that loads of a bronze table could only keep in ``rescued_data``.

    Only loads that hold one of the fields are rewritten; rows of the others read the new columns
    as NULL.  A column that is there already keeps its values and takes those it lacks.
    """
    checkpoint_root(wh.spark)
    loads = wh.appended_bronze(table)
    if loads is None:
        raise ValueError(f"{table} has no loads of its own; delivered tables are never changed")
    columns = {text.column_name(f): f"taken.f{i}" for i, f in enumerate(fields)}
    loads = cleanse.with_columns_present(loads, list(columns))
    taken = loads.withColumn("taken", json_fields.taken_fields("rescued_data", fields))
    holding = taken.where("rescued_data is not null and not (taken.rest <=> rescued_data)")
    batches = [r[0] for r in holding.select("batch_id").distinct().collect()]
    values = {name: F.coalesce(F.col(name), F.col(value)) for name, value in columns.items()}
    rows = taken.where(F.col("batch_id").isin(batches)).withColumns({**values, "rescued_data": F.col("taken.rest")})
    wh.rewrite_bronze(table, rows.select(*loads.columns), batches)

"""Corrections leave every table as if the wrong or late data had never been there or always been there."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import corrections, jobs, reports, runs, sales
from tessera.plans.warehouse import Warehouse
from tessera.schemas import GOLD_GRAIN, QUARANTINE_COLUMNS, SILVER_ORDERS
from tessera.session import read_table, work_dir
from tests.compare import assert_same_rows, spark_rows

STAMPS = ["processing_timestamp", "ingestion_timestamp"]


def _silver(spark, tables, orders=None, customers=None):
    orders = read_table(spark, tables, "raw_orders") if orders is None else orders
    customers = read_table(spark, tables, "raw_customers") if customers is None else customers
    products = sales.build_products(read_table(spark, tables, "raw_products"))
    return sales.build_silver_orders(sales.valid_orders(orders), products, sales.build_customers(customers))


def _files(wh, table):
    root = wh.path(*table.split("/"))
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def filled(spark, odd):
    return runs.filled_warehouse(spark, odd, "corrections")


def test_a_withdrawn_batch_leaves_no_trace(spark, odd, filled):
    old = spark_rows(jobs.silver_orders(filled).where("source_batch_id = 15"), ["order_id", "year_month", "profit"])
    result = corrections.withdraw_batch(filled, 15).cache()
    assert spark_rows(result, ["order_id", "old_year_month", "old_profit"]) == old and sum(old.values()) > 0
    rest = read_table(spark, odd, "raw_orders").where("batch_id != 15")
    expected = _silver(spark, odd, orders=rest)
    stored = jobs.silver_orders(filled)
    assert_same_rows(spark_rows(stored, SILVER_ORDERS), spark_rows(expected, SILVER_ORDERS))
    assert_same_rows(spark_rows(jobs.gold(filled)), spark_rows(sales.build_gold(expected)))
    columns = [c for c in QUARANTINE_COLUMNS if c not in STAMPS]
    assert_same_rows(spark_rows(jobs.quarantine(filled), columns), spark_rows(sales.quarantined_orders(rest), columns))
    restored = result.where("outcome = 'restored'").select("order_id", "year_month", "profit", "source_batch_id")
    assert restored.exceptAll(stored.select(*restored.columns)).count() == 0
    assert result.where("outcome = 'removed'").join(stored, "order_id").count() == 0
    assert filled.bronze("raw_orders").where("batch_id = 15").count() == 0
    before = _files(filled, jobs.ORDERS_TABLE)
    assert corrections.withdraw_batch(filled, 15).count() == 0 and _files(filled, jobs.ORDERS_TABLE) == before


def test_erased_customers_are_in_no_file(spark, odd):
    wh = runs.filled_warehouse(spark, odd, "erase")
    ids = [r[0] for r in jobs.silver_orders(wh).where("customer_name != 'Unknown Customer'").groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(2).collect()]
    customers = read_table(spark, odd, "raw_customers")
    theirs = customers.where(F.col("customer_id").isin(ids))
    personal = {v for r in theirs.select("email", "phone", "address").collect() for v in r if v and len(v) > 6}
    profit = jobs.gold(wh).agg(F.sum("total_profit")).first()[0]
    corrections.erase_customers(wh, ids)
    others = customers.where(~F.coalesce(F.col("customer_id").isin(ids), F.lit(False)))
    expected = _silver(spark, odd, customers=others)
    assert_same_rows(spark_rows(jobs.silver_orders(wh), SILVER_ORDERS), spark_rows(expected, SILVER_ORDERS))
    assert_same_rows(spark_rows(jobs.gold(wh)), spark_rows(sales.build_gold(expected)))
    assert jobs.gold(wh).agg(F.sum("total_profit")).first()[0] == profit
    assert wh.bronze("raw_customers").count() == others.count()
    names = {r[0] for r in sales.customer_rows(theirs).select("customer_name").distinct().collect()} - {r[0] for r in sales.customer_rows(others).select("customer_name").distinct().collect()}
    for table in ("bronze/raw_customers", jobs.CUSTOMERS_TABLE, jobs.ORDERS_TABLE, jobs.CHANGES_TABLE, jobs.GOLD_TABLE):
        held = spark.read.option("mergeSchema", "true").parquet(wh.path(*table.split("/")))
        held = held.select([c for c, kind in held.dtypes if kind == "string" and c != "customer_id"])
        assert not {v for r in held.distinct().collect() for v in r} & (personal | names), table
    before = _files(wh, jobs.ORDERS_TABLE) | _files(wh, "bronze/raw_customers")
    corrections.erase_customers(wh, [*ids, "nobody"])
    assert _files(wh, jobs.ORDERS_TABLE) | _files(wh, "bronze/raw_customers") == before


def test_only_the_bronze_tables_to_correct_are_copied(spark, odd):
    wh = runs.filled_warehouse(spark, odd, "owned", owned=["raw_customers"])
    assert wh.appended_bronze("raw_orders") is None and wh.appended_bronze("raw_products") is None
    for table in ("raw_orders", "raw_customers"):
        assert wh.bronze(table).count() == read_table(spark, odd, table).count()


def test_orders_get_late_dimension_values(spark, odd):
    wh = runs.new_warehouse(spark, odd, "late-dimensions")
    jobs.run_silver_customers(wh, start=0, end=0)
    jobs.run_silver_products(wh, start=0, end=0)
    jobs.run_silver_orders(wh, refresh=True)
    jobs.run_gold(wh)
    before = jobs.silver_orders(wh).select(*SILVER_ORDERS).checkpoint()
    untouched = _files(wh, jobs.ORDERS_TABLE)
    jobs.run_silver_customers(wh, refresh=True)
    jobs.run_silver_products(wh, refresh=True)
    changed = corrections.refresh_order_dimensions(wh).cache()
    expected = _silver(spark, odd)
    assert_same_rows(spark_rows(jobs.silver_orders(wh), SILVER_ORDERS), spark_rows(expected, SILVER_ORDERS))
    assert_same_rows(spark_rows(jobs.gold(wh), [*GOLD_GRAIN, "total_profit"]), spark_rows(sales.build_gold(expected)))
    values = ["category", "sub_category", "customer_name", "country"]
    differing = before.exceptAll(expected.select(*SILVER_ORDERS)).select("order_id", *values)
    assert_same_rows(spark_rows(changed.select("order_id", *[F.col(f"old_{c}").alias(c) for c in values])), spark_rows(differing))
    months = {r[0] for r in changed.select("year_month").distinct().collect()}
    after = _files(wh, jobs.ORDERS_TABLE)
    assert all(f in after for f in untouched if f.split("year_month=")[1].split("/")[0] not in months)
    assert corrections.refresh_order_dimensions(wh).count() == 0 and _files(wh, jobs.ORDERS_TABLE) == after


def test_lines_with_dates_in_another_format_are_repaired(spark, odd):
    wh = runs.new_warehouse(spark, odd, "repair")
    runs.build_all(wh)
    raw = read_table(spark, odd, "raw_orders")
    # The same lines as if all their dates had been delivered day-first.
    swapped = {c: F.regexp_replace(c, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$3/$2/$1") for c in ("order_date", "ship_date")}
    right = raw.withColumns(swapped)
    before = jobs.silver_orders(wh).select(*SILVER_ORDERS).checkpoint()
    marks, untouched = wh.watermark("raw_orders"), _files(wh, jobs.ORDERS_TABLE)
    result = corrections.repair_quarantine(wh, "yyyy-MM-dd").cache()
    stored = jobs.silver_orders(wh)
    expected = _silver(spark, odd, orders=right)
    assert_same_rows(spark_rows(stored, SILVER_ORDERS), spark_rows(expected, SILVER_ORDERS))
    assert_same_rows(spark_rows(jobs.gold(wh)), spark_rows(sales.build_gold(expected)))
    columns = [c for c in QUARANTINE_COLUMNS if c not in STAMPS]
    repaired = {r[0] for r in result.select("source_batch_id").distinct().collect()}
    anew = sales.quarantined_orders(right).where(F.col("batch_id").isin(repaired))
    assert_same_rows(spark_rows(jobs.quarantine(wh).where(F.col("batch_id").isin(repaired)), columns), spark_rows(anew, columns))
    found = {r["outcome"]: r["count"] for r in result.groupBy("outcome").count().collect()}
    assert set(found) == {"added", "replaced"} and found["added"] == stored.count() - before.count()
    old = result.where("outcome = 'replaced'").select("order_id", F.col("old_year_month").alias("year_month"), F.col("old_profit").alias("profit"))
    assert old.exceptAll(before.select("order_id", "year_month", "profit")).count() == 0
    months = {m for r in result.select("year_month", "old_year_month").collect() for m in r}
    after = _files(wh, jobs.ORDERS_TABLE) | _files(wh, jobs.QUARANTINE_TABLE)
    assert all(f in after for f in untouched if f.split("year_month=")[1].split("/")[0] not in months)
    assert wh.watermark("raw_orders") == marks
    assert corrections.repair_quarantine(wh, "yyyy-MM-dd").count() == 0
    assert _files(wh, jobs.ORDERS_TABLE) | _files(wh, jobs.QUARANTINE_TABLE) == after


def test_rescued_fields_become_columns(spark):
    # Made-up rescued fields, some of them deliberately no JSON objects.
    texts = [
        (1, '{"Gift Note": "for \\"you\\"", "Other": 1.50}'), (1, '{ "Coupon Code" : 12345678901234567890.10 }'), (1, None),
        (2, '{"Gift Note": {"a": [1,  2]}, "gift note": "", "Coupon Code": null}'), (2, "[1]"), (2, '{"Gift Note": NaN}'), (2, "{"), (2, ""),
        (2, '{"Gift Note": "", "Coupon Code": false}'), (3, '{"Other": "Gift Note"}'), (2, "{}"), (4, '{"\\u0047ift Note": "\\ud800", "é": "ü"}'),
    ]
    rows = spark.createDataFrame([(f"r{i}", b, t) for i, (b, t) in enumerate(texts)], "row_id string, batch_id long, rescued_data string")
    rows = rows.withColumns({"file_path": F.lit("f"), "file_modification_time": F.lit(None).cast("timestamp")})
    wh = Warehouse(spark, work_dir(spark, "promote"))
    wh.adopt_bronze("raw_orders", rows)
    untouched = {f for f in _files(wh, "bronze/raw_orders") if "batch_id=3" in f}
    for _ in range(2):
        corrections.promote_rescued_fields(wh, "raw_orders", ["Gift Note", "Coupon Code"])
        found = {int(r["row_id"][1:]): (r["gift_note"], r["coupon_code"], r["rescued_data"]) for r in wh.bronze("raw_orders").collect()}
        assert found == {
            0: ('for "you"', None, '{"Other": 1.50}'), 1: (None, "12345678901234567890.10", None), 2: (None, None, None),
            3: ('{"a": [1,  2]}', None, '{"gift note": ""}'), 4: (None, None, "[1]"), 5: (None, None, '{"Gift Note": NaN}'), 6: (None, None, "{"),
            7: (None, None, ""), 8: ("", "false", None), 9: (None, None, '{"Other": "Gift Note"}'), 10: (None, None, None),
            11: ("?", None, '{"\\u00e9": "ü"}')}
        assert untouched <= set(_files(wh, "bronze/raw_orders"))


def test_the_delivered_tables_cannot_be_corrected(spark, odd):
    with pytest.raises(ValueError, match="delivered"):
        corrections.withdraw_batch(runs.new_warehouse(spark, odd, "not-its-own"), 15)
    assert reports.latest_batch(spark, odd).count() == 3

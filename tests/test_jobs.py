"""Incremental silver and gold jobs agree with full rebuilds and are safe to rerun."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import incremental
from tessera.plans import jobs, reports, runs
from tessera.plans.warehouse import Warehouse
from tessera.schemas import SILVER_ORDERS
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _warehouse(spark, seed, **kw) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed_dir=seed, **kw)


def _built(spark, seed) -> Warehouse:
    wh = _warehouse(spark, seed)
    runs.bootstrap_dimensions(wh)
    runs.bootstrap_orders(wh)
    return wh


def test_incremental_silver_orders_equal_a_rebuild(spark, small):
    wh = _built(spark, small)
    result, _ = jobs.run_silver_orders(wh)
    assert result.wrote and not result.backfill
    expected = reports.silver_orders_rebuild(spark, small)
    assert_same_rows(spark_rows(jobs.silver_orders(wh), SILVER_ORDERS), spark_rows(expected))
    newest = incremental.latest_batch(wh.bronze("raw_orders"))
    assert incremental.watermark(wh.control(), "raw_orders") == newest


def test_no_new_batch_is_a_no_op(spark, small):
    wh = _built(spark, small)
    jobs.run_silver_orders(wh)
    before = spark_rows(jobs.silver_orders(wh))
    result, computed = jobs.run_silver_orders(wh)
    assert not result.wrote and computed is None
    assert spark_rows(jobs.silver_orders(wh)) == before


def test_rerunning_batches_changes_nothing(spark, small):
    wh = _built(spark, small)
    jobs.run_silver_orders(wh)
    orders = spark_rows(jobs.silver_orders(wh))
    quarantine = spark_rows(jobs.quarantine(wh), ["row_id", "batch_id", "quarantine_reason"])
    jobs.run_silver_orders(wh, start="0", end="")
    assert spark_rows(jobs.silver_orders(wh)) == orders
    assert spark_rows(jobs.quarantine(wh), ["row_id", "batch_id", "quarantine_reason"]) == quarantine


def test_quarantine_holds_every_flagged_line_once(spark, small):
    wh = _built(spark, small)
    jobs.run_silver_orders(wh)
    expected = reports.orders_quarantine(spark, small)
    cols = ["row_id", "quarantine_reason", "severity_level", "file_path", "batch_id"]
    assert_same_rows(spark_rows(jobs.quarantine(wh), cols), spark_rows(expected, cols))


def test_backfill_keeps_newer_rows_and_the_watermark(spark, small):
    wh = _built(spark, small)
    jobs.run_silver_orders(wh)
    current = spark_rows(jobs.silver_orders(wh))
    mark = incremental.watermark(wh.control(), "raw_orders")
    result, computed = jobs.run_silver_orders(wh, start="5", end="9")
    assert result.backfill and (result.lo, result.hi) == (5, 9)
    assert incremental.watermark(wh.control(), "raw_orders") == mark
    assert spark_rows(jobs.silver_orders(wh)) == current
    assert computed.agg(F.min("source_batch_id"), F.max("source_batch_id")).first() == (5, 9)


def test_reversed_range_is_an_error(spark, small):
    wh = _built(spark, small)
    with pytest.raises(ValueError):
        jobs.run_silver_orders(wh, start="9", end="5")


def test_order_moving_month_leaves_its_old_month(spark):
    rows = [
        # made-up order lines: SO-1 moves from January to March in batch 1
        ("1", "SO-1", "5/1/2024", "6/1/2024", "P-1", "C-1", "10.00", 0),
        ("2", "SO-2", "7/2/2024", "8/2/2024", "P-1", "C-1", "20.00", 0),
        ("1", "SO-1", "5/3/2024", "6/3/2024", "P-1", "C-1", "11.00", 1),
    ]
    seed = _seed_tables(spark, rows)
    wh = _warehouse(spark, seed, seed_control=False)
    jobs.run_silver_customers(wh)
    jobs.run_silver_products(wh)
    jobs.run_silver_orders(wh, end="0")
    jobs.run_gold(wh)
    result, _ = jobs.run_silver_orders(wh)
    assert set(result.partitions) == {"2024-01", "2024-03"}
    months = {r["order_id"]: r["year_month"] for r in jobs.silver_orders(wh).collect()}
    assert months == {"SO-1": "2024-03", "SO-2": "2024-02"}
    jobs.run_gold(wh)
    gold = {(r["order_year"], float(r["total_profit"])) for r in jobs.gold(wh).collect()}
    assert gold == {(2024, 31.0)}


def test_gold_refresh_equals_a_rebuild(spark, small):
    wh = _built(spark, small)
    jobs.run_gold(wh)
    jobs.run_silver_orders(wh)
    assert jobs.run_gold(wh).wrote
    assert not jobs.run_gold(wh).wrote
    expected = reports.sales_performance(spark, small)
    assert_same_rows(spark_rows(jobs.gold(wh)), spark_rows(expected))


def test_gold_takes_each_difference_once(spark, small, monkeypatch):
    wh = _built(spark, small)
    jobs.run_gold(wh)
    jobs.run_silver_orders(wh)
    expected = spark_rows(reports.sales_performance(spark, small))
    with monkeypatch.context() as stopped:
        # Orders need not be read, and a stop before the watermark moves leaves the next run nothing to add.
        stopped.setattr(jobs, "silver_orders", None)
        stopped.setattr(wh, "advance", lambda *a: None)
        for _ in range(2):
            jobs.run_gold(wh)
            assert_same_rows(spark_rows(jobs.gold(wh)), expected)
        # After a stop between the log entry and its orders, the entry's groups come from the orders.
        stopped.setattr(wh, "count_versions", lambda *a, **k: 0)
        stopped.setattr(jobs, "silver_orders", lambda w: w.read_partitioned(jobs.ORDERS_TABLE, jobs.ORDERS_SCHEMA))
        jobs.run_gold(wh)
    assert_same_rows(spark_rows(jobs.gold(wh)), expected)


def test_required_columns_are_enforced(spark):
    from tessera.operators import quality

    df = spark.createDataFrame([("O1", None)], "order_id string, category string")
    with pytest.raises(ValueError):
        quality.require_not_null(df, ["order_id", "category"], "silver orders")


def test_replay_jobs_equal_the_as_of_build(spark, small):
    seed = _first_batches(spark, small, last=4)
    wh = _warehouse(spark, seed, seed_control=False)
    runs.replay_batches(wh)
    expected = reports.replay_batches_incremental(spark, seed)
    assert_same_rows(spark_rows(jobs.gold(wh)), spark_rows(expected))
    # Every job ran once per batch; a watermark stands at the newest batch its own table has.
    for table in ("raw_orders", "raw_products", "raw_customers"):
        assert incremental.watermark(wh.control(), table) == incremental.latest_batch(wh.bronze(table))


def test_compaction_and_zorder_keep_rows(spark, small):
    wh = _built(spark, small)
    result, _ = jobs.run_silver_orders(wh)
    months = sorted(result.partitions)
    before = spark_rows(jobs.silver_orders(wh).where(F.col("year_month").isin(months)))
    jobs.compact_orders(wh, months, rows_per_file=50)
    assert spark_rows(jobs.silver_orders(wh).where(F.col("year_month").isin(months))) == before
    jobs.zorder_orders(wh, months, rows_per_file=50)
    assert spark_rows(jobs.silver_orders(wh).where(F.col("year_month").isin(months))) == before
    assert spark_rows(jobs.silver_orders(wh)).total() == reports.silver_orders_rebuild(spark, small).count()


def test_zorder_narrows_file_ranges(spark, small):
    wh = _built(spark, small)
    jobs.run_silver_orders(wh)
    months = [r[0] for r in jobs.silver_orders(wh).select("year_month").distinct().collect()]
    jobs.zorder_orders(wh, months, rows_per_file=20)
    stats = (jobs.silver_orders(wh).withColumn("f", F.input_file_name())
             .groupBy("f").agg(F.countDistinct("category").alias("c")).collect())
    per_file = sum(r["c"] for r in stats) / len(stats)
    total = jobs.silver_orders(wh).select("category").distinct().count()
    assert per_file < total / 2


# ------------------------------------------------------------- helpers


def _first_batches(spark, tables, last: int) -> str:
    out = tempfile.mkdtemp(prefix="seed-")
    for t in ("raw_orders", "raw_products", "raw_customers"):
        df = spark.read.parquet(f"{tables}/{t}.parquet").where(F.col("batch_id") <= last)
        df.coalesce(1).write.parquet(f"{out}/{t}.parquet")
    return out


def _seed_tables(spark, order_rows) -> str:
    out = tempfile.mkdtemp(prefix="seed-")
    lineage = "cast('2024-01-01 00:00:00' as timestamp)"
    orders = spark.createDataFrame(
        order_rows,
        "row_id string, order_id string, order_date string, ship_date string, "
        "product_id string, customer_id string, profit string, batch_id bigint")
    orders.selectExpr(
        "row_id", "order_id", "order_date", "ship_date", "'Ground' as ship_mode", "customer_id",
        "product_id", "'1' as quantity", "'10.00' as price", "'0' as discount", "profit",
        "cast(null as string) as sales_channel", "'f.json' as file_path",
        f"{lineage} as file_modification_time", f"{lineage} as ingestion_timestamp",
        "cast(null as string) as rescued_data", "batch_id",
    ).write.parquet(f"{out}/raw_orders.parquet")
    spark.createDataFrame(
        [("P-1", "Home", "Decor", "Lamp", "OR", "5.00", "p.csv", 0)],
        "product_id string, category string, sub_category string, product_name string, "
        "state string, price_per_product string, file_path string, batch_id bigint",
    ).selectExpr("product_id", "category", "sub_category", "product_name", "state",
                 "price_per_product", "file_path", f"{lineage} as file_modification_time",
                 f"{lineage} as ingestion_timestamp", "cast(null as string) as rescued_data",
                 "batch_id").write.parquet(f"{out}/raw_products.parquet")
    spark.createDataFrame(
        [("C-1", "Nora Vale", "United States", "c.xlsx", 0)],
        "customer_id string, customer_name string, country string, file_path string, "
        "batch_id bigint",
    ).selectExpr("customer_id", "customer_name", "cast(null as string) as email",
                 "cast(null as string) as phone", "cast(null as string) as address",
                 "cast(null as string) as segment", "country", "cast(null as string) as city",
                 "cast(null as string) as state", "cast(null as string) as postal_code",
                 "cast(null as string) as region", "file_path",
                 f"{lineage} as file_modification_time", f"{lineage} as ingestion_timestamp",
                 "batch_id").write.parquet(f"{out}/raw_customers.parquet")
    return out


def test_compaction_joins_small_files_and_keeps_the_others(spark, small):
    wh = _built(spark, small)
    path = wh.path(*jobs.ORDERS_TABLE.split("/"))
    month = jobs.silver_orders(wh).groupBy("year_month").count().orderBy(F.desc("count")).first()[0]
    rows = jobs.silver_orders(wh).where(F.col("year_month") == month).checkpoint()
    scattered = rows.where("order_bucket = 0").repartition(5)
    scattered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month", "order_bucket").parquet(path)

    def files() -> dict[int, set[str]]:
        found = wh.file_rows(jobs.ORDERS_TABLE, ["year_month", "order_bucket"]).where(F.col("year_month") == month)
        return {r["order_bucket"]: set(r["files"]) for r in found.groupBy("order_bucket").agg(F.collect_set("file").alias("files")).collect()}

    before = files()
    jobs.compact_orders(wh, [month])
    after = files()
    assert len(before[0]) > 1 and len(after[0]) == 1
    assert {b: f for b, f in after.items() if b} == {b: f for b, f in before.items() if b} and len(before) > 1
    assert_same_rows(spark_rows(jobs.silver_orders(wh).where(F.col("year_month") == month)), spark_rows(rows))


def test_a_repeated_batch_rewrites_no_orders(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="repeated-"), seed_dir=tables)
    jobs.run_silver_orders(wh, refresh=True)
    result, computed = jobs.run_silver_orders(wh, start=5, end=9)
    assert computed.count() > 0
    assert result.partitions == () and wh.latest_version(jobs.CHANGES_TABLE) == 0

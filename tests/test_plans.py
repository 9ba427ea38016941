"""Physical plans have the shape the design relies on at scale."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tessera.functions import parse
from tessera.operators import incremental
from tessera.plans import jobs, reports
from tessera.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_build_broadcasts_dimensions_and_limits_before_the_shuffle(spark, sf001):
    plan = _plan(reports.profit_by_year(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    # One partial window-group limit per deduplication (orders, products, customers),
    # each below its exchange.  The dimensions are built before they are joined.
    builds = [plan, _plan(reports.products_dimension(spark, sf001)), _plan(reports.customers_dimension(spark, sf001))]
    assert all(p.count("WindowGroupLimit") >= 2 for p in builds)
    assert "partial_sum" in plan


def test_order_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = reports.valid_orders(spark, sf001).select("order_id", "profit")
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "rescued_data" not in scan and "ship_mode" not in scan
    assert "isnotnull(order_id" in scan


def test_integer_text_is_matched_once(spark):
    plan = _plan(spark.createDataFrame([(" 3.7 ",)], "t string").repartition(2).select(parse.integer_text("t").alias("n")))
    assert plan.lower().count(parse.INTEGER_TEXT_PATTERN) == 1


def test_lines_of_later_batches_are_typed_by_several_tasks(spark):
    # Made-up lines of two batches in one partition; some lack their order.
    raw = spark.range(0, 400, 1, 1).selectExpr(
        "if(id % 2 = 0, null, cast(id div 4 as string)) as order_id", "cast(id as string) as row_id", "id div 200 as batch_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = jobs.lines_of_batches(raw, 1, 1).select("*", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 200 and len({r.part for r in rows if r.order_id}) > 1 and len({r.part for r in rows if not r.order_id}) > 1
    assert len({(r.order_id, r.part) for r in rows if r.order_id}) == len({r.order_id for r in rows if r.order_id})


def test_batch_range_prunes_appended_batches(spark, sf001):
    root = tempfile.mkdtemp(prefix="plans-")
    wh = Warehouse(spark, os.path.join(root, "wh"), seed_dir=sf001)
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    for b in (30, 31, 32):
        wh.append_bronze("raw_orders", raw.limit(5).withColumn("batch_id", F.lit(b).cast("long")), b)
    df = incremental.batch_range(wh.appended_bronze("raw_orders"), 31, 31)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(batch_id" in plan
    assert df.count() == 5
    seed_scan = _plan(incremental.batch_range(raw, 3, 5))
    assert "PushedFilters: [IsNotNull(batch_id), GreaterThanOrEqual(batch_id,3)" in seed_scan


def test_shuffle_join_fallback_gives_the_same_rows(spark, data_root, monkeypatch):
    from tessera.operators import enrich
    from tests.compare import spark_rows

    tables = os.path.join(data_root, "sf0.001")
    broadcast = {
        "silver": spark_rows(reports.silver_orders_rebuild(spark, tables)),
        "replay": spark_rows(reports.replay_batches_incremental(spark, tables)),
    }
    # Pretend every dimension is too large to broadcast, for this code and for Spark.
    monkeypatch.setattr(enrich, "fits_broadcast", lambda *a, **k: False)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    previous = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        silver = reports.silver_orders_rebuild(spark, tables)
        plan = _plan(silver)
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert spark_rows(silver) == broadcast["silver"]
        assert spark_rows(reports.replay_batches_incremental(spark, tables)) == broadcast["replay"]
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

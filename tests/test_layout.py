"""File layout, batch bounds and measured sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import enrich, incremental, layout
from tessera.plans import jobs
from tessera.plans.warehouse import Warehouse


def test_zorder_separates_names_that_begin_alike(spark, tmp_path):
    rows = spark.range(4000).select(
        F.lit("2024-01").alias("month"), F.col("id").cast("string").alias("key"), F.lit("Chairs").alias("category"),
        F.format_string("Customer Name %04d", F.pmod(F.xxhash64("id"), F.lit(1000))).alias("name"))
    layout.zordered(rows, ["month"], "key", ["category", "name"], rows_per_file=500).write.parquet(str(tmp_path / "t"))
    files = spark.read.parquet(str(tmp_path / "t")).groupBy(F.input_file_name()).agg(F.min("name").alias("low"), F.max("name").alias("high"), F.count("*").alias("n")).collect()
    assert sum(f["n"] for f in files) == 4000 and len(files) >= 6
    assert max(int(f["high"][-4:]) - int(f["low"][-4:]) for f in files) < 300


def test_zorder_splits_a_value_that_fills_several_files(spark):
    rows = spark.range(4000).select(F.lit("2024-01").alias("month"), F.col("id").cast("string").alias("key"), F.lit("one").alias("name"))
    sizes = layout.zordered(rows, ["month"], "key", ["name"], rows_per_file=500).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 1000


def test_batch_bounds_stop_at_the_newest_batch():
    assert incremental.resolve_range(None, "99", 17, 23) == (18, 23, False)
    assert incremental.resolve_range("3", "5", 17, 23) == (3, 5, True)
    for start, end in ((None, "5"), ("9", "5")):
        with pytest.raises(ValueError):
            incremental.resolve_range(start, end, 17, 23)


def test_measuring_a_side_sends_no_rows_to_one_task(spark):
    assert enrich.fits_broadcast(spark.range(100), row_limit=100)
    assert not enrich.fits_broadcast(spark.range(101), row_limit=100)


def test_delivered_tables_are_found_behind_any_kind_of_path(spark, tmp_path):
    spark.range(3).select(F.col("id").cast("string").alias("order_id"), F.lit(0).cast("long").alias("batch_id")).repartition(3).write.parquet(str(tmp_path / "raw_orders.parquet"))
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        wh = Warehouse(spark, str(tmp_path / "wh"), seed_dir=folder)
        assert wh.bronze("raw_orders").count() == 3
        assert wh.bronze("raw_products").count() == 0


def test_an_upsert_rewrites_only_the_months_it_touches(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = lambda *r: spark.createDataFrame(r, "order_id string, profit int, year_month string")
    files = lambda month: {p.name for p in (tmp_path / "orders" / f"year_month={month}").glob("*.parquet")}
    first = rows(("A", 1, "2024-01"), ("B", 2, "2024-02"), ("C", 3, "2024-03"), ("D", 4, "2024-03"))
    assert jobs.upsert_months(wh, "orders", first) == ["2024-01", "2024-02", "2024-03"]
    untouched = files("2024-01")
    # B leaves its month, which is empty then, for that of C and D; E is new.
    assert jobs.upsert_months(wh, "orders", rows(("B", 5, "2024-03"), ("E", 6, "2024-04"))) == ["2024-02", "2024-03", "2024-04"]
    assert files("2024-01") == untouched
    stored = sorted(tuple(r) for r in wh.read_partitioned("orders", first.schema).collect())
    assert stored == [("A", 1, "2024-01"), ("B", 5, "2024-03"), ("C", 3, "2024-03"), ("D", 4, "2024-03"), ("E", 6, "2024-04")]
    assert jobs.upsert_months(wh, "orders", first.limit(0)) == []


def test_ranges_of_a_frequent_value_are_joined_without_a_shuffle(spark):
    rows = spark.range(100).selectExpr("id", "if(id < 90, 'often', cast(id as string)) as name")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        ranged = layout.with_ranges(rows, ["name"])
        plan = ranged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert ranged.count() == 100
    finally:
        spark.conf.unset(threshold)

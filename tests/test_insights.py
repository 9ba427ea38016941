"""Customer, basket and recovery reports against DuckDB statements, and odd links between customers."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tessera.operators.ranking import rows_below
from tessera.plans import insights, reports, reports_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (insights.customer_cohorts, reports_sql.CUSTOMER_COHORTS_SQL),
    (insights.product_affinity, reports_sql.PRODUCT_AFFINITY_SQL),
    (insights.quarantine_recovery, reports_sql.QUARANTINE_RECOVERY_SQL),
    (insights.customer_identities, reports_sql.CUSTOMER_IDENTITIES_SQL),
    (insights.customer_segments, reports_sql.CUSTOMER_SEGMENTS_SQL),
    (insights.profit_restatements, reports_sql.PROFIT_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    df = query(spark, tables)
    expected = duckdb_rows(tables, sql, df.columns)
    assert_same_rows(spark_rows(df), expected)


def test_customers_are_linked_by_way_of_others(spark):
    # Made-up customers.
    rows = [
        ("C9", "2025550142", None), ("C5", "2025550142", " Nora@Example.org\n"), ("C7", None, "nora@example.ORG"),
        ("C1", None, "no address"), ("C2", None, "no address"), ("C3", None, None), ("", None, "x@y"), ("c", None, "X@Y"),
    ]
    found = insights.linked_customers(spark.createDataFrame(rows, "customer_id string, phone string, email string"))
    assert {r["customer_id"]: (r["person_id"], r["members"]) for r in found.collect()} == {
        "C9": ("C5", 3), "C5": ("C5", 3), "C7": ("C5", 3), "C1": ("C1", 1), "C2": ("C2", 1), "C3": ("C3", 1),
        "": ("", 2), "c": ("", 2)}


def test_rows_below_over_many_ranges(spark):
    values = [7, 7, 7, 1, 3, 3, -5, 100, 7, 2] * 3 + list(range(200, 260))
    found = rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()
    assert {r["v"]: r["below"] for r in found} == {v: sum(w < v for w in values) for v in values}
    assert rows_below(spark.createDataFrame([], "v int"), "v").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_errs_less_than_the_recent_mean(spark, data_root, folder):
    lines = reports.valid_orders(spark, f"{data_root}/{folder}").cache()
    forecast = {r["product_id"]: r["units_forecast"] for r in insights.forecast_units(lines, "2024-11").collect()}
    newest = lines.groupBy("order_id", "row_id", F.col("year_month") < "2024-11").agg(
        F.max(F.struct("batch_id", "product_id", "year_month", "quantity")).alias("line")).select("line.*")
    sold = {(r[0], r[1]): r[2] for r in newest.groupBy("product_id", "year_month").agg(F.sum("quantity")).collect()}
    means = {p: sum(sold.get((p, f"2024-{m:02d}"), 0) for m in (8, 9, 10)) / 3 for p in forecast}
    assert set(forecast) == {p for p, month in sold if month < "2024-11"} and min(forecast.values()) >= 0

    def error(guess):
        return sum((guess[p] - sold.get((p, "2024-11"), 0)) ** 2 for p in forecast)

    assert error(forecast) < error(means)
    earlier = insights.forecast_units(lines.where("year_month < '2024-11'"), "2024-11")
    assert {r["product_id"]: r["units_forecast"] for r in earlier.collect()} == forecast
    lines.unpersist()  # other tests look at the plan of the same lines


def test_forecast_counts_redelivered_lines_once_and_ignores_bad_quantities(spark):
    rows = [
        ("O1", 1, 0, "A", 6, 2024, "2024-10"), ("O1", 1, 2, "A", 9, 2024, "2024-10"), ("O1", None, 1, "B", None, 2024, "2024-09"),
        ("O2", 2, 0, "B", -4, 2024, "2024-10"), ("O3", 3, 0, "C", 5, 2020, "2020-01"), ("O4", 4, 0, "D", 5, 2024, "2024-11"),
    ]
    lines = spark.createDataFrame(rows, "order_id string, row_id int, batch_id long, product_id string, quantity int, order_year int, year_month string")
    assert {r[0]: r[1] for r in insights.forecast_units(lines, "2024-11").collect()} == {"A": 3.0, "B": 0.0, "C": 0.0}
    assert insights.forecast_units(lines, "2019-01").count() == 0

"""Report queries agree with independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from tessera.plans import reports, reports_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

# Query, DuckDB statement, and the columns to compare (None: all of them).
CASES = [
    ("type_orders", reports_sql.TYPE_ORDERS_SQL, None),
    ("quality_flags", reports_sql.QUALITY_FLAGS_SQL, None),
    ("valid_orders", reports_sql.VALID_ORDERS_SQL, None),
    ("order_periods", reports_sql.ORDER_PERIODS_SQL, None),
    ("quality_report_by_batch", reports_sql.QUALITY_REPORT_BY_BATCH_SQL, None),
    ("orders_quarantine", reports_sql.ORDERS_QUARANTINE_SQL, None),
    ("quarantine_summary", reports_sql.QUARANTINE_SUMMARY_SQL, None),
    ("typing_failures", reports_sql.TYPING_FAILURES_SQL, None),
    ("clean_names", reports_sql.CLEAN_NAMES_SQL, None),
    ("clean_phones", reports_sql.CLEAN_PHONES_SQL, None),
    ("clean_product_names", reports_sql.CLEAN_PRODUCT_NAMES_SQL, None),
    ("type_products", reports_sql.TYPE_PRODUCTS_SQL, None),
    ("shared_customer_names", reports_sql.SHARED_CUSTOMER_NAMES_SQL, None),
    ("dedupe_orders", reports_sql.DEDUPE_ORDERS_SQL, None),
    ("enrich_orders", reports_sql.ENRICH_ORDERS_SQL, None),
    ("silver_orders_rebuild", reports_sql.SILVER_ORDERS_SQL, None),
    ("sales_performance", reports_sql.SALES_PERFORMANCE_SQL, None),
    ("profit_by_year", reports_sql.PROFIT_BY_YEAR_SQL, None),
    ("profit_by_year_category", reports_sql.PROFIT_BY_YEAR_CATEGORY_SQL, None),
    ("profit_by_customer", reports_sql.PROFIT_BY_CUSTOMER_SQL, None),
    ("profit_by_year_customer", reports_sql.PROFIT_BY_YEAR_CUSTOMER_SQL, None),
    ("profit_by_year_line_grain", reports_sql.PROFIT_BY_YEAR_LINE_GRAIN_SQL, None),
    ("report_reconciliation", reports_sql.REPORT_RECONCILIATION_SQL, None),
    ("orders_changed_month", reports_sql.ORDERS_CHANGED_MONTH_SQL, None),
    ("orphan_order_lines", reports_sql.ORPHAN_ORDER_LINES_SQL, None),
    ("latest_batch", reports_sql.LATEST_BATCH_SQL, None),
    ("ingestion_lag", reports_sql.INGESTION_LAG_SQL, None),
    ("incremental_read", reports_sql.INCREMENTAL_READ_SQL, None),
    ("backfill_range_read", reports_sql.BACKFILL_RANGE_READ_SQL, None),
    ("required_column_check", reports_sql.REQUIRED_COLUMN_CHECK_SQL, None),
    ("bronze_duplicate_rows", reports_sql.BRONZE_DUPLICATE_ROWS_SQL, None),
    ("file_load_audit", reports_sql.FILE_LOAD_AUDIT_SQL, None),
    ("dimension_key_conflicts", reports_sql.DIMENSION_KEY_CONFLICTS_SQL, None),
    ("late_order_lines", reports_sql.LATE_ORDER_LINES_SQL, None),
    ("customer_versions", reports_sql.CUSTOMER_VERSIONS_SQL, None),
    ("product_versions", reports_sql.PRODUCT_VERSIONS_SQL, None),
]

CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "first_name", "last_name", "email", "phone", "address",
    "segment", "country", "city", "state", "postal_code", "region", "file_path",
    "ingestion_timestamp", "source_batch_id",
]
PRODUCT_COLUMNS = [
    "product_id", "category", "sub_category", "product_name", "state", "price_per_product",
    "file_path", "ingestion_timestamp", "source_batch_id",
]


def _columns(df, sql_columns):
    return [c for c in df.columns if c != "processing_timestamp"] if sql_columns is None else sql_columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, sql, columns):
    tables = f"{data_root}/{folder}"
    df = getattr(reports, name)(spark, tables)
    cols = _columns(df, columns)
    assert_same_rows(spark_rows(df, cols), duckdb_rows(tables, sql, cols))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimensions_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(
        spark_rows(reports.customers_dimension(spark, tables), CUSTOMER_COLUMNS),
        duckdb_rows(tables, reports_sql.SILVER_CUSTOMERS_SQL, CUSTOMER_COLUMNS),
    )
    assert_same_rows(
        spark_rows(reports.products_dimension(spark, tables), PRODUCT_COLUMNS),
        duckdb_rows(tables, reports_sql.SILVER_PRODUCTS_SQL, PRODUCT_COLUMNS),
    )

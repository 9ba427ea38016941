"""Column lists and fixed values of the bronze, silver and gold tables.

Bronze tables hold delivered text; silver and gold tables are typed.  The
lists below fix the column order of every table the jobs write.
"""

from __future__ import annotations

# Lineage columns every bronze table carries.
LINEAGE_COLUMNS = ["file_path", "file_modification_time", "ingestion_timestamp"]
BATCH_COLUMN = "batch_id"

# Business columns of bronze orders, in delivered order.
ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "quantity", "price", "discount", "profit", "sales_channel",
]
PRODUCT_COLUMNS = [
    "product_id", "category", "sub_category", "product_name", "state", "price_per_product",
]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "email", "phone", "address", "segment", "country",
    "city", "state", "postal_code", "region",
]

BRONZE_ORDERS = ORDER_COLUMNS + LINEAGE_COLUMNS + ["rescued_data", BATCH_COLUMN]
BRONZE_PRODUCTS = PRODUCT_COLUMNS + LINEAGE_COLUMNS + ["rescued_data", BATCH_COLUMN]
BRONZE_CUSTOMERS = CUSTOMER_COLUMNS + LINEAGE_COLUMNS + [BATCH_COLUMN]

BRONZE_TABLES = ["raw_orders", "raw_products", "raw_customers"]


def bronze_ddl(table: str) -> str:
    """Column definitions of an empty bronze table: text business columns, typed lineage."""
    columns = {"raw_orders": BRONZE_ORDERS, "raw_products": BRONZE_PRODUCTS,
               "raw_customers": BRONZE_CUSTOMERS}[table]
    kinds = {"file_modification_time": "timestamp", "ingestion_timestamp": "timestamp",
             "batch_id": "bigint"}
    return ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)

# Landing sub-folder, file extension and bronze table of each delivery kind.
LANDING_FOLDERS = {
    "raw_orders": ("/orders/", ".json"),
    "raw_products": ("/products/", ".csv"),
    "raw_customers": ("/customers/", ".xlsx"),
}

# Silver tables.
CUSTOMER_DIMENSION = [
    "customer_id", "customer_name", "first_name", "last_name", "email", "phone", "address",
    "segment", "country", "city", "state", "postal_code", "region",
]
PRODUCT_DIMENSION = [
    "product_id", "category", "sub_category", "product_name", "state", "price_per_product",
]

SILVER_ORDERS = [
    "order_id", "order_date", "order_year", "year_month", "category", "sub_category",
    "customer_name", "country", "profit", "source_batch_id",
]
SILVER_ORDER_REQUIRED = ["order_id", "category", "sub_category", "customer_name", "country"]

QUARANTINE_COLUMNS = [
    "row_id", "quarantine_reason", "severity_level", "file_path", "ingestion_timestamp",
    "processing_timestamp", "batch_id",
]

# Gold table grain and measure.
GOLD_GRAIN = ["order_year", "category", "sub_category", "customer_name"]

# Defaults for order lines whose dimension row is missing.
UNKNOWN_MEMBERS = {
    "category": "Unknown Category",
    "sub_category": "Unknown Sub-Category",
    "customer_name": "Unknown Customer",
    "country": "Unknown Country",
}

# Money types: line amounts, discount fractions and summed totals.
MONEY = "decimal(10,2)"
FRACTION = "decimal(5,2)"
TOTAL = "decimal(20,2)"

# Rows of the control table that hold processing watermarks.
CONTROL_COLUMNS = ["catalog_name", "schema_name", "table_name", "last_processed_ver_num"]
PRODUCTION_CATALOG = "retail"
BRONZE_SCHEMA = "bronze"
SILVER_SCHEMA = "silver"


def struct_type(ddl: str):
    """A ``StructType`` from ``"name type, ..."`` text, built without a running session.

    Supports the types the tables use: string, int, bigint, boolean,
    timestamp and decimal(p,s).
    """
    import re

    from pyspark.sql import types as T

    simple = {
        "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
        "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    }
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, kind = part.strip().split(None, 1)
        kind = kind.strip().lower()
        decimal = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind)
        dtype = T.DecimalType(int(decimal[1]), int(decimal[2])) if decimal else simple[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)

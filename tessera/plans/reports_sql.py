"""DuckDB statements of what the report queries return, for testing them.

Each constant is a complete query over views named after the tables
(``raw_orders``, ``raw_products``, ``raw_customers``, ``pipeline_versions``).
They restate the rules independently of the Spark code: typing, quality
flags, dimension cleaning, deduplication, enrichment and the sums.
"""

from __future__ import annotations

# Typed, flagged order lines and the valid ones.
_ORDER_CTES = r"""
typed AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(trim(row_id), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS row_id,
    order_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(order_date, '%d/%m/%Y') END AS order_date,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(ship_date, '%d/%m/%Y') END AS ship_date,
    ship_mode, customer_id, product_id,
    TRY_CAST(NULLIF(regexp_extract(trim(quantity), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS quantity,
    CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(price) AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_full_match(trim(discount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(discount) AS DECIMAL(5,2)) END AS discount,
    CASE WHEN regexp_full_match(trim(profit), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(profit) AS DECIMAL(10,2)) END AS profit,
    sales_channel, file_path, ingestion_timestamp, batch_id,
    row_id AS raw_row_id, order_date AS raw_order_date, ship_date AS raw_ship_date,
    quantity AS raw_quantity, price AS raw_price, discount AS raw_discount, profit AS raw_profit
  FROM raw_orders
),
flagged AS (
  SELECT *,
    strftime(order_date, '%Y-%m') AS year_month,
    CAST(year(order_date) AS INTEGER) AS order_year,
    (order_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR ship_date < order_date) AS is_critical,
    (discount < 0 OR discount > 1) AS is_warning,
    concat_ws(', ',
      CASE WHEN order_id IS NULL THEN 'Missing Order ID' END,
      CASE WHEN product_id IS NULL THEN 'Missing Product ID' END,
      CASE WHEN customer_id IS NULL THEN 'Missing Customer ID' END,
      CASE WHEN ship_date < order_date THEN 'Invalid Dates' END) AS quarantine_reason
  FROM typed
),
valid AS (SELECT * FROM flagged WHERE is_critical = FALSE)
"""

# The two dimensions: cleaned rows, then one current row per key.
_DIMENSION_CTES = r"""
cust_clean AS (
  SELECT * EXCLUDE (customer_name), customer_name AS customer_name_raw,
    trim(regexp_replace(regexp_replace(trim(customer_name), '[^A-Za-z\s]', '', 'g'), '\s+', ' ', 'g')) AS cleaned
  FROM raw_customers
),
cust_parts AS (
  SELECT *, coalesce(split_part(cleaned, ' ', 1), '') AS first_part,
            coalesce(split_part(cleaned, ' ', 2), '') AS last_part
  FROM cust_clean
),
cust_rows AS (
  SELECT customer_id,
    CASE WHEN length(first_part) > 0 OR length(last_part) > 0 THEN
      upper(substr(first_part, 1, 1)) || lower(substr(first_part, 2))
      || CASE WHEN last_part <> '' THEN ' ' || upper(substr(last_part, 1, 1)) || lower(substr(last_part, 2)) ELSE '' END
    END AS customer_name,
    first_part AS first_name, last_part AS last_name, email,
    CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 10 AND 15
         THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone,
    address, segment, country, city, state, postal_code, region, file_path, ingestion_timestamp,
    batch_id AS source_batch_id, customer_name_raw AS raw_name
  FROM cust_parts
),
customers_dim AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_batch_id DESC,
      customer_name DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, segment DESC NULLS LAST,
      country DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      postal_code DESC NULLS LAST, region DESC NULLS LAST, file_path DESC NULLS LAST,
      ingestion_timestamp DESC NULLS LAST) AS rn
    FROM cust_rows WHERE customer_id IS NOT NULL) WHERE rn = 1
),
prod_rows AS (
  SELECT product_id, category, sub_category,
    replace(replace(product_name, chr(194), ''), chr(160), '') AS product_name, state,
    CASE WHEN regexp_full_match(trim(price_per_product), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trim(price_per_product) AS DECIMAL(10,2)) END AS price_per_product,
    file_path, ingestion_timestamp, batch_id AS source_batch_id
  FROM raw_products
),
products_dim AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY source_batch_id DESC,
      category DESC NULLS LAST, sub_category DESC NULLS LAST, product_name DESC NULLS LAST,
      state DESC NULLS LAST, CAST(price_per_product AS VARCHAR) DESC NULLS LAST,
      file_path DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
    FROM prod_rows WHERE product_id IS NOT NULL) WHERE rn = 1
)
"""

# Silver orders and the gold table.
_SILVER_GOLD_CTES = r"""
lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, row_id ASC NULLS LAST,
      order_date ASC NULLS LAST, product_id ASC NULLS LAST, customer_id ASC NULLS LAST,
      profit ASC NULLS LAST, file_path ASC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
),
silver AS (
  SELECT l.order_id, l.order_date, l.order_year, l.year_month,
    coalesce(p.category, 'Unknown Category') AS category,
    coalesce(p.sub_category, 'Unknown Sub-Category') AS sub_category,
    coalesce(c.customer_name, 'Unknown Customer') AS customer_name,
    coalesce(c.country, 'Unknown Country') AS country,
    l.profit, l.batch_id AS source_batch_id
  FROM lines l
  LEFT JOIN products_dim p ON l.product_id = p.product_id
  LEFT JOIN customers_dim c ON l.customer_id = c.customer_id
),
gold AS (
  SELECT order_year, category, sub_category, customer_name,
    CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit
  FROM silver GROUP BY order_year, category, sub_category, customer_name
)
"""

_ALL = "WITH " + _ORDER_CTES + "," + _DIMENSION_CTES + "," + _SILVER_GOLD_CTES

TYPE_ORDERS_SQL = "WITH " + _ORDER_CTES + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity,
  price, discount, profit, sales_channel, file_path, ingestion_timestamp, batch_id
FROM typed
"""

QUALITY_FLAGS_SQL = "WITH " + _ORDER_CTES + """
SELECT row_id, order_id, product_id, customer_id, order_date, ship_date, discount, batch_id,
  is_critical, is_warning, quarantine_reason
FROM flagged
"""

VALID_ORDERS_SQL = "WITH " + _ORDER_CTES + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity,
  price, discount, profit, sales_channel, file_path, ingestion_timestamp, batch_id, order_year,
  year_month, is_warning
FROM valid
"""

ORDER_PERIODS_SQL = "WITH " + _ORDER_CTES + """
SELECT row_id, order_id, batch_id, order_date, year_month, order_year FROM flagged
"""

QUALITY_REPORT_BY_BATCH_SQL = "WITH " + _ORDER_CTES + """
SELECT batch_id, count(*) AS input_rows,
  count(*) FILTER (WHERE is_critical = FALSE) AS valid_rows,
  count(*) FILTER (WHERE is_critical) AS critical_rows,
  count(*) FILTER (WHERE is_critical IS NULL) AS null_critical_rows,
  count(*) FILTER (WHERE is_warning) AS warning_rows,
  count(*) FILTER (WHERE is_critical = FALSE AND is_warning) AS valid_warning_rows
FROM flagged GROUP BY batch_id
"""

ORDERS_QUARANTINE_SQL = "WITH " + _ORDER_CTES + """
SELECT row_id,
  CASE WHEN is_critical IS NULL THEN 'Missing Dates' ELSE quarantine_reason END AS quarantine_reason,
  CASE WHEN is_critical = FALSE THEN 'WARNING' ELSE 'CRITICAL' END AS severity_level,
  file_path, ingestion_timestamp, batch_id
FROM flagged WHERE is_critical IS NULL OR is_critical OR is_warning
"""

QUARANTINE_SUMMARY_SQL = "WITH " + _ORDER_CTES + """,
q AS (
  SELECT row_id, batch_id,
    CASE WHEN is_critical IS NULL THEN 'Missing Dates' ELSE quarantine_reason END AS quarantine_reason,
    CASE WHEN is_critical = FALSE THEN 'WARNING' ELSE 'CRITICAL' END AS severity_level
  FROM flagged WHERE is_critical IS NULL OR is_critical OR is_warning
)
SELECT batch_id, severity_level, quarantine_reason, count(*) AS rows,
  count(DISTINCT row_id) AS distinct_row_ids
FROM q GROUP BY ALL
"""

TYPING_FAILURES_SQL = "WITH " + _ORDER_CTES + """,
per_batch AS (
  SELECT batch_id, count(*) AS rows,
    count(*) FILTER (WHERE raw_row_id IS NOT NULL AND row_id IS NULL) AS row_id,
    count(*) FILTER (WHERE raw_order_date IS NOT NULL AND order_date IS NULL) AS order_date,
    count(*) FILTER (WHERE raw_ship_date IS NOT NULL AND ship_date IS NULL) AS ship_date,
    count(*) FILTER (WHERE raw_quantity IS NOT NULL AND quantity IS NULL) AS quantity,
    count(*) FILTER (WHERE raw_price IS NOT NULL AND price IS NULL) AS price,
    count(*) FILTER (WHERE raw_discount IS NOT NULL AND discount IS NULL) AS discount,
    count(*) FILTER (WHERE raw_profit IS NOT NULL AND profit IS NULL) AS profit
  FROM typed GROUP BY batch_id
)
SELECT batch_id, column_name, rows, failures
FROM per_batch UNPIVOT (failures FOR column_name IN
  (row_id, order_date, ship_date, quantity, price, discount, profit))
"""

CLEAN_NAMES_SQL = "WITH " + _DIMENSION_CTES + """
SELECT customer_id, raw_name, customer_name, first_name, last_name FROM cust_rows
"""

CLEAN_PHONES_SQL = """
SELECT customer_id, phone AS raw_phone,
  CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 10 AND 15
       THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone
FROM raw_customers
"""

CLEAN_PRODUCT_NAMES_SQL = """
SELECT product_id, product_name AS raw_name,
  replace(replace(product_name, chr(194), ''), chr(160), '') AS product_name
FROM raw_products
"""

TYPE_PRODUCTS_SQL = """
SELECT product_id, price_per_product AS raw_price,
  CASE WHEN regexp_full_match(trim(price_per_product), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
       THEN TRY_CAST(trim(price_per_product) AS DECIMAL(10,2)) END AS price_per_product
FROM raw_products
"""

SILVER_CUSTOMERS_SQL = "WITH " + _DIMENSION_CTES + """
SELECT customer_id, customer_name, first_name, last_name, email, phone, address, segment, country,
  city, state, postal_code, region, file_path, ingestion_timestamp, source_batch_id
FROM customers_dim
"""

SILVER_PRODUCTS_SQL = "WITH " + _DIMENSION_CTES + """
SELECT product_id, category, sub_category, product_name, state, price_per_product, file_path,
  ingestion_timestamp, source_batch_id
FROM products_dim
"""

SHARED_CUSTOMER_NAMES_SQL = "WITH " + _DIMENSION_CTES + """
SELECT customer_name, count(DISTINCT customer_id) AS customers
FROM customers_dim WHERE customer_name IS NOT NULL
GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2
"""

DEDUPE_ORDERS_SQL = _ALL + """
SELECT order_id, row_id, batch_id, order_date, product_id, customer_id, profit FROM lines
"""

ENRICH_ORDERS_SQL = "WITH " + _ORDER_CTES + "," + _DIMENSION_CTES + """
SELECT v.row_id, v.order_id, v.batch_id, v.product_id, v.customer_id,
  coalesce(p.category, 'Unknown Category') AS category,
  coalesce(p.sub_category, 'Unknown Sub-Category') AS sub_category,
  coalesce(c.customer_name, 'Unknown Customer') AS customer_name,
  coalesce(c.country, 'Unknown Country') AS country, v.profit
FROM valid v
LEFT JOIN products_dim p ON v.product_id = p.product_id
LEFT JOIN customers_dim c ON v.customer_id = c.customer_id
"""

SILVER_ORDERS_SQL = _ALL + """
SELECT order_id, order_date, order_year, year_month, category, sub_category, customer_name,
  country, profit, source_batch_id
FROM silver
"""

SALES_PERFORMANCE_SQL = _ALL + """
SELECT order_year, category, sub_category, customer_name, total_profit FROM gold
"""

PROFIT_BY_YEAR_SQL = _ALL + """
SELECT order_year, CAST(sum(total_profit) AS DECIMAL(20,2)) AS profit_by_year
FROM gold GROUP BY order_year
"""

PROFIT_BY_YEAR_CATEGORY_SQL = _ALL + """
SELECT order_year, category, CAST(sum(total_profit) AS DECIMAL(20,2)) AS profit_by_year
FROM gold GROUP BY order_year, category
"""

PROFIT_BY_CUSTOMER_SQL = _ALL + """
SELECT customer_name, CAST(sum(total_profit) AS DECIMAL(20,2)) AS profit_by_year
FROM gold GROUP BY customer_name
"""

PROFIT_BY_YEAR_CUSTOMER_SQL = _ALL + """
SELECT order_year, customer_name, CAST(sum(total_profit) AS DECIMAL(20,2)) AS profit_by_year
FROM gold GROUP BY order_year, customer_name
"""

PROFIT_BY_YEAR_LINE_GRAIN_SQL = "WITH " + _ORDER_CTES + """,
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, row_id ORDER BY batch_id DESC,
      profit ASC NULLS LAST, order_date ASC NULLS LAST, file_path ASC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
)
SELECT order_year, count(*) AS lines, CAST(sum(profit) AS DECIMAL(20,2)) AS profit_by_year
FROM kept GROUP BY order_year
"""

REPORT_RECONCILIATION_SQL = _ALL + """
SELECT 'silver_orders' AS source, CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit FROM silver
UNION ALL SELECT 'sales_performance', CAST(sum(total_profit) AS DECIMAL(20,2)) FROM gold
UNION ALL SELECT 'profit_by_year', CAST(sum(total_profit) AS DECIMAL(20,2)) FROM gold
UNION ALL SELECT 'profit_by_year_category', CAST(sum(total_profit) AS DECIMAL(20,2)) FROM gold
UNION ALL SELECT 'profit_by_customer', CAST(sum(total_profit) AS DECIMAL(20,2)) FROM gold
UNION ALL SELECT 'profit_by_year_customer', CAST(sum(total_profit) AS DECIMAL(20,2)) FROM gold
"""

ORDERS_CHANGED_MONTH_SQL = _ALL + """
SELECT v.order_id, count(DISTINCT v.year_month) AS months, min(v.batch_id) AS first_batch_id,
  max(v.batch_id) AS last_batch_id, any_value(s.year_month) AS current_year_month
FROM valid v LEFT JOIN silver s ON v.order_id = s.order_id
GROUP BY v.order_id HAVING count(DISTINCT v.year_month) >= 2
"""

ORPHAN_ORDER_LINES_SQL = "WITH " + _ORDER_CTES + "," + _DIMENSION_CTES + """
SELECT v.batch_id, count(*) AS lines,
  count(*) FILTER (WHERE p.product_id IS NULL) AS missing_product,
  count(*) FILTER (WHERE c.customer_id IS NULL) AS missing_customer,
  count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_name IS NULL) AS unnamed_customer
FROM valid v
LEFT JOIN products_dim p ON v.product_id = p.product_id
LEFT JOIN customers_dim c ON v.customer_id = c.customer_id
GROUP BY v.batch_id
"""

LATEST_BATCH_SQL = """
SELECT 'raw_orders' AS table_name, max(batch_id) AS latest_batch_id, count(*) AS rows FROM raw_orders
UNION ALL SELECT 'raw_products', max(batch_id), count(*) FROM raw_products
UNION ALL SELECT 'raw_customers', max(batch_id), count(*) FROM raw_customers
"""

_WATERMARK = """
(SELECT coalesce(max(last_processed_ver_num), -1) FROM pipeline_versions
 WHERE catalog_name = 'retail' AND schema_name = 'bronze' AND table_name = '{table}')
"""

INGESTION_LAG_SQL = """
WITH b AS (
  SELECT 'raw_orders' AS table_name, batch_id FROM raw_orders
  UNION ALL SELECT 'raw_products', batch_id FROM raw_products
  UNION ALL SELECT 'raw_customers', batch_id FROM raw_customers
),
w AS (
  SELECT t.table_name, coalesce(max(p.last_processed_ver_num), -1) AS last_processed
  FROM (VALUES ('raw_orders'), ('raw_products'), ('raw_customers')) t(table_name)
  LEFT JOIN pipeline_versions p ON p.table_name = t.table_name
    AND p.catalog_name = 'retail' AND p.schema_name = 'bronze'
  GROUP BY t.table_name
)
SELECT w.table_name, CAST(w.last_processed AS BIGINT) AS last_processed,
  max(b.batch_id) AS latest_batch_id,
  count(DISTINCT b.batch_id) FILTER (WHERE b.batch_id > w.last_processed) AS pending_batches,
  count(*) FILTER (WHERE b.batch_id > w.last_processed) AS pending_rows
FROM w JOIN b ON b.table_name = w.table_name
GROUP BY w.table_name, w.last_processed
"""

INCREMENTAL_READ_SQL = "SELECT * FROM raw_orders WHERE batch_id > " + _WATERMARK.format(
    table="raw_orders") + " AND batch_id <= (SELECT max(batch_id) FROM raw_orders)"

BACKFILL_RANGE_READ_SQL = """
SELECT * FROM raw_orders WHERE batch_id BETWEEN 3 AND (SELECT max(batch_id) FROM raw_orders)
"""

REQUIRED_COLUMN_CHECK_SQL = """
WITH o AS (
  SELECT batch_id, count(*) AS rows,
    count(*) FILTER (WHERE order_id IS NULL) AS order_id,
    count(*) FILTER (WHERE product_id IS NULL) AS product_id,
    count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
    count(*) FILTER (WHERE order_date IS NULL) AS order_date,
    count(*) FILTER (WHERE ship_date IS NULL) AS ship_date
  FROM raw_orders GROUP BY batch_id
)
SELECT 'raw_orders' AS table_name, column_name, batch_id, rows, null_rows
FROM o UNPIVOT (null_rows FOR column_name IN (order_id, product_id, customer_id, order_date, ship_date))
UNION ALL
SELECT 'raw_products', 'product_id', batch_id, count(*), count(*) FILTER (WHERE product_id IS NULL)
FROM raw_products GROUP BY batch_id
UNION ALL
SELECT 'raw_customers', 'customer_id', batch_id, count(*), count(*) FILTER (WHERE customer_id IS NULL)
FROM raw_customers GROUP BY batch_id
"""

BRONZE_DUPLICATE_ROWS_SQL = """
WITH o AS (SELECT file_path, batch_id, count(*) AS c FROM raw_orders GROUP BY ALL),
     p AS (SELECT file_path, batch_id, count(*) AS c FROM raw_products GROUP BY ALL),
     u AS (SELECT file_path, batch_id, count(*) AS c FROM raw_customers GROUP BY ALL),
     od AS (SELECT file_path, batch_id, count(*) AS d FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY ALL),
     pd AS (SELECT file_path, batch_id, count(*) AS d FROM (SELECT DISTINCT * FROM raw_products) GROUP BY ALL),
     ud AS (SELECT file_path, batch_id, count(*) AS d FROM (SELECT DISTINCT * FROM raw_customers) GROUP BY ALL)
SELECT 'raw_orders' AS table_name, file_path, batch_id, c AS rows, c - d AS extra_copies
FROM o JOIN od USING (file_path, batch_id) WHERE c > d
UNION ALL SELECT 'raw_products', file_path, batch_id, c, c - d
FROM p JOIN pd USING (file_path, batch_id) WHERE c > d
UNION ALL SELECT 'raw_customers', file_path, batch_id, c, c - d
FROM u JOIN ud USING (file_path, batch_id) WHERE c > d
"""

FILE_LOAD_AUDIT_SQL = """
SELECT 'raw_orders' AS table_name, file_path, file_modification_time, batch_id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders x WHERE x.file_path IS NOT DISTINCT FROM o.file_path
     AND x.file_modification_time = o.file_modification_time AND x.batch_id = o.batch_id)) AS distinct_rows,
  min(ingestion_timestamp) AS first_ingested
FROM raw_orders o GROUP BY file_path, file_modification_time, batch_id
UNION ALL
SELECT 'raw_products', file_path, file_modification_time, batch_id, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products x WHERE x.file_path IS NOT DISTINCT FROM o.file_path
     AND x.file_modification_time = o.file_modification_time AND x.batch_id = o.batch_id)),
  min(ingestion_timestamp)
FROM raw_products o GROUP BY file_path, file_modification_time, batch_id
UNION ALL
SELECT 'raw_customers', file_path, file_modification_time, batch_id, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers x WHERE x.file_path IS NOT DISTINCT FROM o.file_path
     AND x.file_modification_time = o.file_modification_time AND x.batch_id = o.batch_id)),
  min(ingestion_timestamp)
FROM raw_customers o GROUP BY file_path, file_modification_time, batch_id
"""

DIMENSION_KEY_CONFLICTS_SQL = """
WITH p AS (
  SELECT product_id AS key_value, batch_id, count(*) AS n
  FROM raw_products WHERE product_id IS NOT NULL
  GROUP BY product_id, category, sub_category, product_name, state, price_per_product, batch_id
),
c AS (
  SELECT customer_id AS key_value, batch_id, count(*) AS n
  FROM raw_customers WHERE customer_id IS NOT NULL
  GROUP BY customer_id, customer_name, email, phone, address, segment, country, city, state,
    postal_code, region, batch_id
)
SELECT 'raw_products' AS table_name, key_value, batch_id, count(*) AS versions, sum(n) AS rows
FROM p GROUP BY key_value, batch_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_customers', key_value, batch_id, count(*), sum(n)
FROM c GROUP BY key_value, batch_id HAVING count(*) > 1
"""

LATE_ORDER_LINES_SQL = "WITH " + _ORDER_CTES + """,
banded AS (
  SELECT batch_id, profit,
    CASE WHEN date_diff('day', CAST(order_date AS DATE), CAST(timezone('UTC', ingestion_timestamp) AS DATE)) < 0 THEN 'dated after load'
         WHEN date_diff('day', CAST(order_date AS DATE), CAST(timezone('UTC', ingestion_timestamp) AS DATE)) <= 30 THEN '0-30 days'
         WHEN date_diff('day', CAST(order_date AS DATE), CAST(timezone('UTC', ingestion_timestamp) AS DATE)) <= 90 THEN '31-90 days'
         WHEN date_diff('day', CAST(order_date AS DATE), CAST(timezone('UTC', ingestion_timestamp) AS DATE)) <= 365 THEN '91-365 days'
         ELSE 'over 365 days' END AS lateness_band
  FROM valid
)
SELECT batch_id, lateness_band, count(*) AS lines, CAST(sum(profit) AS DECIMAL(20,2)) AS profit
FROM banded GROUP BY batch_id, lateness_band
"""

CUSTOMER_VERSIONS_SQL = "WITH " + _DIMENSION_CTES + """,
per_batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, source_batch_id ORDER BY
      customer_name DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, segment DESC NULLS LAST,
      country DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      postal_code DESC NULLS LAST, region DESC NULLS LAST, file_path DESC NULLS LAST,
      ingestion_timestamp DESC NULLS LAST) AS rn
    FROM cust_rows WHERE customer_id IS NOT NULL) WHERE rn = 1
)
SELECT customer_id, source_batch_id AS valid_from,
  lead(source_batch_id) OVER (PARTITION BY customer_id ORDER BY source_batch_id) AS valid_to,
  customer_name, first_name, last_name, email, phone, address, segment, country, city, state,
  postal_code, region
FROM per_batch
"""

PRODUCT_VERSIONS_SQL = "WITH " + _DIMENSION_CTES + """,
per_batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, source_batch_id ORDER BY
      category DESC NULLS LAST, sub_category DESC NULLS LAST, product_name DESC NULLS LAST,
      state DESC NULLS LAST, CAST(price_per_product AS VARCHAR) DESC NULLS LAST,
      file_path DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST) AS rn
    FROM prod_rows WHERE product_id IS NOT NULL) WHERE rn = 1
)
SELECT product_id, source_batch_id AS valid_from,
  lead(source_batch_id) OVER (PARTITION BY product_id ORDER BY source_batch_id) AS valid_to,
  category, sub_category, product_name, state, price_per_product
FROM per_batch
"""

CUSTOMER_COHORTS_SQL = "WITH " + _ORDER_CTES + """,
active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM valid v
  WHERE batch_id = (SELECT max(batch_id) FROM valid n WHERE n.order_id = v.order_id)
),
started AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM started GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
  CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since,
  count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size
FROM active JOIN started USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, m
"""

PRODUCT_AFFINITY_SQL = "WITH " + _ORDER_CTES + r""",
baskets AS (
  SELECT DISTINCT order_id, product_id FROM valid WHERE regexp_matches(order_id, '[^ \t\r\n]')
),
holding AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
  any_value(ha.n) AS orders_a, any_value(hb.n) AS orders_b,
  count(*) * CAST((SELECT count(DISTINCT order_id) FROM baskets) AS DOUBLE)
    / (any_value(ha.n) * any_value(hb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN holding ha ON ha.product_id = a.product_id JOIN holding hb ON hb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

QUARANTINE_RECOVERY_SQL = "WITH " + _ORDER_CTES + """
SELECT row_id, batch_id,
  CASE WHEN is_critical IS NULL THEN 'Missing Dates' ELSE quarantine_reason END AS quarantine_reason,
  (SELECT min(v.batch_id) FROM valid v WHERE v.row_id = f.row_id AND v.batch_id > f.batch_id)
    AS recovered_batch_id
FROM flagged f WHERE is_critical IS NULL OR is_critical
"""

CUSTOMER_IDENTITIES_SQL = "WITH RECURSIVE " + _DIMENSION_CTES + r""",
contacts AS (
  SELECT customer_id, 'p' || phone AS contact FROM customers_dim WHERE phone IS NOT NULL
  UNION
  SELECT customer_id, 'e' || translate(trim(email, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  FROM customers_dim WHERE contains(email, '@')
),
reached AS (
  SELECT customer_id, customer_id AS other FROM customers_dim
  UNION
  SELECT r.customer_id, b.customer_id FROM reached r
  JOIN contacts a ON a.customer_id = r.other JOIN contacts b ON b.contact = a.contact
)
SELECT customer_id, min(other) AS person_id, count(*) AS members FROM reached GROUP BY customer_id
"""

CUSTOMER_SEGMENTS_SQL = _ALL + """,
customers AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS orders,
    CAST(coalesce(sum(profit), 0) AS DECIMAL(20,2)) AS total_profit
  FROM lines GROUP BY customer_id
)
SELECT *,
  CAST((rank() OVER (ORDER BY last_order_date) - 1) * 5 // count(*) OVER () + 1 AS INTEGER) AS recency_score,
  CAST((rank() OVER (ORDER BY orders) - 1) * 5 // count(*) OVER () + 1 AS INTEGER) AS frequency_score,
  CAST((rank() OVER (ORDER BY total_profit) - 1) * 5 // count(*) OVER () + 1 AS INTEGER) AS profit_score
FROM customers
"""

# Every order as it stood after each batch, written out in full and compared with the batch before.
PROFIT_RESTATEMENTS_SQL = "WITH " + _ORDER_CTES + """,
batches AS (SELECT b, lag(b) OVER (ORDER BY b) AS previous FROM (SELECT DISTINCT batch_id AS b FROM valid)),
standing AS (
  SELECT b, previous, order_id, year_month, CAST(coalesce(profit, 0) AS DECIMAL(20,2)) AS profit
  FROM batches JOIN valid ON batch_id <= b
  QUALIFY row_number() OVER (PARTITION BY b, order_id ORDER BY batch_id DESC, row_id NULLS LAST, order_date,
    product_id, customer_id, valid.profit NULLS LAST, file_path) = 1
),
changes AS (
  SELECT n.b, n.order_id, n.year_month, n.profit, o.year_month AS old_month, o.profit AS old_profit
  FROM standing n LEFT JOIN standing o ON o.b = n.previous AND o.order_id = n.order_id
  WHERE o.b IS NULL OR o.year_month != n.year_month OR o.profit != n.profit
),
parts AS (
  SELECT b, year_month, order_id, profit, old_month IS NULL AS added FROM changes
  UNION ALL SELECT b, old_month, order_id, -old_profit, FALSE FROM changes WHERE old_month IS NOT NULL
),
totals AS (SELECT b, year_month, sum(profit) AS total_profit FROM standing GROUP BY b, year_month)
SELECT p.b AS batch_id, p.year_month,
  count(DISTINCT order_id) FILTER (added) AS added_orders,
  CAST(coalesce(sum(profit) FILTER (added), 0) AS DECIMAL(20,2)) AS added_profit,
  count(DISTINCT order_id) FILTER (NOT added) AS restated_orders,
  CAST(coalesce(sum(profit) FILTER (NOT added), 0) AS DECIMAL(20,2)) AS restated_profit,
  CAST(coalesce(any_value(total_profit), 0) AS DECIMAL(20,2)) AS total_profit
FROM parts p LEFT JOIN totals t ON t.b = p.b AND t.year_month = p.year_month
GROUP BY p.b, p.year_month
"""

"""Questions about customers, products, lost lines and restated profits, answered from the bronze tables.

Each function takes a session and the folder holding the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.dedupe import first_per_key
from tessera.operators.quality import CRITICAL
from tessera.operators.ranking import with_score
from tessera.plans import reports, sales
from tessera.schemas import TOTAL
from tessera.session import checkpoint_root

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-order month ordered again in each later month.

    An order counts by the lines of its newest batch.  ``months_since`` is 0 for the first
    month itself, where all customers of the cohort are counted.
    """
    lines = reports.valid_orders(spark, tables_dir)
    newest = lines.groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
    month = _month_number(F.col("order_year"), F.col("year_month"))
    active = (
        lines.join(newest, ["order_id", "batch_id"], "left_semi")
        .select("customer_id", month.alias("month"), "year_month").distinct()
    )
    first = active.groupBy("customer_id").agg(F.min(F.struct("month", "year_month")).alias("first"))
    since = F.col("month") - F.col("first.month")
    counts = active.join(first, "customer_id").groupBy(
        F.col("first.year_month").alias("cohort_month"), since.alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"))
    # One short row per cohort and month is left, so a window over a cohort is small.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    A product counts once per order.  Lines with a blank order ID belong to no order.
    """
    lines = reports.valid_orders(spark, tables_dir).where(F.col("order_id").rlike(r"[^ \t\r\n]"))
    baskets = lines.select("order_id", "product_id").distinct()
    orders = lines.select("order_id").distinct().count()
    left = baskets.select("order_id", F.col("product_id").alias("product_a"))
    right = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        left.join(right, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(holding.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def quarantine_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical quarantined order lines with the next batch that delivered their row ID in order.

    ``recovered_batch_id`` is NULL for a line that is still lost, and for one without a row ID.
    """
    lost = reports.orders_quarantine(spark, tables_dir).where(F.col("severity_level") == CRITICAL).select(
        "row_id", "batch_id", "quarantine_reason")
    good = reports.valid_orders(spark, tables_dir).select("row_id", F.col("batch_id").alias("later")).distinct()
    recovered = (
        lost.select("row_id", "batch_id").distinct().join(good, "row_id").where("later > batch_id")
        .groupBy("row_id", "batch_id").agg(F.min("later").alias("recovered_batch_id"))
    )
    return lost.join(recovered, ["row_id", "batch_id"], "left").select(
        "row_id", "batch_id", "quarantine_reason", "recovered_batch_id")


def _email_key(email: Column) -> Column:
    """An email address for comparison: no outer white space, ASCII lower case; NULL without ``@``."""
    trimmed = F.regexp_replace(email, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    return F.when(trimmed.contains("@"), F.translate(trimmed, _UPPER, _UPPER.lower()))


def linked_customers(customers: DataFrame) -> DataFrame:
    """Group customers who share a phone number or an email address, directly or by way of others.

    Returns ``customer_id``, ``person_id`` (the smallest ID of the group) and ``members``.  Each
    customer is linked to the smallest ID with the same contact, so a contact that very many
    share adds a link per customer and not per pair.
    """
    contacts = F.array_compact(F.array(
        F.concat(F.lit("phone "), "phone"), F.concat(F.lit("email "), _email_key(F.col("email")))))
    held = customers.select("customer_id", F.explode(contacts).alias("contact"))
    least = held.groupBy("contact").agg(F.min("customer_id").alias("least"))
    links = held.join(least, "contact").select(F.col("customer_id").alias("a"), F.col("least").alias("b"))
    groups = connected_components(links)
    people = customers.select("customer_id").join(groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("members"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "members")


def customer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every customer ID, judged by phone numbers and email addresses."""
    return linked_customers(reports.customers_dimension(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer rated from 1 to 5 by last order date, number of orders and total profit.

    A rating is the fifth of all customers that the value reaches, so it needs no fixed limits.
    """
    checkpoint_root(spark)
    profit = F.coalesce(F.sum("profit"), F.lit(0)).cast(TOTAL)
    customers = reports.dedupe_orders(spark, tables_dir).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("orders"), profit.alias("total_profit")).checkpoint()
    scores = {"recency_score": "last_order_date", "frequency_score": "orders", "profit_score": "total_profit"}
    rated = customers
    for score, value in scores.items():
        rated = rated.join(with_score(customers.select("customer_id", value), value, score).drop(value), "customer_id")
    return rated.select(*customers.columns, *scores)


def _month_number(year: Column, year_month: Column) -> Column:
    return year * 12 + F.right(year_month, F.lit(2)).cast("int")


def forecast_units(lines: DataFrame, month: str, share_months: int = 8, total_months: int = 3) -> DataFrame:
    """Units of each product expected in ``month`` (``yyyy-MM``), from valid order lines before it.

    All products together are expected to sell what they sold in an average one of the last
    ``total_months``; each gets the share it had over the longer ``share_months``.  Single products
    vary much from month to month while their shares are steady, so this errs less than a
    product's own recent mean.  A line delivered again counts once, as its newest batch has it.
    Products without a line in those months get 0.
    """
    checkpoint_root(lines.sparkSession)
    year, number = month.split("-")
    back = int(year) * 12 + int(number) - _month_number(F.col("order_year"), F.col("year_month"))
    units = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("long")
    line = F.struct("batch_id", "product_id", units.alias("units"), back.alias("back"))
    newest = lines.where(F.col("year_month") < month).groupBy("order_id", "row_id").agg(F.max(line).alias("line"))

    def sold(months: int) -> Column:
        return F.sum(F.when(F.col("line.back") <= months, F.col("line.units")).otherwise(0))

    products = newest.groupBy("line.product_id").agg(
        sold(share_months).alias("sold"), sold(total_months).alias("recent")).checkpoint()
    total, recent = products.agg(F.sum("sold"), F.sum("recent")).first()
    scale = recent / total_months / total if total else 0.0
    return products.select("product_id", (F.col("sold") * F.lit(scale)).alias("units_forecast"))


def demand_forecast(spark: SparkSession, tables_dir: str, month: str = "2024-11") -> DataFrame:
    """How many units of each product will be ordered in ``month``."""
    return forecast_units(reports.valid_orders(spark, tables_dir), month)


def profit_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each load batch added to the profit of a month, and what it corrected there.

    An order stands as its newest batch has it.  One that a later batch changes leaves its old
    month with the old profit and enters the new one with the new profit.
    """
    lines = reports.valid_orders(spark, tables_dir)
    standing = first_per_key(lines, ["order_id", "batch_id"], sales.order_line_preference()).select(
        "order_id", "batch_id", "year_month", F.coalesce("profit", F.lit(0)).cast(TOTAL).alias("profit"))
    # An order has at most one row for each batch here.
    old = F.lag(F.struct("year_month", "profit")).over(Window.partitionBy("order_id").orderBy("batch_id"))
    moved = ~F.col("old.year_month").eqNullSafe(F.col("year_month"))
    steps = standing.withColumn("old", old).where(moved | (F.col("old.profit") != F.col("profit")))
    enters = F.struct("year_month", "profit", F.lit(1).alias("orders"))
    leaves = F.struct(F.col("old.year_month"), (-F.col("old.profit")).cast(TOTAL).alias("profit"), moved.cast("int").alias("orders"))
    added = F.col("old").isNull()
    parts = steps.select("batch_id", added.alias("added"), F.explode(
        F.when(added, F.array(enters)).otherwise(F.array(enters, leaves))).alias("part")).select("batch_id", "added", "part.*")

    def total(column: str, which: Column) -> Column:
        return F.sum(F.when(which, F.col(column)).otherwise(0))

    months = parts.groupBy("batch_id", "year_month").agg(
        total("orders", F.col("added")).alias("added_orders"),
        total("profit", F.col("added")).cast(TOTAL).alias("added_profit"),
        total("orders", ~F.col("added")).alias("restated_orders"),
        total("profit", ~F.col("added")).cast(TOTAL).alias("restated_profit"))
    so_far = F.sum(F.col("added_profit") + F.col("restated_profit")).over(Window.partitionBy("year_month").orderBy("batch_id"))
    return months.withColumn("total_profit", so_far.cast(TOTAL))

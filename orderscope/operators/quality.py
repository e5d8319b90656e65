"""Checks after loading: row counts, key and not-null violations, distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderscope.functions.core import days_between, pct
from orderscope.sources.tables import MARKETPLACE_TABLES, PRIMARY_KEYS


def table_row_counts(t, tables: tuple[str, ...] = MARKETPLACE_TABLES) -> DataFrame:
    """One row per table: all its rows, repeats included."""
    parts = [t.raw(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    return reduce(DataFrame.unionByName, parts)


def constraint_violations(t) -> DataFrame:
    """Rows breaking each declared primary key, and NULL buyer ids.

    For a key, violations = rows with a NULL key column + (other rows - their
    distinct keys): every surplus repeat counts once. This equals
    ``count(*) - count(DISTINCT key)`` because the distinct count ignores rows
    with a NULL in any key column.
    """
    parts = []
    for name, key in PRIMARY_KEYS.items():
        parts.append(t.raw(name).agg(
            (F.count(F.lit(1)) - F.countDistinct(*key)).alias("violations"))
            .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "violations"))
    parts.append(t.customer_records.agg(F.count_if(F.col("customer_unique_id").isNull()).alias("violations"))
                 .select(F.lit("customer_records").alias("table_name"), F.lit("not_null").alias("rule"),
                         F.col("violations").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def status_distribution(orders: DataFrame) -> DataFrame:
    """Orders per status and their share of all orders, largest first."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return (counts.select("order_status", "cnt", pct(F.col("cnt"), total).alias("pct"))
            .orderBy(F.desc("cnt"), F.asc_nulls_first("order_status")))


def order_time_range(orders: DataFrame) -> DataFrame:
    """First and last purchase time and the calendar days between them."""
    return (orders.agg(F.min("order_purchase_timestamp").alias("earliest_order"),
                       F.max("order_purchase_timestamp").alias("latest_order"))
            .withColumn("days_span", days_between("latest_order", "earliest_order")))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Histogram of payment rows per order, ascending."""
    per_order = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_count_per_order"))
    return (per_order.groupBy("payment_count_per_order").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy("payment_count_per_order"))


TABLE_ROW_COUNTS_SQL = """
SELECT 'order_headers' AS table_name, count(*)::BIGINT AS row_count FROM order_headers
UNION ALL SELECT 'customer_records', count(*)::BIGINT FROM customer_records
UNION ALL SELECT 'order_items', count(*)::BIGINT FROM order_items
UNION ALL SELECT 'order_payments', count(*)::BIGINT FROM order_payments
UNION ALL SELECT 'order_reviews', count(*)::BIGINT FROM order_reviews
UNION ALL SELECT 'products', count(*)::BIGINT FROM products
UNION ALL SELECT 'sellers', count(*)::BIGINT FROM sellers
UNION ALL SELECT 'geolocation', count(*)::BIGINT FROM geolocation
UNION ALL SELECT 'category_translation', count(*)::BIGINT FROM category_translation
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'order_headers' AS table_name, 'primary_key' AS rule,
       (count(*) - count(DISTINCT order_id))::BIGINT AS violations FROM order_headers
UNION ALL SELECT 'customer_records', 'primary_key', (count(*) - count(DISTINCT customer_id))::BIGINT FROM customer_records
UNION ALL SELECT 'products', 'primary_key', (count(*) - count(DISTINCT product_id))::BIGINT FROM products
UNION ALL SELECT 'sellers', 'primary_key', (count(*) - count(DISTINCT seller_id))::BIGINT FROM sellers
UNION ALL SELECT 'order_items', 'primary_key',
       (count(*) - count(DISTINCT CASE WHEN order_id IS NOT NULL AND order_item_id IS NOT NULL
                                       THEN (order_id, order_item_id) END))::BIGINT FROM order_items
UNION ALL SELECT 'order_payments', 'primary_key',
       (count(*) - count(DISTINCT CASE WHEN order_id IS NOT NULL AND payment_sequential IS NOT NULL
                                       THEN (order_id, payment_sequential) END))::BIGINT FROM order_payments
UNION ALL SELECT 'order_reviews', 'primary_key', (count(*) - count(DISTINCT review_id))::BIGINT FROM order_reviews
UNION ALL SELECT 'category_translation', 'primary_key',
       (count(*) - count(DISTINCT product_category_name))::BIGINT FROM category_translation
UNION ALL SELECT 'customer_records', 'not_null',
       count(*) FILTER (WHERE customer_unique_id IS NULL)::BIGINT FROM customer_records
"""

STATUS_DISTRIBUTION_SQL = """
WITH c AS (SELECT order_status, count(*)::BIGINT AS cnt FROM order_headers GROUP BY order_status),
     t AS (SELECT sum(cnt) AS total FROM c)
SELECT order_status, cnt, ((2 * cnt * 10000 + total) // (2 * total))::DOUBLE / 100 AS pct
FROM c, t ORDER BY cnt DESC, order_status NULLS FIRST
"""

ORDER_TIME_RANGE_SQL = """
SELECT min(order_purchase_timestamp) AS earliest_order, max(order_purchase_timestamp) AS latest_order,
       (CAST(max(order_purchase_timestamp) AS DATE) - CAST(min(order_purchase_timestamp) AS DATE))::INTEGER
           AS days_span
FROM order_headers
"""

PAYMENTS_PER_ORDER_SQL = """
SELECT payment_count_per_order, count(*)::BIGINT AS order_count
FROM (SELECT order_id, count(*)::BIGINT AS payment_count_per_order FROM order_payments GROUP BY order_id)
GROUP BY payment_count_per_order ORDER BY payment_count_per_order
"""


def payment_reconciliation(t) -> DataFrame:
    """Orders whose payments differ from the price and freight of their items, with both totals.

    Each side is summed per order first, so several lines and several
    payments do not multiply each other. A missing side counts as 0.
    """
    zero = F.lit(0).cast("decimal(20,2)")
    charged = t.order_items.groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), zero) + F.coalesce(F.sum("freight_value"), zero)).alias("charged"))
    paid = t.order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    both = charged.join(paid, "order_id", "full").select(
        "order_id", F.coalesce("charged", zero).cast("decimal(20,2)").alias("charged"),
        F.coalesce("paid", zero).cast("decimal(20,2)").alias("paid"))
    return (both.filter("paid != charged").join(t.order_headers.select("order_id", "order_status"), "order_id", "left")
            .select("order_id", "order_status", "charged", "paid",
                    (F.col("paid") - F.col("charged")).cast("decimal(20,2)").alias("difference")))


PAYMENT_RECONCILIATION_SQL = """
WITH amounts AS (
  SELECT order_id, coalesce(price, 0) + coalesce(freight_value, 0) AS charged, 0 AS paid FROM order_items
  UNION ALL SELECT order_id, 0, coalesce(payment_value, 0) FROM order_payments)
SELECT order_id, any_value(order_status) AS order_status, sum(charged)::DECIMAL(20,2) AS charged,
       sum(paid)::DECIMAL(20,2) AS paid, (sum(paid) - sum(charged))::DECIMAL(20,2) AS difference
FROM amounts LEFT JOIN (SELECT order_id, order_status FROM order_headers) USING (order_id)
GROUP BY order_id HAVING sum(paid) <> sum(charged)
"""

"""Shared building blocks: valid orders, per-order item totals and their joins.

Item lines are first reduced to one row per order (a map-side combined hash
aggregate), so later joins to orders and buyers move one row per order instead
of one per item line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.core import valid_order


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: item rows, price sum and number of non-NULL prices."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )


def valid_orders(orders: DataFrame, require_time: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Orders with status 'delivered' or 'shipped', optionally with a purchase time."""
    cond = valid_order()
    if require_time:
        cond = cond & F.col("order_purchase_timestamp").isNotNull()
    return orders.filter(cond).select("order_id", "customer_id", "order_purchase_timestamp", *extra)


def valid_order_totals(t, require_time: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid orders that have item lines, with their per-order item totals."""
    return valid_orders(t.order_headers, require_time, extra).join(
        order_item_totals(t.order_items), "order_id")


def valid_items(t, require_time: bool = True) -> DataFrame:
    """Item lines of valid orders, with the order's customer and purchase time."""
    return valid_orders(t.order_headers, require_time).join(t.order_items, "order_id")


def buyers(customers: DataFrame) -> DataFrame:
    """customer_id -> buyer (customer_unique_id) and state."""
    return customers.select("customer_id", "customer_unique_id", "customer_state")

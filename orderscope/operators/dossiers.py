"""Everything known about an order in one record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _listed(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """One sorted list of structs per order; the first field leads the order."""
    return rows.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def order_dossiers(t) -> DataFrame:
    """Each order with its buyer, item lines, payments and reviews.

    Lines, payments and reviews are gathered before they meet the order, so
    they never multiply each other. An order without any has an empty list.
    Reviews are the first stored record of each review id.
    """
    items = _listed(t.order_items, "items", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    payments = _listed(t.order_payments, "payments", "payment_sequential", "payment_type", "payment_installments", "payment_value")
    reviews = _listed(t.first_reviews_with("review_id", "order_id", "review_score", "review_comment_message"),
                      "reviews", "review_id", "review_score", "review_comment_message")
    orders = t.order_headers.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")

    def filled(lists: DataFrame, name: str) -> Column:
        return F.coalesce(name, F.array().cast(lists.schema[name].dataType)).alias(name)

    return (orders.join(t.customer_records.select("customer_id", "customer_unique_id"), "customer_id", "left")
            .join(items, "order_id", "left").join(payments, "order_id", "left").join(reviews, "order_id", "left")
            .select("order_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
                    filled(items, "items"), filled(payments, "payments"), filled(reviews, "reviews")))

"""Filtered exploration: selectable values, a filtered slice and its summaries.

A slice is built from Column predicates on the purchase time, buyer state and
English category. Month bounds become a half-open timestamp range so the
filter reaches the Parquet scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.core import (
    mean_of, month_label, month_start, pct,
)
from orderscope.operators import revenue
from orderscope.operators.facts import valid_orders


def filter_domains(t) -> DataFrame:
    """States and categories in revenue order and series months in date order."""
    states = revenue.state_revenue(t).filter(F.col("customer_state").isNotNull()).select(
        F.lit("state").alias("dimension"), F.col("customer_state").alias("value"),
        F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("customer_state"))).alias("position"))
    cats = revenue.category_revenue(t, limit=None).filter(F.col("category").isNotNull()).select(
        F.lit("category").alias("dimension"), F.col("category").alias("value"),
        F.row_number().over(Window.orderBy(F.desc("total_revenue"), F.asc("category"))).alias("position"))
    months = revenue.gmv_series(t).select(
        F.lit("month").alias("dimension"), month_label("ds").alias("value"),
        F.row_number().over(Window.orderBy("ds")).alias("position"))
    return states.unionByName(cats).unionByName(months)


def _month_start_lit(label: str) -> date:
    year, month = label.split("-")
    return date(int(year), int(month), 1)


def _next_month(d: date) -> date:
    return date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def slice_sales(t, month_from: str | None = None, month_to: str | None = None,
                states: tuple[str, ...] = (), categories: tuple[str, ...] = ()) -> DataFrame:
    """Item lines of valid orders in a month range, buyer states and English categories.

    Months are 'yyyy-MM', inclusive; when omitted they default to the first
    and last month of the GMV series. Empty lists mean all values; NULL states
    and untranslated products are always excluded.
    """
    ts = F.col("order_purchase_timestamp")
    orders = valid_orders(t.order_headers)
    if month_from is not None:
        orders = orders.filter(ts >= F.lit(_month_start_lit(month_from)).cast("timestamp_ntz"))
    if month_to is not None:
        orders = orders.filter(ts < F.lit(_next_month(_month_start_lit(month_to))).cast("timestamp_ntz"))
    if month_from is None or month_to is None:
        span = revenue.gmv_series(t).agg(F.struct(F.min("ds").alias("lo"), F.max("ds").alias("hi"))).scalar()
        if month_from is None:
            orders = orders.filter(ts >= span["lo"].cast("timestamp_ntz"))
        if month_to is None:
            orders = orders.filter(ts < F.add_months(span["hi"], 1).cast("timestamp_ntz"))
    buyers = t.customer_records.select("customer_id", "customer_state").filter(F.col("customer_state").isNotNull())
    if states:
        buyers = buyers.filter(F.col("customer_state").isin(*states))
    translation = t.translation.filter(F.col("product_category_name_english").isNotNull())
    if categories:
        translation = translation.filter(F.col("product_category_name_english").isin(*categories))
    products = t.products.select("product_id", "product_category_name")
    return (orders.join(buyers, "customer_id")
            .join(t.order_items.select("order_id", "order_item_id", "product_id", "price", "freight_value"),
                  "order_id")
            .join(products, "product_id")
            .join(translation, "product_category_name")
            .select("order_id", "order_item_id", "product_id", "order_purchase_timestamp", "customer_state",
                    F.col("product_category_name_english").alias("category"), "price", "freight_value"))


def slice_monthly(sl: DataFrame, min_orders: int = 10) -> DataFrame:
    """Monthly GMV and distinct orders of a slice, months with at least ``min_orders``."""
    return (sl.groupBy(month_start("order_purchase_timestamp").alias("m"))
            .agg(F.sum("price").cast("decimal(20,2)").alias("gmv"), F.countDistinct("order_id").alias("orders"))
            .filter(F.col("orders") >= min_orders)
            .select(month_label("m").alias("month"), "gmv", "orders").orderBy("month"))


def slice_states(sl: DataFrame, limit: int | None = None) -> DataFrame:
    """Buyer states of a slice ranked by revenue."""
    out = (sl.groupBy("customer_state")
           .agg(F.countDistinct("order_id").alias("orders"), F.sum("price").cast("decimal(20,2)").alias("revenue"))
           .orderBy(F.desc("revenue"), F.asc("customer_state")))
    return out.limit(limit) if limit is not None else out


def slice_categories(sl: DataFrame, limit: int | None = 15) -> DataFrame:
    """Top categories of a slice by revenue, with mean price and a display label."""
    out = (sl.groupBy(F.col("category").alias("cat"))
           .agg(F.countDistinct("order_id").alias("orders"), F.sum("price").alias("revenue"),
                F.count("price").alias("n"))
           .select("cat", "orders", F.col("revenue").cast("decimal(20,2)").alias("revenue"),
                   mean_of("revenue", "n", 2).alias("avg_price"),
                   F.initcap(F.translate("cat", "_", " ")).alias("label"))
           .orderBy(F.desc("revenue"), F.asc("cat")))
    return out.limit(limit) if limit is not None else out


def slice_payments(sl: DataFrame, payments: DataFrame, distinct_payments: bool = False) -> DataFrame:
    """Payment mix of a slice with value shares.

    By default each payment counts once per matching item line, as the
    dashboard computes it; ``distinct_payments=True`` counts each payment of
    a matching order once (a semi join).
    """
    if distinct_payments:
        rows = payments.join(sl.select("order_id"), "order_id", "left_semi")
    else:
        rows = sl.select("order_id").join(payments, "order_id")
    g = rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("payment_value").alias("total_val"),
        F.count("payment_value").alias("n"))
    total = F.sum("total_val").over(Window.partitionBy())
    return g.select("payment_type", "cnt", mean_of("total_val", "n", 2).alias("avg_val"),
                    F.col("total_val").cast("decimal(20,2)").alias("total_val"),
                    pct("total_val", total).alias("value_pct")).orderBy(F.desc_nulls_last("total_val"))


def slice_kpis(monthly: DataFrame) -> DataFrame:
    """Totals over a slice's monthly rows: GMV, orders, months, mean monthly GMV, GMV per order."""
    g = monthly.agg(F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(20,2)").alias("total_gmv"),
                    F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
                    F.count(F.lit(1)).alias("months"))
    return g.select("total_gmv", "total_orders", "months",
                    mean_of("total_gmv", "months").alias("avg_monthly_gmv"),
                    F.coalesce(mean_of("total_gmv", "total_orders"), F.lit(0.0)).alias("avg_order_value"))


# Reference SQL (DuckDB) for the exploration queries with their default filters.

def _slice_sql(month_from: str, month_to: str, states: tuple[str, ...] = ()) -> str:
    state_filter = f"AND c.customer_state IN ({', '.join(repr(s) for s in states)})" if states else ""
    start = _month_start_lit(month_from)
    end = _next_month(_month_start_lit(month_to))
    return f"""
  SELECT o.order_id, i.order_item_id, i.product_id, o.order_purchase_timestamp, c.customer_state,
         tr.product_category_name_english AS category, i.price, i.freight_value
  FROM order_headers o JOIN customer_records c ON c.customer_id = o.customer_id
  JOIN order_items i ON i.order_id = o.order_id JOIN products p ON p.product_id = i.product_id
  JOIN (SELECT ltrim(product_category_name, chr(65279)) AS k, product_category_name_english
        FROM category_translation) tr ON tr.k = p.product_category_name
  WHERE o.order_status IN ('delivered', 'shipped')
    AND o.order_purchase_timestamp >= TIMESTAMP '{start}' AND o.order_purchase_timestamp < TIMESTAMP '{end}'
    AND c.customer_state IS NOT NULL AND tr.product_category_name_english IS NOT NULL {state_filter}"""


SLICE_STATES_SQL = f"""
SELECT customer_state, count(DISTINCT order_id)::BIGINT AS orders, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM ({_slice_sql('2017-01', '2018-08')}) GROUP BY 1
"""

SLICE_MONTHLY_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, CAST(sum(price) AS DECIMAL(20,2)) AS gmv,
       count(DISTINCT order_id)::BIGINT AS orders
FROM ({_slice_sql('2017-01', '2018-08', ('SP', 'RJ', 'MG'))}) GROUP BY 1 HAVING count(DISTINCT order_id) >= 10
"""

SLICE_CATEGORIES_SQL = f"""
SELECT category AS cat, count(DISTINCT order_id)::BIGINT AS orders, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       ((2 * CAST(sum(price) * 100 AS HUGEINT) + count(price)) // (2 * count(price)))::DOUBLE / 100 AS avg_price,
       array_to_string(list_transform(string_split(replace(category, '_', ' '), ' '),
                       lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS label
FROM ({_slice_sql('2017-01', '2018-08')}) GROUP BY 1 ORDER BY sum(price) DESC, cat LIMIT 15
"""

SLICE_PAYMENTS_SQL = f"""
WITH g AS (
  SELECT p.payment_type, count(*)::BIGINT AS cnt, sum(p.payment_value) AS total,
         CAST(sum(p.payment_value) * 100 AS HUGEINT) AS cents, count(p.payment_value) AS n
  FROM ({_slice_sql('2017-01', '2018-08')}) s JOIN order_payments p ON p.order_id = s.order_id GROUP BY 1),
t AS (SELECT CAST(sum(total) * 100 AS HUGEINT) AS tc FROM g)
SELECT payment_type, cnt, ((2 * cents + n) // (2 * n))::DOUBLE / 100 AS avg_val,
       CAST(total AS DECIMAL(20,2)) AS total_val,
       ((2 * cents * 10000 + tc) // (2 * tc))::DOUBLE / 100 AS value_pct
FROM g, t
"""

SLICE_KPIS_SQL = f"""
WITH m AS ({SLICE_MONTHLY_SQL})
SELECT CAST(coalesce(sum(gmv), 0) AS DECIMAL(20,2)) AS total_gmv, coalesce(sum(orders), 0)::BIGINT AS total_orders,
       count(*)::BIGINT AS months,
       CASE WHEN count(*) > 0 THEN sum(gmv)::DOUBLE / count(*) END AS avg_monthly_gmv,
       CASE WHEN coalesce(sum(orders), 0) > 0 THEN sum(gmv)::DOUBLE / sum(orders) ELSE 0.0 END AS avg_order_value
FROM m
"""

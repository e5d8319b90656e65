"""Categories that the same buyers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.operators.facts import valid_orders


def cross_sell_categories(t) -> DataFrame:
    """For each ordered pair of English categories with a common buyer: how many, which share, and the lift.

    ``lift`` compares the share of a category's buyers who also buy the other
    one with that share among all buyers. A buyer's categories are listed once
    each, so the pairs of a buyer are bounded by the number of categories.
    """
    named = t.products.join(t.translation, "product_category_name").where("product_category_name_english is not null")
    orders = valid_orders(t.order_headers, require_time=False).select("order_id", "customer_id")
    bought = (t.order_items.select("order_id", "product_id")
              .join(named.select("product_id", F.col("product_category_name_english").alias("category")), "product_id")
              .join(orders, "order_id").join(t.customer_records.select("customer_id", "customer_unique_id"), "customer_id"))
    buyers = bought.groupBy("customer_unique_id").agg(F.collect_set("category").alias("categories")).select("categories")
    sizes = buyers.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count("*").alias("n"))
    pairs = (buyers.where("size(categories) > 1").select("categories", F.explode("categories").alias("category"))
             .select("category", F.explode("categories").alias("also_bought")).where("category <> also_bought")
             .groupBy("category", "also_bought").agg(F.count("*").alias("buyers")))
    share = F.col("buyers") / F.col("n")
    return (pairs.join(sizes, "category").join(sizes.select(F.col("category").alias("also_bought"), F.col("n").alias("n_other")), "also_bought")
            .withColumn("everyone", buyers.agg(F.count("*")).scalar())
            .select("category", "also_bought", "buyers", (share * 100).alias("share_pct"), (share / (F.col("n_other") / F.col("everyone"))).alias("lift")))


CROSS_SELL_CATEGORIES_SQL = """
WITH b AS (
  SELECT DISTINCT c.customer_unique_id AS buyer, tr.product_category_name_english AS category
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id
  JOIN customer_records c ON c.customer_id = o.customer_id
  JOIN products p ON p.product_id = i.product_id
  JOIN category_translation tr ON ltrim(tr.product_category_name, chr(65279)) = p.product_category_name
  WHERE o.order_status IN ('delivered', 'shipped') AND tr.product_category_name_english IS NOT NULL),
n AS (SELECT category, count(*) AS n FROM b GROUP BY 1)
SELECT x.category, y.category AS also_bought, count(*) AS buyers, 100.0::DOUBLE * count(*) / any_value(nx.n) AS share_pct,
       (count(*)::DOUBLE / any_value(nx.n)) / (any_value(ny.n)::DOUBLE / (SELECT count(DISTINCT buyer) FROM b)) AS lift
FROM b x JOIN b y ON x.buyer = y.buyer AND x.category <> y.category
JOIN n nx ON nx.category = x.category JOIN n ny ON ny.category = y.category
GROUP BY 1, 2
"""

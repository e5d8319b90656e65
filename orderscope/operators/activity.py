"""Distinct buyers of any span of months.

Monthly buyer counts do not add up, since buyers come back. Each month and
state therefore keeps a small summary of its buyers (a HyperLogLog sketch), and
the summaries of any months and states merge into a count of their distinct
buyers without reading orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.core import month_label
from orderscope.operators.facts import valid_orders

# 2 ** 14 registers: a standard error of 0.8%.
REGISTER_BITS = 14


def monthly_buyers(t) -> DataFrame:
    """One summary of the buyers with a valid order for each purchase month and buyer state."""
    orders = valid_orders(t.order_headers).join(t.customer_records.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    return (orders.groupBy(month_label("order_purchase_timestamp").alias("order_month"), "customer_state")
            .agg(F.hll_sketch_agg("customer_unique_id", F.lit(REGISTER_BITS)).alias("buyers")))


def active_buyers(monthly: DataFrame) -> DataFrame:
    """Distinct buyers for each span from a first to a last purchase month, in each state and in all.

    Counts are estimates with a standard error of 0.8%. Spans without an order
    in an area have no row there.
    """
    area = F.explode(F.array(F.struct(F.lit("all").alias("area"), F.lit(None).cast("string").alias("customer_state")),
                             F.struct(F.lit("state").alias("area"), F.col("customer_state"))))
    months = monthly.agg(F.collect_set("order_month").alias("months")).scalar()
    by_area = (monthly.select(area.alias("a"), "order_month", "buyers").groupBy("a", "order_month")
               .agg(F.hll_union_agg("buyers").alias("buyers")).withColumn("months", months))
    spans = (by_area.select("a", "buyers", "order_month", "months", F.explode(F.filter("months", lambda m: m <= F.col("order_month"))).alias("first_month"))
             .select("a", "buyers", "first_month", F.explode(F.filter("months", lambda m: m >= F.col("order_month"))).alias("last_month")))
    return (spans.groupBy("a", "first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
            .select("a.area", "a.customer_state", "first_month", "last_month", "buyers"))

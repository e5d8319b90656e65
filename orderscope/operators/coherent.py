"""Forecasts of parts that add up to the forecast of the whole.

Separate forecasts of the states never sum to that of the marketplace. The gap
is shared out over all of them, the marketplace included, in proportion to
their size: the least-squares answer when a forecast's error variance grows
with the forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.core import month_start
from orderscope.operators.facts import valid_order_totals

WHOLE = "all"


def area_series(t, min_orders: int = 100) -> DataFrame:
    """Monthly GMV of every buyer state and of the marketplace, ``area`` 'all'.

    Months in which the marketplace has fewer than ``min_orders`` orders are
    left out for all. A state without sales in a kept month has 0 there, so the
    states add up to the marketplace in every month. Orders without a state
    belong to the area 'unknown'.
    """
    orders = valid_order_totals(t).join(t.customer_records.select("customer_id", F.coalesce("customer_state", F.lit("unknown")).alias("area")), "customer_id")
    sales = orders.groupBy("area", month_start("order_purchase_timestamp").alias("ds")).agg(F.sum("price_sum").cast("double").alias("y"), F.count("*").alias("n"))
    whole = sales.groupBy("ds").agg(F.sum("y").alias("y"), F.sum("n").alias("n")).where(F.col("n") >= min_orders).select("ds", "y")
    states = (sales.select("area").distinct().crossJoin(F.broadcast(whole.select("ds"))).join(sales.select("area", "ds", "y"), ["area", "ds"], "left")
              .select("area", "ds", F.coalesce("y", F.lit(0.0)).alias("y")))
    return states.unionByName(whole.select(F.lit(WHOLE).alias("area"), "ds", "y"))


def reconcile(rows: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` changed so that within ``by`` the areas sum to the area 'all'."""
    group, is_whole = Window.partitionBy(*by), F.col("area") == WHOLE

    def total(c: Column) -> Column:
        return F.sum(c).over(group)

    gap = total(F.when(is_whole, F.col(value)).otherwise(-F.col(value)))
    part = F.coalesce(F.try_divide(F.abs(value), total(F.abs(value))), F.lit(0.0))
    return rows.withColumn(out, F.col(value) + F.when(is_whole, -gap * part).otherwise(gap * part))


def backtest_gain(backtest: DataFrame) -> DataFrame:
    """Mean absolute backtest error of every area before and after reconciliation."""
    rows = reconcile(backtest, ["cutoff", "ds"], "yhat", "coherent")
    return rows.groupBy("area").agg(F.count("*").alias("backtest_points"), F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("error_before"),
                                    F.avg(F.abs(F.col("y") - F.col("coherent"))).alias("error_after"))

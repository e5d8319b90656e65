"""Recency, frequency and monetary value per buyer, and descriptions of it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.core import days_between, exact_ratio, pct
from orderscope.operators.facts import valid_order_totals
from orderscope.operators.quantiles import exact_quantiles


def buyer_rfm(t, as_of: date | datetime | str | None = None) -> DataFrame:
    """Per buyer over valid orders with items: days since last order, orders, spend.

    ``as_of`` defaults to the latest purchase time of any order of any
    status. The buyer id is returned in a column named ``customer_id``.
    """
    if as_of is None:
        anchor: Column = t.order_headers.agg(F.max("order_purchase_timestamp")).scalar()
    else:
        anchor = F.lit(as_of).cast("timestamp_ntz")
    rows = (valid_order_totals(t, require_time=False)
            .join(t.customer_records.select("customer_id", "customer_unique_id"), "customer_id"))
    g = rows.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last"),
        F.count("order_id").alias("frequency"),
        F.sum("price_sum").alias("monetary"))
    return g.select(F.col("customer_unique_id").alias("customer_id"),
                    days_between(anchor, "last").cast("int").alias("recency"),
                    F.col("frequency").cast("bigint").alias("frequency"),
                    F.col("monetary").cast("decimal(20,2)").alias("monetary"))


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Buyers, recency range, median frequency and spend, 95th percentile of spend.

    Quantiles are exact (linear interpolation) and found by counting, so no
    task holds all values. ``rfm`` is read several times.
    """
    wanted = {"median_frequency": ("frequency", 0.5), "median_monetary": ("monetary", 0.5), "p95_monetary": ("monetary", 0.95)}
    found = exact_quantiles(rfm, list(wanted.values()))
    return rfm.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.min("recency").alias("min_recency"), F.max("recency").alias("max_recency"),
        *[F.lit(value).cast("double").alias(name) for name, value in zip(wanted, found)])


def rfm_quantiles_approx(rfm: DataFrame, ps: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate spend quantiles in one bounded-memory pass.

    Uses the Greenwald-Khanna style sketch behind ``percentile_approx``; its
    rank error is at most n / accuracy, well inside 1% of n. The returned
    values are values present in the input.
    """
    q = rfm.agg(F.percentile_approx(F.col("monetary").cast("double"), list(ps), accuracy).alias("q"),
                F.count(F.lit(1)).alias("n"))
    return (q.filter(F.col("n") > 0)
            .select(F.posexplode("q").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"), "value"))


def repeat_buyer_split(rfm: DataFrame) -> DataFrame:
    """Repeat buyers (more than one order) against one-time buyers."""
    g = rfm.groupBy(F.when(F.col("frequency") > 1, "repeat").otherwise("one_time").alias("buyer_type")).agg(
        F.count(F.lit(1)).alias("buyers"))
    return g.select("buyer_type", "buyers", pct("buyers", F.sum("buyers").over(Window.partitionBy())).alias("pct"))


BUYER_RFM_SQL = """
WITH v AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, i.price
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id
  JOIN customer_records c ON c.customer_id = o.customer_id
  WHERE o.order_status IN ('delivered', 'shipped'))
SELECT customer_unique_id AS customer_id,
       ((SELECT max(order_purchase_timestamp) FROM order_headers)::DATE - max(ts)::DATE)::INTEGER AS recency,
       count(DISTINCT order_id)::BIGINT AS frequency, CAST(sum(price) AS DECIMAL(20,2)) AS monetary
FROM v GROUP BY 1
"""

RFM_SUMMARY_SQL = f"""
WITH r AS ({BUYER_RFM_SQL})
SELECT count(*)::BIGINT AS buyers, min(recency) AS min_recency, max(recency) AS max_recency,
       quantile_cont(frequency::DOUBLE, 0.5) AS median_frequency,
       quantile_cont(monetary::DOUBLE, 0.5) AS median_monetary,
       quantile_cont(monetary::DOUBLE, 0.95) AS p95_monetary
FROM r
"""

REPEAT_BUYER_SPLIT_SQL = f"""
WITH r AS ({BUYER_RFM_SQL}),
g AS (SELECT CASE WHEN frequency > 1 THEN 'repeat' ELSE 'one_time' END AS buyer_type, count(*)::BIGINT AS buyers
      FROM r GROUP BY 1)
SELECT buyer_type, buyers, ((2 * buyers * 10000 + (SELECT sum(buyers) FROM g)) // (2 * (SELECT sum(buyers) FROM g)))::DOUBLE / 100 AS pct
FROM g
"""

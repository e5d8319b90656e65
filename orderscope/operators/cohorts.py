"""Monthly cohorts of buyers: activity, counts, retention and headline figures.

A buyer's cohort is the month of their first valid purchase. Work is done on
distinct buyer-months, so no buyer contributes more rows than months of
activity, however many orders they place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.core import exact_ratio, month_from_label, month_label, month_start
from orderscope.operators.facts import order_item_totals, valid_orders


def cohort_activity(t) -> DataFrame:
    """Distinct buyer-months of valid, dated orders with cohort month and offset.

    One shuffle on the buyer: each buyer's months are gathered as a sorted
    set (combined map-side, so at most one entry per month reaches the
    reducer from each task), whose first element is the cohort.
    """
    months = (valid_orders(t.order_headers)
              .join(t.customer_records.select("customer_id", "customer_unique_id"), "customer_id")
              .select("customer_unique_id", month_start("order_purchase_timestamp").alias("m")))
    per_buyer = months.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("m")).alias("ms"))
    with_cohort = per_buyer.select("customer_unique_id", F.col("ms")[0].alias("c"), F.explode("ms").alias("m"))
    offset = ((F.year("m") - F.year("c")) * 12 + (F.month("m") - F.month("c"))).cast("int")
    return with_cohort.select("customer_unique_id", month_label("m").alias("purchase_month"),
                              month_label("c").alias("cohort_month"), offset.alias("month_offset"))


def cohort_counts(activity: DataFrame, start: str = "2017-01", max_offset: int = 12) -> DataFrame:
    """Distinct buyers per kept cohort and offset, empty grid cells as zeros.

    Cohorts are assigned over all data and only then filtered to ``>= start``.
    The grid has every kept cohort times every offset in 0..max_offset seen in
    any cohort. After the count, each cohort becomes one row holding a map of
    offset to buyers; the offsets seen anywhere come from a window over those
    few cohort rows, and exploding them fills the grid, all in one job.
    """
    counts = (activity.filter(F.col("month_offset") <= max_offset)
              .groupBy("cohort_month", "month_offset")
              .agg(F.count(F.lit(1)).alias("buyers")))
    return _filled_grid(counts, "buyers", "bigint", start)


def _filled_grid(cells: DataFrame, value: str, kind: str, start: str) -> DataFrame:
    """Every cohort from ``start`` on with every offset seen in any cohort; empty cells are 0."""
    per_cohort = cells.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month_offset", value))).alias("cells"))
    seen = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys("cells")).over(Window.partitionBy()))))
    grid = (per_cohort.select("cohort_month", "cells", seen.alias("offsets"))
            .filter(month_from_label("cohort_month") >= month_from_label(F.lit(start)))
            .select("cohort_month", "cells", F.explode("offsets").alias("month_offset")))
    filled = F.coalesce(F.try_element_at("cells", F.col("month_offset")), F.lit(0)).cast(kind)
    return grid.select("cohort_month", "month_offset", filled.alias(value)).orderBy("cohort_month", "month_offset")


def cohort_revenue_retention(t, start: str = "2017-01", max_offset: int = 12) -> DataFrame:
    """Item revenue of each cohort per month offset, and as a percentage of its first month.

    Has the same cells as :func:`cohort_counts`. Revenue is summed per buyer
    and month first; a buyer then holds one entry per active month.
    """
    spent = (valid_orders(t.order_headers)
             .join(t.customer_records.select("customer_id", "customer_unique_id"), "customer_id")
             .join(order_item_totals(t.order_items).select("order_id", "price_sum"), "order_id", "left")
             .groupBy("customer_unique_id", month_start("order_purchase_timestamp").alias("m"))
             .agg(F.sum("price_sum").alias("revenue")))
    months = spent.groupBy("customer_unique_id").agg(
        F.min("m").alias("c"), F.collect_list(F.struct("m", "revenue")).alias("months"))
    cells = (months.select("c", F.inline("months"))
             .groupBy(month_label("c").alias("cohort_month"),
                      ((F.year("m") - F.year("c")) * 12 + F.month("m") - F.month("c")).cast("int").alias("month_offset"))
             .agg(F.sum("revenue").alias("revenue")).filter(F.col("month_offset") <= max_offset))
    base = F.max(F.when(F.col("month_offset") == 0, F.col("revenue"))).over(Window.partitionBy("cohort_month"))
    return _filled_grid(cells, "revenue", "decimal(20,2)", start).select(
        "cohort_month", "month_offset", "revenue", exact_ratio("revenue", base, 100).cast("double").alias("revenue_retention_pct"))


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Each cell relative to its cohort's offset-0 buyers, in percent."""
    base = F.max(F.when(F.col("month_offset") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_offset",
                         exact_ratio("buyers", base, 100).cast("double").alias("retention_pct"))


def cohort_kpis(counts: DataFrame, retention: DataFrame) -> DataFrame:
    """First-time buyers, mean month-1 retention and the buyer-month repeat rate."""
    c = counts.agg(F.sum(F.when(F.col("month_offset") == 0, F.col("buyers"))).alias("first"),
                   F.sum("buyers").alias("all_cells"))
    r = retention.agg(F.avg(F.when(F.col("month_offset") == 1, F.col("retention_pct"))).alias("m1"))
    repeat = (F.lit(1) - exact_ratio("first", "all_cells")) * 100
    return c.select(F.col("first").cast("bigint").alias("total_first_buyers"),
                    r.select("m1").scalar().alias("month1_retention"),
                    repeat.cast("double").alias("repeat_rate"))


_ACTIVITY = """
a0 AS (
  SELECT DISTINCT c.customer_unique_id, date_trunc('month', o.order_purchase_timestamp) AS m
  FROM order_headers o JOIN customer_records c ON c.customer_id = o.customer_id
  WHERE o.order_status IN ('delivered', 'shipped') AND o.order_purchase_timestamp IS NOT NULL),
a AS (
  SELECT customer_unique_id, strftime(m, '%Y-%m') AS purchase_month,
         strftime(min(m) OVER (PARTITION BY customer_unique_id), '%Y-%m') AS cohort_month,
         ((year(m) - year(min(m) OVER (PARTITION BY customer_unique_id))) * 12
           + month(m) - month(min(m) OVER (PARTITION BY customer_unique_id)))::INTEGER AS month_offset
  FROM a0)"""

COHORT_ACTIVITY_SQL = f"WITH {_ACTIVITY} SELECT * FROM a"

_COUNTS = f"""
{_ACTIVITY},
n AS (SELECT cohort_month, month_offset, count(DISTINCT customer_unique_id)::BIGINT AS buyers
      FROM a WHERE month_offset <= 12 GROUP BY 1, 2),
grid AS (SELECT k.cohort_month, f.month_offset
         FROM (SELECT DISTINCT cohort_month FROM n WHERE cohort_month >= '2017-01') k,
              (SELECT DISTINCT month_offset FROM n) f),
cc AS (SELECT g.cohort_month, g.month_offset, coalesce(n.buyers, 0)::BIGINT AS buyers
       FROM grid g LEFT JOIN n USING (cohort_month, month_offset))"""

COHORT_COUNTS_SQL = f"WITH {_COUNTS} SELECT * FROM cc"

COHORT_RETENTION_SQL = f"""
WITH {_COUNTS}
SELECT cohort_month, month_offset,
       buyers * 100.0 / max(CASE WHEN month_offset = 0 THEN buyers END) OVER (PARTITION BY cohort_month)
           AS retention_pct
FROM cc
"""

COHORT_KPIS_SQL = f"""
WITH {_COUNTS},
rr AS (SELECT cohort_month, month_offset,
              buyers * 100.0 / max(CASE WHEN month_offset = 0 THEN buyers END) OVER (PARTITION BY cohort_month) AS rp
       FROM cc)
SELECT (SELECT sum(buyers) FILTER (WHERE month_offset = 0) FROM cc)::BIGINT AS total_first_buyers,
       (SELECT avg(rp) FILTER (WHERE month_offset = 1) FROM rr) AS month1_retention,
       (SELECT (1 - sum(buyers) FILTER (WHERE month_offset = 0) / sum(buyers)) * 100 FROM cc)::DOUBLE AS repeat_rate
"""

COHORT_REVENUE_RETENTION_SQL = """
WITH bought AS (
  SELECT customer_unique_id AS buyer, date_trunc('month', order_purchase_timestamp) AS m,
         (SELECT coalesce(sum(price), 0) FROM order_items i WHERE i.order_id = o.order_id) AS price
  FROM order_headers o JOIN customer_records USING (customer_id)
  WHERE order_status IN ('delivered', 'shipped') AND order_purchase_timestamp IS NOT NULL),
placed AS (SELECT *, min(m) OVER (PARTITION BY buyer) AS c FROM bought),
cells AS (
  SELECT c, datediff('month', c, m) AS month_offset, sum(price) AS revenue FROM placed
  WHERE datediff('month', c, m) <= 12 GROUP BY ALL),
grid AS (
  SELECT c, month_offset, coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT c FROM cells WHERE c >= DATE '2017-01-01') CROSS JOIN (SELECT DISTINCT month_offset FROM cells)
  LEFT JOIN cells USING (c, month_offset))
SELECT strftime(c, '%Y-%m') AS cohort_month, month_offset::INT AS month_offset, revenue::DECIMAL(20,2) AS revenue,
       100.0 * revenue::DOUBLE / nullif(max(if(month_offset = 0, revenue, NULL)) OVER (PARTITION BY c), 0)::DOUBLE AS revenue_retention_pct
FROM grid
"""

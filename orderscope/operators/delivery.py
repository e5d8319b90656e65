"""Delivery performance and the drivers of bad reviews.

Two lateness notions are kept apart on purpose: the SLA report calls a
delivery late when its timestamp is after the estimated timestamp, while the
review analyses measure delay in whole calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions.core import (
    completed_delivery, days_between, delivery_delay, exact_ratio, mean_of, month_label, pct,
    round_half_up,
)

LOW_SCORE = 3


def late_delivery() -> Column:
    """Delivered after the estimated time."""
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def scores_per_order(t) -> DataFrame:
    """Review scores and low scores of each order, from the first record of each review."""
    scored = t.first_reviews_with("order_id", "review_score").filter(F.col("review_score").isNotNull())
    return scored.groupBy("order_id").agg(F.count(F.lit(1)).alias("scores"),
                                          F.count_if(F.col("review_score") <= LOW_SCORE).alias("low_scores"))


def _delivery_times(t) -> DataFrame:
    """Durations in calendar days, delay and lateness of each completed delivery."""
    return t.order_headers.filter(completed_delivery()).select(
        "order_id", "customer_id",
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("d_deliver"),
        days_between("order_estimated_delivery_date", "order_purchase_timestamp").alias("d_estimate"),
        delivery_delay().alias("d_delay"), late_delivery().alias("late"))


def _sla_by(rows: DataFrame, key: str, min_orders: int) -> DataFrame:
    g = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("d_deliver").alias("s1"), F.count("d_deliver").alias("n1"),
        F.sum("d_estimate").alias("s2"), F.count("d_estimate").alias("n2"),
        F.sum("d_delay").alias("s3"), F.count("d_delay").alias("n3"),
        F.count_if("late").alias("delayed_orders"),
        F.sum(F.when(F.col("late"), F.col("d_delay")).otherwise(0)).alias("s4"))
    return (g.filter(F.col("delivered_orders") >= min_orders).select(
        key, "delivered_orders",
        mean_of("s1", "n1", 1).alias("avg_delivery_days"),
        mean_of("s2", "n2", 1).alias("avg_estimated_days"),
        mean_of("s3", "n3", 1).alias("avg_delay_days"),
        "delayed_orders",
        pct("delayed_orders", "delivered_orders").alias("delay_rate_pct"),
        mean_of("s4", "delivered_orders", 1).alias("avg_positive_delay_days"))
        .orderBy(F.desc("delay_rate_pct"), F.asc_nulls_last(key)))


def delivery_sla(t, min_orders: int = 0) -> DataFrame:
    """Completed deliveries per buyer state: durations, delay and late rate, worst first."""
    rows = _delivery_times(t).join(t.customer_records.select("customer_id", "customer_state"), "customer_id")
    return _sla_by(rows, "customer_state", min_orders)


def category_delivery_sla(t, min_orders: int = 0) -> DataFrame:
    """The same figures per English category. An order counts once in each category it holds."""
    categories = (t.order_items.select("order_id", "product_id")
                  .join(t.products.select("product_id", "product_category_name"), "product_id")
                  .join(t.translation, "product_category_name")
                  .select("order_id", F.col("product_category_name_english").alias("category")).distinct())
    return _sla_by(_delivery_times(t).join(categories, "order_id"), "category", min_orders)


def monthly_low_rating_rate(t) -> DataFrame:
    """Low scores, mean delay and late rate of completed deliveries per purchase month.

    Reviews are counted per order before the join, so an order with two
    reviews adds two scores but one delivery.
    """
    rows = (t.order_headers.filter(completed_delivery() & F.col("order_purchase_timestamp").isNotNull())
            .select("order_id", month_label("order_purchase_timestamp").alias("order_month"),
                    delivery_delay().alias("delay"), late_delivery().alias("late"))
            .join(scores_per_order(t), "order_id", "left"))
    g = rows.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.coalesce(F.sum("scores"), F.lit(0)).alias("review_count"),
        F.coalesce(F.sum("low_scores"), F.lit(0)).alias("low_reviews"),
        F.sum("delay").alias("delay"), F.count_if("late").alias("late"))
    return g.select("order_month", "delivered_orders", "review_count", "low_reviews",
                    pct("low_reviews", "review_count").alias("low_rating_rate_pct"),
                    mean_of("delay", "delivered_orders", 1).alias("avg_delay_days"),
                    pct("late", "delivered_orders").alias("delay_rate_pct")).orderBy("order_month")


def category_low_ratings(t, min_rows: int = 50, limit: int | None = 15) -> DataFrame:
    """English categories by share of low scores among delivered item x review rows.

    Only ``total_orders`` counts distinct orders; the other figures are over
    item x review rows, so ``low_rating_orders`` can exceed ``total_orders``.
    """
    orders = (t.order_headers
              .filter((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
              .select("order_id", delivery_delay().alias("delay")))
    reviews = t.first_reviews_with("order_id", "review_score").filter(F.col("review_score").isNotNull())
    items = (t.order_items.select("order_id", "product_id", "price", "freight_value")
             .join(t.products.select("product_id", "product_category_name"), "product_id")
             .join(t.translation, "product_category_name"))
    rows = orders.join(reviews, "order_id").join(items, "order_id")
    g = rows.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("review_score") <= LOW_SCORE).alias("low_rating_orders"),
        F.sum("review_score").alias("score_sum"),
        F.sum("price").alias("price_sum"), F.count("price").alias("price_n"),
        F.sum("freight_value").alias("freight_sum"), F.count("freight_value").alias("freight_n"),
        F.sum("delay").alias("delay_sum"), F.count("delay").alias("delay_n"))
    out = (g.filter(F.col("rows") >= min_rows).select(
        "category", "total_orders", "low_rating_orders",
        pct("low_rating_orders", "rows").alias("low_rating_rate_pct"),
        mean_of("score_sum", "rows", 2).alias("avg_review_score"),
        mean_of("price_sum", "price_n", 2).alias("avg_price"),
        mean_of("freight_sum", "freight_n", 2).alias("avg_freight"),
        mean_of("delay_sum", "delay_n", 1).alias("avg_delivery_delay"))
        .orderBy(F.desc("low_rating_rate_pct"), F.asc("category")))
    return out.limit(limit) if limit is not None else out


def _delivered_item_reviews(t) -> DataFrame:
    """Item x review rows of completed deliveries, with the delay in days."""
    orders = t.order_headers.filter(completed_delivery()).select("order_id", delivery_delay().alias("delivery_delay"))
    reviews = t.first_reviews_with("order_id", "review_score")
    return (orders.join(reviews, "order_id")
            .join(t.order_items.select("order_id", "price", "freight_value"), "order_id"))


def score_vs_delivery(t) -> DataFrame:
    """Per review score (NULL its own group): rows, mean delay, price, freight, freight ratio."""
    ratio = exact_ratio("freight_value", "price", 100)
    g = _delivered_item_reviews(t).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("delivery_delay").alias("d_sum"), F.count("delivery_delay").alias("d_n"),
        F.sum("price").alias("p_sum"), F.count("price").alias("p_n"),
        F.sum("freight_value").alias("f_sum"), F.count("freight_value").alias("f_n"),
        F.avg(ratio).alias("r_mean"))
    return g.select(
        "review_score", "order_count",
        mean_of("d_sum", "d_n", 1).alias("avg_delivery_delay"),
        mean_of("p_sum", "p_n", 2).alias("avg_price"),
        mean_of("f_sum", "f_n", 2).alias("avg_freight"),
        round_half_up(F.col("r_mean"), 1).alias("freight_ratio_pct"),
    ).orderBy(F.asc_nulls_first("review_score"))


def review_facts(t) -> DataFrame:
    """Row-level facts: score, delay, price, freight and a per-row rounded freight ratio."""
    return (_delivered_item_reviews(t).filter(F.col("review_score").isNotNull()).select(
        "review_score", "delivery_delay", "price", "freight_value",
        round_half_up(exact_ratio("freight_value", "price", 100), 1).alias("freight_ratio")))


def delay_box_stats(facts: DataFrame, scores: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Quartiles and whisker ends of the delay per review score.

    Quartiles interpolate linearly at position (n - 1) * p. Whiskers are the
    most extreme delays within 1.5 IQR of the box. ``percentile`` keeps one
    counter per distinct delay value, so memory is bounded by the range of
    day values, not by the number of rows.
    """
    rows = facts.filter(F.col("review_score").isin(*scores)).select("review_score", "delivery_delay")
    q = rows.groupBy("review_score").agg(
        F.percentile(F.col("delivery_delay"), [0.25, 0.5, 0.75]).alias("q"))
    q = q.select("review_score", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    fences = q.select("review_score", "q1", "median", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    # One row per score, so the fence table is bounded by the number of scores.
    joined = rows.join(F.broadcast(fences), "review_score")
    d = F.col("delivery_delay")
    return (joined.groupBy("review_score", "q1", "median", "q3").agg(
        F.min(F.when(d >= F.col("lo"), d)).cast("double").alias("whisker_low"),
        F.max(F.when(d <= F.col("hi"), d)).cast("double").alias("whisker_high"))
        .orderBy("review_score"))


def score_profile(facts: DataFrame) -> DataFrame:
    """Per score: rows, median delay, mean freight ratio and mean price (unrounded)."""
    return facts.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n"),
        F.median("delivery_delay").cast("double").alias("median_delay"),
        F.avg("freight_ratio").alias("avg_freight_ratio"),
        mean_of(F.sum("price"), F.count("price")).alias("avg_price"),
    ).orderBy("review_score")


def late_and_costly(facts: DataFrame, min_delay: int = 0, min_ratio: float = 30) -> DataFrame:
    """Low-score share among rows that were late and whose freight ratio exceeds ``min_ratio``."""
    sel = facts.filter((F.col("delivery_delay") > min_delay) & (F.col("freight_ratio") > min_ratio))
    return sel.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("review_score") <= LOW_SCORE).alias("low")).select(
        "n", exact_ratio("low", "n", 100).cast("double").alias("low_rating_rate_pct"))



def low_rating_baseline(facts: DataFrame, min_delay: int = 0, min_ratio: float = 30) -> DataFrame:
    """Low-score share of all review facts beside that of the late, high-freight rows.

    The late-and-costly share means little without the share over every row;
    both come from one aggregation, with their ratio (NULL when the overall
    share is NULL or 0).
    """
    flagged = (F.col("delivery_delay") > min_delay) & (F.col("freight_ratio") > min_ratio)
    low = F.col("review_score") <= LOW_SCORE
    g = facts.agg(F.count(F.lit(1)).alias("n"), F.count_if(low).alias("low"),
                  F.count_if(flagged).alias("flagged_n"), F.count_if(flagged & low).alias("flagged_low"))
    overall = exact_ratio("low", "n", 100)
    flagged_rate = exact_ratio("flagged_low", "flagged_n", 100)
    return g.select("n", overall.cast("double").alias("low_rating_rate_pct"), "flagged_n",
                    flagged_rate.cast("double").alias("flagged_low_rating_rate_pct"),
                    F.try_divide(flagged_rate.cast("double"), overall.cast("double")).alias("rate_ratio"))

# Reference SQL (DuckDB). Reviews are reduced to their first stored record;
# DuckDB numbers scanned rows in stored order with row_number() OVER ().

FIRST_REVIEWS_CTE = """
r AS (
  SELECT * EXCLUDE (pos, k) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k
    FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews)) WHERE k = 1)"""

DELIVERY_SLA_BY_STATE_SQL = """
WITH d AS (
  SELECT c.customer_state,
         (o.order_delivered_customer_date::DATE - o.order_purchase_timestamp::DATE) AS d1,
         (o.order_estimated_delivery_date::DATE - o.order_purchase_timestamp::DATE) AS d2,
         (o.order_delivered_customer_date::DATE - o.order_estimated_delivery_date::DATE) AS d3,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM order_headers o JOIN customer_records c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL),
g AS (
  SELECT customer_state, count(*)::BIGINT AS n, sum(d1)::HUGEINT AS s1, count(d1) AS n1,
         sum(d2)::HUGEINT AS s2, count(d2) AS n2, sum(d3)::HUGEINT AS s3, count(d3) AS n3,
         count(*) FILTER (WHERE late)::BIGINT AS delayed,
         sum(CASE WHEN late THEN d3 ELSE 0 END)::HUGEINT AS s4
  FROM d GROUP BY 1)
SELECT customer_state, n AS delivered_orders,
       (sign(s1) * ((2 * abs(s1) * 10 + n1) // (2 * n1)))::DOUBLE / 10 AS avg_delivery_days,
       (sign(s2) * ((2 * abs(s2) * 10 + n2) // (2 * n2)))::DOUBLE / 10 AS avg_estimated_days,
       (sign(s3) * ((2 * abs(s3) * 10 + n3) // (2 * n3)))::DOUBLE / 10 AS avg_delay_days,
       delayed AS delayed_orders,
       ((2 * delayed * 10000 + n) // (2 * n))::DOUBLE / 100 AS delay_rate_pct,
       (sign(s4) * ((2 * abs(s4) * 10 + n) // (2 * n)))::DOUBLE / 10 AS avg_positive_delay_days
FROM g
"""

CATEGORY_LOW_RATINGS_SQL = f"""
WITH {FIRST_REVIEWS_CTE},
tr AS (SELECT ltrim(product_category_name, chr(65279)) AS k, product_category_name_english AS category
       FROM category_translation),
x AS (
  SELECT tr.category, o.order_id, r.review_score, i.price, i.freight_value,
         (o.order_delivered_customer_date::DATE - o.order_estimated_delivery_date::DATE) AS delay
  FROM order_headers o JOIN r ON r.order_id = o.order_id JOIN order_items i ON i.order_id = o.order_id
  JOIN products p ON p.product_id = i.product_id JOIN tr ON tr.k = p.product_category_name
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND r.review_score IS NOT NULL),
g AS (
  SELECT category, count(DISTINCT order_id)::BIGINT AS total_orders, count(*) AS n,
         count(*) FILTER (WHERE review_score <= 3)::BIGINT AS low, sum(review_score)::HUGEINT AS ss,
         CAST(sum(price) * 100 AS HUGEINT) AS pc, count(price) AS pn,
         CAST(sum(freight_value) * 100 AS HUGEINT) AS fc, count(freight_value) AS fn,
         sum(delay)::HUGEINT AS ds, count(delay) AS dn
  FROM x GROUP BY 1)
SELECT category, total_orders, low AS low_rating_orders,
       ((2 * low * 10000 + n) // (2 * n))::DOUBLE / 100 AS low_rating_rate_pct,
       ((2 * ss * 100 + n) // (2 * n))::DOUBLE / 100 AS avg_review_score,
       ((2 * pc + pn) // (2 * pn))::DOUBLE / 100 AS avg_price,
       ((2 * fc + fn) // (2 * fn))::DOUBLE / 100 AS avg_freight,
       CASE WHEN dn > 0 THEN (sign(ds) * ((2 * abs(ds) * 10 + dn) // (2 * dn)))::DOUBLE / 10 END AS avg_delivery_delay
FROM g WHERE n >= 50
ORDER BY low_rating_rate_pct DESC, category LIMIT 15
"""

REVIEW_FACTS_SQL = f"""
WITH {FIRST_REVIEWS_CTE}
SELECT r.review_score,
       (o.order_delivered_customer_date::DATE - o.order_estimated_delivery_date::DATE)::INTEGER AS delivery_delay,
       i.price, i.freight_value,
       CASE WHEN i.price = 0 THEN NULL ELSE
         ((2 * CAST(i.freight_value * 100 AS HUGEINT) * 1000 + CAST(i.price * 100 AS HUGEINT))
           // (2 * CAST(i.price * 100 AS HUGEINT)))::DOUBLE / 10 END AS freight_ratio
FROM order_headers o JOIN r ON r.order_id = o.order_id JOIN order_items i ON i.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_estimated_delivery_date IS NOT NULL AND r.review_score IS NOT NULL
"""

SCORE_VS_DELIVERY_SQL = f"""
WITH {FIRST_REVIEWS_CTE},
x AS (
  SELECT r.review_score, i.price, i.freight_value,
         (o.order_delivered_customer_date::DATE - o.order_estimated_delivery_date::DATE) AS delay
  FROM order_headers o JOIN r ON r.order_id = o.order_id JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL),
g AS (
  SELECT review_score, count(*)::BIGINT AS n, sum(delay)::HUGEINT AS ds, count(delay) AS dn,
         CAST(sum(price) * 100 AS HUGEINT) AS pc, count(price) AS pn,
         CAST(sum(freight_value) * 100 AS HUGEINT) AS fc, count(freight_value) AS fn,
         sum(CASE WHEN price <> 0 THEN freight_value::DECIMAL(38,10) / price END) AS rs,
         count(CASE WHEN price <> 0 THEN freight_value END) AS rn
  FROM x GROUP BY 1)
SELECT review_score, n AS order_count,
       (sign(ds) * ((2 * abs(ds) * 10 + dn) // (2 * dn)))::DOUBLE / 10 AS avg_delivery_delay,
       ((2 * pc + pn) // (2 * pn))::DOUBLE / 100 AS avg_price,
       ((2 * fc + fn) // (2 * fn))::DOUBLE / 100 AS avg_freight,
       round(rs * 100 / rn, 1)::DOUBLE AS freight_ratio_pct
FROM g
"""

DELAY_BOX_STATS_SQL = f"""
WITH f AS ({REVIEW_FACTS_SQL}),
q AS (
  SELECT review_score, quantile_cont(delivery_delay, 0.25) AS q1, quantile_cont(delivery_delay, 0.5) AS median,
         quantile_cont(delivery_delay, 0.75) AS q3
  FROM f WHERE review_score BETWEEN 1 AND 5 GROUP BY 1)
SELECT q.review_score, q.q1, q.median, q.q3,
       min(f.delivery_delay) FILTER (WHERE f.delivery_delay >= q.q1 - 1.5 * (q.q3 - q.q1))::DOUBLE AS whisker_low,
       max(f.delivery_delay) FILTER (WHERE f.delivery_delay <= q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE AS whisker_high
FROM q JOIN f ON f.review_score = q.review_score GROUP BY 1, 2, 3, 4
"""

SCORE_PROFILE_SQL = f"""
WITH f AS ({REVIEW_FACTS_SQL})
SELECT review_score, count(*)::BIGINT AS n, quantile_cont(delivery_delay, 0.5)::DOUBLE AS median_delay,
       avg(freight_ratio) AS avg_freight_ratio, avg(price)::DOUBLE AS avg_price
FROM f GROUP BY 1
"""

LATE_AND_COSTLY_SQL = f"""
WITH f AS ({REVIEW_FACTS_SQL})
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE review_score <= 3) * 100.0 / count(*) END
           AS low_rating_rate_pct
FROM f WHERE delivery_delay > 0 AND freight_ratio > 30
"""

LOW_RATING_BASELINE_SQL = f"""
WITH f AS ({REVIEW_FACTS_SQL}),
g AS (
  SELECT count(*)::BIGINT AS n,
         count(*) FILTER (WHERE review_score <= 3) AS low,
         count(*) FILTER (WHERE delivery_delay > 0 AND freight_ratio > 30)::BIGINT AS flagged_n,
         count(*) FILTER (WHERE delivery_delay > 0 AND freight_ratio > 30 AND review_score <= 3) AS flagged_low
  FROM f)
SELECT n,
       CASE WHEN n > 0 THEN low * 100.0 / n END AS low_rating_rate_pct,
       flagged_n,
       CASE WHEN flagged_n > 0 THEN flagged_low * 100.0 / flagged_n END AS flagged_low_rating_rate_pct,
       CASE WHEN n > 0 AND low > 0 AND flagged_n > 0 THEN (flagged_low * 1.0 / flagged_n) / (low * 1.0 / n) END
           AS rate_ratio
FROM g
"""

CATEGORY_DELIVERY_SLA_SQL = """
WITH per_order AS (
  SELECT DISTINCT o.order_id, product_category_name_english AS category,
         order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS took,
         order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE AS promised,
         order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM order_headers o JOIN order_items USING (order_id) JOIN products p USING (product_id)
  JOIN category_translation c ON ltrim(c.product_category_name, chr(65279)) = p.product_category_name
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL)
SELECT category, count(*)::BIGINT AS delivered_orders, round(avg(took), 1) AS avg_delivery_days,
       round(avg(promised), 1) AS avg_estimated_days, round(avg(delay), 1) AS avg_delay_days,
       count_if(late)::BIGINT AS delayed_orders, round(100 * avg(late::INT), 2) AS delay_rate_pct,
       round(avg(if(late, delay, 0)), 1) AS avg_positive_delay_days
FROM per_order GROUP BY category
"""

MONTHLY_LOW_RATING_RATE_SQL = """
WITH first_reviews AS (
  SELECT order_id, review_score FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k
    FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews)) WHERE k = 1 AND review_score IS NOT NULL),
done AS (
  SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
         order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM order_headers WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
scored AS (
  SELECT order_month, count(*) AS n, count_if(review_score <= 3) AS low
  FROM done JOIN first_reviews USING (order_id) GROUP BY 1),
delays AS (
  SELECT order_month, count(*) AS n, round(avg(delay), 1) AS delay, round(100 * avg(late::INT), 2) AS late
  FROM done GROUP BY 1)
SELECT d.order_month, d.n::BIGINT AS delivered_orders, coalesce(s.n, 0)::BIGINT AS review_count,
       coalesce(low, 0)::BIGINT AS low_reviews, round(100.0 * low / s.n, 2)::DOUBLE AS low_rating_rate_pct,
       delay AS avg_delay_days, late AS delay_rate_pct
FROM delays d LEFT JOIN scored s USING (order_month)
"""

"""Sellers and the routes their parcels take: sales, punctuality, ratings, distance and freight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.functions.core import completed_delivery, days_between, exact_ratio, valid_order
from orderscope.operators.delivery import late_delivery, scores_per_order

EARTH_RADIUS_KM = 6371.0


def _rate(part: str, whole: str) -> Column:
    return exact_ratio(part, whole, 100).cast("double")


def seller_scorecard(t) -> DataFrame:
    """Per seller: valid orders, revenue, and the rates of late dispatch, late delivery and low scores.

    Item lines are first reduced to one row per order and seller, so an order
    counts once in each rate however many lines it has. A rate without any
    order to judge is NULL.
    """
    lines = t.order_items.filter("seller_id is not null").groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("price_sum"), F.min("shipping_limit_date").alias("ship_by"))
    done, sent = completed_delivery(), F.col("order_delivered_carrier_date")
    orders = t.order_headers.filter(valid_order()).select(
        "order_id", sent.alias("sent"), done.alias("done"), (done & late_delivery()).alias("late"))
    rows = lines.join(orders, "order_id").join(scores_per_order(t), "order_id", "left")
    g = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("price_sum"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count_if(F.col("sent") > F.col("ship_by")).alias("late_sent"),
        F.count_if(F.col("sent").isNotNull() & F.col("ship_by").isNotNull()).alias("known_sent"),
        F.count_if("late").alias("late"), F.count_if("done").alias("done"),
        F.sum(F.when(F.col("done"), F.col("low_scores"))).alias("low"),
        F.sum(F.when(F.col("done"), F.col("scores"))).alias("scored"))
    return g.join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_state", "order_count", "revenue", _rate("late_sent", "known_sent").alias("late_dispatch_pct"),
        _rate("late", "done").alias("late_delivery_pct"), _rate("low", "scored").alias("low_rating_pct"))


def zip_positions(geolocation: DataFrame) -> DataFrame:
    """Median latitude and longitude of each zip prefix, over its rows with both coordinates."""
    return (geolocation.filter("geolocation_lat is not null and geolocation_lng is not null")
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
            .agg(F.median(F.col("geolocation_lat").cast("double")).alias("lat"),
                 F.median(F.col("geolocation_lng").cast("double")).alias("lng")))


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Distance over a sphere between two positions in degrees (haversine formula)."""
    a, b = F.radians(lat1), F.radians(lat2)
    half_lat, half_lng = (b - a) / 2, (F.radians(lng2) - F.radians(lng1)) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def freight_by_route(t) -> DataFrame:
    """Per seller state and buyer state: delivered lines, mean distance, freight, days and late rate.

    Every mean is over item lines and skips lines whose value is unknown.
    Lines are summed per order and seller before any join.
    """
    lines = t.order_items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("freight_value").alias("freight"), F.count("freight_value").alias("freight_n"))
    orders = t.order_headers.filter(completed_delivery()).select(
        "order_id", "customer_id", late_delivery().alias("late"),
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("days"))
    places = zip_positions(t.geolocation)
    senders = (t.sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("zip"))
               .join(places, "zip", "left")
               .select("seller_id", "seller_state", F.col("lat").alias("lat1"), F.col("lng").alias("lng1")))
    receivers = (t.customer_records.select("customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("zip"))
                 .join(places, "zip", "left")
                 .select("customer_id", "customer_state", F.col("lat").alias("lat2"), F.col("lng").alias("lng2")))
    rows = (lines.join(orders, "order_id").join(senders, "seller_id").join(receivers, "customer_id")
            .withColumn("km", great_circle_km("lat1", "lng1", "lat2", "lng2")))

    def mean_per_line(value: str) -> Column:
        return F.try_divide(F.sum(F.col(value) * F.col("n")), F.sum(F.when(F.col(value).isNotNull(), F.col("n"))))

    return rows.groupBy("seller_state", "customer_state").agg(
        F.sum("n").alias("item_count"),
        mean_per_line("km").alias("avg_distance_km"),
        exact_ratio(F.sum("freight"), F.sum("freight_n")).cast("double").alias("avg_freight"),
        mean_per_line("days").cast("double").alias("avg_delivery_days"),
        exact_ratio(F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)), F.sum("n"), 100).cast("double")
        .alias("delay_rate_pct"))


SELLER_SCORECARD_SQL = """
WITH first_reviews AS (
  SELECT order_id, review_score FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k
    FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews)) WHERE k = 1 AND review_score IS NOT NULL),
pairs AS (
  SELECT i.seller_id, o.*, min(i.shipping_limit_date) AS ship_by, sum(coalesce(i.price, 0)) AS price
  FROM order_items i JOIN order_headers o USING (order_id)
  WHERE i.seller_id IS NOT NULL AND o.order_status IN ('delivered', 'shipped') GROUP BY ALL),
done AS (
  SELECT * FROM pairs WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL)
SELECT p.seller_id, any_value(s.seller_state) AS seller_state, count(*)::BIGINT AS order_count,
       sum(price)::DECIMAL(20,2) AS revenue,
       100 * avg((order_delivered_carrier_date > ship_by)::INT) AS late_dispatch_pct,
       (SELECT 100 * avg((order_delivered_customer_date > order_estimated_delivery_date)::INT)
        FROM done d WHERE d.seller_id = p.seller_id) AS late_delivery_pct,
       (SELECT 100 * avg((review_score <= 3)::INT)
        FROM done d JOIN first_reviews USING (order_id) WHERE d.seller_id = p.seller_id) AS low_rating_pct
FROM pairs p LEFT JOIN sellers s ON s.seller_id = p.seller_id GROUP BY p.seller_id
"""

FREIGHT_BY_ROUTE_SQL = """
WITH places AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(median(geolocation_lat::DOUBLE)) AS lat,
         radians(median(geolocation_lng::DOUBLE)) AS lng
  FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL GROUP BY 1)
SELECT seller_state, customer_state, count(*)::BIGINT AS item_count,
       avg(12742 * asin(sqrt((1 - cos(a.lat - b.lat)) / 2 + cos(a.lat) * cos(b.lat) * (1 - cos(a.lng - b.lng)) / 2))) AS avg_distance_km,
       avg(freight_value::DOUBLE) AS avg_freight,
       avg(order_delivered_customer_date::DATE - order_purchase_timestamp::DATE) AS avg_delivery_days,
       100 * avg((order_delivered_customer_date > order_estimated_delivery_date)::INT) AS delay_rate_pct
FROM order_items JOIN order_headers USING (order_id) JOIN sellers USING (seller_id)
JOIN customer_records USING (customer_id)
LEFT JOIN places a ON a.zip = seller_zip_code_prefix LEFT JOIN places b ON b.zip = customer_zip_code_prefix
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
GROUP BY ALL
"""

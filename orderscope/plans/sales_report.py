"""A stored sales report that follows late orders, cancellations and other status changes.

The report keeps a fingerprint of each month's valid orders. A refresh compares
fingerprints, recomputes the months that differ and leaves the files of all
others alone. A manifest names the run that wrote each month's current rows;
publishing a new manifest is the last step, so readers see the old report or
the new one, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.core import month_label
from orderscope.operators.facts import order_item_totals, valid_orders
from orderscope.sources import io

MANIFEST = "months"
MANIFEST_SCHEMA = "order_month string, run string, orders long, fingerprint decimal(38,0)"
REPORT_SCHEMA = "order_month string, customer_state string, order_count long, buyer_count long, revenue decimal(20,2), run string"


def month_fingerprints(t) -> DataFrame:
    """Number of valid orders of each purchase month, and a sum of hashes that changes with any of them."""
    orders = valid_orders(t.order_headers)
    return orders.groupBy(month_label("order_purchase_timestamp").alias("order_month")).agg(
        F.count("*").alias("orders"), F.sum(F.xxhash64("order_id", "customer_id", "order_purchase_timestamp").cast("decimal(20,0)")).cast("decimal(38,0)").alias("fingerprint"))


def monthly_sales(t, months: list[str]) -> DataFrame:
    """Orders, distinct buyers and revenue of the valid orders of ``months``, per month and buyer state."""
    month = month_label("order_purchase_timestamp")
    orders = valid_orders(t.order_headers)
    if months:  # lets the scan skip files and row groups of other years
        end = F.add_months(F.lit(f"{max(months)}-01").cast("date"), 1).cast("timestamp_ntz")
        orders = orders.where((F.col("order_purchase_timestamp") >= F.lit(f"{min(months)}-01").cast("timestamp_ntz")) & (F.col("order_purchase_timestamp") < end))
    orders = orders.withColumn("order_month", month).where(F.col("order_month").isin(months))
    return (orders.join(order_item_totals(t.order_items).select("order_id", "price_sum"), "order_id")
            .join(t.customer_records.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
            .groupBy("order_month", "customer_state")
            .agg(F.count("*").alias("order_count"), F.count_distinct("customer_unique_id").alias("buyer_count"),
                 F.coalesce(F.sum("price_sum"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    if io.current_run(spark, target) is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return io.read_published(spark, target, MANIFEST)


def read_sales_report(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of the report at ``target``; none before its first refresh."""
    current = read_manifest(spark, target).select("order_month", "run")
    rows = io.read_batches(spark, io.join_path(target, "rows"), REPORT_SCHEMA)
    return rows.join(F.broadcast(current), ["order_month", "run"]).drop("run")


def refresh_sales_report(spark: SparkSession, t, target: str) -> DataFrame:
    """Bring the report at ``target`` up to date with the tables ``t``.

    Returns the report with ``revenue_before``, each row's revenue before this
    refresh, NULL where the row is new. Items are taken to stay as they are
    once their order is stored; a changed order, status, purchase time or
    customer record id marks its month as changed.
    """
    before = read_sales_report(spark, target)
    # One row for each month of trading, so both lists are short.
    old = {r.order_month: r for r in read_manifest(spark, target).collect()}
    new = {r.order_month: r for r in month_fingerprints(t).collect()}
    changed = sorted(m for m, r in new.items() if m not in old or (old[m].orders, old[m].fingerprint) != (r.orders, r.fingerprint))
    run = uuid.uuid4().hex
    if changed:
        (monthly_sales(t, changed).withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", "order_month")
         .parquet(io.join_path(target, "rows")))
    manifest = [(m, run if m in changed else old[m].run, r.orders, r.fingerprint) for m, r in new.items()]
    io.publish_tables(spark, target, {MANIFEST: spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1)})
    before = before.select(F.col("order_month").alias("_month"), F.col("customer_state").alias("_state"), F.col("revenue").alias("revenue_before"))
    now = read_sales_report(spark, target)
    same = (F.col("order_month") == F.col("_month")) & F.col("customer_state").eqNullSafe(F.col("_state"))
    return now.join(before, same, "left").select(
        "order_month", "customer_state", "order_count", "buyer_count", "revenue", "revenue_before")

"""Monthly GMV kept up to date while item lines arrive as a stream.

Each micro-batch reduces its lines to one total per order and stores those
under ``totals/batch=<id>``, so a replayed batch replaces only its own rows. It
then recomputes the months that its lines belong to and publishes a new version
of the monthly table, which readers can follow while the stream runs. A line
counts in its order's purchase month however late it arrives. Orders may become
known or valid only after their lines; the end of a run brings in those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.functions.core import month_label
from orderscope.operators.facts import valid_orders
from orderscope.sources import io
from orderscope.streaming.reviews import stream_table

TOTALS_SCHEMA = "order_id string, price_sum decimal(20,2), batch long"


def gmv_by_month(totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and GMV per purchase month, from item totals that may come in several parts per order."""
    per_order = totals.groupBy("order_id").agg(F.sum("price_sum").alias("price_sum"))
    return (valid_orders(orders).join(per_order, "order_id")
            .groupBy(month_label("order_purchase_timestamp").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("price_sum").cast("decimal(20,2)").alias("gmv")))


def handle_lines(orders: DataFrame, out: str):
    """foreachBatch function that stores the item totals of a micro-batch and publishes the months it touched."""
    spark, totals = orders.sparkSession, io.join_path(out, "totals")

    def handle(lines: DataFrame, epoch: int) -> None:
        io.append_batch(lines.groupBy("order_id").agg(F.sum("price").cast("decimal(20,2)").alias("price_sum")), totals, epoch)
        stored = io.read_batches(spark, totals, TOTALS_SCHEMA)
        month = month_label("order_purchase_timestamp")
        new = valid_orders(orders).join(stored.where(F.col("batch") == epoch), "order_id").select(month.alias("m")).distinct()
        touched = [r.m for r in new.collect()]
        monthly = gmv_by_month(stored, orders.where(month.isin(touched)))
        if io.current_run(spark, out):
            monthly = io.read_published(spark, out, "monthly").where(~F.col("order_month").isin(touched)).unionByName(monthly)
        io.publish_tables(spark, out, {"monthly": monthly})

    return handle


def live_monthly_gmv(spark: SparkSession, source_folder: str, orders: DataFrame, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available item files, publishing the monthly table after each micro-batch, and return it."""
    totals = io.join_path(out, "totals")
    lines = stream_table(spark, source_folder, "order_items", max_files_per_trigger).select("order_id", "price")
    query = (lines.writeStream.foreachBatch(handle_lines(orders, out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    io.publish_tables(spark, out, {"monthly": gmv_by_month(io.read_batches(spark, totals, TOTALS_SCHEMA), orders)})
    return io.read_published(spark, out, "monthly").orderBy("order_month")

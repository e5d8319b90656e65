"""Jobs that store results: loading, layout, report tables, exports and streams.

Each runner takes a SparkSession and the folder of source tables. Outputs go
under the shared folder that the cluster names in ``spark.checkpoint.dir``
(``<dir>/orderscope/<job>/<source digest>``), so a rerun on the same source
replaces its earlier outputs and streams resume from their saved progress.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.operators import activity, coherent, dossiers, experiments, forecast, keywords, matching, revenue, rfm, segments
from orderscope.operators.delivery import delivery_sla
from orderscope.plans.queries import FORECAST_KEYS, FORECAST_MIN_ORDERS
from orderscope.sources import io, layout
from orderscope.sources.io import shared_root
from orderscope.sources.tables import read_tables
from orderscope.streaming import gmv as gmv_stream
from orderscope.streaming import reviews as review_stream


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return io.join_path(shared_root(spark), "orderscope", job, digest)


# Loading and layout

def load_marketplace_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the nine marketplace tables, typed and cleaned, and count the stored rows."""
    return io.load_tables(spark, folder, io.join_path(job_dir(spark, "tables", folder), "tables"))


def partition_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store orders laid out by purchase month and report rows per stored month."""
    target = io.join_path(job_dir(spark, "orders_by_month", folder), "orders")
    io.partition_orders_by_month(read_tables(spark, folder).order_headers, target)
    return (io.read_partitioned_orders(spark, target).groupBy(io.ORDER_MONTH)
            .agg(F.count(F.lit(1)).alias("order_count")).orderBy(io.ORDER_MONTH))


def order_dossiers(spark: SparkSession, folder: str) -> DataFrame:
    """Store one record per order, laid out for lookups by order and by buyer, and return the stored table."""
    t, run = read_tables(spark, folder), uuid.uuid4().hex
    buckets = layout.bucket_count(t.order_headers.count())
    return layout.write_bucketed(dossiers.order_dossiers(t), io.join_path(job_dir(spark, "order_dossiers", folder), f"run={run}"),
                                 f"order_dossiers_{run}", "order_id", buckets, look_up=("customer_unique_id",))


# Report tables read by a dashboard, with their defaults.
REPORT_MIN_SERIES_ORDERS = 100
REPORT_MIN_STATE_DELIVERIES = 30


def report_tables(t) -> dict[str, DataFrame]:
    return {
        "gmv_series": revenue.gmv_series(t, min_orders=REPORT_MIN_SERIES_ORDERS),
        "state_revenue": revenue.state_revenue(t),
        "category_revenue": revenue.category_revenue(t, limit=None),
        "delivery_sla_by_state": delivery_sla(t, min_orders=REPORT_MIN_STATE_DELIVERIES),
        "buyer_rfm": rfm.buyer_rfm(t),
        "installment_bands": revenue.installment_bands(t.order_payments),
    }


def build_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six report tables as one published set and report their sizes.

    The source tables are scanned once and kept (memory, spilling to disk)
    while the six reports are written; a rerun publishes a complete new set.
    """
    t = read_tables(spark, folder)
    shared = ("order_headers", "customer_records", "order_items", "order_payments")
    t.cache(*shared)
    target = job_dir(spark, "reports", folder)
    try:
        io.publish_tables(spark, target, report_tables(t))
    finally:
        t.uncache(*shared)
    parts = [io.read_published(spark, target, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("report_name"), "row_count") for name in report_tables(t)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly buyer summaries and count the buyers of every span of months from them."""
    target = io.join_path(job_dir(spark, "active_buyers", folder), "monthly")
    io.write_table(activity.monthly_buyers(read_tables(spark, folder)), target)
    return activity.active_buyers(spark.read.parquet(target))


# Segmentation export

SEGMENT_EXPORT_SCHEMA = ("customer_id string, recency int, frequency bigint, monetary decimal(20,2), "
                         "segment int, segment_name string")


def rfm_segmentation_job(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """RFM, standardise, cluster into k segments, name them and export the buyers as CSV."""
    t = read_tables(spark, folder)
    seg = segments.segment(segments.standardize(io.stored(rfm.buyer_rfm(t))), k=k)
    labelled = (seg.select("customer_id", "recency", "frequency", "monetary", "segment")
                .join(F.broadcast(segments.segment_names(seg).select("segment", "segment_name").distinct()),
                      "segment")
                .select("customer_id", "recency", "frequency", "monetary", "segment", "segment_name"))
    target = io.join_path(job_dir(spark, "segments", folder), "buyers_csv")
    io.write_csv(labelled, target)
    return io.read_csv_export(spark, target, SEGMENT_EXPORT_SCHEMA)


# Quasi-experiment

def quasi_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the buyer experiment table and its balance reports; return the summary row."""
    t = read_tables(spark, folder)
    orders = io.stored(experiments.buyer_orders(t))
    first = experiments.first_orders(t, orders=orders)
    table = experiments.experience_groups(experiments.first_order_features(t, first, orders),
                                          experiments.repeat_behavior(t, first, orders))
    base = job_dir(spark, "quasi_experiment", folder)
    io.write_table(table, io.join_path(base, "experience_groups"))
    stored = spark.read.parquet(io.join_path(base, "experience_groups"))
    io.write_table(experiments.arm_balance_numeric(stored), io.join_path(base, "arm_balance_numeric"))
    io.write_table(experiments.arm_balance_state(stored), io.join_path(base, "arm_balance_state"))
    return experiments.experiment_summary(stored)


def matched_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare repeat rates after matching buyers on their propensity for a good first order.

    Stores the buyers with their propensity, the matched pairs, and the balance
    of the arms before and after matching. Returns the rates before and after.
    """
    t = read_tables(spark, folder)
    first = experiments.first_orders(t)
    base = job_dir(spark, "matched_experiment", folder)

    def keep(df: DataFrame, name: str) -> DataFrame:
        io.write_table(df, io.join_path(base, name))
        return spark.read.parquet(io.join_path(base, name))

    table = keep(experiments.experience_groups(experiments.first_order_features(t, first), experiments.repeat_behavior(t, first)),
                 "experience_groups")
    buyers, covariates = matching.with_covariates(table)
    buyers = keep(matching.with_propensity(buyers, covariates), "buyers")
    pairs = keep(matching.matched_pairs(buyers), "pairs")
    keep(matching.balance(buyers, covariates), "balance_before")
    keep(matching.balance(matching.in_pairs(buyers, pairs), covariates), "balance_after")
    return matching.compare_arms(buyers, pairs, covariates)


# Answers to reviews

DEFAULT_ANSWER = "Sorry, I cannot answer that yet."


def answer_reviews(spark: SparkSession, folder: str, keyword_file: str, default: str = DEFAULT_ANSWER) -> DataFrame:
    """Store the answer to every review message and report how many messages each answer serves."""
    rules = keywords.read_keywords(spark, keyword_file)
    target = io.join_path(job_dir(spark, "review_answers", folder), "answers")
    io.write_table(keywords.answer_reviews(read_tables(spark, folder), rules, default), target)
    return keywords.answer_usage(spark.read.parquet(target), rules, default)


# Forecasting

def gmv_forecast_job(spark: SparkSession, folder: str, keys: tuple[str, ...] = FORECAST_KEYS,
                     min_orders: int = FORECAST_MIN_ORDERS) -> DataFrame:
    """Series per key, event flags, fits, three-month forecasts, backtests, errors and direction.

    Stores every intermediate table and returns one row per series with its
    forecast direction and backtest accuracy.
    """
    t = read_tables(spark, folder)
    base = job_dir(spark, "forecast", folder)
    series = revenue.gmv_series(t, keys=keys, min_orders=min_orders)
    io.write_table(series, io.join_path(base, "series"))
    series = spark.read.parquet(io.join_path(base, "series"))
    io.write_table(forecast.event_flags(series, t.event_calendar, keys), io.join_path(base, "event_flags"))
    io.write_table(forecast.fit_trend(series, t.event_calendar, keys), io.join_path(base, "models"))
    models = spark.read.parquet(io.join_path(base, "models"))
    fc = forecast.forecast(models, forecast.future_periods(series, keys), t.event_calendar, keys)
    io.write_table(fc, io.join_path(base, "forecast"))
    fc = spark.read.parquet(io.join_path(base, "forecast"))
    io.write_table(forecast.backtest(series, t.event_calendar, keys), io.join_path(base, "backtest"))
    bt = spark.read.parquet(io.join_path(base, "backtest"))
    errors = forecast.backtest_errors(bt, keys)
    io.write_table(errors, io.join_path(base, "errors"))
    direction = forecast.forecast_direction(fc, keys)
    io.write_table(direction, io.join_path(base, "direction"))
    err = F.col("y") - F.col("yhat")
    accuracy = bt.groupBy(*keys).agg(F.count(F.lit(1)).alias("backtest_points"),
                                     F.avg(F.abs(err)).alias("mae"),
                                     F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))).alias("mape"))
    return (spark.read.parquet(io.join_path(base, "direction")).join(accuracy, list(keys), "left")
            .join(models.select(*keys, "n_points"), list(keys)))


def coherent_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the marketplace and every buyer state for three months so that the states add up to the total.

    Stores series, forecasts and backtests. Returns each area's future months
    before and after reconciliation with its mean backtest error of both kinds.
    """
    t, keys = read_tables(spark, folder), ("area",)
    base = job_dir(spark, "coherent_forecast", folder)

    def keep(df: DataFrame, name: str) -> DataFrame:
        io.write_table(df, io.join_path(base, name))
        return spark.read.parquet(io.join_path(base, name))

    series = keep(coherent.area_series(t), "series")
    models = keep(forecast.fit_trend(series, t.event_calendar, keys), "models")
    future = forecast.future_periods(series, keys).where("is_future")
    found = forecast.forecast(models, future, t.event_calendar, keys).select("area", "ds", F.col("yhat").alias("forecast_before"))
    found = keep(coherent.reconcile(found, ["ds"], "forecast_before", "forecast"), "forecast")
    errors = coherent.backtest_gain(keep(forecast.backtest(series, t.event_calendar, keys), "backtest"))
    return found.join(errors, "area", "left")


# Streams

def review_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    base = job_dir(spark, "review_stream", folder)
    return review_stream.review_stream_dedup(spark, folder, io.join_path(base, "arrivals"),
                                             io.join_path(base, "checkpoint"))


def live_monthly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    base = job_dir(spark, "live_gmv", folder)
    orders = read_tables(spark, folder).order_headers
    return gmv_stream.live_monthly_gmv(spark, folder, orders, io.join_path(base, "out"),
                                       io.join_path(base, "checkpoint"))

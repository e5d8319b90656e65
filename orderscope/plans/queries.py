"""Read-only analyses as runnable jobs.

Each function takes a SparkSession and the folder that holds the marketplace
tables (``<folder>/<table>.parquet``) and returns the result DataFrame with the
default parameters of its analysis. Nothing is computed until the caller acts
on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from orderscope.operators import (
    basket, bootstrap, cohorts, delivery, explore, forecast, funnel, keywords, logistic, phrases, quality, revenue,
    rfm, segments, sellers, subgroups,
)
from orderscope.sources import io
from orderscope.sources.tables import read_tables


# Checks after loading

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_counts(read_tables(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(read_tables(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_distribution(read_tables(spark, folder).order_headers)


def order_time_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_time_range(read_tables(spark, folder).order_headers)


def payments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payments_per_order(read_tables(spark, folder).order_payments)


# Revenue and payments

def monthly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_gmv(read_tables(spark, folder))


def gmv_series(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.gmv_series(read_tables(spark, folder))


def gmv_series_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.gmv_series(read_tables(spark, folder), keys=("customer_state",))


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.series_summary(revenue.gmv_series(read_tables(spark, folder)))


def half_period_growth(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.half_period_growth(revenue.gmv_series(read_tables(spark, folder)))


def peak_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.peak_month(revenue.gmv_series(read_tables(spark, folder)))


def state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.state_revenue(read_tables(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.category_revenue(read_tables(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.payment_mix(read_tables(spark, folder).order_payments)


def installment_bands(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.installment_bands(read_tables(spark, folder).order_payments)


def top_n_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_n_revenue_share(read_tables(spark, folder))


def sku_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.sku_efficiency(read_tables(spark, folder))


def year_over_year_gmv(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.year_over_year_gmv(read_tables(spark, folder))


# Delivery and reviews

def delivery_sla_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_sla(read_tables(spark, folder))


def category_low_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.category_low_ratings(read_tables(spark, folder))


def score_vs_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.score_vs_delivery(read_tables(spark, folder))


def review_facts(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.review_facts(read_tables(spark, folder))


def delay_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delay_box_stats(delivery.review_facts(read_tables(spark, folder)))


def score_profile(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.score_profile(delivery.review_facts(read_tables(spark, folder)))


def late_and_costly(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_and_costly(delivery.review_facts(read_tables(spark, folder)))


def low_rating_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.low_rating_baseline(delivery.review_facts(read_tables(spark, folder)))


# Funnel, cohorts and buyer value

def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.status_funnel(read_tables(spark, folder).order_headers)


def stage_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.stage_conversion(read_tables(spark, folder).order_headers)


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_activity(read_tables(spark, folder))


def cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_counts(cohorts.cohort_activity(read_tables(spark, folder)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_retention(cohort_counts(spark, folder))


def cohort_kpis(spark: SparkSession, folder: str) -> DataFrame:
    counts = cohort_counts(spark, folder)
    return cohorts.cohort_kpis(counts, cohorts.cohort_retention(counts))


def buyer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.buyer_rfm(read_tables(spark, folder))


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_summary(io.stored(rfm.buyer_rfm(read_tables(spark, folder)).select("recency", "frequency", "monetary")))


def rfm_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_quantiles_approx(rfm.buyer_rfm(read_tables(spark, folder)))


def repeat_buyer_split(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.repeat_buyer_split(rfm.buyer_rfm(read_tables(spark, folder)))


# Filtered exploration and keyword answers

# Filters of the dashboard's default views.
SLICE_MONTHS = ("2017-01", "2018-08")
SLICE_TREND_STATES = ("SP", "RJ", "MG")


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    return explore.filter_domains(read_tables(spark, folder))


def slice_sales(spark: SparkSession, folder: str) -> DataFrame:
    return explore.slice_sales(read_tables(spark, folder))


def slice_monthly(spark: SparkSession, folder: str) -> DataFrame:
    sl = explore.slice_sales(read_tables(spark, folder), *SLICE_MONTHS, states=SLICE_TREND_STATES)
    return explore.slice_monthly(sl)


def slice_states(spark: SparkSession, folder: str) -> DataFrame:
    return explore.slice_states(explore.slice_sales(read_tables(spark, folder), *SLICE_MONTHS))


def slice_categories(spark: SparkSession, folder: str) -> DataFrame:
    return explore.slice_categories(explore.slice_sales(read_tables(spark, folder), *SLICE_MONTHS))


def slice_payments(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return explore.slice_payments(explore.slice_sales(t, *SLICE_MONTHS), t.order_payments)


def slice_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return explore.slice_kpis(slice_monthly(spark, folder))


def tag_review_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return keywords.tag_review_keywords(read_tables(spark, folder))


# Experiments


# Buyer segmentation

def standardized_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return segments.standardize(rfm.buyer_rfm(read_tables(spark, folder)))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised values over a stored copy of the buyers, which clustering reads many times."""
    return segments.standardize(io.stored(rfm.buyer_rfm(read_tables(spark, folder))))


def kmeans_elbow(spark: SparkSession, folder: str) -> DataFrame:
    return segments.kmeans_elbow(_features(spark, folder))


def _segmented(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment(_features(spark, folder))


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _segmented(spark, folder).select("customer_id", "recency", "frequency", "monetary", "segment")


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_profile(_segmented(spark, folder))


def segment_names(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_names(_segmented(spark, folder))


def segment_actions(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_actions(segments.segment_names(_segmented(spark, folder)))


def sample_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.sample_per_segment(_segmented(spark, folder))


# Forecasting

# Many-series forecasts run per buyer state. A state's months are thinner than
# the marketplace's, so months with fewer than this many orders are dropped
# as incomplete.
FORECAST_KEYS = ("customer_state",)
FORECAST_MIN_ORDERS = 20


def _state_series(t) -> DataFrame:
    return revenue.gmv_series(t, keys=FORECAST_KEYS, min_orders=FORECAST_MIN_ORDERS)


def event_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return forecast.event_flags(revenue.gmv_series(t), t.event_calendar)


def future_periods(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.future_periods(revenue.gmv_series(read_tables(spark, folder)))


def fit_trend_models(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return forecast.fit_trend(_state_series(t), t.event_calendar, FORECAST_KEYS)


def _state_forecast(t) -> DataFrame:
    series = _state_series(t)
    models = forecast.fit_trend(series, t.event_calendar, FORECAST_KEYS)
    return forecast.forecast(models, forecast.future_periods(series, FORECAST_KEYS), t.event_calendar,
                             FORECAST_KEYS)


def gmv_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _state_forecast(read_tables(spark, folder)).select(
        *FORECAST_KEYS, "ds", "is_future", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.components(_state_forecast(read_tables(spark, folder)), FORECAST_KEYS)


def forecast_direction(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_direction(_state_forecast(read_tables(spark, folder)), FORECAST_KEYS)


def backtest_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.backtest_cutoffs(revenue.gmv_series(read_tables(spark, folder)))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return forecast.backtest(_state_series(t), t.event_calendar, FORECAST_KEYS)


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_errors(revenue.gmv_series(read_tables(spark, folder)))


def event_lift(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.event_lift(revenue.gmv_series(read_tables(spark, folder)))


# Cleaning steps of the load

def dedupe_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_tables(spark, folder).first_reviews


def clean_category_keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_tables(spark, folder).translation


# Sellers, routes and reconciliation

def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_scorecard(read_tables(spark, folder))


def freight_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.freight_by_route(read_tables(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payment_reconciliation(read_tables(spark, folder))


def category_delivery_sla(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.category_delivery_sla(read_tables(spark, folder))


def monthly_low_rating_rate(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.monthly_low_rating_rate(read_tables(spark, folder))


def cohort_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_revenue_retention(read_tables(spark, folder))


def low_rating_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return logistic.low_rating_drivers(io.stored(delivery.review_facts(read_tables(spark, folder))))


def cross_sell_categories(spark: SparkSession, folder: str) -> DataFrame:
    return basket.cross_sell_categories(read_tables(spark, folder))


def faq_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.faq_gaps(read_tables(spark, folder))

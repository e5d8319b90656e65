"""Schemas of the marketplace tables and a lazy reader for a folder of them.

Every table is read with an explicit schema, so columns bind by name and a
file with extra or reordered columns still yields the declared types. Money is
``DECIMAL(10,2)`` and timestamps are local wall-clock times without a zone
(``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(10, 7)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# Stored name of each table and its schema, in load order.
SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "customer_records": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", COORD), ("geolocation_lng", COORD),
        ("geolocation_city", S), ("geolocation_state", S)),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "faq_keywords": _schema(("priority", I), ("keyword", S), ("answer", S)),
    "event_calendar": _schema(
        ("holiday", S), ("ds", D), ("lower_window", I), ("upper_window", I)),
}

# The nine tables of the marketplace itself; the last two are lookups.
MARKETPLACE_TABLES = (
    "order_headers", "customer_records", "order_items", "order_payments", "order_reviews",
    "products", "sellers", "geolocation", "category_translation",
)

# Declared primary keys of the marketplace tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "order_headers": ("order_id",),
    "customer_records": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "category_translation": ("product_category_name",),
}


def table_path(folder: str, name: str) -> str:
    """Path of one table inside a folder: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The marketplace tables of one folder, read lazily on first use.

    Attribute names are the stored table names. ``first_reviews`` and
    ``translation`` are the cleaned forms that the analyses join to.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def order_headers(self) -> DataFrame:
        return self._read("order_headers")

    @cached_property
    def customer_records(self) -> DataFrame:
        return self._read("customer_records")

    @cached_property
    def order_items(self) -> DataFrame:
        return self._read("order_items")

    @cached_property
    def order_payments(self) -> DataFrame:
        return self._read("order_payments")

    @cached_property
    def order_reviews(self) -> DataFrame:
        return self._read("order_reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self._read("sellers")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self._read("geolocation")

    @cached_property
    def category_translation(self) -> DataFrame:
        return self._read("category_translation")

    @cached_property
    def faq_keywords(self) -> DataFrame:
        return self._read("faq_keywords")

    @cached_property
    def event_calendar(self) -> DataFrame:
        return self._read("event_calendar")

    @cached_property
    def first_reviews(self) -> DataFrame:
        """Reviews reduced to the first stored record per review id."""
        from orderscope.sources.cleaning import dedupe_reviews
        return dedupe_reviews(self.order_reviews)

    def first_reviews_with(self, *columns: str) -> DataFrame:
        """First stored record per review id, carrying only ``columns``."""
        from orderscope.sources.cleaning import dedupe_reviews
        return dedupe_reviews(self.order_reviews, columns)

    @cached_property
    def translation(self) -> DataFrame:
        """Category translation with byte-order marks stripped from the keys."""
        from orderscope.sources.cleaning import clean_category_keys
        return clean_category_keys(self.category_translation)

    def raw(self, name: str) -> DataFrame:
        return getattr(self, name)

    def cache(self, *names: str) -> None:
        """Keep the named tables after their first scan (memory, spilling to disk)."""
        for name in names:
            self.__dict__[name] = self.raw(name).persist(StorageLevel.MEMORY_AND_DISK)

    def uncache(self, *names: str) -> None:
        for name in names:
            self.raw(name).unpersist()


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Bundle of the tables stored in ``folder`` (one Parquet file or folder each)."""
    return Tables(spark, folder)

"""Cleaning steps applied while loading: first record per review, clean keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.functions.core import strip_bom

REVIEW_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_title",
    "review_comment_message", "review_creation_date", "review_answer_timestamp",
)


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the file name and row position of each record.

    Works on a DataFrame read directly from Parquet files, where the hidden
    ``_metadata`` column exposes both. Together they give the stored order
    (files by name, then row position) independent of how Spark splits files.
    """
    return df.withColumns({
        "_file": F.col("_metadata.file_name"),
        "_row": F.col("_metadata.row_index"),
    })


def first_per_key(df: DataFrame, key: str, order_cols: list[str], columns: list[str]) -> DataFrame:
    """Keep, for each value of ``key``, the row that is smallest by ``order_cols``.

    Implemented as a hash aggregate of ``min(struct(order..., row...))`` rather
    than a window: the aggregate combines map-side, so a key that holds a large
    share of all rows never lands whole in one task.
    """
    packed = F.struct(*[F.col(c) for c in order_cols], F.struct(*[F.col(c) for c in columns]).alias("row"))
    return (df.groupBy(key).agg(F.min(packed).alias("_first"))
            .select(*[F.col(f"_first.row.{c}").alias(c) for c in columns]))


def dedupe_reviews(reviews: DataFrame, columns: tuple[str, ...] = REVIEW_COLUMNS) -> DataFrame:
    """One row per ``review_id``: its first record in stored order.

    ``reviews`` must be a direct Parquet scan (see :func:`with_stored_order`).
    Later records with the same id are dropped whether they are exact copies or
    point to another order. Ids compare exactly. Only ``columns`` travel
    through the aggregate, so analyses of scores never shuffle the free text.
    """
    ordered = with_stored_order(reviews).filter(F.col("review_id").isNotNull())
    return first_per_key(ordered, "review_id", ["_file", "_row"], list(columns))


def clean_category_keys(translation: DataFrame) -> DataFrame:
    """Strip every leading U+FEFF from the category key; keep all rows as they are."""
    return translation.select(
        strip_bom(F.col("product_category_name")).alias("product_category_name"),
        F.col("product_category_name_english"),
    )


DEDUPE_REVIEWS_SQL = """
SELECT * EXCLUDE (pos, k) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k
  FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews)) WHERE k = 1
"""

CLEAN_CATEGORY_KEYS_SQL = """
SELECT ltrim(product_category_name, chr(65279)) AS product_category_name, product_category_name_english
FROM category_translation
"""

"""Tables fed by CSV files whose columns change over time.

Values are stored as the text that the files hold, beside a profile of each
column: which types all of its values fit. Profiles of old and new files merge,
so a column widens (whole numbers, then decimals, then text) without rewriting
what is stored, and a zip code keeps its leading zero. A column that a file
lacks is NULL for its rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.sources.io import join_path, read_batches

PROFILE = ("batch string, seen long, position int, column_name string, filled long, is_integer boolean, is_decimal boolean, "
           "is_timestamp boolean, digits int, scale int")
INTEGER, DECIMAL = r"^-?(0|[1-9][0-9]*)$", r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"
TIMESTAMP, TIMESTAMP_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header as text columns; empty text is NULL. Quoted values keep commas and line breaks."""
    rows = (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("lineSep", "\n").csv(path))
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def column_profiles(rows: DataFrame, batch: str) -> DataFrame:
    """One row per column: filled values, the types that fit all of them, and their digits before and after the point."""
    def profile(position: int, name: str) -> Column:
        v = F.col(f"`{name}`")
        is_time = F.when(v.isNotNull(), v.rlike(TIMESTAMP) & F.try_to_timestamp(v, F.lit(TIMESTAMP_FORMAT)).isNotNull())
        whole, point = F.regexp_extract(v, r"^-?(\d*)", 1), F.regexp_extract(v, r"\.(\d+)$", 1)
        return F.struct(
            F.lit(batch).alias("batch"), F.lit(time.time_ns()).alias("seen"), F.lit(position).alias("position"), F.lit(name).alias("column_name"),
            F.count(v).alias("filled"), F.coalesce(F.bool_and(v.rlike(INTEGER)), F.lit(True)).alias("is_integer"),
            F.coalesce(F.bool_and(v.rlike(DECIMAL)), F.lit(True)).alias("is_decimal"), F.coalesce(F.bool_and(is_time), F.lit(True)).alias("is_timestamp"),
            F.coalesce(F.max(F.length(whole)), F.lit(0)).alias("digits"), F.coalesce(F.max(F.length(point)), F.lit(0)).alias("scale"))

    return rows.agg(F.array(*[profile(i, c) for i, c in enumerate(rows.columns)]).alias("all")).select(F.inline("all"))


def append_csv(spark: SparkSession, path: str, target: str) -> None:
    """Add the rows of the CSV files at ``path`` to the table at ``target``, matching columns by name.

    The profile is written last and makes the rows visible, so a stop part-way
    adds nothing. Files without even a header add nothing either.
    """
    batch = uuid.uuid4().hex
    rows, place = read_text_csv(spark, path), join_path(target, "rows", batch)
    if not rows.columns:
        return
    rows.write.parquet(place)
    column_profiles(spark.read.parquet(place), batch).coalesce(1).write.mode("append").parquet(join_path(target, "columns"))


def column_types(spark: SparkSession, target: str) -> DataFrame:
    """Columns in the order in which they appeared, with their current type and number of filled values.

    ``column_type`` is the first of integer, decimal, timestamp and text that
    fits every stored value, and NULL for a column without values.
    """
    profiles = read_batches(spark, join_path(target, "columns"), PROFILE)
    merged = profiles.groupBy("column_name").agg(
        F.min(F.struct("seen", "position")).alias("place"), F.sum("filled").alias("filled"),
        *[F.bool_and(c).alias(c) for c in ("is_integer", "is_decimal", "is_timestamp")], F.max("digits").alias("digits"), F.max("scale").alias("scale"))
    kind = (F.when(F.col("filled") == 0, None).when(F.col("is_integer"), "integer").when(F.col("is_decimal"), "decimal")
            .when(F.col("is_timestamp"), "timestamp").otherwise("text"))
    return merged.select("column_name", kind.alias("column_type"), "filled", "digits", "scale", "place")


def read_evolving(spark: SparkSession, target: str) -> DataFrame:
    """All rows appended to ``target``, each column in its current type. Numbers beyond 38 digits stay text."""
    columns = column_types(spark, target).orderBy("place").collect()
    batches = [r.batch for r in read_batches(spark, join_path(target, "columns"), PROFILE).select("batch").distinct().collect()]
    rows = spark.read.option("mergeSchema", True).parquet(*[join_path(target, "rows", b) for b in batches])

    def typed(r) -> Column:
        value = F.col(f"`{r.column_name}`")
        if r.column_type in ("integer", "decimal") and r.digits + r.scale <= 38:
            return value.cast("bigint" if r.column_type == "integer" and r.digits <= 18 else f"decimal({max(1, r.digits + r.scale)},{r.scale})")
        return value.cast("timestamp_ntz") if r.column_type == "timestamp" else value

    return rows.select(*[typed(r).alias(r.column_name) for r in columns])

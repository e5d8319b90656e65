"""Import raw CSV files into the stored tables and set malformed records aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.sources.cleaning import clean_category_keys
from orderscope.sources.io import REJECTED, append_batch, join_path, read_batches, read_csv, stored
from orderscope.sources.tables import SCHEMAS

QUARANTINE = "rejected_records"
QUARANTINE_SCHEMA = "table_name string, reason string, record string, batch int"


def reject_reason(table: str):
    """Why a rejected record of ``table`` does not fit: its number of fields or the type of a value."""
    fields = ", ".join(f"`{c}` string" for c in SCHEMAS[table].names)
    parsed = F.from_csv(F.col(REJECTED), f"{fields}, `{REJECTED}` string", {"escape": '"', "columnNameOfCorruptRecord": REJECTED})
    return F.when(parsed[REJECTED].isNotNull(), "wrong number of fields").otherwise("value of another type")


def new_reviews(reviews: DataFrame, known: DataFrame) -> DataFrame:
    """The first record of each review id that ``known`` lacks; ``reviews`` has ``_file`` and ``_row``.

    The first records are found on ids and places alone, so long messages are not sorted.
    """
    first = reviews.groupBy("review_id").agg(F.min(F.struct("_file", "_row")).alias("at")).select("review_id", "at._row")
    fresh = first.join(known.select("review_id"), "review_id", "left_anti").select("_row")
    return reviews.join(fresh, "_row", "left_semi")


def import_csv(spark: SparkSession, files: dict[str, str], target: str, batch: int = 0) -> DataFrame:
    """Add the CSV files of each table (``files``: table to path) to the stored tables under ``target``.

    Every import has its own ``batch`` number, later files a larger one. An
    import that is repeated replaces its own rows and rejected records, also
    when a corrected or empty file brings none, and rows of other batches stay. Malformed records go whole to the table ``rejected_records`` with
    their table and the reason. Reviews keep the first record per id over all
    batches up to this one, and category keys lose leading byte-order marks.

    Returns, for each table, the records in its files and how many of them were
    loaded, rejected and dropped as repeated reviews.
    """
    counts, rejected = [], []
    for table, path in files.items():
        columns, place = SCHEMAS[table].names, join_path(target, table)
        records = stored(read_csv(spark, path, table).withColumns(
            {"_file": F.col("_metadata.file_path"), "_row": F.monotonically_increasing_id()}))
        bad, good = records.where(F.col(REJECTED).isNotNull()), records.where(F.col(REJECTED).isNull())
        rejected.append(bad.select(F.lit(table).alias("table_name"), reject_reason(table).alias("reason"),
                                   F.col(REJECTED).alias("record")))
        if table == "order_reviews":
            good = new_reviews(good, read_batches(spark, place, "review_id string, batch int").where(F.col("batch") < batch))
        elif table == "category_translation":
            good = clean_category_keys(good)
        append_batch(good.select(*columns), place, batch)
        loaded = read_batches(spark, place, "batch int").where(F.col("batch") == batch).agg(F.count("*")).scalar()
        repeated = F.col("file_rows") - F.col("rejected_rows") - F.col("loaded_rows") if table == "order_reviews" else F.lit(0)
        counts.append(records.agg(F.count("*").alias("file_rows"), F.count(REJECTED).alias("rejected_rows"))
                      .withColumn("loaded_rows", loaded)
                      .select(F.lit(table).alias("table_name"), "file_rows", "loaded_rows", "rejected_rows",
                              repeated.cast("bigint").alias("duplicate_rows")))
    append_batch(reduce(DataFrame.union, rejected), join_path(target, QUARANTINE), batch)
    return reduce(DataFrame.union, counts)


def rejected_records(spark: SparkSession, target: str) -> DataFrame:
    """Records that imports into ``target`` set aside, with table, reason and batch."""
    return read_batches(spark, join_path(target, QUARANTINE), QUARANTINE_SCHEMA)

"""Streaming ingestion of review records, first record per review id.

Each micro-batch stores its first record per id, with the record's file and
row, under ``batch=<id>``; it reads nothing that earlier batches stored, so its
cost follows the batch alone. Readers take the first record per id over all
batches by file name and row. The order in which files arrive therefore does
not matter. A batch that is replayed after a failure replaces only its own
rows, so stopping and restarting never loses or doubles one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.sources import io
from orderscope.sources.cleaning import REVIEW_COLUMNS, first_per_key, with_stored_order
from orderscope.sources.tables import SCHEMAS, table_path

POSITION = ["_file", "_row"]
ARRIVALS_SCHEMA = T.StructType([*SCHEMAS["order_reviews"].fields, T.StructField("_file", T.StringType()),
                                T.StructField("_row", T.LongType()), T.StructField("batch", T.LongType())])


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table stored as ``<folder>/<name>.parquet``.

    A table stored as a folder of part files is watched directly; a table
    stored as a single file is watched through its folder with a file-name
    filter, so new files can arrive next to it.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def first_records_batch(arrivals: str):
    """foreachBatch function storing the first record per review id of one micro-batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        io.append_batch(first_per_key(batch, "review_id", POSITION, [*REVIEW_COLUMNS, *POSITION]), arrivals, epoch)

    return handle


def review_stream_dedup(spark: SparkSession, source_folder: str, arrivals: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available review files, then return the review table."""
    stream = with_stored_order(stream_table(spark, source_folder, "order_reviews", max_files_per_trigger)
                               .filter(F.col("review_id").isNotNull()))
    query = (stream.writeStream.foreachBatch(first_records_batch(arrivals))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_review_table(spark, arrivals)


def read_review_table(spark: SparkSession, arrivals: str) -> DataFrame:
    """One row per review id: the first of all records stored so far."""
    return first_per_key(io.read_batches(spark, arrivals, ARRIVALS_SCHEMA), "review_id", POSITION, list(REVIEW_COLUMNS))

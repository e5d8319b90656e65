"""Loading raw files into typed tables and writing results.

Every writer replaces earlier contents at its target (overwrite), so a rerun,
or a rerun after a stop part-way, leaves the same tables.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderscope.functions.core import month_label
from orderscope.sources.cleaning import clean_category_keys, dedupe_reviews
from orderscope.sources.tables import MARKETPLACE_TABLES, SCHEMAS, read_table


def join_path(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def shared_root(spark: SparkSession) -> str:
    """The shared output folder: ``spark.checkpoint.dir``.

    When it is unset on a local session (tests, a laptop), a fresh folder is
    made and registered as the checkpoint folder; a cluster must set it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="orderscope-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def stored(df: DataFrame) -> DataFrame:
    """``df`` read back from a new folder of the shared folder, so that steps reading it often compute it once."""
    path = join_path(shared_root(df.sparkSession), "orderscope", "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_batch(df: DataFrame, path: str, batch: int) -> None:
    """Store the rows of one batch. A batch that is repeated replaces its own rows, also when it has none any more."""
    df.write.mode("overwrite").parquet(join_path(path, f"batch={batch}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows that stream batches have stored at ``path``; none if no batch has run yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Holds the text of a CSV record that does not fit its table; NULL for a good record.
REJECTED = "_rejected"


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read raw CSV files of one table: header row, comma-separated, double-quoted fields.

    Columns bind by position to the declared schema and empty fields are NULL.
    A record with a wrong number of fields, or with a value that is not of its
    column's type, comes back whole in ``_rejected``. Quoted values keep their
    line breaks, so a file is read by one task; large tables come as many files.
    Records end in LF, those of review files in CRLF.
    """
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField(REJECTED, T.StringType())])
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("lineSep", "\r\n" if table == "order_reviews" else "\n")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", REJECTED)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier contents."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def load_tables(spark: SparkSession, source: str, target: str, tables: tuple[str, ...] = MARKETPLACE_TABLES) -> DataFrame:
    """Store the marketplace tables of ``source`` as typed Parquet tables under ``target``.

    Reviews keep their first record per id in stored order and category keys
    lose leading byte-order marks; every other row is kept as it is. Returns
    the rows stored per table, counted from the stored tables.
    """
    for name in tables:
        df = read_table(spark, source, name)
        if name == "order_reviews":
            df = dedupe_reviews(df)
        elif name == "category_translation":
            df = clean_category_keys(df)
        write_table(df, join_path(target, name))
    return stored_row_counts(spark, target, tables)


def stored_row_counts(spark: SparkSession, target: str, tables: tuple[str, ...] = MARKETPLACE_TABLES) -> DataFrame:
    parts = [spark.read.schema(SCHEMAS[name]).parquet(join_path(target, name))
             .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name in tables]
    return reduce(DataFrame.unionByName, parts)


ORDER_MONTH = "order_month"


def partition_orders_by_month(orders: DataFrame, target: str, files_per_month_hint: int | None = None) -> None:
    """Rewrite orders split into ``order_month=yyyy-MM`` folders, sorted by status and time.

    Range partitioning on (month, status, purchase time) spreads a busy month
    over several tasks while keeping each file sorted, so month, status and
    time filters skip most files and row groups. Orders without a purchase
    time go to the NULL month. Without a hint, adaptive execution joins small
    ranges, so the number of files follows the size of the table.
    """
    keys = [ORDER_MONTH, "order_status", "order_purchase_timestamp"]
    laid = orders.withColumn(ORDER_MONTH, month_label("order_purchase_timestamp"))
    parts = [files_per_month_hint] if files_per_month_hint else []
    laid = laid.repartitionByRange(*parts, *keys).sortWithinPartitions(*keys)
    write_table(laid, target, (ORDER_MONTH,))


def read_partitioned_orders(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType(SCHEMAS["order_headers"].fields + [T.StructField(ORDER_MONTH, T.StringType(), True)])
    return spark.read.schema(schema).option("basePath", target).parquet(target)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing any earlier export."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


POINTER = "_current"
POINTER_SCHEMA = "run_id string, published_at long"


def publish_tables(spark: SparkSession, target: str, tables: dict[str, DataFrame]) -> str:
    """Write a set of tables as one new version and then point readers at it.

    All tables go to ``<target>/run=<id>/<name>`` first; a row naming the run
    is added to a small pointer table only after every write succeeded.
    Readers of :func:`read_published` follow the newest row, so they see
    either the old set or the new one, never a mix, and a stop at any moment
    leaves the old set readable. Earlier runs stay until their owner removes them.
    """
    run_id = uuid.uuid4().hex
    for name, df in tables.items():
        write_table(df, join_path(target, f"run={run_id}", name))
    pointer = spark.createDataFrame([(run_id, time.time_ns())], POINTER_SCHEMA).coalesce(1)
    pointer.write.mode("append").parquet(join_path(target, POINTER))
    return run_id


def current_run(spark: SparkSession, target: str) -> str | None:
    published = read_batches(spark, join_path(target, POINTER), POINTER_SCHEMA)
    return published.agg(F.max_by("run_id", "published_at")).first()[0]


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    run_id = current_run(spark, target)
    if run_id is None:
        raise FileNotFoundError(f"no published tables under {target}")
    return spark.read.parquet(join_path(target, f"run={run_id}", name))

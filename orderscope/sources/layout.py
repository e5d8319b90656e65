"""Stored tables in which a key is found without reading the rest.

Rows are dealt to buckets by a key and sorted by it inside each file. A lookup
by the key opens one bucket and, thanks to page statistics, few of its pages.
Other columns get Bloom filters, which tell for each row group whether a value
can be in it. Tables with the same key and number of buckets join without
moving rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_BUCKET = 1_000_000
ROW_GROUP_BYTES = 8 << 20


def bucket_count(rows: int, least: int = 8, most: int = 100_000) -> int:
    return min(most, max(least, -(-rows // ROWS_PER_BUCKET)))


def write_bucketed(df: DataFrame, path: str, table: str, key: str, buckets: int, look_up: tuple[str, ...] = (),
                   row_group_bytes: int = ROW_GROUP_BYTES) -> DataFrame:
    """Write ``df`` to the new folder ``path`` as catalog table ``table`` and return the table.

    One file per bucket of ``key``, sorted by it. ``look_up`` names further
    columns that rows are looked up by; they and the key get Bloom filters.
    """
    writer = (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
              .option("path", path).option("parquet.block.size", row_group_bytes))
    for column in (key, *look_up):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.saveAsTable(table)
    return df.sparkSession.table(table)

"""Spark session settings suited to the workloads in this library."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "orderscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew handling on.

    Adaptive query execution coalesces small shuffle partitions, turns joins
    into broadcast joins once the runtime size of a side is known, and splits
    skewed join partitions, which matters because one seller or one state can
    hold a large share of all rows.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()

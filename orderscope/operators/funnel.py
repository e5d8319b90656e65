"""Order status funnel and stage-to-stage conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderscope.functions.core import exact_ratio, pct, round_half_up

# Funnel order of the statuses; any other status sorts before them.
FUNNEL_STAGES = ("approved", "invoiced", "processing", "shipped", "delivered", "canceled", "unavailable")
CONVERSION_STAGES = ("approved", "shipped", "delivered")


def status_funnel(orders: DataFrame, stages: tuple[str, ...] = FUNNEL_STAGES) -> DataFrame:
    """Orders per status in funnel order, with shares of all orders."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    position = F.array_position(F.array(*[F.lit(s) for s in stages]), F.col("order_status"))
    return (counts.select(
        "order_status", "order_count", pct("order_count", total).alias("pct"),
        F.when(F.col("order_status").isNotNull(), position.cast("int")).alias("stage_position"))
        .orderBy(F.asc_nulls_first("stage_position"), F.asc_nulls_first("order_status")))


def stage_conversion(orders: DataFrame, stages: tuple[str, ...] = CONVERSION_STAGES,
                     cumulative: bool = False) -> DataFrame:
    """Conversion between consecutive stages from counts of current status.

    By default a stage counts the orders whose current status equals it, so a
    rate can exceed 100. ``cumulative=True`` counts orders that reached the
    stage or a later one instead. A stage without orders counts 0, and a zero
    denominator gives a rate of 0.
    """
    spark: SparkSession = orders.sparkSession
    stage_table = spark.createDataFrame([(i, s) for i, s in enumerate(stages)], "idx int, stage string")
    counts = (orders.filter(F.col("order_status").isin(*stages))
              .groupBy(F.col("order_status").alias("stage")).agg(F.count(F.lit(1)).alias("cnt")))
    # Both sides have one row per stage, so the join is bounded by len(stages).
    per_stage = F.broadcast(stage_table).join(counts, "stage", "left").fillna(0, ["cnt"])
    w = Window.orderBy("idx")
    if cumulative:
        per_stage = per_stage.withColumn(
            "cnt", F.sum("cnt").over(w.rowsBetween(0, Window.unboundedFollowing)))
    pairs = per_stage.select(
        F.col("stage").alias("from_stage"), F.lead("stage").over(w).alias("to_stage"),
        F.col("cnt").cast("bigint").alias("from_count"), F.lead("cnt").over(w).cast("bigint").alias("to_count"))
    return (pairs.filter(F.col("to_stage").isNotNull()).select(
        "from_stage", "to_stage", "from_count", "to_count",
        F.coalesce(round_half_up(exact_ratio("to_count", "from_count", 100), 2), F.lit(0.0)).alias("rate_pct")))


STATUS_FUNNEL_SQL = """
WITH c AS (SELECT order_status, count(*)::BIGINT AS n FROM order_headers GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT order_status, n AS order_count, ((2 * n * 10000 + total) // (2 * total))::DOUBLE / 100 AS pct,
       CASE WHEN order_status IS NULL THEN NULL
            ELSE coalesce(list_position(['approved', 'invoiced', 'processing', 'shipped', 'delivered',
                                          'canceled', 'unavailable'], order_status), 0) END::INTEGER
           AS stage_position
FROM c, t ORDER BY stage_position NULLS FIRST
"""

STAGE_CONVERSION_SQL = """
WITH s AS (SELECT * FROM (VALUES (0, 'approved'), (1, 'shipped'), (2, 'delivered')) v(idx, stage)),
c AS (SELECT s.idx, s.stage, count(o.order_id)::BIGINT AS n
      FROM s LEFT JOIN order_headers o ON o.order_status = s.stage GROUP BY 1, 2)
SELECT a.stage AS from_stage, b.stage AS to_stage, a.n AS from_count, b.n AS to_count,
       CASE WHEN a.n = 0 THEN 0.0 ELSE ((2 * b.n * 10000 + a.n) // (2 * a.n))::DOUBLE / 100 END AS rate_pct
FROM c a JOIN c b ON b.idx = a.idx + 1
"""

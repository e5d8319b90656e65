"""Segments of the quasi-experiment tested side by side.

With many segments, some differ by chance. P-values are therefore adjusted
together so that the expected share of false finds among the significant
segments stays below 5% (Benjamini and Hochberg's step-up procedure).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderscope.operators.experiments import arm_counts


def fisher_exact(x_t: int, n_t: int, x_c: int, n_c: int) -> float:
    """Two-sided exact test: chance of a table with these margins that is no likelier than this one.

    Tables further than 40 standard deviations from the expected one have no
    chance that a double can hold, so they are left out.
    """
    hits, total = x_t + x_c, n_t + n_c
    low, high = max(0, hits - n_c), min(hits, n_t)
    mean = hits * n_t / total
    spread = 40 * (mean * (n_c / total) * (total - hits) / max(total - 1, 1)) ** 0.5 + 40
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    if not low <= x_t <= high:
        return 0.0
    k = np.arange(low, high, dtype=float)
    steps = np.log(hits - k) + np.log(n_t - k) - np.log(k + 1) - np.log(n_c - hits + k + 1)
    chance = np.concatenate(([0.0], np.cumsum(steps)))
    chance = np.exp(chance - chance.max())
    return float(min(1.0, chance[chance <= chance[x_t - low] * (1 + 1e-7)].sum() / chance.sum()))


@F.pandas_udf(T.DoubleType())
def fisher_p(x_t: pd.Series, n_t: pd.Series, x_c: pd.Series, n_c: pd.Series) -> pd.Series:
    return pd.Series([fisher_exact(*row) for row in zip(x_t, n_t, x_c, n_c)], dtype=float)


def adjusted_p(p: str | Column) -> Column:
    """P-values of all rows together, adjusted for the number of rows; meant for one row per segment."""
    everyone, order = Window.partitionBy(), Window.orderBy(p)
    at_most = F.least(F.lit(1.0), F.col("_p") * F.count("*").over(everyone) / F.col("_rank"))
    return F.min(at_most).over(order.rangeBetween(0, Window.unboundedFollowing))


def segment_rows(table: DataFrame) -> DataFrame:
    """Every buyer in an arm once for each segment: state, categories of the first order, and its value."""
    value = F.col("first_order_value")
    band = (F.when(value < 20, None).when(value < 50, "20-50").when(value < 100, "50-100").when(value < 200, "100-200")
            .when(value <= 2000, "200-2000"))

    def segment(dimension: str, name: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), name.alias("segment"))

    categories = F.transform(F.coalesce(F.split("categories", ","), F.array().cast("array<string>")), lambda c: segment("category", c))
    found = F.concat(F.array(segment("state", F.col("customer_state")), segment("value", band)), categories)
    return (table.where(F.col("experiment_group").isNotNull()).select("experiment_group", "has_repeat", F.explode(found).alias("s"))
            .select("experiment_group", "has_repeat", "s.dimension", "s.segment").where("segment is not null"))


def sensitive_segments(table: DataFrame) -> DataFrame:
    """Repeat rates of the arms in each segment with buyers in both, with exact and adjusted p-values."""
    rows = segment_rows(table)
    counts = (rows.groupBy("dimension", "segment").agg(*[c.alias(name) for name, c in arm_counts(rows).items()])
              .where("n_t > 0 and n_c > 0").withColumn("_p", fisher_p("x_t", "n_t", "x_c", "n_c")))
    ranked = counts.withColumn("_rank", F.row_number().over(Window.orderBy("_p", "dimension", "segment")))
    last_of_equals = ranked.withColumn("_rank", F.max("_rank").over(Window.partitionBy("_p")))
    gap = (F.col("x_t") / F.col("n_t") - F.col("x_c") / F.col("n_c")) * 100
    return (last_of_equals.withColumn("adjusted_p", adjusted_p("_p"))
            .select("dimension", "segment", "n_t", "n_c", gap.alias("diff_pp"), F.col("_p").alias("p_value"), "adjusted_p",
                    (F.col("adjusted_p") < 0.05).alias("significant")))

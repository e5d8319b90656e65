"""How certain a difference in spend is, by resampling buyers.

In every redraw each buyer counts a Poisson-distributed number of times with
mean 1. Buyers of an arm who spent the same amount count as often together as
one Poisson draw with their number as mean, so one draw serves them all, and
those who never came back cost nothing. Draws are seeded by arm and amount:
the result depends neither on the order nor on the partitioning of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.operators.experiments import arm_counts


def redraw(batches: Iterator[pa.RecordBatch], redraws: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Buyers and cents of both arms in every redraw, summed over the amounts of one task."""
    sums = np.zeros((2, 2, redraws), np.int64)
    for batch in batches:
        for arm, cents, buyers in zip(*(c.to_pylist() for c in batch.columns)):
            drawn = np.random.default_rng([seed, arm, cents]).poisson(buyers, redraws)
            sums[arm] += drawn, drawn * cents
    columns = [np.arange(redraws), *sums.reshape(4, redraws)]
    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["redraw", "buyers_c", "cents_c", "buyers_t", "cents_t"])


def later_spend_interval(table: DataFrame, redraws: int = 4000, share: float = 0.95, seed: int = 1) -> DataFrame:
    """Mean later spend of the arms, their difference and its bootstrap interval, in one row.

    Buyers who never returned count with 0. An empty arm gives NULL for its
    mean and for everything derived from it.
    """
    arms = table.where(F.col("experiment_group").isNotNull())
    treated = F.col("experiment_group") == "treatment"
    counts = arm_counts(arms)
    means = [F.avg(F.when(c, F.col("repeat_gmv").cast("double"))).alias(name) for c, name in ((treated, "treatment_spend"), (~treated, "control_spend"))]
    observed = arms.agg(counts["n_t"].alias("n_t"), counts["n_c"].alias("n_c"), *means)
    amounts = arms.groupBy(treated.cast("int").alias("arm"), (F.col("repeat_gmv") * 100).cast("long").alias("cents")).agg(F.count("*").alias("buyers"))
    drawn = amounts.mapInArrow(lambda b: redraw(b, redraws, seed), "redraw long, buyers_c long, cents_c long, buyers_t long, cents_t long")
    sums = drawn.groupBy("redraw").agg(*[F.sum(c).alias(c) for c in drawn.columns[1:]]).where("buyers_t > 0 and buyers_c > 0")
    gap = (F.col("cents_t") / F.col("buyers_t") - F.col("cents_c") / F.col("buyers_c")) / 100
    ends = sums.agg(F.percentile(gap, [(1 - share) / 2, (1 + share) / 2]).alias("ends"))
    return observed.crossJoin(ends).select("n_t", "n_c", "treatment_spend", "control_spend", (F.col("treatment_spend") - F.col("control_spend")).alias("diff"),
                                           F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))

"""Forecasts that add up."""

import pytest
from pyspark.sql import functions as F

from orderscope.operators import coherent
from orderscope.plans import jobs


def test_gap_is_shared_by_size(spark):
    rows = [("all", 1, 120.0), ("SP", 1, 60.0), ("RJ", 1, 40.0), ("AM", 1, 0.0), ("all", 2, 0.0), ("SP", 2, 0.0)]
    df = coherent.reconcile(spark.createDataFrame(rows, "area string, ds int, yhat double"), ["ds"], "yhat", "new")
    got = {(r.area, r.ds): r.new for r in df.collect()}
    gap = 20 / 220
    assert got == pytest.approx({("all", 1): 120 - 120 * gap, ("SP", 1): 60 + 60 * gap, ("RJ", 1): 40 + 40 * gap, ("AM", 1): 0, ("all", 2): 0, ("SP", 2): 0})


def test_states_add_up_to_the_marketplace(spark, sf001):
    rows = jobs.coherent_forecast_job(spark, sf001).cache()
    sums = rows.groupBy("ds").agg(F.sum(F.when(F.col("area") != "all", F.col("forecast"))).alias("parts"),
                                  F.sum(F.when(F.col("area") == "all", F.col("forecast"))).alias("whole")).collect()
    assert len(sums) == 3 and all(r.parts == pytest.approx(r.whole) for r in sums)
    assert rows.where("error_before is null or error_after is null").count() == 0

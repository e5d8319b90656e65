"""Logistic fits and the matched comparison."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderscope.operators import delivery, logistic, matching
from orderscope.plans import jobs, queries
from orderscope.sources.tables import read_tables


def test_fit_is_the_minimum(spark, sf001):
    """At the minimum the slope of the penalised loss is zero in every direction."""
    got = {r.factor: r for r in queries.low_rating_drivers(spark, sf001).collect()}
    facts = delivery.review_facts(read_tables(spark, sf001)).where("price is not null and freight_ratio is not null").toPandas()
    x = facts[list(logistic.DRIVERS)].astype(float)
    assert [got[c].unit for c in x] == pytest.approx(x.std(ddof=0).tolist())
    x, low = ((x - x.mean()) / x.std(ddof=0)).to_numpy(), (facts["review_score"] <= 3).to_numpy(float)
    effects = np.log([got[c].odds_ratio for c in logistic.DRIVERS])
    at = -3.0
    for _ in range(60):  # the intercept that fits these effects
        p = 1 / (1 + np.exp(-(at + x @ effects)))
        at -= (p - low).mean() / (p * (1 - p)).mean()
    assert np.abs(((p - low)[:, None] * x).mean(axis=0) + 2 * 0.005 * effects).max() < 1e-7


def test_fit_without_both_outcomes(spark):
    schema = "review_score int, delivery_delay int, freight_ratio double, price double"
    one = spark.createDataFrame([(5, 1, 2.0, 3.0)], schema)
    assert [(r.unit, r.odds_ratio) for r in logistic.low_rating_drivers(one).collect()] == [(0.0, None)] * 3
    assert [(r.unit, r.odds_ratio) for r in logistic.low_rating_drivers(one.limit(0)).collect()] == [(None, None)] * 3
    constant = spark.createDataFrame([(5, 1, 2.0, 3.0), (1, 1, 2.0, 3.0), (1, 1, 2.0, 3.0)], schema)
    assert all(r.odds_ratio == pytest.approx(1) for r in logistic.low_rating_drivers(constant).collect())


def _buyers(spark, n=8000):
    """Made-up buyers: state and order value drive both the first order's quality and later orders, quality does nothing."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        state, value = rng.choice(["SP", "RJ", "AM", None]), math.exp(rng.gauss(4.5, 0.7))
        pull = {"SP": 1.2, "RJ": 0.3}.get(state, -1.0) + 0.8 * (math.log(value) - 4.5)
        group = "treatment" if rng.random() < 1 / (1 + math.exp(-pull)) else "control"
        rows.append((f"b{i}", rng.choice([group, group, None]), rng.random() < 1 / (1 + math.exp(0.5 - 1.2 * pull)), 1.0, state, value))
    return spark.createDataFrame(rows, "customer_unique_id string, experiment_group string, has_repeat boolean, repeat_gmv double, "
                                       "customer_state string, first_order_value double")


def test_matching_removes_a_planted_confounder(spark):
    buyers, covariates = matching.with_covariates(_buyers(spark))
    buyers = matching.with_propensity(buyers, covariates).cache()
    pairs = matching.matched_pairs(buyers).cache()
    spread = buyers.agg(F.stddev_pop("propensity")).first()[0]
    gap = F.abs(F.col("treatment_propensity") - F.col("control_propensity"))
    assert pairs.agg(F.max(gap)).first()[0] < 0.2 * spread
    used = [b for r in pairs.collect() for b in (r.treatment_buyer, r.control_buyer)]
    assert len(used) == len(set(used)) > 2000
    raw, matched = matching.compare_arms(buyers, pairs, covariates).collect()
    assert raw.diff_pp > 15 and raw.largest_gap_sd > 0.5 and raw.p_value < 1e-6
    assert abs(matched.diff_pp) < 4 and matched.largest_gap_sd < 0.1 and matched.p_value > 0.01
    assert matched.n_t == matched.n_c == pairs.count()


def test_numbering_is_gapless_for_a_hot_key(spark):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("b"), F.when(F.col("id") % 50 > 0, 0).otherwise(F.col("id")).alias("k"))
    for r in matching.numbered(rows, "k", "b").groupBy("k").agg(F.collect_set("nth").alias("found"), F.count("*").alias("n")).collect():
        assert sorted(r.found) == list(range(r.n))


def test_job_with_and_without_buyers_in_an_arm(spark, sf001, odd):
    for folder in (sf001, odd):
        raw, matched = jobs.matched_experiment_job(spark, folder).collect()
        assert (raw["sample"], matched["sample"]) == ("all", "matched") and matched.n_t == matched.n_c <= min(raw.n_t, raw.n_c)
    nobody = matching.with_covariates(_buyers(spark, 40).where("experiment_group is null"))
    pairs = matching.matched_pairs(matching.with_propensity(*nobody))
    assert pairs.count() == 0

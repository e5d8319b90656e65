"""Quantiles, buyer summaries, many segments at once, resampled intervals and cross-selling."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderscope.operators import basket, bootstrap, quantiles, subgroups
from orderscope.plans import jobs, queries
from tests.helpers import compare, duck_connection


def test_quantiles_equal_percentile(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0.0, rng.gauss(0, 1), 10 ** rng.uniform(-9, 9), 7.5]), rng.choice([None, 1, 1, 2, 90])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a double, b int")
    wanted = [(c, p) for c in "ab" for p in (0.0, 0.01, 0.37, 0.5, 0.95, 1.0)]
    want = df.agg(*[F.percentile(F.col(c).cast("double"), F.lit(p)) for c, p in wanted]).first()
    assert quantiles.exact_quantiles(df, wanted, parts=8) == pytest.approx(list(want), rel=1e-12)
    assert quantiles.exact_quantiles(df.where("b is null"), [("b", 0.5)]) == [None]
    assert quantiles.exact_quantiles(spark.createDataFrame([(-1.7e308,), (1.7e308,), (0.0,)], "a double"), [("a", 0.5)]) == [0.0]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_active_buyers_are_near_the_exact_counts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = {tuple(r)[:4]: r.buyers for r in jobs.active_buyers(spark, folder).collect()}
    exact = duck_connection(folder).execute("""
        WITH v AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS m, customer_state AS s, customer_unique_id AS b
                   FROM order_headers JOIN customer_records USING (customer_id)
                   WHERE order_status IN ('delivered', 'shipped') AND order_purchase_timestamp IS NOT NULL),
        m AS (SELECT DISTINCT m FROM v), spans AS (SELECT x.m AS a, y.m AS z FROM m x JOIN m y ON x.m <= y.m)
        SELECT 'all', NULL, a, z, count(DISTINCT b) FROM v JOIN spans ON m BETWEEN a AND z GROUP BY 3, 4
        UNION ALL SELECT 'state', s, a, z, count(DISTINCT b) FROM v JOIN spans ON m BETWEEN a AND z GROUP BY 2, 3, 4""").fetchall()
    assert len(got) == len(exact) > 300
    for *span, n in exact:
        assert abs(got[tuple(span)] - n) <= max(1, 0.05 * n), span


def test_fisher_by_counting_tables():
    for x_t, n_t, x_c, n_c in [(3, 10, 0, 12), (0, 5, 0, 9), (5, 5, 0, 5), (1, 40, 9, 60), (10, 10, 4, 4), (7, 300, 22, 310)]:
        def ways(k):
            return math.comb(n_t, k) * math.comb(n_c, x_t + x_c - k)
        tables = [ways(k) for k in range(max(0, x_t + x_c - n_c), min(n_t, x_t + x_c) + 1)]
        want = sum(w for w in tables if w <= ways(x_t)) / sum(tables)
        assert subgroups.fisher_exact(x_t, n_t, x_c, n_c) == pytest.approx(want, rel=1e-9)
    assert subgroups.fisher_exact(10 ** 6, 2 * 10 ** 6, 0, 2 * 10 ** 6) == 0


def _segments(spark, effect):
    """Made-up buyers in 40 states; a good first order raises the repeat rate in state s0 alone, by ``effect``."""
    rng, rows = random.Random(9), []
    for i in range(40000):
        group, state = rng.choice(["treatment", "control"]), f"s{i % 40}"
        rate = 0.1 + effect * (state == "s0" and group == "treatment")
        rows.append((group, rng.random() < rate, state, rng.choice([None, "toys", "toys,books"]), 10.0 + i % 2100))
    return spark.createDataFrame(rows, "experiment_group string, has_repeat boolean, customer_state string, categories string, first_order_value double")


def test_only_a_planted_effect_is_significant(spark):
    assert subgroups.sensitive_segments(_segments(spark, 0.0)).where("significant").count() == 0
    rows = subgroups.sensitive_segments(_segments(spark, 0.2)).collect()
    assert [(r.dimension, r.segment) for r in rows if r.significant] == [("state", "s0")]
    assert {r.segment for r in rows if r.dimension != "state"} == {"toys", "books", "20-50", "50-100", "100-200", "200-2000"}
    p = sorted(r.p_value for r in rows)
    for r in rows:
        own = max(i for i, x in enumerate(p, 1) if x == r.p_value)
        assert r.adjusted_p == pytest.approx(min(1, *(x * len(p) / j for j, x in enumerate(p, 1) if j >= own)))


def test_interval_of_later_spend(spark):
    rng = np.random.default_rng(6)
    spend = {"treatment": np.where(rng.random(900) < 0.2, rng.integers(1, 90, 900), 0), "control": np.where(rng.random(700) < 0.1, rng.integers(1, 90, 700), 0)}
    rows = [(g, float(x)) for g, xs in spend.items() for x in xs] + [(None, 5.0)]
    df = (spark.createDataFrame(rows, "experiment_group string, repeat_gmv double")
          .select("experiment_group", F.col("repeat_gmv").cast("decimal(20,2)").alias("repeat_gmv"), (F.col("repeat_gmv") > 0).alias("has_repeat")))
    r = bootstrap.later_spend_interval(df).first()
    t, c = spend["treatment"], spend["control"]
    assert (r.n_t, r.n_c) == (900, 700) and r.diff == pytest.approx(t.mean() - c.mean())
    k = [rng.poisson(1, (8000, len(x))) for x in (t, c)]
    redrawn = k[0] @ t / k[0].sum(axis=1) - k[1] @ c / k[1].sum(axis=1)
    q = np.quantile(redrawn, [0.01, 0.05, 0.95, 0.99])
    assert q[0] < r.low < q[1] and q[2] < r.high < q[3]
    assert tuple(bootstrap.later_spend_interval(df.repartition(7)).first()) == tuple(r)
    nobody = bootstrap.later_spend_interval(df.withColumn("repeat_gmv", F.lit(0).cast("decimal(20,2)"))).first()
    assert (nobody.diff, nobody.low, nobody.high) == (0, 0, 0)
    one_arm = bootstrap.later_spend_interval(df.where("experiment_group = 'control'")).first()
    assert one_arm.n_t == 0 and one_arm.control_spend > 0 and tuple(one_arm)[2::2] == (None,) * 3
    assert one_arm.low is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cross_selling_matches_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    compare(queries.cross_sell_categories(spark, folder), duck_connection(folder), basket.CROSS_SELL_CATEGORIES_SQL)

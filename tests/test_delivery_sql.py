"""Delivery and review queries against their reference SQL."""

import pytest

from orderscope.operators import delivery
from orderscope.plans import queries
from tests.helpers import compare, duck_connection


CASES = [
    (queries.delivery_sla_by_state, delivery.DELIVERY_SLA_BY_STATE_SQL),
    (queries.category_low_ratings, delivery.CATEGORY_LOW_RATINGS_SQL),
    (queries.review_facts, delivery.REVIEW_FACTS_SQL),
    (queries.score_vs_delivery, delivery.SCORE_VS_DELIVERY_SQL),
    (queries.delay_box_stats, delivery.DELAY_BOX_STATS_SQL),
    (queries.score_profile, delivery.SCORE_PROFILE_SQL),
    (queries.late_and_costly, delivery.LATE_AND_COSTLY_SQL),
    (queries.low_rating_baseline, delivery.LOW_RATING_BASELINE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck_connection(folder), sql)


def test_sla_example(spark):
    # Estimate 10 Jan 00:00; deliveries on the 8th, the 10th at 15:00 and the 14th.
    from datetime import datetime

    from orderscope.operators.delivery import delivery_sla

    class T:
        pass

    t = T()
    rows = [(f"o{i}", f"c{i}", "delivered", datetime(2018, 1, 1), None, None, d, datetime(2018, 1, 10))
            for i, d in enumerate([datetime(2018, 1, 8), datetime(2018, 1, 10, 15), datetime(2018, 1, 14)])]
    from orderscope.sources.tables import SCHEMAS
    t.order_headers = spark.createDataFrame(rows, SCHEMAS["order_headers"])
    t.customer_records = spark.createDataFrame([(f"c{i}", f"u{i}", "01001", "x", "SP") for i in range(3)],
                                               SCHEMAS["customer_records"])
    r = delivery_sla(t).collect()[0]
    assert (r.delayed_orders, r.delay_rate_pct, r.avg_delay_days, r.avg_positive_delay_days) == (2, 66.67, 0.7, 1.3)


def test_box_stats_example(spark):
    facts = spark.createDataFrame([(1, d) for d in (1, 2, 3, 4, 100)], "review_score int, delivery_delay int")
    r = delivery.delay_box_stats(facts).collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high) == (2.0, 3.0, 4.0, 1.0, 4.0)


def test_low_rating_baseline_example(spark):
    # Four rows: two late with high freight (one low score), two on time (one low score, one NULL ratio).
    facts = spark.createDataFrame(
        [(1, 3, 40.0), (5, 2, 31.0), (2, -4, 10.0), (4, -1, None)],
        "review_score int, delivery_delay int, freight_ratio double")
    r = delivery.low_rating_baseline(facts).collect()[0]
    assert (r.n, r.low_rating_rate_pct, r.flagged_n, r.flagged_low_rating_rate_pct, r.rate_ratio) == (
        4, 50.0, 2, 50.0, 1.0)
    empty = delivery.low_rating_baseline(facts.limit(0)).collect()[0]
    assert (empty.n, empty.low_rating_rate_pct, empty.rate_ratio) == (0, None, None)

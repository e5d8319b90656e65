"""Seller, route, category, review and cohort-revenue reports against their reference SQL."""

import pytest

from orderscope.operators import cohorts, delivery, quality, sellers
from orderscope.plans import queries
from tests.helpers import compare, duck_connection

CASES = [
    (queries.seller_scorecard, sellers.SELLER_SCORECARD_SQL),
    (queries.freight_by_route, sellers.FREIGHT_BY_ROUTE_SQL),
    (queries.payment_reconciliation, quality.PAYMENT_RECONCILIATION_SQL),
    (queries.category_delivery_sla, delivery.CATEGORY_DELIVERY_SLA_SQL),
    (queries.monthly_low_rating_rate, delivery.MONTHLY_LOW_RATING_RATE_SQL),
    (queries.cohort_revenue_retention, cohorts.COHORT_REVENUE_RETENTION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck_connection(folder), sql)


def test_payment_differences_add_up(spark, data_root):
    con = duck_connection(f"{data_root}/odd")
    total, = con.execute("""SELECT (SELECT sum(payment_value) FROM order_payments)
                            - (SELECT sum(coalesce(price, 0) + coalesce(freight_value, 0)) FROM order_items)""").fetchone()
    rows = queries.payment_reconciliation(spark, f"{data_root}/odd").collect()
    assert sum(r.difference for r in rows) == total


def test_great_circle_of_a_quarter_turn(spark):
    places = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0), (0.0, 0.0, None, None)], "a double, b double, c double, d double")
    quarter, unknown = (r[0] for r in places.select(sellers.great_circle_km("a", "b", "c", "d")).collect())
    assert quarter == pytest.approx(6371 * 3.141592653589793 / 2) and unknown is None

"""Funnel, cohort and buyer-value queries against reference SQL and hand-worked cases."""

from datetime import datetime

import pytest

from orderscope.operators import cohorts, funnel, rfm
from orderscope.plans import queries
from tests.helpers import compare, duck_connection

CASES = [
    (queries.status_funnel, funnel.STATUS_FUNNEL_SQL),
    (queries.stage_conversion, funnel.STAGE_CONVERSION_SQL),
    (queries.cohort_activity, cohorts.COHORT_ACTIVITY_SQL),
    (queries.cohort_counts, cohorts.COHORT_COUNTS_SQL),
    (queries.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    (queries.cohort_kpis, cohorts.COHORT_KPIS_SQL),
    (queries.buyer_rfm, rfm.BUYER_RFM_SQL),
    (queries.rfm_summary, rfm.RFM_SUMMARY_SQL),
    (queries.repeat_buyer_split, rfm.REPEAT_BUYER_SPLIT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck_connection(folder), sql)


def test_stage_conversion_example(spark):
    orders = spark.createDataFrame([("approved",)] * 2 + [("shipped",)] * 4 + [("delivered",)] * 20,
                                   "order_status string")
    got = {r.from_stage: r.rate_pct for r in funnel.stage_conversion(orders).collect()}
    assert got == {"approved": 200.0, "shipped": 500.0}
    cum = {r.from_stage: r.rate_pct for r in funnel.stage_conversion(orders, cumulative=True).collect()}
    assert cum == {"approved": 92.31, "shipped": 83.33}


def test_cohort_kpis_example(spark):
    act = spark.createDataFrame(
        [("A", "2017-01", "2017-01", 0), ("A", "2017-02", "2017-01", 1), ("A", "2017-03", "2017-01", 2),
         ("B", "2017-01", "2017-01", 0), ("C", "2017-03", "2017-03", 0)],
        "customer_unique_id string, purchase_month string, cohort_month string, month_offset int")
    counts = cohorts.cohort_counts(act)
    r = cohorts.cohort_kpis(counts, cohorts.cohort_retention(counts)).collect()[0]
    assert (r.total_first_buyers, r.month1_retention, r.repeat_rate) == (3, 25.0, 40.0)


def test_quantiles_approx_rank_error(spark, sf001):
    r = rfm.buyer_rfm(__import__("orderscope").read_tables(spark, sf001))
    values = sorted(float(x.monetary) for x in r.select("monetary").collect())
    n = len(values)
    import math
    for row in rfm.rfm_quantiles_approx(r).collect():
        k = math.ceil(row.p * n)
        below = sum(1 for v in values if v <= row.value)
        above = sum(1 for v in values if v >= row.value)
        assert below >= k - 0.01 * n and above >= n - k + 1 - 0.01 * n
        assert row.value in values

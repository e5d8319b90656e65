"""Revenue, payment and quality queries against their reference SQL."""

import pytest

from orderscope.operators import quality, revenue
from orderscope.plans import queries
from tests.helpers import compare, duck_connection

CASES = [
    (queries.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    (queries.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (queries.status_distribution, quality.STATUS_DISTRIBUTION_SQL),
    (queries.order_time_range, quality.ORDER_TIME_RANGE_SQL),
    (queries.payments_per_order, quality.PAYMENTS_PER_ORDER_SQL),
    (queries.monthly_gmv, revenue.MONTHLY_GMV_SQL),
    (queries.gmv_series, revenue.GMV_SERIES_SQL),
    (queries.gmv_series_by_state, revenue.GMV_SERIES_BY_STATE_SQL),
    (queries.series_summary, revenue.SERIES_SUMMARY_SQL),
    (queries.half_period_growth, revenue.HALF_PERIOD_GROWTH_SQL),
    (queries.peak_month, revenue.PEAK_MONTH_SQL),
    (queries.state_revenue, revenue.STATE_REVENUE_SQL),
    (queries.category_revenue, revenue.CATEGORY_REVENUE_SQL),
    (queries.sku_efficiency, revenue.SKU_EFFICIENCY_SQL),
    (queries.top_n_revenue_share, revenue.TOP_N_REVENUE_SHARE_SQL),
    (queries.payment_mix, revenue.PAYMENT_MIX_SQL),
    (queries.installment_bands, revenue.INSTALLMENT_BANDS_SQL),
    (queries.year_over_year_gmv, revenue.YEAR_OVER_YEAR_GMV_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck_connection(folder), sql)

"""Order records, their stored layout, and the sales report that follows changes."""

import uuid

import pytest
from pyspark.sql import functions as F

from orderscope.plans import jobs
from orderscope.plans.sales_report import read_manifest, refresh_sales_report
from orderscope.sources.layout import write_bucketed
from orderscope.sources.tables import read_tables
from tests.helpers import duck_connection


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dossiers_hold_what_the_tables_hold(spark, folder, request):
    folder = request.getfixturevalue(folder)
    con = duck_connection(folder)
    got = {r.order_id: r for r in jobs.order_dossiers(spark, folder).collect()}
    orders = con.execute("SELECT order_id, customer_unique_id, order_status, order_purchase_timestamp FROM order_headers LEFT JOIN customer_records USING (customer_id)").fetchall()
    assert len(got) == len(orders) and all(tuple(got[o[0]])[:4] == o for o in orders)
    lists = {
        "items": "SELECT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items ORDER BY order_item_id",
        "payments": "SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments ORDER BY payment_sequential",
        "reviews": """SELECT order_id, review_id, review_score, review_comment_message FROM (
            SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY pos) AS k FROM (SELECT *, row_number() OVER () AS pos FROM order_reviews))
            WHERE k = 1 ORDER BY review_id"""}
    for name, sql in lists.items():
        want = {i: [] for i in got}
        for order, *fields in con.execute(sql).fetchall():
            if order in want:
                want[order].append(tuple(fields))
        assert {i: [tuple(x) for x in r[name]] for i, r in got.items()} == want


def scanned(df):
    """Rows that the scan of a collected query took from its files."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.collectToPython()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookups_read_little_and_joins_move_nothing(spark, sf001, scratch):
    t, run = read_tables(spark, sf001), uuid.uuid4().hex
    # Copies of the orders under other ids, so that files have many row groups.
    orders = t.order_headers.crossJoin(spark.range(40)).select(F.md5(F.concat("order_id", "id")).alias("order_id"), F.md5(F.concat("customer_id", "id")).alias("customer_id"), "order_status")
    stored = write_bucketed(orders, f"{scratch}/orders", f"orders_{run}", "order_id", 4, ("customer_id",), row_group_bytes=1 << 17)
    items = write_bucketed(t.order_items, f"{scratch}/items", f"items_{run}", "order_id", 4)
    total, one = stored.count(), stored.first()
    for column in ("order_id", "customer_id"):
        found = stored.where(F.col(column) == one[column])
        assert found.count() == 1 and scanned(found) < total / 5
    joined = stored.hint("merge").join(items, "order_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in joined and "Exchange" not in joined


def test_refresh_rewrites_only_changed_months(spark, sf001, scratch):
    t = read_tables(spark, sf001)
    full = refresh_sales_report(spark, t, scratch)
    assert full.where("revenue_before is not null").count() == 0 and full.count() > 100
    runs = {r.order_month: r.run for r in read_manifest(spark, scratch).collect()}
    orders = t.order_headers
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    # One month loses all of its orders, another one changes in part.
    t.order_headers = orders.withColumn("order_status", F.when((month == "2017-05") | ((month == "2018-02") & (F.col("order_id") < "8")), "canceled").otherwise(F.col("order_status")))
    changed = refresh_sales_report(spark, t, scratch)
    now = {r.order_month: r.run for r in read_manifest(spark, scratch).collect()}
    assert set(runs) - set(now) == {"2017-05"} and {m for m in now if now[m] != runs[m]} == {"2018-02"}
    assert changed.where("order_month = '2017-05'").count() == 0
    moved = changed.where("revenue <> revenue_before or revenue_before is null").select("order_month").distinct().collect()
    assert [r[0] for r in moved] == ["2018-02"]
    t.order_headers = orders.limit(0)
    assert refresh_sales_report(spark, t, scratch).count() == 0

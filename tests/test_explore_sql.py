"""Exploration and keyword queries against reference SQL and hand-worked cases."""

import pytest

from orderscope.operators import explore, keywords
from orderscope.plans import queries
from tests.helpers import compare, duck_connection

CASES = [
    (queries.slice_states, explore.SLICE_STATES_SQL),
    (queries.slice_monthly, explore.SLICE_MONTHLY_SQL),
    (queries.slice_categories, explore.SLICE_CATEGORIES_SQL),
    (queries.slice_payments, explore.SLICE_PAYMENTS_SQL),
    (queries.slice_kpis, explore.SLICE_KPIS_SQL),
    (queries.tag_review_keywords, keywords.TAG_REVIEW_KEYWORDS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck_connection(folder), sql)


def test_keyword_priority_and_case(spark):
    texts = spark.createDataFrame([(1, "late refund"), (2, "LATE")], "id int, msg string")
    kw = spark.createDataFrame([(1, "refund", "A"), (2, "late", "B")], "priority int, keyword string, answer string")
    got = {r.id: r.keyword for r in keywords.match_keywords(texts, kw, "msg", ["id"]).collect()}
    assert got == {1: "refund", 2: None}


def test_keywords_of_a_long_list(spark):
    texts = spark.createDataFrame([(1, "late refund"), (1, "late"), (2, "LATE"), (3, "x troca y")], "id int, msg string")
    filler = [(i, f"word{i}", "-") for i in range(10, 7000)]
    kw = spark.createDataFrame([(1, "refund", "A"), (2, "late", "B"), (3, "troca", "C"), (4, "x", "D"), *filler],
                               "priority int, keyword string, answer string")
    got = sorted((r.id, r.answer or "") for r in keywords.match_keywords(texts, kw, "msg", ["id"]).collect())
    assert got == [(1, "A"), (1, "B"), (2, ""), (3, "C")]

def test_slice_payments_counts_per_item(spark):
    sl = spark.createDataFrame([("o1",), ("o1",)], "order_id string")
    pay = spark.createDataFrame([("o1", 1, "credit_card", 1, 100)],
                                "order_id string, payment_sequential int, payment_type string, "
                                "payment_installments int, payment_value int").withColumn(
        "payment_value", __import__("pyspark.sql.functions", fromlist=["col"]).col("payment_value").cast("decimal(10,2)"))
    r = explore.slice_payments(sl, pay).collect()[0]
    assert (r.cnt, float(r.total_val)) == (2, 200.0)
    r = explore.slice_payments(sl, pay, distinct_payments=True).collect()[0]
    assert (r.cnt, float(r.total_val)) == (1, 100.0)

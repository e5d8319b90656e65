"""Experiment queries: worked examples, hand-worked statistics and laws."""

import math
from datetime import datetime
from types import SimpleNamespace

from pyspark.sql import functions as F

from orderscope.functions.core import normal_cdf
from orderscope.sources.tables import read_tables



def _shop(spark):
    """A made-up shop: buyer a returns after a late first order, b buys once, c only cancelled."""
    def ts(day):
        return datetime(2018, 1, day, 12) if day else None

    headers = [("o1", "c1", "delivered", ts(1), ts(9), ts(8)), ("o2", "c2", "shipped", ts(20), None, ts(28)),
               ("o3", "c3", "delivered", ts(2), ts(4), ts(12)), ("o4", "c4", "canceled", ts(3), None, ts(9))]
    return SimpleNamespace(
        order_headers=spark.createDataFrame(headers, "order_id string, customer_id string, order_status string, "
                                            "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
                                            "order_estimated_delivery_date timestamp_ntz"),
        customer_records=spark.createDataFrame([("c1", "a", "SP"), ("c2", "a", "RJ"), ("c3", "b", "SP"), ("c4", "c", "MG")],
                                               "customer_id string, customer_unique_id string, customer_state string"),
        order_items=spark.createDataFrame([("o1", 1, "p1", "10.00", "4.00"), ("o1", 2, "p2", "40.00", "8.00"), ("o2", 1, "p1", "30.00", "3.00"),
                                           ("o3", 1, "p2", "100.00", "10.00"), ("o4", 1, "p1", "10.00", "4.00")],
                                          "order_id string, order_item_id int, product_id string, price string, freight_value string")
        .withColumn("price", F.col("price").cast("decimal(10,2)")).withColumn("freight_value", F.col("freight_value").cast("decimal(10,2)")),
        products=spark.createDataFrame([("p1", "casa"), ("p2", None)], "product_id string, product_category_name string"),
        translation=spark.createDataFrame([("casa", "home")], "product_category_name string, product_category_name_english string"))


def _arms(spark, xt, nt, xc, nc):
    rows = ([("treatment", True)] * xt + [("treatment", False)] * (nt - xt)
            + [("control", True)] * xc + [("control", False)] * (nc - xc))
    return spark.createDataFrame(rows, "experiment_group string, has_repeat boolean").withColumn(
        "repeat_gmv", F.lit(1).cast("decimal(20,2)"))


def test_normal_cdf_accuracy(spark):
    xs = [-9.0, -5.0, -2.5, -1.0, -0.1, 0.0, 0.3, 1.96, 3.0, 6.0, 11.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for row in df.select("x", normal_cdf(F.col("x")).alias("p")).collect():
        assert abs(row.p - 0.5 * math.erfc(-row.x / math.sqrt(2))) < 1e-12

"""Revenue and payment analyses: monthly GMV, series, rankings, payment mix.

GMV (gross merchandise value) is the sum of item ``price`` over valid orders,
freight excluded. Money stays DECIMAL until the final projection; ratios are
divided exactly on decimals and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.core import (
    exact_ratio, mean_of, month_label, month_start, pct, round_half_up,
    valid_order,
)
from orderscope.operators.facts import order_item_totals, valid_order_totals, valid_orders


def monthly_gmv(t, per_order: bool = False) -> DataFrame:
    """Per purchase month of valid orders with items: orders, GMV, mean item price, growth.

    ``avg_order_value`` is the mean price over item rows (``per_order=True``
    gives GMV per order instead). ``mom_growth_pct`` compares with the
    previous month present, even across a gap, and is NULL for the first
    month or a zero previous GMV.
    """
    monthly = (valid_order_totals(t)
               .groupBy(month_start("order_purchase_timestamp").alias("month"))
               .agg(F.count(F.lit(1)).alias("order_count"),
                    F.sum("price_sum").alias("gmv"),
                    F.sum("price_n").alias("price_n")))
    prev = F.lag("gmv").over(Window.orderBy("month"))
    denominator = F.col("order_count") if per_order else F.col("price_n")
    return (monthly.select(
        month_label("month").alias("order_month"),
        "order_count",
        F.col("gmv").cast("decimal(20,2)").alias("gmv"),
        mean_of("gmv", denominator, 2).alias("avg_order_value"),
        pct(F.col("gmv") - prev, prev).alias("mom_growth_pct"))
        .orderBy("order_month"))


def gmv_series(t, keys: tuple[str, ...] = (), min_orders: int = 100) -> DataFrame:
    """Monthly GMV series per key, dropping months below ``min_orders`` distinct orders.

    ``keys`` are columns of the buyer records (for example ``customer_state``);
    with no keys this is the single marketplace-wide series. Gaps stay gaps.
    """
    rows = valid_order_totals(t)
    if keys:
        rows = rows.join(t.customer_records.select("customer_id", *keys), "customer_id")
    return (rows.groupBy(*keys, month_start("order_purchase_timestamp").alias("ds"))
            .agg(F.sum("price_sum").cast("double").alias("y"),
                 F.count(F.lit(1)).alias("order_count"))
            .filter(F.col("order_count") >= min_orders)
            .orderBy(*keys, "ds"))


def series_summary(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Length, first and last month, mean, smallest and largest value per series."""
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"),
        F.min("ds").alias("first_month"), F.max("ds").alias("last_month"),
        F.avg("y").alias("mean_y"), F.min("y").alias("min_y"), F.max("y").alias("max_y"))


def half_period_growth(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean GMV of the first ``n // 2`` months against the rest (an odd middle month is late)."""
    w = Window.partitionBy(*keys)
    ranked = series.select(*keys, "y",
                           F.row_number().over(w.orderBy("ds")).alias("rn"),
                           F.count(F.lit(1)).over(w).alias("n"))
    early = F.col("rn") <= F.floor(F.col("n") / 2)
    out = (ranked.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.avg(F.when(early, F.col("y"))).alias("early_mean"),
        F.avg(F.when(~early, F.col("y"))).alias("late_mean"))
        .filter(F.col("n") >= 2))
    change = F.when(F.col("early_mean") != 0, (F.col("late_mean") / F.col("early_mean") - 1) * 100)
    return out.select(*keys, "early_mean", "late_mean", change.alias("change_pct"))


def peak_month(series: DataFrame) -> DataFrame:
    """The month with the largest GMV; the earliest wins a tie."""
    return series.orderBy(F.desc("y"), F.asc("ds")).limit(1).select("ds", "y")


def _valid_revenue_total(t) -> Column:
    """Scalar subquery: price sum over all valid orders' items (purchase time may be NULL)."""
    return (t.order_items.join(valid_orders(t.order_headers, require_time=False).select("order_id"), "order_id")
            .agg(F.sum("price")).scalar())


def state_revenue(t, per_order: bool = False) -> DataFrame:
    """Revenue, orders and buyers per buyer state, with shares of all valid revenue."""
    rows = (valid_order_totals(t, require_time=False)
            .join(t.customer_records.select("customer_id", "customer_unique_id", "customer_state"),
                  "customer_id"))
    g = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.countDistinct("customer_unique_id").alias("customer_count"),
        F.sum("price_sum").alias("total_revenue"),
        F.sum("price_n").alias("price_n"))
    denominator = F.col("order_count") if per_order else F.col("price_n")
    return (g.select(
        "customer_state", "order_count", "customer_count",
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        pct("total_revenue", _valid_revenue_total(t)).alias("pct_of_total"),
        mean_of("total_revenue", denominator, 2).alias("avg_order_value"),
        mean_of("total_revenue", "customer_count", 2).alias("revenue_per_customer"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("customer_state")))


def categorized_valid_items(t, require_time: bool = False) -> DataFrame:
    """Valid orders' item lines with their English category (untranslated lines dropped)."""
    items = t.order_items.join(valid_orders(t.order_headers, require_time).select("order_id"), "order_id")
    translation = t.translation
    return (items.join(t.products.select("product_id", "product_category_name"), "product_id")
            .join(translation, "product_category_name")
            .withColumnRenamed("product_category_name_english", "category"))


def category_revenue(t, limit: int | None = 10) -> DataFrame:
    """Top English categories by revenue with orders, product variety and shares.

    The share's denominator is all valid revenue, taken before the product
    joins, so uncategorised and untranslated items lower the shares.
    """
    g = categorized_valid_items(t).groupBy("category").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("product_id").alias("product_variety"),
        F.sum("price").alias("total_revenue"),
        F.count("price").alias("price_n"))
    out = g.select(
        "category", "order_count", "product_variety",
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        pct("total_revenue", _valid_revenue_total(t)).alias("revenue_pct"),
        mean_of("total_revenue", "price_n", 2).alias("avg_unit_price"),
        mean_of("total_revenue", "order_count", 2).alias("revenue_per_order"),
    ).orderBy(F.desc("total_revenue"), F.asc("category"))
    return out.limit(limit) if limit is not None else out


def payment_mix(payments: DataFrame) -> DataFrame:
    """Count, share of rows, mean and total value, mean installments per payment type."""
    g = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("payment_value").alias("total_payment_value"),
        F.count("payment_value").alias("value_n"),
        F.sum("payment_installments").alias("inst_sum"),
        F.count("payment_installments").alias("inst_n"))
    total = F.sum("transaction_count").over(Window.partitionBy())
    return g.select(
        "payment_type", "transaction_count",
        pct("transaction_count", total).alias("pct"),
        mean_of("total_payment_value", "value_n", 2).alias("avg_payment_value"),
        F.col("total_payment_value").cast("decimal(20,2)").alias("total_payment_value"),
        mean_of("inst_sum", "inst_n", 2).alias("avg_installments"),
    ).orderBy(F.desc_nulls_last("total_payment_value"), F.asc_nulls_first("payment_type"))


# Installment bands of card payments: label, smallest and largest count.
# Anything outside them (0, above 12, NULL) falls in the catch-all band.
INSTALLMENT_BANDS = (("1", 1, 1), ("2-3", 2, 3), ("4-6", 4, 6), ("7-12", 7, 12))
CATCH_ALL_BAND = "12+"


def installment_bands(payments: DataFrame, bands=INSTALLMENT_BANDS, other: str = CATCH_ALL_BAND,
                      payment_type: str = "credit_card") -> DataFrame:
    """Card payments per installment band: rows, mean and total value.

    Sorted by each band's smallest installment value, so a band holding 0
    (the catch-all) comes first.
    """
    inst = F.col("payment_installments")
    band = F.lit(other)
    for label, lo, hi in reversed(bands):
        band = F.when(inst.between(lo, hi), F.lit(label)).otherwise(band)
    g = (payments.filter(F.col("payment_type") == payment_type)
         .groupBy(band.alias("installment_range"))
         .agg(F.count(F.lit(1)).alias("order_count"),
              F.sum("payment_value").alias("total_value"),
              F.count("payment_value").alias("value_n"),
              F.min(inst).alias("_min_inst")))
    return (g.orderBy(F.asc_nulls_last("_min_inst"), "installment_range").select(
        "installment_range", "order_count",
        mean_of("total_value", "value_n", 2).alias("avg_order_value"),
        F.col("total_value").cast("decimal(20,2)").alias("total_value")))


def top_n_revenue_share(t, ns: tuple[int, ...] = (3, 5, 10)) -> DataFrame:
    """Share of all valid revenue held by the top n states and categories."""
    states = state_revenue(t).select(F.lit("state").alias("dimension"),
                                     F.col("customer_state").alias("key"), "total_revenue")
    cats = category_revenue(t, limit=None).select(F.lit("category").alias("dimension"),
                                                  F.col("category").alias("key"), "total_revenue")
    w = Window.partitionBy("dimension").orderBy(F.desc("total_revenue"), F.asc_nulls_last("key"))
    ranked = states.unionByName(cats).select(
        "dimension", F.row_number().over(w).alias("rank"),
        F.sum("total_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        F.count(F.lit(1)).over(Window.partitionBy("dimension")).alias("groups"))
    wanted = ranked.withColumn("n", F.explode(F.array(*[F.lit(n) for n in ns])))
    hit = wanted.filter(F.col("rank") == F.least(F.col("n"), F.col("groups")))
    return hit.select("dimension", F.col("n").cast("int").alias("n"),
                      exact_ratio("running", _valid_revenue_total(t), 100).cast("double").alias("share_pct")
                      ).orderBy("dimension", "n")


def sku_efficiency(t) -> DataFrame:
    """Revenue per distinct product sold in each English category."""
    return category_revenue(t, limit=None).select(
        "category", F.col("product_variety").alias("skus"),
        exact_ratio("total_revenue", "product_variety").cast("double").alias("revenue_per_sku"))


def year_over_year_gmv(t, months: tuple[int, ...] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """GMV of a set of calendar months per year, against the previous year."""
    rows = (valid_order_totals(t)
            .filter(F.month("order_purchase_timestamp").isin(*months))
            .groupBy(F.year("order_purchase_timestamp").alias("year"))
            .agg(F.sum("price_sum").alias("gmv")))
    prev = F.lag(F.struct("year", "gmv")).over(Window.orderBy("year"))
    prev_gmv = F.when(prev["year"] == F.col("year") - 1, prev["gmv"])
    return rows.select(
        F.col("year").cast("int").alias("year"),
        F.col("gmv").cast("decimal(20,2)").alias("gmv"),
        (exact_ratio("gmv", prev_gmv) - 1).cast("double").alias("_r"),
    ).select("year", "gmv", (F.col("_r") * 100).alias("yoy_pct")).orderBy("year")


# Reference SQL (DuckDB) for the queries above. Rounding is done on integer
# cents: for a, b >= 0, round_half_up(a / b) = (2a + b) // (2b).

_VALID_ITEMS = """
v AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp AS ts, i.product_id, i.price
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status IN ('delivered', 'shipped'))"""

MONTHLY_GMV_SQL = f"""
WITH {_VALID_ITEMS},
g AS (
  SELECT date_trunc('month', ts) AS m, count(DISTINCT order_id)::BIGINT AS order_count,
         sum(price) AS gmv, CAST(sum(price) * 100 AS HUGEINT) AS cents, count(price) AS n
  FROM v WHERE ts IS NOT NULL GROUP BY 1),
l AS (SELECT *, lag(cents) OVER (ORDER BY m) AS prev FROM g)
SELECT strftime(m, '%Y-%m') AS order_month, order_count, CAST(gmv AS DECIMAL(20,2)) AS gmv,
       ((2 * cents + n) // (2 * n))::DOUBLE / 100 AS avg_order_value,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE (sign(cents - prev) * ((2 * abs(cents - prev) * 10000 + prev) // (2 * prev)))::DOUBLE / 100
       END AS mom_growth_pct
FROM l ORDER BY order_month
"""

GMV_SERIES_SQL = f"""
WITH {_VALID_ITEMS}
SELECT date_trunc('month', ts)::DATE AS ds, sum(price)::DOUBLE AS y, count(DISTINCT order_id)::BIGINT AS order_count
FROM v WHERE ts IS NOT NULL GROUP BY 1 HAVING count(DISTINCT order_id) >= 100 ORDER BY ds
"""

GMV_SERIES_BY_STATE_SQL = f"""
WITH {_VALID_ITEMS}
SELECT c.customer_state, date_trunc('month', v.ts)::DATE AS ds, sum(v.price)::DOUBLE AS y,
       count(DISTINCT v.order_id)::BIGINT AS order_count
FROM v JOIN customer_records c ON c.customer_id = v.customer_id
WHERE v.ts IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT v.order_id) >= 100 ORDER BY 1, 2
"""

SERIES_SUMMARY_SQL = f"""
WITH s AS ({GMV_SERIES_SQL})
SELECT count(*)::BIGINT AS months, min(ds) AS first_month, max(ds) AS last_month,
       avg(y) AS mean_y, min(y) AS min_y, max(y) AS max_y FROM s
"""

HALF_PERIOD_GROWTH_SQL = f"""
WITH s AS ({GMV_SERIES_SQL}),
r AS (SELECT y, row_number() OVER (ORDER BY ds) AS rn, count(*) OVER () AS n FROM s),
a AS (SELECT avg(y) FILTER (WHERE rn <= n // 2) AS early_mean, avg(y) FILTER (WHERE rn > n // 2) AS late_mean,
             max(n) AS n FROM r)
SELECT early_mean, late_mean, CASE WHEN early_mean <> 0 THEN (late_mean / early_mean - 1) * 100 END AS change_pct
FROM a WHERE n >= 2
"""

PEAK_MONTH_SQL = f"""
WITH s AS ({GMV_SERIES_SQL})
SELECT ds, y FROM s ORDER BY y DESC, ds LIMIT 1
"""

STATE_REVENUE_SQL = f"""
WITH {_VALID_ITEMS},
tot AS (SELECT CAST(sum(price) * 100 AS HUGEINT) AS t FROM v),
g AS (
  SELECT c.customer_state, count(DISTINCT v.order_id)::BIGINT AS order_count,
         count(DISTINCT c.customer_unique_id)::BIGINT AS customer_count, sum(v.price) AS rev,
         CAST(sum(v.price) * 100 AS HUGEINT) AS cents, count(v.price) AS n
  FROM v JOIN customer_records c ON c.customer_id = v.customer_id GROUP BY 1)
SELECT customer_state, order_count, customer_count, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       ((2 * cents * 10000 + t) // (2 * t))::DOUBLE / 100 AS pct_of_total,
       ((2 * cents + n) // (2 * n))::DOUBLE / 100 AS avg_order_value,
       ((2 * cents + customer_count) // (2 * customer_count))::DOUBLE / 100 AS revenue_per_customer
FROM g, tot ORDER BY rev DESC, customer_state NULLS LAST
"""

_CATEGORY_GROUPS = f"""
WITH {_VALID_ITEMS},
tot AS (SELECT CAST(sum(price) * 100 AS HUGEINT) AS t FROM v),
tr AS (SELECT ltrim(product_category_name, chr(65279)) AS k, product_category_name_english AS category
       FROM category_translation),
g AS (
  SELECT tr.category, count(DISTINCT v.order_id)::BIGINT AS order_count,
         count(DISTINCT v.product_id)::BIGINT AS product_variety, sum(v.price) AS rev,
         CAST(sum(v.price) * 100 AS HUGEINT) AS cents, count(v.price) AS n
  FROM v JOIN products p ON p.product_id = v.product_id JOIN tr ON tr.k = p.product_category_name
  GROUP BY 1)"""

CATEGORY_REVENUE_SQL = f"""
{_CATEGORY_GROUPS}
SELECT category, order_count, product_variety, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       ((2 * cents * 10000 + t) // (2 * t))::DOUBLE / 100 AS revenue_pct,
       ((2 * cents + n) // (2 * n))::DOUBLE / 100 AS avg_unit_price,
       ((2 * cents + order_count) // (2 * order_count))::DOUBLE / 100 AS revenue_per_order
FROM g, tot ORDER BY rev DESC, category LIMIT 10
"""

SKU_EFFICIENCY_SQL = f"""
{_CATEGORY_GROUPS}
SELECT category, product_variety AS skus, rev::DOUBLE / product_variety AS revenue_per_sku FROM g
"""

TOP_N_REVENUE_SHARE_SQL = f"""
{_CATEGORY_GROUPS},
st AS (SELECT c.customer_state AS k, sum(v.price) AS rev
       FROM v JOIN customer_records c ON c.customer_id = v.customer_id GROUP BY 1),
ranked AS (
  SELECT 'state' AS dimension, rev, row_number() OVER (ORDER BY rev DESC, k NULLS LAST) AS rn FROM st
  UNION ALL
  SELECT 'category', rev, row_number() OVER (ORDER BY rev DESC, category) FROM g),
ns AS (SELECT unnest([3, 5, 10]) AS n)
SELECT r.dimension, ns.n::INTEGER AS n, (sum(r.rev) * 10000 / (SELECT t FROM tot))::DOUBLE AS share_pct
FROM ranked r, ns WHERE r.rn <= ns.n GROUP BY 1, 2 ORDER BY 1, 2
"""

PAYMENT_MIX_SQL = """
WITH g AS (
  SELECT payment_type, count(*)::BIGINT AS cnt, sum(payment_value) AS total,
         CAST(sum(payment_value) * 100 AS HUGEINT) AS cents, count(payment_value) AS vn,
         sum(payment_installments)::HUGEINT AS isum, count(payment_installments) AS inn
  FROM order_payments GROUP BY 1),
t AS (SELECT sum(cnt) AS n FROM g)
SELECT payment_type, cnt AS transaction_count, ((2 * cnt * 10000 + n) // (2 * n))::DOUBLE / 100 AS pct,
       ((2 * cents + vn) // (2 * vn))::DOUBLE / 100 AS avg_payment_value,
       CAST(total AS DECIMAL(20,2)) AS total_payment_value,
       ((2 * isum * 100 + inn) // (2 * inn))::DOUBLE / 100 AS avg_installments
FROM g, t ORDER BY total DESC NULLS LAST
"""

INSTALLMENT_BANDS_SQL = """
WITH b AS (
  SELECT CASE WHEN payment_installments = 1 THEN '1'
              WHEN payment_installments BETWEEN 2 AND 3 THEN '2-3'
              WHEN payment_installments BETWEEN 4 AND 6 THEN '4-6'
              WHEN payment_installments BETWEEN 7 AND 12 THEN '7-12'
              ELSE '12+' END AS installment_range, payment_installments, payment_value
  FROM order_payments WHERE payment_type = 'credit_card'),
g AS (
  SELECT installment_range, count(*)::BIGINT AS order_count, sum(payment_value) AS total,
         CAST(sum(payment_value) * 100 AS HUGEINT) AS cents, count(payment_value) AS n,
         min(payment_installments) AS lo
  FROM b GROUP BY 1)
SELECT installment_range, order_count, ((2 * cents + n) // (2 * n))::DOUBLE / 100 AS avg_order_value,
       CAST(total AS DECIMAL(20,2)) AS total_value
FROM g ORDER BY lo NULLS LAST, installment_range
"""

YEAR_OVER_YEAR_GMV_SQL = f"""
WITH {_VALID_ITEMS},
g AS (SELECT year(ts)::INTEGER AS year, sum(price) AS gmv FROM v
      WHERE ts IS NOT NULL AND month(ts) BETWEEN 1 AND 6 GROUP BY 1)
SELECT a.year, CAST(a.gmv AS DECIMAL(20,2)) AS gmv,
       CASE WHEN b.gmv IS NULL OR b.gmv = 0 THEN NULL ELSE (a.gmv::DOUBLE / b.gmv::DOUBLE - 1) * 100 END AS yoy_pct
FROM g a LEFT JOIN g b ON b.year = a.year - 1 ORDER BY a.year
"""

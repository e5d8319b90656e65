"""Matched comparison of the quasi-experiment's arms.

Buyers with a good and with a bad first order differ in where they live and in
what they spent, which alone can make their repeat rates differ. Each buyer's
propensity, the chance to be in the treatment arm given state and order value,
is estimated by logistic regression, and buyers of both arms with nearly equal
propensity are paired. Comparing the pairs compares like with like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.core import normal_cdf
from orderscope.operators.experiments import BUYER, arm_counts, rate_lift_columns, z_test_columns
from orderscope.operators.logistic import fit_logistic

TREATED = "treated"


def with_covariates(table: DataFrame, least_share: float = 0.02) -> tuple[DataFrame, list[str]]:
    """Buyers in an arm with the covariates of their propensity, and the names of these.

    Covariates are the logarithm of the first order's value and one indicator
    for each state with at least ``least_share`` of the buyers (so at most
    ``1 / least_share`` of them); other states and NULL are the base.
    """
    arms = table.where(F.col("experiment_group").isNotNull())
    sizes = arms.groupBy("customer_state").count().withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))
    common = [r[0] for r in sizes.where((F.col("share") >= least_share) & F.col("customer_state").isNotNull()).select("customer_state").collect()]
    states = {f"state_{i}": (F.col("customer_state") == s) for i, s in enumerate(sorted(common))}
    columns = {"log_value": F.log(F.greatest(F.col("first_order_value").cast("double"), F.lit(0.01))), **states}
    treated = (F.col("experiment_group") == "treatment").cast("double").alias(TREATED)
    filled = [F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in columns.items()]
    return arms.select(BUYER, "experiment_group", "has_repeat", "repeat_gmv", treated, *filled), list(columns)


def with_propensity(buyers: DataFrame, covariates: list[str]) -> DataFrame:
    """``buyers`` with ``propensity``, the log-odds of being treated (0 if an arm is empty)."""
    weights = fit_logistic(buyers, covariates, TREATED, ridge=1e-6) or [0.0] * (1 + len(covariates))
    odds = F.lit(weights[0])
    for name, w in zip(covariates, weights[1:]):
        odds = odds + w * F.col(name)
    return buyers.withColumn("propensity", odds)


def numbered(rows: DataFrame, key: str, id_col: str, parts: int = 64) -> DataFrame:
    """``rows`` with ``nth``, a number from 0 within each value of ``key``, in a random but fixed order.

    A value's rows are numbered in ``parts`` parts, each starting where the
    sizes of earlier parts end, so a value that holds most rows is no hot spot.
    """
    split = rows.withColumn("_part", F.pmod(F.xxhash64(id_col), F.lit(parts)))
    inside = Window.partitionBy(key, "_part").orderBy(F.xxhash64(F.lit("order"), id_col), id_col)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy(key, "_part").count().select(key, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (split.withColumn("_nth", F.row_number().over(inside) - 1).join(starts, [key, "_part"])
            .withColumn("nth", F.col("_start") + F.col("_nth")).drop("_part", "_start", "_nth"))


def pair_within(buyers: DataFrame, band: Column) -> DataFrame:
    """Pairs of one treated and one control buyer of the same band, each buyer once, as many as the band allows."""
    banded = buyers.select(BUYER, TREATED, "propensity", band.cast("long").alias("band"))
    sides = []
    for name, value in (("treatment", 1.0), ("control", 0.0)):
        side = numbered(banded.where(F.col(TREATED) == value), "band", BUYER)
        sides.append(side.select("band", "nth", F.col(BUYER).alias(f"{name}_buyer"), F.col("propensity").alias(f"{name}_propensity")))
    return sides[0].join(sides[1], ["band", "nth"]).drop("band", "nth")


def matched_pairs(buyers: DataFrame, caliper: float = 0.2) -> DataFrame:
    """One-to-one pairs whose propensities differ by less than ``caliper`` standard deviations.

    Buyers are paired within bands of that width. Those left over are paired
    again within bands moved by half a width, which joins neighbours that a
    border kept apart.
    """
    width = caliper * (buyers.agg(F.stddev_pop("propensity")).first()[0] or 0.0) or 1.0
    place = F.col("propensity") / width
    first = pair_within(buyers, F.floor(place))
    used = first.select(F.explode(F.array("treatment_buyer", "control_buyer")).alias(BUYER))
    return first.unionByName(pair_within(buyers.join(used, BUYER, "left_anti"), F.floor(place + 0.5)))


def balance(buyers: DataFrame, covariates: list[str]) -> DataFrame:
    """Mean of each covariate in both arms and their gap in pooled standard deviations."""
    sides = {"treatment": 1.0, "control": 0.0}
    sums = [f(F.when(F.col(TREATED) == v, F.col(c))).alias(f"{c}_{side}_{f.__name__}")
            for c in covariates for side, v in sides.items() for f in (F.avg, F.var_pop)]
    rows = [F.struct(F.lit(c).alias("covariate"), *[F.col(f"{c}_{side}_avg").alias(f"{side}_mean") for side in sides],
                     F.sqrt((F.col(f"{c}_treatment_var_pop") + F.col(f"{c}_control_var_pop")) / 2).alias("sd")) for c in covariates]
    gap = F.col("treatment_mean") - F.col("control_mean")
    return (buyers.agg(*sums).select(F.inline(F.array(*rows)))
            .select("covariate", "treatment_mean", "control_mean", F.when(F.col("sd") > 0, gap / F.col("sd")).when(gap == 0, 0.0).alias("gap_sd")))


def in_pairs(buyers: DataFrame, pairs: DataFrame) -> DataFrame:
    return buyers.join(pairs.select(F.explode(F.array("treatment_buyer", "control_buyer")).alias(BUYER)), BUYER, "left_semi")


def pair_test(buyers: DataFrame, pairs: DataFrame) -> DataFrame:
    """McNemar's test over pairs: only pairs in which one buyer came back and the other did not count."""
    came = buyers.select(BUYER, F.col("has_repeat").cast("int").alias("came"))
    both = (pairs.join(came.select(F.col(BUYER).alias("treatment_buyer"), F.col("came").alias("t")), "treatment_buyer")
            .join(came.select(F.col(BUYER).alias("control_buyer"), F.col("came").alias("c")), "control_buyer"))
    odd = both.agg(F.count_if(F.col("t") > F.col("c")).alias("t"), F.count_if(F.col("c") > F.col("t")).alias("c"))
    z = F.when(F.col("t") + F.col("c") > 0, (F.col("t") - F.col("c")) / F.sqrt(F.col("t") + F.col("c")))
    return odd.select(z.alias("z"), (2 * normal_cdf(-F.abs(z))).alias("p_value"))


def compare_arms(buyers: DataFrame, pairs: DataFrame, covariates: list[str]) -> DataFrame:
    """Repeat rates of the arms before and after matching, each with its largest imbalance.

    Two rows: ``sample`` is 'all' or 'matched'. ``largest_gap_sd`` is the
    largest difference of a covariate between the arms in standard deviations.
    The test is a two-proportion test for all buyers and McNemar's for pairs.
    """
    matched, parts = in_pairs(buyers, pairs), []
    for sample, rows in (("all", buyers), ("matched", matched)):
        counts = rows.agg(*[c.alias(name) for name, c in arm_counts(rows).items()])
        gap = balance(rows, covariates).agg(F.max(F.abs("gap_sd")).alias("largest_gap_sd"))
        rates = counts.select("n_t", "n_c", *rate_lift_columns(), *z_test_columns()[:2])
        if sample == "matched":
            rates = rates.drop("z", "p_value").crossJoin(pair_test(buyers, pairs))
        parts.append(rates.crossJoin(gap).select(F.lit(sample).alias("sample"), "*"))
    return parts[0].unionByName(parts[1])

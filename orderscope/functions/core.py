"""Column expressions shared by the analyses.

Business definitions live here once: what a valid order is, what a completed
delivery is, how a delay in calendar days is measured, and how ratios are
rounded exactly (half away from zero on decimal values, or half to even).
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as sales.
VALID_STATUSES = ("delivered", "shipped")

# Decimal type that counts and money sums are cast to before an exact
# division. Spark sizes a quotient of two decimal(24,4) values as
# decimal(38,14), which leaves 24 integer digits and 14 fractional ones.
RATIO_DECIMAL = "decimal(24,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_order(status: str | Column = "order_status") -> Column:
    """Status is exactly 'delivered' or 'shipped'."""
    return col(status).isin(*VALID_STATUSES)


def completed_delivery() -> Column:
    """Status 'delivered' with delivered and estimated dates both present."""
    return ((F.col("order_status") == "delivered")
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull())


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Calendar days from ``earlier`` to ``later``, ignoring the time of day."""
    return F.datediff(F.to_date(col(later)), F.to_date(col(earlier)))


def delivery_delay() -> Column:
    """Calendar days delivered minus estimated; negative means early."""
    return days_between("order_delivered_customer_date", "order_estimated_delivery_date")


def month_start(ts: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(col(ts), "month")


def month_label(d: str | Column) -> Column:
    """'yyyy-MM' text of a date or timestamp."""
    return F.date_format(col(d), "yyyy-MM")


def month_from_label(label: str | Column) -> Column:
    """First day of the month named by a 'yyyy-MM' text."""
    return F.to_date(F.concat(col(label), F.lit("-01")))


def as_decimal(c: str | Column) -> Column:
    return col(c).cast(RATIO_DECIMAL)


def exact_ratio(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """``num / den * scale`` computed on decimals; NULL when ``den`` is 0 or NULL.

    Meant for counts and money (at most 4 decimals); a mean of ratios should
    use ``avg`` on the decimal ratio instead.
    """
    r = F.try_divide(as_decimal(num), as_decimal(den))
    if scale != 1:
        r = r * F.lit(scale).cast(f"decimal({len(str(scale))},0)")
    return r


def round_half_up(value: Column, digits: int) -> Column:
    """Round half away from zero and return a double.

    ``value`` should be a decimal so that the rounding sees exact digits.
    """
    return F.round(value, digits).cast("double")


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even (banker's rounding) and return a double."""
    return F.bround(value, digits).cast("double")


def pct(num: str | Column, den: str | Column, digits: int | None = 2) -> Column:
    """``num / den * 100`` rounded half away from zero, or unrounded if ``digits`` is None."""
    r = exact_ratio(num, den, 100)
    return r.cast("double") if digits is None else round_half_up(r, digits)


def mean_of(sum_col: str | Column, count_col: str | Column, digits: int | None = None) -> Column:
    """Exact mean from a sum and a count, optionally rounded half away from zero."""
    r = exact_ratio(sum_col, count_col)
    return r.cast("double") if digits is None else round_half_up(r, digits)


def strip_bom(c: Column) -> Column:
    """Remove every leading U+FEFF (byte-order mark) character."""
    return F.regexp_replace(c, "^\\x{FEFF}+", "")


def normal_cdf(x: Column, terms: int = 220) -> Column:
    """Standard normal distribution function Phi(x) as a Column expression.

    Uses the everywhere-convergent series
    Phi(x) = 1/2 + phi(x) * (x + x^3/3 + x^5/(3*5) + ...),
    summed with a higher-order ``aggregate`` so it stays inside the JVM. With
    |x| clipped to 12 (beyond which Phi is 0 or 1 to double precision) the
    absolute error is below 1e-14.
    """
    xc = F.greatest(F.least(x, F.lit(12.0)), F.lit(-12.0))
    x2 = xc * xc

    def step(acc, n):
        term = acc["term"] * x2 / (F.lit(2.0) * n + F.lit(1.0))
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    start = F.struct(xc.alias("term"), xc.alias("total"))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), start, step)["total"]
    density = F.exp(-x2 / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    phi = F.lit(0.5) + density * series
    return F.when(x.isNull(), None).otherwise(F.least(F.greatest(phi, F.lit(0.0)), F.lit(1.0)))


def normal_quantile(p: float) -> float:
    """Inverse of the standard normal distribution function (driver-side constant)."""
    return NormalDist().inv_cdf(p)

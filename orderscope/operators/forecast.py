"""Many-series monthly GMV forecasting: events, trend fits, forecasts and backtests.

Spark aggregates the facts into one monthly series per key (for example per
buyer state); each series is short (one row per month), so it is fitted in
one task with NumPy via ``groupBy(keys).applyInPandas`` and all series fit in
parallel. The model is additive: a piecewise-linear trend with changepoints
plus one effect per event, no seasonality, fitted as a penalised least-squares
(maximum a posteriori) problem with a Laplace prior on the slope changes
(Taylor and Letham, "Forecasting at Scale", 2018). Forecasts, components and
intervals are computed from the coefficient table with Column expressions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderscope.functions.core import normal_quantile

# Model settings: prior scale of slope changes, number and range of changepoints,
# prior scales of base level and slope, and of event effects.
CHANGEPOINT_PRIOR_SCALE = 0.5
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
TREND_PRIOR_SCALE = 5.0
EVENT_PRIOR_SCALE = 10.0
INTERVAL_WIDTH = 0.8


SINGLE_KEY = "_series"


def _keyed(df: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, tuple[str, ...]]:
    """Give a single series a constant key so joins to per-series tables stay equi-joins."""
    if keys:
        return df, tuple(keys)
    return df.withColumn(SINGLE_KEY, F.lit("all")), (SINGLE_KEY,)


def _unkeyed(df: DataFrame, added: bool) -> DataFrame:
    return df.drop(SINGLE_KEY) if added else df


# Events ---------------------------------------------------------------------

def event_days(calendar: DataFrame) -> DataFrame:
    """Every day covered by an event window: (day, holiday). A window that ends before it starts covers none."""
    days = calendar.filter("lower_window <= upper_window").select(
        "holiday",
        F.explode(F.sequence(F.date_add("ds", F.col("lower_window")), F.date_add("ds", F.col("upper_window"))))
        .alias("day"))
    return days


def event_flags(series: DataFrame, calendar: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per series month and matching event; months without a match get a NULL holiday."""
    days = event_days(calendar)
    return (series.join(days, series["ds"] == days["day"], "left")
            .select(*keys, series["ds"], "y", "holiday"))


def with_holidays(df: DataFrame, calendar: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``holidays``: the sorted distinct event names whose window covers ``ds``."""
    days = event_days(calendar)
    cols = [c for c in df.columns]
    joined = df.join(days, df["ds"] == days["day"], "left")
    return joined.groupBy(*[joined[c] for c in cols]).agg(
        F.array_sort(F.collect_set("holiday")).alias("holidays"))


# Periods --------------------------------------------------------------------

def future_periods(series: DataFrame, keys: tuple[str, ...] = (), periods: int = 3) -> DataFrame:
    """History months (is_future false) plus the next ``periods`` month starts per key."""
    hist = series.select(*keys, "ds", F.lit(False).alias("is_future"))
    last = series.groupBy(*keys).agg(F.max("ds").alias("last")).filter("last is not null")
    fut = last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("i"), "last").select(
        *keys, F.add_months("last", F.col("i")).alias("ds"), F.lit(True).alias("is_future"))
    return hist.unionByName(fut)


# Fitting ----------------------------------------------------------------------

def _changepoints(t: np.ndarray, n_changepoints: int, changepoint_range: float) -> np.ndarray:
    n = len(t)
    hist = int(math.floor(n * changepoint_range))
    ncp = min(n_changepoints, max(hist - 1, 0))
    if ncp <= 0:
        return np.zeros(0)
    idx = np.linspace(0, hist - 1, ncp + 1).round().astype(int)[1:]
    return t[idx]


def _design(t: np.ndarray, cps: np.ndarray, flags: np.ndarray) -> np.ndarray:
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))
    return np.column_stack([np.ones_like(t), t, hinge, flags]) if flags.size else \
        np.column_stack([np.ones_like(t), t, hinge])


def _penalised_fit(a: np.ndarray, y: np.ndarray, ncp: int, n_events: int, cps_scale: float,
                   steps: int = 200, outer: int = 10) -> tuple[np.ndarray, float]:
    """MAP estimate: Gaussian priors on level, slope and events, Laplace on slope changes.

    The L1 term is handled by local quadratic approximation (reweighted
    ridge): each step is one small linear solve. The noise level is updated
    between rounds from the residuals, with a floor.
    """
    p = a.shape[1]
    kinds = np.array([0, 0] + [1] * ncp + [2] * n_events)
    ata, aty = a.T @ a, a.T @ y
    sigma2 = max(float(np.var(y)), 1e-4)
    theta = np.zeros(p)
    for _ in range(outer):
        q = np.where(kinds == 0, sigma2 / TREND_PRIOR_SCALE ** 2,
                     np.where(kinds == 2, sigma2 / EVENT_PRIOR_SCALE ** 2, 0.0))
        l1 = np.where(kinds == 1, sigma2 / cps_scale, 0.0)
        for _ in range(steps):
            w = l1 / np.maximum(np.abs(theta), 1e-8)
            new = np.linalg.solve(ata + np.diag(q + w + 1e-12), aty)
            done = np.abs(new - theta).max() < 1e-10
            theta = new
            if done:
                break
        sigma2 = max(float(((y - a @ theta) ** 2).mean()), 1e-6)
    theta = np.where((kinds == 1) & (np.abs(theta) < 1e-7), 0.0, theta)
    return theta, math.sqrt(sigma2)


def fit_one(ds: np.ndarray, y: np.ndarray, holidays: list, cps_scale: float = CHANGEPOINT_PRIOR_SCALE,
            n_changepoints: int = N_CHANGEPOINTS, changepoint_range: float = CHANGEPOINT_RANGE) -> dict | None:
    """Fit one series. ``ds`` are dates, ``holidays`` a list of event-name lists per row."""
    ds = pd.to_datetime(pd.Series(ds)).to_numpy().astype("datetime64[D]")
    order = np.argsort(ds)
    ds = ds[order]
    y = np.asarray(y, dtype=float)[order]
    holidays = [list(holidays[i]) if holidays[i] is not None else [] for i in order]
    if len(ds) < 2:
        return None
    span = int((ds[-1] - ds[0]).astype(int))
    if span <= 0:
        return None
    t = (ds - ds[0]).astype(int) / span
    y_scale = float(np.abs(y).max()) or 1.0
    ys = y / y_scale
    names = sorted({h for hs in holidays for h in hs})
    flags = np.array([[1.0 if name in hs else 0.0 for name in names] for hs in holidays]).reshape(len(t), len(names))
    cps = _changepoints(t, n_changepoints, changepoint_range)
    theta, sigma = _penalised_fit(_design(t, cps, flags), ys, len(cps), len(names), cps_scale)
    delta = theta[2:2 + len(cps)]
    return {
        "t0": pd.Timestamp(ds[0]).date(), "last_ds": pd.Timestamp(ds[-1]).date(), "t_scale": float(span),
        "y_scale": y_scale, "base": float(theta[0]), "slope": float(theta[1]),
        "cp_t": [float(c) for c in cps], "delta": [float(d) for d in delta],
        "holidays": names, "beta": [float(b) for b in theta[2 + len(cps):]],
        "sigma": sigma, "n_points": int(len(t)),
        # Future slope changes: rate per unit of scaled time and their mean absolute size.
        "cp_rate": float(len(cps) / max(cps.max(), 1e-9)) if len(cps) else 0.0,
        "delta_scale": float(np.abs(delta).mean()) if len(delta) else 0.0,
    }


def predict_one(model: dict, ds: np.ndarray, holidays: list) -> np.ndarray:
    """Point forecast of one fitted series at dates ``ds`` (the same formula as :func:`forecast`)."""
    ds = np.asarray(ds, dtype="datetime64[D]")
    t = (ds - np.datetime64(model["t0"], "D")).astype(int) / model["t_scale"]
    cps = np.array(model["cp_t"])
    trend = model["base"] + model["slope"] * t
    if len(cps):
        trend = trend + (np.maximum(t[:, None] - cps[None, :], 0.0) * np.array(model["delta"])).sum(axis=1)
    effect = np.array([sum(b for h, b in zip(model["holidays"], model["beta"]) if h in (hs if hs is not None else []))
                       for hs in holidays])
    return (trend + effect) * model["y_scale"]


MODEL_FIELDS = ("t0 date, last_ds date, t_scale double, y_scale double, base double, slope double, "
                "cp_t array<double>, delta array<double>, holidays array<string>, beta array<double>, "
                "sigma double, n_points long, cp_rate double, delta_scale double")


def _key_schema(df: DataFrame, keys: tuple[str, ...]) -> str:
    return "".join(f"{f.name} {f.dataType.simpleString()}, " for f in df.schema.fields if f.name in keys)


def fit_trend(series: DataFrame, calendar: DataFrame, keys: tuple[str, ...] = (),
              changepoint_prior_scale: float = CHANGEPOINT_PRIOR_SCALE) -> DataFrame:
    """One coefficient row per series with at least two months; shorter series are skipped."""
    flagged = with_holidays(series.select(*keys, "ds", "y"), calendar, keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        model = fit_one(pdf["ds"].to_numpy(), pdf["y"].to_numpy(), list(pdf["holidays"]), changepoint_prior_scale)
        if model is None:
            return pd.DataFrame(columns=[*keys, *[f.split()[0] for f in MODEL_FIELDS.split(", ")]])
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(model)
        return pd.DataFrame([row])

    schema = _key_schema(series, keys) + MODEL_FIELDS
    return flagged.groupBy(*keys).applyInPandas(fit, schema)


# Forecasting from coefficients --------------------------------------------------

def _trend(t: Column) -> Column:
    hinge = F.aggregate(F.arrays_zip(F.col("cp_t").alias("s"), F.col("delta").alias("d")), F.lit(0.0),
                        lambda acc, x: acc + x["d"] * F.greatest(t - x["s"], F.lit(0.0)))
    return F.col("base") + F.col("slope") * t + hinge


def _event_effect() -> Column:
    return F.aggregate(F.arrays_zip(F.col("model_holidays").alias("h"), F.col("beta").alias("b")), F.lit(0.0),
                       lambda acc, x: acc + F.when(F.array_contains(F.col("holidays"), x["h"]), x["b"])
                       .otherwise(F.lit(0.0)))


def forecast(models: DataFrame, dates: DataFrame, calendar: DataFrame, keys: tuple[str, ...] = (),
             interval_width: float = INTERVAL_WIDTH) -> DataFrame:
    """Fitted and future values with a normal interval of ``interval_width``.

    The interval combines the residual noise with the variance of slope
    changes that may occur after the history ends (changepoints keep arriving
    at the fitted rate with the fitted mean size).
    """
    z = normal_quantile(0.5 + interval_width / 2)
    added = not keys
    dates, kk = _keyed(dates, keys)
    models, _ = _keyed(models, keys)
    flagged = with_holidays(dates, calendar, kk)
    m = models.withColumnRenamed("holidays", "model_holidays")
    rows = flagged.join(m, list(kk))
    t = F.datediff("ds", "t0") / F.col("t_scale")
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    var = F.col("sigma") ** 2 + F.col("cp_rate") * 2 * F.col("delta_scale") ** 2 * h ** 3 / 3
    out = rows.select(*kk, "ds", "is_future", _trend(t).alias("trend_s"), _event_effect().alias("event_s"),
                      F.sqrt(var).alias("sd_s"), "y_scale")
    yhat = (F.col("trend_s") + F.col("event_s")) * F.col("y_scale")
    band = z * F.col("sd_s") * F.col("y_scale")
    return _unkeyed(out.select(*kk, "ds", "is_future", yhat.alias("yhat"), (yhat - band).alias("yhat_lower"),
                               (yhat + band).alias("yhat_upper"),
                               (F.col("trend_s") * F.col("y_scale")).alias("trend"),
                               (F.col("event_s") * F.col("y_scale")).alias("holidays")), added)


def components(fc: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Trend and event effect of each forecast value."""
    return fc.select(*keys, "ds", "trend", "holidays")


def forecast_direction(fc: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Change from the first to the last future value, in percent, and its direction."""
    fut = fc.filter(F.col("is_future"))
    g = fut.groupBy(*keys).agg(F.min_by("yhat", "ds").alias("first"), F.max_by("yhat", "ds").alias("last"))
    change = F.when(F.col("first") != 0, (F.col("last") - F.col("first")) / F.col("first") * 100)
    return g.select(*keys, "first", "last", change.alias("change_pct"),
                    F.when(change > 0, "up").when(change.isNotNull(), "down").alias("direction"))


# Backtests ----------------------------------------------------------------------

def _cutoff_grid(series: DataFrame, keys, initial: int, period: int, horizon: int) -> DataFrame:
    """Candidate cutoffs per key: last ds - horizon - j * period, while at least ``initial`` days remain."""
    ends = series.groupBy(*keys).agg(F.min("ds").alias("d0"), F.max("ds").alias("dn"))
    jmax = F.floor((F.datediff("dn", "d0") - horizon - initial) / period)
    return (ends.filter(jmax >= 0)
            .select(*keys, "dn", F.explode(F.sequence(F.lit(0), jmax.cast("int"))).alias("j"))
            .select(*keys, "dn", "j", F.date_sub("dn", F.lit(horizon) + F.col("j") * period).alias("cutoff")))


def backtest_cutoffs(series: DataFrame, keys: tuple[str, ...] = (), initial: int = 365, period: int = 30,
                     horizon: int = 90) -> DataFrame:
    """Kept cutoffs with training and test sizes.

    Counts come from one running count per key over series rows and cutoff
    markers sorted by date, so no row is paired with every cutoff.
    """
    added = not keys
    series, keys = _keyed(series, keys)
    grid = _cutoff_grid(series, keys, initial, period, horizon)
    rows = series.select(*keys, F.col("ds").alias("d"), F.lit(0).alias("kind"), F.lit(1).alias("w"),
                         F.lit(None).cast("date").alias("cutoff"), F.lit(None).cast("string").alias("tag"))
    marks_a = grid.select(*keys, F.col("cutoff").alias("d"), F.lit(1).alias("kind"), F.lit(0).alias("w"),
                          "cutoff", F.lit("train").alias("tag"))
    marks_b = grid.select(*keys, F.date_add("cutoff", horizon).alias("d"), F.lit(1).alias("kind"),
                          F.lit(0).alias("w"), "cutoff", F.lit("upto").alias("tag"))
    w = Window.partitionBy(*keys).orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.unionByName(marks_a).unionByName(marks_b).withColumn("cum", F.sum("w").over(w))
    g = (counted.filter(F.col("tag").isNotNull()).groupBy(*keys, "cutoff")
         .agg(F.max(F.when(F.col("tag") == "train", F.col("cum"))).alias("n_train"),
              F.max(F.when(F.col("tag") == "upto", F.col("cum"))).alias("n_upto")))
    return _unkeyed(g.select(*keys, "cutoff", F.col("n_train").cast("bigint").alias("n_train"),
                             (F.col("n_upto") - F.col("n_train")).cast("bigint").alias("n_test"))
                    .filter(F.col("n_test") > 0).orderBy(*keys, "cutoff"), added)


def _j_range(lo: Column, hi: Column, jmax: Column) -> Column:
    """Integers j with lo < j <= hi, clipped to [0, jmax] (lo, hi are real numbers)."""
    start = F.greatest(F.floor(lo) + 1, F.lit(0)).cast("int")
    stop = F.least(F.floor(hi), jmax).cast("int")
    return F.when(stop >= start, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))


def forecast_errors(series: DataFrame, keys: tuple[str, ...] = (), initial: int = 365, period: int = 30,
                    horizon: int = 90) -> DataFrame:
    """Backtest errors by horizon for the last-value forecast.

    For a cutoff, the forecast is y of the latest series row on or before it.
    Each series row is mapped arithmetically to the few cutoff indexes it is
    scored by, and to the cutoffs it is the latest row for, then equi-joined
    to the cutoffs on (key, index).
    """
    added = not keys
    series, keys = _keyed(series, keys)
    cut = backtest_cutoffs(series, keys, initial, period, horizon).select(*keys, "cutoff")
    grid = _cutoff_grid(series, keys, initial, period, horizon)
    cutoffs = grid.join(cut, [*keys, "cutoff"]).select(*keys, "j", "cutoff")
    ends = grid.groupBy(*keys).agg(F.max("dn").alias("dn"), F.max("j").alias("jmax"))
    s = series.join(ends, list(keys))
    base = F.datediff("dn", "ds")
    scored = s.select(*keys, "ds", "y", F.explode(_j_range((base - horizon) / period, base / period,
                                                           F.col("jmax"))).alias("j"))
    nxt = F.lead("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    s2 = s.withColumn("next_ds", nxt)
    lo = F.when(F.col("next_ds").isNull(), F.lit(-1.0)).otherwise((F.datediff("dn", "next_ds") - horizon) / period)
    last_value = s2.select(*keys, F.col("y").alias("yhat"),
                           F.explode(_j_range(lo, (base - horizon) / period, F.col("jmax"))).alias("j"))
    rows = scored.join(cutoffs, [*keys, "j"]).join(last_value, [*keys, "j"])
    err = F.col("y") - F.col("yhat")
    return _unkeyed(rows.groupBy(*keys, F.datediff("ds", "cutoff").alias("horizon_days")).agg(
        F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))).alias("mape"),
        F.count(F.lit(1)).alias("n"))
        .select(*keys, F.col("horizon_days").cast("int"), "mse", F.sqrt("mse").alias("rmse"), "mae", "mape", "n")
        .orderBy(*keys, "horizon_days"), added)


def _cutoffs_local(ds: np.ndarray, initial: int, period: int, horizon: int) -> list:
    d0, dn = ds.min(), ds.max()
    out, j = [], 0
    while True:
        c = dn - np.timedelta64(horizon + j * period, "D")
        if c < d0 + np.timedelta64(initial, "D"):
            break
        if ((ds > c) & (ds <= c + np.timedelta64(horizon, "D"))).any():
            out.append(c)
        j += 1
    return sorted(out)


def backtest(series: DataFrame, calendar: DataFrame, keys: tuple[str, ...] = (), initial: int = 365,
             period: int = 30, horizon: int = 90,
             changepoint_prior_scale: float = CHANGEPOINT_PRIOR_SCALE) -> DataFrame:
    """Refit at every cutoff on data up to it and predict the following ``horizon`` days.

    A series is short, so all of its cutoffs are refitted inside one task;
    series are spread across tasks by key.
    """
    flagged = with_holidays(series.select(*keys, "ds", "y"), calendar, keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ds = pd.to_datetime(pdf["ds"]).to_numpy().astype("datetime64[D]")
        y = pdf["y"].to_numpy(dtype=float)
        hol = list(pdf["holidays"])
        out = []
        for c in _cutoffs_local(ds, initial, period, horizon):
            train = ds <= c
            model = fit_one(ds[train], y[train], [hol[i] for i in np.nonzero(train)[0]], changepoint_prior_scale)
            if model is None:
                continue
            test = np.nonzero((ds > c) & (ds <= c + np.timedelta64(horizon, "D")))[0]
            pred = predict_one(model, ds[test], [hol[i] for i in test])
            for i, p in zip(test, pred):
                row = {k: pdf[k].iloc[0] for k in keys}
                row.update(cutoff=pd.Timestamp(c).date(), ds=pd.Timestamp(ds[i]).date(), y=float(y[i]),
                           yhat=float(p))
                out.append(row)
        return pd.DataFrame(out, columns=[*keys, "cutoff", "ds", "y", "yhat"])

    schema = _key_schema(series, keys) + "cutoff date, ds date, y double, yhat double"
    return flagged.groupBy(*keys).applyInPandas(run, schema)


def backtest_errors(bt: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Errors of backtest predictions by horizon in days (MAPE as a fraction)."""
    err = F.col("y") - F.col("yhat")
    return (bt.groupBy(*keys, F.datediff("ds", "cutoff").cast("int").alias("horizon_days")).agg(
        F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs(F.col("y")))).alias("mape"),
        F.count(F.lit(1)).alias("n"))
        .select(*keys, "horizon_days", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape", "n"))


def event_lift(series: DataFrame, event_month: str = "2017-11-01", lookback: int = 3,
               keys: tuple[str, ...] = ()) -> DataFrame:
    """Event-month value against the mean of the ``lookback`` calendar months before it."""
    ev = F.to_date(F.lit(event_month))
    before = (F.col("ds") >= F.add_months(ev, -lookback)) & (F.col("ds") < ev)
    g = series.groupBy(*keys).agg(F.max(F.when(F.col("ds") == ev, F.col("y"))).alias("actual"),
                                  F.count_if(F.col("ds") == ev).alias("_has"),
                                  F.avg(F.when(before, F.col("y"))).alias("baseline"))
    lift = F.when(F.col("baseline") != 0, (F.col("actual") / F.col("baseline") - 1) * 100)
    return g.filter(F.col("_has") > 0).select(*keys, "actual", "baseline", lift.alias("lift_pct"))


# Reference SQL (DuckDB) for the single marketplace series (at least 100 orders a month).

_SERIES = """
s AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS ds, sum(i.price)::DOUBLE AS y
  FROM order_headers o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status IN ('delivered', 'shipped') AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT o.order_id) >= 100)"""

EVENT_FLAGS_SQL = f"""
WITH {_SERIES}
SELECT s.ds, s.y, e.holiday
FROM s LEFT JOIN event_calendar e
  ON s.ds BETWEEN e.ds + e.lower_window * INTERVAL 1 DAY AND e.ds + e.upper_window * INTERVAL 1 DAY
"""

FUTURE_PERIODS_SQL = f"""
WITH {_SERIES}
SELECT ds, false AS is_future FROM s
UNION ALL
SELECT (max(ds) + i * INTERVAL 1 MONTH)::DATE, true FROM s, range(1, 4) r(i) GROUP BY i HAVING count(*) > 0
"""

BACKTEST_CUTOFFS_SQL = f"""
WITH {_SERIES},
b AS (SELECT min(ds) AS d0, max(ds) AS dn FROM s),
c AS (SELECT (dn - (90 + 30 * j) * INTERVAL 1 DAY)::DATE AS cutoff, d0
      FROM b, range(0, 1000) r(j))
SELECT cutoff, (SELECT count(*) FROM s WHERE s.ds <= c.cutoff)::BIGINT AS n_train,
       (SELECT count(*) FROM s WHERE s.ds > c.cutoff AND s.ds <= c.cutoff + INTERVAL 90 DAY)::BIGINT AS n_test
FROM c WHERE cutoff >= d0 + INTERVAL 365 DAY
  AND EXISTS (SELECT 1 FROM s WHERE s.ds > c.cutoff AND s.ds <= c.cutoff + INTERVAL 90 DAY)
"""

EVENT_LIFT_SQL = f"""
WITH {_SERIES},
a AS (SELECT max(y) FILTER (WHERE ds = DATE '2017-11-01') AS actual,
             count(*) FILTER (WHERE ds = DATE '2017-11-01') AS has,
             avg(y) FILTER (WHERE ds >= DATE '2017-08-01' AND ds < DATE '2017-11-01') AS baseline FROM s)
SELECT actual, baseline, CASE WHEN baseline <> 0 THEN (actual / baseline - 1) * 100 END AS lift_pct
FROM a WHERE has > 0
"""

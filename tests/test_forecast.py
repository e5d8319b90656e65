"""Forecasting: reference SQL, worked examples, brute-force errors and planted effects."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderscope.operators import forecast
from orderscope.plans import queries
from tests.helpers import compare, duck_connection

CASES = [
    (queries.event_flags, forecast.EVENT_FLAGS_SQL),
    (queries.future_periods, forecast.FUTURE_PERIODS_SQL),
    (queries.backtest_cutoffs, forecast.BACKTEST_CUTOFFS_SQL),
    (queries.event_lift, forecast.EVENT_LIFT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    compare(job(spark, folder), duck_connection(folder), sql)


def _months(start_year, start_month, n):
    out, y, m = [], start_year, start_month
    for _ in range(n):
        out.append(date(y, m, 1))
        y, m = y + (m == 12), m % 12 + 1
    return out


def _series(spark, ys, start=(2017, 1), key=None):
    rows = [(d, float(v)) for d, v in zip(_months(*start, len(ys)), ys)]
    df = spark.createDataFrame(rows, "ds date, y double")
    return df if key is None else df.withColumn("k", F.lit(key))


def test_cutoffs_example(spark):
    got = [r.cutoff for r in forecast.backtest_cutoffs(_series(spark, range(20))).collect()]
    assert got == [date(2018, 1, 3), date(2018, 2, 2), date(2018, 3, 4), date(2018, 4, 3), date(2018, 5, 3)]


def test_forecast_errors_brute_force(spark):
    rng = np.random.default_rng(1)
    ys = list(rng.uniform(50, 150, 20))
    ys[7] = 0.0
    rows = forecast.forecast_errors(_series(spark, ys)).collect()
    ds = _months(2017, 1, 20)
    cutoffs = [r.cutoff for r in forecast.backtest_cutoffs(_series(spark, ys)).collect()]
    by_h = {}
    for c in cutoffs:
        yhat = [y for d, y in zip(ds, ys) if d <= c][-1]
        for d, y in zip(ds, ys):
            if c < d <= c + timedelta(days=90):
                by_h.setdefault((d - c).days, []).append((y, yhat))
    assert {r.horizon_days for r in rows} == set(by_h)
    for r in rows:
        pairs = by_h[r.horizon_days]
        assert r.n == len(pairs)
        assert np.isclose(r.mse, np.mean([(y - h) ** 2 for y, h in pairs]))
        assert np.isclose(r.mae, np.mean([abs(y - h) for y, h in pairs]))


def test_event_lift_example(spark):
    df = spark.createDataFrame([(date(2017, 8, 1), 100.0), (date(2017, 9, 1), 110.0), (date(2017, 10, 1), 120.0),
                                (date(2017, 11, 1), 165.0)], "ds date, y double")
    r = forecast.event_lift(df).collect()[0]
    assert (r.baseline, r.lift_pct) == (110.0, 50.0)
    assert forecast.event_lift(df.filter(F.col("ds") < date(2017, 11, 1))).count() == 0


def test_planted_trend_and_event(spark):
    calendar = spark.createDataFrame([("promo", date(2017, 11, 1), 0, 0)],
                                     "holiday string, ds date, lower_window int, upper_window int")
    ys = [1000 + 50 * i for i in range(20)]
    ys[10] += 400  # 2017-11
    series = _series(spark, ys, key="a").unionByName(_series(spark, [5.0], key="tiny"))
    models = forecast.fit_trend(series, calendar, ("k",))
    assert [r.k for r in models.select("k").collect()] == ["a"]
    fc = forecast.forecast(models, forecast.future_periods(series, ("k",)), calendar, ("k",))
    got = {r.ds: r for r in fc.filter(F.col("k") == "a").collect()}
    assert abs(got[date(2017, 11, 1)].holidays - 400) < 40
    assert abs(got[date(2018, 9, 1)].yhat - 2000) < 60
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in got.values())
    direction = forecast.forecast_direction(fc, ("k",)).filter(F.col("k") == "a").collect()[0]
    assert direction.direction == "up"
    m = models.collect()[0].asDict()
    ds = sorted(got)
    local = forecast.predict_one(m, np.array(ds, dtype="datetime64[D]"),
                                 [["promo"] if d == date(2017, 11, 1) else [] for d in ds])
    assert np.allclose(local, [got[d].yhat for d in ds])


def test_backtest_ignores_data_after_cutoff(spark):
    calendar = spark.createDataFrame([], "holiday string, ds date, lower_window int, upper_window int")
    ys = [100.0 + 3 * i for i in range(20)]
    a = forecast.backtest(_series(spark, ys), calendar).collect()
    ys2 = ys[:-1] + [10_000.0]
    b = forecast.backtest(_series(spark, ys2), calendar).collect()
    first_cut = min(r.cutoff for r in a)
    pa = {(r.cutoff, r.ds): r.yhat for r in a if r.cutoff == first_cut}
    pb = {(r.cutoff, r.ds): r.yhat for r in b if r.cutoff == first_cut}
    assert pa and all(np.isclose(pa[k], pb[k]) for k in pa)


def test_empty_series_has_no_future(spark):
    series = spark.createDataFrame([], "ds date, y double")
    assert forecast.future_periods(series).count() == 0


def test_reversed_event_window_matches_no_day(spark):
    calendar = spark.sql("select 'x' holiday, date'2018-01-01' ds, 3 lower_window, 1 upper_window")
    assert forecast.event_days(calendar).count() == 0

"""Fixed-degree fits against NumPy, and laws every forecast satisfies, on the sf0.01 tables."""

import datetime as dt

import numpy as np
import pytest

from rafflecast.functions.polynomials import chebyshev_eval
from rafflecast.plans import forecast


@pytest.fixture(scope="module")
def pools(spark, sf001):
    return forecast.training_set(spark, sf001).toPandas()


def test_cubic_predictions_and_r2_match_numpy(spark, sf001, pools):
    preds = forecast.poly_predict(spark, sf001).toPandas()
    scores = {r.spec_id: r for r in forecast.r2_score(spark, sf001).collect()}
    for spec, p in pools.groupby("spec_id"):
        coef = np.polynomial.polynomial.polyfit(p.x, p.y, 3)
        got = preds[preds.spec_id == spec]
        assert np.allclose(got.y_hat, np.polynomial.polynomial.polyval(got.x, coef), atol=1e-9)
        fitted = np.polynomial.polynomial.polyval(p.x, coef)
        r2 = 1 - ((p.y - fitted) ** 2).sum() / ((p.y - p.y.mean()) ** 2).sum()
        assert scores[spec].r2 == pytest.approx(r2, abs=1e-9)
        assert scores[spec].n == len(p)


def test_poly_fit_sse_matches_lstsq(spark, sf001, pools):
    fits = forecast.poly_fit(spark, sf001).toPandas()
    for spec, p in pools.groupby("spec_id"):
        for degree in (1, 4, 9, 20):
            v = np.polynomial.chebyshev.chebvander(2 * p.x.values - 1, degree)
            beta = np.linalg.lstsq(v, p.y.values, rcond=None)[0]
            sse = ((p.y.values - v @ beta) ** 2).sum()
            got = fits[(fits.spec_id == spec) & (fits.degree == degree)].iloc[0]
            assert got.distinct_x == p.x.nunique()
            assert got.sse == pytest.approx(sse, rel=1e-6, abs=1e-12)


def test_forecast_laws(spark, sf001):
    rows = forecast.forecast_membership(spark, sf001).toPandas()
    requests = {r.spec_id: r for r in spark.read.parquet(f"{sf001}/forecast_requests.parquet")
                .collect()}
    horizon = {r.spec_id: r.horizon for r in forecast.target_horizon(spark, sf001).collect()}
    for spec, f in rows.groupby("spec_id"):
        f = f.sort_values("days_left", ascending=False)
        n = horizon[spec]
        assert list(f.days_left) == list(range(n, 0, -1))
        assert f.est_cum.iloc[-1] == pytest.approx(f.est_daily.sum())
        draw = requests[spec].draw_date
        assert list(f.forecast_date) == [draw - dt.timedelta(days=int(d) - 1) for d in f.days_left]
        assert f.campaign.iloc[0] == requests[spec].target


def test_plain_forecast_evaluates_the_refit_model(spark, sf001):
    plain = forecast.forecast_plain(spark, sf001)
    run = forecast.ForecastRun(spark, sf001)
    check = (plain.join(run.models.select("spec_id", "cheb"), "spec_id")
             .withColumn("again", chebyshev_eval("cheb", "time_frac")).toPandas())
    assert np.allclose(check.est_progress, check.again)
    caps = {r.spec_id: r.capacity for r in run.requests.collect()}
    assert np.allclose(check.est_cum, check.est_progress * check.spec_id.map(caps))


def test_published_job_equals_membership_forecast(spark, sf001, scratch):
    first = forecast.national_forecast_job(spark, sf001, out_dir=scratch).count()
    # A rerun replaces the table; it never appends.
    again = forecast.national_forecast_job(spark, sf001, out_dir=scratch).count()
    rows = forecast.forecast_membership(spark, sf001)
    national = spark.read.parquet(f"{sf001}/forecast_requests.parquet").where("feed = 'national'")
    expected = rows.join(national.select("spec_id"), "spec_id", "left_semi").count()
    assert first == expected == again
    csv = spark.read.option("header", True).csv(f"{scratch}/csv")
    assert csv.count() == expected

"""Forecasts whose model columns the caller names."""

import numpy as np
import pytest

from rafflecast.operators.search import SearchGrid
from rafflecast.plans import forecast

GRID = SearchGrid(shares=(0.2,), seeds=(1, 2), degrees=(1, 2, 3, 4, 5))


def test_default_columns_give_the_plain_forecast(spark, smallest):
    run = forecast.ForecastRun(spark, smallest, grid=GRID)
    named = {(r.spec_id, r.days_left): r.est_progress for r in run.estimated_progress().collect()}
    plain = {(r.spec_id, r.days_left): r.est_progress for r in run.forecast(memberships=False).collect()}
    assert plain and named == plain


def test_days_left_model_equals_a_direct_fit(spark, smallest):
    run = forecast.ForecastRun(spark, smallest, grid=GRID, x="days_left", y="total_progress")
    rows = forecast.forecast_chosen_columns(spark, smallest, GRID).toPandas()
    assert set(rows.run) == {"elapsed", "countdown"}
    assert not rows.duplicated(["spec_id", "run", "days_left"]).any()
    pool, models = run.pool.toPandas(), run.models.collect()
    assert models
    for m in models:
        p = pool[pool.spec_id == m.spec_id]
        p = p[(p.campaign != m.left_campaign) | (p.days_left != m.left_days_left)]
        fit = np.polynomial.Polynomial.fit(p.x, p.y, m.degree)
        got = rows[(rows.spec_id == m.spec_id) & (rows.run == "countdown")]
        assert (got.x == got.days_left).all() and len(got) == got.days_left.max()
        assert got.est_progress.to_numpy() == pytest.approx(fit(got.x.to_numpy()), abs=1e-8)


def test_columns_unknown_for_days_to_come_are_refused(spark, smallest):
    with pytest.raises(ValueError, match="days to come"):
        forecast.ForecastRun(spark, smallest, x="total_cum")

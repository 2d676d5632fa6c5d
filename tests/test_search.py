"""Model search against brute-force NumPy least squares on made-up pools."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from rafflecast.operators import polyfit as PF
from rafflecast.operators import search as S
from rafflecast.plans import forecast


def make_pool(spark, n_per=(30, 25), noise=0.01, seed=7, cubic=False):
    rng = np.random.default_rng(seed)
    rows = []
    for spec in (1, 2):
        for c, n in enumerate(n_per):
            for d in range(1, n + 1):
                x = (n - d) / (n - 1)
                y = (0.1 + 0.5 * x - 0.3 * x ** 2 + 0.6 * x ** 3) if cubic else math.sqrt(x)
                y += 0 if cubic else noise * rng.standard_normal()
                rows.append((spec, f"camp {c}", d, float(x), float(y)))
    return spark.createDataFrame(rows, "spec_id long, campaign string, days_left int, x double, y double")


def vander(x, deg):
    return np.polynomial.chebyshev.chebvander(2 * np.asarray(x) - 1, deg)


def test_grid_scores_match_lstsq(spark):
    grid = S.SearchGrid(shares=(0.2, 0.14), seeds=(1, 2, 3), degrees=(1, 2, 3, 5, 8, 20, 25))
    pool = make_pool(spark)
    ranked = S.ranked_pool(pool, grid.seeds)
    cands = S.score_candidates(pool, grid).toPandas()
    p = pool.toPandas()
    r = ranked.toPandas()
    for (spec, seed, rnd), _ in cands.groupby(["spec_id", "seed", "round"]):
        share = grid.shares[rnd - 1]
        rows = r[(r.spec_id == spec) & (r.seed == seed)]
        t = math.ceil(share * len(rows))
        test, train = rows[rows["rank"] <= t], rows[rows["rank"] > t]
        for deg in grid.degrees:
            beta = np.linalg.lstsq(vander(train.x, deg), train.y, rcond=None)[0]
            yh = vander(test.x, deg) @ beta
            r2 = 1 - ((test.y - yh) ** 2).sum() / ((test.y - test.y.mean()) ** 2).sum()
            got = cands[(cands.spec_id == spec) & (cands.seed == seed) & (cands["round"] == rnd)
                        & (cands.degree == deg)]
            assert got.test_rows.iloc[0] == t
            assert got.r2.iloc[0] == pytest.approx(r2, rel=1e-6, abs=1e-8)
    assert len(p) == 110


def test_exact_cubic_recovered_and_high_degree_skipped(spark):
    pool = make_pool(spark, n_per=(6,), cubic=True)
    fits = PF.fit_pools(pool, [3, 6]).collect()
    by = {(r.spec_id, r.degree): r for r in fits}
    assert by[(1, 3)].coef == pytest.approx([0.1, 0.5, -0.3, 0.6], abs=1e-9)
    assert by[(1, 3)].sse == pytest.approx(0.0, abs=1e-12)
    assert by[(1, 6)].sse is None and by[(1, 6)].coef is None


def test_holdout_ranks_ignore_row_order_and_partitioning(spark):
    pool = spark.createDataFrame([(1, "c", d, d / 49.0, 0.0) for d in range(50)],
                                 "spec_id long, campaign string, days_left int, x double, y double")
    a = S.ranked_pool(pool, (5,)).where(f"rank <= {math.ceil(0.14 * 50)}")
    b = S.ranked_pool(pool.repartition(7).orderBy(F.rand(3)), (5,)).where("rank <= 8")
    assert a.count() == 8
    assert sorted(r.days_left for r in a.collect()) == sorted(r.days_left for r in b.collect())


def candidates(spark, rows):
    return spark.createDataFrame(rows, S.CANDIDATE_SCHEMA)


def test_early_stop_ignores_later_rounds_and_breaks_ties(spark):
    grid = S.SearchGrid()
    rows = [(1, 1, 0.2, 1, 1, 5, 0.5), (1, 2, 0.19, 4, 2, 5, 0.995), (1, 2, 0.19, 2, 3, 5, 0.995),
            (1, 3, 0.18, 1, 1, 5, 0.999),
            (2, 1, 0.2, 3, 2, 5, 0.9), (2, 1, 0.2, 3, 1, 5, 0.9), (2, 1, 0.2, 1, 9, 5, None)]
    win = {r.spec_id: r for r in S.early_stop_search(candidates(spark, rows), grid).collect()}
    assert (win[1].rounds_run, win[1].round, win[1].seed, win[1].degree) == (2, 2, 2, 3)
    assert (win[2].rounds_run, win[2].seed, win[2].degree) == (7, 3, 1)
    top = S.top_candidates(candidates(spark, rows), grid).where("spec_id = 1").collect()
    assert [(r.rank, r.round, r.seed) for r in sorted(top, key=lambda r: r.rank)] == [
        (1, 2, 2), (2, 2, 4), (3, 1, 1)]


def test_r2_guards():
    half = np.full(3, 0.5)
    assert PF.r2_value(0.0, half[:1]) is None
    assert PF.r2_value(0.0, half) == 1.0
    assert PF.r2_value(0.1, half) == 0.0


def test_finalists_give_the_same_winner_and_top_three(spark):
    grid = S.SearchGrid(shares=(0.2, 0.17, 0.14), seeds=(1, 2, 3, 4), degrees=tuple(range(1, 9)))
    pool = make_pool(spark, n_per=(14, 11), noise=0.05)
    full = S.score_candidates(pool, grid)
    kept = S.score_candidates(pool, grid, keep_top=grid.top_k)
    assert kept.count() < full.count()
    assert sorted(S.early_stop_search(full, grid).collect()) == sorted(
        S.early_stop_search(kept, grid).collect())
    assert sorted(S.top_candidates(full, grid).collect()) == sorted(
        S.top_candidates(kept, grid).collect())


def test_finalists_end_with_the_round_that_reaches_the_threshold(spark):
    grid = S.SearchGrid(shares=(0.2, 0.17, 0.14), seeds=tuple(range(1, 10)), degrees=(1, 2, 3))
    pool = make_pool(spark, n_per=(14, 11), noise=0.0)
    kept = S.score_candidates(pool, grid, keep_top=grid.top_k)
    assert {r["round"] for r in kept.select("round").distinct().collect()} == {1}
    assert kept.select("spec_id", "seed").distinct().count() == 9 * pool.select("spec_id").distinct().count()


@pytest.mark.parametrize("points, places", [(1, 5), (12, 5), (60, 59), (300, 100)])
def test_holdout_errors_equal_single_fits(points, places):
    rng = np.random.default_rng(points)
    x = rng.integers(0, places + 1, points) / places
    y = np.sqrt(x) + 0.01 * rng.standard_normal(points)
    holdouts = PF.Holdouts(x, y, 49)
    for _ in range(10):
        test, train = np.split(rng.permutation(points), [math.ceil(0.2 * points)])
        got = holdouts.squared_errors(train, test)
        expected = PF.Fits(x[train], y[train], 49).squared_errors(x[test], y[test])
        assert got == pytest.approx(expected, rel=1e-5, abs=1e-8)


def extended_fit(x, y, degree, at):
    """The least-squares fit at other points, solved in extended precision.

    Points are followed by the places to evaluate; only the points (``n``) count in products.
    """
    n, u = len(x), 2 * np.concatenate([x, at]).astype(np.longdouble) - 1
    q = np.ones((degree + 1, len(u)), np.longdouble)
    for k in range(degree + 1):
        if k:
            q[k] = u * q[k - 1]
        for done in [*q[:k], *q[:k]]:
            q[k] -= (done[:n] @ q[k, :n]) * done
        q[k] /= np.sqrt(q[k, :n] @ q[k, :n])
    return ((q[:, :n] @ np.asarray(y, np.longdouble)) @ q[:, n:]).astype(float)


def test_search_and_refit_match_direct_least_squares_on_the_tables(spark, smallest):
    """Winning scores and refits of all degrees and shares, on pools of the forecast requests."""
    run = forecast.ForecastRun(spark, smallest)
    pools = {k: g for k, g in run.pool.toPandas().groupby("spec_id")}
    ranks = run.ranked.toPandas().set_index(["spec_id", "seed"]).sort_index()
    cands = run.candidates.sample(0.02, seed=4).toPandas()
    assert set(cands.degree) == set(run.grid.degrees) and set(cands["round"]) == set(range(1, 8))
    for c in cands.dropna(subset="r2").itertuples():
        rows = ranks.loc[(c.spec_id, c.seed)]
        test = rows["rank"] <= c.test_rows
        y = rows.y[test]
        sse = ((y - extended_fit(rows.x[~test], rows.y[~test], c.degree, rows.x[test])) ** 2).sum()
        r2 = 1 - sse / ((y - y.mean()) ** 2).sum()
        if r2 > -1000:
            assert c.r2 == pytest.approx(r2, rel=1e-6, abs=1e-8)
        else:  # no solver has correct digits where a fit swings that far between its points
            assert c.r2 < -100
    for m in run.models.collect():
        rows = pools[m.spec_id]
        rows = rows[(rows.campaign != m.left_campaign) | (rows.days_left != m.left_days_left)]
        at = np.linspace(0, 1, 50)
        assert vander(at, m.degree) @ np.array(m.cheb) == pytest.approx(
            extended_fit(rows.x, rows.y, m.degree, at), abs=1e-8)


def test_high_degree_fit_matches_rational_arithmetic():
    """Normal equations solved without rounding, where fixed bases lose most digits."""
    rng = np.random.default_rng(3)
    x = np.delete(np.arange(65) / 64, rng.choice(65, 25, replace=False))
    y = np.round(2 ** 12 * (np.sqrt(x) + 0.01 * rng.standard_normal(len(x)))) / 2 ** 12
    at, degree = np.arange(17) / 16, 30
    exact_x, exact_y = [Fraction(v) for v in x.tolist()], [Fraction(v) for v in y.tolist()]
    sums = [sum(v ** k for v in exact_x) for k in range(2 * degree + 1)]
    rows = [[*sums[i:i + degree + 1], sum(v ** i * w for v, w in zip(exact_x, exact_y, strict=True))]
            for i in range(degree + 1)]
    for i in range(degree + 1):
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for j in range(degree + 1):
            if j != i:
                rows[j] = [a - rows[j][i] * b for a, b in zip(rows[j], rows[i], strict=True)]
    expected = [float(sum(row[-1] * Fraction(v) ** k for k, row in enumerate(rows))) for v in at.tolist()]
    assert PF.Fits(x, y, degree).values(at)[degree] == pytest.approx(expected, rel=1e-8, abs=1e-8)
    assert extended_fit(x, y, degree, at) == pytest.approx(expected, rel=1e-11, abs=1e-11)


def test_inputs_outside_the_unit_range_raise():
    with pytest.raises(ValueError, match="between 0 and 1"):
        PF.Fits(np.array([0.5, 30.0]), np.array([0.1, 0.2]), 1)

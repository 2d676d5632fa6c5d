"""The worked example: two campaigns, one request, a linear curve (made-up sales)."""

import datetime as dt

import pytest

from rafflecast.plans import curves, forecast
from tests.tables import edition, request, sale, write_tables

CATALOG = [edition(1, "A 1", "2024-01-05", 100), edition(2, "A 2", "2024-02-05", 100)]
SALES = [sale(1, "2024-01-01", 10), sale(1, "2024-01-02", 10), sale(1, "2024-01-02", 5, "Membresias"),
         sale(1, "2024-01-03", 10), sale(1, "2024-01-04", 6), sale(1, "2024-01-05", 3),
         sale(1, "2024-1-6", 1), sale(2, "2024-02-01", 10), sale(2, "2024-02-02", 10),
         sale(2, "2024-02-03", 1)]
REQUESTS = [request(1, "A 2", 200, "2024-02-05", ["A 1", "A 2"])]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("example")), raffle_editions=CATALOG,
                        physical_daily_sales=SALES, forecast_requests=REQUESTS)


def test_curves(spark, folder):
    rows = {(r.campaign, r.days_left): r for r in curves.progress_curves(spark, folder).collect()}
    a1 = [v for d in (4, 3, 2, 1) for v in (rows[("A 1", d)].time_frac,
                                            rows[("A 1", d)].regular_progress)]
    assert a1 == pytest.approx([0, 0.1, 1 / 3, 0.2, 2 / 3, 0.3, 1, 0.4])
    assert rows[("A 1", 1)].quantity == 10  # 6 + 3 + 1 after folding late sales
    assert rows[("A 1", 3)].member_qty == 5
    a2 = [v for d in (4, 3, 2) for v in (rows[("A 2", d)].time_frac,
                                         rows[("A 2", d)].regular_progress)]
    assert a2 == pytest.approx([0, 0.1, 1 / 3, 0.2, 2 / 3, 0.21])


def test_membership_forecast(spark, folder):
    out = sorted(forecast.forecast_membership(spark, folder).collect(), key=lambda r: -r.days_left)
    assert [r.days_left for r in out] == [4, 3, 2, 1]
    assert [r.est_cum for r in out] == pytest.approx([20, 45, 65, 85])
    assert [r.est_daily for r in out] == pytest.approx([20, 25, 20, 20])
    assert [r.forecast_date for r in out] == [dt.date(2024, 2, d) for d in (2, 3, 4, 5)]
    assert [r.day_key for r in out] == [453242, 453252, 453262, 453272]


def test_plain_forecast(spark, folder):
    out = sorted(forecast.forecast_plain(spark, folder).collect(), key=lambda r: -r.days_left)
    assert [r.est_cum for r in out] == pytest.approx([20, 40, 60, 80])
    assert [r.time_frac for r in out] == pytest.approx([0, 1 / 3, 2 / 3, 1])
    assert [r.est_progress_daily for r in out] == pytest.approx([0.1, 0.1, 0.1, 0.1])


def test_search_picks_degree_one_and_stops(spark, folder):
    win = forecast.early_stop_search(spark, folder).collect()[0]
    assert (win.rounds_run, win.round, win.seed, win.degree) == (1, 1, 1, 1)
    assert win.r2 == pytest.approx(1.0)
    refit = forecast.refit_best(spark, folder).collect()[0]
    assert refit.n_fit == 5
    assert refit.coef == pytest.approx([0.25, 0.15])  # 0.1 + 0.3 x = 0.25 + 0.15 (2x - 1)


def test_late_sales_lost_without_day_one(spark, tmp_path):
    sales = [s for s in SALES if s[2] != "2024-01-04"]
    folder = write_tables(spark, str(tmp_path), raffle_editions=CATALOG,
                          physical_daily_sales=sales)
    rows = {(r.campaign, r.days_left): r for r in curves.progress_curves(spark, folder).collect()}
    assert min(d for c, d in rows if c == "A 1") == 2
    report = {r.campaign: r for r in curves.late_sales_report(spark, folder).collect()}
    assert (report["A 1"].late_qty, report["A 1"].folded_qty, report["A 1"].lost_qty) == (4, 0, 4)


def test_invalid_requests_are_rejected(spark, tmp_path):
    reqs = REQUESTS + [request(2, "missing", 10, "2024-02-05", ["A 1"]),
                       request(3, "A 1", 0, "2024-01-06", ["A 2", "A 1"])]
    folder = write_tables(spark, str(tmp_path / "t"), raffle_editions=CATALOG,
                          physical_daily_sales=SALES, forecast_requests=reqs)
    checks = {r.spec_id: r for r in forecast.spec_validation(spark, folder).collect()}
    assert checks[1].valid and checks[1].reasons == []
    assert checks[2].reasons == ["few_target_rows", "short_training", "target_not_in_catalog"]
    assert checks[3].reasons == ["bad_capacity"]
    published = forecast.national_forecast_job(spark, folder, out_dir=str(tmp_path / "job"))
    assert {r.campaign for r in published.collect()} == {"A 2"}
    rejects = spark.read.parquet(str(tmp_path / "job" / "rejects")).collect()
    assert sorted(r.spec_id for r in rejects) == [2, 3]


def test_backtest_holds_out_each_listed_campaign(spark, tmp_path):
    catalog = CATALOG + [edition(3, "A 0", "2023-12-05", 100)]
    # Made-up sales: "A 0" sells exactly like "A 1", a month earlier.
    sales = SALES + [sale(3, f"2023-12-0{d}", q) for d, q in ((1, 10), (2, 10), (3, 10), (4, 10))]
    reqs = [request(1, "A 2", 200, "2024-02-05", ["A 0", "A 1", "A 2"])]
    folder = write_tables(spark, str(tmp_path), raffle_editions=catalog,
                          physical_daily_sales=sales, forecast_requests=reqs)
    rows = {r.campaign: r for r in forecast.forecast_backtest(spark, folder).collect()}
    assert set(rows) == {"A 0", "A 1"}
    assert rows["A 0"].points == 4 and rows["A 0"].spec_id == 1
    assert rows["A 0"].mae == pytest.approx(0.0, abs=1e-9)

"""Forecast jobs: from daily feeds and requests to published day-by-day forecasts.

``ForecastRun`` builds the shared intermediates once per call (curves for
both feed sets, request statistics, pools, rankings, candidates, models) and
checkpoints the reused ones to the shared folder, so that a lost executor
never forces recomputation from the raw feeds. Every public function takes
``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rafflecast.functions.polynomials import powers
from rafflecast.operators import curves as C
from rafflecast.operators import forecast as FC
from rafflecast.operators import polyfit as PF
from rafflecast.operators import requests as R
from rafflecast.operators import search as S
from rafflecast.operators.extracts import digital_daily_feed
from rafflecast.plans.curves import stacked_feeds
from rafflecast.plans.extracts import physical_daily_feed
from rafflecast.schemas import LEDGER_FORECAST, PUBLISHED_FORECAST
from rafflecast.session import materialize, output_path, ship_package
from rafflecast.sources.csv_io import write_csv
from rafflecast.sources.published import conform, publish_table
from rafflecast.sources.tables import Tables


class ForecastRun:
    """Shared intermediates of the forecast jobs for one folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, feed: str | None = None,
                 grid: S.SearchGrid | None = None, requests: DataFrame | None = None,
                 curves: DataFrame | None = None, exclude: DataFrame | None = None,
                 ignored_reasons: tuple[str, ...] = (), x: str = R.DEFAULT_X, y: str = R.DEFAULT_Y,
                 horizon: DataFrame | None = None):
        if x not in (R.DEFAULT_X, "days_left"):
            raise ValueError(f"{x} isn't known for days to come; use {R.DEFAULT_X} or days_left")
        self.spark = spark
        # Curve columns that models take as input and estimate.
        self.x, self.y = x, y
        self.ignored_reasons = ignored_reasons
        # Extra (spec_id, campaign, days_left) points to leave out of the pools.
        self.exclude = exclude
        if curves is not None:
            self.__dict__["curves"] = curves
        if horizon is not None:
            self.__dict__["horizon"] = horizon
        ship_package(spark)
        self.tables = Tables(spark, tables_dir)
        self.grid = grid or S.SearchGrid()
        if requests is None:
            requests = self.tables.forecast_requests
        if feed is not None:
            requests = requests.where(F.col("feed") == feed)
        self.requests = requests
        self.feed = feed
        self.catalog = self.tables.raffle_editions

    @cached_property
    def curves(self) -> DataFrame:
        """Progress curves keyed by curve_set: 'national' (both feeds) and 'digital'.

        A run for one feed builds only its set, and for 'digital' reads only the online feed.
        """
        if self.feed is not None:
            feeds = ("digital",) if self.feed == "digital" else ("physical", "digital")
            rows = C.counted_rows(stacked_feeds(self.tables, feeds), self.catalog)
            return materialize(C.progress_curves(rows.withColumn("curve_set", F.lit(self.feed)),
                                                 self.catalog, by=("curve_set",)))
        counted = C.counted_rows(stacked_feeds(self.tables), self.catalog)
        return materialize(C.curves_by_feed(counted, self.catalog))

    @cached_property
    def stats(self) -> DataFrame:
        return materialize(R.target_stats(self.requests, self.curves))

    @cached_property
    def horizon(self) -> DataFrame:
        return R.target_horizon(self.requests, self.stats, self.catalog)

    @cached_property
    def pool(self) -> DataFrame:
        pool = R.training_set(self.requests, self.stats, self.curves, self.x, self.y)
        if self.exclude is not None:
            pool = pool.join(self.exclude, ["spec_id", "campaign", "days_left"], "left_anti")
        return materialize(pool)

    @cached_property
    def validation(self) -> DataFrame:
        return materialize(R.spec_validation(self.requests, self.stats, self.catalog, self.pool))

    @cached_property
    def searched(self) -> DataFrame:
        """The pooled points of the requests that can be forecast."""
        return self.scaled(self.pool.join(self.valid_ids(), "spec_id", "left_semi"))

    def scaled(self, points: DataFrame) -> DataFrame:
        """Points with x brought to the 0..1 that models work on; time shares are there already."""
        if self.x == R.DEFAULT_X:
            return points
        longest = (self.pool.select("spec_id", "x").union(self.horizon.select("spec_id", "horizon"))
                   .groupBy("spec_id").agg(F.max("x").alias("longest")))
        return points.join(longest, "spec_id").withColumn("x", F.col("x") / F.col("longest")).drop("longest")

    def estimated_progress(self) -> DataFrame:
        """``x`` and the model's ``est_progress`` for each day ahead of the valid requests."""
        days = self.grid_days.join(self.valid_ids(), "spec_id", "left_semi")
        if self.x != R.DEFAULT_X:
            days = days.withColumn("x", F.col(self.x).cast("double"))
        shares = FC.predict(self.scaled(days), self.models, out="est_progress")
        return days.join(shares.drop("x"), ["spec_id", "days_left"])

    @cached_property
    def ranked(self) -> DataFrame:
        """Every pooled point once per seed with its rank (recomputed where used)."""
        return S.ranked_pool(self.pool, self.grid.seeds)

    @cached_property
    def candidates(self) -> DataFrame:
        """Every scored candidate (all shares, seeds and degrees)."""
        return materialize(S.score_candidates(self.searched, self.grid))

    @cached_property
    def finalists(self) -> DataFrame:
        """The candidates that can still reach a request's top k: enough for the search."""
        return materialize(S.score_candidates(self.searched, self.grid, keep_top=self.grid.top_k))

    @cached_property
    def winners(self) -> DataFrame:
        return S.early_stop_search(self.finalists, self.grid)

    @cached_property
    def models(self) -> DataFrame:
        return materialize(S.refit_best(self.searched, self.winners))

    @cached_property
    def grid_days(self) -> DataFrame:
        return R.horizon_grid(self.horizon)

    def fixed_degree_fit(self, degree: int) -> DataFrame:
        """Least-squares fit of one degree to each whole pool (requests with enough distinct x)."""
        return PF.fit_pools(self.pool, [degree]).where(F.col("cheb").isNotNull())

    def judged(self) -> DataFrame:
        """Every request with the ``reasons`` against it, apart from those this run ignores."""
        ignored = F.array(*map(F.lit, self.ignored_reasons)).cast("array<string>")
        return self.validation.select("spec_id", "target", F.array_except("reasons", ignored).alias("reasons"))

    def valid_ids(self) -> DataFrame:
        """Requests without a reason against them."""
        return self.judged().where(F.size("reasons") == 0).select("spec_id")

    def write_rejects(self, name: str, out_dir: str | None = None) -> None:
        """Write requests that give no forecast, with their reasons."""
        valid = F.size("reasons") == 0
        unscored = (self.judged().where(valid).join(self.models, "spec_id", "left_anti")
                    .withColumn("reasons", F.array(F.lit("no_scored_model"))))
        rejects = self.judged().where(~valid).unionByName(unscored)
        rejects.write.mode("overwrite").parquet(out_dir or output_path(self.spark, "rejects", name))

    def estimates(self, memberships: bool) -> DataFrame:
        """Shares, tickets and dates of every day ahead, for each valid request with a winning model."""
        valid = self.valid_ids()
        grid = self.grid_days.join(valid, "spec_id", "left_semi")
        shares = FC.predict(grid, self.models, out="est_progress")
        est = FC.ticket_estimates(shares, self.requests)
        if memberships:
            est = FC.membership_overlay(est, R.membership_profile(self.requests, self.stats,
                                                                  self.curves))
        dates = FC.calendar_dates(grid, self.requests)
        keys = FC.day_keys(dates, self.horizon)
        return (est.join(dates, ["spec_id", "days_left"])
                .join(keys.select("spec_id", "days_left", "campaign_id", "day_key"),
                      ["spec_id", "days_left"])
                .join(self.requests.select("spec_id", F.col("target").alias("campaign")), "spec_id"))

    def forecast(self, memberships: bool) -> DataFrame:
        """Forecast rows of every valid request with a winning model."""
        out = self.estimates(memberships)
        if memberships:
            return out.select("spec_id", "campaign_id", "campaign", "days_left", "est_cum",
                              "est_daily", "forecast_date", "day_key")
        return out.select("spec_id", "campaign_id", "campaign", "days_left",
                          F.col("x").alias("time_frac"), "est_progress", "est_cum", "est_daily",
                          "est_progress_daily", "forecast_date", "day_key")


# ---- request-level views ----------------------------------------------------------------

def target_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Horizon and campaign id of each request's target."""
    return ForecastRun(spark, tables_dir).horizon


def target_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each target has curve rows and any membership sales."""
    return R.target_flags(ForecastRun(spark, tables_dir).stats)


def spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the reasons it cannot be forecast."""
    return ForecastRun(spark, tables_dir).validation


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled training points of each request."""
    return ForecastRun(spark, tables_dir).pool


def horizon_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days-left grid with evenly spaced time shares per request."""
    return ForecastRun(spark, tables_dir).grid_days


def membership_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership tickets per day each request adds to its forecast."""
    run = ForecastRun(spark, tables_dir)
    return R.membership_profile(run.requests, run.stats, run.curves)


def calendar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date of every horizon day."""
    run = ForecastRun(spark, tables_dir)
    return FC.calendar_dates(run.grid_days, run.requests)


def day_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-day key of every horizon day."""
    run = ForecastRun(spark, tables_dir)
    return FC.day_keys(FC.calendar_dates(run.grid_days, run.requests), run.horizon)


# ---- fixed-degree fits -------------------------------------------------------------------

CUBIC = 3


def poly_features(spark: SparkSession, tables_dir: str, degree: int = CUBIC) -> DataFrame:
    """Powers x^0..x^degree of every pooled point."""
    pool = ForecastRun(spark, tables_dir).pool
    return pool.select("spec_id", "campaign", "days_left", powers("x", degree).alias("powers"), "y")


def poly_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of every degree 1..49 to each whole pool."""
    run = ForecastRun(spark, tables_dir)
    return PF.fit_pools(run.pool, run.grid.degrees).select("spec_id", "degree", "n", "distinct_x",
                                                           "sse", "r2_fit")


def _cubic_predictions(run: ForecastRun) -> DataFrame:
    fit = run.fixed_degree_fit(CUBIC)
    return FC.predict(run.grid_days, fit, out="y_hat")


def poly_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cubic fit of each pool evaluated on the request's horizon."""
    return _cubic_predictions(ForecastRun(spark, tables_dir)).select("spec_id", "days_left", "x",
                                                                     "y_hat")


def r2_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R^2 of each request's cubic fit on its own pooled points."""
    run = ForecastRun(spark, tables_dir)
    fitted = FC.predict(run.pool, run.fixed_degree_fit(CUBIC), out="y_hat")
    agg = fitted.groupBy("spec_id").agg(
        F.count("*").alias("n"), F.sum((F.col("y") - F.col("y_hat")) ** 2).alias("sse"),
        (F.var_pop("y") * F.count("*")).alias("sst"),
        (F.min("y") == F.max("y")).alias("constant"))
    r2 = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
          .when(F.col("constant") | (F.col("sst") <= 0),
                F.when(F.col("sse") <= 1e-20, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst")))
    return agg.select("spec_id", "n", r2.alias("r2"))


def _cubic_estimates(run: ForecastRun) -> DataFrame:
    shares = _cubic_predictions(run).withColumnRenamed("y_hat", "est_progress")
    return FC.ticket_estimates(shares, run.requests)


def ticket_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative and daily ticket estimates from the cubic fit's shares."""
    return _cubic_estimates(ForecastRun(spark, tables_dir)).select(
        "spec_id", "days_left", "est_progress", "est_cum", "est_daily", "est_progress_daily")


def membership_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cubic-fit daily estimates plus each request's membership profile, re-accumulated."""
    run = ForecastRun(spark, tables_dir)
    est = FC.membership_overlay(_cubic_estimates(run),
                                R.membership_profile(run.requests, run.stats, run.curves))
    return est.select("spec_id", "days_left", "est_daily", "est_cum")


# ---- the search --------------------------------------------------------------------------

def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded rank of every pooled point for seeds 1..49."""
    return ForecastRun(spark, tables_dir).ranked.select("spec_id", "seed", "campaign",
                                                        "days_left", "rank")


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout R^2 of every seed and degree at test share 0.20."""
    run = ForecastRun(spark, tables_dir, grid=S.SearchGrid(shares=(0.20,)))
    return run.candidates.select("spec_id", "seed", "degree", "test_rows", "r2")


def early_stop_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning candidate of the round-by-round search of each request."""
    return ForecastRun(spark, tables_dir).winners


def top_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best three candidates of each request's search."""
    run = ForecastRun(spark, tables_dir)
    return S.top_candidates(run.finalists, run.grid)


def search_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: rounds run, candidates scored and skipped, best and runner-up R^2."""
    run = ForecastRun(spark, tables_dir)
    return S.search_summary(run.candidates, run.grid)


def refit_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning model refit on all pooled points but one.

    ``coef`` holds c_0..c_degree of the sum of c_k * T_k(2x - 1), the form that forecasts evaluate.
    """
    return ForecastRun(spark, tables_dir).models.withColumnRenamed("cheb", "coef")


# ---- forecasts and jobs ------------------------------------------------------------------

def forecast_plain(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Day-by-day share and ticket forecast of every valid request, without memberships."""
    run = ForecastRun(spark, tables_dir)
    run.write_rejects("forecast_plain", rejects_dir)
    return run.forecast(memberships=False)


def forecast_membership(spark: SparkSession, tables_dir: str,
                        rejects_dir: str | None = None) -> DataFrame:
    """Day-by-day ticket forecast of every valid request, memberships included."""
    run = ForecastRun(spark, tables_dir)
    run.write_rejects("forecast_membership", rejects_dir)
    return run.forecast(memberships=True)


def forecast_chosen_columns(spark: SparkSession, tables_dir: str,
                            grid: S.SearchGrid | None = None) -> DataFrame:
    """Total progress, memberships included, forecast by elapsed time and by days left."""
    elapsed = ForecastRun(spark, tables_dir, grid=grid, y="total_progress")
    countdown = ForecastRun(spark, tables_dir, grid=grid, curves=elapsed.curves, x="days_left",
                            y="total_progress")
    rows = [run.estimated_progress().withColumn("run", F.lit(name))
            for name, run in (("elapsed", elapsed), ("countdown", countdown))]
    capacity = elapsed.requests.select("spec_id", "capacity")
    return rows[0].unionByName(rows[1]).join(capacity, "spec_id").select(
        "spec_id", "run", "days_left", "x", "est_progress",
        (F.col("est_progress") * F.col("capacity")).alias("est_cum"))


def publishable(forecasts: DataFrame, schema: StructType = PUBLISHED_FORECAST) -> DataFrame:
    """Forecast rows in the published table's column order and types."""
    return conform(forecasts, schema)


def run_forecast_job(spark: SparkSession, tables_dir: str | Mapping[str, DataFrame], feed: str, table: str,
                     out_dir: str | None = None, table_path: str | None = None,
                     schema: StructType = PUBLISHED_FORECAST) -> DataFrame:
    """Forecast every valid request of one feed and publish the forecasts."""
    return publish_forecasts(ForecastRun(spark, tables_dir, feed=feed), table, out_dir, table_path, schema)


def publish_forecasts(run: ForecastRun, table: str, out_dir: str | None = None, table_path: str | None = None,
                      schema: StructType = PUBLISHED_FORECAST) -> DataFrame:
    """Publish the forecasts of a run.

    Writes the rejected requests, one CSV folder with all forecasts, and
    creates or replaces the published table; returns the published table.
    """
    base = out_dir or output_path(run.spark, "jobs", table)
    run.write_rejects(table, f"{base}/rejects")
    published = materialize(publishable(run.forecast(memberships=True), schema))
    write_csv(published, f"{base}/csv")
    return publish_table(published, table, schema,
                         path=table_path or f"{base}/table")


def national_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of all national requests from both feeds, published as one table."""
    return run_forecast_job(spark, tables_dir, "national", "national_forecast", out_dir)


def digital_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of all digital requests from the online feed alone, published as one table."""
    return run_forecast_job(spark, tables_dir, "digital", "digital_forecast", out_dir)


def feeds_from_sales(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Both daily feeds built from ticket ledgers, receipts and online purchases."""
    t = Tables(spark, tables_dir)
    physical = physical_daily_feed(spark, tables_dir).withColumns({
        "day_key": F.lit(None), "trad_channel": F.lit(None), "sale_date": F.date_format("sale_date", "yyyy-MM-dd")})
    digital = digital_daily_feed(t.online_purchases, t.raffle_editions).withColumn("day_key", F.lit(None))
    return {"physical_daily_sales": physical, "digital_daily_sales": digital,
            "raffle_editions": t.raffle_editions, "forecast_requests": t.forecast_requests}


def ledger_forecast_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """National forecasts straight from tickets, receipts and purchases, published as a table of their own."""
    return run_forecast_job(spark, feeds_from_sales(spark, tables_dir), "national", "ledger_forecast", out_dir,
                            schema=LEDGER_FORECAST)


# ---- comparisons with actual sales -------------------------------------------------------

def forecast_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National forecasts beside the target's actual cumulative sales on days already sold."""
    run = ForecastRun(spark, tables_dir, feed="national")
    forecasts = publishable(run.forecast(memberships=True))
    actual = run.curves.where(F.col("curve_set") == "national").select(
        "campaign", F.col("days_left").cast("long").alias("days_left"),
        F.col("total_cum").alias("actual_cum"))
    out = forecasts.join(actual, ["campaign", "days_left"], "inner")
    error = F.col("est_cum") - F.col("actual_cum")
    return out.select("campaign_id", "days_left", "forecast_date", "actual_cum", "est_cum",
                      error.alias("error"),
                      F.try_divide(error, F.col("actual_cum").cast("double")).alias("rel_error"))


def daily_actual_vs_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each national forecast day beside the tickets recorded on that calendar day."""
    forecasts = publishable(ForecastRun(spark, tables_dir, feed="national").forecast(memberships=True))
    t = Tables(spark, tables_dir)
    counted = C.counted_rows(stacked_feeds(t), t.raffle_editions)
    actual = counted.groupBy("campaign_id", F.col("sale_date").alias("forecast_date")).agg(
        F.sum("qty").alias("actual_qty"))
    return forecasts.join(actual, ["campaign_id", "forecast_date"], "left").select(
        "day_key", "campaign_id", "forecast_date", "est_daily", "actual_qty")


def holdout_requests(requests: DataFrame, curves: DataFrame) -> DataFrame:
    """One request per (request, listed campaign other than the target with curve rows).

    The held-out campaign becomes the target and is removed from the training
    list; the rest of the list (the original target included) trains the model.
    Capacity is 1, since only shares are compared.
    """
    listed = (R.request_members(requests).join(
        R.with_curve_set(requests).select("spec_id", "target", "curve_set", "training", "draw_date",
                                          "feed"), "spec_id")
        .where(F.col("campaign") != F.col("target")))
    has_curve = curves.select("curve_set", "campaign").distinct()
    listed = listed.join(has_curve, ["curve_set", "campaign"], "left_semi")
    first = listed.groupBy("spec_id", "campaign").agg(F.min("pos").alias("pos"))
    listed = listed.join(first, ["spec_id", "campaign", "pos"])
    return listed.select(
        F.xxhash64("spec_id", "pos").alias("spec_id"),
        F.col("campaign").alias("target"), F.lit(1).cast("long").alias("capacity"), "draw_date",
        F.filter("training", lambda name: name != F.col("campaign")).alias("training"), "feed",
        F.col("spec_id").alias("request_id"))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each request's method fits its listed campaigns when each is held out.

    Every listed campaign with a curve (other than the target) is forecast as
    if it were the target, from a model searched and refit on the rest of the
    list (the on-sale target without its latest day, as in a forecast); the
    model's shares are compared with the campaign's actual regular progress at
    its own curve days. One row per request and held-out campaign.
    """
    base = ForecastRun(spark, tables_dir)
    held = materialize(holdout_requests(base.requests, base.curves))
    # The on-sale target stays in training, without its incomplete latest day, as in a forecast.
    partial = (held.select("spec_id", "request_id")
               .join(base.requests.select(F.col("spec_id").alias("request_id"),
                                          F.col("target").alias("campaign")), "request_id")
               .join(base.stats.select(F.col("spec_id").alias("request_id"),
                                       F.col("latest_day").alias("days_left")), "request_id")
               .drop("request_id"))
    run = ForecastRun(spark, tables_dir, requests=held.drop("request_id"), curves=base.curves,
                      exclude=partial, ignored_reasons=("short_training",))
    models = run.models.join(run.valid_ids(), "spec_id", "left_semi")
    actual = (held.select("spec_id", "request_id", F.col("target").alias("campaign"),
                          F.col("feed").alias("curve_set"))
              .join(base.curves.select("curve_set", "campaign", "days_left", "time_frac",
                                       "regular_progress"), ["curve_set", "campaign"])
              .where(F.col("time_frac").isNotNull() & F.col("regular_progress").isNotNull()))
    fitted = FC.predict(actual, models, x="time_frac", out="y_hat")
    err = F.col("y_hat") - F.col("regular_progress")
    last = F.min_by(err, "days_left")
    out = fitted.groupBy("request_id", "spec_id", "campaign").agg(
        F.count("*").alias("points"), F.avg(F.abs(err)).alias("mae"),
        F.max(F.abs(err)).alias("max_abs_error"), last.alias("final_error"))
    chosen = run.winners.select("spec_id", "degree", F.col("r2").alias("selection_r2"))
    return out.join(chosen, "spec_id").select(
        F.col("request_id").alias("spec_id"), "campaign", "points", "degree", "selection_r2",
        "mae", "max_abs_error", "final_error")


def edition_pace_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's target against its listed editions at the same days before close."""
    run = ForecastRun(spark, tables_dir)
    req = R.with_curve_set(run.requests)
    curves = run.curves.select("curve_set", "campaign", "days_left", "total_progress")
    target_now = (req.select("spec_id", "curve_set", F.col("target").alias("campaign"))
                  .join(curves, ["curve_set", "campaign"])
                  .groupBy("spec_id").agg(F.min_by("total_progress", "days_left")
                                          .alias("target_progress"),
                                          F.min("days_left").alias("d0")))
    members = (R.request_members(run.requests)
               .join(req.select("spec_id", "target", "curve_set"), "spec_id")
               .where(F.col("campaign") != F.col("target"))
               .groupBy("spec_id", "curve_set", "campaign").agg(F.min("pos").alias("pos")))
    cand = (members.join(target_now, "spec_id")
            .join(curves, ["curve_set", "campaign"])
            .where(F.col("days_left") >= F.col("d0"))
            .groupBy("spec_id", "campaign", "pos", "target_progress")
            .agg(F.min_by(F.struct("days_left", "total_progress"), "days_left").alias("r")))
    return cand.select("spec_id", "campaign", F.col("pos").cast("int").alias("pos"),
                       F.col("r.days_left").alias("days_left"),
                       F.col("r.total_progress").alias("total_progress"), "target_progress",
                       (F.col("target_progress") - F.col("r.total_progress")).alias("gap"))


# ---- the same results in SQL---------------------------------------------------------------------

CURVE_SETS_SQL = """
WITH stacked AS (
  SELECT 'physical' AS feed, campaign_id, sale_date AS sale_text, quantity, trad_channel AS channel
  FROM physical_daily_sales
  UNION ALL
  SELECT 'digital', campaign_id, sale_date, quantity, dig_channel FROM digital_daily_sales
), counted AS (
  SELECT s.curve_set, c.campaign,
         CAST(date_diff('day', CAST(try_strptime(p.sale_text, '%Y-%m-%d') AS DATE), c.close_date)
              AS INTEGER) AS days_left,
         coalesce(p.quantity, 0) AS qty,
         CASE WHEN p.channel = 'Membresias' THEN coalesce(p.quantity, 0) ELSE 0 END AS member
  FROM stacked p JOIN raffle_editions c ON p.campaign_id = c.campaign_id
  JOIN (VALUES ('national'), ('digital')) s(curve_set)
    ON s.curve_set = 'national' OR p.feed = 'digital'
  WHERE c.close_date IS NOT NULL AND try_strptime(p.sale_text, '%Y-%m-%d') IS NOT NULL
), daily AS (
  SELECT curve_set, campaign, days_left, sum(qty) AS quantity, sum(qty - member) AS regular_qty,
         sum(member) AS member_qty
  FROM counted GROUP BY curve_set, campaign, days_left
), late AS (
  SELECT *,
    coalesce(sum(CASE WHEN days_left <= 0 THEN quantity END)
             OVER (PARTITION BY curve_set, campaign), 0) AS lq,
    coalesce(sum(CASE WHEN days_left <= 0 THEN regular_qty END)
             OVER (PARTITION BY curve_set, campaign), 0) AS lr,
    coalesce(sum(CASE WHEN days_left <= 0 THEN member_qty END)
             OVER (PARTITION BY curve_set, campaign), 0) AS lm
  FROM daily
), folded AS (
  SELECT curve_set, campaign, days_left,
    CAST(quantity + CASE WHEN days_left = 1 THEN lq ELSE 0 END AS BIGINT) AS quantity,
    CAST(regular_qty + CASE WHEN days_left = 1 THEN lr ELSE 0 END AS BIGINT) AS regular_qty,
    CAST(member_qty + CASE WHEN days_left = 1 THEN lm ELSE 0 END AS BIGINT) AS member_qty
  FROM late WHERE days_left > 0
), cum AS (
  SELECT *,
    sum(regular_qty) OVER (PARTITION BY curve_set, campaign ORDER BY days_left DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS regular_cum,
    sum(quantity) OVER (PARTITION BY curve_set, campaign ORDER BY days_left DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_cum,
    max(days_left) OVER (PARTITION BY curve_set, campaign) AS n_days
  FROM folded
), names AS (
  SELECT campaign, max(campaign_id) AS campaign_id, arg_max(capacity, campaign_id) AS capacity
  FROM raffle_editions GROUP BY campaign
), curves AS (
  SELECT k.curve_set, k.campaign, k.days_left, k.member_qty, k.total_cum,
         CAST(k.regular_cum AS DOUBLE) / CAST(nullif(n.capacity, 0) AS DOUBLE) AS regular_progress,
         CAST(k.total_cum AS DOUBLE) / CAST(nullif(n.capacity, 0) AS DOUBLE) AS total_progress,
         CAST(k.n_days - k.days_left AS DOUBLE) / CAST(nullif(k.n_days - 1, 0) AS DOUBLE) AS time_frac
  FROM cum k LEFT JOIN names n ON k.campaign = n.campaign
), req AS (
  SELECT spec_id, target, capacity, draw_date, training, feed AS curve_set FROM forecast_requests
), stats AS (
  SELECT r.spec_id, count(k.days_left) AS target_rows, max(k.days_left) AS max_day,
         min(k.days_left) AS latest_day, coalesce(bool_or(k.member_qty <> 0), false) AS has_members
  FROM req r LEFT JOIN curves k ON k.curve_set = r.curve_set AND k.campaign = r.target
  GROUP BY r.spec_id
), horizon AS (
  SELECT r.spec_id, r.target, n.campaign_id, s.target_rows,
         CAST(CASE WHEN s.target_rows >= 2 THEN s.max_day END AS INTEGER) AS horizon
  FROM req r LEFT JOIN stats s ON s.spec_id = r.spec_id LEFT JOIN names n ON n.campaign = r.target
), members AS (
  SELECT DISTINCT spec_id, unnest(training) AS campaign FROM forecast_requests
), pool AS (
  SELECT m.spec_id, k.campaign, k.days_left, k.time_frac AS x, k.regular_progress AS y
  FROM members m JOIN req r ON r.spec_id = m.spec_id JOIN stats s ON s.spec_id = m.spec_id
  JOIN curves k ON k.curve_set = r.curve_set AND k.campaign = m.campaign
  WHERE NOT (k.campaign = r.target AND k.days_left = s.latest_day)
    AND k.time_frac IS NOT NULL AND k.regular_progress IS NOT NULL
), grid AS (
  SELECT spec_id, CAST(d AS INTEGER) AS days_left,
         CASE WHEN horizon = 1 THEN 0.0 ELSE CAST(horizon - d AS DOUBLE) / (horizon - 1) END AS x
  FROM (SELECT spec_id, horizon, unnest(generate_series(horizon, 1, -1)) AS d
        FROM horizon WHERE horizon >= 1)
), dates AS (
  SELECT g.spec_id, g.days_left, r.draw_date - (g.days_left - 1) AS forecast_date
  FROM grid g JOIN req r ON r.spec_id = g.spec_id
)
"""

TARGET_HORIZON_SQL = CURVE_SETS_SQL + "SELECT * FROM horizon"

TARGET_FLAGS_SQL = CURVE_SETS_SQL + """
SELECT spec_id, target_rows > 0 AS has_rows, has_members FROM stats
"""

TRAINING_SET_SQL = CURVE_SETS_SQL + "SELECT * FROM pool"

HORIZON_GRID_SQL = CURVE_SETS_SQL + "SELECT * FROM grid"

CALENDAR_DATES_SQL = CURVE_SETS_SQL + "SELECT * FROM dates"

DAY_KEY_SQL = CURVE_SETS_SQL + """
SELECT d.spec_id, d.days_left,
       CAST(date_diff('day', DATE '1899-12-30', d.forecast_date) AS INTEGER) AS serial, h.campaign_id,
       CAST(CAST(date_diff('day', DATE '1899-12-30', d.forecast_date) AS VARCHAR)
            || CAST(h.campaign_id AS VARCHAR) AS BIGINT) AS day_key
FROM dates d JOIN horizon h ON h.spec_id = d.spec_id WHERE h.campaign_id IS NOT NULL
"""

POLY_FEATURES_SQL = CURVE_SETS_SQL + """
SELECT spec_id, campaign, days_left, list_transform(range(0, 4), lambda k: pow(x, k)) AS powers, y
FROM pool
"""

MEMBERSHIP_PROFILE_SQL = CURVE_SETS_SQL + """
SELECT r.spec_id, k.campaign AS donor, k.days_left, k.member_qty
FROM req r JOIN stats s ON s.spec_id = r.spec_id
JOIN curves k ON k.curve_set = r.curve_set
 AND k.campaign = CASE WHEN s.has_members THEN r.target ELSE r.training[-2] END
WHERE len(r.training) >= 2
"""

SPEC_VALIDATION_SQL = CURVE_SETS_SQL + """
, checked AS (
  SELECT r.spec_id, r.target, CAST(coalesce(s.target_rows, 0) AS BIGINT) AS target_rows,
         CAST(coalesce((SELECT count(*) FROM members m WHERE m.spec_id = r.spec_id
                          AND m.campaign IN (SELECT campaign FROM raffle_editions)), 0) AS BIGINT)
           AS known_training,
         list_sort(list_filter([
           CASE WHEN coalesce(s.target_rows, 0) < 2 THEN 'few_target_rows' END,
           CASE WHEN r.target NOT IN (SELECT campaign FROM raffle_editions)
                THEN 'target_not_in_catalog' END,
           CASE WHEN len(r.training) < 2 THEN 'short_training' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM pool p WHERE p.spec_id = r.spec_id)
                THEN 'no_training_rows' END,
           CASE WHEN r.capacity <= 0 THEN 'bad_capacity' END], lambda v: v IS NOT NULL)) AS reasons
  FROM req r LEFT JOIN stats s ON s.spec_id = r.spec_id
)
SELECT spec_id, target, target_rows, known_training, reasons, len(reasons) = 0 AS valid FROM checked
"""

EDITION_PACE_COMPARISON_SQL = CURVE_SETS_SQL + """
, now AS (
  SELECT r.spec_id, min(k.days_left) AS d0, arg_min(k.total_progress, k.days_left) AS target_progress
  FROM req r JOIN curves k ON k.curve_set = r.curve_set AND k.campaign = r.target
  GROUP BY r.spec_id
), listed AS (
  SELECT spec_id, campaign, min(pos) AS pos FROM (
    SELECT spec_id, unnest(training) AS campaign, unnest(range(0, len(training))) AS pos
    FROM forecast_requests) GROUP BY spec_id, campaign
)
SELECT l.spec_id, l.campaign, CAST(l.pos AS INTEGER) AS pos, k.days_left, k.total_progress,
       n.target_progress, n.target_progress - k.total_progress AS gap
FROM listed l JOIN req r ON r.spec_id = l.spec_id JOIN now n ON n.spec_id = l.spec_id
JOIN curves k ON k.curve_set = r.curve_set AND k.campaign = l.campaign AND k.days_left >= n.d0
WHERE l.campaign <> r.target
QUALIFY row_number() OVER (PARTITION BY l.spec_id, l.campaign ORDER BY k.days_left) = 1
"""

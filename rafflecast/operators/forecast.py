"""Day-by-day forecasts from fitted models, horizons and membership profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rafflecast.functions.dates import calendar_date, date_serial, day_key
from rafflecast.functions.polynomials import chebyshev_eval

# Tickets added to the cumulative estimate on the last two forecast days.
FINAL_DAYS_ADJUSTMENT = 0.0
FINAL_DAYS = 2


def _by_day(order_desc: bool = True):
    w = Window.partitionBy("spec_id")
    return w.orderBy(F.desc("days_left") if order_desc else F.asc("days_left"))


def predict(grid: DataFrame, models: DataFrame, x: str = "x", out: str = "y_hat") -> DataFrame:
    """Evaluate each request's model (Chebyshev coefficients ``cheb``) on its grid rows."""
    return grid.join(models.select("spec_id", "cheb"), "spec_id", "inner") \
        .withColumn(out, chebyshev_eval("cheb", x)).drop("cheb")


def first_difference(c: str):
    """c minus its value on the previous (larger) days_left; the first day keeps its level."""
    return F.col(c) - F.coalesce(F.lag(c).over(_by_day()), F.lit(0.0))


def ticket_estimates(shares: DataFrame, requests: DataFrame,
                     adjustment: float = FINAL_DAYS_ADJUSTMENT) -> DataFrame:
    """Cumulative and daily ticket estimates from predicted shares and the request's capacity.

    ``shares`` has (spec_id, days_left, est_progress); nothing is rounded,
    clipped or made monotone, so daily values can be negative.
    """
    cap = requests.select("spec_id", F.col("capacity").cast("double").alias("_capacity"))
    est = shares.join(cap, "spec_id", "inner").withColumn(
        "est_cum", F.col("est_progress") * F.col("_capacity")
        + F.when(F.col("days_left") <= FINAL_DAYS, F.lit(float(adjustment))).otherwise(F.lit(0.0)))
    return est.select("*", first_difference("est_cum").alias("est_daily"),
                      first_difference("est_progress").alias("est_progress_daily")).drop("_capacity")


def membership_overlay(estimates: DataFrame, profile: DataFrame) -> DataFrame:
    """Add the membership profile to the daily estimates and re-accumulate.

    Profile days outside the horizon are dropped by the join.
    """
    prof = profile.select("spec_id", "days_left", F.col("member_qty").alias("_member"))
    running = (Window.partitionBy("spec_id").orderBy(F.desc("days_left"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = estimates.join(prof, ["spec_id", "days_left"], "left").withColumn(
        "est_daily", F.col("est_daily") + F.coalesce(F.col("_member").cast("double"), F.lit(0.0)))
    return out.withColumn("est_cum", F.sum("est_daily").over(running)).drop("_member")


def calendar_dates(grid: DataFrame, requests: DataFrame) -> DataFrame:
    """forecast_date of each grid day: day 1 falls on the request's draw date."""
    draws = requests.select("spec_id", "draw_date")
    return grid.join(draws, "spec_id", "inner").select(
        "spec_id", "days_left", calendar_date("draw_date", "days_left").alias("forecast_date"))


def day_keys(dates: DataFrame, horizon: DataFrame) -> DataFrame:
    """Campaign-day key of each forecast day: serial digits then campaign id digits."""
    ids = horizon.where(F.col("campaign_id").isNotNull()).select("spec_id", "campaign_id")
    return dates.join(ids, "spec_id", "inner").select(
        "spec_id", "days_left", date_serial("forecast_date").alias("serial"), "campaign_id",
        day_key("forecast_date", "campaign_id").alias("day_key"))

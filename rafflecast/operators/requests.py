"""Forecast requests against progress curves: horizons, flags, validation and pools.

A request names a target campaign on sale, a ticket capacity, a draw date,
an ordered list of training campaigns (the target last) and the feed its
curves come from: 'national' (both feeds) or 'digital' (online only). The
request's ``feed`` value is the ``curve_set`` its curves are keyed by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafflecast.operators.curves import catalog_by_name

# Curve columns used as model input (x) and output (y) unless a caller says otherwise.
DEFAULT_X = "time_frac"
DEFAULT_Y = "regular_progress"


def with_curve_set(requests: DataFrame) -> DataFrame:
    return requests.withColumn("curve_set", F.col("feed"))


def request_members(requests: DataFrame) -> DataFrame:
    """(spec_id, pos, campaign) for every listed training name, in list order."""
    return requests.select("spec_id", F.posexplode("training").alias("pos", "campaign"))


def target_stats(requests: DataFrame, curves: DataFrame) -> DataFrame:
    """Per request: target curve rows, their largest and smallest days_left, membership flag."""
    req = with_curve_set(requests).select("spec_id", "curve_set", F.col("target").alias("campaign"))
    rows = curves.select("curve_set", "campaign", "days_left", "member_qty")
    joined = req.join(rows, ["curve_set", "campaign"], "left")
    return joined.groupBy("spec_id").agg(
        F.count("days_left").alias("target_rows"),
        F.max("days_left").alias("max_day"),
        F.min("days_left").alias("latest_day"),
        F.coalesce(F.bool_or(F.col("member_qty") != 0), F.lit(False)).alias("has_members"))


def target_horizon(requests: DataFrame, stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Horizon N (largest days_left once the latest target day is dropped) and target id."""
    ids = (catalog_by_name(catalog).select(
        F.col("campaign").alias("target"), "campaign_id"))
    out = requests.select("spec_id", "target").join(stats, "spec_id", "left") \
        .join(ids, "target", "left")
    horizon = F.when(F.col("target_rows") >= 2, F.col("max_day"))
    return out.select("spec_id", "target", "campaign_id", "target_rows",
                      horizon.cast("int").alias("horizon"))


def target_flags(stats: DataFrame) -> DataFrame:
    return stats.select("spec_id", (F.col("target_rows") > 0).alias("has_rows"), "has_members")


def training_set(requests: DataFrame, stats: DataFrame, curves: DataFrame,
                 x: str = DEFAULT_X, y: str = DEFAULT_Y) -> DataFrame:
    """Pooled (x, y) points of each request's listed campaigns.

    The target's most recent curve day is left out (it may be incomplete);
    unknown names are ignored, a name listed twice counts once, and points
    with a null x or y are dropped.
    """
    members = request_members(requests).select("spec_id", "campaign").distinct()
    req = with_curve_set(requests).select("spec_id", "curve_set", "target") \
        .join(stats.select("spec_id", "latest_day"), "spec_id", "left")
    pool = (members.join(req, "spec_id")
            .join(curves.select("curve_set", "campaign", "days_left",
                                F.col(x).cast("double").alias("x"), F.col(y).alias("y")),
                  ["curve_set", "campaign"], "inner"))
    latest = (F.col("campaign") == F.col("target")) & (F.col("days_left") == F.col("latest_day"))
    return (pool.where(~F.coalesce(latest, F.lit(False)))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .select("spec_id", "campaign", "days_left", "x", "y"))


def spec_validation(requests: DataFrame, stats: DataFrame, catalog: DataFrame,
                    pool: DataFrame) -> DataFrame:
    """Every request with the reasons it cannot be forecast (empty list when valid)."""
    names = catalog.select("campaign").distinct()
    known = (request_members(requests).select("spec_id", "campaign").distinct()
             .join(names, "campaign", "left_semi")
             .groupBy("spec_id").agg(F.count("*").alias("known_training")))
    in_catalog = names.select(F.col("campaign").alias("target"), F.lit(True).alias("_listed"))
    pooled = pool.groupBy("spec_id").agg(F.count("*").alias("_pooled"))
    out = (requests.join(stats.select("spec_id", "target_rows"), "spec_id", "left")
           .join(known, "spec_id", "left").join(in_catalog, "target", "left")
           .join(pooled, "spec_id", "left"))
    rows = F.coalesce(F.col("target_rows"), F.lit(0))
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(rows < 2, F.lit("few_target_rows")),
        F.when(F.col("_listed").isNull(), F.lit("target_not_in_catalog")),
        F.when(F.size("training") < 2, F.lit("short_training")),
        F.when(F.coalesce(F.col("_pooled"), F.lit(0)) == 0, F.lit("no_training_rows")),
        F.when(F.col("capacity") <= 0, F.lit("bad_capacity")))))
    return out.select("spec_id", "target", rows.cast("long").alias("target_rows"),
                      F.coalesce(F.col("known_training"), F.lit(0)).cast("long")
                      .alias("known_training"),
                      reasons.alias("reasons"), (F.size(reasons) == 0).alias("valid"))


def horizon_grid(horizon: DataFrame) -> DataFrame:
    """days_left N..1 per request with x evenly spaced on 0..1 (0 when N = 1)."""
    n = F.col("horizon")
    grid = horizon.where(n.isNotNull() & (n >= 1)).select(
        "spec_id", n.alias("_n"),
        F.explode(F.sequence(n, F.lit(1), F.lit(-1))).alias("days_left"))
    x = F.coalesce(F.try_divide((F.col("_n") - F.col("days_left")).cast("double"),
                                (F.col("_n") - 1).cast("double")), F.lit(0.0))
    return grid.select("spec_id", F.col("days_left").cast("int").alias("days_left"), x.alias("x"))


def membership_profile(requests: DataFrame, stats: DataFrame, curves: DataFrame) -> DataFrame:
    """Membership tickets per days_left each request adds: the target's own, else a donor's.

    The donor is the second-to-last listed training name (by position, not by
    date); its quantities are used as they are. Lists with fewer than two names
    give no profile.
    """
    req = (with_curve_set(requests).where(F.size("training") >= 2)
           .join(stats.select("spec_id", "has_members"), "spec_id", "left"))
    donor = F.when(F.coalesce(F.col("has_members"), F.lit(False)), F.col("target")) \
        .otherwise(F.element_at("training", -2))
    req = req.select("spec_id", "curve_set", donor.alias("campaign"))
    return (req.join(curves.select("curve_set", "campaign", "days_left", "member_qty"),
                     ["curve_set", "campaign"], "inner")
            .select("spec_id", F.col("campaign").alias("donor"), "days_left", "member_qty"))

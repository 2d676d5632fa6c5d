"""Stored daily feeds against the raw sales they should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["side", "campaign_id", "sale_date"]


def daily_totals(rows: DataFrame, side: str, name: str) -> DataFrame:
    """Tickets per campaign and day; rows without a date don't count, a null quantity is 0."""
    return (rows.where(F.col("sale_date").isNotNull()).groupBy(F.lit(side).alias("side"), "campaign_id", "sale_date")
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias(name)))


def reconcile(feeds: DataFrame, sources: DataFrame) -> DataFrame:
    """Every day found in the feed (``feed_qty``) or in the raw sales (``source_qty``), with the difference."""
    feed, source = F.col("feed_qty"), F.col("source_qty")
    status = (F.when(source.isNull(), "only_feed").when(feed.isNull(), "only_source")
              .when(feed == source, "equal").otherwise("different"))
    diff = F.coalesce(feed, F.lit(0)) - F.coalesce(source, F.lit(0))
    return feeds.join(sources, KEYS, "full").select(*KEYS, "feed_qty", "source_qty", diff.alias("diff"),
                                                    status.alias("status"))

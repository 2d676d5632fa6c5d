"""Check the stored daily feeds against ticket receipts and online purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rafflecast.operators import extracts as X
from rafflecast.operators.reconciliation import daily_totals, reconcile
from rafflecast.plans.curves import stacked_feeds
from rafflecast.plans.extracts import EXTRACT_ROWS_SQL, physical_daily_feed
from rafflecast.sources.tables import Tables


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per side, campaign and day in the stored feed and in the raw sales.

    The physical side covers the campaigns that tickets are extracted for, the digital side all.
    """
    t = Tables(spark, tables_dir)
    selected = X.edition_filter(t.raffle_editions, t.extract_products).select("campaign_id").distinct()
    known = t.raffle_editions.select("campaign_id").distinct()
    physical = stacked_feeds(t, ("physical",)).join(selected, "campaign_id", "left_semi")
    digital = stacked_feeds(t, ("digital",)).join(known, "campaign_id", "left_semi")
    online = X.digital_daily_feed(t.online_purchases, t.raffle_editions).withColumn(
        "sale_date", F.to_date("sale_date"))
    return reconcile(
        daily_totals(physical, "physical", "feed_qty").union(daily_totals(digital, "digital", "feed_qty")),
        daily_totals(physical_daily_feed(spark, tables_dir), "physical", "source_qty")
        .union(daily_totals(online, "digital", "source_qty")))


# ---- the same results in SQL ---------------------------------------------------------------------

FEED_RECONCILIATION_SQL = EXTRACT_ROWS_SQL + """
, names AS (
  SELECT campaign, max(campaign_id) AS campaign_id FROM raffle_editions GROUP BY campaign
), feed AS (
  SELECT 'physical' AS side, campaign_id, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date, quantity
  FROM physical_daily_sales WHERE campaign_id IN (SELECT campaign_id FROM selected)
  UNION ALL
  SELECT 'digital', campaign_id, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE), quantity
  FROM digital_daily_sales WHERE campaign_id IN (SELECT campaign_id FROM raffle_editions)
), source AS (
  SELECT 'physical' AS side, n.campaign_id, CAST(p.sale_time AS DATE) AS sale_date, 1 AS quantity
  FROM pairs p LEFT JOIN names n ON n.campaign = p.campaign
  UNION ALL
  SELECT 'digital', c.campaign_id, CAST(o.purchased_at AS DATE), o.quantity
  FROM online_purchases o JOIN raffle_editions c ON c.product_id = o.product_type AND c.edition = o.draw_no
), f AS (
  SELECT side, campaign_id, sale_date, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS feed_qty
  FROM feed WHERE sale_date IS NOT NULL GROUP BY ALL
), s AS (
  SELECT side, campaign_id, sale_date, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS source_qty
  FROM source WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT side, campaign_id, sale_date, feed_qty, source_qty,
       coalesce(feed_qty, 0) - coalesce(source_qty, 0) AS diff,
       CASE WHEN source_qty IS NULL THEN 'only_feed' WHEN feed_qty IS NULL THEN 'only_source'
            WHEN feed_qty = source_qty THEN 'equal' ELSE 'different' END AS status
FROM f FULL JOIN s USING (side, campaign_id, sale_date)
"""

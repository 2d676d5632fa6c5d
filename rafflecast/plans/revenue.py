"""Revenue reports that correct what the sales extracts count several times or miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rafflecast.operators import extracts as X
from rafflecast.operators import revenue as R
from rafflecast.plans.extracts import EXTRACT_ROWS_SQL
from rafflecast.sources.tables import Tables


def revenue_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extracted edition's revenue as the extracts report it, and with every sale counted once."""
    t = Tables(spark, tables_dir)
    selected = X.edition_filter(t.raffle_editions, t.extract_products)
    return R.revenue_correction(
        selected, R.ticket_counts(t.ledger_tickets, t.ticket_receipts, selected),
        R.purchase_worth(X.with_tag_match(t.online_purchases, t.extract_products)))


REVENUE_CORRECTION_SQL = EXTRACT_ROWS_SQL + """
, editions AS (
  SELECT row_number() OVER () AS row_no, * FROM selected
), paired AS (
  SELECT e.row_no, e.unit_price,
         (SELECT count(*) FROM ticket_receipts r WHERE r.ledger = t.ledger AND r.ticket_no = t.ticket_no
          AND r.draw_no = t.draw_no) AS lines,
         (SELECT count(*) FROM nums n WHERE n.ledger = t.ledger AND n.draw_no = t.draw_no) AS others
  FROM ledger_tickets t JOIN editions e
    ON t.draw_no = CASE t.ledger WHEN 'A' THEN e.alt_edition WHEN 'B' THEN e.edition END
  WHERE t.status IN (1, 2, 3, 6)
), physical AS (
  SELECT row_no, sum(unit_price * greatest(lines, 1)) AS reported,
         sum(unit_price * (greatest(lines, 1) - 1)) AS repeated,
         sum(CASE WHEN others > 1 THEN unit_price END) AS shared
  FROM paired GROUP BY row_no
), bought AS (
  SELECT product_type, draw_no, purchase_id, coalesce(quantity * ticket_price, 0) AS worth,
         EXISTS (SELECT 1 FROM extract_products p WHERE starts_with(o.tag, p.tag_code)) AS fits
  FROM online_purchases o
), numbered AS (
  SELECT *, CASE WHEN purchase_id IS NULL THEN 1 ELSE row_number() OVER (
    PARTITION BY product_type, draw_no, purchase_id ORDER BY fits DESC, worth DESC) END AS copy
  FROM bought
), online AS (
  SELECT product_type, draw_no, sum(CASE WHEN fits THEN worth END) AS reported,
         sum(CASE WHEN fits AND copy > 1 THEN worth END) AS repeated,
         sum(CASE WHEN NOT fits AND copy = 1 THEN worth END) AS missed
  FROM numbered GROUP BY product_type, draw_no
), parts AS (
  SELECT e.campaign_id, e.campaign, coalesce(p.reported, 0) + coalesce(o.reported, 0) AS reported,
         coalesce(p.repeated, 0) AS receipts, coalesce(o.repeated, 0) AS purchases,
         coalesce(o.missed, 0) AS missed, coalesce(p.shared, 0) AS shared
  FROM editions e LEFT JOIN physical p ON p.row_no = e.row_no
    LEFT JOIN online o ON o.product_type = e.product_id AND o.draw_no = e.edition
)
SELECT campaign_id, campaign, CAST(reported AS DECIMAL(38, 2)) AS reported_revenue,
       CAST(receipts AS DECIMAL(38, 2)) AS repeated_receipts,
       CAST(purchases AS DECIMAL(38, 2)) AS repeated_purchases,
       CAST(missed AS DECIMAL(38, 2)) AS missed_purchases,
       CAST(reported - receipts - purchases + missed AS DECIMAL(38, 2)) AS corrected_revenue,
       CAST(shared AS DECIMAL(38, 2)) AS shared_revenue
FROM parts
"""

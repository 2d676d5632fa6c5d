"""Extract jobs over the catalog, the ticket ledgers, receipts and online purchases.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
The three extracts of record (catalog, physical sales, digital sales) are
written once, as a CSV folder with header (replacing any earlier output), and
returned as they read back from it. The ``*_SQL``
constants state the results in plain SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rafflecast.operators import extracts as X
from rafflecast.schemas import CATALOG_EXTRACT, DIGITAL_EXTRACT, PHYSICAL_EXTRACT
from rafflecast.session import output_path
from rafflecast.sources.bucketed import store_bucketed
from rafflecast.sources.csv_io import read_csv, write_csv
from rafflecast.sources.tables import Tables


def _selected(t: Tables) -> DataFrame:
    return X.edition_filter(t.raffle_editions, t.extract_products)


def _matched(t: Tables, statuses=X.SOLD_STATUSES) -> tuple[DataFrame, DataFrame]:
    numbers = X.join_numbers(_selected(t))
    return X.match_tickets(t.ledger_tickets, numbers, statuses), numbers


def _pairs(t: Tables) -> DataFrame:
    matched, numbers = _matched(t)
    return X.dated_tickets(matched, X.receipts_for(t.ticket_receipts, numbers))


def _tagged(t: Tables) -> DataFrame:
    return X.tag_prefix_filter(t.online_purchases, t.extract_products)


def _written(df: DataFrame, name: str, schema: StructType, out_dir: str | None) -> DataFrame:
    """``df`` written as a CSV folder, as it reads back."""
    path = out_dir or output_path(df.sparkSession, "extracts", name)
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)


def edition_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected catalog editions with the numbers both ledgers join on."""
    return _selected(Tables(spark, tables_dir)).select(
        "game_id", "product_id", "edition", "alt_edition", "campaign", "unit_price")


def catalog_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalog editions of the listed products; also written as a CSV folder."""
    return _written(X.catalog_extract(_selected(Tables(spark, tables_dir))), "catalog_extract",
                    CATALOG_EXTRACT, out_dir)


def catalog_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog extract written as a CSV folder (replacing it) and read back under its schema."""
    return _written(X.catalog_extract(_selected(Tables(spark, tables_dir))), "catalog_csv",
                    CATALOG_EXTRACT, out_dir)


def campaign_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold ledger tickets paired with the selected editions they belong to."""
    return X.campaign_tickets(_matched(Tables(spark, tables_dir))[0])


def dated_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched tickets dated by their receipt lines."""
    return _pairs(Tables(spark, tables_dir)).drop("unit_price")


def bucketed_ledgers(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Store tickets and receipts in buckets by ticket, for jobs that join them again and again.

    Returns the input tables that the physical extracts read; pass them to such a job in place
    of the folder. ``buckets`` defaults to the session's number of shuffle partitions.
    """
    t = Tables(spark, tables_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ledgers = {name: getattr(t, name) for name in ("ledger_tickets", "ticket_receipts")}
    return {"raffle_editions": t.raffle_editions, "extract_products": t.extract_products,
            **store_bucketed(ledgers, ("ledger", "ticket_no", "draw_no"), buckets)}


def dated_tickets_bucketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched tickets dated by their receipt lines, joined bucket by bucket."""
    return dated_tickets(spark, bucketed_ledgers(spark, tables_dir))


def physical_sales_extract(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Sold physical tickets and revenue per campaign, medium and receipt time."""
    return _written(X.physical_sales_extract(_pairs(Tables(spark, tables_dir))), "physical_sales_extract",
                    PHYSICAL_EXTRACT, out_dir)


def medium_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical tickets and revenue per sales medium and day."""
    return X.medium_daily_sales(_pairs(Tables(spark, tables_dir)))


def physical_daily_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily physical tickets per campaign from the physical extract."""
    t = Tables(spark, tables_dir)
    return X.physical_daily_feed(_pairs(t), t.raffle_editions)


def ticket_revenue_by_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, pairs and revenue per campaign, ledger and medium."""
    t = Tables(spark, tables_dir)
    return X.ticket_revenue_by_ledger(t.ledger_tickets, t.ticket_receipts, X.join_numbers(_selected(t)))


def tickets_receipt_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched tickets with no, one or several receipt lines."""
    t = Tables(spark, tables_dir)
    matched, numbers = _matched(t)
    return X.tickets_receipt_coverage(matched, X.receipts_for(t.ticket_receipts, numbers))


def exact_distinct_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sold tickets per campaign, per ledger and in total."""
    return X.exact_distinct_tickets(_matched(Tables(spark, tables_dir))[0])


def approx_distinct_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sold tickets per campaign."""
    return X.approx_distinct_tickets(_matched(Tables(spark, tables_dir))[0])


def sold_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched tickets of every status per campaign."""
    return X.sold_status_summary(_matched(Tables(spark, tables_dir), statuses=None)[0])


def shared_edition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger B draw numbers shared by editions of several products."""
    t = Tables(spark, tables_dir)
    return X.shared_edition_conflicts(t.raffle_editions, t.ledger_tickets)


def orphan_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines without a ledger ticket, per ledger and draw number."""
    t = Tables(spark, tables_dir)
    return X.orphan_receipts(t.ticket_receipts, t.ledger_tickets)


def tag_prefix_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines whose tag starts with a listed product code."""
    return _tagged(Tables(spark, tables_dir))


def digital_sales_extract(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Daily online tickets, revenue and membership tickets."""
    return _written(X.digital_sales_extract(_tagged(Tables(spark, tables_dir))), "digital_sales_extract",
                    DIGITAL_EXTRACT, out_dir)


def office_membership_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online membership tickets per product, edition and office."""
    return X.office_membership_sales(_tagged(Tables(spark, tables_dir)))


def purchase_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late purchase lines arrive, per product, edition and purchase date."""
    return X.purchase_late_arrivals(Tables(spark, tables_dir).online_purchases)


def purchase_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines with exported copies removed."""
    return X.purchase_dedup(Tables(spark, tables_dir).online_purchases)


def digital_daily_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digital daily feed rebuilt from raw purchase lines."""
    t = Tables(spark, tables_dir)
    return X.digital_daily_feed(t.online_purchases, t.raffle_editions)


def revenue_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical and online tickets and revenue per selected campaign."""
    t = Tables(spark, tables_dir)
    return X.revenue_by_campaign(_selected(t), _pairs(t), _tagged(t))


def catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with problems, with their reasons."""
    return X.catalog_validation(Tables(spark, tables_dir).raffle_editions)


# ---- the same results in SQL---------------------------------------------------------------------

EXTRACT_ROWS_SQL = """
WITH selected AS (
  SELECT c.* FROM raffle_editions c
  WHERE EXISTS (SELECT 1 FROM extract_products p
                WHERE p.product_id = c.product_id AND c.edition >= p.min_edition)
), nums AS (
  SELECT 'A' AS ledger, alt_edition AS draw_no, product_id, edition, campaign, unit_price FROM selected
  UNION ALL
  SELECT 'B', edition, product_id, edition, campaign, unit_price FROM selected
), matched_all AS (
  SELECT t.ledger, t.ticket_no, t.draw_no, t.status, t.medium_id, n.product_id, n.edition,
         n.campaign, n.unit_price
  FROM ledger_tickets t JOIN nums n ON t.ledger = n.ledger AND t.draw_no = n.draw_no
), matched AS (
  SELECT * FROM matched_all WHERE status IN (1, 2, 3, 6)
), pairs AS (
  SELECT m.*, r.receipt_no, r.registered_at AS sale_time
  FROM matched m LEFT JOIN ticket_receipts r
    ON m.ledger = r.ledger AND m.ticket_no = r.ticket_no AND m.draw_no = r.draw_no
), phys AS (
  SELECT campaign, medium_id, sale_time AS sale_date, count(*) AS quantity,
         CAST(count(*) * unit_price AS DECIMAL(38, 2)) AS revenue
  FROM pairs GROUP BY ledger, campaign, unit_price, medium_id, sale_time
), tagged AS (
  SELECT * FROM online_purchases o
  WHERE EXISTS (SELECT 1 FROM extract_products p WHERE starts_with(o.tag, p.tag_code))
), dig AS (
  SELECT product_type AS product_id, draw_no AS edition, campaign,
         CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(sum(quantity * ticket_price) AS DECIMAL(38, 2)) AS revenue,
         CAST(sum(CASE WHEN channel = 'Membresias' AND office_id <> 34 THEN quantity END) AS BIGINT)
           AS member_qty,
         CAST(purchased_at AS DATE) AS sale_date
  FROM tagged GROUP BY product_type, draw_no, campaign, CAST(purchased_at AS DATE)
)
"""

EDITION_FILTER_SQL = EXTRACT_ROWS_SQL + """
SELECT game_id, product_id, edition, alt_edition, campaign, unit_price FROM selected
"""

CATALOG_EXTRACT_SQL = EXTRACT_ROWS_SQL + """
SELECT product_id, edition, campaign, capacity, unit_price, start_date, draw_date FROM selected
"""

CATALOG_CSV_ROUNDTRIP_SQL = CATALOG_EXTRACT_SQL

CAMPAIGN_TICKETS_SQL = EXTRACT_ROWS_SQL + """
SELECT ledger, ticket_no, draw_no, medium_id, product_id, edition, campaign, unit_price FROM matched
"""

DATED_TICKETS_SQL = EXTRACT_ROWS_SQL + """
SELECT ledger, ticket_no, draw_no, product_id, edition, campaign, medium_id, receipt_no, sale_time
FROM pairs
"""

PHYSICAL_SALES_EXTRACT_SQL = EXTRACT_ROWS_SQL + "SELECT * FROM phys"

MEDIUM_DAILY_SALES_SQL = EXTRACT_ROWS_SQL + """
SELECT medium_id, CAST(sale_date AS DATE) AS sale_date, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue
FROM phys GROUP BY medium_id, CAST(sale_date AS DATE)
"""

PHYSICAL_DAILY_FEED_SQL = EXTRACT_ROWS_SQL + """
SELECT n.campaign_id, d.campaign, d.sale_date, d.quantity
FROM (SELECT campaign, CAST(sale_date AS DATE) AS sale_date, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM phys WHERE sale_date IS NOT NULL GROUP BY campaign, CAST(sale_date AS DATE)) d
LEFT JOIN (SELECT campaign, max(campaign_id) AS campaign_id FROM raffle_editions GROUP BY campaign) n
  ON d.campaign = n.campaign
"""

TICKET_REVENUE_BY_LEDGER_SQL = EXTRACT_ROWS_SQL + """
SELECT campaign, ledger, medium_id, count(*) AS pairs,
       count(DISTINCT (ticket_no, draw_no)) AS tickets,
       CAST(sum(unit_price) AS DECIMAL(38, 2)) AS revenue
FROM pairs GROUP BY campaign, ledger, medium_id
"""

TICKETS_RECEIPT_COVERAGE_SQL = EXTRACT_ROWS_SQL + """
SELECT campaign, ledger, count(*) AS tickets,
       count(*) FILTER (WHERE n = 0) AS no_receipt,
       count(*) FILTER (WHERE n = 1) AS one_receipt,
       count(*) FILTER (WHERE n >= 2) AS several_receipts,
       CAST(sum(n) AS BIGINT) AS lines_total
FROM (SELECT m.campaign, m.ledger,
             (SELECT count(*) FROM ticket_receipts r WHERE r.ledger = m.ledger
                AND r.ticket_no = m.ticket_no AND r.draw_no = m.draw_no) AS n
      FROM matched m)
GROUP BY campaign, ledger
"""

EXACT_DISTINCT_TICKETS_SQL = EXTRACT_ROWS_SQL + """
SELECT campaign, count(DISTINCT (ledger, ticket_no, draw_no)) AS tickets,
       count(DISTINCT CASE WHEN ledger = 'A' THEN (ticket_no, draw_no) END) AS tickets_a,
       count(DISTINCT CASE WHEN ledger = 'B' THEN (ticket_no, draw_no) END) AS tickets_b
FROM matched GROUP BY campaign
"""

SOLD_STATUS_SUMMARY_SQL = EXTRACT_ROWS_SQL + """
SELECT campaign, status, status IN (1, 2, 3, 6) AS sold, count(*) AS tickets
FROM matched_all GROUP BY campaign, status
"""

SHARED_EDITION_CONFLICTS_SQL = """
SELECT t.draw_no, e.products, e.campaigns, t.tickets
FROM (SELECT draw_no, count(*) AS tickets FROM ledger_tickets WHERE ledger = 'B' GROUP BY draw_no) t
JOIN (SELECT edition AS draw_no, count(DISTINCT product_id) AS products,
             list_sort(list(campaign)) AS campaigns
      FROM raffle_editions GROUP BY edition HAVING count(DISTINCT product_id) >= 2) e
  ON t.draw_no = e.draw_no
"""

ORPHAN_RECEIPTS_SQL = """
SELECT ledger, draw_no, count(*) AS lines, count(DISTINCT receipt_no) AS distinct_receipts,
       min(registered_at) AS first_at, max(registered_at) AS last_at
FROM ticket_receipts r
WHERE NOT EXISTS (SELECT 1 FROM ledger_tickets t WHERE t.ledger = r.ledger
                  AND t.ticket_no = r.ticket_no AND t.draw_no = r.draw_no)
GROUP BY ledger, draw_no
"""

TAG_PREFIX_FILTER_SQL = EXTRACT_ROWS_SQL + "SELECT * FROM tagged"

DIGITAL_SALES_EXTRACT_SQL = EXTRACT_ROWS_SQL + "SELECT * FROM dig"

OFFICE_MEMBERSHIP_SALES_SQL = EXTRACT_ROWS_SQL + """
SELECT product_type AS product_id, draw_no AS edition, office_id,
       CAST(sum(quantity) AS BIGINT) AS member_qty, count(*) AS lines,
       coalesce(office_id IS NOT NULL AND office_id <> 34, false) AS counted
FROM tagged WHERE channel = 'Membresias' GROUP BY product_type, draw_no, office_id
"""

PURCHASE_LATE_ARRIVALS_SQL = """
SELECT product_type, draw_no, CAST(purchased_at AS DATE) AS sale_date, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at - purchased_at >= INTERVAL 1 DAY) AS late_lines,
       CAST(coalesce(sum(quantity) FILTER (WHERE loaded_at - purchased_at >= INTERVAL 1 DAY), 0)
            AS BIGINT) AS late_qty,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(purchased_at)) / 3600000000) AS BIGINT)
         AS max_delay_hours
FROM online_purchases GROUP BY product_type, draw_no, CAST(purchased_at AS DATE)
"""

PURCHASE_DEDUP_SQL = """
SELECT * FROM online_purchases QUALIFY row_number() OVER (PARTITION BY purchase_id) = 1
"""

DIGITAL_DAILY_FEED_SQL = """
SELECT c.campaign_id, strftime(CAST(o.purchased_at AS DATE), '%Y-%m-%d') AS sale_date,
       o.channel AS dig_channel, CAST(sum(o.quantity) AS BIGINT) AS quantity
FROM online_purchases o JOIN raffle_editions c
  ON c.product_id = o.product_type AND c.edition = o.draw_no
GROUP BY c.campaign_id, CAST(o.purchased_at AS DATE), o.channel
"""

REVENUE_BY_CAMPAIGN_SQL = EXTRACT_ROWS_SQL + """
SELECT s.product_id, s.edition, s.campaign,
       CAST(coalesce(p.q, 0) AS BIGINT) AS physical_tickets,
       CAST(coalesce(p.r, 0) AS DECIMAL(38, 2)) AS physical_revenue,
       CAST(coalesce(d.q, 0) AS BIGINT) AS digital_tickets,
       CAST(coalesce(d.r, 0) AS DECIMAL(38, 2)) AS digital_revenue,
       CAST(coalesce(p.r, 0) + coalesce(d.r, 0) AS DECIMAL(38, 2)) AS total_revenue
FROM selected s
LEFT JOIN (SELECT campaign, sum(quantity) AS q, sum(revenue) AS r FROM phys GROUP BY campaign) p
  ON s.campaign = p.campaign
LEFT JOIN (SELECT product_id, edition, sum(quantity) AS q, sum(revenue) AS r FROM dig
           GROUP BY product_id, edition) d
  ON s.product_id = d.product_id AND s.edition = d.edition
"""

CATALOG_VALIDATION_SQL = """
SELECT campaign_id, campaign, reasons FROM (
  SELECT campaign_id, campaign, list_sort(list_filter([
      CASE WHEN count(*) OVER (PARTITION BY campaign) > 1 THEN 'duplicate_name' END,
      CASE WHEN regexp_matches(campaign, '^\\s|\\s$') THEN 'untrimmed_name' END,
      CASE WHEN capacity IS NULL THEN 'null_capacity' END,
      CASE WHEN capacity = 0 THEN 'zero_capacity' END,
      CASE WHEN close_date IS NULL THEN 'null_close_date' END,
      CASE WHEN draw_date < close_date THEN 'draw_before_close' END,
      CASE WHEN start_date > close_date THEN 'start_after_close' END], lambda x: x IS NOT NULL)) AS reasons
  FROM raffle_editions)
WHERE len(reasons) > 0
"""

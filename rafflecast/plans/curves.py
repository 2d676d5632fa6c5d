"""Curve jobs over the two daily sales feeds and the campaign catalog.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the input
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rafflecast.operators import curves as C
from rafflecast.session import output_path
from rafflecast.sources.tables import Tables


def stacked_feeds(t: Tables, feeds: tuple[str, ...] = ("physical", "digital")) -> DataFrame:
    return C.stack_feeds(t.physical_daily_sales if "physical" in feeds else None,
                         t.digital_daily_sales if "digital" in feeds else None)


def counted_rows(t: Tables) -> DataFrame:
    return C.counted_rows(stacked_feeds(t), t.raffle_editions)


def conform_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds stacked under one schema with a single channel column."""
    return C.conform_feeds(stacked_feeds(Tables(spark, tables_dir)))


def days_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its campaign name, close date and days left."""
    t = Tables(spark, tables_dir)
    return C.days_to_close(stacked_feeds(t), t.raffle_editions)


def channel_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's tickets split into membership and regular tickets."""
    return C.channel_split(stacked_feeds(Tables(spark, tables_dir)))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted tickets per campaign and days left, late days included."""
    return C.daily_sales(counted_rows(Tables(spark, tables_dir)))


def fold_late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales with late sales folded into day 1 and dropped."""
    return C.fold_late_sales(daily_sales(spark, tables_dir))


def cumulative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running regular and total tickets per campaign."""
    return C.cumulative_sales(fold_late_sales(spark, tables_dir))


def progress_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of capacity sold to date, with and without memberships."""
    t = Tables(spark, tables_dir)
    cum = C.cumulative_sales(C.fold_late_sales(C.daily_sales(counted_rows(t))))
    return C.progress_ratio(cum, t.raffle_editions).select(
        "campaign", "days_left", "capacity", "campaign_id", "regular_progress", "total_progress")


def time_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed share of each campaign's observed selling time."""
    return C.with_time_fraction(fold_late_sales(spark, tables_dir)).select(
        "campaign", "days_left", "time_frac")


def progress_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised cumulative sales curve of every campaign from both feeds."""
    t = Tables(spark, tables_dir)
    return C.progress_curves(counted_rows(t), t.raffle_editions)


def late_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late tickets per campaign and whether they were folded or lost."""
    return C.late_sales_report(daily_sales(spark, tables_dir))


def campaign_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling days without sales per campaign curve."""
    return C.campaign_day_gaps(progress_curves(spark, tables_dir))


def campaign_progress_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest progress of every campaign."""
    return C.campaign_progress_snapshot(progress_curves(spark, tables_dir))


def approx_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily tickets per campaign."""
    return C.approx_daily_quantiles(progress_curves(spark, tables_dir))


def membership_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership share of counted tickets per campaign and feed."""
    return C.membership_share(counted_rows(Tables(spark, tables_dir)))


def channel_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted tickets per campaign, day and folded channel label."""
    return C.channel_daily_mix(counted_rows(Tables(spark, tables_dir)))


def day_key_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored campaign-day keys checked against campaign id and sale date."""
    return C.day_key_consistency(stacked_feeds(Tables(spark, tables_dir)))


def feed_validation(spark: SparkSession, tables_dir: str,
                    quarantine_dir: str | None = None) -> DataFrame:
    """Counts of feed rows per problem; unusable rows are written to a quarantine folder."""
    t = Tables(spark, tables_dir)
    counts, quarantine = C.feed_validation(stacked_feeds(t), t.raffle_editions)
    target = quarantine_dir or output_path(spark, "quarantine", "daily_feeds")
    quarantine.write.mode("overwrite").parquet(target)
    return counts


# ---- the same results in SQL---------------------------------------------------------------------

FEED_ROWS_SQL = """
WITH stacked AS (
  SELECT 'physical' AS feed, campaign_id, day_key, sale_date AS sale_text, quantity,
         trad_channel AS channel FROM physical_daily_sales
  UNION ALL
  SELECT 'digital', campaign_id, day_key, sale_date, quantity, dig_channel FROM digital_daily_sales
), parsed AS (
  SELECT *, CAST(try_strptime(sale_text, '%Y-%m-%d') AS DATE) AS sale_date FROM stacked
), counted AS (
  SELECT p.feed, c.campaign, CAST(date_diff('day', p.sale_date, c.close_date) AS INTEGER) AS days_left,
         coalesce(p.quantity, 0) AS qty,
         CASE WHEN p.channel = 'Membresias' THEN coalesce(p.quantity, 0) ELSE 0 END AS member
  FROM parsed p JOIN raffle_editions c ON p.campaign_id = c.campaign_id
  WHERE c.close_date IS NOT NULL AND p.sale_date IS NOT NULL
), daily AS (
  SELECT campaign, days_left, CAST(sum(qty) AS BIGINT) AS quantity,
         CAST(sum(qty - member) AS BIGINT) AS regular_qty, CAST(sum(member) AS BIGINT) AS member_qty
  FROM counted GROUP BY campaign, days_left
), late AS (
  SELECT *,
    coalesce(sum(CASE WHEN days_left <= 0 THEN quantity END) OVER (PARTITION BY campaign), 0) AS lq,
    coalesce(sum(CASE WHEN days_left <= 0 THEN regular_qty END) OVER (PARTITION BY campaign), 0) AS lr,
    coalesce(sum(CASE WHEN days_left <= 0 THEN member_qty END) OVER (PARTITION BY campaign), 0) AS lm
  FROM daily
), folded AS (
  SELECT campaign, days_left,
    CAST(quantity + CASE WHEN days_left = 1 THEN lq ELSE 0 END AS BIGINT) AS quantity,
    CAST(regular_qty + CASE WHEN days_left = 1 THEN lr ELSE 0 END AS BIGINT) AS regular_qty,
    CAST(member_qty + CASE WHEN days_left = 1 THEN lm ELSE 0 END AS BIGINT) AS member_qty
  FROM late WHERE days_left > 0
), cum AS (
  SELECT *,
    CAST(sum(regular_qty) OVER (PARTITION BY campaign ORDER BY days_left DESC
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS regular_cum,
    CAST(sum(quantity) OVER (PARTITION BY campaign ORDER BY days_left DESC
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_cum,
    max(days_left) OVER (PARTITION BY campaign) AS n_days
  FROM folded
), names AS (
  SELECT campaign, max(campaign_id) AS campaign_id, arg_max(capacity, campaign_id) AS capacity
  FROM raffle_editions GROUP BY campaign
), curves AS (
  SELECT k.campaign, k.days_left, k.quantity, k.regular_qty, k.member_qty, k.regular_cum,
         k.total_cum, n.capacity, n.campaign_id,
         CAST(k.regular_cum AS DOUBLE) / CAST(nullif(n.capacity, 0) AS DOUBLE) AS regular_progress,
         CAST(k.total_cum AS DOUBLE) / CAST(nullif(n.capacity, 0) AS DOUBLE) AS total_progress,
         CAST(k.n_days - k.days_left AS DOUBLE) / CAST(nullif(k.n_days - 1, 0) AS DOUBLE) AS time_frac
  FROM cum k LEFT JOIN names n ON k.campaign = n.campaign
)
"""

CONFORM_FEEDS_SQL = FEED_ROWS_SQL + """
SELECT feed, campaign_id, day_key, sale_date, quantity, channel FROM parsed
"""

DAYS_TO_CLOSE_SQL = FEED_ROWS_SQL + """
SELECT p.feed, p.campaign_id, c.campaign, c.close_date, p.sale_date,
       CAST(date_diff('day', p.sale_date, c.close_date) AS INTEGER) AS days_left, p.quantity, p.channel
FROM parsed p LEFT JOIN raffle_editions c ON p.campaign_id = c.campaign_id
"""

CHANNEL_SPLIT_SQL = FEED_ROWS_SQL + """
SELECT feed, campaign_id, sale_text AS sale_date, channel, quantity,
       CASE WHEN quantity IS NULL THEN NULL WHEN channel = 'Membresias' THEN quantity ELSE 0 END
         AS member_qty,
       quantity - CASE WHEN quantity IS NULL THEN NULL WHEN channel = 'Membresias' THEN quantity
         ELSE 0 END AS regular_qty
FROM stacked
"""

DAILY_SALES_SQL = FEED_ROWS_SQL + "SELECT * FROM daily"

FOLD_LATE_SALES_SQL = FEED_ROWS_SQL + "SELECT * FROM folded"

CUMULATIVE_SALES_SQL = FEED_ROWS_SQL + """
SELECT campaign, days_left, quantity, regular_qty, member_qty, regular_cum, total_cum FROM cum
"""

PROGRESS_RATIO_SQL = FEED_ROWS_SQL + """
SELECT campaign, days_left, capacity, campaign_id, regular_progress, total_progress FROM curves
"""

TIME_FRACTION_SQL = FEED_ROWS_SQL + "SELECT campaign, days_left, time_frac FROM curves"

PROGRESS_CURVES_SQL = FEED_ROWS_SQL + "SELECT * FROM curves"

LATE_SALES_REPORT_SQL = FEED_ROWS_SQL + """
SELECT campaign, late_qty, late_days, has_day1,
       CASE WHEN has_day1 THEN late_qty ELSE 0 END AS folded_qty,
       late_qty - CASE WHEN has_day1 THEN late_qty ELSE 0 END AS lost_qty
FROM (
  SELECT campaign, CAST(sum(CASE WHEN days_left <= 0 THEN quantity END) AS BIGINT) AS late_qty,
         count(CASE WHEN days_left <= 0 THEN 1 END) AS late_days,
         bool_or(days_left = 1) AS has_day1
  FROM daily GROUP BY campaign
) WHERE late_days > 0
"""

CAMPAIGN_DAY_GAPS_SQL = FEED_ROWS_SQL + """
SELECT campaign, count(*) AS days_with_sales, max(days_left) AS first_day,
       min(days_left) AS last_day,
       CAST(max(days_left) - min(days_left) + 1 - count(*) AS BIGINT) AS gap_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM (SELECT campaign, days_left,
             lag(days_left) OVER (PARTITION BY campaign ORDER BY days_left DESC) - days_left - 1 AS gap
      FROM curves)
GROUP BY campaign
"""

CAMPAIGN_PROGRESS_SNAPSHOT_SQL = FEED_ROWS_SQL + """
SELECT campaign, campaign_id, capacity, days_left, total_cum, regular_cum, total_progress,
       regular_progress,
       CAST(total_cum - regular_cum AS DOUBLE) / CAST(nullif(total_cum, 0) AS DOUBLE) AS member_share
FROM curves QUALIFY row_number() OVER (PARTITION BY campaign ORDER BY days_left) = 1
"""

MEMBERSHIP_SHARE_SQL = FEED_ROWS_SQL + """
SELECT campaign, feed, CAST(sum(qty) AS BIGINT) AS quantity, CAST(sum(member) AS BIGINT) AS member_qty,
       CAST(sum(member) AS DOUBLE) / CAST(nullif(sum(qty), 0) AS DOUBLE) AS member_share
FROM counted GROUP BY campaign, feed
"""

CHANNEL_DAILY_MIX_SQL = FEED_ROWS_SQL.replace(
    "coalesce(p.quantity, 0) AS qty,",
    "p.sale_date, p.channel, coalesce(p.quantity, 0) AS qty,") + """
SELECT campaign, sale_date,
       coalesce(lower(trim(translate(channel, 'áéíóúüÁÉÍÓÚÜ', 'aeiouuAEIOUU'))), 'unknown')
         AS channel_key,
       count(DISTINCT channel) AS variants, CAST(sum(qty) AS BIGINT) AS quantity,
       CAST(sum(member) AS BIGINT) AS member_qty
FROM counted GROUP BY ALL
"""

DAY_KEY_CONSISTENCY_SQL = FEED_ROWS_SQL + """
SELECT feed, count(*) AS checked,
       count(CASE WHEN day_key = CAST(CAST(date_diff('day', DATE '1899-12-30', sale_date) AS VARCHAR)
                                      || CAST(campaign_id AS VARCHAR) AS BIGINT) THEN 1 END) AS matching,
       count(CASE WHEN day_key IS NULL THEN 1 END) AS null_key,
       count(*) - count(CASE WHEN day_key = CAST(CAST(date_diff('day', DATE '1899-12-30', sale_date)
                                      AS VARCHAR) || CAST(campaign_id AS VARCHAR) AS BIGINT) THEN 1 END)
         - count(CASE WHEN day_key IS NULL THEN 1 END) AS mismatching
FROM parsed WHERE campaign_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY feed
"""

FEED_VALIDATION_SQL = FEED_ROWS_SQL + """
, flagged AS (
  SELECT p.feed, p.campaign_id IS NULL AS null_campaign,
         p.campaign_id IS NOT NULL AND c.campaign_id IS NULL AS unknown_campaign,
         c.campaign_id IS NOT NULL AND c.close_date IS NULL AS no_close_date,
         p.sale_date IS NULL AS bad_date, p.quantity IS NULL AS null_quantity,
         p.channel IS NULL AS null_channel
  FROM parsed p LEFT JOIN raffle_editions c ON p.campaign_id = c.campaign_id
), counts AS (
  SELECT feed, 'null_campaign' AS reason, count(*) FILTER (WHERE null_campaign) AS rows FROM flagged GROUP BY feed
  UNION ALL SELECT feed, 'unknown_campaign', count(*) FILTER (WHERE unknown_campaign) FROM flagged GROUP BY feed
  UNION ALL SELECT feed, 'no_close_date', count(*) FILTER (WHERE no_close_date) FROM flagged GROUP BY feed
  UNION ALL SELECT feed, 'bad_date', count(*) FILTER (WHERE bad_date) FROM flagged GROUP BY feed
  UNION ALL SELECT feed, 'null_quantity', count(*) FILTER (WHERE null_quantity) FROM flagged GROUP BY feed
  UNION ALL SELECT feed, 'null_channel', count(*) FILTER (WHERE null_channel) FROM flagged GROUP BY feed
  UNION ALL SELECT feed, 'repeated', CAST(sum(n - 1) AS BIGINT) FROM (
      SELECT feed, count(*) AS n FROM stacked
      GROUP BY feed, campaign_id, day_key, sale_text, quantity, channel) GROUP BY feed
)
SELECT feed, reason, rows FROM counts WHERE rows > 0
"""

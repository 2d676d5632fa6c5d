"""Declared schemas for every input table and published output."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(38, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAFFLE_EDITIONS = _struct(
    ("campaign_id", LongType()), ("game_id", LongType()), ("product_id", IntegerType()),
    ("edition", IntegerType()), ("alt_edition", IntegerType()), ("campaign", StringType()),
    ("capacity", LongType()), ("unit_price", MONEY), ("start_date", DateType()),
    ("close_date", DateType()), ("draw_date", DateType()))

EXTRACT_PRODUCTS = _struct(
    ("product_id", LongType()), ("min_edition", IntegerType()), ("tag_code", StringType()))

LEDGER_TICKETS = _struct(
    ("ticket_no", LongType()), ("draw_no", IntegerType()), ("ledger", StringType()),
    ("status", IntegerType()), ("medium_id", IntegerType()))

TICKET_RECEIPTS = _struct(
    ("receipt_no", LongType()), ("ledger", StringType()), ("ticket_no", LongType()),
    ("draw_no", IntegerType()), ("registered_at", TimestampNTZType()))

ONLINE_PURCHASES = _struct(
    ("purchase_id", LongType()), ("product_type", IntegerType()), ("draw_no", IntegerType()),
    ("campaign", StringType()), ("quantity", LongType()), ("ticket_price", MONEY),
    ("channel", StringType()), ("office_id", IntegerType()),
    ("purchased_at", TimestampNTZType()), ("loaded_at", TimestampNTZType()),
    ("tag", StringType()))

PHYSICAL_DAILY_SALES = _struct(
    ("campaign_id", LongType()), ("day_key", LongType()), ("sale_date", StringType()),
    ("quantity", LongType()), ("trad_channel", StringType()))

DIGITAL_DAILY_SALES = _struct(
    ("campaign_id", LongType()), ("day_key", LongType()), ("sale_date", StringType()),
    ("quantity", LongType()), ("dig_channel", StringType()))

FORECAST_REQUESTS = _struct(
    ("spec_id", LongType()), ("target", StringType()), ("capacity", LongType()),
    ("draw_date", DateType()), ("training", ArrayType(StringType())), ("feed", StringType()))

INPUT_SCHEMAS = {
    "raffle_editions": RAFFLE_EDITIONS,
    "extract_products": EXTRACT_PRODUCTS,
    "ledger_tickets": LEDGER_TICKETS,
    "ticket_receipts": TICKET_RECEIPTS,
    "online_purchases": ONLINE_PURCHASES,
    "physical_daily_sales": PHYSICAL_DAILY_SALES,
    "digital_daily_sales": DIGITAL_DAILY_SALES,
    "forecast_requests": FORECAST_REQUESTS,
}

CATALOG_EXTRACT = _struct(
    ("product_id", IntegerType()), ("edition", IntegerType()), ("campaign", StringType()),
    ("capacity", LongType()), ("unit_price", MONEY), ("start_date", DateType()),
    ("draw_date", DateType()))

PHYSICAL_EXTRACT = _struct(
    ("campaign", StringType()), ("medium_id", IntegerType()), ("sale_date", TimestampNTZType()),
    ("quantity", LongType()), ("revenue", MONEY_SUM))

DIGITAL_EXTRACT = _struct(
    ("product_id", IntegerType()), ("edition", IntegerType()), ("campaign", StringType()),
    ("quantity", LongType()), ("revenue", MONEY_SUM), ("member_qty", LongType()),
    ("sale_date", DateType()))

# A daily feed as exported to CSV: the columns of the parquet feed, with the
# channel column named per feed.
FEED_CSV = {
    "physical": PHYSICAL_DAILY_SALES,
    "digital": DIGITAL_DAILY_SALES,
}

PUBLISHED_FORECAST = StructType([
    StructField("campaign_id", LongType(), True),
    StructField("day_key", LongType(), True),
    StructField("campaign", StringType(), True),
    StructField("days_left", LongType(), True),
    StructField("est_cum", DoubleType(), True),
    StructField("est_daily", DoubleType(), True),
    StructField("forecast_date", DateType(), True),
])

# The same with the request that each forecast answers.
LEDGER_FORECAST = StructType([StructField("spec_id", LongType(), True), *PUBLISHED_FORECAST.fields])

REJECTS = _struct(("spec_id", LongType()), ("target", StringType()),
                  ("reasons", ArrayType(StringType())))


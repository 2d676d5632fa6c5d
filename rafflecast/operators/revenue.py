"""Revenue per edition with every ticket and every online purchase counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rafflecast.operators.extracts import LEDGER_KEYS, SOLD_STATUSES, join_numbers, receipts_for
from rafflecast.schemas import MONEY_SUM

_TICKET = ["ledger", "ticket_no", "draw_no"]


def ticket_counts(tickets: DataFrame, receipts: DataFrame, selected: DataFrame) -> DataFrame:
    """Sold tickets per selected (ledger, draw_no), their receipt lines, and editions they pair with.

    Receipt lines are counted per ticket before the join, so a ticket with many copies of a
    line costs no more than any other. A ticket without a line counts as having one.
    """
    numbers = join_numbers(selected)
    sold = tickets.where(F.col("status").isin(*SOLD_STATUSES)).join(
        numbers.select("ledger", "draw_no").distinct(), ["ledger", "draw_no"], "left_semi")
    lines = receipts_for(receipts, numbers).groupBy(*_TICKET).agg(F.count("*").alias("lines"))
    counted = sold.select(*_TICKET).join(lines, _TICKET, "left").groupBy("ledger", "draw_no").agg(
        F.count("*").alias("tickets"), F.sum(F.coalesce("lines", F.lit(1))).alias("lines"))
    return counted.join(numbers.groupBy("ledger", "draw_no").agg(F.count("*").alias("editions")),
                        ["ledger", "draw_no"])


def purchase_worth(flagged: DataFrame) -> DataFrame:
    """Worth of online purchases per product and edition: reported, repeated and missed.

    ``flagged`` are purchase lines with ``tag_fits``. Of a purchase's copies the first is one
    that fits, if any does, and the dearest of these. A line without a purchase_id has no copies.
    """
    worth = F.coalesce(F.col("quantity") * F.col("ticket_price"), F.lit(0)).cast(MONEY_SUM)
    lines = flagged.select(F.col("product_type").alias("product_id"), F.col("draw_no").alias("edition"),
                           "purchase_id", "tag_fits", worth.alias("worth"))

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("worth"))), F.lit(0)).cast(MONEY_SUM)
    fits, named = F.col("tag_fits"), F.col("purchase_id").isNotNull()
    purchases = lines.groupBy("product_id", "edition", "purchase_id").agg(
        total(fits).alias("reported"), total(~fits).alias("left_out"),
        F.max(F.struct("tag_fits", "worth")).alias("first"))
    repeated = F.when(named & F.col("first.tag_fits"), F.col("reported") - F.col("first.worth"))
    missed = F.when(~named, F.col("left_out")).when(~F.col("first.tag_fits"), F.col("first.worth"))
    return purchases.select("product_id", "edition", "reported", repeated.alias("repeated"),
                            missed.alias("missed")).groupBy("product_id", "edition").agg(
        *[F.sum(name).cast(MONEY_SUM).alias(name) for name in ("reported", "repeated", "missed")])


def revenue_correction(selected: DataFrame, tickets: DataFrame, worth: DataFrame) -> DataFrame:
    """Reported and corrected revenue of every selected edition.

    ``tickets`` come from ``ticket_counts`` and ``worth`` from ``purchase_worth``.
    """
    out = selected.select("campaign_id", "campaign", "unit_price", "product_id", "edition", *{
        column for column in LEDGER_KEYS.values() if column != "edition"})
    for ledger, column in LEDGER_KEYS.items():
        side = tickets.where(F.col("ledger") == ledger).select(
            F.col("draw_no").alias(f"draw_{ledger}"),
            *[F.col(c).alias(f"{c}_{ledger}") for c in ("tickets", "lines", "editions")])
        out = out.join(side, F.col(column) == F.col(f"draw_{ledger}"), "left")
    out = out.join(worth, ["product_id", "edition"], "left")

    def money(count: Column) -> Column:
        return F.coalesce(count * F.col("unit_price"), F.lit(0)).cast(MONEY_SUM)

    def both(count) -> Column:
        first, second = (money(count(ledger)) for ledger in LEDGER_KEYS)
        return first + second

    def online(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(MONEY_SUM)
    parts = out.select(
        "campaign_id", "campaign",
        (both(lambda x: F.col(f"lines_{x}")) + online("reported")).cast(MONEY_SUM).alias("reported_revenue"),
        both(lambda x: F.col(f"lines_{x}") - F.col(f"tickets_{x}")).cast(MONEY_SUM).alias("repeated_receipts"),
        online("repeated").alias("repeated_purchases"), online("missed").alias("missed_purchases"),
        both(lambda x: F.when(F.col(f"editions_{x}") > 1, F.col(f"tickets_{x}"))).cast(MONEY_SUM)
        .alias("shared_revenue"))
    corrected = (F.col("reported_revenue") - F.col("repeated_receipts") - F.col("repeated_purchases")
                 + F.col("missed_purchases")).cast(MONEY_SUM)
    return parts.withColumn("corrected_revenue", corrected).select(
        "campaign_id", "campaign", "reported_revenue", "repeated_receipts", "repeated_purchases",
        "missed_purchases", "corrected_revenue", "shared_revenue")

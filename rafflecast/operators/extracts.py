"""Extracts from the ticket ledgers, receipt lines and online purchases.

Physical tickets live in two ledgers. Ledger A numbers a campaign's tickets
with its system-wide draw number (``alt_edition``), ledger B with its plain
edition number, without the product: editions of different products that
share a number also share ledger B's tickets. Both ledgers are matched
through one small join table keyed by (ledger, draw_no), so a single equi-join
serves them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rafflecast.operators.curves import MEMBER_LABEL, catalog_by_name
from rafflecast.schemas import MONEY_SUM

# Ticket states that count as sold.
SOLD_STATUSES = (1, 2, 3, 6)
# Sales office whose membership purchases are not counted as membership sales.
EXCLUDED_OFFICE = 34
# Catalog column each ledger's draw_no refers to.
LEDGER_KEYS = {"A": "alt_edition", "B": "edition"}
# Tickets that one task counts: their compressed size says little about the memory they take.
TASK_TICKETS = 500_000


def edition_filter(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog editions of listed products from each product's minimum edition on."""
    cut = (products.select(
        F.col("product_id").cast("long").alias("_pid"), F.col("min_edition").alias("_min")))
    cond = (F.col("product_id").cast("long") == F.col("_pid")) & (F.col("edition") >= F.col("_min"))
    return catalog.join(cut, cond, "left_semi")


def catalog_extract(selected: DataFrame) -> DataFrame:
    return selected.select("product_id", "edition", "campaign", "capacity", "unit_price",
                           "start_date", "draw_date")


def join_numbers(selected: DataFrame, ledger_keys: Mapping[str, str] = LEDGER_KEYS) -> DataFrame:
    """(ledger, draw_no) -> selected edition, one row per ledger and edition."""
    parts = [selected.select(F.lit(ledger).alias("ledger"), F.col(column).alias("draw_no"),
                             "product_id", "edition", "campaign", "unit_price")
             for ledger, column in ledger_keys.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def match_tickets(tickets: DataFrame, numbers: DataFrame,
                  statuses: Iterable[int] | None = SOLD_STATUSES) -> DataFrame:
    """Pair each ticket with every selected edition its ledger and draw number point to."""
    if statuses is not None:
        tickets = tickets.where(F.col("status").isin(list(statuses)))
    return tickets.join(numbers, ["ledger", "draw_no"], "inner")


def campaign_tickets(matched: DataFrame) -> DataFrame:
    return matched.select("ledger", "ticket_no", "draw_no", "medium_id", "product_id",
                          "edition", "campaign", "unit_price")


def receipts_for(receipts: DataFrame, numbers: DataFrame) -> DataFrame:
    """Receipt lines (or tickets) of selected draw numbers only, pruned before any shuffle."""
    keys = numbers.select("ledger", "draw_no").distinct()
    return receipts.join(keys, ["ledger", "draw_no"], "left_semi")


def dated_tickets(matched: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per (ticket, receipt line); tickets without a line are kept once, undated."""
    lines = receipts.select("ledger", "ticket_no", "draw_no", "receipt_no",
                            F.col("registered_at").alias("sale_time"))
    return (matched.join(lines, ["ledger", "ticket_no", "draw_no"], "left")
            .select("ledger", "ticket_no", "draw_no", "product_id", "edition", "campaign",
                    "medium_id", "receipt_no", "sale_time", "unit_price"))


def physical_sales_extract(pairs: DataFrame) -> DataFrame:
    """Tickets and revenue per ledger, campaign, price, medium and receipt time, stacked."""
    return priced(pairs.groupBy("ledger", "campaign", "unit_price", "medium_id", "sale_time").agg(
        F.count("*").alias("quantity")))


def priced(groups: DataFrame) -> DataFrame:
    """The extract's columns from tickets counted per price and receipt time."""
    return groups.select("campaign", "medium_id", F.col("sale_time").alias("sale_date"), "quantity",
                      (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM).alias("revenue"))


def medium_daily_sales(pairs: DataFrame) -> DataFrame:
    return (pairs.groupBy("medium_id", F.to_date("sale_time").alias("sale_date"))
            .agg(F.count("*").alias("quantity"),
                 F.sum("unit_price").cast(MONEY_SUM).alias("revenue")))


def physical_daily_feed(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily physical tickets per campaign, ready to be used as a curve feed."""
    daily = (pairs.where(F.col("sale_time").isNotNull())
             .groupBy("campaign", F.to_date("sale_time").alias("sale_date"))
             .agg(F.count("*").alias("quantity")))
    ids = catalog_by_name(catalog).select("campaign", "campaign_id")
    return daily.join(ids, "campaign", "left").select("campaign_id", "campaign", "sale_date",
                                                      "quantity")


def ticket_revenue_by_ledger(tickets: DataFrame, receipts: DataFrame, numbers: DataFrame,
                             statuses: Iterable[int] = SOLD_STATUSES) -> DataFrame:
    """Pairs of sold tickets and receipt lines, distinct tickets and revenue per campaign, ledger and medium.

    A ticket has one draw number, so tickets are counted per draw number and medium first. Only
    these few totals meet the editions, several of which may share a draw number. The number of
    tasks follows that of tickets, so none needs more memory as the ledgers grow.
    """
    key = ["ledger", "ticket_no", "draw_no"]
    sold = receipts_for(tickets.where(F.col("status").isin(list(statuses))), numbers).select(*key, "medium_id")
    tasks = max(tickets.sparkSession.sparkContext.defaultParallelism, sold.count() // TASK_TICKETS + 1)
    lines = receipts_for(receipts, numbers).select(*key).repartition(tasks, *key)
    per_ticket = sold.repartition(tasks, *key).join(lines, key, "left").groupBy(*key, "medium_id").agg(
        F.count("*").alias("pairs"))
    per_draw = per_ticket.groupBy("ledger", "draw_no", "medium_id").agg(
        F.sum("pairs").alias("pairs"), F.count("ticket_no").alias("tickets"))
    editions = numbers.groupBy("ledger", "draw_no", "campaign").agg(
        F.count("*").alias("editions"), F.sum("unit_price").alias("price"))
    return per_draw.join(editions, ["ledger", "draw_no"]).groupBy("campaign", "ledger", "medium_id").agg(
        F.sum(F.col("pairs") * F.col("editions")).alias("pairs"), F.sum("tickets").alias("tickets"),
        F.sum(F.col("pairs") * F.col("price")).cast(MONEY_SUM).alias("revenue"))


def tickets_receipt_coverage(matched: DataFrame, receipts: DataFrame) -> DataFrame:
    """Matched tickets with no, one and several receipt lines per campaign and ledger."""
    per_ticket = receipts.groupBy("ledger", "ticket_no", "draw_no").agg(
        F.count("*").alias("lines"))
    joined = matched.join(per_ticket, ["ledger", "ticket_no", "draw_no"], "left") \
        .withColumn("lines", F.coalesce("lines", F.lit(0).cast("long")))
    lines = F.col("lines")
    return joined.groupBy("campaign", "ledger").agg(
        F.count("*").alias("tickets"),
        F.count(F.when(lines == 0, F.lit(1))).alias("no_receipt"),
        F.count(F.when(lines == 1, F.lit(1))).alias("one_receipt"),
        F.count(F.when(lines >= 2, F.lit(1))).alias("several_receipts"),
        F.sum("lines").alias("lines_total"))


def exact_distinct_tickets(matched: DataFrame) -> DataFrame:
    distinct = matched.select("campaign", "ledger", "ticket_no", "draw_no").distinct()
    out = distinct.groupBy("campaign").agg(
        F.count(F.when(F.col("ledger") == "A", F.lit(1))).alias("tickets_a"),
        F.count(F.when(F.col("ledger") == "B", F.lit(1))).alias("tickets_b"))
    return out.select("campaign", (F.col("tickets_a") + F.col("tickets_b")).alias("tickets"),
                      "tickets_a", "tickets_b")


def approx_distinct_tickets(matched: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct (ledger, ticket_no, draw_no) per campaign.

    A relative standard deviation of 2% keeps each group's sketch at about 3 KB,
    so partial aggregation stays small even with many campaigns per task.
    """
    key = F.xxhash64("ledger", "ticket_no", "draw_no")
    return matched.groupBy("campaign").agg(F.approx_count_distinct(key, rsd).alias("tickets"))


def sold_status_summary(matched_all: DataFrame, statuses: Iterable[int] = SOLD_STATUSES) -> DataFrame:
    return (matched_all.groupBy("campaign", "status").agg(F.count("*").alias("tickets"))
            .select("campaign", "status", F.col("status").isin(list(statuses)).alias("sold"),
                    "tickets"))


def shared_edition_conflicts(catalog: DataFrame, tickets: DataFrame, ledger: str = "B") -> DataFrame:
    """Ledger draw numbers matching editions of two or more products."""
    per_draw = (tickets.where(F.col("ledger") == ledger).groupBy("draw_no")
                .agg(F.count("*").alias("tickets")))
    shared = (catalog.groupBy(F.col("edition").alias("draw_no"))
              .agg(F.count_distinct("product_id").alias("products"),
                   F.array_sort(F.collect_list("campaign")).alias("campaigns"))
              .where(F.col("products") >= 2))
    return per_draw.join(shared, "draw_no", "inner").select("draw_no", "products", "campaigns",
                                                            "tickets")


def orphan_receipts(receipts: DataFrame, tickets: DataFrame) -> DataFrame:
    orphans = receipts.join(tickets.select("ledger", "ticket_no", "draw_no"),
                            ["ledger", "ticket_no", "draw_no"], "left_anti")
    return orphans.groupBy("ledger", "draw_no").agg(
        F.count("*").alias("lines"), F.count_distinct("receipt_no").alias("distinct_receipts"),
        F.min("registered_at").alias("first_at"), F.max("registered_at").alias("last_at"))


def with_tag_match(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase line once, with ``tag_fits``: whether its tag starts with a listed code.

    Codes are matched with one equi-join per distinct code length (a handful),
    so the filter never becomes a nested-loop join however many codes there are.
    """
    codes = products.where(F.col("tag_code").isNotNull()).select("tag_code").distinct()
    lengths = sorted(r[0] for r in codes.select(F.length("tag_code")).distinct().collect())
    flagged = purchases
    marks = []
    for n in lengths:
        mark = f"_code_len_{n}"
        these = (codes.where(F.length("tag_code") == n)
                                   .select(F.col("tag_code").alias(mark)))
        flagged = flagged.join(these, F.substring(F.col("tag"), 1, n) == F.col(mark), "left")
        marks.append(mark)
    fits = F.coalesce(*[F.col(m) for m in marks]).isNotNull() if marks else F.lit(False)
    return flagged.select(*purchases.columns, fits.alias("tag_fits"))


def tag_prefix_filter(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase lines whose tag starts with a listed code."""
    return with_tag_match(purchases, products).where("tag_fits").drop("tag_fits")


def digital_sales_extract(lines: DataFrame, label: str = MEMBER_LABEL, excluded_office: int = EXCLUDED_OFFICE,
                          by: Sequence[str] = ()) -> DataFrame:
    """Daily online tickets, revenue and membership tickets per product, edition and name."""
    member = (F.col("channel") == F.lit(label)) & F.col("office_id").isNotNull() \
        & (F.col("office_id") != F.lit(excluded_office))
    out = lines.groupBy(*by, F.col("product_type").alias("product_id"), F.col("draw_no").alias("edition"),
                        "campaign", F.to_date("purchased_at").alias("sale_date")).agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("ticket_price")).cast(MONEY_SUM).alias("revenue"),
        F.sum(F.when(member, F.col("quantity"))).alias("member_qty"))
    return out.select("product_id", "edition", "campaign", "quantity", "revenue", "member_qty",
                      "sale_date", *by)


def office_membership_sales(lines: DataFrame, label: str = MEMBER_LABEL,
                            excluded_office: int = EXCLUDED_OFFICE) -> DataFrame:
    office = F.col("office_id")
    return (lines.where(F.col("channel") == F.lit(label))
            .groupBy(F.col("product_type").alias("product_id"), F.col("draw_no").alias("edition"),
                     "office_id")
            .agg(F.sum("quantity").alias("member_qty"), F.count("*").alias("lines"))
            .withColumn("counted", F.coalesce(office.isNotNull() & (office != excluded_office),
                                              F.lit(False))))


def purchase_late_arrivals(purchases: DataFrame) -> DataFrame:
    """Arrival delay of purchase lines per product, edition and purchase date."""
    delay = F.timestamp_diff("MICROSECOND", F.col("purchased_at"), F.col("loaded_at"))
    late = delay >= F.lit(86_400_000_000)
    return purchases.groupBy("product_type", "draw_no",
                             F.to_date("purchased_at").alias("sale_date")).agg(
        F.count("*").alias("lines"), F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("quantity"))), F.lit(0).cast("long")).alias("late_qty"),
        F.floor(F.max(delay) / F.lit(3_600_000_000)).cast("long").alias("max_delay_hours"))


def purchase_dedup(purchases: DataFrame) -> DataFrame:
    """One line per purchase_id (copies are identical, so any copy is kept)."""
    return purchases.dropDuplicates(["purchase_id"])


def digital_daily_feed(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """A digital daily feed (campaign id, ISO day, channel) built from purchase lines."""
    cat = (catalog.select(F.col("product_id").alias("product_type"),
                                            F.col("edition").alias("draw_no"), "campaign_id"))
    return (purchases.join(cat, ["product_type", "draw_no"], "inner")
            .groupBy("campaign_id",
                     F.date_format(F.to_date("purchased_at"), "yyyy-MM-dd").alias("sale_date"),
                     F.col("channel").alias("dig_channel"))
            .agg(F.sum("quantity").alias("quantity")))


def revenue_by_campaign(selected: DataFrame, pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Dated tickets (``pairs``) and tagged purchase ``lines`` summed per selected edition."""
    phys = pairs.groupBy("campaign").agg(F.count("*").alias("physical_tickets"),
                                         F.sum("unit_price").alias("physical_revenue"))
    dig = lines.groupBy(F.col("product_type").alias("product_id"), F.col("draw_no").alias("edition")).agg(
        F.sum("quantity").alias("digital_tickets"),
        F.sum(F.col("quantity") * F.col("ticket_price")).alias("digital_revenue"))
    zero_money = F.lit(0).cast(MONEY_SUM)
    out = (selected.select("product_id", "edition", "campaign")
           .join(phys, "campaign", "left").join(dig, ["product_id", "edition"], "left"))
    return out.select(
        "product_id", "edition", "campaign",
        F.coalesce("physical_tickets", F.lit(0).cast("long")).alias("physical_tickets"),
        F.coalesce("physical_revenue", zero_money).cast(MONEY_SUM).alias("physical_revenue"),
        F.coalesce("digital_tickets", F.lit(0).cast("long")).alias("digital_tickets"),
        F.coalesce("digital_revenue", zero_money).cast(MONEY_SUM).alias("digital_revenue"),
    ).withColumn("total_revenue",
                 (F.col("physical_revenue") + F.col("digital_revenue")).cast(MONEY_SUM))


def catalog_validation(catalog: DataFrame) -> DataFrame:
    """Catalog rows with problems as join keys or denominators, with sorted reasons.

    Duplicate names are found with a partially aggregated count per name joined
    back, so even a name shared by a large share of rows is counted map-side.
    """
    per_name = catalog.groupBy("campaign").agg(F.count("*").alias("_rows"))
    catalog = catalog.join(per_name, "campaign", "left")
    dup = F.col("_rows") > 1
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(dup, F.lit("duplicate_name")),
        F.when(F.col("campaign").rlike(r"^\s|\s$"), F.lit("untrimmed_name")),
        F.when(F.col("capacity").isNull(), F.lit("null_capacity")),
        F.when(F.col("capacity") == 0, F.lit("zero_capacity")),
        F.when(F.col("close_date").isNull(), F.lit("null_close_date")),
        F.when(F.col("draw_date") < F.col("close_date"), F.lit("draw_before_close")),
        F.when(F.col("start_date") > F.col("close_date"), F.lit("start_after_close")))))
    return (catalog.select("campaign_id", "campaign", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))

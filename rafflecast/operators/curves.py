"""Daily sales feeds to normalised progress curves.

A curve row is one (campaign, days_left) with sales: days_left counts down
to the close date (1 is the last selling day). Sales on or after the close
are folded into the day-1 row; cumulative sums run from the first selling
day on; progress is cumulative tickets over the campaign's capacity and
``time_frac`` the elapsed share of the observed selling time.

All functions accept extra grouping keys (``by``) so one pass can build
several curve sets at once, for instance the national set (both feeds) and
the digital set (online feed only).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rafflecast.functions.dates import days_between, parse_ymd
from rafflecast.session import materialize

# Channel text that marks subscription ("membership") sales, compared exactly.
MEMBER_LABEL = "Membresias"
# Name of the channel column in each daily feed.
FEED_CHANNEL = {"physical": "trad_channel", "digital": "dig_channel"}
QTY_COLUMNS = ("quantity", "regular_qty", "member_qty")
CURVE_COLUMNS = ("campaign", "days_left", "quantity", "regular_qty", "member_qty",
                 "regular_cum", "total_cum", "capacity", "campaign_id",
                 "regular_progress", "total_progress", "time_frac")


def conform_feed(df: DataFrame, feed: str, channel_column: str | None = None) -> DataFrame:
    """Keep the five feed columns and give the channel column one name."""
    channel_column = channel_column or FEED_CHANNEL[feed]
    day_key = F.col("day_key") if "day_key" in df.columns else F.lit(None)
    return df.select(F.lit(feed).alias("feed"), "campaign_id", day_key.cast("long").alias("day_key"),
                     F.col("sale_date").alias("sale_text"), "quantity",
                     F.col(channel_column).alias("channel"))


def stack_feeds(physical: DataFrame | None = None, digital: DataFrame | None = None) -> DataFrame:
    """Both feeds (or one) under one schema; keeps the raw date text and the parsed date."""
    parts = []
    if physical is not None:
        parts.append(conform_feed(physical, "physical"))
    if digital is not None:
        parts.append(conform_feed(digital, "digital"))
    if not parts:
        raise ValueError("at least one feed is required")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("sale_date", parse_ymd("sale_text"))


def conform_feeds(stacked: DataFrame) -> DataFrame:
    """Public shape of the stacked feeds: one row per input row, nothing dropped."""
    return stacked.select("feed", "campaign_id", "day_key", "sale_date", "quantity", "channel")


def days_to_close(stacked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach campaign name and close date; days_left = close_date - sale_date."""
    cat = catalog.select("campaign_id", "campaign", "close_date")
    return (stacked.join(cat, "campaign_id", "left")
            .select("feed", "campaign_id", "campaign", "close_date", "sale_date",
                    days_between("close_date", "sale_date").cast("int").alias("days_left"),
                    "quantity", "channel"))


def _split(quantity, channel, label: str):
    member = F.when(channel == F.lit(label), quantity).otherwise(F.lit(0).cast("long"))
    member = F.when(quantity.isNull(), F.lit(None).cast("long")).otherwise(member)
    return member, quantity - member


def channel_split(stacked: DataFrame, label: str = MEMBER_LABEL) -> DataFrame:
    """Membership and regular tickets of every feed row (null quantity stays null)."""
    member, regular = _split(F.col("quantity"), F.col("channel"), label)
    return stacked.select("feed", "campaign_id", F.col("sale_text").alias("sale_date"), "channel",
                          "quantity", member.alias("member_qty"), regular.alias("regular_qty"))


def counted_rows(stacked: DataFrame, catalog: DataFrame, label: str = MEMBER_LABEL) -> DataFrame:
    """Feed rows that count toward curves, with days_left and the channel split.

    A row counts when its campaign is in the catalog with a close date and its
    date parses; a null quantity counts as 0.
    """
    cat = (catalog.where(F.col("close_date").isNotNull())
                             .select("campaign_id", "campaign", "close_date"))
    q = F.coalesce(F.col("quantity"), F.lit(0).cast("long"))
    member, regular = _split(q, F.col("channel"), label)
    return (stacked.where(F.col("sale_date").isNotNull())
            .join(cat, "campaign_id", "inner")
            .select("*", days_between("close_date", "sale_date").cast("int").alias("days_left"),
                    q.alias("qty"), member.alias("member"), regular.alias("regular")))


def daily_sales(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total, regular and membership tickets per (campaign name, days_left)."""
    keys = [*by, "campaign", "days_left"]
    return counted.groupBy(*keys).agg(
        F.sum("qty").alias("quantity"), F.sum("regular").alias("regular_qty"),
        F.sum("member").alias("member_qty"))


def fold_late_sales(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add sales at days_left <= 0 to the day-1 row (lost without one), then drop them."""
    w = Window.partitionBy(*by, "campaign")
    late = F.col("days_left") <= 0
    folded = [
        (F.col(c) + F.when(F.col("days_left") == 1,
                           F.coalesce(F.sum(F.when(late, F.col(c))).over(w), F.lit(0)))
         .otherwise(F.lit(0))).alias(c)
        for c in QTY_COLUMNS]
    return (daily.select(*by, "campaign", "days_left", *folded)
            .where(F.col("days_left") > 0))


def cumulative_sales(folded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Running regular and total tickets from the campaign's first selling day on."""
    w = (Window.partitionBy(*by, "campaign").orderBy(F.desc("days_left"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return folded.select("*", F.sum("regular_qty").over(w).alias("regular_cum"),
                         F.sum("quantity").over(w).alias("total_cum"))


def catalog_by_name(catalog: DataFrame) -> DataFrame:
    """One catalog entry per campaign name: its largest id and that row's capacity."""
    return catalog.groupBy("campaign").agg(
        F.max("campaign_id").alias("campaign_id"),
        F.max_by("capacity", "campaign_id").alias("capacity"))


def progress_ratio(cumulative: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cumulative tickets over capacity, with and without memberships (null for 0 or null)."""
    names = catalog_by_name(catalog)
    cap = F.col("capacity").cast("double")
    return (cumulative.join(names, "campaign", "left")
            .withColumn("regular_progress", F.try_divide(F.col("regular_cum").cast("double"), cap))
            .withColumn("total_progress", F.try_divide(F.col("total_cum").cast("double"), cap)))


def with_time_fraction(folded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """time_frac = (N - days_left) / (N - 1) with N the campaign's largest days_left."""
    n = F.max("days_left").over(Window.partitionBy(*by, "campaign"))
    return folded.withColumn(
        "time_frac", F.try_divide((n - F.col("days_left")).cast("double"),
                                  (n - F.lit(1)).cast("double")))


def progress_curves(counted: DataFrame, catalog: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normalised cumulative sales curve of every campaign (one row per sale day)."""
    return curves_of_days(daily_sales(counted, by), catalog, by)


def curves_of_days(daily: DataFrame, catalog: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The curves that daily totals make."""
    folded = fold_late_sales(daily, by)
    curves = with_time_fraction(cumulative_sales(folded, by), by)
    return progress_ratio(curves, catalog).select(*by, *CURVE_COLUMNS)


def campaigns_with_sales(counted: DataFrame) -> DataFrame:
    """Campaign names with at least one counted sale."""
    return counted.select("campaign").distinct()


def ordered_curves(curves: DataFrame) -> DataFrame:
    """Curves sorted for display: by campaign, then days_left, both descending."""
    return curves.orderBy(F.desc("campaign"), F.desc("days_left"))


def tag_curve_sets(counted: DataFrame) -> DataFrame:
    """Give each counted row the curve sets it belongs to.

    'national' curves use both feeds, 'digital' curves the online feed only;
    a digital row therefore feeds both sets.
    """
    sets = F.when(F.col("feed") == "digital", F.array(F.lit("national"), F.lit("digital"))) \
        .otherwise(F.array(F.lit("national")))
    return counted.withColumn("curve_set", F.explode(sets))


def curves_by_feed(counted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Progress curves keyed by ``curve_set`` ('national' or 'digital') in one pass."""
    return progress_curves(tag_curve_sets(counted), catalog, by=("curve_set",))


# ---- reports over daily rows and curves --------------------------------------------------

def late_sales_report(daily: DataFrame) -> DataFrame:
    """Tickets sold on or after close per campaign, and whether they were folded or lost."""
    late = F.col("days_left") <= 0
    out = daily.groupBy("campaign").agg(
        F.sum(F.when(late, F.col("quantity"))).alias("late_qty"),
        F.count(F.when(late, F.lit(1))).alias("late_days"),
        F.bool_or(F.col("days_left") == 1).alias("has_day1"))
    return (out.where(F.col("late_days") > 0)
            .withColumn("folded_qty", F.when(F.col("has_day1"), F.col("late_qty"))
                        .otherwise(F.lit(0).cast("long")))
            .withColumn("lost_qty", F.col("late_qty") - F.col("folded_qty"))
            .select("campaign", "late_qty", "late_days", "has_day1", "folded_qty", "lost_qty"))


def campaign_day_gaps(curves: DataFrame) -> DataFrame:
    """Selling days without a sales row per campaign, and the longest run of them."""
    w = Window.partitionBy("campaign").orderBy(F.desc("days_left"))
    gaps = curves.select("campaign", "days_left",
                         (F.lag("days_left").over(w) - F.col("days_left") - 1).alias("gap"))
    out = gaps.groupBy("campaign").agg(
        F.count("*").alias("days_with_sales"), F.max("days_left").alias("first_day"),
        F.min("days_left").alias("last_day"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap"))
    return out.select("campaign", "days_with_sales", "first_day", "last_day",
                      ((F.col("first_day") - F.col("last_day") + 1).cast("long")
                       - F.col("days_with_sales")).alias("gap_days"),
                      "longest_gap")


def campaign_progress_snapshot(curves: DataFrame) -> DataFrame:
    """Each campaign's latest curve row (smallest days_left) and its membership share."""
    fields = ["campaign_id", "capacity", "days_left", "total_cum", "regular_cum",
              "total_progress", "regular_progress"]
    latest = curves.groupBy("campaign").agg(
        F.min_by(F.struct(*fields), "days_left").alias("r"))
    return latest.select(
        "campaign", *[F.col(f"r.{f}").alias(f) for f in fields],
        F.try_divide((F.col("r.total_cum") - F.col("r.regular_cum")).cast("double"),
                     F.col("r.total_cum").cast("double")).alias("member_share"))


def approx_daily_quantiles(curves: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily tickets per campaign."""
    return curves.groupBy("campaign").agg(
        F.count("*").alias("days"),
        F.percentile_approx("quantity", [0.5, 0.9], accuracy).alias("p")
    ).select("campaign", "days", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def membership_share(counted: DataFrame) -> DataFrame:
    """Share of counted tickets sold through memberships per campaign and feed."""
    out = counted.groupBy("campaign", "feed").agg(
        F.sum("qty").alias("quantity"), F.sum("member").alias("member_qty"))
    return out.withColumn("member_share", F.try_divide(F.col("member_qty").cast("double"),
                                                       F.col("quantity").cast("double")))


def day_key_consistency(stacked: DataFrame) -> DataFrame:
    """Compare the feeds' stored campaign-day keys with those rebuilt from id and date."""
    from rafflecast.functions.dates import day_key
    rows = stacked.where(F.col("campaign_id").isNotNull() & F.col("sale_date").isNotNull())
    expected = day_key("sale_date", "campaign_id")
    out = rows.groupBy("feed").agg(
        F.count("*").alias("checked"),
        F.count(F.when(F.col("day_key") == expected, F.lit(1))).alias("matching"),
        F.count(F.when(F.col("day_key").isNull(), F.lit(1))).alias("null_key"))
    return out.withColumn("mismatching", F.col("checked") - F.col("matching") - F.col("null_key"))


# Accented letters folded to plain ones when grouping channel labels.
ACCENTED = "áéíóúüÁÉÍÓÚÜ"
PLAIN = "aeiouuAEIOUU"


def channel_key(channel) -> "F.Column":
    """Channel label folded for grouping: accents removed, trimmed, lower case; null -> 'unknown'."""
    folded = F.lower(F.trim(F.translate(channel, ACCENTED, PLAIN)))
    return F.coalesce(folded, F.lit("unknown"))


def channel_daily_mix(counted: DataFrame, label: str = MEMBER_LABEL) -> DataFrame:
    """Counted tickets per campaign, sale day and folded channel label.

    ``variants`` counts the raw spellings folded together; ``member_qty`` is
    what the exact membership rule counts, so a label such as 'MEMBRESIAS'
    shows up with tickets but no membership tickets.
    """
    return counted.groupBy("campaign", "sale_date", channel_key(F.col("channel")).alias(
        "channel_key")).agg(
        F.count_distinct("channel").alias("variants"), F.sum("qty").alias("quantity"),
        F.sum("member").alias("member_qty"))


# Reasons that make a feed row unusable for curves; the others are only reported.
BLOCKING_REASONS = ("null_campaign", "unknown_campaign", "no_close_date", "bad_date",
                    "null_quantity")


def feed_row_reasons(stacked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every feed row with the list of problems found in it (empty when clean)."""
    cat = (catalog.select("campaign_id", "close_date",
                                            F.lit(True).alias("_known")))
    rows = stacked.join(cat, "campaign_id", "left")
    known = F.col("_known").isNotNull()
    reasons = F.array_compact(F.array(
        F.when(F.col("campaign_id").isNull(), F.lit("null_campaign")),
        F.when(F.col("campaign_id").isNotNull() & ~known, F.lit("unknown_campaign")),
        F.when(known & F.col("close_date").isNull(), F.lit("no_close_date")),
        F.when(F.col("sale_date").isNull(), F.lit("bad_date")),
        F.when(F.col("quantity").isNull(), F.lit("null_quantity")),
        F.when(F.col("channel").isNull(), F.lit("null_channel"))))
    return rows.select("feed", "campaign_id", "day_key", "sale_text", "quantity", "channel",
                       reasons.alias("reasons"))


def feed_validation(stacked: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts per (feed, reason), and the rows with a blocking reason, with all their reasons."""
    flagged = feed_row_reasons(stacked, catalog)
    per_reason = (flagged.select("feed", F.explode("reasons").alias("reason"))
                  .groupBy("feed", "reason").agg(F.count("*").alias("rows")))
    repeated = (stacked.groupBy("feed", "campaign_id", "day_key", "sale_text", "quantity",
                                "channel").count()
                .groupBy("feed").agg(F.sum(F.col("count") - 1).alias("rows"))
                .where(F.col("rows") > 0)
                .select("feed", F.lit("repeated").alias("reason"), "rows"))
    blocking = F.array(*[F.lit(r) for r in BLOCKING_REASONS])
    blocked = flagged.where(F.arrays_overlap("reasons", blocking)).withColumn(
        "row", F.monotonically_increasing_id())
    # Stored, so that both readers below see the same row numbers.
    return per_reason.unionByName(repeated), mark_copies(materialize(blocked))


def mark_copies(rows: DataFrame) -> DataFrame:
    """Add the reason 'repeated' to every copy but the first of equal rows (``row`` numbers them)."""
    values = [c for c in rows.columns if c not in ("row", "reasons")]
    # The first copies are found by partial sums, so one row copied many times stays spread out.
    firsts = rows.groupBy(*values).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    reasons = F.when(F.col("first"), F.col("reasons")).otherwise(
        F.array_append("reasons", F.lit("repeated")))
    return rows.join(firsts, "row", "left").select(*values, reasons.alias("reasons"))

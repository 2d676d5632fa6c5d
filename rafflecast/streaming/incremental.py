"""Tables kept up to date by adding increments, with a commit log.

A run writes only what its batch adds, into folders of a new version, and then records that
version in ``<table>/_commits``. Readers and later runs see committed versions alone, so a run
that stops midway leaves the table as it was, and running a committed batch again does nothing.
Earlier rows are never rewritten: totals are sums over increments.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from rafflecast.operators import curves as C
from rafflecast.operators import extracts as X
from rafflecast.schemas import LEDGER_TICKETS, MONEY, MONEY_SUM, TICKET_RECEIPTS
from rafflecast.session import materialize
from rafflecast.sources import storage


class Increments:
    """An append-only table of several parts, each a folder with one subfolder per version."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark = spark
        self.path = table_path.rstrip("/")
        self._log = f"{self.path}/_commits"
        entries = [json.loads(storage.read_bytes(spark, f"{self._log}/{name}").decode("utf-8"))
                   for name in storage.list_names(spark, self._log) if name.endswith(".json")]
        #: What each committed run recorded, in order.
        self.committed = sorted(entries, key=lambda e: e["version"])
        # Sorts after all earlier versions; the suffix keeps a stopped attempt apart from its repetition.
        self.version = f"{len(entries) + 1:08d}-{uuid.uuid4().hex[:8]}"

    def add(self, part: str, rows: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Write rows of the new version; they count once it is committed.

        Rows of a folder come together first, so that it gets few files, not one from each task.
        """
        if partitions:
            rows = rows.hint("rebalance", *partitions)
        (rows.withColumn("version", F.lit(self.version)).write.mode("append")
         .partitionBy("version", *partitions).parquet(f"{self.path}/{part}"))

    def read(self, part: str, schema: StructType, versions: Sequence[str] | None = None) -> DataFrame:
        """Committed rows with their ``version`` (of the given versions, else of all)."""
        wanted = [e["version"] for e in self.committed] if versions is None else list(versions)
        fields = StructType([*schema.fields, StructField("version", StringType())])
        if not wanted or not storage.has_data(self.spark, f"{self.path}/{part}"):
            return self.spark.createDataFrame([], fields)
        return self.spark.read.schema(fields).parquet(f"{self.path}/{part}").where(F.col("version").isin(wanted))

    def commit(self, **entry) -> None:
        """Record the new version: written under a hidden name, then renamed into place."""
        entry = dict(entry, version=self.version)
        storage.make_dirs(self.spark, self._log)
        hidden, name = f"{self._log}/.{self.version}.tmp", f"{self._log}/{self.version}.json"
        storage.write_bytes(self.spark, hidden, json.dumps(entry).encode("utf-8"))
        storage.rename(self.spark, hidden, name)
        self.committed.append(entry)


# ---- curves refreshed per batch of feed rows ----------------------------------------------

#: Campaigns share this many folders of daily totals and curves; a batch reads and writes only its own.
BUCKETS = 64

_QUANTITIES = [StructField(c, LongType()) for c in C.QTY_COLUMNS]
_DAILY = StructType([StructField("campaign", StringType()), StructField("days_left", IntegerType()),
                     *_QUANTITIES, StructField("bucket", IntegerType())])


def _bucket():
    return F.pmod(F.xxhash64("campaign"), F.lit(BUCKETS)).cast("int")


def refresh_curves(spark: SparkSession, batch: DataFrame, batch_id: str, catalog: DataFrame,
                   table_path: str) -> DataFrame | None:
    """Merge one batch of stacked feed rows into the stored curves.

    The batch's daily totals are added to those of its campaigns' buckets, whose curves are
    then rebuilt and replaced; other buckets are neither read nor written. Returns the new
    curves, or None when the batch was already committed.
    """
    store = Increments(spark, table_path)
    if any(e["batch"] == batch_id for e in store.committed):
        return None
    added = materialize(C.daily_sales(C.counted_rows(batch, catalog)).withColumn("bucket", _bucket()))
    buckets = sorted(r[0] for r in added.select("bucket").distinct().collect())
    store.add("daily", added, ["bucket"])
    known = store.read("daily", _DAILY).where(F.col("bucket").isin(buckets)).drop("version")
    daily = known.unionByName(added).groupBy("bucket", "campaign", "days_left").agg(
        *[F.sum(c).alias(c) for c in C.QTY_COLUMNS])
    store.add("curves", C.curves_of_days(daily, catalog, by=("bucket",)), ["bucket"])
    store.commit(batch=batch_id, buckets=buckets)
    return stored_curves(spark, table_path)


def stored_curves(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest curves of every bucket."""
    store = Increments(spark, table_path)
    latest = {bucket: e["version"] for e in store.committed for bucket in e["buckets"]}
    if not store.committed:
        return None
    current = F.lit(False)
    for version in sorted(set(latest.values())):
        mine = [bucket for bucket, v in latest.items() if v == version]
        current = current | ((F.col("version") == version) & F.col("bucket").isin(mine))
    types = {"campaign": StringType(), "days_left": IntegerType(), "regular_progress": "double",
             "total_progress": "double", "time_frac": "double"}
    schema = StructType()
    for name in C.CURVE_COLUMNS:
        schema.add(name, types.get(name, LongType()))
    return store.read("curves", schema.add("bucket", IntegerType())).where(current).select(*C.CURVE_COLUMNS)


# ---- the digital extract merged day by day ------------------------------------------------

EXTRACT_KEYS = ["product_id", "edition", "campaign", "sale_date"]
_TOTALS = StructType([
    StructField("product_id", IntegerType()), StructField("edition", IntegerType()),
    StructField("campaign", StringType()), StructField("quantity", LongType()),
    StructField("revenue", MONEY_SUM), StructField("member_qty", LongType()), StructField("sale_date", DateType()),
    StructField("loaded_day", DateType())])


def merge_loaded_days(spark: SparkSession, purchases: DataFrame, products: DataFrame,
                      table_path: str, through_day: str) -> DataFrame:
    """Merge purchase lines loaded after the last merged day, up to ``through_day``.

    The totals of every loaded day are added in a folder of their own; the extract is their sum
    by key. member_qty stays null until a qualifying line arrives. The run scheduled each day
    passes that day; after missed days one run adds them all, and a merged day changes nothing.
    """
    store = Increments(spark, table_path)
    last_day = store.committed[-1]["through_day"] if store.committed else None
    if last_day is None or through_day > last_day:
        loaded = F.to_date("loaded_at")
        new = purchases.where(loaded <= F.lit(through_day).cast("date"))
        if last_day is not None:
            new = new.where(loaded > F.lit(last_day).cast("date"))
        lines = X.tag_prefix_filter(new, products).withColumn("loaded_day", loaded)
        store.add("totals", X.digital_sales_extract(lines, by=("loaded_day",)), ["loaded_day"])
        store.commit(through_day=through_day)
    return store.read("totals", _TOTALS).groupBy(*EXTRACT_KEYS).agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("member_qty").alias("member_qty")).select(
        "product_id", "edition", "campaign", "quantity", "revenue", "member_qty", "sale_date")


# ---- the physical extract merged batch by batch -------------------------------------------

#: So many draw numbers share a folder of stored tickets and receipt lines.
DRAWS = 16

TICKET_KEYS = ["ledger", "draw_no", "ticket_no"]
_GROUPS = ["ledger", "campaign", "unit_price", "medium_id", "sale_time"]
_CHANGES = StructType([
    StructField("ledger", StringType()), StructField("campaign", StringType()), StructField("unit_price", MONEY),
    StructField("medium_id", IntegerType()), StructField("sale_time", TimestampNTZType()),
    StructField("quantity", LongType())])


def latest_tickets(tickets: DataFrame) -> DataFrame:
    """The last version of every ticket."""
    row = F.struct("status", "medium_id")
    return tickets.groupBy(*TICKET_KEYS).agg(F.max_by(row, "version").alias("row")).select(
        *TICKET_KEYS, "row.status", "row.medium_id")


def merge_tickets_and_receipts(spark: SparkSession, tickets: DataFrame, receipts: DataFrame, batch_id: str,
                               selected: DataFrame, table_path: str) -> DataFrame:
    """Merge arriving ticket rows and receipt lines into the physical sales extract.

    A ticket row replaces the stored one with its key; receipt lines are added. Only tickets that
    the batch touches are counted, once as they stood before (taken off) and once as they stand
    now, so that new receipts meet old tickets and new tickets old receipts. ``selected`` are the
    catalog editions to extract, which don't change between batches. A ticket should come once in
    a batch. Returns the extract; a committed batch changes nothing.
    """
    store = Increments(spark, table_path)
    if not any(e["batch"] == batch_id for e in store.committed):
        numbers = materialize(X.join_numbers(selected))
        tickets = materialize(X.receipts_for(tickets, numbers))
        receipts = materialize(X.receipts_for(receipts, numbers))
        touched = materialize(tickets.select(*TICKET_KEYS).union(receipts.select(*TICKET_KEYS)).distinct())
        # Draw numbers next to each other share a folder of the store, so other editions aren't read.
        draws = F.floor(F.col("draw_no") / DRAWS).cast("int")
        folders = [r[0] for r in touched.select(draws).distinct().collect()]

        def stored(part: str, schema: StructType) -> DataFrame:
            fields = StructType([*schema.fields, StructField("draws", IntegerType())])
            rows = store.read(part, fields).where(F.col("draws").isin(folders)).drop("draws")
            return rows.join(touched, TICKET_KEYS, "left_semi")
        old_tickets = stored("tickets", LEDGER_TICKETS)
        old_receipts = stored("receipts", TICKET_RECEIPTS).drop("version")
        now = latest_tickets(old_tickets.unionByName(tickets.withColumn("version", F.lit(store.version))))

        def counted(rows: DataFrame, lines: DataFrame, sign: int) -> DataFrame:
            pairs = X.dated_tickets(X.match_tickets(rows, numbers), lines)
            return pairs.groupBy(*_GROUPS).agg((F.count("*") * sign).alias("quantity"))
        before = counted(latest_tickets(old_tickets), old_receipts, -1)
        after = counted(now, old_receipts.unionByName(receipts), 1)
        changes = before.union(after).groupBy(*_GROUPS).agg(F.sum("quantity").alias("quantity"))
        store.add("changes", changes.where("quantity <> 0"))
        store.add("tickets", tickets.withColumn("draws", draws), ["draws"])
        store.add("receipts", receipts.withColumn("draws", draws), ["draws"])
        store.commit(batch=batch_id)
    total = store.read("changes", _CHANGES).groupBy(*_GROUPS).agg(F.sum("quantity").alias("quantity"))
    return X.priced(total.where("quantity <> 0"))

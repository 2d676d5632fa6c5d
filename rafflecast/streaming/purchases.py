"""Online purchase lines as a stream: daily totals and hourly windows.

Lines arrive in load order. The daily totals keep the digital extract
current: they are grouped by purchase day (not arrival day), so a line
loaded late, however long after, still lands in its purchase date's group. The
state is one row per group, as in the extract itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rafflecast.operators.curves import MEMBER_LABEL
from rafflecast.operators.extracts import EXCLUDED_OFFICE, tag_prefix_filter
from rafflecast.schemas import MONEY_SUM, ONLINE_PURCHASES
from rafflecast.streaming.upsert import run_available, upsert_partitions

#: The state has a row per product, edition and day or open hour, however many lines arrive.
STATE_PARTITIONS = 2

EXTRACT_KEYS = ("product_id", "edition", "campaign", "sale_date")
EXTRACT_COLUMNS = ("product_id", "edition", "campaign", "quantity", "revenue", "member_qty",
                   "sale_date")


def event_time():
    """Purchase time as a session-zone timestamp, the type watermarks need.

    Windows and their dates are read back in the same zone, so each line
    keeps its calendar day.
    """
    return F.col("purchased_at").cast("timestamp")


def purchase_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Purchase lines read as a stream of parquet files, oldest files first."""
    return (spark.readStream.schema(ONLINE_PURCHASES)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def streaming_daily_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Running daily totals of tagged lines, keyed as the digital extract."""
    tagged = tag_prefix_filter(lines, products)
    member = (F.col("channel") == F.lit(MEMBER_LABEL)) & F.col("office_id").isNotNull() \
        & (F.col("office_id") != F.lit(EXCLUDED_OFFICE))
    agg = tagged.groupBy(F.to_date("purchased_at").alias("sale_date"),
                         F.col("product_type").alias("product_id"),
                         F.col("draw_no").alias("edition"), "campaign").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("ticket_price")).alias("revenue"),
        F.sum(F.when(member, F.col("quantity"))).alias("member_qty"))
    return agg.select("product_id", "edition", "campaign", "quantity",
                      F.col("revenue").cast(MONEY_SUM).alias("revenue"), "member_qty",
                      "sale_date")


def run_daily_totals(spark: SparkSession, source: str, products: DataFrame, table_path: str,
                     checkpoint_location: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every available purchase file and upsert the totals into ``table_path``.

    Progress is checkpointed at ``checkpoint_location``: a restart after a stop
    resumes with the next unprocessed file, and a replayed batch rewrites the
    same full values, so lines are neither lost nor counted twice.
    """
    totals = streaming_daily_totals(purchase_stream(spark, source, files_per_trigger), products)

    def sink(batch: DataFrame, _batch_id: int) -> None:
        upsert_partitions(batch, table_path, EXTRACT_KEYS, "sale_date")

    run_available(totals.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", checkpoint_location), spark, STATE_PARTITIONS)
    return spark.read.parquet(table_path).select(*EXTRACT_COLUMNS)


def hourly_windows(lines: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Tickets per purchase hour and product; a window closes once ``lateness`` has passed.

    In append mode each hour is emitted once, when the watermark passes its
    end; lines that arrive later than the allowance are not counted.
    """
    return (lines.withColumn("event_time", event_time()).withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour").alias("w"), "product_type", "draw_no")
            .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("lines"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                    "product_type", "draw_no", "quantity", "lines"))


def run_hourly_windows(spark: SparkSession, source: str, table_path: str,
                       checkpoint_location: str, lateness: str = "2 days",
                       files_per_trigger: int = 1) -> DataFrame:
    """Append closed hourly windows to a parquet table; returns the table."""
    run_available(hourly_windows(purchase_stream(spark, source, files_per_trigger), lateness)
                  .writeStream.outputMode("append").format("parquet")
                  .option("path", table_path).option("checkpointLocation", checkpoint_location),
                  spark, STATE_PARTITIONS)
    return spark.read.parquet(table_path)

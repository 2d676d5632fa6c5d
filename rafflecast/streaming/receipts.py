"""Receipt lines as a stream: daily physical tickets per campaign.

Each arriving receipt line is matched (stream-static join) against the sold
tickets of the selected editions; the running count per (campaign, day) is
upserted into a table partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rafflecast.operators.curves import catalog_by_name
from rafflecast.schemas import TICKET_RECEIPTS
from rafflecast.session import materialize
from rafflecast.streaming.upsert import run_available, upsert_partitions

FEED_COLUMNS = ("campaign_id", "campaign", "sale_date", "quantity")


def receipt_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(TICKET_RECEIPTS)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def streaming_daily_tickets(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Running (ticket, receipt line) pairs per campaign and receipt day."""
    tickets = matched.select("ledger", "ticket_no", "draw_no", "campaign")
    return (lines.where(F.col("registered_at").isNotNull())
            .join(tickets, ["ledger", "ticket_no", "draw_no"], "inner")
            .groupBy("campaign", F.to_date("registered_at").alias("sale_date"))
            .agg(F.count("*").alias("quantity")))


def run_daily_tickets(spark: SparkSession, source: str, matched: DataFrame, catalog: DataFrame,
                      table_path: str, checkpoint_location: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Process every available receipt file and upsert daily tickets into ``table_path``.

    The ticket lookup is stored once before the stream starts: the static side
    of a stream-static join is otherwise re-evaluated in every micro-batch.
    """
    ids = catalog_by_name(catalog).select("campaign", "campaign_id")
    lookup = materialize(matched.select("ledger", "ticket_no", "draw_no", "campaign"))
    counts = streaming_daily_tickets(receipt_stream(spark, source, files_per_trigger), lookup)

    def sink(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.join(ids, "campaign", "left")
        upsert_partitions(rows, table_path, ("campaign", "sale_date"), "sale_date")

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", checkpoint_location), spark)
    return spark.read.parquet(table_path).select(*FEED_COLUMNS)

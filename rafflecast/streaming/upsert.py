"""Key-based upserts into a parquet table partitioned by month, for streaming sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rafflecast.session import materialize
from rafflecast.sources.storage import has_data


def upsert_partitions(batch: DataFrame, path: str, keys: Sequence[str], day: str) -> None:
    """Replace the rows of ``batch``'s keys in the table at ``path``, in place.

    The table has a folder per month of the column ``day``; only those the batch touches are
    rewritten (dynamic partition overwrite). Batches carry full values for their keys, so
    replaying a batch after a failure gives the same table.
    """
    spark = batch.sparkSession
    # A micro-batch is computed anew, state included, by every action that reads it.
    month = F.year(day) * 100 + F.month(day)
    merged = batch = materialize(batch.withColumn("month", month))
    if has_data(spark, path):
        months = batch.select("month").distinct()
        current = spark.read.parquet(path).join(F.broadcast(months), "month", "left_semi")
        kept = current.join(batch.select(*keys), list(keys), "left_anti")
        # Cut the lineage to the table before overwriting its partitions.
        merged = materialize(kept.unionByName(batch))
    (merged.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))


def run_available(writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None = None) -> None:
    """Run a stream over all input there is, with at most ``state_partitions`` (by default one per core).

    Every micro-batch reads and writes each state partition, however little arrives. The number
    holds for the stream's life: a restart takes it from the checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    known = spark.conf.get(name)
    spark.conf.set(name, min(int(known), state_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(name, known)
    query.awaitTermination()

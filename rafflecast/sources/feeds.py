"""Daily sales feeds exported as CSV: load under a declared schema with a quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rafflecast.functions.dates import parse_ymd
from rafflecast.operators.curves import FEED_CHANNEL
from rafflecast.schemas import FEED_CSV
from rafflecast.sources.csv_io import read_csv

CORRUPT = "_raw_line"


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """One feed's CSV rows under its declared schema, with their text and a parse flag.

    Every field is read as text (struct ``fields``) and then converted; one that doesn't
    convert becomes null and marks the row, as does a row of another number of fields.
    """
    schema = FEED_CSV[feed]
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = read_csv(spark, path, text, corrupt_column=CORRUPT)
    value = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    value["sale_date"] = parse_ymd("sale_date")
    bad = F.col(CORRUPT).isNotNull()
    for name, parsed in value.items():
        bad = bad | (F.col(name).isNotNull() & parsed.isNull())
    channel = FEED_CHANNEL[feed]
    fields = F.struct("campaign_id", "day_key", "sale_date", "quantity", F.col(channel).alias("channel"))
    return raw.select(F.lit(feed).alias("feed"), *[
        value[name].alias(name) for name in ("campaign_id", "day_key", "sale_date", "quantity")],
        value[channel].alias("channel"), fields.alias("fields"), F.col(CORRUPT), bad.alias("_bad"))


def load_feeds_csv(spark: SparkSession, paths: dict[str, str],
                   quarantine_dir: str | None = None) -> DataFrame:
    """Stack the CSV feeds in ``paths`` ({'physical': dir, 'digital': dir}).

    Rows with unparsable fields are written, with the text of all their fields, to
    ``quarantine_dir`` and are also kept in the result with those fields null.
    """
    rows = reduce(DataFrame.unionByName, [read_feed_csv(spark, path, feed) for feed, path in paths.items()])
    if quarantine_dir:
        (rows.where("_bad").select("feed", "fields.*", CORRUPT)
         .write.mode("overwrite").parquet(quarantine_dir))
    return rows.select("feed", "campaign_id", "day_key", "sale_date", "quantity", "channel")

"""Backtests against forecasts on cut feeds, forecasts from ledgers, and published versions."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from rafflecast.operators.search import SearchGrid
from rafflecast.plans import curves, forecast
from rafflecast.schemas import PUBLISHED_FORECAST
from rafflecast.sources.published import publish_table
from rafflecast.sources.tables import Tables
from tests.tables import edition, sale, write_tables

GRID = SearchGrid(shares=(0.2, 0.14), seeds=(1, 2), degrees=(1, 2, 3, 4))


def test_every_national_request_is_published_or_rejected(spark, smallest, scratch):
    out = forecast.ledger_forecast_job(spark, smallest, out_dir=scratch).collect()
    rejected = {r.spec_id for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    wanted = {r.spec_id: r for r in Tables(spark, smallest).forecast_requests.where("feed = 'national'").collect()}
    published = {r.spec_id for r in out}
    assert published | rejected == set(wanted) and not published & rejected
    for spec in published:
        rows = sorted((r for r in out if r.spec_id == spec), key=lambda r: r.days_left)
        assert [r.days_left for r in rows] == list(range(1, len(rows) + 1))
        assert [r.forecast_date for r in rows] == [
            wanted[spec].draw_date - dt.timedelta(days=i) for i in range(len(rows))]
        assert rows[0].est_cum == pytest.approx(sum(r.est_daily for r in rows))


def test_stopped_publication_leaves_the_earlier_version(spark, scratch):
    df = spark.createDataFrame([(1, 453242, "A 2", 4, 20.0, 20.0, dt.date(2024, 2, 2))], PUBLISHED_FORECAST)
    name = f"published_{uuid.uuid4().hex[:8]}"
    publish_table(df, name, PUBLISHED_FORECAST, path=scratch)
    broken = df.withColumn("est_cum", F.raise_error(F.lit("stopped midway")).cast("double"))
    with pytest.raises(Exception, match="stopped midway"):
        publish_table(broken, name, PUBLISHED_FORECAST, path=scratch)
    assert spark.table(name).collect() == df.collect()
    wider = publish_table(df.withColumn("note", F.lit("x")), name, StructType([*PUBLISHED_FORECAST, StructField("note", StringType())]), path=scratch)
    assert wider.first().note == "x"


def test_quarantined_copies_say_so(spark, scratch):
    # Made-up feed rows with a date that doesn't parse, an unknown campaign and good copies.
    sales = [sale(1, "5 May", 1)] * 3 + [sale(9, "2024-01-01", 2)] + [sale(1, "2024-01-01", 3)] * 2
    folder = write_tables(spark, f"{scratch}/t", raffle_editions=[edition(1, "A", "2024-02-01", 9)],
                          physical_daily_sales=sales)
    counts = {r.reason: r.rows for r in curves.feed_validation(spark, folder, os.path.join(scratch, "q")).collect()}
    assert counts["repeated"] == 3
    kept = [sorted(r.reasons) for r in spark.read.parquet(os.path.join(scratch, "q")).collect()]
    assert sorted(kept) == [["bad_date"], ["bad_date", "repeated"], ["bad_date", "repeated"], ["unknown_campaign"]]

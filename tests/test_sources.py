"""CSV folders, the CSV feed loader, JDBC range reads and published tables."""

import datetime as dt
import os
import uuid
from decimal import Decimal

from rafflecast.schemas import PUBLISHED_FORECAST
from rafflecast.sources.feeds import load_feeds_csv
from rafflecast.sources.published import publish_table

CATALOG_ROWS = [
    (1, 228, "Gran Rifa Nacional 228", 247000, Decimal("50.00"), dt.date(2026, 5, 13),
     dt.date(2026, 7, 26)),
    (2, 48, "Rifa Niño Año 48 ", None, Decimal("800.50"), dt.date(2026, 3, 22), dt.date(2026, 6, 20)),
    (3, 50, " Sorteo Educación 50", 0, Decimal("0.05"), None, None),
]


def test_feed_csv_loader_quarantines_bad_fields(spark, scratch):
    path = os.path.join(scratch, "physical")
    os.makedirs(path)
    # Made-up export with one unparsable quantity and one unparsable date.
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("campaign_id,day_key,sale_date,quantity,trad_channel\n")
        fh.write("128,46155128,2026-5-13,27,Membresías\n")
        fh.write("128,46156128,2026-05-14,abc, web\n")
        fh.write("129,,13/05/2026,5,\n")
        fh.write(",,,,\n")
    quarantine = os.path.join(scratch, "quarantine")
    out = load_feeds_csv(spark, {"physical": path}, quarantine_dir=quarantine).collect()
    assert len(out) == 4
    rows = {(r.campaign_id, r.day_key): r for r in out}
    assert rows[(128, 46155128)].sale_date == dt.date(2026, 5, 13)
    assert rows[(128, 46155128)].channel == "Membresías"
    assert rows[(128, 46156128)].quantity is None and rows[(128, 46156128)].channel == " web"
    assert rows[(129, None)].sale_date is None
    kept = {r.sale_date: r for r in spark.read.parquet(quarantine).collect()}
    assert set(kept) == {"2026-05-14", "13/05/2026"}
    assert (kept["2026-05-14"].campaign_id, kept["2026-05-14"].quantity) == ("128", "abc")


def test_publish_creates_then_replaces(spark, scratch):
    row = (1, 453242, "A 2", 4, 20.0, 20.0, dt.date(2024, 2, 2))
    df = spark.createDataFrame([row], PUBLISHED_FORECAST)
    name = f"published_{uuid.uuid4().hex[:8]}"
    path = os.path.join(scratch, "table")
    assert publish_table(df, name, PUBLISHED_FORECAST, path=path).count() == 1
    again = publish_table(df.union(df), name, PUBLISHED_FORECAST, path=path)
    assert again.count() == 2
    assert again.schema == PUBLISHED_FORECAST


def test_day_first_dates(spark):
    from rafflecast.functions.dates import parse_dmy, parse_ymd

    row = spark.createDataFrame([("21/06/2025", "2025-6-21", "21-06-2025")], "a string, b string, c string") \
        .select(parse_dmy("a").alias("a"), parse_ymd("b").alias("b"), parse_ymd("c").alias("c")).first()
    assert row.a == row.b == dt.date(2025, 6, 21) and row.c is None

"""Streaming and incremental jobs end equal to their batch counterparts (made-up lines)."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rafflecast.operators import curves as C
from rafflecast.operators import extracts as X
from rafflecast.plans.curves import stacked_feeds
from rafflecast.schemas import (EXTRACT_PRODUCTS, LEDGER_TICKETS, ONLINE_PURCHASES, PHYSICAL_DAILY_SALES,
                                RAFFLE_EDITIONS, TICKET_RECEIPTS)
from rafflecast.sources.tables import Tables
from rafflecast.streaming.incremental import (Increments, merge_loaded_days, merge_tickets_and_receipts,
                                              refresh_curves)
from rafflecast.streaming.purchases import run_daily_totals, run_hourly_windows
from tests.compare import normalize
from tests.tables import edition, sale


def lines(spark):
    t0 = dt.datetime(2026, 3, 1, 10)
    rows = []
    for i in range(60):
        bought = t0 + dt.timedelta(hours=7 * i)
        late = dt.timedelta(days=15) if i % 10 == 0 else dt.timedelta(minutes=5)
        channel = "Membresias" if i % 3 == 0 else "Web"
        office = None if i % 4 == 0 else (34 if i % 7 == 0 else 5)
        rows.append((i, 1, 228, "Gran Rifa 228", 1 + i % 4, Decimal("50.00"), channel, office,
                     bought, bought + late, "GRN-228-x" if i % 9 else "XYZ-1"))
    rows.append(rows[5])  # an exported copy counts again
    return spark.createDataFrame(rows, ONLINE_PURCHASES)


def products(spark):
    return spark.createDataFrame([(1, 228, "GRN")], EXTRACT_PRODUCTS)


def batch_extract(spark):
    return X.digital_sales_extract(X.tag_prefix_filter(lines(spark), products(spark)))


def test_stream_with_restart_equals_batch(spark, scratch):
    df = lines(spark).withColumn("_d", F.to_date("loaded_at"))
    days = sorted(r[0] for r in df.select("_d").distinct().collect())
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    half = len(days) // 2
    for i, d in enumerate(days[:half]):
        df.where(F.col("_d") == d).drop("_d").write.parquet(os.path.join(landing, f"a{i:04d}"))
    run_daily_totals(spark, os.path.join(landing, "a*"), products(spark), table, ckpt, 10)
    for i, d in enumerate(days[half:], start=half):
        df.where(F.col("_d") == d).drop("_d").write.parquet(os.path.join(landing, f"a{i:04d}"))
    out = run_daily_totals(spark, os.path.join(landing, "a*"), products(spark), table, ckpt, 10)
    assert normalize(out.collect()) == normalize(batch_extract(spark).collect())


def test_daily_merge_equals_batch_and_rerun_is_noop(spark, scratch):
    table = os.path.join(scratch, "extract")
    days = sorted(r[0].isoformat() for r in lines(spark).select(F.to_date("loaded_at")).distinct()
                  .collect())
    for d in days:
        out = merge_loaded_days(spark, lines(spark), products(spark), table, d)
    again = merge_loaded_days(spark, lines(spark), products(spark), table, days[-1])
    expected = normalize(batch_extract(spark).collect())
    assert normalize(out.collect()) == expected
    assert normalize(again.collect()) == expected


def test_zero_padded_batch_ids_keep_their_history(spark, sf001, scratch):
    tables = Tables(spark, sf001)
    rows = stacked_feeds(tables)
    early = F.col("sale_date") < "2025-01-01"
    refresh_curves(spark, rows.where(early), "01", tables.raffle_editions, scratch)
    out = refresh_curves(spark, rows.where(~early | early.isNull()), "02", tables.raffle_editions, scratch)
    want = C.progress_curves(C.counted_rows(rows, tables.raffle_editions), tables.raffle_editions)
    total = F.sum("quantity")
    assert out.agg(total).first() == want.agg(total).first()


def test_daily_totals_keep_calendar_days_in_any_time_zone(spark, sf001, scratch):
    tables = Tables(spark, sf001)
    source = f"{scratch}/lines"
    tables.online_purchases.repartition(3).write.parquet(source)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        out = run_daily_totals(spark, source, tables.extract_products, f"{scratch}/table", f"{scratch}/log")
        want = X.digital_sales_extract(X.tag_prefix_filter(tables.online_purchases, tables.extract_products))
        columns = ["product_id", "edition", "campaign", "quantity", "sale_date"]
        assert sorted(out.select(columns).collect(), key=str) == sorted(want.select(columns).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tickets_and_receipts_merge_in_any_order(spark, scratch, monkeypatch):
    day = dt.datetime(2024, 1, 1, 8, 0, 0, 5)
    selected = spark.createDataFrame([edition(1, "A 1", "2024-02-01", 10)], RAFFLE_EDITIONS)
    # Made-up arrivals: (tickets, receipt lines) of each batch.
    ticket, other = (1, 101, "A"), (2, 101, "A")
    batches = [
        ([], [(1, "A", 1, 101, day)]),
        ([(*ticket, 1, 3), (*other, 2, None), (5, 999, "A", 1, 1)], []),
        ([], [(1, "A", 1, 101, day), (2, "A", 2, 101, None)]),
        ([(*ticket, 1, 4), (*other, 9, None)], [(3, "A", 1, 101, day), (4, "B", 1, 101, day)]),
    ]
    seen = ([], [])
    for i, (tickets, receipts) in enumerate(batches):
        seen = ([t for t in seen[0] if t[:3] not in {n[:3] for n in tickets}] + tickets, seen[1] + receipts)
        arriving = [spark.createDataFrame(rows, schema) for rows, schema in (
            (tickets, LEDGER_TICKETS), (receipts, TICKET_RECEIPTS))]
        if i == 2:  # a run that stops before its commit leaves nothing behind
            with monkeypatch.context() as stopped:
                stopped.setattr(Increments, "commit", lambda *_, **__: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    merge_tickets_and_receipts(spark, *arriving, str(i), selected, scratch)
        for _ in range(2):
            out = merge_tickets_and_receipts(spark, *arriving, str(i), selected, scratch)
        numbers = X.join_numbers(selected)
        want = X.physical_sales_extract(X.dated_tickets(
            X.match_tickets(spark.createDataFrame(seen[0], LEDGER_TICKETS), numbers),
            spark.createDataFrame(seen[1], TICKET_RECEIPTS)))
        assert normalize(out.collect()) == normalize(want.collect()), i


def test_curve_batch_leaves_other_campaigns_files(spark, scratch):
    catalog = spark.createDataFrame([edition(i, f"A {i}", "2024-02-01", 10) for i in (1, 2)], RAFFLE_EDITIONS)

    def batch(*sales):
        return C.stack_feeds(spark.createDataFrame(list(sales), PHYSICAL_DAILY_SALES))
    refresh_curves(spark, batch(sale(1, "2024-01-01", 3), sale(2, "2024-01-01", 3)), "a", catalog, scratch)
    first = {name: os.path.getmtime(name) for name in glob.glob(f"{scratch}/**/*.parquet", recursive=True)}
    assert refresh_curves(spark, batch(sale(1, "2024-01-02", 4)), "a", catalog, scratch) is None
    out = refresh_curves(spark, batch(sale(1, "2024-01-02", 4)), "b", catalog, scratch)
    after = glob.glob(f"{scratch}/**/*.parquet", recursive=True)
    assert {(r.campaign, r.days_left): r.total_cum for r in out.collect()} == {
        ("A 1", 31): 3, ("A 1", 30): 7, ("A 2", 31): 3}
    assert all(os.path.getmtime(name) == first[name] for name in first) and set(first) < set(after)
    new = {os.path.dirname(name).split("bucket=")[1] for name in set(after) - set(first)}
    assert len(new) == 1


def test_stream_writes_few_files(spark, scratch):
    landing, known = f"{scratch}/landing", spark.conf.get("spark.sql.shuffle.partitions")
    lines(spark).coalesce(1).write.parquet(landing)
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run_daily_totals(spark, landing, products(spark), f"{scratch}/table", f"{scratch}/log")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", known)
    assert len(glob.glob(f"{scratch}/log/state/0/[0-9]*")) < 8
    assert len(glob.glob(f"{scratch}/table/**/*.parquet", recursive=True)) == 1  # all were bought in one month


def test_merge_stores_neighbouring_draws_together(spark, scratch):
    selected = spark.createDataFrame([edition(i, f"A {i}", "2024-02-01", 10) for i in range(1, 4)], RAFFLE_EDITIONS)
    draws = [r.draw_no for r in X.join_numbers(selected).where("ledger = 'A'").collect()]
    tickets = spark.createDataFrame([(i, draw, "A", 1, 3) for i in range(40) for draw in draws], LEDGER_TICKETS)
    receipts = spark.createDataFrame([], TICKET_RECEIPTS)
    merge_tickets_and_receipts(spark, tickets.repartition(8), receipts, "a", selected, scratch)
    folders = {draw // 16 for draw in draws}
    assert len(glob.glob(f"{scratch}/tickets/**/*.parquet", recursive=True)) == len(folders) < len(draws)


def test_hours_close_two_days_after_their_end(spark, scratch):
    lines(spark).coalesce(1).write.parquet(f"{scratch}/landing")
    out = run_hourly_windows(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/log").collect()
    # A line every seven hours; those of the last two days are still open, and one line came twice.
    assert len(out) == 53 and sum(r.lines for r in out) == 54
    assert len(glob.glob(f"{scratch}/log/state/0/[0-9]*")) == 2

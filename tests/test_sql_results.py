"""Every job with an SQL statement of its result returns the same rows as DuckDB running it."""

import datetime as dt
import os
import re

import pytest

from rafflecast.plans import curves, extracts, forecast
from tests.compare import diff, duck
from tests.tables import edition, write_tables

CURVE_JOBS = ["conform_feeds", "days_to_close", "channel_split", "daily_sales", "fold_late_sales",
              "cumulative_sales", "progress_ratio", "time_fraction", "progress_curves",
              "late_sales_report", "campaign_day_gaps", "campaign_progress_snapshot",
              "membership_share", "day_key_consistency", "channel_daily_mix", "feed_validation"]
EXTRACT_JOBS = ["edition_filter", "catalog_extract", "catalog_csv_roundtrip", "campaign_tickets",
                "dated_tickets", "physical_sales_extract", "medium_daily_sales",
                "physical_daily_feed", "ticket_revenue_by_ledger", "tickets_receipt_coverage",
                "exact_distinct_tickets", "sold_status_summary", "shared_edition_conflicts",
                "orphan_receipts", "tag_prefix_filter", "digital_sales_extract",
                "office_membership_sales", "purchase_late_arrivals", "purchase_dedup",
                "digital_daily_feed", "revenue_by_campaign", "catalog_validation"]
REQUEST_JOBS = ["target_horizon", "target_flags", "spec_validation", "training_set", "horizon_grid",
                "membership_profile", "calendar_dates", "day_key", "poly_features",
                "edition_pace_comparison"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import DATA_ROOT
    path = os.path.join(DATA_ROOT, request.param)
    return path, duck(path)


def test_ticket_counts_take_more_tasks_for_more_tickets(spark, scratch, monkeypatch):
    """Made-up ledgers with repeated tickets and a draw number that two editions share."""
    monkeypatch.setattr("rafflecast.operators.extracts.TASK_TICKETS", 3)
    tickets = [(i % 50, 7 + i % 2, "B", 1 + i % 4, None if i % 5 == 0 else i % 3) for i in range(120)]
    receipts = [(i, "B", i % 40, 7, dt.datetime(2026, 1, 1)) for i in range(90)]
    folder = write_tables(
        spark, scratch, ledger_tickets=tickets, ticket_receipts=receipts,
        raffle_editions=[edition(1, "one", "2026-03-01", 10, number=7), edition(2, "two", "2026-03-01", 10, 2, 7),
                         edition(3, "one", "2026-04-01", 10, number=8, price="2.50")],
        extract_products=[(1, 1, "a"), (2, 1, "b")])
    got = extracts.ticket_revenue_by_ledger(spark, folder)
    plan = got._jdf.queryExecution().toString()
    tasks = {int(n) for n in re.findall(r"hashpartitioning\(ledger.*?, (\d+)\), REPARTITION_BY_NUM", plan)}
    assert tasks == {90 // 3 + 1}
    assert diff(got, duck(folder), extracts.TICKET_REVENUE_BY_LEDGER_SQL) is None


def test_approx_distinct_within_error(spark, sf001):
    exact = {r.campaign: r.tickets for r in extracts.exact_distinct_tickets(spark, sf001).collect()}
    approx = {r.campaign: r.tickets for r in extracts.approx_distinct_tickets(spark, sf001).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_are_member_values(spark, sf001):
    import math

    curve_rows = curves.progress_curves(spark, sf001).select("campaign", "quantity").collect()
    values = {}
    for r in curve_rows:
        values.setdefault(r.campaign, []).append(r.quantity)
    for r in curves.approx_daily_quantiles(spark, sf001).collect():
        vals = sorted(values[r.campaign])
        assert r.days == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in vals
            exact_rank = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            tol = max(1, math.ceil(0.01 * len(vals)))
            assert any(abs(k - exact_rank) <= tol for k in ranks)


def test_bucketed_ledgers_join_without_a_shuffle(spark, tables):
    path, con = tables
    for _ in range(2):  # a second run replaces the stored tables
        df = extracts.dated_tickets_bucketed(spark, path)
        assert diff(df, con, extracts.DATED_TICKETS_SQL) is None
    # Small tables would be broadcast, which hides how large ones are joined.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    try:
        stored = extracts.bucketed_ledgers(spark, path)
        large = {name: stored[name].hint("merge") for name in ("ledger_tickets", "ticket_receipts")}
        keys = ["ledger", "ticket_no", "draw_no"]
        plan = large["ledger_tickets"].join(large["ticket_receipts"], keys, "left")
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")

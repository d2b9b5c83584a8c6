"""Recurring revenue, lifetime value, failed payments and coupon payback on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from subledger.operators import customer_value, payments, renewals
from subledger.sources import conform

A, M = 31536000, 2592000


def invoices(spark, rows):
    """Rows of (id, user, start, end, period, cents, refund)."""
    moments = [(i, u, "s", dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b), p, c, r)
               for i, u, a, b, p, c, r in rows]
    return renewals.valid_invoices(conform(spark.createDataFrame(
        moments, "user_invoice_id long, user_id long, stripe_subscription_id string, timestamp timestamp_ntz, "
        "adjusted_end_timestamp timestamp_ntz, period long, amount long, refund_amount long"), "user_invoices"))


def test_movements_explain_every_month(spark):
    valid = invoices(spark, [
        (1, 1, "2025-01-15", "2026-01-15", A, 10000, None),
        (2, 2, "2025-02-01", "2025-03-01", M, 1000, None), (3, 2, "2025-06-20", "2025-07-20", M, 1500, None),
        (4, 1, "2025-06-02", "2025-07-01", M, 100, None),    # covers no first day
        (5, 1, "2025-06-01", "2025-08-01", M, 100, None),    # expansion, then contraction
        (6, 3, "2025-02-01", "2025-04-01", M, 1000, 0), (7, None, "2025-02-01", "2025-04-01", M, 1000, None)])
    rows = sorted(customer_value.recurring_revenue_movements(valid, "2025-09-10").collect())
    got = [(r.month.month, *map(int, r[1:8]), r.new_users, r.lost_users) for r in rows]
    assert got == [
        (2, 0, 220, 0, 0, 0, 0, 220, 2, 0), (3, 220, 0, 0, 0, 0, -120, 100, 0, 1),
        (4, 100, 0, 0, 0, 0, 0, 100, 0, 0), (5, 100, 0, 0, 0, 0, 0, 100, 0, 0),
        (6, 100, 0, 0, 12, 0, 0, 112, 0, 0), (7, 112, 0, 180, 0, 0, 0, 292, 0, 0),
        (8, 292, 0, 0, 0, -12, -180, 100, 0, 1), (9, 100, 0, 0, 0, 0, 0, 100, 0, 0)]


def test_earned_revenue_adds_up(spark):
    valid = invoices(spark, [
        (1, 1, "2025-01-30", "2025-02-02", M, 1000, None), (2, 2, "2025-01-30", "2025-02-02", M, 1000, None),
        (3, 1, "2025-04-01", "2025-04-02", M, 500, None), (4, 1, "2025-04-03", "2025-04-05", M, 500, None),
        (5, 1, "2025-01-01", "2025-01-01", M, 500, None), (6, 1, "2025-01-01", "2025-02-01", M, 500, 0)])
    rows = customer_value.revenue_recognition_schedule(valid, "2025-04-02").orderBy("month").collect()
    # Two of three days of ten dollars are 6.66; March is quiet.
    assert [(r.month.month, *map(float, r[2:])) for r in rows] == [
        (1, 20, 13.32, 6.68), (2, 0, 6.68, 0), (3, 0, 0, 0), (4, 5, 5, 0)]


def test_conversion_counts_departed_readers_and_waits_for_the_last(spark):
    at = dt.datetime
    columns = "user_id long, subscription_created_at timestamp_ntz"
    stats = spark.createDataFrame([(1, at(2025, 1, 31)), (1, at(2025, 3, 1)), (2, at(2025, 1, 1)), (None, at(2025, 1, 1)),
                                   (5, at(2025, 6, 1))], columns)
    churned = spark.createDataFrame([(3, at(2025, 1, 5)), (3, at(2025, 1, 5)), (4, None)], columns)
    valid = invoices(spark, [(1, 1, "2025-03-01", "2026-03-01", A, 100, None), (2, 2, "2025-01-31", "2026-01-31", A, 100, None),
                             (3, 6, "2025-02-01", "2026-02-01", A, 100, None)])
    out = customer_value.free_to_paid_conversion(valid, stats, churned, "2025-05-01").orderBy("month").collect()
    assert [tuple(r)[1:] for r in out] == [(3, 1, 2, None), (1, 1, None, None)]


def test_lifetime_value_counts_users_watched_long_enough(spark):
    valid = invoices(spark, [
        (1, 1, "2025-01-31", "2025-03-01", M, 1000, None), (2, 1, "2025-02-27", "2025-04-01", M, 100, None),
        (3, 1, "2025-02-28", "2025-04-01", M, 10, None), (4, 2, "2025-03-01", "2025-04-01", M, 500, None)])
    profiles = spark.createDataFrame([(1, "ads")], "user_id long, attribution_source string")
    out = customer_value.lifetime_value_by_source(valid, profiles, "2025-04-30", max_months=24)
    assert {(r.attribution_source, r.months): (r.users, float(r.revenue_usd)) for r in out.collect()} == {
        ("ads", 1): (1, 11.0), ("ads", 2): (1, 11.1), ("ads", 3): (1, 11.1), ("unknown", 1): (1, 5.0)}


def test_failed_payment_episodes_at_their_limits(spark):
    day = dt.datetime(2025, 1, 1, 12)
    at = {1: [0, 0, 14, 28], 2: [0, 14.001], 3: [0], 4: [0]}
    events = conform(spark.createDataFrame(
        [(u, "Payment Failed", day + dt.timedelta(days=n)) for u, times in at.items() for n in times]
        + [(1, "payment failed", day + dt.timedelta(days=40)), (None, "Payment Failed", day)],
        "user_id long, event string, timestamp timestamp_ntz"), "subscription_events", complete=False)
    valid = invoices(spark, [
        (1, 1, "2025-01-29 12:00:00", "2026-01-01", A, 100, None),   # not after the last failure
        (3, 3, "2025-01-31 12:00:00", "2026-01-01", A, 100, 0), (2, 3, "2025-01-31 12:00:00", "2026-01-01", A, 200, None),
        (4, 4, "2025-01-31 12:00:01", "2026-01-01", A, 100, None), (5, 4, "2025-01-02", "2026-01-01", A, 0, None)])
    out = payments.failed_payment_recovery(events, valid, "2025-02-14").orderBy("user_id", "started_at")
    assert [(r.user_id, r.failures, r.status, r.recovery_invoice_id) for r in out.collect()] == [
        (1, 3, "pending", None), (2, 1, "lost", None), (2, 1, "pending", None),
        (3, 1, "recovered", 2), (4, 1, "lost", None)]


def test_payback_uses_the_price_of_the_day(spark):
    valid = invoices(spark, [
        (1, 1, "2025-01-10", "2025-02-10", M, 500, None),    # older open price
        (2, 1, "2025-02-10", "2025-03-10", M, 1000, None),   # later, without a coupon
        (3, 1, "2025-03-10", "2025-04-10", M, 800, None),    # two prices overlap
        (4, 2, "2025-05-10", "2025-06-10", M, 100, None),    # no price that day
        (5, 2, "2025-05-10", "2025-06-10", M, 70, None),     # not after the first use
        (6, 1, "2025-04-10", "2025-05-10", M, 1000, 5)])
    tags = spark.createDataFrame(
        [(1, "m", " X "), (3, "m", "X"), (4, "m", "X"), (2, "m", " "), (6, "m", "Y")],
        "user_invoice_id long, plan_id string, coupon_id string")
    date = dt.date.fromisoformat
    prices = spark.createDataFrame(
        [(1, "m", 900, None, date("2025-04-30")), (3, "m", 1100, date("2025-03-01"), date("2025-04-30")),
         (2, "m", 1200, date("2025-03-01"), date("2025-04-30"))],
        "price_id long, plan_id string, list_price long, valid_from date, valid_to date")
    matches = renewals.renewal_matches(valid, "2025-06-01")
    [row] = payments.promotion_payback(matches, tags, prices, "2025-06-01").collect()
    assert row.asDict() == {
        "coupon_id": "X", "discounted_terms": 3, "users": 2, "expired_terms": 2, "renewed_terms": 2,
        "unpriced_terms": 1, "list_usd": Decimal("20.00"), "paid_usd": Decimal("13.00"),
        "discount_usd": Decimal("7.00"), "later_usd": Decimal("10.00")}

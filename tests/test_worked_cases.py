"""Hand-worked cases on small invented rows, evaluated as of 2025-03-15.

Every row here is made up for the test; ids, users and coupons are not real.
"""

from __future__ import annotations

from functools import partial

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subledger.operators import churn, promotions, quality, renewals, subscribers
from subledger.sources import conform

# Rows made up for a test hold only the columns that it needs.
conform = partial(conform, complete=False)

T = dt.date(2025, 3, 15)
A, M = 31536000, 2592000


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)


@pytest.fixture(scope="module")
def invoices(spark):
    rows = [
        (1, 1, "s1", ts(2024, 1, 10), ts(2025, 1, 10, 9), A, 7500, None),
        (2, 1, "s1", ts(2025, 1, 10, 8), ts(2026, 1, 10), A, 10000, None),
        (3, 2, "s2", ts(2024, 1, 12), ts(2025, 1, 12), A, 7500, None),
        (4, 2, "s2", ts(2025, 2, 28), ts(2025, 3, 28), M, 1000, None),
        (5, 3, "s3", ts(2024, 1, 15), ts(2025, 1, 15), A, 7500, 0),
        (6, 4, "s4", ts(2024, 3, 15), ts(2025, 3, 15), A, 7500, None),
        (7, 5, "s5", ts(2024, 2, 1), ts(2025, 2, 1), A, 7500, None),
        (8, 6, "s6", ts(2024, 6, 1), ts(2025, 6, 1), A, 7500, 7500),
        (9, 7, "s7", ts(2025, 2, 5), ts(2025, 3, 5), None, 1000, None),
        (10, 7, "s7b", ts(2025, 3, 5, 7), ts(2025, 4, 5), M, 1000, None),
        (11, 7, "s7", ts(2025, 3, 5, 11), ts(2025, 4, 5), 30000000, 1200, None),
        (12, 8, "s8", ts(2025, 2, 10), ts(2025, 2, 10, 23), 82800, 500, None),
        (13, 9, "s9", ts(2024, 9, 1), ts(2025, 9, 1), A, 10000, None),
        (14, 10, "s10", ts(2024, 9, 2), ts(2025, 9, 2), A, 8000, None),
        (15, 5, None, ts(2025, 2, 1), ts(2026, 2, 1), A, 10000, None),
    ]
    schema = ("user_invoice_id bigint, user_id bigint, stripe_subscription_id string, "
              "timestamp timestamp_ntz, adjusted_end_timestamp timestamp_ntz, period bigint, "
              "amount bigint, refund_amount bigint")
    return conform(spark.createDataFrame(rows, schema), "user_invoices")


@pytest.fixture(scope="module")
def facts(invoices):
    return renewals.renewal_facts_from_invoices(invoices, T)


@pytest.fixture(scope="module")
def coupon_facts(spark):
    day = ts(2024, 1, 1)
    ev = [(i, i, "User Subscribed", '{"coupon":"P25"}', day) for i in range(1, 7)]
    ev += [
        (20, 1, "User Subscribed", '{"coupon":" P25 "}', ts(2024, 2, 1)),
        (21, 9, "User Subscribed", '{"coupon":"TRIAL"}', day),
        (22, 10, "User Subscribed", '{"coupon":"GONE"}', day),
        (23, 7, "User Subscribed", '{"coupon":" "}', day),
        (24, 7, "User Subscribed", '{"coupon":null}', day),
        (25, 7, "User Subscribed", "{}", day),
        (26, 8, "Other", '{"coupon":"P25"}', day),
        (27, None, "User Subscribed", '{"coupon":"P25"}', day),
        (28, 7, "User Subscribed", '{"Coupon":"P25"}', day),
        (29, 7, "User Subscribed", '{"coupon":"P25", "plan": ', day),
    ]
    events = conform(spark.createDataFrame(
        ev, "id bigint, user_id bigint, event string, event_data string, "
            "timestamp timestamp_ntz"), "subscription_events")
    cat = conform(spark.createDataFrame(
        [("P25", "Promo", "PROMO25", "percent", None), ("TRIAL", "Trial", "TRY", "trial", 0)],
        "id string, name string, code string, type string, trial_period_days bigint"),
        "coupons")
    return promotions.coupon_facts(promotions.coupon_redemptions(events), cat)


def test_renewal_matches_pairs_by_calendar_date(invoices):
    m = renewals.renewal_matches(renewals.valid_invoices(invoices), T)
    got = {r.expiring_user_invoice_id: r.renewal_user_invoice_id for r in m.collect()}
    assert len(got) == 14
    assert {k: v for k, v in got.items() if v is not None} == {1: 2, 9: 10, 12: 12}


def test_renewal_facts_drop_refunded_unexpired_terms(facts):
    ids = {r[0] for r in facts.select("expiring_user_invoice_id").collect()}
    assert len(ids) == 13 and 8 not in ids


def test_latest_renewal_picks_latest_end_then_lowest_id(facts):
    latest = renewals.latest_renewal(facts)
    assert latest.count() == 9
    assert latest.filter("user_id = 7").first().expiring_user_invoice_id == 10


def test_renewal_report_worked_example(facts):
    rows = {(r.dt.isoformat(), r.period_type): r for r in
            renewals.renewal_report(facts, T).collect()}
    expected = {
        ("2025-01-01", "annual"): (None, 1, 3, 2, Decimal("100.00"), None, 1 / 3),
        ("2025-02-01", "annual"): (None, 0, 1, 1, None, None, 0.0),
        ("2025-02-01", "monthly"): (None, 1, 1, 0, Decimal("5.00"), None, 1.0),
        ("2025-03-01", "annual"): (1, None, None, None, None, Decimal("75.00"), None),
        ("2025-03-01", "monthly"): (1, 1, 1, 0, Decimal("10.00"), Decimal("10.00"), 0.5),
        ("2025-04-01", "monthly"): (1, None, None, None, None, Decimal("22.00"), None),
        ("2025-09-01", "annual"): (2, None, None, None, None, Decimal("180.00"), None),
        ("2026-01-01", "annual"): (1, None, None, None, None, Decimal("100.00"), None),
    }
    assert set(rows) == set(expected)
    for key, want in expected.items():
        r = rows[key]
        got = (r.upcoming_payments, r.successful_payments, r.opportunity_value,
               r.unsuccessful_payments, r.paid_amount, r.upcoming_expected_amount)
        assert got == want[:6], key
        assert (r.renewal_rate is None) == (want[6] is None), key
        if want[6] is not None:
            assert r.renewal_rate == pytest.approx(want[6])


def test_current_month_rate_is_null_without_upcoming_half(invoices):
    facts = renewals.renewal_facts_from_invoices(
        invoices.filter("user_invoice_id <> 4"), T)
    row = [r for r in renewals.renewal_report(facts, T).collect()
           if r.dt == dt.date(2025, 3, 1) and r.period_type == "monthly"][0]
    assert row.renewal_rate is None


def test_coupon_redemptions_and_facts(coupon_facts):
    rows = {(r.user_id, r.coupon_id): r for r in coupon_facts.collect()}
    assert len(rows) == 8
    assert rows[(1, "P25")].times_coupon_applied == 2
    assert rows[(1, "P25")].first_coupon_ts == ts(2024, 1, 1)
    gone = rows[(10, "GONE")]
    assert gone.coupon_name is None and gone.is_trial_promo is False
    assert rows[(9, "TRIAL")].is_trial_promo is True


def test_upcoming_annual_by_price(facts, coupon_facts):
    flags = promotions.user_promo_flags(coupon_facts)
    got = {(r.end_month.isoformat(), r.price_bucket): (r.upcoming_users,
                                                      r.upcoming_expected_amount)
           for r in promotions.upcoming_annual_by_price(facts, flags, T).collect()}
    assert got == {
        ("2025-03-01", "promo"): (1, Decimal("75.00")),
        ("2025-09-01", "full_price"): (1, Decimal("100.00")),
        ("2025-09-01", "promo"): (1, Decimal("80.00")),
        ("2026-01-01", "promo"): (1, Decimal("100.00")),
    }


def test_promo_outcomes(facts, coupon_facts):
    out = promotions.promo_outcomes_for(facts, coupon_facts, T, "P25", 75)
    assert {r.user_id: r.renewal_outcome for r in out.collect()} == {
        1: "renewed_annual", 2: "renewed_monthly", 3: "refunded", 4: "pending", 5: "churned"}
    assert promotions.promo_outcomes_for(facts, coupon_facts, T, "GONE", 75).count() == 0
    override = promotions.promo_outcomes_for(facts, coupon_facts, T, "GONE", 75, [10])
    assert [(r.user_id, r.renewal_outcome) for r in override.collect()] == [(10, "pending")]


def test_engagement_scores_and_no_email_rule(spark):
    rows = [
        (1, 1, ts(2025, 3, 8), 30, 10, 25, 20, " us ", " ", "", " search ", 6),
        (2, 2, ts(2025, 2, 13), 15, 10, 5, 4, None, None, None, None, 3),
        (3, 3, dt.datetime(2025, 3, 14, 23, 59), 30, 0, 0, 8, None, None, None, None, None),
        (4, 4, None, None, 10, None, None, None, None, None, None, None),
        (5, 5, ts(2025, 3, 7), 0, 10, 0, 0, None, None, None, None, None),
        (6, 5, ts(2025, 1, 15), 0, 10, 0, 0, None, None, None, None, None),
        (7, 7, ts(2025, 1, 14), 45, 10, 0, 0, None, None, None, None, None),
    ]
    schema = ("subscription_id bigint, user_id bigint, last_opened_at timestamp_ntz, "
              "days_active_last_30d bigint, num_emails_received_last_30d bigint, "
              "num_email_opens_last_30d bigint, num_unique_web_posts_seen_last_30d bigint, "
              "country string, city string, paid_attribution string, free_attribution string, "
              "activity_rating bigint")
    stats = conform(spark.createDataFrame(rows, schema), "subscription_stats")
    prof = {r.subscription_id: r for r in stats.select(
        "subscription_id", subscribers.engagement_score(T).alias("s"),
        subscribers.days_since_open(T).alias("d"),
        subscribers.email_open_rate_30d_pct().alias("rate")).collect()}
    assert [prof[i].s for i in range(1, 8)] == [100.0, 52.64, 0.0, 0.0, 39.25, 0.75, 30.0]
    assert [prof[i].d for i in range(1, 8)] == [7, 30, 1, None, 8, 59, 60]
    assert prof[1].rate == 250.0 and prof[3].rate == 0.0 and prof[4].rate is None
    p1 = subscribers.subscriber_profiles(stats, T).filter("user_id = 1").first()
    assert (p1.country, p1.city, p1.attribution_source, p1.activity_rating) == (
        "US", None, "search", 5)


def test_churn_history_repeats_returning_users(spark):
    stats = conform(spark.createDataFrame([(1, 1), (2, 5), (3, 5), (4, 2)],
                                          "subscription_id bigint, user_id bigint"),
                    "subscription_stats")
    churned = conform(spark.createDataFrame(
        [(1, ts(2023, 5, 1)), (5, ts(2023, 6, 1)), (99, ts(2023, 7, 1)),
         (None, ts(2023, 8, 1)), (2, None)],
        "user_id bigint, last_seen_at timestamp_ntz"), "churned_subscriptions")
    assert churn.churn_history(stats, churned).count() == 7
    assert churn.churn_history(stats, churned, repeat_returning=False).count() == 4


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "k bigint")
    assert [(r.value, r.occurrences) for r in quality.check_unique(df, "k").collect()] == [
        ("2", 2)]
    assert quality.check_not_null(df, "k").count() == 2


def test_grace_matching_with_zero_grace_equals_exact_matching(invoices):
    valid = renewals.valid_invoices(invoices)
    exact = {(r.expiring_user_invoice_id, r.renewal_user_invoice_id)
             for r in renewals.renewal_matches(valid, T).collect()}
    grace0 = {(r.expiring_user_invoice_id, r.renewal_user_invoice_id)
              for r in renewals.renewal_matches_with_grace(valid, 0).collect()}
    assert exact == grace0
    late = renewals.renewal_matches_with_grace(valid, 3).filter(
        F.col("expiring_user_invoice_id") == 7).first()
    assert late.renewal_user_invoice_id is None


def test_renewal_users_keep_every_profile_row(spark, facts):
    rows = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)]
    stats = conform(spark.createDataFrame(rows, "subscription_id bigint, user_id bigint"),
                    "subscription_stats")
    out = subscribers.renewal_users(facts, subscribers.subscriber_profiles(stats, T))
    got = [(r.user_id, r.attribution_source) for r in out.collect()]
    assert len(got) == 10 and len({u for u, _ in got}) == 9
    assert sorted(u for u, _ in got).count(5) == 2
    assert {u for u, src in got if src is None} == {8, 9, 10}


def test_coupon_payloads_parse_strictly(spark):
    # Payloads made up for the test, some of them broken.
    from subledger.functions import json_text_field
    payloads = {'{"coupon":"A"}': "A", '{"coupon":"A"} xyz': None, "{'coupon':'A'}": None,
                '{"coupon":12.50}': "12.50", '{"coupon":7}': "7", '{"coupon":null}': None,
                '{"Coupon":"A"}': None, '{"coupon":"A"': None, '{"coupon":1e3}': "1e3",
                '{"coupon":"A"}{"coupon":"B"}': None, '{"coupon":"A"} ,1': None, '[{"coupon":"A"}]': None,
                '{"old":{"coupon":12.0},"coupon":"12"}': "12", '{"old":{"coupon":12.5},"coupon":"12.50"}': "12.50",
                '{"old":{"coupon":"B"}}': None, '{"coupon":"v1.5"}': "v1.5", "": None}
    rows = spark.createDataFrame([(p,) for p in payloads], "p string")
    assert dict(rows.select("p", json_text_field("p", "coupon")).collect()) == payloads

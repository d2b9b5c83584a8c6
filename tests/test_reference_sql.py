"""Each query against the DuckDB SQL that states what it returns."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from subledger.operators import chains, churn, coupon_rules, customer_value, events, groups, payments, promotions
from subledger.operators import quality, renewals, revenue, snapshots, subscribers
from subledger.plans import erasure, event_log, history, marts, queries as q
from subledger.sources import staging
from subledger.plans.reference import render_sql

CASES = {
    "valid_invoices": (q.valid_invoices, renewals.VALID_INVOICES_SQL),
    "renewal_matches": (q.renewal_matches, renewals.RENEWAL_MATCHES_SQL),
    "renewal_facts": (q.renewal_facts, renewals.RENEWAL_FACTS_SQL),
    "latest_renewal": (q.latest_renewal, renewals.LATEST_RENEWAL_SQL),
    "renewal_history": (q.renewal_history, renewals.RENEWAL_HISTORY_SQL),
    "upcoming_renewals": (q.upcoming_renewals, renewals.UPCOMING_RENEWALS_SQL),
    "renewal_report": (q.renewal_report, renewals.RENEWAL_REPORT_SQL),
    "expected_upcoming_revenue": (q.expected_upcoming_revenue,
                                  renewals.EXPECTED_UPCOMING_REVENUE_SQL),
    "renewal_report_by_publication": (q.renewal_report_by_publication,
                                      renewals.RENEWAL_REPORT_BY_PUBLICATION_SQL),
    "renewal_revenue_retention": (q.renewal_revenue_retention,
                                  renewals.RENEWAL_REVENUE_RETENTION_SQL),
    "renewal_matches_with_grace": (q.renewal_matches_with_grace,
                                   renewals.RENEWAL_MATCHES_WITH_GRACE_SQL),
    "coupon_redemptions": (q.coupon_redemptions, promotions.COUPON_REDEMPTIONS_SQL),
    "coupon_facts": (q.coupon_facts, promotions.COUPON_FACTS_SQL),
    "user_promo_flags": (q.user_promo_flags, promotions.USER_PROMO_FLAGS_SQL),
    "upcoming_annual_by_price": (q.upcoming_annual_by_price,
                                 promotions.UPCOMING_ANNUAL_BY_PRICE_SQL),
    "promo_cohort_renewals": (q.promo_cohort_renewals, promotions.PROMO_COHORT_RENEWALS_SQL),
    "promo_first_term": (q.promo_first_term, promotions.PROMO_FIRST_TERM_SQL),
    "promo_monthly_switch": (q.promo_monthly_switch, promotions.PROMO_MONTHLY_SWITCH_SQL),
    "promo_outcomes": (q.promo_outcomes, promotions.PROMO_OUTCOMES_SQL),
    "promo_outcome_counts": (q.promo_outcome_counts, promotions.PROMO_OUTCOME_COUNTS_SQL),
    "promo_outcomes_by_coupon": (q.promo_outcomes_by_coupon,
                                 promotions.PROMO_OUTCOMES_BY_COUPON_SQL),
    "coupon_cohort_summary": (q.coupon_cohort_summary, promotions.COUPON_COHORT_SUMMARY_SQL),
    "top_coupons_by_redeemers": (q.top_coupons_by_redeemers,
                                 promotions.TOP_COUPONS_BY_REDEEMERS_SQL),
    "unknown_coupon_redemptions": (q.unknown_coupon_redemptions,
                                   promotions.UNKNOWN_COUPON_REDEMPTIONS_SQL),
    "trial_coupon_conversion": (q.trial_coupon_conversion,
                                promotions.TRIAL_COUPON_CONVERSION_SQL),
    "daily_event_counts": (q.daily_event_counts, events.DAILY_EVENT_COUNTS_SQL),
    "monthly_invoiced_revenue": (q.monthly_invoiced_revenue,
                                 revenue.MONTHLY_INVOICED_REVENUE_SQL),
    "monthly_recurring_revenue": (q.monthly_recurring_revenue,
                                  revenue.MONTHLY_RECURRING_REVENUE_SQL),
    "active_paid_users_daily": (q.active_paid_users_daily, revenue.ACTIVE_PAID_USERS_DAILY_SQL),
    "first_term_retention_by_cohort": (q.first_term_retention_by_cohort,
                                       revenue.FIRST_TERM_RETENTION_BY_COHORT_SQL),
    "renewal_cohort_survival": (q.renewal_cohort_survival, revenue.RENEWAL_COHORT_SURVIVAL_SQL),
    "lapsed_term_return_gap": (q.lapsed_term_return_gap, revenue.LAPSED_TERM_RETURN_GAP_SQL),
    "check_unique": (q.check_unique, quality.CHECK_UNIQUE_SQL),
    "run_source_tests": (q.run_source_tests, quality.RUN_SOURCE_TESTS_SQL),
    "subscription_renewal_chains": (q.subscription_renewal_chains,
                                    chains.SUBSCRIPTION_RENEWAL_CHAINS_SQL),
    "engagement_metrics": (q.engagement_metrics, subscribers.ENGAGEMENT_METRICS_SQL),
    "engagement_score": (q.engagement_score, subscribers.ENGAGEMENT_SCORE_SQL),
    "subscriber_profiles": (q.subscriber_profiles, subscribers.SUBSCRIBER_PROFILES_SQL),
    "subscriber_profile_details": (q.subscriber_profile_details,
                                   subscribers.SUBSCRIBER_PROFILE_DETAILS_SQL),
    "renewal_users": (q.renewal_users, subscribers.RENEWAL_USERS_SQL),
    "latest_profile_per_user": (q.latest_profile_per_user,
                                subscribers.LATEST_PROFILE_PER_USER_SQL),
    "profiles_by_country": (q.profiles_by_country, subscribers.PROFILES_BY_COUNTRY_SQL),
    "engagement_score_bands": (q.engagement_score_bands, subscribers.ENGAGEMENT_SCORE_BANDS_SQL),
    "publication_subscriber_summary": (q.publication_subscriber_summary,
                                       subscribers.PUBLICATION_SUBSCRIBER_SUMMARY_SQL),
    "engagement_by_renewal_status": (q.engagement_by_renewal_status,
                                     subscribers.ENGAGEMENT_BY_RENEWAL_STATUS_SQL),
    "monthly_churned_users": (q.monthly_churned_users, churn.MONTHLY_CHURNED_USERS_SQL),
    "churn_winbacks": (q.churn_winbacks, churn.CHURN_WINBACKS_SQL),
    "churn_history": (q.churn_history, churn.CHURN_HISTORY_SQL),
    "invalid_invoice_quarantine": (q.invalid_invoice_quarantine,
                                   renewals.INVALID_INVOICE_QUARANTINE_SQL),
    "stage_user_invoices": (q.stage_user_invoices, "SELECT * FROM user_invoices"),
    "renewal_report_as_of_series": (q.renewal_report_as_of_series,
                                    renewals.RENEWAL_REPORT_AS_OF_SERIES_SQL),
    "stage_subscription_events": (q.stage_subscription_events,
                                  staging.STAGE_SUBSCRIPTION_EVENTS_SQL),
    "stage_coupons": (q.stage_coupons, staging.STAGE_COUPONS_SQL),
    "stage_churned_subscriptions": (q.stage_churned_subscriptions,
                                    staging.STAGE_CHURNED_SUBSCRIPTIONS_SQL),
    "stage_subscription_stats": (q.stage_subscription_stats, staging.STAGE_SUBSCRIPTION_STATS_SQL),
    "build_all_marts": (marts.build_all_marts, marts.BUILD_ALL_MARTS_SQL),
    "subscription_state_history": (history.subscription_state_history,
                                   snapshots.SUBSCRIPTION_STATE_HISTORY_SQL),
    "engagement_score_history": (q.engagement_score_history, snapshots.ENGAGEMENT_SCORE_HISTORY_SQL),
    "upcoming_renewal_engagement": (q.upcoming_renewal_engagement,
                                    snapshots.UPCOMING_RENEWAL_ENGAGEMENT_SQL),
    "recurring_revenue_movements": (q.recurring_revenue_movements,
                                    customer_value.RECURRING_REVENUE_MOVEMENTS_SQL),
    "lifetime_value_by_source": (q.lifetime_value_by_source, customer_value.LIFETIME_VALUE_BY_SOURCE_SQL),
    "failed_payment_recovery": (q.failed_payment_recovery, payments.FAILED_PAYMENT_RECOVERY_SQL),
    "promotion_payback": (q.promotion_payback, payments.PROMOTION_PAYBACK_SQL),
    "revenue_recognition_schedule": (q.revenue_recognition_schedule,
                                     customer_value.REVENUE_RECOGNITION_SCHEDULE_SQL),
    "free_to_paid_conversion": (q.free_to_paid_conversion, customer_value.FREE_TO_PAID_CONVERSION_SQL),
    "coupon_rule_breaches": (q.coupon_rule_breaches, coupon_rules.COUPON_RULE_BREACHES_SQL),
    "group_account_usage": (q.group_account_usage, groups.GROUP_ACCOUNT_USAGE_SQL),
    "build_event_log_table": (event_log.build_event_log_table, events.LOGGED_EVENTS_SQL),
    "erase_departed_subscribers": (erasure.erase_departed_subscribers, erasure.ERASE_DEPARTED_SUBSCRIBERS_SQL),
}


# Queries that list faults; the sample extract has none of these.
EMPTY = {"check_unique", "check_not_null", "unknown_coupon_redemptions"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    n = assert_same_rows(fn(spark, sf001), render_sql(sql), sf001)
    assert n > 0 or name in EMPTY


DATED = {
    "renewal_report": (q.renewal_report, renewals.RENEWAL_REPORT_SQL),
    "renewal_facts": (q.renewal_facts, renewals.RENEWAL_FACTS_SQL),
    "upcoming_annual_by_price": (q.upcoming_annual_by_price,
                                 promotions.UPCOMING_ANNUAL_BY_PRICE_SQL),
    "promo_outcomes": (q.promo_outcomes, promotions.PROMO_OUTCOMES_SQL),
    "engagement_score": (q.engagement_score, subscribers.ENGAGEMENT_SCORE_SQL),
    "first_term_retention_by_cohort": (q.first_term_retention_by_cohort,
                                       revenue.FIRST_TERM_RETENTION_BY_COHORT_SQL),
    "renewal_cohort_survival": (q.renewal_cohort_survival, revenue.RENEWAL_COHORT_SURVIVAL_SQL),
    "upcoming_renewal_engagement": CASES["upcoming_renewal_engagement"],
    "recurring_revenue_movements": CASES["recurring_revenue_movements"],
    "lifetime_value_by_source": CASES["lifetime_value_by_source"],
    "failed_payment_recovery": CASES["failed_payment_recovery"],
    "promotion_payback": CASES["promotion_payback"],
    "revenue_recognition_schedule": CASES["revenue_recognition_schedule"],
    "free_to_paid_conversion": CASES["free_to_paid_conversion"],
}


@pytest.mark.parametrize("as_of", ["2024-02-29", "2025-06-15", "2023-12-31"])
@pytest.mark.parametrize("name", sorted(DATED))
def test_queries_match_reference_sql_on_other_dates(spark, sf001, name, as_of):
    fn, sql = DATED[name]
    assert_same_rows(fn(spark, sf001, as_of=as_of),
                     render_sql(sql, as_of=f"DATE '{as_of}'"), sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    """The same comparison over the small tables with NULLs, repeated rows
    and repeated keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd), render_sql(sql), odd)

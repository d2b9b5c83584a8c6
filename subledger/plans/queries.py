"""Query jobs over a source folder.

Each function reads the extracts it needs from ``source_dir`` (a folder with
one Parquet file per source, or a :class:`~subledger.sources.Sources`, for
example one over catalog tables), runs the operators with explicit
parameters and returns a DataFrame. Nothing is collected to Spark's driver except single scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators import churn as churn_ops
from subledger.operators import coupon_rules
from subledger.operators import customer_value
from subledger.operators import events as event_ops
from subledger.operators import groups
from subledger.operators import payments
from subledger.operators import promotions as promo
from subledger.operators import quality
from subledger.operators import renewals as rn
from subledger.operators import revenue
from subledger.operators import snapshots
from subledger.operators import subscribers as subs
from subledger.plans.params import (
    DEFAULT_AS_OF,
    DEFAULT_HORIZON_MONTHS,
    DEFAULT_LEAD_DAYS,
    DEFAULT_LOOKBACK_MONTHS,
    DEFAULT_PROMO_PRICE,
)
from subledger.session import apply_job_settings
from subledger.sources import SOURCE_KEYS, Sources, as_sources
from subledger.sources import staging


def _sources(spark: SparkSession, source_dir) -> Sources:
    apply_job_settings(spark)
    return as_sources(spark, source_dir)


# --- staging ----------------------------------------------------------------

def stage_user_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoices, every row and column."""
    return staging.stage_user_invoices(_sources(spark, source_dir).user_invoices)


def stage_subscription_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event log with ``event_id`` first and every other column kept."""
    return staging.stage_subscription_events(_sources(spark, source_dir).subscription_events)


def stage_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupon catalogue keyed by ``coupon_id``."""
    return staging.stage_coupons(_sources(spark, source_dir).coupons)


def stage_churned_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn records with ``churn_dt`` and ``churn_at``."""
    return staging.stage_churned_subscriptions(_sources(spark, source_dir).churned_subscriptions)


def stage_subscription_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription snapshot with the activity rating on a 0-5 scale."""
    return staging.stage_subscription_stats(_sources(spark, source_dir).subscription_stats)


# --- renewals -----------------------------------------------------------------

def valid_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices that can be placed on a timeline, with dates and dollars."""
    return rn.valid_invoices(_sources(spark, source_dir).user_invoices)


def invalid_invoice_quarantine(spark: SparkSession, source_dir: str,
                               target: str | None = None) -> DataFrame:
    """Invoices dropped by validation with their reasons, written apart.

    The quarantined rows are published as ``quarantine.invalid_user_invoices``
    (and so kept apart from the valid ones) and returned as read back.
    """
    from subledger.plans.tables import publish_table
    bad = rn.invalid_invoices(_sources(spark, source_dir).user_invoices)
    return publish_table(spark, bad, "quarantine", "invalid_user_invoices", target)


def _facts(src: Sources, as_of) -> DataFrame:
    return rn.renewal_facts_from_invoices(src.user_invoices, as_of)


def _report_facts(src: Sources, as_of, lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                  horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """Facts for the report windows only, pruned at the scan."""
    invoices = rn.report_invoices(src.user_invoices, as_of, lookback_months, horizon_months)
    return rn.renewal_facts_from_invoices(invoices, as_of)


def renewal_matches(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each valid invoice paired with the invoice that renewed it."""
    return rn.renewal_matches(rn.valid_invoices(_sources(spark, source_dir).user_invoices), as_of)


def renewal_facts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Renewal fact rows as of a date."""
    return _facts(_sources(spark, source_dir), as_of)


def latest_renewal(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's latest renewal fact."""
    return rn.latest_renewal(_facts(_sources(spark, source_dir), as_of))


def renewal_history(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                    lookback_months: int = DEFAULT_LOOKBACK_MONTHS) -> DataFrame:
    """Recent renewal outcomes per month and period type."""
    facts = _report_facts(_sources(spark, source_dir), as_of, lookback_months, 0)
    return rn.renewal_history(facts, as_of, lookback_months)


def upcoming_renewals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """Upcoming unrefunded renewals per month and period type."""
    facts = _report_facts(_sources(spark, source_dir), as_of, 0, horizon_months)
    return rn.upcoming_renewals(facts, as_of, horizon_months)


def renewal_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                   lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                   horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """The monthly renewal report (the flagship query)."""
    facts = _report_facts(_sources(spark, source_dir), as_of, lookback_months, horizon_months)
    return rn.renewal_report(facts, as_of, lookback_months, horizon_months)


def renewal_report_by_publication(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                  lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                                  horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """The monthly renewal report per publication.

    Each fact row is tagged with its invoice's ``publication_id`` (a column
    the invoice extract carries beyond the known eight) through a join on the
    unique invoice id, over the report window only.
    """
    src = _sources(spark, source_dir)
    invoices = rn.report_invoices(src.user_invoices, as_of, lookback_months, horizon_months)
    facts = rn.renewal_facts_from_invoices(invoices, as_of)
    tags = invoices.select(F.col("user_invoice_id").alias("expiring_user_invoice_id"),
                           "publication_id")
    tagged = facts.join(tags, "expiring_user_invoice_id", "left")
    return rn.renewal_report_by(tagged, as_of, ("publication_id",), lookback_months,
                                horizon_months)


def approx_renewal_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                          horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """The renewal report with sketch-based user counts."""
    facts = _report_facts(_sources(spark, source_dir), as_of, lookback_months, horizon_months)
    return rn.approx_renewal_report(facts, as_of, lookback_months, horizon_months)


def expected_upcoming_revenue(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                              horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """Upcoming dollars weighted by the trailing renewal rate."""
    facts = _report_facts(_sources(spark, source_dir), as_of, lookback_months, horizon_months)
    return rn.expected_upcoming_revenue(facts, as_of, lookback_months, horizon_months)


def renewal_revenue_retention(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              lookback_months: int = DEFAULT_LOOKBACK_MONTHS) -> DataFrame:
    """Dollars due, renewed and paid at renewal per recent month and type."""
    facts = _report_facts(_sources(spark, source_dir), as_of, lookback_months, 0)
    return rn.renewal_revenue_retention(facts, as_of, lookback_months)


def renewal_matches_with_grace(spark: SparkSession, source_dir: str,
                               grace_days: int = 3) -> DataFrame:
    """Renewal matching that accepts payments up to ``grace_days`` late."""
    valid = rn.valid_invoices(_sources(spark, source_dir).user_invoices)
    return rn.renewal_matches_with_grace(valid, grace_days)


def renewal_report_as_of_series(spark: SparkSession, source_dir: str,
                                first_month="2025-01-01", last_month="2025-12-01",
                                lookback_months: int = DEFAULT_LOOKBACK_MONTHS,
                                horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """The renewal report as read at the end of each month of a range."""
    valid = rn.valid_invoices(_sources(spark, source_dir).user_invoices)
    return rn.renewal_report_series(valid, first_month, last_month, lookback_months,
                                    horizon_months)


# --- revenue ------------------------------------------------------------------

def monthly_invoiced_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices, paying users, dollars and refunds per invoice month and type."""
    return revenue.monthly_invoiced_revenue(
        rn.valid_invoices(_sources(spark, source_dir).user_invoices))


def monthly_recurring_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recurring dollars in force on the first day of each month."""
    return revenue.monthly_recurring_revenue(
        rn.valid_invoices(_sources(spark, source_dir).user_invoices))


def active_paid_users_daily(spark: SparkSession, source_dir: str, start_date="2025-01-01",
                            end_date="2025-12-31") -> DataFrame:
    """Daily count of users holding an unrefunded term over a date range."""
    valid = rn.valid_invoices(_sources(spark, source_dir).user_invoices)
    return revenue.active_paid_users_daily(spark, valid, start_date, end_date)


def renewal_cohort_survival(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            max_months: int = 24) -> DataFrame:
    """Share of each first-term cohort still paying 1 to 24 months later."""
    valid = rn.valid_invoices(_sources(spark, source_dir).user_invoices)
    return revenue.renewal_cohort_survival(valid, as_of, max_months)


def first_term_retention_by_cohort(spark: SparkSession, source_dir: str,
                                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expired and renewed first terms per first-term month and type."""
    valid = rn.valid_invoices(_sources(spark, source_dir).user_invoices)
    return revenue.first_term_retention_by_cohort(rn.renewal_matches(valid, as_of), as_of)


def lapsed_term_return_gap(spark: SparkSession, source_dir: str,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lapsed terms with the user's next invoice and the gap in days."""
    valid = rn.valid_invoices(_sources(spark, source_dir).user_invoices)
    facts = rn.renewal_facts(rn.renewal_matches(valid, as_of), as_of)
    return revenue.lapsed_term_return_gap(facts, valid, as_of)


def recurring_revenue_movements(spark: SparkSession, source_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """New, returning, growing, shrinking and lost yearly revenue per month."""
    valid = rn.valid_invoices(_sources(spark, source_dir).user_invoices)
    return customer_value.recurring_revenue_movements(valid, as_of)


def lifetime_value_by_source(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             max_months: int = 24) -> DataFrame:
    """Dollars per paying subscriber and source within 1 to 24 months."""
    src = _sources(spark, source_dir)
    return customer_value.lifetime_value_by_source(
        rn.valid_invoices(src.user_invoices),
        subs.latest_profile_per_user(src.subscription_stats, as_of), as_of, max_months)


def revenue_recognition_schedule(spark: SparkSession, source_dir: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dollars billed, earned and deferred per month and period type."""
    valid = rn.valid_invoices(_sources(spark, source_dir).user_invoices)
    return customer_value.revenue_recognition_schedule(valid, as_of)


def free_to_paid_conversion(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Signups per month and how many paid within 30, 90 and 365 days."""
    src = _sources(spark, source_dir)
    return customer_value.free_to_paid_conversion(
        rn.valid_invoices(src.user_invoices), src.subscription_stats, src.churned_subscriptions, as_of)


def failed_payment_recovery(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                            retry_days: int = 14, recovery_days: int = 30) -> DataFrame:
    """Episodes of failed payments: recovered, pending or lost."""
    src = _sources(spark, source_dir)
    return payments.failed_payment_recovery(
        src.subscription_events, rn.valid_invoices(src.user_invoices), as_of, retry_days, recovery_days)


# --- promotions -----------------------------------------------------------------

def _coupon_facts(src: Sources) -> DataFrame:
    return promo.coupon_facts(promo.coupon_redemptions(src.subscription_events), src.coupons)


def _promo_inputs(spark: SparkSession, src: Sources, coupon_id):
    """Coupon facts and the coupon to analyse: the one given, else the
    most-redeemed one.

    Picking the default needs the coupon facts before the cohort does; they
    are then checkpointed once (user x coupon rows, far fewer than events),
    so the event log is scanned a single time for both uses.
    """
    cf = _coupon_facts(src)
    if coupon_id is not None:
        return cf, coupon_id
    from subledger.plans.marts import most_redeemed_coupon
    from subledger.session import checkpoint_root
    checkpoint_root(spark)
    cf = cf.checkpoint(eager=True)
    return cf, most_redeemed_coupon(cf)


def _cohort_facts(src: Sources, as_of, coupon_facts: DataFrame, coupon_id: str) -> DataFrame:
    """Renewal facts of one coupon's redeemers.

    Matching never crosses users, so other users' invoices go before it.
    """
    users = promo.promo_cohort(coupon_facts, coupon_id).select("user_id")
    return rn.renewal_facts_from_invoices(src.user_invoices.join(users, "user_id", "left_semi"), as_of)


def coupon_rule_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounted invoices that break a rule of their coupon."""
    src = _sources(spark, source_dir)
    return coupon_rules.coupon_rule_breaches(rn.valid_invoices(src.user_invoices), src.invoice_plans,
                                             src.coupons)


def promotion_payback(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per coupon: discounts given, renewals, and later payments without a coupon."""
    src = _sources(spark, source_dir)
    return payments.promotion_payback(
        rn.renewal_matches(rn.valid_invoices(src.user_invoices), as_of), src.invoice_plans,
        src.plan_prices, as_of)


def coupon_redemptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and coupon: redemptions and first redemption time."""
    return promo.coupon_redemptions(_sources(spark, source_dir).subscription_events)


def coupon_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupon redemptions with catalogue attributes and flags."""
    return _coupon_facts(_sources(spark, source_dir))


def user_promo_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: whether any redeemed coupon is not a trial."""
    return promo.user_promo_flags(_coupon_facts(_sources(spark, source_dir)))


def upcoming_annual_by_price(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             horizon_months: int = DEFAULT_HORIZON_MONTHS) -> DataFrame:
    """Upcoming annual renewals split into promo and full-price users."""
    src = _sources(spark, source_dir)
    flags = promo.user_promo_flags(_coupon_facts(src))
    return promo.upcoming_annual_by_price(_report_facts(src, as_of, 0, horizon_months), flags, as_of, horizon_months)


def promo_cohort_renewals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                          coupon_id: str | None = None) -> DataFrame:
    """All renewal facts of one coupon's redeemers."""
    src = _sources(spark, source_dir)
    cf, coupon = _promo_inputs(spark, src, coupon_id)
    return promo.promo_cohort_renewals(_cohort_facts(src, as_of, cf, coupon), cf, coupon)


def promo_first_term(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                     coupon_id: str | None = None, promo_price=DEFAULT_PROMO_PRICE,
                     override_user_ids=()) -> DataFrame:
    """Each promo user's first annual term at the promo price."""
    src = _sources(spark, source_dir)
    cf, coupon = _promo_inputs(spark, src, coupon_id)
    cohort = promo.promo_cohort_renewals(_cohort_facts(src, as_of, cf, coupon), cf, coupon)
    return promo.promo_first_term(cohort, promo_price, override_user_ids)


def promo_monthly_switch(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         coupon_id: str | None = None, promo_price=DEFAULT_PROMO_PRICE,
                         override_user_ids=(), lead_days: int = DEFAULT_LEAD_DAYS) -> DataFrame:
    """Promo users' monthly terms from shortly before the promo term ends."""
    from subledger.session import checkpoint_root
    checkpoint_root(spark)
    src = _sources(spark, source_dir)
    cf, coupon = _promo_inputs(spark, src, coupon_id)
    cohort = promo.promo_cohort_renewals(_cohort_facts(src, as_of, cf, coupon), cf, coupon)
    cohort = cohort.checkpoint(eager=True)
    first = promo.promo_first_term(cohort, promo_price, override_user_ids)
    return promo.promo_monthly_switch(cohort, first, lead_days)


def promo_outcomes(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                   coupon_id: str | None = None, promo_price=DEFAULT_PROMO_PRICE,
                   override_user_ids=(), lead_days: int = DEFAULT_LEAD_DAYS) -> DataFrame:
    """What each promo user did when the discounted year ended."""
    from subledger.session import checkpoint_root
    checkpoint_root(spark)
    src = _sources(spark, source_dir)
    cf, coupon = _promo_inputs(spark, src, coupon_id)
    return promo.promo_outcomes_for(_cohort_facts(src, as_of, cf, coupon), cf, as_of, coupon,
                                    promo_price, override_user_ids, lead_days)


def promo_outcomes_by_coupon(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                             prices: DataFrame | None = None, default_price=DEFAULT_PROMO_PRICE,
                             lead_days: int = DEFAULT_LEAD_DAYS) -> DataFrame:
    """Promo outcomes of every coupon's redeemers, keyed by coupon and user."""
    from subledger.session import checkpoint_root
    checkpoint_root(spark)
    src = _sources(spark, source_dir)
    return promo.promo_outcomes_by_coupon(_facts(src, as_of), _coupon_facts(src), as_of, prices,
                                          default_price, lead_days)


def promo_outcome_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                         coupon_id: str | None = None, promo_price=DEFAULT_PROMO_PRICE,
                         override_user_ids=(), lead_days: int = DEFAULT_LEAD_DAYS) -> DataFrame:
    """Promo users per outcome and their share of the cohort."""
    return promo.promo_outcome_counts(promo_outcomes(
        spark, source_dir, as_of, coupon_id, promo_price, override_user_ids, lead_days))


def coupon_cohort_summary(spark: SparkSession, source_dir: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per coupon: redeemers, redemptions, redeemers with and renewing terms."""
    src = _sources(spark, source_dir)
    return promo.coupon_cohort_summary(_coupon_facts(src), _facts(src, as_of), as_of)


def trial_coupon_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trial coupon: redeemers and those who later paid."""
    src = _sources(spark, source_dir)
    return promo.trial_coupon_conversion(_coupon_facts(src), rn.valid_invoices(src.user_invoices))


def top_coupons_by_redeemers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k coupons with the most distinct redeemers."""
    src = _sources(spark, source_dir)
    return promo.top_coupons_by_redeemers(promo.coupon_redemptions(src.subscription_events), k)


def unknown_coupon_redemptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redeemed coupon ids missing from the catalogue."""
    src = _sources(spark, source_dir)
    return promo.unknown_coupon_redemptions(
        promo.coupon_redemptions(src.subscription_events), src.coupons)


def approx_redeemers_by_coupon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct redeemers per coupon."""
    return promo.approx_redeemers_from_events(_sources(spark, source_dir).subscription_events)


# --- events -----------------------------------------------------------------------

def daily_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct users per day and event name."""
    return event_ops.daily_event_counts(_sources(spark, source_dir).subscription_events)


# --- subscribers ----------------------------------------------------------------

def subscriber_profiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One cleaned profile per subscription."""
    return subs.subscriber_profiles(_sources(spark, source_dir).subscription_stats, as_of)


def subscriber_profile_details(spark: SparkSession, source_dir: str,
                               as_of=DEFAULT_AS_OF) -> DataFrame:
    """The full 66-column subscriber profile per subscription."""
    return subs.subscriber_profile_details(_sources(spark, source_dir).subscription_stats, as_of)


def engagement_metrics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open rate, web posts, community actions and recency per subscription."""
    return subs.engagement_metrics(_sources(spark, source_dir).subscription_stats, as_of)


def engagement_score(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 0-100 engagement score per subscription."""
    return subs.engagement_scores(_sources(spark, source_dir).subscription_stats, as_of)


def renewal_users(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users with renewal facts and all their profile rows."""
    src = _sources(spark, source_dir)
    return subs.renewal_users(_facts(src, as_of),
                              subs.subscriber_profiles(src.subscription_stats, as_of))


def latest_profile_per_user(spark: SparkSession, source_dir: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """One profile per user from the most recently updated subscription."""
    return subs.latest_profile_per_user(_sources(spark, source_dir).subscription_stats, as_of)


def profiles_by_country(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions, users, paying share and mean score per country."""
    src = _sources(spark, source_dir)
    return subs.profiles_by_country(subs.subscriber_profiles(src.subscription_stats, as_of))


def engagement_score_bands(spark: SparkSession, source_dir: str,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions and users per ten-point score band."""
    src = _sources(spark, source_dir)
    return subs.engagement_score_bands(subs.engagement_scores(src.subscription_stats, as_of))


def publication_subscriber_summary(spark: SparkSession, source_dir: str,
                                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per publication: subscriptions, users, paying and mean score."""
    return subs.publication_subscriber_summary(
        _sources(spark, source_dir).subscription_stats, as_of)


def approx_engagement_score_quantiles(spark: SparkSession, source_dir: str,
                                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate score percentiles per country."""
    src = _sources(spark, source_dir)
    return subs.approx_engagement_score_quantiles(
        subs.subscriber_profiles(src.subscription_stats, as_of))


def engagement_by_renewal_status(spark: SparkSession, source_dir: str,
                                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean engagement by period type and latest-term status."""
    src = _sources(spark, source_dir)
    latest = rn.latest_renewal(_facts(src, as_of))
    return subs.engagement_by_renewal_status(
        latest, subs.subscriber_profiles(src.subscription_stats, as_of), as_of)


def group_account_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats, members and active members of every group account."""
    return groups.group_account_usage(_sources(spark, source_dir).subscription_stats)


# --- dated snapshots -------------------------------------------------------------

def engagement_score_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement score of every snapshot with its change since the one before."""
    return snapshots.engagement_score_history(_sources(spark, source_dir).subscription_snapshots)


def upcoming_renewal_engagement(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                horizon_months: int = 3, lookback_months: int = 3) -> DataFrame:
    """Terms due soon with their reader's engagement now and some months ago."""
    src = _sources(spark, source_dir)
    return snapshots.upcoming_renewal_engagement(
        rn.valid_invoices(src.user_invoices), src.subscription_snapshots, as_of, horizon_months,
        lookback_months)


# --- churn ------------------------------------------------------------------------

def churn_history(spark: SparkSession, source_dir: str, repeat_returning: bool = True
                  ) -> DataFrame:
    """Churn records with a churn time, repeated for returning users."""
    src = _sources(spark, source_dir)
    return churn_ops.churn_history(src.subscription_stats, src.churned_subscriptions,
                                   repeat_returning)


def monthly_churned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churned and returned users per churn month."""
    src = _sources(spark, source_dir)
    return churn_ops.monthly_churned_users(src.churned_subscriptions, src.subscription_stats)


def churn_winbacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """First invoice after each churn event and the days until it."""
    src = _sources(spark, source_dir)
    return churn_ops.churn_winbacks(src.churned_subscriptions,
                                    rn.valid_invoices(src.user_invoices))


# --- data quality ---------------------------------------------------------------

def check_unique(spark: SparkSession, source_dir: str, table: str = "subscription_events",
                 column: str = "id") -> DataFrame:
    """Repeated non-NULL values of a column; empty means the key test passes."""
    return quality.check_unique(_sources(spark, source_dir).read(table), column)


def check_not_null(spark: SparkSession, source_dir: str, table: str = "subscription_events",
                   column: str = "user_id") -> DataFrame:
    """Rows whose column is NULL; empty means the test passes."""
    return quality.check_not_null(_sources(spark, source_dir).read(table), column)


def run_source_tests(spark: SparkSession, source_dir: str, target: str | None = None
                     ) -> DataFrame:
    """The six declared source key tests, failing rows kept for inspection."""
    from subledger.plans.tables import warehouse_root
    src = _sources(spark, source_dir)
    tables = {t: src.read(t) for t, _ in SOURCE_KEYS}
    root = (target or warehouse_root(spark)).rstrip("/") + "/test_failures"
    return quality.run_key_tests(spark, tables, SOURCE_KEYS, root)



# --- renewal chains -------------------------------------------------------------

def subscription_renewal_chains(spark: SparkSession, source_dir: str,
                                as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs of consecutive renewals from each starting term."""
    from subledger.operators.chains import renewal_chains
    from subledger.session import checkpoint_root
    checkpoint_root(spark)
    valid = rn.valid_invoices(_sources(spark, source_dir).user_invoices)
    return renewal_chains(rn.renewal_matches(valid, as_of))

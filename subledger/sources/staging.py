"""Staged views of the sources: renames and column order, no row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column order of the staged subscription snapshot.
STAGED_STATS_COLUMNS = (
    "subscription_id", "user_id", "publication_id", "group_parent_subscription_id",
    "user_name", "user_email_address", "sections_enabled", "subscription_interval",
    "subscription_type", "country", "state", "city", "locale", "time_zone",
    "payment_source", "stripe_plan_amount", "stripe_plan_currency",
    "stripe_plan_interval", "stripe_plan_interval_count", "stripe_plan_quantity",
    "stripe_plan_name", "membership_state", "subscription_country",
    "user_has_publication", "bestseller_tier", "free_attribution", "paid_attribution",
    "activity_rating_src", "activity_rating",
    "is_subscribed", "is_founding", "is_paying_regular_member", "is_lifetime", "is_comp",
    "is_bitcoin", "is_gift", "is_free_trial", "is_group_parent", "is_group_member",
    "is_paused", "root_enabled",
    "links_clicked",
    "num_emails_received", "num_emails_received_last_7d", "num_emails_received_last_30d",
    "num_emails_dropped", "num_emails_dropped_last_7d", "num_emails_dropped_last_30d",
    "num_emails_opened", "num_email_opens", "num_email_opens_last_7d",
    "num_email_opens_last_30d",
    "num_unique_email_posts_seen", "num_unique_email_posts_seen_last_7d",
    "num_unique_email_posts_seen_last_30d",
    "num_web_post_views", "num_web_post_views_last_7d", "num_web_post_views_last_30d",
    "num_unique_web_posts_seen", "num_unique_web_posts_seen_last_7d",
    "num_unique_web_posts_seen_last_30d",
    "num_comments", "num_comments_last_7d", "num_comments_last_30d",
    "num_shares", "num_shares_last_7d", "num_shares_last_30d",
    "num_subs_gifted", "num_invoices_paid", "total_revenue_refunded",
    "total_revenue_generated", "days_active_last_30d",
    "last_subscribed_at", "last_opened_at", "email_disabled_at", "first_payment_at",
    "last_payment_at", "last_clicked_at", "unsubscribed_at", "subscription_created_at",
    "subscription_expires_at", "subscription_updated_at", "_data_updated_at",
)

# Column order of the staged churn records.
STAGED_CHURN_COLUMNS = (
    "user_id", "subscription_id", "publication_id", "group_parent_subscription_id",
    "user_email_address", "user_name", "activity_rating", "country", "state", "city",
    "time_zone", "subscription_interval", "subscription_type", "payment_source",
    "membership_state", "bestseller_tier", "free_attribution", "paid_attribution",
    "sections_enabled", "stripe_plan_amount", "stripe_plan_currency",
    "stripe_plan_interval", "stripe_plan_interval_count", "stripe_plan_quantity",
    "stripe_plan_name", "num_invoices_paid", "total_revenue_refunded",
    "total_revenue_generated", "is_subscribed", "is_paused", "is_founding",
    "is_paying_regular_member", "is_lifetime", "is_comp", "is_bitcoin", "is_gift",
    "is_free_trial", "is_group_parent", "is_group_member", "root_enabled",
    "user_has_publication", "churn_dt", "churn_at", "unsubscribed_at",
    "last_subscribed_at", "subscription_created_at", "subscription_expires_at",
    "subscription_updated_at", "last_opened_at", "email_disabled_at",
    "first_payment_at", "last_payment_at", "_data_updated_at",
)

# Column order of the staged coupon catalogue.
STAGED_COUPON_COLUMNS = (
    "coupon_id", "stripe_account_id", "stripe_coupon_id", "publication_id", "name",
    "description", "type", "code", "valid", "edu_only", "yearly_only", "monthly_only",
    "group_only", "allowed_suffixes", "hidden", "founding_only", "percent_off",
    "max_redemptions", "duration", "duration_in_months", "trial_period_days",
    "extra_seats", "created_at", "redeem_by", "_data_updated_at",
)


def stage_subscription_stats(raw: DataFrame) -> DataFrame:
    """Snapshot of subscriptions with the activity rating moved onto a 0-5 scale.

    The extract rates activity 1-6; ``activity_rating`` subtracts one (NULL
    stays NULL, nothing is clamped) and ``activity_rating_src`` keeps the raw
    value. ``data_updated_at`` becomes ``_data_updated_at``.
    """
    df = (raw.withColumn("activity_rating_src", F.col("activity_rating"))
             .withColumn("activity_rating", F.col("activity_rating") - F.lit(1))
             .withColumnRenamed("data_updated_at", "_data_updated_at"))
    return df.select(*STAGED_STATS_COLUMNS)


def stage_churned_subscriptions(raw: DataFrame) -> DataFrame:
    """Churn records with the last-seen date and time named churn_dt and churn_at.

    Rows, repeats and the raw activity rating are kept as received.
    """
    df = (raw.withColumnRenamed("last_seen_dt", "churn_dt")
             .withColumnRenamed("last_seen_at", "churn_at")
             .withColumnRenamed("data_updated_at", "_data_updated_at"))
    return df.select(*STAGED_CHURN_COLUMNS)


def stage_coupons(raw: DataFrame) -> DataFrame:
    """Coupon catalogue keyed by ``coupon_id`` (case and spacing kept)."""
    df = (raw.withColumnRenamed("id", "coupon_id")
             .withColumnRenamed("data_updated_at", "_data_updated_at"))
    return df.select(*STAGED_COUPON_COLUMNS)


def stage_subscription_events(raw: DataFrame) -> DataFrame:
    """Event log with ``id`` renamed ``event_id`` and placed first.

    Every other column, extras included, follows in input order; repeated
    rows and repeated ids stay, and the payload stays as received text.
    """
    rest = [c for c in raw.columns if c != "id"]
    return raw.select(F.col("id").alias("event_id"), *rest)


def stage_user_invoices(raw: DataFrame) -> DataFrame:
    """Invoices exactly as received: every row and column."""
    return raw.select("*")


def register_staged_views(spark: SparkSession, sources) -> list[str]:
    """Expose the five staged sources as temporary views; returns their names."""
    staged = {
        "stg_subscription_stats": stage_subscription_stats(sources.subscription_stats),
        "stg_churned_subscriptions": stage_churned_subscriptions(sources.churned_subscriptions),
        "stg_coupons": stage_coupons(sources.coupons),
        "stg_subscription_events": stage_subscription_events(sources.subscription_events),
        "stg_user_invoices": stage_user_invoices(sources.user_invoices),
    }
    for name, df in staged.items():
        df.createOrReplaceTempView(name)
    return list(staged)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the staged views, built from the column
# orders above.
# ---------------------------------------------------------------------------

def _select_list(columns, renames: dict[str, str]) -> str:
    return ", ".join(renames.get(c, c) for c in columns)


STAGE_SUBSCRIPTION_EVENTS_SQL = "SELECT id AS event_id, * EXCLUDE (id) FROM subscription_events"

STAGE_COUPONS_SQL = "SELECT " + _select_list(STAGED_COUPON_COLUMNS, {
    "coupon_id": "id AS coupon_id",
    "_data_updated_at": "data_updated_at AS _data_updated_at",
}) + " FROM coupons"

STAGE_CHURNED_SUBSCRIPTIONS_SQL = "SELECT " + _select_list(STAGED_CHURN_COLUMNS, {
    "churn_dt": "last_seen_dt AS churn_dt",
    "churn_at": "last_seen_at AS churn_at",
    "_data_updated_at": "data_updated_at AS _data_updated_at",
}) + " FROM churned_subscriptions"

STAGE_SUBSCRIPTION_STATS_SQL = "SELECT " + _select_list(STAGED_STATS_COLUMNS, {
    "activity_rating_src": "activity_rating AS activity_rating_src",
    "activity_rating": "activity_rating - 1 AS activity_rating",
    "_data_updated_at": "data_updated_at AS _data_updated_at",
}) + " FROM subscription_stats"

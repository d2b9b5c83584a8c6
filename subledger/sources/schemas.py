"""Declared schemas of the source extracts.

Each source declares the columns the jobs compute on, with their types. The
reader casts those columns and keeps any other column as it arrives, so the
invoice and event extracts stay open to new fields.
"""

from __future__ import annotations

from pyspark.sql import types as T

_BIG = T.LongType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()
_DBL = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Billing terms: one row per paid term.
USER_INVOICES = _struct(
    ("user_invoice_id", _BIG), ("user_id", _BIG), ("stripe_subscription_id", _STR),
    ("timestamp", _TS), ("adjusted_end_timestamp", _TS), ("period", _BIG),
    ("amount", _BIG), ("refund_amount", _BIG),
)

# Event log with a schema-on-read JSON payload.
SUBSCRIPTION_EVENTS = _struct(
    ("id", _BIG), ("user_id", _BIG), ("event", _STR), ("event_data", _STR),
    ("timestamp", _TS),
)

# Promotion catalogue, 25 columns in catalogue order.
COUPONS = _struct(
    ("id", _STR), ("stripe_account_id", _STR), ("stripe_coupon_id", _STR),
    ("publication_id", _BIG), ("name", _STR), ("description", _STR), ("type", _STR),
    ("code", _STR), ("valid", _BOOL), ("edu_only", _BOOL), ("yearly_only", _BOOL),
    ("monthly_only", _BOOL), ("group_only", _BOOL), ("allowed_suffixes", _STR),
    ("hidden", _BOOL), ("founding_only", _BOOL), ("percent_off", _DBL),
    ("max_redemptions", _BIG), ("duration", _STR), ("duration_in_months", _BIG),
    ("trial_period_days", _BIG), ("extra_seats", _BIG), ("created_at", _TS),
    ("redeem_by", _TS), ("data_updated_at", _TS),
)

# Columns shared by the subscription snapshot and the churn records, in the
# order the churn records carry them (before the last-seen columns).
_SHARED_HEAD = (
    ("user_id", _BIG), ("subscription_id", _BIG), ("publication_id", _BIG),
    ("group_parent_subscription_id", _BIG), ("user_email_address", _STR),
    ("user_name", _STR), ("activity_rating", _BIG), ("country", _STR), ("state", _STR),
    ("city", _STR), ("time_zone", _STR), ("subscription_interval", _STR),
    ("subscription_type", _STR), ("payment_source", _STR), ("membership_state", _STR),
    ("bestseller_tier", _BIG), ("free_attribution", _STR), ("paid_attribution", _STR),
    ("sections_enabled", _STR), ("stripe_plan_amount", _BIG),
    ("stripe_plan_currency", _STR), ("stripe_plan_interval", _STR),
    ("stripe_plan_interval_count", _BIG), ("stripe_plan_quantity", _BIG),
    ("stripe_plan_name", _STR), ("num_invoices_paid", _BIG),
    ("total_revenue_refunded", _BIG), ("total_revenue_generated", _BIG),
    ("is_subscribed", _BOOL), ("is_paused", _BOOL), ("is_founding", _BOOL),
    ("is_paying_regular_member", _BOOL), ("is_lifetime", _BOOL), ("is_comp", _BOOL),
    ("is_bitcoin", _BOOL), ("is_gift", _BOOL), ("is_free_trial", _BOOL),
    ("is_group_parent", _BOOL), ("is_group_member", _BOOL), ("root_enabled", _BOOL),
    ("user_has_publication", _BOOL),
)
_SHARED_TAIL = (
    ("unsubscribed_at", _TS), ("last_subscribed_at", _TS),
    ("subscription_created_at", _TS), ("subscription_expires_at", _TS),
    ("subscription_updated_at", _TS), ("last_opened_at", _TS),
    ("email_disabled_at", _TS), ("first_payment_at", _TS), ("last_payment_at", _TS),
    ("data_updated_at", _TS),
)

CHURNED_SUBSCRIPTIONS = _struct(
    *_SHARED_HEAD, ("last_seen_dt", _DATE), ("last_seen_at", _TS), *_SHARED_TAIL,
)

# Engagement counters: lifetime, 7-day and 30-day variants.
_COUNTER_FAMILIES = (
    "num_emails_received", "num_emails_dropped", "num_email_opens",
    "num_unique_email_posts_seen", "num_web_post_views", "num_unique_web_posts_seen",
    "num_comments", "num_shares",
)

SUBSCRIPTION_STATS = _struct(
    *_SHARED_HEAD, *_SHARED_TAIL,
    ("locale", _STR), ("subscription_country", _STR), ("last_clicked_at", _TS),
    ("links_clicked", _BIG), ("num_emails_opened", _BIG), ("num_subs_gifted", _BIG),
    ("days_active_last_30d", _BIG),
    *[(f"{family}{suffix}", _BIG) for family in _COUNTER_FAMILIES
      for suffix in ("", "_last_7d", "_last_30d")],
)

# Dated snapshots: how each subscription stood at the end of a month.
SUBSCRIPTION_SNAPSHOTS = _struct(
    ("snapshot_id", _BIG), ("subscription_id", _BIG), ("user_id", _BIG), ("snapshot_date", _DATE),
    ("membership_state", _STR), ("is_paying_regular_member", _BOOL), ("stripe_plan_interval", _STR),
    ("stripe_plan_amount", _BIG), ("last_opened_at", _TS), ("days_active_last_30d", _BIG),
    ("num_emails_received_last_30d", _BIG), ("num_email_opens_last_30d", _BIG),
    ("num_unique_web_posts_seen_last_30d", _BIG),
)

# Plan and coupon of each invoice, and the plans' list prices.
INVOICE_PLANS = _struct(("user_invoice_id", _BIG), ("plan_id", _STR), ("coupon_id", _STR))
PLAN_PRICES = _struct(("price_id", _BIG), ("plan_id", _STR), ("list_price", _BIG),
                      ("valid_from", _DATE), ("valid_to", _DATE))

SOURCE_SCHEMAS = {
    "user_invoices": USER_INVOICES,
    "subscription_events": SUBSCRIPTION_EVENTS,
    "coupons": COUPONS,
    "subscription_stats": SUBSCRIPTION_STATS,
    "churned_subscriptions": CHURNED_SUBSCRIPTIONS,
    "subscription_snapshots": SUBSCRIPTION_SNAPSHOTS,
    "invoice_plans": INVOICE_PLANS,
    "plan_prices": PLAN_PRICES,
}

# Sources whose unknown columns travel with the known ones.
OPEN_SOURCES = frozenset({"user_invoices", "subscription_events"})

# Declared key columns of the sources, each tested for uniqueness and
# presence before the marts are built.
SOURCE_KEYS = (
    ("subscription_stats", "subscription_id"),
    ("user_invoices", "user_invoice_id"),
    ("coupons", "id"),
)

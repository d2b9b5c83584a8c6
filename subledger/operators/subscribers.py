"""Subscriber profiles, engagement measures and their summaries.

All per-subscription measures are single projections over the snapshot (no
shuffle). The engagement score blends recency of email opens, active days,
open rate and web breadth into 0-100 as of an evaluation date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions import (
    as_date,
    blank_to_null,
    calendar_date,
    clamp_strict,
    clean_code,
    date_lit,
)
from subledger.sources.staging import stage_subscription_stats

PROFILE_COLUMNS = (
    "user_id", "country", "state", "city", "subscription_country", "attribution_source",
    "free_attribution", "paid_attribution", "payment_source", "is_paying_regular_member",
    "membership_state", "activity_rating", "num_emails_opened_lifetime",
    "num_email_opens_lifetime", "subscription_created_at", "_data_updated_at",
    "email_open_rate_30d_pct", "web_posts_seen_30d", "community_actions_30d",
    "days_since_open", "engagement_score",
)

# Column order of the full subscriber profile: identity, cleaned geography
# and attribution, membership flags, lifetime and 7/30-day engagement
# counters, billing totals, lifecycle times and the five engagement measures.
PROFILE_DETAIL_COLUMNS = (
    "user_id", "user_name", "user_email_address",
    "country", "state", "city", "subscription_country", "time_zone", "locale",
    "attribution_source", "free_attribution", "paid_attribution", "payment_source",
    "is_subscribed", "is_paying_regular_member", "is_founding", "is_lifetime", "is_gift",
    "is_comp", "is_free_trial", "is_paused", "membership_state",
    "activity_rating", "num_emails_received", "num_emails_opened_lifetime",
    "num_email_opens_lifetime", "links_clicked", "num_web_post_views",
    "num_unique_web_posts_seen", "num_comments", "num_shares",
    "last_opened_at", "last_clicked_at", "last_subscribed_at", "days_active_last_30d",
    "num_emails_received_last_7d", "num_emails_received_last_30d",
    "num_email_opens_last_7d", "num_email_opens_last_30d",
    "num_unique_email_posts_seen_last_7d", "num_unique_email_posts_seen_last_30d",
    "num_emails_dropped_last_7d", "num_emails_dropped_last_30d",
    "num_web_post_views_last_7d", "num_web_post_views_last_30d",
    "num_unique_web_posts_seen_last_7d", "num_unique_web_posts_seen_last_30d",
    "num_comments_last_7d", "num_comments_last_30d", "num_shares_last_7d",
    "num_shares_last_30d",
    "total_revenue_generated", "total_revenue_refunded", "num_invoices_paid",
    "subscription_created_at", "subscription_updated_at", "first_payment_at",
    "last_payment_at", "unsubscribed_at", "subscription_expires_at", "_data_updated_at",
    "email_open_rate_30d_pct", "web_posts_seen_30d", "community_actions_30d",
    "days_since_open", "engagement_score",
)

# Weights of the engagement score's four parts.
RECENCY_WEIGHT, ACTIVE_WEIGHT, OPEN_RATE_WEIGHT, WEB_WEIGHT = 0.40, 0.30, 0.20, 0.10
# Recency is full within 7 days of the last open and gone at 60.
RECENT_DAYS, STALE_DAYS = 7, 60
WEB_POSTS_FOR_FULL_BREADTH = 8


def days_since_open(as_of) -> Column:
    """Calendar days from the last open to ``as_of`` (NULL if never opened)."""
    return F.datediff(date_lit(as_of), calendar_date("last_opened_at"))


def email_open_rate_30d_pct() -> Column:
    """30-day opens per email received, in percent, two decimals.

    0 when nothing was received; NULL when something was received but the
    open count is missing; may exceed 100.
    """
    received = F.col("num_emails_received_last_30d")
    rate = F.round(F.col("num_email_opens_last_30d").cast("double")
                   / F.nullif(received, F.lit(0)).cast("double") * F.lit(100.0), 2)
    return F.when(F.coalesce(received, F.lit(0)) > 0, rate).otherwise(F.lit(0.0))


def engagement_score(as_of) -> Column:
    """0-100 blend of recency, active days, open rate and web breadth.

    The open-rate part is NULL for a subscriber who received no email in 30
    days, which makes the whole score 0 however active the reader is.
    """
    d = days_since_open(as_of)
    recency = (F.when(F.col("last_opened_at").isNull(), F.lit(0.0))
               .when(d <= RECENT_DAYS, F.lit(1.0))
               .when(d >= STALE_DAYS, F.lit(0.0))
               .otherwise(F.lit(1.0) - (d - F.lit(RECENT_DAYS)).cast("double")
                          / F.lit(float(STALE_DAYS - RECENT_DAYS))))
    active = F.least(F.greatest(
        F.coalesce(F.col("days_active_last_30d"), F.lit(0)).cast("double") / F.lit(30.0),
        F.lit(0.0)), F.lit(1.0))
    received = F.coalesce(F.col("num_emails_received_last_30d"), F.lit(0))
    open_ratio = (F.coalesce(F.col("num_email_opens_last_30d"), F.lit(0)).cast("double")
                  / F.nullif(received, F.lit(0)).cast("double"))
    open_rate = clamp_strict(open_ratio, 0.0, 1.0)
    web = F.least(
        F.coalesce(F.col("num_unique_web_posts_seen_last_30d"), F.lit(0)).cast("double")
        / F.lit(float(WEB_POSTS_FOR_FULL_BREADTH)), F.lit(1.0))
    blend = (recency * F.lit(RECENCY_WEIGHT) + active * F.lit(ACTIVE_WEIGHT)
             + open_rate * F.lit(OPEN_RATE_WEIGHT) + web * F.lit(WEB_WEIGHT))
    return F.coalesce(F.round(blend * F.lit(100.0), 2), F.lit(0.0))


def engagement_metrics(stats: DataFrame, as_of) -> DataFrame:
    """Per subscription: open rate, web posts seen, community actions, recency."""
    return stats.select(
        "subscription_id", "user_id",
        email_open_rate_30d_pct().alias("email_open_rate_30d_pct"),
        F.coalesce(F.col("num_unique_web_posts_seen_last_30d"), F.lit(0))
         .alias("web_posts_seen_30d"),
        (F.coalesce(F.col("num_comments_last_30d"), F.lit(0))
         + F.coalesce(F.col("num_shares_last_30d"), F.lit(0))).alias("community_actions_30d"),
        days_since_open(as_of).alias("days_since_open"),
    )


def engagement_scores(stats: DataFrame, as_of) -> DataFrame:
    """Per subscription: the 0-100 engagement score as of ``as_of``."""
    return stats.select("subscription_id", "user_id",
                        engagement_score(as_of).alias("engagement_score"))


def profile_expressions(as_of) -> dict[str, Column]:
    """Cleaned and derived profile columns of a staged snapshot row, by name."""
    paid = blank_to_null("paid_attribution")
    free = blank_to_null("free_attribution")
    return {
        "country": clean_code("country"),
        "state": clean_code("state"),
        "city": blank_to_null("city"),
        "subscription_country": clean_code("subscription_country"),
        "attribution_source": F.coalesce(paid, free, F.lit("direct")),
        "free_attribution": free,
        "paid_attribution": paid,
        "payment_source": blank_to_null("payment_source"),
        "num_emails_opened_lifetime": F.col("num_emails_opened"),
        "num_email_opens_lifetime": F.col("num_email_opens"),
        "email_open_rate_30d_pct": email_open_rate_30d_pct(),
        "web_posts_seen_30d": F.coalesce(F.col("num_unique_web_posts_seen_last_30d"), F.lit(0)),
        "community_actions_30d": (F.coalesce(F.col("num_comments_last_30d"), F.lit(0))
                                  + F.coalesce(F.col("num_shares_last_30d"), F.lit(0))),
        "days_since_open": days_since_open(as_of),
        "engagement_score": engagement_score(as_of),
    }


def _profile_select(stats_raw: DataFrame, as_of, columns) -> DataFrame:
    derived = profile_expressions(as_of)
    return stage_subscription_stats(stats_raw).select(
        *[derived[c].alias(c) if c in derived else F.col(c) for c in columns])


def subscriber_profiles(stats_raw: DataFrame, as_of) -> DataFrame:
    """One cleaned profile per subscription as of ``as_of``.

    Country, state and subscription country are trimmed, blank-to-NULL and
    upper-cased; city, attributions and payment source are trimmed and
    blank-to-NULL. ``attribution_source`` is paid, else free, else 'direct'.
    The activity rating is on the staged 0-5 scale. A user with two
    subscriptions has two rows.
    """
    return _profile_select(stats_raw, as_of, PROFILE_COLUMNS)


def subscriber_profile_details(stats_raw: DataFrame, as_of) -> DataFrame:
    """The full subscriber profile: one row per subscription, 66 columns.

    Everything :func:`subscriber_profiles` computes, plus identity, every
    membership flag, the lifetime and 7/30-day counters, billing totals and
    lifecycle times as the snapshot carries them.
    """
    return _profile_select(stats_raw, as_of, PROFILE_DETAIL_COLUMNS)


def renewal_users(renewal_facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every user holding renewal facts, with all of that user's profile rows.

    Users are reduced to distinct ids first (only the id is carried), then
    left-joined to profiles: a user with two subscriptions gets two rows and a
    user without a profile (or the NULL user) one row of NULL profile columns.
    Columns are ``user_id`` followed by the profile's other columns.
    """
    users = renewal_facts.select("user_id").distinct()
    prof = profiles.withColumnRenamed("user_id", "profile_user_id")
    joined = users.join(prof, F.col("user_id") == F.col("profile_user_id"), "left")
    return joined.select("user_id", *[c for c in profiles.columns if c != "user_id"])


def latest_profile_per_user(stats_raw: DataFrame, as_of) -> DataFrame:
    """One profile per user from the most recently updated subscription.

    NULL update times count as earliest; ties go to the highest subscription
    id. Carries the user's subscription count. Picked with a hash aggregation
    of the row with the greatest (updated_at, subscription_id), so a user with
    many subscriptions never becomes one large sorted window.
    """
    staged = stage_subscription_stats(stats_raw)
    rows = staged.select(
        "user_id", "subscription_id", "subscription_updated_at",
        clean_code("country").alias("country"),
        F.coalesce(blank_to_null("paid_attribution"), blank_to_null("free_attribution"),
                   F.lit("direct")).alias("attribution_source"),
        "membership_state", engagement_score(as_of).alias("engagement_score"))
    packed = F.struct("subscription_updated_at", "subscription_id", "country",
                      "attribution_source", "membership_state", "engagement_score")
    per_user = rows.groupBy("user_id").agg(
        F.max(packed).alias("w"), F.count(F.lit(1)).alias("subscriptions"))
    return per_user.select(
        "user_id", "w.subscription_id", "w.country", "w.attribution_source",
        "w.membership_state", "w.engagement_score", "subscriptions")


def profiles_by_country(profiles: DataFrame) -> DataFrame:
    """Subscriptions, users, paying subscriptions and mean score per country."""
    return profiles.groupBy("country").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.countDistinct("user_id").alias("users"),
        F.count(F.when(F.col("is_paying_regular_member"), 1)).alias("paying"),
        F.avg("engagement_score").alias("avg_engagement_score"),
    )


def engagement_score_bands(scores: DataFrame) -> DataFrame:
    """Subscriptions and users per ten-point score band (100 joins the 90 band)."""
    band = F.least(F.floor(F.col("engagement_score") / 10) * 10, F.lit(90)).cast("int")
    return scores.select(band.alias("band_start"), "user_id").groupBy("band_start").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.countDistinct("user_id").alias("users"),
    )


def publication_subscriber_summary(stats_raw: DataFrame, as_of) -> DataFrame:
    """Per publication: subscriptions, users, paying subscriptions, mean score."""
    rows = stats_raw.select("publication_id", "user_id", "is_paying_regular_member",
                            engagement_score(as_of).alias("engagement_score"))
    return rows.groupBy("publication_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.countDistinct("user_id").alias("users"),
        F.count(F.when(F.col("is_paying_regular_member"), 1)).alias("paying"),
        F.avg("engagement_score").alias("avg_engagement_score"),
    )


def approx_engagement_score_quantiles(profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile scores per country.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the shuffle carries summaries, not scores; with the default accuracy the
    rank error stays within 1/accuracy of the group size.
    """
    q = F.percentile_approx("engagement_score", [0.5, 0.9, 0.99], accuracy)
    out = profiles.groupBy("country").agg(
        F.count(F.lit(1)).alias("subscriptions"), q.alias("q"))
    return out.select("country", "subscriptions", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def engagement_by_renewal_status(latest: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """Mean engagement by period type and status of each user's latest term.

    Status is 'renewed' when the latest term renewed, 'lapsed' when it ended
    before ``as_of``, else 'upcoming'. Profiles are first reduced to one row
    per user (score sum and count), so the join is one-to-one.
    """
    t = as_date(as_of)
    status = (F.when(F.col("renewed") == 1, "renewed")
              .when(F.col("end_dt") < F.lit(t), "lapsed").otherwise("upcoming"))
    terms = latest.select("user_id", "period_type", status.alias("status"))
    per_user = profiles.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("engagement_score").alias("score_sum"), F.count(F.lit(1)).alias("score_n"))
    j = terms.join(per_user, "user_id", "left")
    out = j.groupBy("period_type", "status").agg(
        F.count("user_id").alias("users"),
        F.count(F.when(F.col("score_n") > 0, F.col("user_id"))).alias("profiled_users"),
        F.sum("score_sum").alias("s"), F.sum("score_n").alias("n"))
    return out.select("period_type", "status", "users", "profiled_users",
                      F.try_divide(F.col("s"), F.col("n").cast("double"))
                      .alias("avg_engagement_score"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect). Rounding is stated as half away from zero
# on the shortest decimal form of the double, which is how the scores are
# rounded here.
# ---------------------------------------------------------------------------

SCORE_PARTS_SQL = """
SELECT *,
  datediff('day', CAST(last_opened_at AS DATE), {as_of}) AS d_open,
  CASE WHEN coalesce(num_emails_received_last_30d, 0) > 0
       THEN CAST(round(CAST(CAST(CAST(num_email_opens_last_30d AS DOUBLE)
                  / CAST(num_emails_received_last_30d AS DOUBLE) * 100.0 AS VARCHAR)
                  AS DECIMAL(38,20)), 2) AS DOUBLE)
       ELSE 0.0 END AS open_rate_pct,
  coalesce(CAST(round(CAST(CAST((
      (CASE WHEN last_opened_at IS NULL THEN 0.0
            WHEN datediff('day', CAST(last_opened_at AS DATE), {as_of}) <= 7 THEN 1.0
            WHEN datediff('day', CAST(last_opened_at AS DATE), {as_of}) >= 60 THEN 0.0
            ELSE 1.0 - CAST(datediff('day', CAST(last_opened_at AS DATE), {as_of}) - 7
                            AS DOUBLE) / 53.0 END) * 0.4
      + least(greatest(CAST(coalesce(days_active_last_30d, 0) AS DOUBLE) / 30.0, 0.0), 1.0)
        * 0.3
      + (CASE WHEN coalesce(num_emails_received_last_30d, 0) = 0 THEN NULL
              ELSE least(greatest(CAST(coalesce(num_email_opens_last_30d, 0) AS DOUBLE)
                                  / CAST(num_emails_received_last_30d AS DOUBLE), 0.0), 1.0)
         END) * 0.2
      + least(CAST(coalesce(num_unique_web_posts_seen_last_30d, 0) AS DOUBLE) / 8.0, 1.0) * 0.1
    ) * 100.0 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE), 0.0) AS score
FROM subscription_stats
"""

ENGAGEMENT_METRICS_SQL = """
SELECT subscription_id, user_id, open_rate_pct AS email_open_rate_30d_pct,
       coalesce(num_unique_web_posts_seen_last_30d, 0) AS web_posts_seen_30d,
       coalesce(num_comments_last_30d, 0) + coalesce(num_shares_last_30d, 0)
         AS community_actions_30d,
       CAST(d_open AS INTEGER) AS days_since_open
FROM (""" + SCORE_PARTS_SQL + """)
"""

ENGAGEMENT_SCORE_SQL = """
SELECT subscription_id, user_id, score AS engagement_score
FROM (""" + SCORE_PARTS_SQL + """)
"""

SUBSCRIBER_PROFILES_SQL = """
SELECT user_id,
       upper(nullif(trim(country), '')) AS country,
       upper(nullif(trim(state), '')) AS state,
       nullif(trim(city), '') AS city,
       upper(nullif(trim(subscription_country), '')) AS subscription_country,
       coalesce(nullif(trim(paid_attribution), ''), nullif(trim(free_attribution), ''),
                'direct') AS attribution_source,
       nullif(trim(free_attribution), '') AS free_attribution,
       nullif(trim(paid_attribution), '') AS paid_attribution,
       nullif(trim(payment_source), '') AS payment_source,
       is_paying_regular_member, membership_state,
       activity_rating - 1 AS activity_rating,
       num_emails_opened AS num_emails_opened_lifetime,
       num_email_opens AS num_email_opens_lifetime,
       subscription_created_at, data_updated_at AS _data_updated_at,
       open_rate_pct AS email_open_rate_30d_pct,
       coalesce(num_unique_web_posts_seen_last_30d, 0) AS web_posts_seen_30d,
       coalesce(num_comments_last_30d, 0) + coalesce(num_shares_last_30d, 0)
         AS community_actions_30d,
       CAST(d_open AS INTEGER) AS days_since_open,
       score AS engagement_score
FROM (""" + SCORE_PARTS_SQL + """)
"""

RENEWAL_USERS_SQL = """
WITH f AS ({renewal_facts_sql}),
p AS (""" + SUBSCRIBER_PROFILES_SQL + """),
u AS (SELECT DISTINCT user_id FROM f)
SELECT u.user_id, p.* EXCLUDE (user_id)
FROM u LEFT JOIN p ON p.user_id = u.user_id
"""

LATEST_PROFILE_PER_USER_SQL = """
WITH p AS (
  SELECT s.user_id, s.subscription_id, s.subscription_updated_at,
         upper(nullif(trim(s.country), '')) AS country,
         coalesce(nullif(trim(s.paid_attribution), ''), nullif(trim(s.free_attribution), ''),
                  'direct') AS attribution_source,
         s.membership_state, s.score AS engagement_score,
         count(*) OVER (PARTITION BY s.user_id) AS subscriptions,
         row_number() OVER (PARTITION BY s.user_id
                            ORDER BY s.subscription_updated_at DESC NULLS LAST,
                                     s.subscription_id DESC) AS rk
  FROM (""" + SCORE_PARTS_SQL + """) s
)
SELECT user_id, subscription_id, country, attribution_source, membership_state,
       engagement_score, CAST(subscriptions AS BIGINT) AS subscriptions
FROM p WHERE rk = 1
"""

PROFILES_BY_COUNTRY_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE is_paying_regular_member) AS BIGINT) AS paying,
       avg(engagement_score) AS avg_engagement_score
FROM (""" + SUBSCRIBER_PROFILES_SQL + """)
GROUP BY country
"""

ENGAGEMENT_SCORE_BANDS_SQL = """
SELECT CAST(least(floor(score / 10) * 10, 90) AS INTEGER) AS band_start,
       CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (""" + SCORE_PARTS_SQL + """)
GROUP BY 1
"""

PUBLICATION_SUBSCRIBER_SUMMARY_SQL = """
SELECT publication_id, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE is_paying_regular_member) AS BIGINT) AS paying,
       avg(score) AS avg_engagement_score
FROM (""" + SCORE_PARTS_SQL + """)
GROUP BY publication_id
"""

ENGAGEMENT_BY_RENEWAL_STATUS_SQL = """
WITH f AS ({renewal_facts_sql}),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY end_dt DESC, expiring_user_invoice_id) AS rk
    FROM f) WHERE rk = 1
),
t AS (
  SELECT user_id, period_type,
         CASE WHEN renewed = 1 THEN 'renewed' WHEN end_dt < {as_of} THEN 'lapsed'
              ELSE 'upcoming' END AS status
  FROM l
),
p AS (SELECT user_id, engagement_score FROM (""" + SUBSCRIBER_PROFILES_SQL + """))
SELECT t.period_type, t.status, CAST(count(DISTINCT t.user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.user_id = t.user_id)
                                THEN t.user_id END) AS BIGINT) AS profiled_users,
       avg(p.engagement_score) AS avg_engagement_score
FROM t LEFT JOIN p ON p.user_id = t.user_id
GROUP BY t.period_type, t.status
"""

_DETAIL_SQL_EXPRESSIONS = {
    "country": "upper(nullif(trim(country), ''))",
    "state": "upper(nullif(trim(state), ''))",
    "city": "nullif(trim(city), '')",
    "subscription_country": "upper(nullif(trim(subscription_country), ''))",
    "attribution_source": ("coalesce(nullif(trim(paid_attribution), ''), "
                           "nullif(trim(free_attribution), ''), 'direct')"),
    "free_attribution": "nullif(trim(free_attribution), '')",
    "paid_attribution": "nullif(trim(paid_attribution), '')",
    "payment_source": "nullif(trim(payment_source), '')",
    "activity_rating": "activity_rating - 1",
    "num_emails_opened_lifetime": "num_emails_opened",
    "num_email_opens_lifetime": "num_email_opens",
    "_data_updated_at": "data_updated_at",
    "email_open_rate_30d_pct": "open_rate_pct",
    "web_posts_seen_30d": "coalesce(num_unique_web_posts_seen_last_30d, 0)",
    "community_actions_30d": "coalesce(num_comments_last_30d, 0) + coalesce(num_shares_last_30d, 0)",
    "days_since_open": "CAST(d_open AS INTEGER)",
    "engagement_score": "score",
}

SUBSCRIBER_PROFILE_DETAILS_SQL = "SELECT " + ", ".join(
    f"{_DETAIL_SQL_EXPRESSIONS[c]} AS {c}" if c in _DETAIL_SQL_EXPRESSIONS else c
    for c in PROFILE_DETAIL_COLUMNS) + " FROM (" + SCORE_PARTS_SQL + ")"

RENEWAL_USER_DETAILS_SQL = """
WITH f AS ({renewal_facts_sql}),
p AS (""" + SUBSCRIBER_PROFILE_DETAILS_SQL + """),
u AS (SELECT DISTINCT user_id FROM f)
SELECT u.user_id, p.* EXCLUDE (user_id)
FROM u LEFT JOIN p ON p.user_id = u.user_id
"""

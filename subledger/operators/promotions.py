"""Coupon redemptions, coupon facts and promotion cohort outcomes.

A redemption is a subscribe event whose JSON payload names a coupon. The
operators here count redemptions per user and coupon, attach catalogue
attributes, split the upcoming annual book into promo and full-price users,
and follow one promotion's cohort through the end of its discounted year.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import (
    MONEY,
    MONEY_TOTAL,
    add_months,
    as_date,
    blank_to_null,
    first_per_group,
    json_text_field,
    ratio,
)
from subledger.session import checkpoint_root
from subledger.sources.staging import stage_coupons

SUBSCRIBE_EVENT = "User Subscribed"

# The coupon catalogue is a small dimension; it is broadcast only while it
# stays under this many rows.

COUPON_FACT_COLUMNS = (
    "user_id", "coupon_id", "coupon_name", "coupon_code", "coupon_type", "percent_off",
    "duration", "duration_in_months", "trial_period_days", "is_trial_promo", "is_valid",
    "times_coupon_applied", "first_coupon_ts",
)

PROMO_COHORT_COLUMNS = (
    "user_id", "stripe_subscription_id", "expiring_user_invoice_id", "expiring_invoice_at",
    "expiring_invoice_dt", "expiring_value", "end_dt", "period_type", "renewed",
    "renewal_user_invoice_id", "renewal_value", "refund_amount", "renewed_at",
    "renewed_date", "first_coupon_ts",
)

PROMO_FIRST_TERM_COLUMNS = (
    "user_id", "stripe_subscription_id", "expiring_user_invoice_id", "expiring_invoice_at",
    "expiring_invoice_dt", "expiring_value", "end_dt", "renewed", "renewal_user_invoice_id",
    "renewal_value", "refund_amount", "first_coupon_ts", "renewed_at", "renewed_date",
)

PROMO_OUTCOME_COLUMNS = (
    "user_id", "stripe_subscription_id", "expiring_user_invoice_id",
    "renewal_user_invoice_id", "renewal_outcome", "renewed_at", "renewed_date",
    "promo_annual_renewed", "renewal_value", "refund_amount", "first_coupon_ts",
    "promo_end_dt", "expiring_invoice_dt", "promo_expiring_value",
    "first_monthly_invoice_dt", "monthly_expiring_value",
)


def redemption_rows(events: DataFrame) -> DataFrame:
    """Subscribe events that applied a coupon: (user_id, coupon_id, timestamp).

    The event name must be exactly 'User Subscribed' and the user present;
    ``coupon_id`` is the payload's ``coupon`` value trimmed of spaces (numbers
    as their JSON text), case kept. Blank, JSON null, missing, other-case keys
    and unparseable payloads give no redemption. Re-delivered rows count.
    """
    # Exploding an array of none or one keeps the payload to one parse a row.
    coupon = F.transform(F.array(json_text_field("event_data", "coupon")), blank_to_null)
    return (events
            .filter((F.col("event") == F.lit(SUBSCRIBE_EVENT)) & F.col("user_id").isNotNull())
            .select("user_id", F.explode(F.filter(coupon, lambda c: c.isNotNull())).alias("coupon_id"), "timestamp"))


def coupon_redemptions(events: DataFrame) -> DataFrame:
    """Per user and coupon: first redemption time and number of redemptions.

    Grouped with partial aggregation, so a hot account or a hot coupon is
    reduced map-side before the shuffle.
    """
    return redemption_rows(events).groupBy("user_id", "coupon_id").agg(
        F.min("timestamp").alias("first_coupon_ts"),
        F.count(F.lit(1)).alias("times_coupon_applied"),
    )


def coupon_catalogue(coupons_raw: DataFrame) -> DataFrame:
    """Staged catalogue reduced to one row per coupon id.

    Ids are declared unique; should a delivery repeat one, the most recently
    updated row is kept, so a lookup can never multiply redemptions.
    """
    staged = stage_coupons(coupons_raw).filter(F.col("coupon_id").isNotNull())
    newest_first = Window.partitionBy("coupon_id").orderBy(
        F.desc_nulls_last("_data_updated_at"), F.asc_nulls_last("stripe_coupon_id"),
        F.asc_nulls_last("code"))
    return (staged.withColumn("__rk", F.row_number().over(newest_first))
            .filter(F.col("__rk") == 1).drop("__rk"))


def coupon_facts(redemptions: DataFrame, coupons_raw: DataFrame) -> DataFrame:
    """Redemptions with catalogue attributes, a trial flag and a validity flag.

    The lookup matches the catalogue id exactly (case-sensitive, untrimmed).
    Unknown coupons keep NULL attributes and are not trials;
    ``trial_period_days`` of 0 is a trial. Nothing is filtered on validity.
    """
    catalogue = coupon_catalogue(coupons_raw).select(
        "coupon_id", F.col("name").alias("coupon_name"), F.col("code").alias("coupon_code"),
        F.col("type").alias("coupon_type"), "percent_off", "duration", "duration_in_months",
        "trial_period_days", F.col("valid").alias("is_valid"))
    joined = redemptions.join(catalogue, "coupon_id", "left")
    return joined.select(
        "user_id", "coupon_id", "coupon_name", "coupon_code", "coupon_type", "percent_off",
        "duration", "duration_in_months", "trial_period_days",
        F.col("trial_period_days").isNotNull().alias("is_trial_promo"),
        "is_valid", "times_coupon_applied", "first_coupon_ts",
    )


def user_promo_flags(facts: DataFrame) -> DataFrame:
    """Per user: whether any redeemed coupon is not a trial (unknown ones count)."""
    return facts.groupBy("user_id").agg(
        F.bool_or(~F.col("is_trial_promo")).alias("has_non_trial_promo"))


def upcoming_annual_by_price(renewal_facts: DataFrame, promo_flags: DataFrame, as_of,
                             horizon_months: int = 12) -> DataFrame:
    """Unrefunded annual terms due within the horizon, split promo / full price.

    A user is 'promo' after redeeming any non-trial coupon at any time;
    everyone else (no redemption, trial-only, NULL user) is 'full_price'.
    Terms are summed per (month, user) before the flag lookup, so the join
    sees one row per user and month however many terms a user holds.
    """
    t = as_date(as_of)
    up = renewal_facts.filter(
        (F.col("period_type") == "annual") & (F.col("end_dt") >= F.lit(t))
        & (F.col("end_dt") < F.lit(add_months(t, horizon_months)))
        & F.col("refund_amount").isNull())
    per_user = up.groupBy("end_month", "user_id").agg(
        F.sum("expiring_value").alias("amount"))
    labeled = per_user.join(promo_flags, "user_id", "left").withColumn(
        "price_bucket",
        F.when(F.col("has_non_trial_promo"), F.lit("promo")).otherwise(F.lit("full_price")))
    return labeled.groupBy("end_month", "price_bucket").agg(
        F.count("user_id").alias("upcoming_users"),
        F.sum("amount").cast(MONEY_TOTAL).alias("upcoming_expected_amount"),
    ).orderBy("end_month", "price_bucket")


def promo_cohort(facts: DataFrame, coupon_id) -> DataFrame:
    """Users who redeemed the coupon (exact match) with their first redemption.

    Coupon facts hold one row per (user, coupon), so the result has one row per
    user without another shuffle.
    """
    return facts.filter(F.col("coupon_id") == F.lit(coupon_id)).select("user_id", "first_coupon_ts")


def promo_cohort_renewals(renewal_facts: DataFrame, coupon_facts_df: DataFrame,
                          coupon_id) -> DataFrame:
    """Every renewal fact of the users who redeemed one coupon.

    Terms are not compared with the redemption time: terms before the
    redemption are included.
    """
    cohort = promo_cohort(coupon_facts_df, coupon_id)
    return renewal_facts.join(cohort, "user_id", "inner").select(*PROMO_COHORT_COLUMNS)


def promo_first_term(cohort_renewals: DataFrame, promo_price=75,
                     override_user_ids=(), keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Each promo user's earliest-ending annual term at the promo price.

    ``promo_price`` is a dollar amount, or a column (a per-row price, as when
    several promotions are analysed at once). Listed ``override_user_ids``
    qualify at any price. Ties on the end date go to the lowest invoice id;
    users with no qualifying term are absent. ``keys`` names the grouping:
    the user, or (coupon, user) for several promotions.
    """
    if isinstance(promo_price, Column):
        price = promo_price.cast(MONEY)
    else:
        price = F.lit(Decimal(str(promo_price))).cast(MONEY)
    qualifies = F.col("expiring_value") == price
    ids = [int(u) for u in override_user_ids]
    if ids:
        qualifies = qualifies | F.col("user_id").isin(ids)
    rows = cohort_renewals.filter((F.col("period_type") == "annual") & qualifies)
    rest = [c for c in PROMO_FIRST_TERM_COLUMNS if c not in keys]
    out = first_per_group(rows, list(keys), ["end_dt", "expiring_user_invoice_id"], rest)
    return out.select(*[k for k in keys if k != "user_id"], *PROMO_FIRST_TERM_COLUMNS)


def promo_monthly_switch(cohort_renewals: DataFrame, first_term: DataFrame,
                         lead_days: int = 45, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Monthly terms from ``lead_days`` before the promo term's end onward.

    Per user (or per ``keys``): first monthly invoice time and date, and the
    largest monthly value. There is no upper bound on the date.
    """
    starts = first_term.select(
        *[F.col(k).alias(f"ft_{k}") for k in keys],
        F.date_sub("end_dt", int(lead_days)).alias("from_dt"))
    monthly = cohort_renewals.filter(F.col("period_type") == "monthly")
    on = None
    for k in keys:
        cond = F.col(k) == F.col(f"ft_{k}")
        on = cond if on is None else on & cond
    rows = monthly.join(starts, on, "inner").filter(
        F.col("expiring_invoice_dt") >= F.col("from_dt"))
    return rows.groupBy(*keys).agg(
        F.min("expiring_invoice_at").alias("first_monthly_invoice_at"),
        F.min("expiring_invoice_dt").alias("first_monthly_invoice_dt"),
        F.max("expiring_value").alias("monthly_expiring_value"),
    )


def promo_outcomes(first_term: DataFrame, monthly_switch: DataFrame, as_of,
                   keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Label what each promo user did when the discounted annual term ended.

    First match wins: 'refunded' (any non-NULL refund, 0 included),
    'renewed_annual' (the term renewed, whatever the renewing plan),
    'renewed_monthly' (a monthly switch exists), 'pending' (term ends on or
    after ``as_of``), else 'churned'. ``renewed_at``/``renewed_date`` fall
    back to the first monthly invoice whatever the outcome.
    """
    t = as_date(as_of)
    switch = monthly_switch.withColumn("has_switch", F.lit(True))
    j = first_term.join(switch, list(keys), "left")
    outcome = (F.when(F.col("refund_amount").isNotNull(), "refunded")
               .when(F.col("renewed") == 1, "renewed_annual")
               .when(F.col("has_switch").isNotNull(), "renewed_monthly")
               .when(F.col("end_dt") >= F.lit(t), "pending")
               .otherwise("churned"))
    return j.select(
        *[k for k in keys if k != "user_id"],
        "user_id", "stripe_subscription_id", "expiring_user_invoice_id",
        "renewal_user_invoice_id", outcome.alias("renewal_outcome"),
        F.coalesce("renewed_at", "first_monthly_invoice_at").alias("renewed_at"),
        F.coalesce("renewed_date", "first_monthly_invoice_dt").alias("renewed_date"),
        F.col("renewed").alias("promo_annual_renewed"), "renewal_value", "refund_amount",
        "first_coupon_ts", F.col("end_dt").alias("promo_end_dt"), "expiring_invoice_dt",
        F.col("expiring_value").alias("promo_expiring_value"), "first_monthly_invoice_dt",
        "monthly_expiring_value",
    )


def promo_outcomes_by_coupon(renewal_facts: DataFrame, coupon_facts_df: DataFrame, as_of,
                             prices: DataFrame | None = None, default_price=75,
                             lead_days: int = 45, materialize: bool = True) -> DataFrame:
    """Promo outcomes of every coupon's redeemers in one job.

    ``prices`` maps ``coupon_id`` to its ``promo_price`` (dollars); coupons it
    does not list use ``default_price``. Each redeemer is labelled once per
    coupon redeemed, exactly as :func:`promo_outcomes_for` labels one
    coupon's cohort, with ``coupon_id`` leading the key. An outcome depends on
    the user and the promo price alone, so it is found once for each such pair
    and only then given to the coupons.
    """
    members = coupon_facts_df.select("user_id", "coupon_id", "first_coupon_ts")
    if prices is not None:
        table = prices.select("coupon_id", F.col("promo_price").cast(MONEY).alias("price"))
        members = members.join(table, "coupon_id", "left")
        price = F.coalesce(F.col("price"), F.lit(Decimal(str(default_price))).cast(MONEY))
    else:
        price = F.lit(Decimal(str(default_price))).cast(MONEY)
    members = members.select("user_id", "coupon_id", "first_coupon_ts",
                             price.alias("promo_price"))
    buyers = members.select("user_id", "promo_price").distinct().withColumn(
        "first_coupon_ts", F.lit(None).cast(members.schema["first_coupon_ts"].dataType))
    cohort = renewal_facts.join(buyers, "user_id", "inner").select(
        "promo_price", *PROMO_COHORT_COLUMNS)
    if materialize:
        checkpoint_root(cohort.sparkSession)
        cohort = cohort.checkpoint(eager=True)
    keys = ("promo_price", "user_id")
    first = promo_first_term(cohort, F.col("promo_price"), (), keys)
    switch = promo_monthly_switch(cohort, first, lead_days, keys)
    outcomes = promo_outcomes(first, switch, as_of, keys)
    columns = ["coupon_id", *[c for c in outcomes.columns if c != "promo_price"]]
    return outcomes.drop("first_coupon_ts").join(members, list(keys)).select(*columns)


def promo_outcomes_for(renewal_facts: DataFrame, coupon_facts_df: DataFrame, as_of,
                       coupon_id, promo_price=75, override_user_ids=(),
                       lead_days: int = 45, materialize: bool = True) -> DataFrame:
    """Cohort, first term, monthly switch and outcome for one promotion.

    The cohort's fact rows feed both the first-term pick and the monthly
    switch; with ``materialize`` they are checkpointed once (to the session's
    checkpoint folder) so neither consumer recomputes the fact and
    redemption pipelines behind them.
    """
    cohort = promo_cohort_renewals(renewal_facts, coupon_facts_df, coupon_id)
    if materialize:
        checkpoint_root(cohort.sparkSession)
        cohort = cohort.checkpoint(eager=True)
    first = promo_first_term(cohort, promo_price, override_user_ids)
    switch = promo_monthly_switch(cohort, first, lead_days)
    return promo_outcomes(first, switch, as_of)


def promo_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Users per outcome and their share of the cohort."""
    counts = outcomes.groupBy("renewal_outcome").agg(F.count(F.lit(1)).alias("users"))
    # One row per outcome label (five at most), so a single window sums them.
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("renewal_outcome", "users", ratio("users", total).alias("share"))


def coupon_cohort_summary(coupon_facts_df: DataFrame, renewal_facts: DataFrame,
                          as_of) -> DataFrame:
    """Per coupon: redeemers, redemptions, and redeemers holding or renewing terms.

    Renewal facts are reduced to one row per user (has terms, has renewed an
    expired term) before joining, so the join is keyed by user on both sides.
    """
    t = as_date(as_of)
    per_user = renewal_facts.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.when((F.col("renewed") == 1) & (F.col("end_dt") < F.lit(t)), 1)
              .otherwise(0)).alias("renewed_expired"))
    j = coupon_facts_df.join(per_user.withColumn("has_terms", F.lit(1)), "user_id", "left")
    return j.groupBy("coupon_id").agg(
        F.count("user_id").alias("redeemers"),
        F.sum("times_coupon_applied").alias("redemptions"),
        F.max("is_trial_promo").alias("is_trial_promo"),
        F.count(F.when(F.col("has_terms") == 1, F.col("user_id"))).alias("users_with_terms"),
        F.count(F.when(F.col("renewed_expired") == 1, F.col("user_id"))).alias("users_renewed"),
    )


def top_coupons_by_redeemers(redemptions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coupons with the most distinct redeemers (ties by coupon id)."""
    per = redemptions.groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("redeemers"),
        F.sum("times_coupon_applied").alias("redemptions"))
    order = [F.desc("redeemers"), F.asc("coupon_id")]
    top = per.orderBy(*order).limit(int(k))
    # At most k rows remain, so one window partition ranks them.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "coupon_id", "redeemers",
                      "redemptions")


def unknown_coupon_redemptions(redemptions: DataFrame, coupons_raw: DataFrame) -> DataFrame:
    """Redeemed coupon ids missing from the catalogue (exact, case-sensitive).

    ``case_insensitive_match`` tells whether the id matches a catalogue id
    once both are lower-cased, pointing at a mis-cased code.
    """
    catalogue = coupon_catalogue(coupons_raw).select("coupon_id")
    known = catalogue
    lowered = catalogue.select(F.lower("coupon_id").alias("lower_id")).distinct()
    per = redemptions.groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("redeemers"),
        F.sum("times_coupon_applied").alias("redemptions"))
    unknown = per.join(known, "coupon_id", "left_anti")
    return unknown.join(
        lowered.withColumn("hit", F.lit(True)),
        F.lower(F.col("coupon_id")) == F.col("lower_id"), "left",
    ).select("coupon_id", "redeemers", "redemptions",
             F.coalesce(F.col("hit"), F.lit(False)).alias("case_insensitive_match"))


def approx_redeemers_by_coupon(redemptions: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct redeemers per coupon with HyperLogLog++ sketches."""
    return redemptions.groupBy("coupon_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_redeemers"))


def approx_redeemers_from_events(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate redeemers straight from the event log.

    Skips the exact per-(user, coupon) aggregation: each coupon keeps one
    sketch, merged map-side, so neither the hot coupon nor the hot account
    concentrates rows in one task.
    """
    return redemption_rows(events).groupBy("coupon_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_redeemers"))


def trial_coupon_conversion(coupon_facts_df: DataFrame, valid: DataFrame) -> DataFrame:
    """Per trial coupon: redeemers and how many later paid an unrefunded invoice.

    A redeemer converts with a valid invoice of positive amount, no refund and
    a start at or after their first redemption of that coupon. Each user's
    paid invoices are first reduced to the latest paid start, which decides
    the test for any redemption time: a later paid invoice exists exactly when
    the latest one is at or after the redemption.
    """
    paid = valid.filter((F.col("amount_usd") > 0) & F.col("refund_amount").isNull()
                        & F.col("user_id").isNotNull())
    latest = paid.groupBy("user_id").agg(F.max("invoice_ts").alias("last_paid_ts"))
    trials = coupon_facts_df.filter(F.col("is_trial_promo"))
    j = trials.join(latest, "user_id", "left")
    converted = F.col("first_coupon_ts").isNotNull() & (
        F.col("last_paid_ts") >= F.col("first_coupon_ts"))
    out = j.groupBy("coupon_id").agg(
        F.max("trial_period_days").alias("trial_period_days"),
        F.count("user_id").alias("redeemers"),
        F.count(F.when(converted, 1)).alias("converted"),
    )
    return out.withColumn("conversion_rate", ratio("converted", "redeemers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the promotion queries. ``{as_of}``,
# ``{coupon_id}``, ``{promo_price}`` and ``{override_filter}`` are filled with
# SQL literals; renewal facts come from the renewals module's SQL.
# ---------------------------------------------------------------------------

COUPON_REDEMPTIONS_SQL = """
WITH r AS (
  SELECT user_id, "timestamp",
         nullif(trim(CASE WHEN json_valid(event_data)
                          THEN json_extract_string(event_data, '$.coupon') END), '')
           AS coupon_id
  FROM subscription_events
  WHERE event = 'User Subscribed' AND user_id IS NOT NULL
)
SELECT user_id, coupon_id, min("timestamp") AS first_coupon_ts,
       CAST(count(*) AS BIGINT) AS times_coupon_applied
FROM r WHERE coupon_id IS NOT NULL
GROUP BY user_id, coupon_id
"""

COUPON_FACTS_SQL = """
WITH uc AS (""" + COUPON_REDEMPTIONS_SQL + """)
SELECT uc.user_id, uc.coupon_id, c.name AS coupon_name, c.code AS coupon_code,
       c.type AS coupon_type, c.percent_off, c.duration, c.duration_in_months,
       c.trial_period_days, c.trial_period_days IS NOT NULL AS is_trial_promo,
       c."valid" AS is_valid, uc.times_coupon_applied, uc.first_coupon_ts
FROM uc LEFT JOIN coupons c ON c.id = uc.coupon_id
"""

USER_PROMO_FLAGS_SQL = """
WITH cf AS (""" + COUPON_FACTS_SQL + """)
SELECT user_id, bool_or(NOT is_trial_promo) AS has_non_trial_promo
FROM cf GROUP BY user_id
"""

UPCOMING_ANNUAL_BY_PRICE_SQL = """
WITH f AS ({renewal_facts_sql}),
p AS (""" + USER_PROMO_FLAGS_SQL + """),
up AS (
  SELECT end_month, user_id, expiring_value FROM f
  WHERE period_type = 'annual' AND end_dt >= {as_of}
    AND end_dt < CAST({as_of} + INTERVAL 12 MONTH AS DATE) AND refund_amount IS NULL
)
SELECT up.end_month,
       CASE WHEN p.has_non_trial_promo THEN 'promo' ELSE 'full_price' END AS price_bucket,
       CAST(count(DISTINCT up.user_id) AS BIGINT) AS upcoming_users,
       CAST(sum(up.expiring_value) AS DECIMAL(28,2)) AS upcoming_expected_amount
FROM up LEFT JOIN p ON p.user_id = up.user_id
GROUP BY 1, 2
ORDER BY 1, 2
"""

PROMO_COHORT_RENEWALS_SQL = """
WITH f AS ({renewal_facts_sql}),
cf AS (""" + COUPON_FACTS_SQL + """),
cohort AS (SELECT user_id, first_coupon_ts FROM cf WHERE coupon_id = {coupon_id})
SELECT f.user_id, f.stripe_subscription_id, f.expiring_user_invoice_id,
       f.expiring_invoice_at, f.expiring_invoice_dt, f.expiring_value, f.end_dt,
       f.period_type, f.renewed, f.renewal_user_invoice_id, f.renewal_value,
       f.refund_amount, f.renewed_at, f.renewed_date, cohort.first_coupon_ts
FROM f JOIN cohort ON cohort.user_id = f.user_id
"""

PROMO_FIRST_TERM_SQL = """
WITH c AS (""" + PROMO_COHORT_RENEWALS_SQL + """),
q AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY end_dt, expiring_user_invoice_id) AS rk
  FROM c
  WHERE period_type = 'annual'
    AND (expiring_value = {promo_price} {override_filter})
)
SELECT user_id, stripe_subscription_id, expiring_user_invoice_id, expiring_invoice_at,
       expiring_invoice_dt, expiring_value, end_dt, renewed, renewal_user_invoice_id,
       renewal_value, refund_amount, first_coupon_ts, renewed_at, renewed_date
FROM q WHERE rk = 1
"""

PROMO_MONTHLY_SWITCH_SQL = """
WITH c AS (""" + PROMO_COHORT_RENEWALS_SQL + """),
ft AS (""" + PROMO_FIRST_TERM_SQL + """)
SELECT c.user_id, min(c.expiring_invoice_at) AS first_monthly_invoice_at,
       min(c.expiring_invoice_dt) AS first_monthly_invoice_dt,
       max(c.expiring_value) AS monthly_expiring_value
FROM c JOIN ft ON ft.user_id = c.user_id
WHERE c.period_type = 'monthly'
  AND c.expiring_invoice_dt >= CAST(ft.end_dt - INTERVAL {lead_days} DAY AS DATE)
GROUP BY c.user_id
"""

PROMO_OUTCOMES_SQL = """
WITH ft AS (""" + PROMO_FIRST_TERM_SQL + """),
ms AS (""" + PROMO_MONTHLY_SWITCH_SQL + """)
SELECT ft.user_id, ft.stripe_subscription_id, ft.expiring_user_invoice_id,
       ft.renewal_user_invoice_id,
       CASE WHEN ft.refund_amount IS NOT NULL THEN 'refunded'
            WHEN ft.renewed = 1 THEN 'renewed_annual'
            WHEN ms.user_id IS NOT NULL THEN 'renewed_monthly'
            WHEN ft.end_dt >= {as_of} THEN 'pending'
            ELSE 'churned' END AS renewal_outcome,
       coalesce(ft.renewed_at, ms.first_monthly_invoice_at) AS renewed_at,
       coalesce(ft.renewed_date, ms.first_monthly_invoice_dt) AS renewed_date,
       ft.renewed AS promo_annual_renewed, ft.renewal_value, ft.refund_amount,
       ft.first_coupon_ts, ft.end_dt AS promo_end_dt, ft.expiring_invoice_dt,
       ft.expiring_value AS promo_expiring_value, ms.first_monthly_invoice_dt,
       ms.monthly_expiring_value
FROM ft LEFT JOIN ms ON ms.user_id = ft.user_id
"""

PROMO_OUTCOME_COUNTS_SQL = """
WITH o AS (""" + PROMO_OUTCOMES_SQL + """)
SELECT renewal_outcome, CAST(count(*) AS BIGINT) AS users,
       count(*) / sum(count(*)) OVER () AS share
FROM o GROUP BY renewal_outcome
"""

COUPON_COHORT_SUMMARY_SQL = """
WITH f AS ({renewal_facts_sql}),
cf AS (""" + COUPON_FACTS_SQL + """)
SELECT cf.coupon_id, CAST(count(DISTINCT cf.user_id) AS BIGINT) AS redeemers,
       CAST(sum(cf.times_coupon_applied) AS BIGINT) AS redemptions,
       bool_or(cf.is_trial_promo) AS is_trial_promo,
       CAST(count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM f WHERE f.user_id = cf.user_id)
                                THEN cf.user_id END) AS BIGINT) AS users_with_terms,
       CAST(count(DISTINCT CASE WHEN EXISTS (
                  SELECT 1 FROM f WHERE f.user_id = cf.user_id AND f.renewed = 1
                    AND f.end_dt < {as_of}) THEN cf.user_id END) AS BIGINT) AS users_renewed
FROM cf GROUP BY cf.coupon_id
"""

TOP_COUPONS_BY_REDEEMERS_SQL = """
WITH r AS (""" + COUPON_REDEMPTIONS_SQL + """),
per AS (
  SELECT coupon_id, CAST(count(DISTINCT user_id) AS BIGINT) AS redeemers,
         CAST(sum(times_coupon_applied) AS BIGINT) AS redemptions
  FROM r GROUP BY coupon_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY redeemers DESC, coupon_id COLLATE "binary")
              AS INTEGER) AS rank, coupon_id, redeemers, redemptions
  FROM per) WHERE rank <= {k}
"""

UNKNOWN_COUPON_REDEMPTIONS_SQL = """
WITH r AS (""" + COUPON_REDEMPTIONS_SQL + """)
SELECT coupon_id, CAST(count(DISTINCT user_id) AS BIGINT) AS redeemers,
       CAST(sum(times_coupon_applied) AS BIGINT) AS redemptions,
       EXISTS (SELECT 1 FROM coupons c WHERE lower(c.id) = lower(r.coupon_id))
         AS case_insensitive_match
FROM r
WHERE NOT EXISTS (SELECT 1 FROM coupons c WHERE c.id = r.coupon_id)
GROUP BY coupon_id
"""

TRIAL_COUPON_CONVERSION_SQL = """
WITH cf AS (""" + COUPON_FACTS_SQL + """),
v AS ({valid_invoices_sql}),
t AS (SELECT * FROM cf WHERE is_trial_promo)
SELECT t.coupon_id, max(t.trial_period_days) AS trial_period_days,
       CAST(count(DISTINCT t.user_id) AS BIGINT) AS redeemers,
       CAST(count(DISTINCT CASE WHEN EXISTS (
           SELECT 1 FROM v WHERE v.user_id = t.user_id AND v.amount_usd > 0
             AND v.refund_amount IS NULL AND v.invoice_ts >= t.first_coupon_ts)
         THEN t.user_id END) AS BIGINT) AS converted,
       CAST(count(DISTINCT CASE WHEN EXISTS (
           SELECT 1 FROM v WHERE v.user_id = t.user_id AND v.amount_usd > 0
             AND v.refund_amount IS NULL AND v.invoice_ts >= t.first_coupon_ts)
         THEN t.user_id END) AS DOUBLE) / count(DISTINCT t.user_id) AS conversion_rate
FROM t GROUP BY t.coupon_id
"""

PROMO_OUTCOMES_BY_COUPON_SQL = """
WITH f AS ({renewal_facts_sql}),
cf AS (""" + COUPON_FACTS_SQL + """),
c AS (
  SELECT cf.coupon_id, f.*, cf.first_coupon_ts
  FROM f JOIN cf ON cf.user_id = f.user_id
),
ft AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coupon_id, user_id
                                 ORDER BY end_dt, expiring_user_invoice_id) AS rk
    FROM c WHERE period_type = 'annual' AND expiring_value = {promo_price}
  ) WHERE rk = 1
),
ms AS (
  SELECT c.coupon_id, c.user_id, min(c.expiring_invoice_at) AS first_monthly_invoice_at,
         min(c.expiring_invoice_dt) AS first_monthly_invoice_dt,
         max(c.expiring_value) AS monthly_expiring_value
  FROM c JOIN ft ON ft.coupon_id = c.coupon_id AND ft.user_id = c.user_id
  WHERE c.period_type = 'monthly'
    AND c.expiring_invoice_dt >= CAST(ft.end_dt - INTERVAL {lead_days} DAY AS DATE)
  GROUP BY c.coupon_id, c.user_id
)
SELECT ft.coupon_id, ft.user_id, ft.stripe_subscription_id, ft.expiring_user_invoice_id,
       ft.renewal_user_invoice_id,
       CASE WHEN ft.refund_amount IS NOT NULL THEN 'refunded'
            WHEN ft.renewed = 1 THEN 'renewed_annual'
            WHEN ms.user_id IS NOT NULL THEN 'renewed_monthly'
            WHEN ft.end_dt >= {as_of} THEN 'pending'
            ELSE 'churned' END AS renewal_outcome,
       coalesce(ft.renewed_at, ms.first_monthly_invoice_at) AS renewed_at,
       coalesce(ft.renewed_date, ms.first_monthly_invoice_dt) AS renewed_date,
       ft.renewed AS promo_annual_renewed, ft.renewal_value, ft.refund_amount,
       ft.first_coupon_ts, ft.end_dt AS promo_end_dt, ft.expiring_invoice_dt,
       ft.expiring_value AS promo_expiring_value, ms.first_monthly_invoice_dt,
       ms.monthly_expiring_value
FROM ft LEFT JOIN ms ON ms.coupon_id = ft.coupon_id AND ms.user_id = ft.user_id
"""

"""Payments that went wrong or were cut: failed payment episodes and the payback of coupons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions import MONEY_TOTAL, blank_to_null, cents_to_usd, date_lit

FAILED_PAYMENT = "Payment Failed"


def _days_after(moment: str, days: int) -> Column:
    return F.col(moment) + F.make_dt_interval(F.lit(days))


def failed_payment_episodes(events: DataFrame, retry_days: int = 14) -> DataFrame:
    """Each user's failed payments, grouped while the next comes within ``retry_days`` days of 24 hours.

    Failures of one calendar day always belong together, so they become one
    row before the gaps are looked at: a user has at most one row a day to sort.
    """
    if retry_days < 1:
        raise ValueError("retry_days must be at least 1")
    days = (events.filter((F.col("event") == FAILED_PAYMENT) & F.col("user_id").isNotNull()
                          & F.col("timestamp").isNotNull())
            .select("user_id", "timestamp").distinct()
            .groupBy("user_id", F.to_date("timestamp").alias("day"))
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                 F.count(F.lit(1)).alias("failures")))
    by_day = Window.partitionBy("user_id").orderBy("day")
    before = F.lag("ended_at").over(by_day)
    begins = F.when(before + F.make_dt_interval(F.lit(retry_days)) >= F.col("started_at"), 0).otherwise(1)
    return (days.withColumn("begins", begins).withColumn("episode", F.sum("begins").over(by_day))
            .groupBy("user_id", "episode")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("failures").alias("failures")).drop("episode"))


def failed_payment_recovery(events: DataFrame, valid: DataFrame, as_of, retry_days: int = 14,
                            recovery_days: int = 30) -> DataFrame:
    """Which episodes of failed payments were followed by a payment, are open or were lost.

    The recovery is the user's first invoice with an amount after the episode
    and at most ``recovery_days`` days of 24 hours later, refunded or not. An
    episode without one is pending until that many days have passed by ``as_of``.

    Episodes meet invoices in spans of ``recovery_days``, an episode in its own
    and the next, so a user's invoices are never compared with all their episodes.
    """
    def span(moment: str) -> Column:
        return F.floor(F.unix_date(F.to_date(moment)) / recovery_days)

    episodes = failed_payment_episodes(events, retry_days)
    paid = valid.filter((F.col("amount_usd") > 0) & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("payer"), span("invoice_ts").alias("paid_span"),
        F.struct(F.col("invoice_ts").alias("at"), F.col("user_invoice_id").alias("id"),
                 F.col("amount_usd").alias("usd")).alias("paid"))
    met = episodes.withColumn("span", F.explode(F.array(span("ended_at"), span("ended_at") + 1))).join(
        paid, (F.col("user_id") == F.col("payer")) & (F.col("span") == F.col("paid_span"))
        & (F.col("paid.at") > F.col("ended_at"))
        & (F.col("paid.at") <= _days_after("ended_at", recovery_days)), "left")
    open_until = F.date_add(F.to_date("ended_at"), recovery_days)
    status = (F.when(F.col("paid").isNotNull(), "recovered")
              .when(open_until >= date_lit(as_of), "pending").otherwise("lost"))
    return (met.groupBy("user_id", "started_at", "ended_at", "failures").agg(F.min("paid").alias("paid"))
            .select("user_id", "started_at", "ended_at", "failures", status.alias("status"),
                    F.col("paid.id").alias("recovery_invoice_id"), F.col("paid.at").alias("recovered_at"),
                    F.col("paid.usd").alias("recovered_usd")))


def _list_price(prices: DataFrame) -> tuple[DataFrame, Column]:
    """A plan's price periods as one row, and the price that holds on ``paid_on``.

    Of several the latest valid_from counts (an open one is earliest), then the
    highest price_id. The price list is a catalogue: a plan has a few periods.
    """
    period = F.struct("valid_from", "price_id", "list_price", "valid_to")
    per_plan = (prices.filter(F.col("plan_id").isNotNull()).groupBy("plan_id")
                .agg(F.collect_list(period).alias("prices")))
    held = F.filter("prices", lambda p: (
        F.coalesce(p.valid_from <= F.col("paid_on"), F.lit(True))
        & F.coalesce(p.valid_to >= F.col("paid_on"), F.lit(True))))
    return per_plan, cents_to_usd(F.array_max(held).list_price)


def promotion_payback(matches: DataFrame, invoice_plans: DataFrame, plan_prices: DataFrame,
                      as_of) -> DataFrame:
    """Per coupon: what its discounted terms cost against list price and what came of them.

    ``matches`` are those of :func:`~subledger.operators.renewals.renewal_matches`.
    Terms count if they were paid by ``as_of`` and not refunded. A term without
    a list price on its day, or without an amount, is unpriced and left out of
    the dollars. ``later_usd`` is what the coupon's users paid without any
    coupon after their first term with this one.

    For that, a user's payments without a coupon are summed by how many of the
    user's coupons came before them. So they are read once, and a user with very
    many payments is summed in every task before anything is combined.
    """
    t = date_lit(as_of)
    tags = invoice_plans.select(F.col("user_invoice_id").alias("expiring_user_invoice_id"), "plan_id",
                                blank_to_null("coupon_id").alias("coupon_id"))
    paid = (matches.filter(F.col("refund_amount").isNull() & (F.col("expiring_invoice_dt") <= t))
            .select("expiring_user_invoice_id", "user_id", F.col("expiring_invoice_at").alias("paid_at"),
                    F.col("expiring_invoice_dt").alias("paid_on"), "end_dt",
                    F.col("expiring_value").alias("usd"), "renewed")
            .join(tags, "expiring_user_invoice_id", "left"))
    prices, price = _list_price(plan_prices)
    terms = (paid.filter(F.col("coupon_id").isNotNull()).join(prices, "plan_id", "left")
             .withColumn("list", price))
    priced = F.col("list").isNotNull() & F.col("usd").isNotNull()
    expired = F.col("end_dt") < t

    def dollars(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)

    # One row per coupon and user; a coupon's users are counted without a distinct count.
    users = terms.groupBy("coupon_id", "user_id").agg(
        F.min("paid_at").alias("first_at"), F.count(F.lit(1)).alias("discounted_terms"),
        F.count(F.when(expired, 1)).alias("expired_terms"),
        F.count(F.when(expired & (F.col("renewed") == 1), 1)).alias("renewed_terms"),
        F.count(F.when(~priced, 1)).alias("unpriced_terms"),
        dollars(F.when(priced, F.col("list"))).alias("list_usd"),
        dollars(F.when(priced, F.col("usd"))).alias("paid_usd"))
    counts = ("discounted_terms", "expired_terms", "renewed_terms", "unpriced_terms")
    coupons = users.groupBy("coupon_id").agg(
        F.count("user_id").alias("users"), *[F.sum(c).alias(c) for c in counts],
        *[F.sum(c).cast(MONEY_TOTAL).alias(c) for c in ("list_usd", "paid_usd")])

    # A user has at most one entry per coupon.
    first_uses = users.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("first_at", "coupon_id"))).alias("uses"))
    later = (paid.filter(F.col("coupon_id").isNull()).join(first_uses, "user_id")
             .withColumn("before", F.filter("uses", lambda use: use.first_at < F.col("paid_at")))
             .groupBy("user_id", "before").agg(F.sum("usd").alias("usd"))
             .select(F.explode("before.coupon_id").alias("coupon_id"), "usd")
             .groupBy("coupon_id").agg(F.sum("usd").alias("later_usd")))
    return coupons.join(later, "coupon_id", "left").select(
        "coupon_id", "discounted_terms", "users", "expired_terms", "renewed_terms", "unpriced_terms",
        "list_usd", "paid_usd", (F.col("list_usd") - F.col("paid_usd")).cast(MONEY_TOTAL).alias("discount_usd"),
        F.coalesce("later_usd", F.lit(0)).cast(MONEY_TOTAL).alias("later_usd"))


# Reference SQL (DuckDB dialect).

FAILED_PAYMENT_RECOVERY_SQL = """
WITH f AS (SELECT DISTINCT user_id, "timestamp" AS ts FROM subscription_events
           WHERE event = 'Payment Failed' AND user_id IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 14 DAY THEN 0 ELSE 1 END AS begins
           FROM f WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS episode FROM marked),
e AS (SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS failures
      FROM numbered GROUP BY user_id, episode),
r AS (SELECT e.*, v.user_invoice_id, v.invoice_ts, v.amount_usd
      FROM e LEFT JOIN ({valid_invoices_sql}) v ON v.user_id = e.user_id AND amount_usd > 0
        AND invoice_ts > ended_at AND invoice_ts <= ended_at + INTERVAL 30 DAY
      QUALIFY row_number() OVER (PARTITION BY e.user_id, started_at ORDER BY invoice_ts, user_invoice_id) = 1)
SELECT user_id, started_at, ended_at, failures,
       CASE WHEN user_invoice_id IS NOT NULL THEN 'recovered'
            WHEN CAST(ended_at AS DATE) + 30 >= {as_of} THEN 'pending' ELSE 'lost' END AS status,
       user_invoice_id AS recovery_invoice_id, invoice_ts AS recovered_at, amount_usd AS recovered_usd
FROM r
"""

PROMOTION_PAYBACK_SQL = """
WITH p AS (
  SELECT m.*, i.plan_id, nullif(trim(i.coupon_id), '') AS coupon_id
  FROM ({renewal_matches_sql}) m LEFT JOIN invoice_plans i ON i.user_invoice_id = expiring_user_invoice_id
  WHERE refund_amount IS NULL AND expiring_invoice_dt <= {as_of}),
t AS (
  SELECT p.*, (SELECT list_price * 0.01 FROM plan_prices l WHERE l.plan_id = p.plan_id
     AND (valid_from IS NULL OR valid_from <= expiring_invoice_dt)
     AND (valid_to IS NULL OR valid_to >= expiring_invoice_dt)
     ORDER BY valid_from DESC NULLS LAST, price_id DESC LIMIT 1) AS list
  FROM p WHERE coupon_id IS NOT NULL),
u AS (SELECT coupon_id, user_id, min(expiring_invoice_at) AS first_at FROM t GROUP BY ALL),
l AS (SELECT u.coupon_id, sum(expiring_value) AS later_usd FROM u JOIN p ON p.user_id = u.user_id
        AND p.coupon_id IS NULL AND expiring_invoice_at > first_at GROUP BY ALL),
c AS (
  SELECT coupon_id, count(*) AS discounted_terms, count(DISTINCT user_id) AS users,
    count(*) FILTER (end_dt < {as_of}) AS expired_terms,
    count(*) FILTER (end_dt < {as_of} AND renewed = 1) AS renewed_terms,
    count(*) FILTER (list IS NULL OR expiring_value IS NULL) AS unpriced_terms,
    coalesce(sum(list) FILTER (expiring_value IS NOT NULL), 0) AS list_usd,
    coalesce(sum(expiring_value) FILTER (list IS NOT NULL), 0) AS paid_usd
  FROM t GROUP BY ALL)
SELECT c.*, list_usd - paid_usd AS discount_usd, coalesce(later_usd, 0) AS later_usd
FROM c LEFT JOIN l USING (coupon_id)
"""
